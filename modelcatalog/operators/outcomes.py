"""Validation and outcome of every file attempt (one file in one run).

An attempt is ``Error`` when the file could not be read, its path breaks the
registry's limits, the decoder failed, the model lacks its schema or table
list, a record is not a JSON object, or any would-be catalog row breaks a
limit; otherwise it is the decoder's ``LiveConnection`` / ``NoModel``, or
``Success``. Each file is judged on its own, so one bad file changes no
other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelcatalog.functions.text import first_line
from modelcatalog.operators.normalize import too_long

DECODE_KEYS = ["run_id", "file_path"]


def violations(decodes: DataFrame, discovered: DataFrame, row_sets: list[DataFrame]) -> DataFrame:
    """(run_id, file_path, rules): the sorted distinct rules each decode breaks.

    ``row_sets`` are the normalised catalog rows (each with ``rules``). The
    final grouping aggregates partially on the map side, so even a very large
    report adds at most one row per rule and task to the shuffle.
    """
    pieces = [rows.select(*DECODE_KEYS, F.explode("rules").alias("rule")) for rows in row_sets]
    absent = F.col("absent_extracts")
    pieces.append(decodes.where(F.col("error_kind").isNull()
                                & (F.array_contains(absent, "schema") | F.array_contains(absent, "tables")))
                  .select(*DECODE_KEYS, F.lit("missing_extract").alias("rule")))
    pieces.append(discovered.where(too_long(F.col("FileName"), 255) | too_long(F.col("file_path"), 1024))
                  .select(*DECODE_KEYS, F.lit("too_long").alias("rule")))
    allrules = reduce(DataFrame.unionByName, pieces)
    return allrules.groupBy(*DECODE_KEYS).agg(F.array_sort(F.collect_set("rule")).alias("rules"))


def attempts(discovered: DataFrame, decodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Every file attempt with its decode, broken rules, Status and ErrorMessage.

    Also carries ``cause``: why an ``Error`` attempt failed (``unreadable``,
    the decoder's exception name, ``missing_extract``, ``bad_record``,
    ``invalid_row`` or ``no_answer``).
    """
    d = decodes.select(*DECODE_KEYS, F.lit(True).alias("answered"), "decoded_at", "error_kind",
                       "error_text", "connection_type", "database_name", "absent_extracts")
    j = discovered.join(d, DECODE_KEYS, "left").join(rules, DECODE_KEYS, "left")
    rules_c = F.coalesce(F.col("rules"), F.array().cast("array<string>"))
    path_rules = too_long(F.col("FileName"), 255) | too_long(F.col("file_path"), 1024)
    kind = F.col("error_kind")
    model = F.col("answered") & kind.isNull()
    status = (F.when(~F.col("readable"), F.lit("Error"))
              .when(F.col("answered").isNull(), F.lit("Error"))
              .when(kind == "Error", F.lit("Error"))
              .when(path_rules, F.lit("Error"))
              .when(kind.isNotNull(), kind)
              .when(F.size(rules_c) > 0, F.lit("Error"))
              .otherwise(F.lit("Success")))
    decoder_text = F.coalesce(F.nullif(F.col("error_text"), F.lit("")), F.lit("Error"))
    cause = (F.when(~F.col("readable"), F.lit("unreadable"))
             .when(F.col("answered").isNull(), F.lit("no_answer"))
             .when(kind == "Error", F.substring_index(first_line(decoder_text), ":", 1))
             .when(model & F.array_contains(rules_c, "missing_extract"), F.lit("missing_extract"))
             .when(model & F.array_contains(rules_c, "bad_record"), F.lit("bad_record"))
             .otherwise(F.lit("invalid_row")))
    invalid = F.concat(F.lit("Validation failed: "), F.array_join(rules_c, ", "))
    message = (F.when(~F.col("readable"), F.lit("Unreadable: the file content could not be read"))
               .when(F.col("answered").isNull(), F.lit("No decoder answer for this file"))
               .when(kind == "Error", decoder_text)
               .when(path_rules, F.lit("Validation failed: too_long (file name or path)"))
               .when(kind == "LiveConnection",
                     F.concat(F.lit("connection_type="), F.coalesce(F.col("connection_type"), F.lit("None")),
                              F.lit(", database="), F.coalesce(F.col("database_name"), F.lit("None"))))
               .when(kind == "NoModel", F.coalesce(F.col("error_text"), F.lit("")))
               .when(F.size(rules_c) > 0, invalid))
    return j.select("*", status.alias("Status"),
                    F.when(status == "Error", cause).alias("cause"),
                    message.alias("ErrorMessage"),
                    rules_c.alias("broken_rules")).drop("rules")


def validate_rows(attempt_rows: DataFrame) -> DataFrame:
    """Decoded models (per run and path) with at least one broken rule."""
    model = F.col("answered") & F.col("error_kind").isNull() & F.col("readable")
    return attempt_rows.where(model & (F.size("broken_rules") > 0)).select(
        "run_id", "file_path", F.col("broken_rules").alias("rules"))


def classify_outcomes(attempt_rows: DataFrame) -> DataFrame:
    return attempt_rows.select("run_id", "file_path", "Status", "ErrorMessage")


def decode_outcomes(discovered: DataFrame, decodes: DataFrame, parsed: DataFrame) -> DataFrame:
    """What the decoder returned for each discovered file of each run.

    ``outcome``: ``Unreadable`` (no bytes), ``Model``, or the decoder's error
    kind. ``extracts``: sorted names with at least one record, plus
    ``tables`` / ``metadata`` when given as a list / dictionary; empty for
    non-models. ``records``: distinct records of the decode.
    """
    per_decode = parsed.groupBy(*DECODE_KEYS).agg(
        F.collect_set("extract_name").alias("_names"),
        F.count(F.lit(1)).alias("_records"))
    d = decodes.select(*DECODE_KEYS, "error_kind", "table_names", "metadata_json",
                       F.lit(True).alias("answered"))
    j = discovered.select(*DECODE_KEYS, "readable").join(d, DECODE_KEYS, "left") \
        .join(per_decode, DECODE_KEYS, "left")
    model = F.col("readable") & F.col("answered") & F.col("error_kind").isNull()
    outcome = (F.when(~F.col("readable"), F.lit("Unreadable"))
               .when(F.col("answered").isNull(), F.lit("NoAnswer"))
               .when(F.col("error_kind").isNull(), F.lit("Model"))
               .otherwise(F.col("error_kind")))
    names = F.concat(F.coalesce(F.col("_names"), F.array().cast("array<string>")),
                     F.when(F.col("table_names").isNotNull(), F.array(F.lit("tables")))
                     .otherwise(F.array().cast("array<string>")),
                     F.when(F.col("metadata_json").isNotNull(), F.array(F.lit("metadata")))
                     .otherwise(F.array().cast("array<string>")))
    extracts = F.when(model, F.array_sort(F.array_distinct(names))).otherwise(F.array().cast("array<string>"))
    return j.select(*DECODE_KEYS, outcome.alias("outcome"), extracts.alias("extracts"),
                    F.coalesce(F.col("_records"), F.lit(0)).cast("long").alias("records"))
