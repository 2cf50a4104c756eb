"""Decoded extract records: parsing, quarantine, drift profile and value
coercion.

Records repeat exactly now and then; rows equal in (run_id, file_path,
extract_name, row_ord) are copies, so one is kept. The de-duplication
shuffles on all four keys, which spreads even the largest report evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelcatalog.functions.aliases import EXTRACT_FIELDS
from modelcatalog.functions import values as V

RECORD_KEYS = ["run_id", "file_path", "extract_name", "row_ord"]
DECODE_KEYS = ["run_id", "file_path"]
#: Records that one task sorts to find copies.
TASK_RECORDS = 250_000
CHUNK = 4096


def distinct_records(extract_records: DataFrame) -> DataFrame:
    """One of each record's copies, each task's in order of extract, run and file.

    More records make more tasks, not larger ones. Up to ``CHUNK`` neighbouring
    records stay together, so that grouping them by file shuffles little.
    """
    tasks = -(-extract_records.count() // TASK_RECORDS)
    spread = max(tasks, extract_records.sparkSession.sparkContext.defaultParallelism)
    place = ["extract_name", *DECODE_KEYS, "_chunk"]
    return extract_records.withColumn("_chunk", F.floor(F.col("row_ord") / CHUNK)).repartition(spread, *place) \
        .dropDuplicates([*place, "row_ord"]).drop("_chunk")


def parse_records(extract_records: DataFrame) -> DataFrame:
    """Distinct records with ``fields`` (map<string,variant>, NULL when the
    record is not a valid JSON object)."""
    return distinct_records(extract_records).select(
        *RECORD_KEYS, "record", V.parse_fields(F.col("record")).alias("fields"))


def parse_extract_records(extract_records: DataFrame) -> DataFrame:
    """Valid records as ``field_names`` (keys as spelled, in text order) and
    ``fields`` (map of text: strings unquoted, other values in JSON spelling,
    JSON null as NULL)."""
    p = parse_records(extract_records).where(F.col("fields").isNotNull())
    return p.select(*RECORD_KEYS,
                    F.map_keys("fields").alias("field_names"),
                    F.transform_values("fields", lambda k, v: V.field_text(v)).alias("fields"))


def quarantined_records(extract_records: DataFrame) -> DataFrame:
    """Records that are not valid JSON objects, with the reason; their decode
    counts as an error."""
    p = parse_records(extract_records).where(F.col("fields").isNull())
    reason = (F.when(F.col("record").isNull(), F.lit("missing record"))
              .when(F.try_parse_json("record").isNull() | F.col("record").rlike(r"^\s*\{"), F.lit("invalid JSON"))
              .otherwise(F.lit("not a JSON object")))
    return p.select(*RECORD_KEYS, "record", reason.alias("reason"))


def schema_drift_profile(extract_records: DataFrame) -> DataFrame:
    """Per extract, each distinct field-name list (order and case count) with
    the number of decodes and distinct files that used it."""
    parsed = parse_extract_records(extract_records)
    per_decode = parsed.groupBy("extract_name", *DECODE_KEYS).agg(
        F.min_by("field_names", "row_ord").alias("field_names"))
    return per_decode.groupBy("extract_name", "field_names").agg(
        F.count(F.lit(1)).alias("decodes"),
        F.count_distinct("file_path").alias("files"))


def coerce_values(extract_records: DataFrame, decoded_models: DataFrame) -> DataFrame:
    """Each distinct raw field value with its catalog text, flag and integer.

    Covers every field value of the valid records and every entry value of
    dictionary-form metadata.
    """
    record_values = parse_records(extract_records).where(F.col("fields").isNotNull()) \
        .select(F.explode(F.map_values("fields")).alias("v"))
    dict_values = decoded_models.where(F.col("metadata_json").isNotNull()).select(
        F.explode(F.map_values(V.parse_fields(F.col("metadata_json")))).alias("v"))
    vals = record_values.unionByName(dict_values)
    coerced = vals.select(V.raw_json(F.col("v")).alias("raw"),
                          V.as_text(F.col("v")).alias("as_text"),
                          V.as_flag(F.col("v")).alias("as_flag"),
                          V.as_integer(F.col("v")).alias("as_integer"),
                          V.integer_ok(F.col("v")).alias("integer_ok"))
    return coerced.dropDuplicates(["raw"])


def resolve_alias(extract_records: DataFrame) -> DataFrame:
    """Per decode and extract, which field name supplies each catalog column.

    The keys of the lowest-numbered valid record stand for the extract (all
    its records share keys). ``source_key`` is the key matching the first
    alias that any key matches ignoring case, the last such key when several
    do, or NULL.
    """
    spark = extract_records.sparkSession
    parsed = parse_records(extract_records).where(F.col("fields").isNotNull())
    per_decode = parsed.groupBy("extract_name", *DECODE_KEYS).agg(
        F.min_by(F.map_keys("fields"), "row_ord").alias("keys"))
    targets = spark.createDataFrame(
        [(extract, target, aliases)
         for extract, spec in EXTRACT_FIELDS.items() for target, aliases, _ in spec],
        "extract_name string, target string, aliases array<string>")
    j = per_decode.join(F.broadcast(targets), "extract_name")
    per_alias = F.transform(
        F.col("aliases"),
        lambda a: F.try_element_at(F.filter(F.col("keys"), lambda k: F.lower(k) == F.lower(a)),
                                   F.lit(-1)))
    found = F.filter(per_alias, lambda x: x.isNotNull())
    return j.select(*DECODE_KEYS, "extract_name", "target",
                    F.try_element_at(found, F.lit(1)).alias("source_key"))
