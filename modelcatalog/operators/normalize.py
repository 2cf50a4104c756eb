"""Normalisation of decoded extracts into catalog rows.

Every record of every decode becomes a typed row of its catalog table plus
``rules``: the catalog limits the row breaks (``not_null``, ``too_long``,
``bad_integer``, ``bad_timestamp``). The rows are built for all decodes, so
the same pass serves validation (any broken rule fails the whole file) and
the final catalog (rows of each file's last successful load).

Rows are keyed by (run_id, file_path) and ``row_ord``, the record's position
in its extract, from which stable catalog ids are derived.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelcatalog.functions import values as V
from modelcatalog.functions import values_sql as S
from modelcatalog.functions.aliases import ARCHIVED_EXTRACTS, EXTRACT_FIELDS, reversed_lower_keys
from modelcatalog.functions.text import utf16_length
from modelcatalog.schemas import TEXT_LIMITS, required_columns

DECODE_KEYS = ["run_id", "file_path"]

EXTRACT_TABLE = {
    "schema": "ModelColumns",
    "statistics": "ModelColumnStatistics",
    "dax_measures": "DaxMeasures",
    "dax_tables": "DaxCalculatedTables",
    "power_query": "PowerQueries",
    "m_parameters": "MParameters",
    "relationships": "ModelRelationships",
    "metadata": "ModelMetadata",
}
TABLE_EXTRACT = {t: e for e, t in EXTRACT_TABLE.items()}


def too_long(c: Column, limit: int) -> Column:
    """Text over ``limit`` UTF-16 units; the exact count is only taken when
    the character count leaves it open."""
    n = F.length(c)
    return (n > limit) | ((n * 2 > limit) & (utf16_length(c) > limit))


def row_rules(table: str, cols: dict[str, Column], integer_checks: list[Column],
              timestamp_checks: list[Column]) -> Column:
    """Distinct limits a would-be row of ``table`` breaks."""
    nulls = [cols[c].isNull() for c in required_columns(table) if c in cols]
    longs = [too_long(cols[c], n) for c, n in TEXT_LIMITS.get(table, {}).items() if c in cols]
    checks = [
        ("not_null", nulls),
        ("too_long", longs),
        ("bad_integer", [~ok for ok in integer_checks]),
        ("bad_timestamp", [~ok for ok in timestamp_checks]),
    ]
    flags = []
    for rule, conds in checks:
        if conds:
            any_broken = conds[0]
            for c in conds[1:]:
                any_broken = any_broken | c
            flags.append(F.when(F.coalesce(any_broken, F.lit(False)), F.lit(rule)))
    return F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")


_TYPE_NAMES = {"text": "string", "flag": "boolean", "integer": "bigint", "timestamp": "timestamp_ntz"}


def _struct_type(extract: str) -> str:
    fields = [(t, _TYPE_NAMES[c]) for t, _, c in EXTRACT_FIELDS[extract]]
    if extract == "statistics":
        fields = [f for f in fields if f[0] != "TableRowCount"] + [("TableRowCount", "bigint"),
                                                                   ("TableRowCount_ok", "boolean")]
    return "struct<" + ", ".join(f"{n}: {t}" for n, t in fields) + ">"


def _target_columns(extract: str) -> list[str]:
    cols = [t for t, _, _ in EXTRACT_FIELDS[extract]]
    if extract == "statistics":
        cols = [c for c in cols if c != "TableRowCount"] + ["TableRowCount", "TableRowCount_ok"]
    return cols


def normalize_records(parsed: DataFrame) -> DataFrame:
    """Catalog rows of every record of every extract.

    Columns: run_id, file_path, extract_name, row_ord, one struct per
    extract (``schema``, ``statistics``...; NULL on other extracts' rows)
    holding that table's typed columns, and ``rules``, the limits the row
    breaks (``bad_record`` when the record is not a JSON object). For
    statistics the struct also holds the table's row-count candidate
    (``TableRowCount``, ``TableRowCount_ok``).

    One branch per extract, unioned: each branch filters on the extract name
    (which prunes a staged input partitioned by it, so every record is read
    once) and compiles to a small generated class of its own.
    """
    return reduce(DataFrame.unionByName,
                  [_normalize_branch(parsed.where(F.col("extract_name") == e), e) for e in EXTRACT_FIELDS])


def _sql_rules(table: str, cols: dict[str, str], integer_ok: list[str], timestamp_ok: list[str]) -> str:
    """SQL for the distinct limits a would-be row of ``table`` breaks."""
    nulls = [f"{cols[c]} IS NULL" for c in required_columns(table) if c in cols]
    longs = [S.too_long(cols[c], n) for c, n in TEXT_LIMITS.get(table, {}).items() if c in cols]
    checks = [("not_null", nulls), ("too_long", longs),
              ("bad_integer", [f"NOT {ok}" for ok in integer_ok]),
              ("bad_timestamp", [f"NOT {ok}" for ok in timestamp_ok])]
    flags = [f"CASE WHEN coalesce({' OR '.join(conds)}, false) THEN '{rule}' END" for rule, conds in checks if conds]
    return f"array_compact(array({', '.join(flags)}))" if flags else "CAST(array() AS ARRAY<STRING>)"


def _normalize_branch(parsed: DataFrame, only: str) -> DataFrame:
    """Catalog rows of extract ``only`` (the caller keeps only its records).

    Built in stages (key positions, winning value per column, value type,
    typed value, rules) so each expensive sub-expression runs once per row;
    the expressions are SQL text, which keeps plan construction cheap.
    """
    spec = EXTRACT_FIELDS[only]
    keys = [*DECODE_KEYS, "extract_name", "row_ord"]
    base = parsed.select(*keys, F.col("fields").isNotNull().alias("_valid"),
                         reversed_lower_keys(F.col("fields")).alias("_keys"),
                         F.map_values("fields").alias("_vals"))

    def position(aliases: list[str]) -> str:
        hits = [f"CASE WHEN array_position(_keys, '{a.lower()}') > 0 "
                f"THEN array_position(_keys, '{a.lower()}') END" for a in aliases]
        return hits[0] if len(hits) == 1 else f"coalesce({', '.join(hits)})"

    n = len(spec)
    picked = base.selectExpr(*keys, "_valid", "_vals",
                             *[f"{position(aliases)} AS _pos{i}" for i, (_, aliases, _) in enumerate(spec)])
    valued = picked.selectExpr(*keys, "_valid", *[x for i in range(n) for x in (
        f"_pos{i} IS NOT NULL AS _p{i}",
        f"CASE WHEN _pos{i} IS NOT NULL THEN element_at(_vals, CAST(size(_vals) - _pos{i} + 1 AS INT)) END AS _v{i}")])
    typed = valued.selectExpr("*", *[f"{S.kind(f'_v{i}')} AS _k{i}" for i in range(n)])
    converted = []
    for i, (target, _, conv) in enumerate(spec):
        v, k = f"_v{i}", f"_k{i}"
        if only == "metadata" and target == "MetadataKey":
            expr = f"CASE WHEN NOT _p{i} THEN 'unknown' ELSE coalesce({S.as_text(v, k)}, 'None') END"
        elif conv == "text":
            expr = S.as_text(v, k)
        elif conv == "flag":
            expr = S.as_flag(v, k)
        elif conv == "integer":
            expr = S.as_integer(v, k)
        else:
            expr = S.as_timestamp(v, k)
        converted.append(f"{expr} AS _c{i}")
    conv_df = typed.selectExpr("*", *converted)
    checks, ints, tss, cols, row_count = [], [], [], {}, None
    for i, (target, _, conv) in enumerate(spec):
        if conv in ("integer", "timestamp"):
            checks.append(f"{S.present_or_converted(f'_k{i}', f'_c{i}')} AS _ok{i}")
        if only == "statistics" and target == "TableRowCount":
            row_count = i
            continue
        cols[target] = f"_c{i}"
        if conv == "integer":
            ints.append(f"_ok{i}")
        elif conv == "timestamp":
            tss.append(f"_ok{i}")
    checked = conv_df.selectExpr("*", *checks)
    fields = [f"_c{spec_index} AS {t}" for t, spec_index in
              ((t, int(c[2:])) for t, c in cols.items())]
    if row_count is not None:
        fields += [f"_c{row_count} AS TableRowCount", f"_ok{row_count} AS TableRowCount_ok"]
    own = f"CASE WHEN _valid THEN struct({', '.join(fields)}) END"
    rules = (f"CASE WHEN NOT _valid THEN array('bad_record') "
             f"ELSE {_sql_rules(EXTRACT_TABLE[only], cols, ints, tss)} END")
    others = [f"CAST(NULL AS {STRUCT_TYPES[e]}) AS {e}" for e in EXTRACT_FIELDS if e != only]
    out = checked.selectExpr(*keys, f"{own} AS {only}", *others, f"{rules} AS rules")
    return out.select(*keys, *EXTRACT_FIELDS.keys(), "rules")


STRUCT_TYPES = {e: _struct_type(e) for e in EXTRACT_FIELDS}


def extract_rows(normalized: DataFrame, extract: str) -> DataFrame:
    """Flat catalog rows of one extract from :func:`normalize_records`:
    run_id, file_path, row_ord, the table's columns, rules."""
    return normalized.where((F.col("extract_name") == extract) & F.col(extract).isNotNull()) \
        .select(*DECODE_KEYS, "row_ord", *[F.col(f"{extract}.{c}").alias(c) for c in _target_columns(extract)],
                "rules")


def model_decodes(decoded_models: DataFrame) -> DataFrame:
    """One decoder answer per (run_id, file_path); repeated answers are copies."""
    return decoded_models.dropDuplicates(DECODE_KEYS)


def model_table_rows(decodes: DataFrame, statistics: DataFrame, calculated: DataFrame) -> DataFrame:
    """ModelTables rows of every decoded model: one per entry of its table
    list, repeats kept.

    ``IsCalculatedTable``: the name equals a calculated-table record's name.
    ``TableRowCount``: the row-count field of the lowest-numbered statistics
    record of that table (names compared exactly). That field may be a
    column's cardinality rather than a row count when the decoder reports no
    row count, and a NULL on the first record sticks.
    """
    listed = decodes.where(F.col("error_kind").isNull()).select(
        *DECODE_KEYS, F.posexplode("table_names").alias("pos", "TableName"))
    first_stat = statistics.where(F.col("TableName").isNotNull()) \
        .groupBy(*DECODE_KEYS, "TableName").agg(
            F.min_by(F.struct("TableRowCount", "TableRowCount_ok"), "row_ord").alias("_first"))
    calc = calculated.where(F.col("TableName").isNotNull()) \
        .select(*DECODE_KEYS, "TableName").distinct().withColumn("_calc", F.lit(True))
    keys = [*DECODE_KEYS, "TableName"]
    j = listed.join(first_stat, keys, "left").join(calc, keys, "left")
    ok = F.coalesce(F.col("_first.TableRowCount_ok"), F.lit(True))
    cols = {"TableName": F.col("TableName")}
    return j.select(*DECODE_KEYS, F.col("pos").alias("row_ord"), "TableName",
                    F.col("_calc").isNotNull().alias("IsCalculatedTable"),
                    F.col("_first.TableRowCount").alias("TableRowCount"),
                    row_rules("ModelTables", cols, [ok], []).alias("rules"))


# Dictionary-form metadata entries get ids after any record-form rows.
DICT_METADATA_OFFSET = 1 << 31


def metadata_dict_rows(decodes: DataFrame) -> DataFrame:
    """ModelMetadata rows of dictionary-form metadata: one per entry, the
    value as text and a JSON null as the text ``None``."""
    entries = decodes.where(F.col("error_kind").isNull() & F.col("metadata_json").isNotNull()) \
        .select(*DECODE_KEYS, F.posexplode(V.parse_fields(F.col("metadata_json"))).alias("pos", "k", "v"))
    cols = {"MetadataKey": F.col("k")}
    return entries.select(*DECODE_KEYS, (F.col("pos") + DICT_METADATA_OFFSET).alias("row_ord"),
                          F.col("k").alias("MetadataKey"),
                          F.coalesce(V.as_text(F.col("v")), F.lit("None")).alias("MetadataValue"),
                          row_rules("ModelMetadata", cols, [], []).alias("rules"))


def unparsable_metadata(decodes: DataFrame) -> DataFrame:
    """Decodes whose dictionary-form metadata is not a JSON object."""
    return decodes.where(F.col("error_kind").isNull() & F.col("metadata_json").isNotNull()
                         & V.parse_fields(F.col("metadata_json")).isNull()).select(*DECODE_KEYS)


RAW_CHUNK = 4096


def raw_extract_rows(parsed: DataFrame) -> DataFrame:
    """ModelRawExtracts rows: per decode and non-empty archived extract, its
    records as one JSON array in ``row_ord`` order, original keys and values
    kept (unknown fields included). Meant for decodes that loaded
    successfully, whose records are all valid JSON objects, so the record
    text is used as it is.

    Built in two steps so no single aggregation buffer holds a whole large
    extract's record list: records are first joined into ordered chunks of
    ``RAW_CHUNK`` rows (spread over tasks), then the chunk texts are joined.
    """
    recs = parsed.where(F.col("extract_name").isin(*ARCHIVED_EXTRACTS))
    chunk = (F.col("row_ord") / RAW_CHUNK).cast("long")
    chunks = recs.groupBy(*DECODE_KEYS, "extract_name", chunk.alias("_chunk")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("row_ord", "record"))),
                                 lambda s: s["record"]), ",").alias("_text"))
    whole = chunks.groupBy(*DECODE_KEYS, "extract_name").agg(
        F.concat(F.lit("["),
                 F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_chunk", "_text"))),
                                          lambda s: s["_text"]), ","),
                 F.lit("]")).alias("ExtractJson"))
    order = F.array_position(F.array(*[F.lit(e) for e in ARCHIVED_EXTRACTS]), F.col("extract_name"))
    return whole.select(*DECODE_KEYS, (order - 1).cast("long").alias("row_ord"),
                        F.col("extract_name").alias("ExtractName"), "ExtractJson")
