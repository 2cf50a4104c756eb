"""Lexical analyses of measure (DAX) and load-query (M) expressions.

Expressions are scanned with JVM regular expressions inside Spark; nothing
is parsed or evaluated. Name characters are Unicode letters and decimal
digits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text inside double quotes, single quotes or square brackets is not code.
_DAX_SKIPPED = r'"[^"]*"|\'[^\']*\'|\[[^\]]*\]'
# A call: a maximal run of letters, digits, '.' and '_' that starts with a
# letter and is immediately followed by '('.
_DAX_CALL = r"(?<![\p{L}\p{Nd}._])(\p{L}[\p{L}\p{Nd}._]*)\("
# An M library call: two or more dot-joined parts, each a letter followed by
# letters or digits, immediately followed by '(' and not preceded by a
# letter, digit, '.', '#' or '"'.
_M_CALL = r'(?<![\p{L}\p{Nd}.#"])(\p{L}[\p{L}\p{Nd}]*(?:\.\p{L}[\p{L}\p{Nd}]*)+)\('
# A connector call with a literal first argument and optionally a literal
# second one: Sql.Database("server", "database"), Web.Contents("url")...
_SOURCE_CALL = (r'(?<![\p{L}\p{Nd}.#"])(\p{L}[\p{L}\p{Nd}]*(?:\.\p{L}[\p{L}\p{Nd}]*)+)\(\s*'
                r'"([^"]*)"(?:\s*,\s*"([^"]*)")?')
# Libraries that work on values at hand; their calls read no source.
_VALUE_LIBRARIES = ["Binary", "Byte", "Character", "Combiner", "Comparer", "Currency", "Date", "DateTime",
                    "DateTimeZone", "Decimal", "Double", "Duration", "Error", "Expression", "Function", "Json",
                    "Lines", "List", "Logical", "Number", "Record", "Replacer", "Splitter", "Table", "Text",
                    "Time", "Type", "Uri", "Value", "Xml"]
# '[' name ']' whose '[' follows no letter, digit, '_', quote or ']'.
_MEASURE_REF = r"(?<![\p{L}\p{Nd}_'\]])\[([^\]]*)\]"
# 'Table'[Column] ('' inside the quotes is one quote) or Table[Column] with a
# bare table name of letters, digits and '_'.
_QUOTED_COLUMN_REF = r"'((?:[^']++|'')*+)'\[([^\]]*)\]"
_BARE_COLUMN_REF = r"(?<![\p{L}\p{Nd}_'])([\p{L}\p{Nd}_]+)\[([^\]]*)\]"


def dax_function_usage(measures: DataFrame) -> DataFrame:
    """Formula functions called by measures (upper-cased): how many measure
    rows and distinct reports call each."""
    m = measures.where(F.col("Expression").isNotNull())
    code = F.regexp_replace(F.col("Expression"), _DAX_SKIPPED, " ")
    calls = m.select("FileId", F.array_distinct(F.transform(
        F.regexp_extract_all(code, F.lit(_DAX_CALL), 1), lambda x: F.upper(x))).alias("_calls"))
    per = calls.select("FileId", F.explode("_calls").alias("function_name"))
    return per.groupBy("function_name").agg(F.count(F.lit(1)).alias("measures"),
                                            F.count_distinct("FileId").alias("files"))


def m_function_usage(power_queries: DataFrame) -> DataFrame:
    """Library functions called by load queries (case kept): how many query
    rows and distinct reports call each."""
    q = power_queries.where(F.col("Expression").isNotNull())
    calls = q.select("FileId", F.array_distinct(
        F.regexp_extract_all(F.col("Expression"), F.lit(_M_CALL), 1)).alias("_calls"))
    per = calls.select("FileId", F.explode("_calls").alias("function_name"))
    return per.groupBy("function_name").agg(F.count(F.lit(1)).alias("queries"),
                                            F.count_distinct("FileId").alias("files"))


def measure_references(measures: DataFrame) -> DataFrame:
    """(FileId, MeasureName, referenced): measures whose expression names
    another measure of the same report as ``[name]``; self-references kept."""
    m = measures.where(F.col("MeasureName").isNotNull() & F.col("Expression").isNotNull())
    refs = m.select("FileId", "MeasureName", F.explode(F.array_distinct(
        F.regexp_extract_all(F.col("Expression"), F.lit(_MEASURE_REF), 1))).alias("referenced"))
    names = measures.where(F.col("MeasureName").isNotNull()) \
        .select("FileId", F.col("MeasureName").alias("referenced")).distinct()
    return refs.join(names, ["FileId", "referenced"], "left_semi") \
        .select("FileId", "MeasureName", "referenced").distinct()


def column_references(expressions: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """(*keys, TableName, ColumnName) named in expressions as 'T'[C] or T[C]; ``keys``
    are FileId unless given."""
    keys = keys or ["FileId"]
    e = expressions.where(F.col("Expression").isNotNull())

    def found(pattern):
        refs = e.select(*keys, F.explode(F.regexp_extract_all(F.col("Expression"), F.lit(pattern), 0)).alias("_ref"))
        return refs.select(*keys, F.regexp_extract("_ref", pattern, 1).alias("TableName"),
                           F.regexp_extract("_ref", pattern, 2).alias("ColumnName"))

    quoted = found(_QUOTED_COLUMN_REF).withColumn("TableName", F.replace("TableName", F.lit("''"), F.lit("'")))
    return quoted.unionByName(found(_BARE_COLUMN_REF)).distinct()


def unreferenced_columns(columns: DataFrame, measures: DataFrame, calculated: DataFrame) -> DataFrame:
    """Model columns no measure or calculated table of the same report names."""
    exprs = reduce(DataFrame.unionByName, [measures.select("FileId", "Expression"),
                                           calculated.select("FileId", "Expression")])
    refs = column_references(exprs)
    cols = columns.where(F.col("TableName").isNotNull() & F.col("ColumnName").isNotNull()) \
        .select("FileId", "TableName", "ColumnName").distinct()
    return cols.join(refs, ["FileId", "TableName", "ColumnName"], "left_anti")


def measure_changes(loads: DataFrame, definitions: DataFrame) -> DataFrame:
    """Measure definitions added or removed between consecutive successful
    loads of each report.

    ``loads``: FileId, run_id, load_rank (1 for a file's first successful
    load, 2 for the next...). ``definitions``: FileId, run_id, MeasureName,
    Expression of each load. Definitions compare as distinct (MeasureName,
    Expression) pairs, NULL equal to NULL; ``run_id`` is the newer load.
    """
    defs = definitions.select("FileId", "run_id", "MeasureName", "Expression").distinct()
    prev = loads.select("FileId", F.col("run_id").alias("prev_run"), (F.col("load_rank") + 1).alias("load_rank"))
    pairs = loads.join(prev, ["FileId", "load_rank"]).select("FileId", "run_id", "prev_run")
    newer = pairs.join(defs, ["FileId", "run_id"]).select("FileId", "run_id", "MeasureName", "Expression")
    older = pairs.join(defs.withColumnRenamed("run_id", "prev_run"), ["FileId", "prev_run"]) \
        .select("FileId", "run_id", "MeasureName", "Expression")

    def missing_from(left: DataFrame, right: DataFrame) -> DataFrame:
        r = right.select(*[F.col(c).alias("_r_" + c) for c in right.columns])
        cond = [F.col("FileId") == F.col("_r_FileId"), F.col("run_id") == F.col("_r_run_id"),
                F.col("MeasureName").eqNullSafe(F.col("_r_MeasureName")),
                F.col("Expression").eqNullSafe(F.col("_r_Expression"))]
        return left.join(r, cond, "left_anti")

    added = missing_from(newer, older).withColumn("change_kind", F.lit("added"))
    removed = missing_from(older, newer).withColumn("change_kind", F.lit("removed"))
    return added.unionByName(removed).select("FileId", "run_id", "change_kind", "MeasureName", "Expression")


def data_source_inventory(power_queries: DataFrame) -> DataFrame:
    """Where the reports' load queries read from: per connector call with a
    literal source (and literal second argument such as a database, when
    given), how many load queries and distinct reports use it."""
    q = power_queries.where(F.col("Expression").isNotNull())
    calls = q.select("FileId", F.explode(F.array_distinct(
        F.regexp_extract_all(F.col("Expression"), F.lit(_SOURCE_CALL), 0))).alias("_call"))
    parts = calls.select(
        "FileId",
        F.regexp_extract("_call", _SOURCE_CALL, 1).alias("connector"),
        F.regexp_extract("_call", _SOURCE_CALL, 2).alias("source"),
        F.nullif(F.regexp_extract("_call", _SOURCE_CALL, 3), F.lit("")).alias("detail"))
    parts = parts.where(~F.substring_index("connector", ".", 1).isin(_VALUE_LIBRARIES))
    return parts.groupBy("connector", "source", "detail").agg(
        F.count(F.lit(1)).alias("queries"), F.count_distinct("FileId").alias("files"))
