"""What depends on what inside a report: columns behind measures, data sources
behind tables, calculated tables and measures.

A dependency spreads along references from the objects that name it directly.
Every round extends only what the round before found, so an object is reached
first by its shortest way, cycles end by themselves, and no pairs of objects
are built.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelcatalog.operators.expressions import column_references, measure_references
from modelcatalog.session import fix


def spread(start: DataFrame, references: DataFrame) -> DataFrame:
    """``start`` and all that reaches it, with ``distance``: the references on the shortest way.

    ``start``: FileId, node and the columns that spread. ``references``: FileId,
    src, dst, where src takes over what dst has.
    """
    carried = start.columns
    labels = [c for c in carried if c not in ("FileId", "node")]
    back = fix(references.select("FileId", F.col("src").alias("_next"), F.col("dst").alias("node")).where("_next != node").distinct())
    newest = found = fix(start.distinct().withColumn("distance", F.lit(0)))
    while not newest.isEmpty():
        step = newest.join(back, ["FileId", "node"]).select("FileId", F.col("_next").alias("node"), *labels, (F.col("distance") + 1).alias("distance"))
        newest = fix(step.distinct().join(found.select(carried), carried, "left_anti"))
        found = found.unionByName(newest)
    return found


def measure_column_lineage(measures: DataFrame, columns: DataFrame) -> DataFrame:
    """The model columns each measure uses, directly (distance 0) or through other measures.

    Only columns of the model count, names compared exactly; a measure is all
    rows of one name, and one that uses no column has no row.
    """
    named = measures.where(F.col("MeasureName").isNotNull())
    direct = column_references(named, ["FileId", "MeasureName"]) \
        .join(columns.select("FileId", "TableName", "ColumnName").distinct(), ["FileId", "TableName", "ColumnName"], "left_semi")
    edges = measure_references(named).select("FileId", F.col("MeasureName").alias("src"), F.col("referenced").alias("dst"))
    found = spread(direct.withColumnRenamed("MeasureName", "node"), edges)
    return found.select("FileId", F.col("node").alias("MeasureName"), "TableName", "ColumnName", "distance")


_TEXT = r'"((?:[^"]|"")*+)"'
#: 'Table' anywhere, or a bare name of letters, digits and '_' right before '['.
_TABLE = r"'((?:[^']|'')*+)'|(?<![\p{L}\p{Nd}_])([\p{L}\p{Nd}_]+)(?=\[)"


def _unquoted(text: Column, quote: str) -> Column:
    return F.replace(text, F.lit(quote * 2), F.lit(quote))


def source_calls(power_queries: DataFrame, parameters: DataFrame, connectors: list[str]) -> DataFrame:
    """(FileId, TableName, connector, source) of load queries that call a connector.

    The source is the text the first argument begins with, or that of the
    parameter it names.
    """
    names = "|".join(c.replace(".", r"\.") for c in connectors)
    call = r'(?<![\p{L}\p{Nd}.#"])(' + names + r")\(\s*(?:" + _TEXT + r'|(?:#"((?:[^"]|"")*+)"|([\p{L}_][\p{L}\p{Nd}_.]*+))\s*[,)])'
    q = power_queries.where(F.col("Expression").isNotNull() & F.col("TableName").isNotNull())
    calls = q.select("FileId", "TableName", F.explode(F.array_distinct(F.regexp_extract_all("Expression", F.lit(call), 0))).alias("_call"))
    part = lambda i: F.regexp_extract("_call", call, i)
    calls = calls.select("FileId", "TableName", part(1).alias("connector"), _unquoted(part(2), '"').alias("source"),
                         F.concat(_unquoted(part(3), '"'), part(4)).alias("ParameterName"), F.col("_call").rlike(r'^[^(]*\(\s*"').alias("_literal"))
    begins = r"^\s*" + _TEXT
    values = parameters.where(F.col("Expression").rlike(begins)).select(
        "FileId", "ParameterName", _unquoted(F.regexp_extract("Expression", begins, 1), '"').alias("source"))
    direct = calls.where("_literal").select("FileId", "TableName", "connector", "source")
    named = calls.where("NOT _literal").drop("source").join(values, ["FileId", "ParameterName"])
    return direct.unionByName(named.select(direct.columns)).distinct()


def source_impact(power_queries: DataFrame, parameters: DataFrame, calculated: DataFrame, measures: DataFrame,
                  connectors: list[str]) -> DataFrame:
    """Every table, calculated table and measure that depends on an external source, directly or through others."""
    def node(kind: str, name: str) -> Column:
        return F.concat(F.lit(kind + ":"), F.col(name))

    start = source_calls(power_queries, parameters, connectors).select("FileId", node("table", "TableName").alias("node"), "connector", "source")
    users = [(calculated, "calculated_table", "TableName"), (measures, "measure", "MeasureName")]
    written = reduce(DataFrame.unionByName, [df.where(F.col(name).isNotNull() & F.col("Expression").isNotNull()).select(
        "FileId", node(kind, name).alias("MeasureName"), "Expression") for df, kind, name in users])
    table = F.explode(F.array_distinct(F.regexp_extract_all("Expression", F.lit(_TABLE), 0))).alias("_table")
    tables = written.select("FileId", F.col("MeasureName").alias("src"), table).withColumn("_table", F.when(
        F.startswith("_table", F.lit("'")), _unquoted(F.expr("substr(_table, 2, length(_table) - 2)"), "'")).otherwise(F.col("_table")))
    to_tables = tables.select("FileId", "src", F.explode(F.array(F.concat(F.lit("table:"), "_table"), F.concat(F.lit("calculated_table:"), "_table"))).alias("dst"))
    # Measures keep their plain names here, as references are looked up among them.
    known = measures.where(F.col("MeasureName").isNotNull()).select("FileId", "MeasureName", F.lit(None).cast("string").alias("Expression"))
    to_measures = measure_references(written.unionByName(known)).select("FileId", F.col("MeasureName").alias("src"), node("measure", "referenced").alias("dst"))
    found = spread(start, to_tables.unionByName(to_measures))
    return found.select("connector", "source", "FileId", F.substring_index("node", ":", 1).alias("kind"),
                        F.expr("substr(node, instr(node, ':') + 1)").alias("name")).distinct()
