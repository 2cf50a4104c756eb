"""Rebuild the typed catalog tables from the archived raw extracts.

When a field rule changes, or a table is damaged, no report needs decoding
again: the archive holds every record as the decoder gave it. The rebuilt
tables are compared with the stored ones as bags of rows, so a row that is
there once too often or too seldom shows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelcatalog.functions.values import FIELDS_TYPE, STRICT
from modelcatalog.operators import normalize as N
from modelcatalog.schemas import CATALOG_SCHEMAS, conform, id_column
from modelcatalog.session import stage

#: Tables whose rows come from archived records alone.
REBUILT = {e: t for e, t in N.EXTRACT_TABLE.items() if e != "metadata"}


def rebuild_tables(archive: DataFrame) -> dict[str, DataFrame]:
    """The seven tables that ``archive`` (ModelRawExtracts rows) holds the records of."""
    records = archive.select(F.lit(0).cast("long").alias("run_id"), F.col("FileId").cast("string").alias("file_path"),
                             F.col("ExtractName").alias("extract_name"),
                             F.posexplode(F.from_json("ExtractJson", f"array<{FIELDS_TYPE}>", STRICT)).alias("row_ord", "fields"))
    rows = stage(N.normalize_records(records), "rebuilt", partition_by=["extract_name"])
    out = {}
    for extract, table in REBUILT.items():
        found = N.extract_rows(rows, extract).withColumn("FileId", F.col("file_path").cast("int"))
        key = F.col("FileId").cast("long") * (1 << 32) + F.col("row_ord")
        out[table] = stage(conform(found.withColumn(id_column(table), key), table), table)
    return out


def difference(table: str, stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """How many rows of each side have no partner on the other, own keys aside."""
    fields = [f.name for f in CATALOG_SCHEMAS[table] if f.name != id_column(table)]
    both = stored.select(*fields, F.lit(1).alias("_stored"), F.lit(0).alias("_rebuilt")) \
        .unionByName(rebuilt.select(*fields, F.lit(0).alias("_stored"), F.lit(1).alias("_rebuilt")))
    counts = both.groupBy(*fields).agg(F.sum("_stored").alias("s"), F.sum("_rebuilt").alias("r"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return counts.agg(total(F.col("r")).alias("rebuilt_rows"), total(F.greatest(F.col("s") - F.col("r"), F.lit(0))).alias("missing_rows"),
                      total(F.greatest(F.col("r") - F.col("s"), F.lit(0))).alias("extra_rows")) \
        .select(F.lit(table).alias("table_name"), "rebuilt_rows", "missing_rows", "extra_rows")


def rebuild_from_archive(catalog: dict[str, DataFrame]) -> DataFrame:
    """Rebuild the tables and report, for each, where it differs from the stored one."""
    return reduce(DataFrame.unionByName, [difference(t, catalog[t], rows) for t, rows in rebuild_tables(catalog["ModelRawExtracts"]).items()])
