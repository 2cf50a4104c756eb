"""Dense, gap-free numbering of rows in a total order, without funnelling all
rows through one task.

A plain ``row_number()`` over an unpartitioned window moves every row to a
single partition. Here the rows are range-partitioned on the order keys, the
assignment is fixed by a reliable checkpoint, each range is counted, and each
row's number is its range's offset plus its rank inside the range. Only the
per-range counts (one row per range) meet in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelcatalog.session import fix


def dense_index(df: DataFrame, order: list[Column], name: str, start: Column | int = 1,
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: ``start``, ``start``+1, ... following ``order``.

    ``order`` must be a total order over the rows (ties are numbered in an
    arbitrary but fixed way).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.select("*", *[o.alias(f"_o{i}") for i, o in enumerate(order)])
    okeys = [F.col(f"_o{i}") for i in range(len(order))]
    ranged = fix(keyed.repartitionByRange(max(n, 1), *okeys)
                 .withColumn("_range", F.spark_partition_id()))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_range").orderBy(*okeys)
    first = start if isinstance(start, Column) else F.lit(start)
    numbered = ranged.join(F.broadcast(offsets), "_range").withColumn(
        name, first + F.col("_offset") + F.row_number().over(inside) - F.lit(1))
    return numbered.drop("_range", "_offset", *[f"_o{i}" for i in range(len(order))])
