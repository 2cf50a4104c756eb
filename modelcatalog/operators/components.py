"""Connected components of a large graph in few rounds.

Every round ties each node's larger neighbours to its smallest one, then each
node's smaller neighbours (the alternating star method), so chains shorten by
halves instead of by one step. A round reads only minima per node and joins
them back, which adaptive execution can split for nodes with very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelcatalog.session import fix


def components(edges: DataFrame, within: list[str] | None = None) -> DataFrame:
    """(*within, node, component): the smallest node reachable from each node that has an edge.

    ``edges``: ``src``, ``dst`` and the ``within`` columns; nodes are compared
    within equal values of those. Directions, repeats and loops don't matter.
    """
    keys = list(within or [])

    def pairs(df, a, b):
        return df.select(*keys, F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")) \
            .where(F.col("src") != F.col("dst")).distinct()

    def lowest(df):
        return df.groupBy(*keys, "src").agg(F.min("dst").alias("_low"))

    def state(df):
        r = df.agg(F.count(F.lit(1)).alias("n"),
                   F.sum(F.xxhash64(*keys, "src", "dst").cast("decimal(38,0)")).alias("sum")).first()
        return r.n, r.sum

    links = fix(pairs(edges, F.col("src"), F.col("dst")))
    now = state(links)
    while now[0]:
        both = links.unionByName(links.select(*keys, F.col("dst").alias("src"), F.col("src").alias("dst")))
        low = lowest(both).withColumn("_low", F.least("_low", "src"))
        large = pairs(both.where(F.col("dst") > F.col("src")).join(low, [*keys, "src"]), F.col("dst"), F.col("_low"))
        small = large.join(lowest(large), [*keys, "src"])
        links = fix(pairs(small.select(*keys, F.explode(F.array("src", "dst")).alias("src"), "_low"),
                          F.col("src"), F.col("_low")))
        before, now = now, state(links)
        if now == before:
            break
    return links.select(*keys, F.col("src").alias("node"), F.col("dst").alias("component")) \
        .unionByName(links.select(*keys, F.col("dst").alias("node"), F.col("dst").alias("component")).distinct())
