"""Per-report graph analyses as iterated DataFrame joins.

Every graph is an edge DataFrame keyed by FileId, so all reports are
processed together and no report's graph is gathered into one task. Each
round is a join plus an aggregation; the rounds needed grow with the
longest path of the largest graph, not with the data. Round state is
checkpointed so the lineage stays short and a lost executor recomputes one
round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelcatalog.operators.components import components
from modelcatalog.session import fix


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(FileId, node, component): each node labelled with the smallest node
    name reachable from it through undirected edges, itself included.

    ``nodes``: FileId, node. ``edges``: FileId, src, dst.
    """
    found = components(edges.select("FileId", "src", "dst"), ["FileId"])
    return nodes.select("FileId", "node").distinct().join(found, ["FileId", "node"], "left") \
        .withColumn("component", F.coalesce("component", "node"))


def transitive_closure(edges: DataFrame) -> DataFrame:
    """(FileId, src, dst) for every node pair joined by a directed path of
    one or more edges (semi-naive: each round extends only new pairs)."""
    base = fix(edges.select("FileId", "src", "dst").distinct())
    hop = base.select("FileId", F.col("src").alias("_mid"), F.col("dst").alias("_next"))
    reach = base
    delta = base
    while True:
        step = delta.withColumnRenamed("dst", "_mid").join(hop, ["FileId", "_mid"]) \
            .select("FileId", "src", F.col("_next").alias("dst")).distinct()
        new = fix(step.join(reach, ["FileId", "src", "dst"], "left_anti"))
        if new.limit(1).count() == 0:
            return reach
        reach = fix(reach.unionByName(new))
        delta = new


def peel(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove edges to nodes without outgoing ones until only ways into cycles are left.

    Returns the edges left, and (FileId, node, depth) of the nodes whose edges
    are all gone: the round that took the last one is the number of edges on the
    longest path from the node.
    """
    left = fix(edges)
    size, depth, done = left.count(), 0, left.select("FileId", F.col("src").alias("node"), F.lit(0).alias("depth")).limit(0)
    while size:
        starts = left.select("FileId", "src").distinct()
        kept = fix(left.join(starts.withColumnRenamed("src", "dst"), ["FileId", "dst"], "left_semi").select("FileId", "src", "dst"))
        before, size, depth = size, kept.count(), depth + 1
        if size == before:
            break
        ended = starts.join(kept, ["FileId", "src"], "left_anti")
        done = done.unionByName(fix(ended.select("FileId", F.col("src").alias("node"), F.lit(depth).alias("depth"))))
        left = kept
    return left, done


def longest_paths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(FileId, node, depth, in_cycle) over a directed graph.

    ``in_cycle``: the node can reach itself. ``depth``: edges on the longest
    path from the node, 0 without outgoing edges, NULL when a cycle is
    reachable from it.
    """
    into_cycles, depths = peel(edges.select("FileId", "src", "dst").distinct())
    # Turned round, the same step also removes what only leads to cycles, so pairs are built of little else than these.
    core, _ = peel(into_cycles.select("FileId", F.col("dst").alias("src"), F.col("src").alias("dst")))
    cyclic = transitive_closure(core).where(F.col("src") == F.col("dst")).select("FileId", F.col("src").alias("node"), F.lit(True).alias("in_cycle"))
    endless = into_cycles.select("FileId", F.col("src").alias("node"), F.lit(True).alias("_endless")).distinct()
    out = nodes.select("FileId", "node").distinct()
    for found in (depths, endless, cyclic):
        out = out.join(found, ["FileId", "node"], "left")
    return out.select("FileId", "node", F.when(F.col("_endless").isNull(), F.coalesce("depth", F.lit(0))).cast("int").alias("depth"),
                      F.coalesce("in_cycle", F.lit(False)).alias("in_cycle"))


def filter_edges(relationships: DataFrame) -> DataFrame:
    """Directed edges along which an active relationship propagates filters.

    Filters flow from the one side (``ToTable``) to the many side
    (``FromTable``); a one-to-one relationship or a cross-filter direction of
    both ways (``Both`` or ``2``) also lets them flow back.
    """
    r = relationships.where(F.col("IsActive") & F.col("FromTable").isNotNull() & F.col("ToTable").isNotNull())
    both = (F.col("Cardinality") == "1:1") | F.col("CrossFilterDirection").isin("Both", "2")
    fwd = r.select("FileId", F.col("ToTable").alias("src"), F.col("FromTable").alias("dst"))
    back = r.where(both).select("FileId", F.col("FromTable").alias("src"), F.col("ToTable").alias("dst"))
    return fwd.unionByName(back).where(F.col("src") != F.col("dst"))


def filter_reach(model_tables: DataFrame, relationships: DataFrame) -> DataFrame:
    """Per report and table, the other tables its filters reach through
    active relationships (sorted), and how many."""
    closure = transitive_closure(filter_edges(relationships)).where(F.col("src") != F.col("dst"))
    nodes = model_tables.where(F.col("TableName").isNotNull()).select("FileId", F.col("TableName").alias("src")) \
        .unionByName(closure.select("FileId", "src")).distinct()
    reached = closure.groupBy("FileId", "src").agg(F.array_sort(F.collect_set("dst")).alias("reaches"))
    j = nodes.join(reached, ["FileId", "src"], "left")
    reaches = F.coalesce(F.col("reaches"), F.array().cast("array<string>"))
    return j.select("FileId", F.col("src").alias("TableName"), reaches.alias("reaches"),
                    F.size(reaches).cast("long").alias("reach_count"))
