"""Approximate answers over the whole catalog in bounded memory.

Distinct counts use HyperLogLog++, quantiles Spark's mergeable percentile
sketch, near-duplicate models MinHash with banded locality-sensitive
hashing, and the audit sample a seeded hash, so results do not depend on
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HASH_RANGE = float(1 << 53)


def approx_distinct_columns(columns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct (TableName, ColumnName) pairs.

    HyperLogLog++ with relative standard deviation ``rsd``; 1% keeps the
    estimate within 5% with overwhelming probability.
    """
    c = columns.where(F.col("TableName").isNotNull() & F.col("ColumnName").isNotNull())
    return c.agg(F.approx_count_distinct(F.struct("TableName", "ColumnName"), rsd)
                 .cast("double").alias("approx_pairs"))


def row_count_quantiles(model_tables: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of recorded row counts;
    rank error at most 1/``accuracy`` of the rows, values taken from the data."""
    q = model_tables.where(F.col("TableRowCount").isNotNull()).agg(
        F.percentile_approx("TableRowCount", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select(*[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def frequent_table_names(model_tables: DataFrame, support: float = 0.01) -> DataFrame:
    """Table names held by at least ``support`` of all named table rows, with
    their row counts.

    Counting is one hash aggregation that combines on the map side, so each
    task ships one partial count per name it saw; the total comes from the
    same aggregated rows.
    """
    counts = model_tables.where(F.col("TableName").isNotNull()).groupBy("TableName") \
        .agg(F.count(F.lit(1)).alias("approx_rows"))
    total = counts.agg(F.sum("approx_rows").alias("_n"))
    return counts.join(F.broadcast(total), how="cross") \
        .where(F.col("approx_rows") >= F.col("_n") * F.lit(support)) \
        .select("TableName", F.col("approx_rows").cast("long"))


def audit_sample(rows: DataFrame, key: str, seed: int, fraction: float = 0.01) -> DataFrame:
    """Each row kept independently with probability ``fraction``, decided by a
    seeded 64-bit hash of its unique ``key``: reproducible for a seed whatever
    the partitioning, different between seeds."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    u = F.shiftrightunsigned(h, 11).cast("double") / F.lit(HASH_RANGE)
    return rows.where(u < F.lit(fraction))


def minhash_signatures(sets: DataFrame, num_hashes: int) -> DataFrame:
    """(FileId, sig array<long>) with ``num_hashes`` MinHash values per set.

    ``sets``: FileId, element (a hashable column). Each hash is a seeded
    xxhash64 of the element; per file the minimum of each is kept with a
    partial (map-side) aggregation.
    """
    hashed = sets.select("FileId", *[F.xxhash64(F.lit(i), F.col("element")).alias(f"h{i}")
                                     for i in range(num_hashes)])
    agg = hashed.groupBy("FileId").agg(*[F.min(f"h{i}").alias(f"h{i}") for i in range(num_hashes)])
    return agg.select("FileId", F.array(*[F.col(f"h{i}") for i in range(num_hashes)]).alias("sig"))


def set_groups(elems: DataFrame) -> DataFrame:
    """(FileId, set_id, _size): files grouped by identical element sets.

    The set fingerprint is order-independent and built with map-side
    aggregation: the element count and the sums of two independent 64-bit
    hashes of the elements. ``set_id`` is the smallest FileId of the group.
    """
    fp = elems.groupBy("FileId").agg(
        F.count(F.lit(1)).alias("_size"),
        F.sum(F.xxhash64(F.lit(101), "element").cast("decimal(38,0)")).alias("_s1"),
        F.sum(F.xxhash64(F.lit(202), "element").cast("decimal(38,0)")).alias("_s2"))
    reps = fp.groupBy("_size", "_s1", "_s2").agg(F.min("FileId").alias("set_id"))
    return fp.join(reps, ["_size", "_s1", "_s2"]).select("FileId", "set_id", "_size")


def similar_models(columns: DataFrame, threshold: float = 0.9, bands: int = 20, rows: int = 5) -> DataFrame:
    """Pairs of reports whose (TableName, ColumnName) sets have Jaccard
    similarity of at least ``threshold``, with their exact similarity.

    Reports with identical sets are grouped first: their pairs have
    similarity 1 and are paired once, directly. Candidates between distinct
    sets come from banded MinHash over one representative per set: two sets
    become candidates when all ``rows`` hashes of any of ``bands`` bands
    agree, which for similarity 0.9 happens with probability
    1 - (1 - 0.9^5)^20 > 0.99999, and only pairs whose set sizes allow the
    threshold are kept. Every candidate's similarity is then computed
    exactly, so no pair below ``threshold`` is returned.
    """
    elems = columns.where(F.col("TableName").isNotNull() & F.col("ColumnName").isNotNull()) \
        .select("FileId", "TableName", "ColumnName").distinct()
    elems = elems.withColumn("element", F.xxhash64("TableName", "ColumnName"))
    groups = set_groups(elems.select("FileId", "element"))
    rep_elems = elems.join(groups.where(F.col("FileId") == F.col("set_id")).select("FileId"), "FileId", "left_semi")
    sizes = groups.where(F.col("FileId") == F.col("set_id")).select("FileId", "_size")
    sig = minhash_signatures(rep_elems.select("FileId", "element"), bands * rows).join(sizes, "FileId")
    banded = sig.select("FileId", "_size", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(F.slice(F.col("sig"), b * rows + 1, rows)))).alias("band", "bucket"))
    a = banded.select(F.col("FileId").alias("A"), F.col("_size").alias("_sa"), "band", "bucket")
    b = banded.select(F.col("FileId").alias("B"), F.col("_size").alias("_sb"), "band", "bucket")
    cand = a.join(b, ["band", "bucket"]).where(
        (F.col("A") < F.col("B"))
        & (F.least("_sa", "_sb") >= F.greatest("_sa", "_sb") * F.lit(threshold))).select("A", "B").distinct()
    ea = rep_elems.select(F.col("FileId").alias("A"), "TableName", "ColumnName")
    eb = rep_elems.select(F.col("FileId").alias("B"), "TableName", "ColumnName")
    inter = cand.join(ea, "A").join(eb, ["B", "TableName", "ColumnName"]) \
        .groupBy("A", "B").agg(F.count(F.lit(1)).alias("_inter"))
    sa = sizes.select(F.col("FileId").alias("A"), F.col("_size").alias("_sa"))
    sb = sizes.select(F.col("FileId").alias("B"), F.col("_size").alias("_sb"))
    sim = F.col("_inter") / (F.col("_sa") + F.col("_sb") - F.col("_inter"))
    set_pairs = inter.join(sa, "A").join(sb, "B").select("A", "B", sim.alias("similarity")) \
        .where(F.col("similarity") >= F.lit(threshold))
    ma = groups.select(F.col("set_id").alias("A"), F.col("FileId").alias("FileId_a"))
    mb = groups.select(F.col("set_id").alias("B"), F.col("FileId").alias("FileId_b"))
    between = set_pairs.join(ma, "A").join(mb, "B").select(
        F.least("FileId_a", "FileId_b").alias("FileId_a"), F.greatest("FileId_a", "FileId_b").alias("FileId_b"),
        "similarity")
    within = ma.join(mb.withColumnRenamed("B", "A"), "A").where(F.col("FileId_a") < F.col("FileId_b")) \
        .select("FileId_a", "FileId_b", F.lit(1.0).alias("similarity"))
    return between.unionByName(within).select(F.col("FileId_a").cast("int"), F.col("FileId_b").cast("int"),
                                              "similarity")
