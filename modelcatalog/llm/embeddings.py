"""Near-duplicate embeddings by int8 tile products with error bounds.

Equal vectors are compared once. The others are dealt over blocks, and each
pair of blocks is a task's work: the product of the int8 forms, with a bound on
what rounding can have changed, settles nearly all pairs; the rest are computed
again in double precision. A task returns link counts and a spanning forest,
never its list of pairs, so that its output grows with its vectors only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelcatalog.llm.common import stage
from modelcatalog.operators.components import components

BLOCK = 8192
STRIP = 256
#: More than what float32 products of the int8 forms can be off.
ROUNDING = 1e-4


def merge_labels(label: np.ndarray, u: np.ndarray, v: np.ndarray) -> None:
    """Give the ends of each edge (and all they are tied to) their smallest label."""
    while True:
        a, b = label[u], label[v]
        apart = a != b
        if not apart.any():
            return
        u, v, a, b = u[apart], v[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(label, label[label]):
            label[:] = label[label]


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 forms of unit vectors, their scales and the length of what rounding left out."""
    scale = np.abs(unit).max(axis=1) / 127
    q = np.rint(unit / scale[:, None]).astype(np.int8)
    return q, scale, np.linalg.norm(unit - q * scale[:, None], axis=1)


def tile_links(x: np.ndarray, y: np.ndarray | None, wx: np.ndarray, wy: np.ndarray | None, threshold: float):
    """Links between rows of ``x`` and ``y`` (or within ``x``).

    Returns each row's number of linked others, weighted, and its label in a
    forest over the rows of both.
    """
    own = y is None
    x = x / np.linalg.norm(x, axis=1)[:, None]
    y = x if own else y / np.linalg.norm(y, axis=1)[:, None]
    wy = wx if own else wy
    (qx, sx, ex), (qy, sy, ey) = quantise(x), quantise(y)
    fx, fy = qx * sx[:, None].astype(np.float32), (qy * sy[:, None].astype(np.float32)).T.copy()
    count_x, count_y = np.zeros(len(x), np.int64), np.zeros(len(y), np.int64)
    shift = 0 if own else len(x)
    label = np.arange(len(x) + (0 if own else len(y)))
    for at in range(0, len(x), STRIP):
        near = fx[at:at + STRIP] @ fy
        slack = ex[at:at + STRIP].max() + ey.max()
        i, j = np.nonzero(near >= threshold - slack - slack * slack - ROUNDING)
        i += at
        if own:
            i, j = i[i < j], j[i < j]
        if not len(i):
            continue
        off = ex[i] + ey[j] + ex[i] * ey[j] + ROUNDING
        value = near[i - at, j]
        linked = value >= threshold + off
        unsure = np.flatnonzero(~linked & (value >= threshold - off))
        for k in range(0, len(unsure), 1 << 15):
            part = unsure[k:k + (1 << 15)]
            linked[part] = np.einsum("ij,ij->i", x[i[part]], y[j[part]]) >= threshold
        i, j = i[linked], j[linked]
        np.add.at(count_x, i, wy[j])
        np.add.at(count_x if own else count_y, j, wx[i])
        merge_labels(label, i, j + shift)
    return count_x if own else np.concatenate([count_x, count_y]), label


def link_embeddings(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group them by links.

    Needs ``vec_id`` and ``embedding``; other columns are ignored. Vectors that
    are null, empty, zero or hold null or non-finite components link with
    nothing, and so do vectors of different lengths. Rows that repeat an id are
    vectors of their own. An empty table gives an empty result.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable by links) and kept (whether that is itself).
    """
    values = F.col("embedding").cast("array<double>")
    sound = (F.size(values) > 0) & F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) \
        & F.exists(values, lambda v: v != 0)
    rows = stage(vectors.select(F.col("vec_id").cast("long"), F.when(F.coalesce(sound, F.lit(False)),
                                                                     F.transform(values, lambda v: v + 0.0))
                                .alias("embedding")).withColumn(
        "_key", F.when(F.col("embedding").isNotNull(), F.sha2(F.to_json(F.struct("embedding")), 256))), "vectors")
    distinct = rows.where("_key is not null").groupBy("_key", F.size("embedding").alias("dims")).agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("n"), F.first("embedding").alias("embedding"))
    distinct = stage(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct")
    blocks = max(1, -(-distinct.count() // BLOCK))

    def work(table: pa.Table) -> pa.Table:
        a = table["a"][0].as_py()
        x = np.array(table["embedding"].combine_chunks().values).reshape(table.num_rows, -1)
        first = np.array(table["block"]) == a
        ids, n = np.array(table["node"]), np.array(table["n"])
        if first.all():
            if a != table["b"][0].as_py():  # the other block is empty
                return out.empty_table()
            links, label = tile_links(x, None, n, None, threshold)
        elif not first.any():
            return out.empty_table()
        else:
            order = np.concatenate([np.flatnonzero(first), np.flatnonzero(~first)])
            ids, n, k = ids[order], n[order], int(first.sum())
            links, label = tile_links(x[order[:k]], x[order[k:]], n[:k], n[k:], threshold)
        hit = links > 0
        return pa.table([ids[hit], links[hit], ids[label[hit]]], schema=out)

    out = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("tied_to", pa.int64())])
    block = F.pmod(F.xxhash64("_key"), F.lit(blocks)).cast("int")
    tiles = distinct.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) \
        .select("dims", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"),
                "block", "node", "n", "embedding")
    found = stage(tiles.groupBy("dims", "a", "b").applyInArrow(work, "node long, links long, tied_to long"), "links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("node").alias("src"), F.col("tied_to").alias("dst")))
    tied = distinct.select("_key", "node", "vec_id", "n").join(links, "node", "left").join(groups, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    lowest = tied.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    classes = tied.join(lowest, "component") \
        .select("_key", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id")
    return rows.select("vec_id", "_key").join(classes, "_key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))
