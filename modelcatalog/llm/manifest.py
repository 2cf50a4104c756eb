"""A Merkle manifest of a dataset, kept as an append log of tree nodes.

Every document is a leaf. Each source has a tree of its own, in which sixteen
consecutive nodes become one until one is left; the sources' last nodes grow
into one root the same way. Who knows the root can check a single document with
the digests beside its path, without the rest of the dataset.

The log lists each tree's nodes in the order in which they are completed
(postorder). How many nodes lie before a given one follows from subtree sizes
alone, so its place needs no search. Builders take aligned runs of leaves, whose
subtrees are unbroken stretches of the log; a builder therefore works without
the others, and so does the reader that collects proofs from such a stretch.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelcatalog.llm.common import stage
from modelcatalog.operators.numbering import dense_index

#: Nodes that become one.
WIDTH = 16
#: Levels that one builder adds, so it takes at most WIDTH ** LEVELS nodes.
LEVELS = 3
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
LOG = "tree long, n long, level int, index long, position long, digest string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(**changed: Column) -> Column:
    """A document's digest: the SHA-256 of its fields, each after its length in bytes.

    ``changed`` gives some fields other values, such as those of a copy that has
    arrived. A null field counts as ``-``.
    """
    values = [changed.get(f, F.col(f)).cast("string") for f in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def height(n: int) -> int:
    """Levels above the leaves of a tree with ``n`` of them."""
    levels = 0
    while WIDTH ** levels < n:
        levels += 1
    return levels


def position(level: int, index: np.ndarray, n: int) -> np.ndarray:
    """Places in the log of a tree with ``n`` leaves of the nodes ``index`` of a level."""
    first = index * WIDTH ** level
    end = np.minimum(first + WIDTH ** level, n)
    inside = sum(-(-end // WIDTH ** k) for k in range(level + 1))
    before = sum(first // WIDTH ** k for k in range(level + 1, height(n) + 1))
    return inside + before - 1


def _build(base: int):
    def build(key, table):
        tree, block = (k.as_py() for k in key)
        table = table.sort_by("index")
        n, nodes = table["n"][0].as_py(), table["digest"].to_pylist()
        out = {name: [] for name in ["level", "index", "position", "digest"]}
        for level in range(base, min(base + LEVELS, height(n)) + 1):
            if level > base:
                nodes = [digest("".join(nodes[i:i + WIDTH])) for i in range(0, len(nodes), WIDTH)]
            index = block * WIDTH ** (LEVELS - level + base) + np.arange(len(nodes))
            out["level"].append(np.full(len(nodes), level, np.int32))
            out["index"].append(index)
            out["position"].append(position(level, index, n))
            out["digest"] += nodes
        places = np.concatenate(out["position"])
        order = np.argsort(places)
        columns = [np.full(len(places), tree), np.full(len(places), n), np.concatenate(out["level"])[order],
                   np.concatenate(out["index"])[order], places[order], np.array(out["digest"], object)[order]]
        return pa.table(dict(zip(["tree", "n", "level", "index", "position", "digest"], map(pa.array, columns))))
    return build


def append_log(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of every tree, one part for each ``LEVELS`` levels, lowest first.

    ``leaves``: tree, n (leaves of the tree), index (from 0) and digest. Each
    part holds its lowest level again, as the leaves of its builders.
    """
    tallest = height(leaves.agg(F.max("n")).first()[0] or 0)
    parts, nodes = [], leaves
    for base in range(0, max(tallest, 1), LEVELS):
        blocks = nodes.select("tree", "n", "index", "digest", F.expr(f"index div {WIDTH ** LEVELS}").alias("block"))
        parts.append(stage(blocks.groupBy("tree", "block").applyInArrow(_build(base), LOG), f"log-{base}"))
        nodes = parts[-1].where(F.col("level") == base + LEVELS)
    return parts


def tops(parts: list[DataFrame]) -> DataFrame:
    """(tree, digest): the one node each tree ends in."""
    heights = F.when(F.col("n") <= 1, 0)
    for k in range(1, LEVELS * len(parts) + 1):
        heights = heights.when(F.col("n") <= F.lit(float(WIDTH ** k)), k)
    found = reduce(DataFrame.unionByName, [p.where(F.col("level") == heights) for p in parts])
    return found.select("tree", "digest").distinct()  # a part repeats the top of the one below


def _proofs(table: pa.Table, base: int):
    """Index and proof of the lowest nodes of a stretch of the log, one after the other."""
    nodes = dict(zip(table["position"].to_pylist(), table["digest"].to_pylist()))
    n = max(table["n"].to_pylist())
    lowest = table["level"].to_numpy() == base
    first, last = (int(f(table["index"].to_numpy()[lowest])) for f in (np.min, np.max))
    top = min(base + LEVELS, height(n))
    above = {first // WIDTH ** (top - base): nodes.get(-1, "")}
    for level in range(top - 1, base - 1, -1):
        low, high = (x // WIDTH ** (level - base) for x in (first, last))
        below = {}
        for start in range(low, high + 1, WIDTH):
            beside = "".join(nodes[p] for p in position(level, np.arange(start, min(start + WIDTH, high + 1)), n).tolist())
            rest = above[start // WIDTH]
            for k in range(len(beside) // 64):
                proof = beside[:64 * k] + beside[64 * k + 64:] + rest
                if level == base:
                    yield start + k, proof
                else:
                    below[start + k] = proof
        above = below
    if top == base:
        yield first, above[first]


def _with_above(part: DataFrame, above: DataFrame, base: int) -> DataFrame:
    """The part's nodes by builder, and the proof of each builder's last node as position -1."""
    block = F.expr(f"shiftright(index, CAST({WIDTH.bit_length() - 1} * ({base + LEVELS} - level) AS INT))")
    nodes = part.select("tree", block.alias("block"), "n", "level", "index", "position", "digest")
    return nodes.unionByName(above.select("tree", F.col("index").alias("block"), F.lit(0).cast("long").alias("n"), F.lit(-1).alias("level"),
                                          F.lit(-1).cast("long").alias("index"), F.lit(-1).cast("long").alias("position"), F.col("proof").alias("digest")))


def _proof_rows(tree: list[int], index: list[int], proof: list[str]) -> pa.Table:
    return pa.table([pa.array(tree, pa.int64()), pa.array(index, pa.int64()), pa.array(proof, pa.string())], names=["tree", "index", "proof"])


def _collect(base: int):
    def collect(key, table):
        found = list(_proofs(table, base))
        return _proof_rows([key[0].as_py()] * len(found), [i for i, _ in found], [p for _, p in found])
    return collect


def proofs_above(parts: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, index, proof) of what stands above the lowest part's builders.

    ``above``: tree, index 0 and the proof of each tree's last node.
    """
    for k in range(len(parts) - 1, 0, -1):
        base = k * LEVELS
        taller = parts[k].select("tree").distinct()
        grown = _with_above(parts[k], above.join(taller, "tree", "left_semi"), base).groupBy("tree", "block") \
            .applyInArrow(_collect(base), "tree long, index long, proof string")
        above = stage(above.join(taller, "tree", "left_anti").select("tree", "index", "proof").unionByName(grown), f"proofs-{base}")
    return above


def fold(node: str, proof: str, path: list[tuple[int, int]]) -> str:
    """The root that ``node`` leads to; ``path``: its index and the leaves of each tree on the way."""
    at = 0
    for index, n in path:
        while n > 1:
            beside = min(WIDTH, n - index // WIDTH * WIDTH) - 1
            own = at + 64 * (index % WIDTH)
            node = digest(proof[at:own] + node + proof[own:at + 64 * beside])
            at, index, n = at + 64 * beside, index // WIDTH, -(-n // WIDTH)
    return node


def audit(leaves: DataFrame) -> DataFrame:
    """Grow the manifest of ``leaves`` and check what has arrived against its root.

    Needs doc_id, source, ``leaf`` (the document's :func:`leaf_digest`) and
    ``received``, the digest of the copy to check, null where the document itself
    stands for it. Documents follow their ids within a source, sources follow
    their names' bytes; null comes first in both. Rows that repeat an id are
    leaves each. An empty table gives an empty result.

    Returns doc_id, leaf, subroot (its source's last node), root, proof_sha256
    (of the digests beside its path, lowest first), folded_root (what the copy
    and that proof lead to) and verified, whether that is the root.
    """
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = dense_index(leaves.select(F.col("doc_id").cast("long"), name.alias("name"), "leaf", "received"),
                       [F.col("name"), F.col("doc_id"), F.col("leaf")], "at", start=0)
    rows = stage(rows, "leaves")
    sources = dense_index(rows.groupBy("name").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")), [F.col("name")], "tree", start=0)
    sources = stage(sources.select("name", "first", "n", F.col("tree").cast("long").alias("tree")), "sources")
    trees = sources.count()
    rows = rows.join(sources, "name").select("tree", "n", (F.col("at") - F.col("first")).alias("index"), "doc_id", F.col("leaf").alias("digest"), "received")

    log = append_log(rows)
    subroots = tops(log)
    crown = append_log(subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(trees).cast("long").alias("n"), F.col("tree").alias("index"), "digest"))
    root = tops(crown).first()
    start = leaves.sparkSession.createDataFrame([(0, 0, "")] if root else [], "tree long, index long, proof string")

    def of_sources(key, table):
        found = list(_proofs(table, 0))
        return _proof_rows([i for i, _ in found], [0] * len(found), [p for _, p in found])

    above = _with_above(crown[0], proofs_above(crown, start), 0).groupBy("tree", "block").applyInArrow(of_sources, "tree long, index long, proof string")
    above = proofs_above(log, stage(above, "source-proofs"))

    def check(key, documents, nodes):
        tree = key[0].as_py()
        by_index = dict(zip(documents["index"].to_pylist(), zip(*(documents[c].to_pylist() for c in ["doc_id", "digest", "received", "n"]))))
        out = []
        for i, proof in _proofs(nodes, 0):
            doc_id, leaf, received, n = by_index[i]
            out.append((tree, doc_id, leaf, digest(proof), fold(received or leaf, proof, [(i, n), (tree, trees)])))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), [pa.int64(), pa.int64(), *[pa.string()] * 3])],
                        names=["tree", "doc_id", "leaf", "proof_sha256", "folded_root"])

    own = rows.withColumn("block", F.expr(f"index div {WIDTH ** LEVELS}")).groupBy("tree", "block")
    checked = own.cogroup(_with_above(log[0], above, 0).groupBy("tree", "block")) \
        .applyInArrow(check, "tree long, doc_id long, leaf string, proof_sha256 string, folded_root string")
    known = F.lit(root.digest if root else None).cast("string")
    return checked.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree").select(
        "doc_id", "leaf", "subroot", known.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == known).alias("verified"))
