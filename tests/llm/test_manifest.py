"""The Merkle manifest against trees grown in plain Python."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from modelcatalog.llm import manifest as M

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def grow(nodes):
    """The last node, and the digests beside each leaf's path."""
    proofs = [""] * len(nodes)
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = nodes[k // 16 * 16:k // 16 * 16 + 16]
            proofs[i] += "".join(run[:k % 16] + run[k % 16 + 1:])
        nodes, at = [h(*nodes[k:k + 16]) for k in range(0, len(nodes), 16)], [k // 16 for k in at]
    return nodes[0], proofs


def expected(rows, changed):
    leaf = lambda r: h(*["-" if r[f] is None else f"{len(str(r[f]).encode())}:{r[f]}" for f in FIELDS])
    order = lambda s: (s is not None, (s or "").encode())
    groups = {s: sorted((r for r in rows if r["source"] == s), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r))) for s in {r["source"] for r in rows}}
    names = sorted(groups, key=order)
    own = {s: grow([leaf(r) for r in groups[s]]) for s in names}
    root, tails = grow([own[s][0] for s in names])
    return sorted(((r["doc_id"], leaf(r), own[s][0], root, h(p + t), r["doc_id"] not in changed)
                   for s, t in zip(names, tails) for r, p in zip(groups[s], own[s][1])), key=str)


@pytest.mark.parametrize("sizes", [[1], [4200, 1, 16, 17, 257], [1] * 40])
def test_audit(spark, sizes):
    names = [None, "é", "b", "", "~", *[f"s{i}" for i in range(40)]]
    rows = [{"doc_id": 7 * i + 1000 * k, "source": names[k], "lang": None, "n_chars": i, "text": None if i % 50 == 3 else f"Text é {i % 90}"}
            for k, n in enumerate(sizes) for i in range(n)]
    rows += rows[:1] + [{**rows[0], "doc_id": None}]
    changed = {r["doc_id"] for r in rows[5:40:5]}
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    arrived = M.F.when(M.F.col("doc_id").isin(list(changed) or [-1]), M.leaf_digest(text=M.F.lit("other")))
    got = M.audit(docs.select("doc_id", "source", M.leaf_digest().alias("leaf"), arrived.alias("received"))).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got), key=str) == expected(rows, changed)
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_log_is_in_order_of_completion(spark):
    n = 5000
    leaves = spark.range(n).selectExpr("0L AS tree", f"{n}L AS n", "id AS index", "sha2(CAST(id AS STRING), 256) AS digest")
    rows = {(r.level, r["index"]): r.position for part in M.append_log(leaves) for r in part.collect()}
    want = []
    for i in range(n):
        want.append((0, i))
        level = 1
        while level <= M.height(n) and ((i + 1) % 16 ** level == 0 or i == n - 1):
            want.append((level, i // 16 ** level))
            level += 1
    assert sorted(rows, key=rows.get) == want and sorted(rows.values()) == list(range(len(want)))


def test_positions_of_small_trees():
    assert M.position(0, np.arange(17), 17).tolist() == [*range(16), 17]
    assert M.position(1, np.arange(2), 17).tolist() == [16, 18] and M.position(2, np.arange(1), 17).tolist() == [19]
    assert M.height(0) == M.height(1) == 0 and M.height(16) == 1


def test_nothing_to_audit(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, leaf string, received string")
    assert M.audit(empty).count() == 0
