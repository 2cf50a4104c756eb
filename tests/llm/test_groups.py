"""Similarity joins, repeated passages and embeddings against brute force."""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pytest

from modelcatalog.llm.embeddings import link_embeddings
from modelcatalog.llm.jaccard import join_similar, keep_one_of_each
from modelcatalog.llm.substrings import remove_repeated


def smallest_reachable(nodes, edges):
    lowest = {n: n for n in nodes}
    while True:
        before = dict(lowest)
        for a, b in edges:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        if lowest == before:
            return lowest


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_similar_documents(docs, texts, size, percent):
    sets = {i: shingles(t, size) for i, t in texts.items()}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar(docs, size, percent).collect()}
    assert got == {i: (len(s), want[i]) for i, s in sets.items()}


def test_one_of_each_group_stays(docs, texts):
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {64, 65, 66, 67} <= ids and not {68, 71, 72} & ids


def test_rows_that_repeat_an_id_are_judged_by_their_text(spark):
    copied, unique = "a b c d e f g h", "one text that no other row has at all"
    rows = [(1, copied), (2, copied), (2, unique), (3, unique + " but one word"), (None, copied), (4, None), (4, "z")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == set(rows) - {(2, copied)}


@pytest.mark.parametrize("length", [200, 40])
def test_repeated_passages(docs, texts, length):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen: dict[bytes, int] = {}
    for t in raw.values():
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = seen.get(t[i:i + length], 0) + 1
    want = {}
    for doc, t in raw.items():
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        want[doc] = (len(t), int(gone.sum()), int((np.diff(np.r_[False, gone].astype(int)) == 1).sum()),
                     hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeated(docs, length).collect()}
    assert got == want


def test_crowded_anchors_are_dealt_out(docs, texts, monkeypatch):
    want = {r.doc_id: r.kept_sha256 for r in remove_repeated(docs).collect()}
    monkeypatch.setattr("modelcatalog.llm.substrings.GATHERED", 1)
    assert {r.doc_id: r.kept_sha256 for r in remove_repeated(docs).collect()} == want


def test_similar_embeddings(spark, monkeypatch):
    monkeypatch.setattr("modelcatalog.llm.embeddings.BLOCK", 30)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(30, 8))
    vectors = [list(map(float, base[i % 30] + rng.normal(size=8) * 0.25)) for i in range(90)]
    vectors += [vectors[0], vectors[0], [0.0] * 8, None, [], [float("nan")] * 8, [None] * 8, [1.0, 2.0], [2.0, 4.0]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    sound = {i: np.array(v) / np.linalg.norm(v) for i, v in enumerate(vectors)
             if v and None not in v and np.isfinite(v).all() and np.any(v)}
    links = [(a, b) for a, b in combinations(sound, 2) if len(sound[a]) == len(sound[b]) and sound[a] @ sound[b] >= 0.9]
    lowest = smallest_reachable(range(len(vectors)), links)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_embeddings(df).collect()}
    assert got == {i: (sum(i in e for e in links), lowest[i], lowest[i] == i) for i in range(len(vectors))}


def test_different_vectors_under_one_id_stay_apart(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (1, [0.0, 1.0, 0.0]), (2, [1.0, 0.01, 0.0]), (3, [0.0, 1.0, 0.01]), (0, [0.0, 1.0, 0.02])]
    got = link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(0, 2, 0), (1, 1, 1), (1, 2, 0), (2, 1, 1), (3, 2, 0)]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert join_similar(none).count() == remove_repeated(none).count() == keep_one_of_each(none).count() == 0
    assert link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
