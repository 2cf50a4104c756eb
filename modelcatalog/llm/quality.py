"""Rank documents by quality from preference pairs (Bradley-Terry).

The chance that one document is preferred to another is the logistic function
of the difference of their scores. Scores are linear in features of the whole
text; the weights minimise the logistic loss on pairs of an accepted and a
rejected document, which hold every labelled document. A document passes if its score reaches the quantile below
which labelled documents are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelcatalog.llm.common import map_batches, stage, utf8
from modelcatalog.operators.numbering import dense_index

#: A score of this much or more passes.
PASS = 0.7

#: Kinds of bytes: each ASCII sign by itself, control characters, digits, capitals, small letters, others.
KINDS = np.array([0 if b < 32 else 1 if 48 <= b < 58 else 2 if 65 <= b < 91 else 3 if 97 <= b < 123 else 4 if b > 126
                  else b - 27 for b in range(256)])
N_KINDS = int(KINDS.max()) + 1


def features(text: bytes) -> np.ndarray:
    """What share of the text each kind of byte has, and how long and repetitive words and lines are."""
    counts = np.bincount(KINDS, np.bincount(np.frombuffer(text, np.uint8), minlength=256), N_KINDS)
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    return np.concatenate([np.sqrt(counts / max(1, len(text))), [
        len(set(words)) / n, len(set(lines)) / len(lines), min(len(text) / n, 50) / 10,
        np.log1p(len(words)) / 10, np.log1p(len(text) / len(lines)) / 10, float(not words)]]).astype(np.float32)


def document_features(docs: DataFrame) -> DataFrame:
    """(doc_id, features) of every document, written once as learning and scoring both read them."""
    def step(batches):
        for b in batches:
            yield {"doc_id": b["doc_id"], "features": [features(t) for t in utf8(b["text"])]}

    return stage(map_batches(docs.select(F.col("doc_id").cast("long"), "text"), step, "doc_id long, features array<float>"), "features")


def matrix(column: pa.Array) -> np.ndarray:
    """A row for each list of numbers."""
    return np.asarray(column.flatten(), float).reshape(len(column), -1)


def preference_pairs(known: DataFrame, good: int, bad: int) -> DataFrame:
    """Differences of the features of accepted and rejected documents.

    The documents of each label are numbered in an order that a hash decides.
    Every document of the more frequent label meets one of the other, whose
    documents take turns, so each labelled document is in a pair.
    """
    numbered = dense_index(known, [F.col("label"), F.xxhash64("doc_id"), F.col("doc_id")], "at", start=0)
    turn = F.pmod(F.col("at") - F.when(F.col("label") == 1, bad).otherwise(0), F.lit(min(good, bad))).alias("turn")
    up, down = (numbered.where(F.col("label") == label).select(turn, F.col("features").alias(name)) for label, name in ((1, "up"), (0, "down")))
    return stage(up.join(down, "turn").select(F.zip_with("up", "down", lambda x, y: x - y).alias("difference")), "pairs")


def preference_weights(pairs: DataFrame, ridge: float = 1e-3) -> np.ndarray:
    """Bradley-Terry weights: logistic loss on differences of features, by Newton steps.

    Tasks add up slope and curvature over their pairs; only these sums are collected.
    """
    n = len(features(b""))
    weights = np.zeros(n)
    for _ in range(25):
        def step(batches, weights=weights):
            count, slope, bend = 0, np.zeros(n), np.zeros((n, n))
            for b in batches:
                d = matrix(b["difference"])
                lost = 1 / (1 + np.exp(np.clip(d @ weights, -30, 30)))
                count, slope, bend = count + len(d), slope + d.T @ lost, bend + (d * (lost * (1 - lost))[:, None]).T @ d
            yield {"count": [count], "slope": [slope], "bend": [bend.ravel()]}

        sums = map_batches(pairs, step, "count long, slope array<double>, bend array<double>").toArrow().combine_chunks()
        count = sum(sums["count"].to_pylist())
        slope, bend = (matrix(sums[c].combine_chunks()).sum(0) / count for c in ("slope", "bend"))
        move = np.linalg.solve(bend.reshape(n, n) + ridge * np.eye(n), slope - ridge * weights)
        weights = weights + move
        if np.abs(move).max() < 1e-6:
            break
    return weights


@dataclass(frozen=True)
class Ranking:
    """Weights of the features, the raw score from which documents pass, and the scale of raw scores."""
    weights: np.ndarray
    cut: float
    spread: float

    def raw(self, texts: list[bytes]) -> np.ndarray:
        return self.of_features(np.array([features(t) for t in texts], float).reshape(len(texts), len(self.weights)))

    def of_features(self, rows: np.ndarray) -> np.ndarray:
        return (rows * self.weights).sum(1)  # unlike a matrix product the same for a row in any batch

    def score(self, raw: np.ndarray) -> np.ndarray:
        """From 0 to 1, ``PASS`` or more exactly where the raw score passes."""
        x = np.clip((raw - self.cut) / self.spread, -30, 30) + np.log(PASS / (1 - PASS))
        value = 1 / (1 + np.exp(-x))
        return np.where(raw >= self.cut, np.maximum(value, PASS), np.minimum(value, np.nextafter(PASS, 0)))


def learn_ranking(found: DataFrame, labels: DataFrame, held_out: Column | None = None, label: str = "quality") -> Ranking:
    """Fit the preference model to all labelled documents of :func:`document_features`.

    Labels of rows where ``held_out`` is true, and null labels, are never used.
    """
    learn = F.lit(True) if held_out is None else ~F.coalesce(held_out, F.lit(True))
    marks = labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1) & learn)
    known = stage(found.join(marks, "doc_id"), "labelled")
    total, good = known.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < good < total:
        return Ranking(np.zeros(len(features(b""))), 0.0, 1.0)
    bad = total - good
    ranking = Ranking(preference_weights(preference_pairs(known, good, bad)), 0.0, 1.0)

    def step(batches):
        for b in batches:
            yield {"raw": ranking.of_features(matrix(b["features"]))}

    # As many pass as were accepted: the cut lies between the scores of these two ranks.
    ranks = F.percentile_approx("raw", [(bad - 0.5) / total, (bad + 0.5) / total], 100_000)
    (below, above), spread = map_batches(known.select("features"), step, "raw double").agg(ranks, F.stddev_pop("raw")).first()
    return Ranking(ranking.weights, above - (above - below) * bad / total, spread / 2 or 1.0)


def rank_quality(docs: DataFrame, labels: DataFrame, held_out: Column, label: str = "quality") -> DataFrame:
    """Score each document from its whole text.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and the
    ``label`` column with 1 for accepted; other columns are ignored. Labels of
    rows where ``held_out`` (a condition on doc_id) is true are never used;
    null labels neither. Without labels of both kinds every document passes.
    A null text is empty; equal texts have equal scores. An empty table gives
    an empty result.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from ``PASS``).
    """
    found = document_features(docs)
    ranking = learn_ranking(found, labels, held_out, label)

    def step(batches):
        for b in batches:
            raw = ranking.of_features(matrix(b["features"]))
            yield {"doc_id": b["doc_id"], "score": ranking.score(raw), "predicted": (raw >= ranking.cut).astype(np.int32)}

    scored = map_batches(found, step, "doc_id long, score double, predicted int")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def keep_good(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """The documents that pass, with all their columns; learns from all labels."""
    ranking = learn_ranking(document_features(docs), labels, label=label)

    def run(batches):
        for b in batches:
            passed = ranking.raw(utf8(b.column("text"))) >= ranking.cut
            yield b.filter(pa.array(passed))

    return docs.mapInArrow(run, docs.schema)
