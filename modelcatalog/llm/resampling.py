"""Draw documents that resemble a target text collection (importance resampling).

Words and short runs of words are hashed to buckets. A bucket that the target
fills more than the corpus adds to a document's weight, one it fills less takes
from it. Noise of the Gumbel distribution on top of the weights turns "the
highest scores" into a draw without replacement in proportion to them.

A line break separates words, so a text's features are those of its lines, and
the runs that go across line ends. Web text repeats lines very often: the
features of each distinct line are counted once and multiplied by how often the
line occurs, and only the few runs across lines are counted document by document.
"""

from __future__ import annotations

import math
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelcatalog.llm.common import map_batches, stage, utf8
from modelcatalog.operators.numbering import dense_index

#: Words in UTF-8 with A-Z made small: ASCII digits and letters, and all other characters.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def _words(line: bytes) -> list[bytes]:
    return _WORD.findall(line.lower())  # of bytes, this changes A-Z only


def _inside(words: list[bytes], longest: int, buckets: int) -> np.ndarray:
    """Buckets of all runs of up to ``longest`` words."""
    runs = words if longest == 1 else \
        [b" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
    return np.fromiter(map(crc32, runs), np.int64, len(runs)) % buckets


def _across(lines: list[list[bytes]], longest: int, buckets: int) -> np.ndarray:
    """Buckets of the runs that go across at least one line end."""
    words, line = [], []
    for i, own in enumerate(lines):
        edge = longest - 1
        near = own if len(own) <= 2 * edge else [*own[:edge], None, *own[-edge:]]  # no run reaches over what is left out
        words += near
        line += [i] * len(near)
    runs = [b" ".join(run) for k in range(2, longest + 1) for i in range(len(words) - k + 1)
            if line[i] != line[i + k - 1] and None not in (run := words[i:i + k])]
    return np.fromiter(map(crc32, runs), np.int64, len(runs)) % buckets


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    def of_lines(batches):
        total = np.zeros(buckets, np.int64)
        for b in batches:
            found = [_inside(_words(line), longest, buckets) for line in utf8(b["line"])]
            times = np.repeat(np.array(b["times"], np.int64), [len(f) for f in found])
            np.add.at(total, np.concatenate([np.zeros(0, np.int64), *found]), times)
        yield {"bucket": np.arange(buckets), "n": total}

    def of_ends(batches):
        total = np.zeros(buckets, np.int64)
        for b in batches:
            for text in utf8(b["text"]):
                np.add.at(total, _across([_words(line) for line in text.split(b"\n")], longest, buckets), 1)
        yield {"bucket": np.arange(buckets), "n": total}

    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("times"))
    parts = map_batches(lines, of_lines, "bucket int, n long")
    if longest > 1:
        parts = parts.unionByName(map_batches(texts.select("text"), of_ends, "bucket int, n long"))
    counts = np.zeros(buckets, np.int64)
    for r in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket
        counts[r.bucket] = r.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target and the corpus."""
    s, t, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log(float((b + 1) * (s + n)) / float((a + 1) * (t + n))))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int, seed: int) -> DataFrame:
    """(doc_id, words, n_features, weight, score) of every document."""
    buckets = len(gains)

    def step(batches):
        for b in batches:
            known: dict[bytes, tuple[list[bytes], int, int, int]] = {}  # lines of this batch
            rows = []
            for doc_id, text in zip(b["doc_id"].to_pylist(), utf8(b["text"])):
                n = weight = count = 0
                lines = []
                for line in text.split(b"\n"):
                    if line not in known:
                        own = _words(line)
                        found = _inside(own, longest, buckets)
                        known[line] = own if longest > 1 else [], len(own), len(found), int(gains[found].sum())
                    own, size, features, gain = known[line]
                    lines.append(own)
                    n, count, weight = n + size, count + features, weight + gain
                if longest > 1:
                    found = _across(lines, longest, buckets)
                    count, weight = count + len(found), weight + int(gains[found].sum())
                drawn = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
                noise = math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))
                rows.append((doc_id, n, count, weight, weight + noise))
            yield dict(zip(["doc_id", "words", "n_features", "weight", "score"], zip(*rows) if rows else [[]] * 5))

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), step,
                       "doc_id long, words long, n_features long, weight long, score long")


def resample(docs: DataFrame, target: DataFrame, longest: int = 2, buckets: int = 10_000, percent: int = 10,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents, preferring those that resemble ``target``.

    Needs ``doc_id`` and ``text`` in ``docs`` and ``text`` in ``target``; other
    columns are ignored. Features are runs of up to ``longest`` words. Documents
    of fewer than ``least_words`` are weighed but never drawn. A null or empty
    text has no features and weight 0. Ties go to the smaller id; rows that
    repeat a document are drawn each, and a null id sorts first. An empty target
    leaves only how common features are; an empty table gives an empty result.

    Returns doc_id, n_features, weight, score and rank: 1, 2, 3... for those
    drawn, by falling score, null for the others.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = stage(weigh(docs, gains, longest, seed), "scored")
    able = scored.where(F.col("words") >= least_words)
    drawn = percent * able.count() // 100
    ranked = dense_index(able, [-F.col("score"), F.col("doc_id")], "rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("long")
    return ranked.withColumn("rank", rank).unionByName(
        scored.where(F.col("words") < least_words).withColumn("rank", F.lit(None).cast("long"))).drop("words")
