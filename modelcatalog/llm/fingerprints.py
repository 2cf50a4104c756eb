"""Bottom-k fingerprints of documents.

A fingerprint holds the k smallest distinct hashes of a text's five-word
shingles. It estimates how much two texts resemble or contain each other and
how many distinct shingles one has; fingerprints of a text's parts merge into
that of their union.

A fingerprint is text: each hash as ten hexadecimal digits, ascending.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelcatalog.llm.common import map_batches, shingle_hashes, shuffle_partitions

SHINGLE_WORDS = 5
KEPT = 128
BITS = 40


def sketch(text: bytes, kept: int = KEPT) -> np.ndarray:
    """The ``kept`` smallest 40-bit shingle hashes, ascending."""
    hashes = shingle_hashes([text], SHINGLE_WORDS)[0][:2 * kept]
    return np.unique(hashes >> np.uint64(64 - BITS))[:kept]


def merge(a: np.ndarray, b: np.ndarray, kept: int = KEPT) -> np.ndarray:
    """The sketch of two texts' shingles together."""
    return np.union1d(a, b)[:kept]


def distinct(a: np.ndarray, kept: int = KEPT) -> float:
    """Estimated number of distinct shingles; exact below ``kept``."""
    return float(len(a)) if len(a) < kept else (kept - 1) * 2.0 ** BITS / float(a[-1] + np.uint64(1))


def resemblance(a: np.ndarray, b: np.ndarray, kept: int = KEPT) -> float:
    """Estimated shared part of both texts' shingles; two texts without words are alike."""
    union = merge(a, b, kept)
    if not len(union):
        return 1.0
    common = np.intersect1d(a, b, assume_unique=True)
    return np.searchsorted(common, union[-1], side="right") / len(union)


def containment(a: np.ndarray, b: np.ndarray, kept: int = KEPT) -> float:
    """Estimated part of the first text's shingles that the second has too."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b, kept) * distinct(merge(a, b, kept), kept) / distinct(a, kept))


def to_text(a: np.ndarray) -> str:
    return a.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - BITS // 8:].tobytes().hex()


def from_text(text: str) -> np.ndarray:
    out = np.zeros((len(text) * 4 // BITS, 8), np.uint8)
    out[:, 8 - BITS // 8:] = np.frombuffer(bytes.fromhex(text), np.uint8).reshape(-1, BITS // 8)
    return out.reshape(-1).view(">u8").astype(np.uint64)


def beside_next(docs: DataFrame) -> DataFrame:
    """Rows (bucket, border, doc_id, text), sorted so that each document's next follows it.

    Next means descending doc_id; after the last comes the first. Buckets are
    ranges of doc_id; the first document of each bucket is sent to the bucket
    before it as well, marked ``border``.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")) \
        .where(F.col("doc_id").isNotNull())
    n = shuffle_partitions(docs)
    bounds = sorted(set(rows.select("doc_id").approxQuantile("doc_id", [i / n for i in range(1, n)], 0.1 / n) or []))
    edges = F.array(*[F.lit(int(b)) for b in bounds]).cast("array<bigint>")
    rows = rows.withColumn("bucket", F.size(F.filter(edges, lambda e: e < F.col("doc_id"))))
    first = {r.bucket: r.top for r in rows.groupBy("bucket").agg(F.max("doc_id").alias("top")).collect()}
    order = sorted(first, reverse=True)
    before = {b: order[k - 1] for k, b in enumerate(order)}  # the top bucket follows the lowest
    table = docs.sparkSession.createDataFrame([(b, first[b], before[b]) for b in order],
                                              "bucket int, doc_id long, _to int")
    rows = rows.join(F.broadcast(table), ["bucket", "doc_id"], "left")  # the table has a row for each bucket
    places = F.array(F.struct(F.col("bucket"), F.lit(False).alias("border")),
                     F.struct(F.col("_to").alias("bucket"), F.lit(True).alias("border")))
    return rows.select(F.explode(F.filter(places, lambda p: p.bucket.isNotNull())).alias("_p"), "doc_id", "text") \
        .select("_p.bucket", "_p.border", "doc_id", "text").repartition(n, "bucket") \
        .sortWithinPartitions("bucket", "border", F.desc("doc_id"), "text")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, its edited form, and compare it with that and the next document.

    The edited text has its last third replaced by as many of the first
    characters of the next document in descending doc_id. Needs ``doc_id`` and
    ``text``; other columns are ignored, rows without id left out. A null text
    is empty. Rows that repeat an id follow each other by text. An empty table
    gives an empty result.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next.
    """

    def row(doc_id, text, own, following, other):
        cut = len(text) - len(text) // 3
        edited = text[:cut] + following[:len(text) - cut]
        raw = edited.encode()
        changed = own if edited == text else sketch(raw)
        return (doc_id, len(text), hashlib.sha256(raw).hexdigest(), to_text(own), to_text(changed),
                resemblance(own, changed), resemblance(own, other))

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def step(batches):
        waiting, ended = None, None  # the last document, whose next is to come
        for b in batches:
            rows = []
            for bucket, border, doc_id, text in zip(b["bucket"].to_pylist(), b["border"].to_pylist(),
                                                    b["doc_id"].to_pylist(), b["text"]):
                if border and ended == bucket:
                    continue  # a repeated id at the border
                text = text.as_py()
                own = sketch(text.encode())
                if waiting:
                    rows.append(row(*waiting, text, own))
                ended = bucket if border else None
                waiting = None if border else (doc_id, text, own)
            yield dict(zip(names, zip(*rows) if rows else [[]] * 7))

    return map_batches(beside_next(docs), step, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                                "edited_fingerprint string, near_edited double, near_next double")
