"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelcatalog.session import stage as write_stage

#: Characters that separate words: space and the ASCII controls tab to carriage return.
WORD_GAP = r"\x20\x09-\x0D"


#: Rows that a task's Python code holds at once.
ROWS = 2048


def shuffle_partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def word_count(text: Column) -> Column:
    """Number of words (runs of characters other than ``WORD_GAP``); 0 for null."""
    marks = F.regexp_replace(text, f"[{WORD_GAP}]*[^{WORD_GAP}]+[{WORD_GAP}]*", "x")
    return F.when(text.rlike(f"[^{WORD_GAP}]"), F.length(marks)).otherwise(0).cast("long")


#: What this worker keeps from task to task: at most one thing, by name.
_kept: dict[str, object] = {}


def kept(name: str, make: Callable[[], object]) -> object:
    """The thing of that name that an earlier task in this worker made, or a new one."""
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]


def _free(name: str) -> None:
    """Let go of what another operator's tasks left in this worker."""
    if name not in _kept:
        _kept.clear()


#: Bytes that go to a Python worker at once while an intermediate result is written.
BATCH_BYTES = "8m"


def stage(df: DataFrame, name: str) -> DataFrame:
    """:func:`modelcatalog.session.stage` with small Arrow batches, as texts and sets can be long."""
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    before = conf.get(key)
    conf.set(key, BATCH_BYTES)
    try:
        return write_stage(df, name)
    finally:
        conf.set(key, before)


def map_batches(df: DataFrame, step: Callable[[Iterator[dict]], Iterator[dict]], schema: str, keeps: str = "") -> DataFrame:
    """``mapInArrow`` over dicts of columns: Arrow arrays in, array-likes out.

    ``step`` sees one partition's batches in order and may keep bounded state
    between them. ``keeps`` names what it takes from :func:`kept`.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches):
        _free(keeps)
        parts = (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS))
        rows = ({n: b.column(i) for i, n in enumerate(b.schema.names)} for b in parts)
        for out in step(rows):
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes, null as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


#: Bytes hashed at once, few enough for a processor's cache; longer texts are cut at word gaps.
CHUNK = 1 << 17
#: Longer words, in bytes, are hashed one by one: two of them can be made to collide otherwise.
LONG_WORD = 64
_GAP = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]  # capitals count as small letters
_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, 2 * CHUNK)
        _powers["up"] = np.cumprod(np.full(size, _BASE, np.uint64))
        _powers["down"] = np.cumprod(np.full(size, pow(_BASE, -1, 1 << 64), np.uint64))
    return _powers["up"][:n], _powers["down"][:n]


def _hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of each word of ``data``, which ends in a gap."""
    raw = np.frombuffer(data, np.uint8)
    up, down = powers(len(raw))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_CODES[raw] * up, out=total[1:])
    edge = np.flatnonzero(np.diff(np.concatenate([[True], _GAP[raw]])))
    start, end = edge[::2], edge[1::2]
    hashes = (total[end] - total[start]) * down[start]
    hashes ^= hashes >> np.uint64(31)
    for i in np.flatnonzero(end - start > LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(data[start[i]:end[i]].lower())
    return start, hashes


def word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """A 64-bit hash per word of each text, with A-Z read as small letters."""
    out: list[np.ndarray] = []
    at = 0
    while at < len(texts):
        if len(texts[at]) > CHUNK:
            text, parts, done = texts[at], [], 0
            while done < len(text):
                end = done + CHUNK
                while end < len(text) and not _GAP[text[end]]:
                    end += 1
                parts.append(_hash_words(text[done:end] + b" ")[1])
                done = end
            out.append(np.concatenate(parts))
            at += 1
            continue
        upto, size = at, 0
        while upto < len(texts) and size + len(texts[upto]) <= CHUNK:
            size += len(texts[upto]) + 1
            upto += 1
        start, hashes = _hash_words(b" ".join(texts[at:upto]) + b" ")
        ends = np.cumsum([len(t) + 1 for t in texts[at:upto]])
        out += np.split(hashes, np.searchsorted(start, ends[:-1]))
        at = upto
    return out


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def shingle_hashes(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's runs of ``size`` words.

    A text of fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    out = []
    for words in word_hashes(texts):
        if len(words):
            length = min(size, len(words))
            n = len(words) - length + 1
            total = np.full(n, length, np.uint64)
            for i in range(length):
                total ^= words[i:i + n]
                total *= np.uint64(_BASE)
                total ^= total >> np.uint64(29)
            words = distinct_sorted(total)
        out.append(words)
    return out


#: Slots of the filter that ``likely`` spreads; a prime, so that regular ids spread too.
SLOTS = 1_048_573


def likely(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, text) of ``docs`` without most rows whose id isn't in ``ids``.

    For a join that needs few of the texts: the others stay out of its shuffle.
    The filter has a fixed size; the more ids, the more it lets through.
    """
    slot = F.pmod(F.col("doc_id").cast("long"), F.lit(SLOTS))
    wanted = np.zeros(SLOTS, bool)
    wanted[np.array(ids.select(slot.alias("slot")).where("slot is not null").distinct().toArrow()["slot"], np.int64)] = True
    bits = np.packbits(wanted)

    def run(batches):
        open_slots = np.unpackbits(bits, count=SLOTS).astype(bool)
        for b in batches:
            yield b.filter(pa.array(open_slots[np.array(b.column("doc_id"), np.int64) % SLOTS]))

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return rows.mapInArrow(run, "doc_id long, text string")
