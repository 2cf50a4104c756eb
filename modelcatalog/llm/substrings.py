"""Remove long strings that occur more than once in a corpus, byte by byte.

Comparing the strings at every byte position would sort many times the corpus,
so positions are first grouped into runs of possible starts:

1. Every string of ``length`` bytes starts in a run that shares its smallest
   32-byte string (its anchor). Runs whose anchor is unique are done.
2. The rest are named by all bytes that strings of the run cover. Where that
   recurs, the whole run is repeated.
3. Only where runs differ around an equal anchor are the strings of full length
   compared, start by start.

Names are 64-bit hashes of the bytes.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelcatalog.llm.common import CHUNK, map_batches, powers, shuffle_partitions, stage, utf8

GRAM = 32
#: Runs around one anchor that a task compares at once; more are dealt out by the strings themselves.
GATHERED = 50_000
_CODES = np.random.default_rng(11).integers(0, 1 << 64, 256, dtype=np.uint64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_PLACE = np.uint64((1 << 22) - 1)
SPANS = "row long, start long, size int"


def sums(raw: np.ndarray) -> np.ndarray:
    """Running sums from which ``named`` takes the hash of any part."""
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_CODES[raw] * powers(len(raw))[0], out=total[1:])
    return total


def named(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    x = (total[end] - total[start]) * powers(len(total))[1][start]
    x ^= x >> np.uint64(32)
    x *= _MIX
    return x ^ (x >> np.uint64(29))


def runs(data: bytes, sizes: np.ndarray, length: int):
    """Runs of starts with one anchor in texts of ``sizes`` bytes that follow each other in ``data``.

    Returns first start, number of starts, anchor name and name of the covered bytes.
    """
    total = sums(np.frombuffer(data, np.uint8))
    n = len(data) - GRAM + 1
    at = np.arange(n)
    gram = named(total, at, at + GRAM)
    low = (gram & ~_PLACE) | at.astype(np.uint64)
    width, want = 1, length - GRAM + 1
    while 2 * width <= want:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < want:
        low = np.minimum(low[:len(low) - (want - width)], low[want - width:])
    ends = np.cumsum(sizes)
    starts = np.ones(len(low) + length, bool)
    for begin, end in zip(ends - sizes, ends):
        starts[max(begin, end - length + 1):end] = False
    starts = np.flatnonzero(starts[:len(low)])
    if not len(starts):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    anchor = (low[starts] & _PLACE).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    first, count = starts[new], np.diff(np.append(new, len(starts)))
    anchor = anchor[new]
    covered = named(total, first, first + count + length - 1)
    return first, count, gram[anchor], covered ^ ((anchor - first).astype(np.uint64) * _MIX)


def pieces(rows: list[int], texts: list[bytes], length: int):
    """Texts long enough, gathered to about ``CHUNK`` bytes; longer ones in overlapping parts."""
    held: list[tuple[int, int, bytes]] = []
    size = 0
    for row, text in zip(rows, texts):
        for at in range(0, max(0, len(text) - length + 1), CHUNK):
            part = text[at:at + CHUNK + length - 1]
            if held and size + len(part) > 2 * CHUNK:
                yield held
                held, size = [], 0
            held.append((row, at, part))
            size += len(part)
    if held:
        yield held


def anchored(docs: DataFrame, length: int) -> DataFrame:
    """(anchor, name, row, start, size, times) of every run; runs that recur nearby have ``times`` 2.

    Of those only one is sent on for others to meet; all are sent as known
    (``times`` 0), joined where they touch.
    """
    def step(batches):
        for b in batches:
            for held in pieces(b["row"].to_pylist(), utf8(b["text"]), length):
                sizes = np.array([len(p) for _, _, p in held])
                begin = np.cumsum(sizes) - sizes
                first, count, anchor, name = runs(b"".join(p for _, _, p in held), sizes, length)
                size = count + length - 1
                of = np.searchsorted(begin, first, side="right") - 1
                row = np.array([r for r, _, _ in held], np.int64)[of]
                start = first - (begin - np.array([a for _, a, _ in held]))[of]
                order = np.lexsort((name, anchor))
                same = (anchor[order][1:] == anchor[order][:-1]) & (name[order][1:] == name[order][:-1])
                again, repeated = np.zeros(len(first), bool), np.zeros(len(first), bool)
                again[order[1:]] = same
                repeated[order[1:]] |= same
                repeated[order[:-1]] |= same
                known = np.flatnonzero(repeated)
                apart = np.concatenate([[True], (row[known][1:] != row[known][:-1])
                                        | (start[known][1:] > (start + size)[known][:-1])]) if len(known) else known
                lead = np.flatnonzero(apart)
                last = np.append(lead[1:], len(known)) - 1
                k, z = known[lead], known[last] if len(known) else known
                keep = ~again
                yield {"anchor": np.concatenate([anchor[keep], name[k]]).view(np.int64),
                       "name": np.concatenate([name[keep], name[k]]).view(np.int64),
                       "row": np.concatenate([row[keep], row[k]]), "start": np.concatenate([start[keep], start[k]]),
                       "size": np.concatenate([size[keep], (start + size)[z] - start[k]]).astype(np.int32),
                       "times": np.concatenate([1 + repeated[keep], np.zeros(len(k), int)]).astype(np.int32)}

    return map_batches(docs, step, "anchor long, name long, row long, start long, size int, times int")


def judged(found: DataFrame) -> DataFrame:
    """Runs whose anchor recurs, with ``state``: 0 repeated as a whole, 1 to compare, 2 known but to compare with.

    One shuffle, read as a sorted stream; a task holds one batch and one row.
    """
    names = ["anchor", "name", "row", "start", "size", "times"]

    def decide(rows, begun, after):
        """``begun``: (anchor, name, whether the anchor had another name before) ahead of ``rows``."""
        anchor, name, times = rows[0], rows[1], rows[5]
        known = times == 0
        a = np.concatenate([[begun[0]], anchor, [after[0]]])
        n = np.concatenate([[begun[1]], name, [after[1]]])
        start = np.array([begun[0] is not None]), np.array([after[0] is not None])
        a_before = np.concatenate([start[0], np.ones(len(anchor) - 1, bool)]) & (a[1:-1] == a[:-2])
        a_after = np.concatenate([np.ones(len(anchor) - 1, bool), start[1]]) & (a[1:-1] == a[2:])
        n_before, n_after = a_before & (n[1:-1] == n[:-2]), a_after & (n[1:-1] == n[2:])
        group = np.cumsum(~a_before)
        change = np.cumsum(a_before & ~n_before)
        first = np.concatenate([[0], np.flatnonzero(~a_before)])
        base = np.concatenate([[0], change[np.flatnonzero(~a_before)]])
        other = change - base[group] > 0
        if begun[0] is not None:
            other |= (group == 0) & begun[2]
        repeated = (times > 1) | n_before | n_after
        last = ~n_after
        compare = last & (other | a_after) & ~known
        out = []
        for state, which in ((0, known | repeated & (times == 1)), (1, compare & ~repeated), (2, compare & repeated)):
            out.append(np.concatenate([rows[[0, 2, 3, 4]][:, which], np.full((1, which.sum()), state)]))
        return np.concatenate(out, axis=1), (anchor[-1], name[-1], bool(other[-1]))

    def step(batches):
        begun, held = (None, None, False), None
        fields = ["anchor", "row", "start", "size", "state"]
        for b in batches:
            rows = np.array([np.array(b[n], dtype=np.int64) for n in names])
            if held is not None:
                rows = np.concatenate([held, rows], axis=1)
            if rows.shape[1] > 1:
                out, begun = decide(rows[:, :-1], begun, (rows[0, -1], rows[1, -1]))
                yield dict(zip(fields, out))
            held = rows[:, -1:]
        if held is not None and held.shape[1]:
            yield dict(zip(fields, decide(held, begun, (None, None))[0]))

    dealt = found.repartition(shuffle_partitions(found), "anchor").sortWithinPartitions("anchor", "name", "times")
    return map_batches(dealt, step, "anchor long, row long, start long, size int, state int")


def repeated_starts(parts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last start in each part of a string that recurs in any; -1 where none does."""
    sizes = np.array([len(p) for p in parts])
    data = b"".join(parts)
    total = sums(np.frombuffer(data, np.uint8))
    begin = np.cumsum(sizes) - sizes
    count = sizes - length + 1
    of = np.repeat(np.arange(len(parts)), count)
    at = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    name = named(total, begin[of] + at, begin[of] + at + length)
    order = np.argsort(name)
    same = name[order][1:] == name[order][:-1]
    again = np.zeros(len(of), bool)
    again[order[1:]] |= same
    again[order[:-1]] |= same
    low, high = np.full(len(parts), np.iinfo(np.int64).max), np.full(len(parts), -1)
    np.minimum.at(low, of[again], at[again])
    np.maximum.at(high, of[again], at[again])
    return np.where(high < 0, -1, low), high


def compared(parts: DataFrame, length: int) -> DataFrame:
    """Spans of the runs to compare (``anchor``, ``row``, ``start``, ``state``, ``part``) that recur."""
    def spans(rows, part, length):
        low, high = repeated_starts(part, length)
        keep = (high >= 0) & (rows[2] == 1)
        return {"row": rows[0][keep], "start": (rows[1] + low)[keep], "size": (high - low + length)[keep].astype(np.int32)}

    def step(batches):
        held, part, size, last = [], [], 0, None  # whole anchors are compared together
        for b in batches:
            for anchor, row, start, state, data in zip(*[b[n].to_pylist() for n in ("anchor", "row", "start", "state", "part")]):
                if anchor != last and size > CHUNK:
                    yield spans(np.array(held).T, part, length)
                    held, part, size = [], [], 0
                held.append((row, start, state))
                part.append(data)
                size, last = size + len(data), anchor
        if held:
            yield spans(np.array(held).T, part, length)

    crowded = parts.groupBy("anchor").count().where(F.col("count") > GATHERED).select("anchor", F.lit(True).alias("crowded"))
    parts = parts.join(crowded, "anchor", "left")
    gathered = parts.where("crowded is null").drop("crowded").repartition(shuffle_partitions(parts), "anchor") \
        .sortWithinPartitions("anchor")

    def single(batches):
        for b in batches:
            for row, start, state, data in zip(*[b[n].to_pylist() for n in ("row", "start", "state", "part")]):
                at = np.arange(len(data) - length + 1)
                yield {"name": named(sums(np.frombuffer(data, np.uint8)), at, at + length).view(np.int64),
                       "row": np.full(len(at), row), "start": at + start, "state": np.full(len(at), state, np.int32)}

    each = map_batches(parts.where("crowded").drop("crowded"), single, "name long, row long, start long, state int")
    recurring = each.groupBy("name").count().where(F.col("count") > 1).select("name")
    dealt = each.join(recurring, "name").where("state = 1").select("row", "start", F.lit(length).alias("size"))
    return map_batches(gathered, step, SPANS).unionByName(dealt)


def remove_repeated(docs: DataFrame, length: int = 200) -> DataFrame:
    """Take out every byte covered by a string of ``length`` bytes that starts anywhere else too.

    Needs ``doc_id`` and ``text``; other columns are ignored. Texts are UTF-8
    bytes, a null text is empty. All strings are judged on the input, so all
    copies go, overlapping ones too; none crosses documents. Rows that repeat
    an id are documents of their own. An empty table gives an empty result.

    Returns doc_id, n_bytes, n_removed, n_spans (unbroken removed runs),
    kept_sha256 and kept (the remaining bytes; null where all of the text stays).
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("row", F.xxhash64("doc_id", "text"))
    whole = stage(texts.select("doc_id", "row", F.octet_length("text").cast("long").alias("n_bytes"),
                               F.sha2("text", 256).alias("sha")), "texts")
    marks = stage(judged(anchored(texts.select("row", "text"), length)), "runs")
    per_row = marks.groupBy("row").agg(F.collect_list(F.when(
        F.col("state") > 0, F.struct("anchor", "start", "size", "state"))).alias("open"))
    suspects = stage(texts.select("row", "text").join(per_row, "row").dropDuplicates(["row"]), "suspects")
    parts = suspects.select("row", F.col("text").cast("binary").alias("text"), F.explode("open").alias("o")).select(
        "o.anchor", "row", "o.start", "o.state", F.substring("text", F.col("o.start").cast("int") + 1, F.col("o.size")).alias("part"))
    spans = compared(parts, length).unionByName(marks.where("state = 0").select("row", "start", "size"))

    def cut(batches):
        for b in batches:
            out = []
            for row, text, found in zip(b["row"].to_pylist(), utf8(b["text"]), b["spans"]):
                span = np.array([(s["start"], s["start"] + s["size"]) for s in found.as_py()], np.int64)
                edge = np.bincount(span[:, 0], minlength=len(text) + 1) - np.bincount(span[:, 1], minlength=len(text) + 1)
                gone = np.cumsum(edge)[:len(text)] > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                out.append((row, int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()),
                            hashlib.sha256(kept).hexdigest(), kept))
            yield dict(zip(["row", "n_removed", "n_spans", "kept_sha256", "kept"], zip(*out) if out else [[]] * 5))

    listed = spans.groupBy("row").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    done = map_batches(suspects.select("row", "text").join(listed, "row"), cut,
                       "row long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return whole.join(done, "row", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("kept_sha256", "sha").alias("kept_sha256"),
        "kept")
