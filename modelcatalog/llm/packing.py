"""Pack tokenised documents into as few fixed-size sequences as possible.

The plan is made on the histogram of piece lengths, which has at most
``capacity`` entries however many documents there are:

1. lengths above ``capacity * small`` are sorted and cut into groups of equal
   cardinality, each rounded up to its longest member (linear grouping);
2. the fewest sequences for those few sizes come from the configuration
   program, solved by column generation and rounded down;
3. real lengths take the places of the rounded ones, but for the smallest of
   each sequence;
4. what is left and all small pieces go, longest first, where they leave the
   least room (best fit).

Equal lengths are interchangeable, so the plan says "the documents ranked r to
r+n of length l go to sequences s to s+n at offset o", and Spark joins each
piece to it by its rank within its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelcatalog.llm.common import kept, map_batches, stage

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, _task int, _rank long"
#: Distinct words whose ids a worker remembers; beyond it, it starts afresh.
REMEMBERED_WORDS = 700_000
#: What may follow letters without changing how they are cut into tokens.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordEncoder:
    """Token ids of texts for a tokenizer that never joins text across white space.

    Most words recur, so ids are kept by word: little-endian unsigned 32-bit.
    New words are tokenised together, as one text costs far less than as many
    texts as there are words; each word's last token is marked as a word's end.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.ends = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, words: set[str]) -> None:
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
            known[""] = b""
        new = [w for w in words if w not in known]
        # Letters are the same in lower case, and never one token with the marks after them.
        stems = {w: (core.lower() if core.isascii() else core, w[len(core):]) for w in new if (core := w.rstrip(_MARKS)).isalpha()}
        letters = [c for c in {c for c, _ in stems.values()} if c not in known]
        known.update(zip(letters, self._ids_of_letters(letters)))
        others = [w for w in {*(e for _, e in stems.values()), *(w for w in new if w not in stems)} if w not in known]
        for word, e in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            known[word] = np.array(e.ids, "<u4").tobytes()
        for word, (core, end) in stems.items():
            known[word] = known[core] + known[end]

    def _ids_of_letters(self, letters: list[str]) -> list[bytes]:
        """Ids of words of letters only."""
        ids = np.array(self.tokenizer.encode(" ".join(letters), add_special_tokens=False).ids, "<u4")
        upto = [0, *(4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()]
        if len(upto) != len(letters) + 1:  # letters that the tokenizer drops or cuts
            return [self._one(w) for w in letters]
        data = ids.tobytes()
        return [data[a:b] for a, b in zip(upto, upto[1:])]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; the words that are new in any are learned at once."""
        cut = [text.replace("\n", " ").split(" ") for text in texts]
        for start in range(0, len(cut), 64):
            part = cut[start:start + 64]
            self._learn(set().union(*part))
            for k, words in enumerate(part):
                cut[start + k] = b"".join(map(self.known.__getitem__, words))
        return cut

    def _one(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of at most ``capacity`` ids of each document."""

    def step(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, end = kept(tokenizer, lambda: WordEncoder(tokenizer)), np.array([end_id], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for b in batches:
            rows = []
            texts = [text or "" for text in b["text"].to_pylist()]
            for doc_id, ids in zip(b["doc_id"].to_pylist(), encoder.encode_all(texts)):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    n = len(part) // 4
                    rows.append((doc_id, k, at // 4, n, zlib.crc32(part), task, seen[n]))
                    seen[n] += 1
            yield dict(zip(["doc_id", "piece", "start", "length", "ids_crc32", "_task", "_rank"],
                           zip(*rows) if rows else [[]] * 7))

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), step, PIECES, keeps=tokenizer)


def configurations(sizes: list[int], counts: list[int], capacity: int) -> list[tuple[np.ndarray, int]]:
    """Which mixes of ``sizes`` to fill sequences with, and how often each.

    The linear relaxation of the cutting-stock program by column generation,
    rounded down; so some of the ``counts`` may be left over.
    """
    size, need, k = np.array(sizes), np.array(counts, float), len(sizes)
    basis = np.diag(capacity // size).astype(float)
    while True:
        inverse = np.linalg.inv(basis)
        used, price = inverse @ need, inverse.sum(axis=0)
        # The mix worth most at these prices: an unbounded knapsack.
        worth, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(size.min()), capacity + 1):
            fits = size <= room
            gain = np.where(fits, worth[np.maximum(room - size, 0)] + price, -1.0)
            best = int(gain.argmax())
            worth[room], last[room] = (gain[best], best) if gain[best] > worth[room - 1] else (worth[room - 1], -1)
        if worth[capacity] <= 1 + 1e-6:
            break
        column, room = np.zeros(k), capacity
        while room >= size.min():
            if last[room] < 0:
                room -= 1
            else:
                column[last[room]] += 1
                room -= size[last[room]]
        change = inverse @ column
        ratio = np.where(change > 1e-9, np.maximum(used, 0) / np.maximum(change, 1e-9), np.inf)
        basis[:, int(ratio.argmin())] = column
    return [(basis[:, j].round().astype(int), int(used[j] + 1e-6)) for j in range(k) if used[j] >= 1 - 1e-6]


def plan_sequences(histogram: dict[int, int], capacity: int, groups: int = 48,
                   small: float = 0.4) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, count, first sequence, offset) for every piece.

    ``histogram``: number of pieces by length, each from 1 to ``capacity``.
    """
    placed, given, sequences = [], defaultdict(int), 0
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free ids: runs of sequences
    free: list[int] = []                                         # the keys of rooms, ascending

    def put(length, count, first, offset):
        placed.append((length, given[length], count, first, offset))
        given[length] += count

    def offer(room, first, count):
        if room > 0:
            if not rooms[room]:
                insort(free, room)
            rooms[room].append((first, count))

    left = dict(histogram)
    if full := left.pop(capacity, 0):
        put(capacity, full, 0, 0)
        sequences = full
    large = sorted((n for n in left if n > capacity * small), reverse=True)
    total = sum(left[n] for n in large)
    if total:
        quota, members, filled = -(-total // groups), [[]], 0
        for n in large:
            count = left[n]
            while count:
                take = min(count, quota - filled)
                members[-1].append([n, take])
                count, filled = count - take, filled + take
                if filled == quota:
                    members.append([])
                    filled = 0
        members = [m for m in members if m]
        merged: dict[int, list] = {}
        for m in members:  # groups that round to the same length are one size
            merged.setdefault(m[0][0], []).extend(m)
        sizes = list(merged)
        for mix, often in configurations(sizes, [sum(c for _, c in merged[s]) for s in sizes], capacity):
            runs = [(sequences, often, 0)]
            sequences += often
            # The smallest place stays open: best fit fills the room that is really there.
            mix[np.flatnonzero(mix)[-1]] -= 1
            for size, slots in zip(sizes, mix):
                for _ in range(slots):
                    after = []
                    for first, count, offset in runs:
                        while count and merged[size]:
                            entry = merged[size][0]
                            take = min(count, entry[1])
                            put(entry[0], take, first, offset)
                            after.append((first, take, offset + entry[0]))
                            left[entry[0]] -= take
                            entry[1] -= take
                            if not entry[1]:
                                merged[size].pop(0)
                            first, count = first + take, count - take
                        if count:  # the program may offer more places than there are pieces
                            after.append((first, count, offset))
                    runs = after
            for first, count, offset in runs:
                offer(capacity - offset, first, count)
    for n in sorted(left, reverse=True):
        count = left[n]
        while count:
            at = bisect_left(free, n)
            if at < len(free):
                room = free[at]
                first, there = rooms[room].pop()
                if not rooms[room]:
                    free.pop(at)
                take = min(count, there)
                put(n, take, first, capacity - room)
                offer(room - n, first, take)
                offer(room, first + take, there - take) if there > take else None
                count -= take
            else:
                layers = min(capacity // n, count)
                opened = count // layers
                for k in range(layers):
                    put(n, opened, sequences, k * n)
                offer(capacity - n * layers, sequences, opened)
                sequences += opened
                count -= opened * layers
    return placed


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every document's token ids, closed by ``end_id``, in sequences of ``capacity``.

    Needs ``doc_id`` and ``text``; other columns are ignored. A null or empty
    text is the end id alone. Rows that repeat a document are packed each.
    Documents longer than a sequence are cut into full ones and a rest. An
    empty table gives an empty result.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    spark = docs.sparkSession
    pieces = stage(token_pieces(docs, tokenizer, capacity, end_id), "pieces")
    by_task = pieces.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("_n"))
    histogram = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_sequences(histogram, capacity) or [(0, 0, 0, 0, 0)],
                                 "length long, _first long, _count long, _sequence long, offset long")
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_task.select("length", "_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = pieces.join(starts, ["length", "_task"]).withColumn("_at", F.col("_before") + F.col("_rank"))
    # The plan's size depends on the capacity alone.
    return ranked.join(F.broadcast(plan), "length") \
        .where((F.col("_at") >= F.col("_first")) & (F.col("_at") < F.col("_first") + F.col("_count"))) \
        .select("doc_id", "piece", "start", "length", "ids_crc32",
                (F.col("_sequence") + F.col("_at") - F.col("_first")).alias("sequence_id"), "offset")
