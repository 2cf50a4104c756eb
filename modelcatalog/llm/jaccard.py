"""Join documents whose word shingles are alike (set similarity join).

All sets are put in one order of shingles, rarest first. Two sets that reach
the threshold then share a shingle within a short prefix of both, so only
prefixes are joined. Pairs are dropped where their sizes differ too much, where
too little follows the shared shingle, or where 256 parity bits of the sets
show that too many shingles differ. What remains is verified once per pair.

Documents with equal sets form one class. As the result is groups, a pair needs
no look when both classes are already in one group: a first pass ties each
class to a few neighbours per shared shingle, and only pairs across the groups
this yields are joined in full. So a group of thousands of near copies costs
about as many pairs as it has members, and no link between groups is missed.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelcatalog.llm.common import likely, map_batches, shingle_hashes, shuffle_partitions, stage, utf8
from modelcatalog.operators.components import components

#: Shingles whose place in the order follows their frequency; all others come first, by hash.
RANKED = 1 << 16
#: Neighbours that the first pass ties a class to, for each shared shingle.
NEIGHBOURS = 6


def signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def set_id(shingles: np.ndarray) -> int:
    """One 64-bit name for equal sets; 0 for the empty one."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) or 1 if len(shingles) else 0


def set_rows(docs: DataFrame, size: int) -> DataFrame:
    """A row per document with its set's size, name and parity bits; rows of shingles that recur in a batch."""
    def step(batches):
        for b in batches:
            sets = shingle_hashes(utf8(b["text"]), size)
            names = [set_id(s) for s in sets]
            counts = np.array([np.bincount(s >> np.uint64(56), minlength=256) for s in sets]).reshape(-1, 256)
            bits = np.packbits((counts & 1).astype(np.uint8), axis=1).view(np.int64)
            counts = np.minimum(counts, 255).astype(np.uint8)
            apart = {n: s for n, s in zip(names, sets)}
            every = np.sort(np.concatenate([*apart.values(), np.zeros(0, np.uint64)]))
            first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])) if len(every) else every
            times = np.diff(np.append(first, len(every))).astype(np.int64)
            often = signed(every[first[times > 1].astype(np.int64)])
            k = len(often)
            yield {"doc_id": b["doc_id"].to_pylist() + [None] * k, "text_id": b["text_id"].to_pylist() + [None] * k,
                   "n": [len(s) for s in sets] + [0] * k, "class": names + [0] * k,
                   "counts": [c.tobytes() for c in counts] + [None] * k,
                   **{f"b{i}": [*bits[:, i], *[0] * k] for i in range(4)},
                   "shingle": [None] * len(sets) + often.tolist(), "times": [0] * len(sets) + times[times > 1].tolist()}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_id")), step,
                       "doc_id long, text_id long, n long, class long, counts binary, b0 long, b1 long, b2 long, b3 long, shingle long, times long")


def prefixes(docs: DataFrame, frequent: np.ndarray, size: int, percent: int) -> DataFrame:
    """(shingle, class, n, place): the first shingles of each set, enough to meet any partner."""
    order = np.argsort(frequent)
    known, rank = frequent[order], (order + 1).astype(np.int64)

    def step(batches):
        for b in batches:
            out, seen = [], set()
            for s in shingle_hashes(utf8(b["text"]), size):
                if not len(s) or (name := set_id(s)) in seen:
                    continue
                seen.add(name)
                length = len(s) - -(-percent * len(s) // 100) + 1
                if len(known):
                    at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                    common = known[at] == s
                    if common.any():  # the frequent ones last, the most frequent at the very end
                        late = np.flatnonzero(common)
                        s = np.concatenate([s[~common], s[late[np.argsort(-rank[at[late]])]]])
                out.append((signed(s[:length]), name, len(s)))
            lengths = [len(s) for s, _, _ in out]
            yield {"shingle": np.concatenate([*[s for s, _, _ in out], np.zeros(0, np.int64)]),
                   "class": np.repeat(np.array([c for _, c, _ in out], np.int64), lengths),
                   "n": np.repeat(np.array([n for _, _, n in out], np.int32), lengths),
                   "place": np.concatenate([*map(np.arange, lengths), np.zeros(0)]).astype(np.int32)}

    return map_batches(docs.select("text"), step, "shingle long, class long, n int, place int")


def shared_only(rows: DataFrame) -> DataFrame:
    """The prefix rows whose shingle another class has too; one shuffle, read as a sorted stream."""
    names = ["shingle", "class", "n", "place"]

    def step(batches):
        held: list[np.ndarray] = []  # rows of the last shingle, until its next is seen

        def of(rows):
            if not rows.shape[1]:
                return rows
            new = np.concatenate([[True], rows[0, 1:] != rows[0, :-1]])
            again = ~new & (rows[1] == np.concatenate([[0], rows[1, :-1]]))  # a copy from another task
            start = np.flatnonzero(new)
            classes = np.add.reduceat((~again).astype(np.int64), start)
            return rows[:, np.repeat(classes > 1, np.diff(np.append(start, rows.shape[1]))) & ~again]

        last = None
        for b in batches:
            rows = np.array([np.array(b[n], dtype=np.int64) for n in names])
            if not rows.shape[1]:
                continue
            cut = 0 if last is not None and rows[0, -1] == last and rows[0, 0] == last \
                else int(np.searchsorted(rows[0], rows[0, -1]))
            last = rows[0, -1]
            if cut or rows[0, 0] != (held[0][0, 0] if held else None):
                done = np.concatenate([*held, rows[:, :cut]], axis=1)
                yield dict(zip(names, of(done)))
                held = []
            held.append(rows[:, cut:])
        if held:
            yield dict(zip(names, of(np.concatenate(held, axis=1))))

    dealt = rows.repartition(shuffle_partitions(rows), "shingle").sortWithinPartitions("shingle", "class")
    return map_batches(dealt, step, "shingle long, class long, n int, place int")


def possible(a: str, b: str, percent: int) -> Column:
    """Whether two prefix rows of one shingle can belong to a linked pair."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    need = F.ceil((n + m) * percent / F.lit(100 + percent) - 1e-9)
    differ = sum((F.bit_count(F.col(f"{a}.b{i}").bitwiseXOR(F.col(f"{b}.b{i}"))) for i in range(4)), F.lit(0))
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) \
        & (F.least(n - F.col(f"{a}.place"), m - F.col(f"{b}.place")) >= need) & (differ <= n + m - 2 * need)


def verified(pairs: DataFrame, docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (src, dst) of classes whose shared shingles reach the threshold.

    How many shingles each of 256 hash ranges holds tells most other pairs
    apart; only the texts behind what remains are read as whole sets.
    """
    def packed(batches):
        for b in batches:
            sets = shingle_hashes(utf8(b["text"]), size)
            own = [(c, s.tobytes()) for c, s in zip(b["class"].to_pylist(), sets) if set_id(s) == c]
            yield dict(zip(["class", "set"], zip(*own) if own else [[], []]))

    def step(batches):
        for b in batches:
            keep = []
            for x, y in zip(b["x"], b["y"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            keep = np.array(keep, bool)
            yield {"src": np.array(b["src"])[keep], "dst": np.array(b["dst"])[keep]}

    def alike(batches):
        for b in batches:
            x, y = (np.frombuffer(b"".join(b[c].to_pylist()), np.uint8).reshape(-1, 256).astype(np.int16) for c in "xy")
            n = np.array(b["n"], np.int64)
            keep = np.abs(x - y).sum(axis=1) <= n - 2 * -(-percent * n // (100 + percent))
            yield {"src": np.array(b["src"])[keep], "dst": np.array(b["dst"])[keep]}

    rough = pairs.distinct().join(classes.select(F.col("class").alias("src"), F.col("counts").alias("x"), F.col("n").alias("_n")), "src") \
        .join(classes.select(F.col("class").alias("dst"), F.col("counts").alias("y"), F.col("n").alias("_m")), "dst") \
        .select("src", "dst", "x", "y", (F.col("_n") + F.col("_m")).alias("n"))
    pairs = stage(map_batches(rough, alike, "src long, dst long"), "pairs")
    ends = pairs.select(F.explode(F.array("src", "dst")).alias("class")).distinct()
    wanted = stage(ends.join(classes.select("class", "doc_id"), "class"), "wanted")
    texts = likely(docs, wanted).join(wanted, "doc_id").select("class", "text")
    sets = stage(map_batches(texts, packed, "class long, set binary").dropDuplicates(["class"]), "candidates")
    full = pairs.join(sets.select(F.col("class").alias("src"), F.col("set").alias("x")), "src") \
        .join(sets.select(F.col("class").alias("dst"), F.col("set").alias("y")), "dst").select("src", "dst", "x", "y")
    return stage(map_batches(full, step, "src long, dst long"), "links")


def similar_groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """A row per document with its group's smallest doc_id and first row.

    Columns: doc_id, text_id, n, component_id and first, the (doc_id, text_id)
    that stands for the group; the last two are null for documents without words.
    """
    rows = stage(set_rows(docs, size), "sets")
    frequent = rows.where("shingle is not null").groupBy("shingle").agg(F.sum("times").alias("times")) \
        .orderBy(F.desc("times"), "shingle").limit(RANKED).select("shingle").toArrow()
    by_rank = np.array(frequent["shingle"], dtype=np.int64).view(np.uint64)
    info = rows.where("shingle is null").drop("shingle", "times")  # unused columns aren't read
    classes = stage(info.where("n > 0").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_id"))).alias("first"), F.first("n").alias("n"), F.first("counts").alias("counts"),
        *[F.first(f"b{i}").alias(f"b{i}") for i in range(4)]), "classes")
    shared = shared_only(prefixes(docs, by_rank, size, percent)).join(classes.drop("n", "counts", "first"), "class")
    shared = stage(shared, "shared")

    mixed = Window.partitionBy("shingle").orderBy(F.xxhash64("class", "shingle"), "class").rowsBetween(-NEIGHBOURS, -1)
    fields = ["class", "n", "place", *[f"b{i}" for i in range(4)]]
    own = F.struct(*fields)
    beside = shared.select(own.alias("a"), F.collect_list(own).over(mixed).alias("_b")).select("a", F.explode("_b").alias("b"))
    near = beside.where(possible("a", "b", percent)) \
        .select(F.least("a.class", "b.class").alias("src"), F.greatest("a.class", "b.class").alias("dst"))
    first = verified(near, docs, classes, size, percent)
    groups = components(first)
    grouped = shared.join(groups.withColumnRenamed("node", "class"), "class", "left") \
        .withColumn("group", F.coalesce("component", "class")).drop("component", "doc_id")
    spread = grouped.groupBy("shingle").agg(F.min("group").alias("_a"), F.max("group").alias("_b")) \
        .where("_a != _b").select("shingle")
    grouped = stage(grouped.join(spread, "shingle"), "apart")
    a, b = grouped.alias("a"), grouped.alias("b")
    across = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.class") < F.col("b.class"))
                    & (F.col("a.group") != F.col("b.group")) & possible("a", "b", percent)) \
        .select(F.col("a.class").alias("src"), F.col("b.class").alias("dst"))
    links = first.unionByName(verified(across, docs, classes, size, percent))
    tied = classes.select("class", "doc_id", "first").join(components(links).withColumnRenamed("node", "class"), "class", "left") \
        .withColumn("component", F.coalesce("component", "class"))
    lowest = tied.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.min("first").alias("first"))
    named = tied.select("class", "component").join(lowest, "component").select("class", "component_id", "first")
    return info.join(named, "class", "left").select("doc_id", "text_id", "n", "component_id", "first")


def join_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles overlap by ``percent`` or more.

    Needs ``doc_id`` and ``text``; other columns are ignored. Words are runs of
    characters other than ASCII white space, A-Z in small letters. A text with
    fewer words is one shingle; one without words, or null, links with nothing.
    Rows that repeat an id count as documents of their own. An empty table
    gives an empty result.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links
    lead to.
    """
    return similar_groups(docs, size, percent).select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that a similar one with a smaller doc_id stands for.

    All columns stay, and so do rows without id or words. Rows that repeat an id
    are judged each by its own text; of those that repeat both one stays.
    """
    gone = similar_groups(docs, size, percent).where(F.struct("doc_id", "text_id") != F.col("first")) \
        .select(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text")).where("_id is not null").distinct()
    same = (docs["doc_id"].cast("long") == gone["_id"]) & (F.xxhash64(docs["text"]) == gone["_text"])
    return docs.join(gone, same, "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
