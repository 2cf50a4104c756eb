"""Find secrets in texts by patterns and by character Markov models.

Patterns find assigned passwords and tokens, access keys and long hexadecimal
strings. Random strings without such a context are found by how their
characters follow each other: one Markov model is trained on the secrets that
the patterns find, one on ordinary identifiers and words, and a string whose
log-likelihood ratio per character favours the first is a secret.

All steps are column expressions; positions are in characters.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Longest matches of at least the length that counts; a shorter run has no such match inside.
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
#: Strings that the models judge: whole runs of the characters secrets are made of.
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
#: Words and identifiers that train the model of ordinary strings: letters, then digits at most.
ORDINARY = "(?<![A-Za-z0-9+/_=-])[A-Za-z_-]{4,}[0-9]{0,4}(?![A-Za-z0-9+/_=-])"
KINDS = ["assign", "access", "hex", "random"]

#: Character classes of the models: 26 capitals, 26 small letters, 10 digits, others.
CLASSES = 63
#: Documents whose words train the model of ordinary strings, at most about so many.
ORDINARY_DOCUMENTS = 5_000
#: Log-likelihood ratio per character from which a string counts as random.
RANDOM_FROM = 0.5
#: How many sightings of a first character its successors' general frequency counts for.
BACKED = 20


def matches(text: Column, pattern: str, group: int | None = None, least: int = 0) -> Column:
    """(start, end) of each leftmost match, in order; with ``group`` of ``least`` characters or more.

    The gaps between matches come from splitting the text, so a running sum of
    gap and match lengths gives each match's place.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    wanted = F.transform(whole, lambda m: F.lit(True)) if group is None else F.transform(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda g: F.length(g) >= least)
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("hit"), wanted.alias("wanted"))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("found"))

    def add(state, part):
        begin = state.at + F.length(part.gap)
        end = begin + F.length(part.hit)
        span = F.struct(begin.alias("start"), end.alias("end"))
        return F.struct(F.coalesce(end, state.at).alias("at"),
                        F.when(part.wanted, F.concat(state.found, F.array(span))).otherwise(state.found).alias("found"))

    none = F.expr("cast(array() as array<struct<start:int,end:int>>)")
    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, lambda s: s.found)).otherwise(none)


def steps(word: Column) -> Column:
    """The pairs of following characters of a string, each as a number below ``CLASSES``**2."""
    def of(c):
        code = F.ascii(c)
        return F.when(code.between(65, 90), code - 65).when(code.between(97, 122), code - 71) \
            .when(code.between(48, 57), code + 4).otherwise(CLASSES - 1)

    # The string is bound and taken apart once, so the work grows with its length only.
    codes = F.transform(F.array(word), lambda w: F.transform(F.split(w, ""), of))
    return F.flatten(F.transform(codes, lambda c: F.zip_with(
        F.slice(c, F.lit(1), F.size(c) - 1), F.slice(c, F.lit(2), F.size(c) - 1), lambda a, b: a * CLASSES + b)))


def transition_ratios(samples: DataFrame) -> list[float]:
    """Log ratio of each character pair's chance in random and in ordinary strings.

    ``samples``: ``word`` and ``random``. Chances are smoothed, and at most
    ``CLASSES``**2 counts per model leave Spark.
    """
    counts = samples.where(F.length("word") > 1).select("random", F.explode(steps(F.col("word"))).alias("step")) \
        .groupBy("random", "step").agg(F.count(F.lit(1)).alias("n")).collect()
    if len({r.random for r in counts}) < 2:
        return [0.0] * CLASSES ** 2
    chances = {}
    for kind in (True, False):
        pairs, first, second = [0] * CLASSES ** 2, [0] * CLASSES, [1] * CLASSES
        for r in counts:
            if r.random == kind:
                pairs[r.step] += r.n
                first[r.step // CLASSES] += r.n
                second[r.step % CLASSES] += r.n
        # Pairs seen rarely lean on how common their second character is.
        common = [n / sum(second) for n in second]
        chances[kind] = [(pairs[s] + BACKED * common[s % CLASSES]) / (first[s // CLASSES] + BACKED)
                         for s in range(CLASSES ** 2)]
    return [log(r / o) for r, o in zip(chances[True], chances[False])]


def found_by_patterns(docs: DataFrame) -> DataFrame:
    """Add the spans of each pattern as columns named by kind."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumns({"assign": matches(text, ASSIGN, 1, 6), "access": matches(text, ACCESS),
                             "hex": matches(text, HEX)})


def samples(docs: DataFrame, patterned: DataFrame) -> DataFrame:
    """Labelled strings: what the patterns found, and words of documents where they found nothing."""
    spans = F.flatten(F.array("assign", "access", "hex"))
    secret = patterned.where(F.size(spans) > 0).select("text", F.explode(spans).alias("s")).select(
        F.expr("regexp_extract(substring(text, s.start + 1, s.end - s.start), '[A-Za-z0-9+/_-]+=*$', 0)").alias("word"))
    secret = secret.where(F.length("word") >= 16).distinct()
    every = max(1, docs.count() // ORDINARY_DOCUMENTS)
    sampled = found_by_patterns(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0))
    plain = sampled.where(F.size(spans) == 0) \
        .select(F.explode(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0))).alias("word"))
    return secret.withColumn("random", F.lit(True)).unionByName(plain.distinct().withColumn("random", F.lit(False)))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined, by start and then kind."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s.kind), s.start, s.end)), ",")


def spans_of(kinds: list[str]) -> Column:
    """The spans of some kinds together, each with its kind's place in ``KINDS``."""
    def named(kind):
        number = F.lit(KINDS.index(kind) + 1)
        return F.transform(kind, lambda s: F.struct(s.start.alias("start"), number.alias("kind"), s.end.alias("end")))

    return F.flatten(F.array(*map(named, kinds)))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add to ``docs`` an array column per kind (assign, access, hex, random) of (start, end).

    Needs ``doc_id`` and ``text``; columns of these names are replaced, others
    kept. A null text has no secrets. Rows that repeat are each searched. The
    model only adds spans that overlap none of the patterns'. Without secrets
    or other strings to learn from it adds none.
    """
    plain = docs.drop(*KINDS)
    patterned = found_by_patterns(plain)
    ratios = transition_ratios(samples(plain, patterned))
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")  # folded to one constant
    text = F.coalesce(F.col("text"), F.lit(""))

    def is_random(s):
        word = F.substring(F.col("text"), s.start + 1, s.end - s.start)
        total = F.aggregate(steps(word), F.lit(0.0), lambda a, p: a + F.element_at(table, p + 1))
        return total / (F.length(word) - 1) >= RANDOM_FROM

    known = F.flatten(F.array("assign", "access", "hex"))
    apart = F.filter(matches(text, CANDIDATE), lambda s: ~F.exists(known, lambda k: (k.start < s.end) & (s.start < k.end)))
    return patterned.withColumn("random", F.filter(apart, is_random))


def secret_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_random) for every document."""
    found = find_secrets(docs.select("doc_id", "text"))
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(listed(spans_of(KINDS[:3])), 256).alias("base_sha256"),
                        listed(spans_of(KINDS)).alias("spans"), F.size("random").cast("long").alias("n_random"))


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; other columns stay, ``n_chars`` follows the text."""
    found = find_secrets(docs)
    spans = F.array_sort(spans_of(KINDS))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state, s):
        gap = F.substring(F.col("text"), state.at + 1, F.greatest(s.start - state.at, F.lit(0)))
        return F.struct(F.greatest(state.at, s.end).alias("at"),
                        F.concat(state.out, F.when(s.start >= state.at, F.concat(gap, F.lit(mark))).otherwise(""))
                        .alias("out"))

    clean = F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, lambda s: F.concat(
        s.out, F.substring(F.col("text"), s.at + 1, F.length("text"))))).otherwise(F.col("text"))
    out = found.withColumn("text", clean).select(*docs.columns)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
