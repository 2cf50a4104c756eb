"""Mix sources to target weights by entropy balancing.

Of all document rates that meet the sources' token targets, entropy balancing
picks those closest to taking every document once: each rate is the
exponential of its source's multiplier. The multipliers solve a convex dual
problem by Newton's method on per-source token sums that Spark aggregates.
Rates are then rounded to whole copies.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelcatalog.llm.common import word_count
from modelcatalog.operators.numbering import dense_index
from modelcatalog.session import fix, stage

#: Hash slots for each doubling of the hash; extra copies are given slot by slot.
SLOTS = 128


def source_targets(sizes: DataFrame, weights: list[float], most: float) -> DataFrame:
    """(source, source_size, target): the words each source should give.

    Sources in code-point order, null last, take ``weights`` in turn and share
    the words of all sources by them. No target exceeds ``most`` times the
    source's words; what is cut off is shared again by weight among the rest.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = dense_index(sources, [F.col("source").isNull(), F.col("source")], "_at", start=0)
    turn = (F.col("_at") % len(weights)).cast("int")
    ordered = fix(ordered.select(
        "source", "source_size", (F.col("source_size") * float(most)).alias("_most"),
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1).alias("_weight")))
    total = ordered.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        over = F.col("_weight") * F.lit(level) > F.col("_most")
        r = ordered.agg(F.count(F.when(over, 1)).alias("capped"),
                        F.coalesce(F.sum(F.when(over, F.col("_most"))), F.lit(0.0)).alias("fixed"),
                        F.coalesce(F.sum(F.when(~over, F.col("_weight"))), F.lit(0.0)).alias("weight")).first()
        if r.capped == capped or not r.weight:
            break
        level, capped = (total - r.fixed) / r.weight, r.capped
    return ordered.select("source", "source_size",
                          F.least(F.col("_weight") * F.lit(level), F.col("_most")).alias("target"))


def tilted_rates(targets: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Add ``rate``: how often each document of the source is taken on average.

    Newton steps on the dual: the slope is tilted words minus target, the
    curvature the tilted words. Sources without words or target have rate 0.
    """
    active = (F.col("source_size") > 0) & (F.col("target") > 0)
    # The first multiplier lies above the solution, from where each step closes in.
    state = targets.withColumn("_multiplier", F.when(active, F.greatest(
        F.lit(0.0), F.col("target") / F.col("source_size") - 1)))
    while True:
        tilted = F.col("source_size") * F.exp("_multiplier")
        off = fix(state).agg(F.max(F.abs(tilted / F.col("target") - 1))).first()[0]
        if off is None or off < tolerance:
            break
        for _ in range(4):
            state = state.withColumn("_multiplier", F.col("_multiplier") - (tilted - F.col("target")) / tilted)
        state = fix(state)
    return state.withColumn("rate", F.coalesce(F.exp("_multiplier"), F.lit(0.0))).drop("_multiplier")


def row_name() -> Column:
    """A 64-bit name for a document, also for one without id."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("doc_id").isNull(), "source", F.col("source").isNull(), "text")


def draw(number: Column, row: Column) -> Column:
    """The slot of a row in a draw. Half of all rows share the last ``SLOTS`` slots, a quarter those before, and so on."""
    return F.floor(F.log2(F.shiftrightunsigned(F.xxhash64(number, row), 1) + F.lit(1.0)) * SLOTS).cast("int")


def extra_copies(sizes: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``copies``: the document's rate rounded down or up.

    Each source needs some words beyond the whole part of its rate. A draw
    puts the documents that still fit in random order and gives one more copy
    slot by slot until the next slot would exceed the need. Draws are repeated
    until no document without an extra copy fits. As early slots hold few
    documents, a draw can meet large and small needs alike.
    """
    known = F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"))
    repeated = sizes.groupBy("_row").agg(F.count("*").alias("_n"), F.sum("size").alias("_sum")).where("_n > 1")
    docs = stage(sizes.join(repeated, "_row", "left").select(
        *sizes.columns, known.alias("_source"), F.coalesce("_sum", "size").alias("_words")), "drawn")
    whole = F.floor(F.col("rate") + 1e-9)
    state = stage(rates.select(
        known.alias("_source"), "source_size", "target", whole.alias("_whole"),
        (F.col("target") - whole * F.col("source_size")).alias("_need"),
        F.expr("cast(array() as array<struct<number: int, need: double, last: int>>)").alias("_draws")), "needs")
    given = F.exists("_draws", lambda d: (F.col("_words") <= d["need"]) & (draw(d["number"], F.col("_row")) <= d["last"]))
    upto = Window.partitionBy("_source").orderBy("_slot")
    for number in count():
        fits = docs.where("_words > 0").join(state, "_source").where((F.col("_words") <= F.col("_need")) & ~given)
        filled = fits.groupBy("_source", "_need", draw(F.lit(number), F.col("_row")).alias("_slot")) \
            .agg(F.sum("size").alias("_sum")).withColumn("_sum", F.sum("_sum").over(upto)) \
            .withColumn("_within", F.col("_sum") <= F.col("_need")).groupBy("_source").agg(
                F.coalesce(F.max(F.when(F.col("_within"), F.col("_slot"))), F.lit(-1)).alias("last"),
                F.coalesce(F.max(F.when(F.col("_within"), F.col("_sum"))), F.lit(0)).alias("_given"))
        filled = stage(filled, "draw")
        if filled.isEmpty():
            break
        latest = F.struct(F.lit(number).alias("number"), F.col("_need").alias("need"), "last")
        state = stage(state.join(filled, "_source", "left").select(
            "_source", "source_size", "target", "_whole", (F.col("_need") - F.coalesce("_given", F.lit(0))).alias("_need"),
            F.when(F.col("last").isNull(), F.col("_draws")).otherwise(F.array_append("_draws", latest)).alias("_draws")), "needs")
    return docs.join(state, "_source").withColumn("copies", (F.col("_whole") + given.cast("int")).cast("int"))


def document_copies(docs: DataFrame, weights: list[float], most: float) -> DataFrame:
    """A row per document with its name ``_row``, size and copies, and its source's size and target."""
    sizes = stage(docs.select(F.col("doc_id").cast("long"), "source", word_count(F.col("text")).alias("size"),
                              row_name().alias("_row")), "sizes")
    return extra_copies(sizes, tilted_rates(source_targets(sizes, list(weights), most)))


def mix(docs: DataFrame, weights: list[float] = (5, 2, 1), most: float = 3) -> DataFrame:
    """How often to take each document so that sources meet their target words.

    Needs ``doc_id``, ``source`` and ``text``; other columns are ignored. A
    null text has no words and is taken as often as its source's other texts.
    Rows that share id, source and text share their extra copy. An empty table
    gives an empty result.

    Returns doc_id, size, source_size, target, taken, copies.
    """
    return document_copies(docs, weights, most).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def repeat_to_mix(docs: DataFrame, weights: list[float] = (5, 2, 1), most: float = 3) -> DataFrame:
    """The documents, each as often as the mix takes it (some not at all), with all their columns.

    Documents without id are mixed like all others.
    """
    copies = document_copies(docs, weights, most).where("copies > 0").groupBy("_row").agg(F.max("copies").alias("_copies"))
    return docs.withColumn("_row", row_name()).join(copies, "_row") \
        .select(*docs.columns, F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)
