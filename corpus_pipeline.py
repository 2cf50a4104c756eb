"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before
kept and ``folder`` holds the other tables, and returns a DataFrame. ``run``
writes and reads each result as Parquet, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from modelcatalog.llm.jaccard import keep_one_of_each
from modelcatalog.llm.mixing import repeat_to_mix
from modelcatalog.llm.packing import pack
from modelcatalog.llm.quality import keep_good
from modelcatalog.llm.secrets import redact
from modelcatalog.session import stage
from modelcatalog.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents below the quality that labelled ones were accepted from."""
    return keep_good(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_each(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets within the texts."""
    return redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights."""
    return repeat_to_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
