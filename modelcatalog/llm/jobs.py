"""Corpus jobs: each applies an operator to the tables of a folder.

Every job takes a Spark session and the folder that holds the tables, and
returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelcatalog.llm.embeddings import link_embeddings
from modelcatalog.llm.fingerprints import fingerprint_edits
from modelcatalog.llm.jaccard import join_similar
from modelcatalog.llm.mixing import mix
from modelcatalog.llm.packing import pack
from modelcatalog.llm.pages import main_text
from modelcatalog.llm.quality import rank_quality
from modelcatalog.llm.resampling import resample
from modelcatalog.llm.secrets import secret_spans
from modelcatalog.llm.substrings import remove_repeated
from modelcatalog.llm.toxicity import score_toxicity
from modelcatalog.llm.warc import archive_round_trip
from modelcatalog.sources.tables import read_table


def fold(of: int, held: int) -> Column:
    """Whether a document is held out: its id's checksum leaves ``held`` modulo ``of``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == held


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents' tokens into sequences of 2048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, folder, "documents"), tokenizer)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; a quarter of the labels is held out."""
    return rank_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), fold(4, 2))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 85% of their four-word shingles."""
    return join_similar(read_table(spark, folder, "documents"), size=4, percent=85)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, beside an edited form and the next document."""
    return fingerprint_edits(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix sources by weights 5, 2, 1 in turn, none above three times its size."""
    return mix(read_table(spark, folder, "documents")).drop("copies")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back."""
    return archive_round_trip(read_table(spark, folder, "pages"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings with a cosine of 0.9 or more."""
    return link_embeddings(read_table(spark, folder, "embeddings"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """List the secrets of every document."""
    return secret_spans(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity; a third of the labels is held out."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), fold(3, 1))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere."""
    return remove_repeated(read_table(spark, folder, "documents")).drop("kept")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents, preferring those whose words the benchmark uses."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), longest=1)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    return main_text(read_table(spark, folder, "pages"))
