"""Structured Streaming versions of the catalog jobs.

Inputs are read as file streams. Progress is kept in checkpoint folders
(stream offsets) and in the catalog store's commit log (completed runs), so
a restarted job resumes where it stopped and its final result equals the
batch replay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelcatalog.plans import ingest as I
from modelcatalog.schemas import REGISTRY
from modelcatalog.session import scratch_path
from modelcatalog.sources.tables import ScanInputs, read_table


def read_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Rows of table ``name`` of ``folder`` as a file stream; the table is a
    Parquet file or a folder that gains files."""
    schema = read_table(spark, folder, name).schema
    # Streams open a plain path as a folder; a pattern matches a file as well.
    return spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def stream_decode_outcomes(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Decoder answers per run and outcome, counted as they stream in, with
    the answers that arrived after their run had finished.

    The aggregation state (one row per run and outcome) is checkpointed;
    late answers update it and are never dropped. Each micro-batch replaces
    the result table with the complete counts.
    """
    root = root or scratch_path(spark, "decode-outcomes")
    runs = read_table(spark, folder, "scan_runs").select("run_id", "finished_at")
    answers = read_stream(spark, folder, "decoded_models")
    tagged = answers.join(F.broadcast(runs), "run_id", "left").select(
        "run_id", F.coalesce(F.col("error_kind"), F.lit("Model")).alias("outcome"),
        (F.col("decoded_at") > F.col("finished_at")).cast("int").alias("_late"))
    counts = tagged.groupBy("run_id", "outcome").agg(
        F.count(F.lit(1)).alias("decodes"), F.coalesce(F.sum("_late"), F.lit(0)).cast("long").alias("late"))
    log = f"{root}/results"

    def publish(batch: DataFrame, epoch: int) -> None:
        # Each micro-batch writes the complete counts to a fresh folder and
        # then appends its name to the results log; nothing is overwritten.
        folder = f"{root}/result-{epoch:08d}-{uuid.uuid4().hex[:12]}"
        batch.write.mode("errorifexists").parquet(folder)
        spark.createDataFrame([(epoch, folder)], "epoch long, folder string") \
            .coalesce(1).write.mode("append").parquet(log)

    q = (counts.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    latest = spark.read.parquet(log).orderBy(F.col("epoch").desc()).first()
    if latest is None:
        return spark.createDataFrame([], "run_id long, outcome string, decodes long, late long")
    return spark.read.parquet(latest["folder"])


def _land(spark: SparkSession, folder: str, name: str, root: str, select=None) -> str:
    """Copy a stream into a landing folder exactly once (file sink + its log)."""
    s = read_stream(spark, folder, name)
    if select is not None:
        s = select(s)
    path = f"{root}/landing/{name}"
    q = (s.writeStream.format("parquet").option("path", path)
         .option("checkpointLocation", f"{root}/checkpoints/{name}").trigger(availableNow=True).start())
    q.awaitTermination()
    return path


def _listing_fingerprints(s: DataFrame) -> DataFrame:
    """Listing rows with the file bytes reduced to their hash as they land."""
    return s.select("run_id", "file_path", "file_size", "modified_at",
                    F.sha2(F.col("content"), 256).alias("FileHash"),
                    F.col("content").isNotNull().alias("readable"))


def stream_ingest(spark: SparkSession, folder: str, root: str, ended: bool = True) -> I.CatalogStore:
    """Ingest scan runs as their rows stream in.

    Decoder answers and records land first (exactly once). Listing rows
    drive the runs: a run is applied, in run order, once rows of a run two
    later have arrived (its late decoder answers are then in) or the input
    has ``ended``. With ``ended=False`` the newest runs stay open for answers
    that arrive before the next call. Each applied run is committed in the
    store, which is the checkpointed progress; repeated rows change nothing,
    since every batch operator removes copies.
    """
    store = I.CatalogStore(spark, f"{root}/catalog")
    answers = _land(spark, folder, "decoded_models", root)
    records = _land(spark, folder, "extract_records", root)
    scan_runs = read_table(spark, folder, "scan_runs")
    listings_path = f"{root}/landing/file_listings"

    def landed() -> ScanInputs:
        return ScanInputs(scan_runs=scan_runs,
                          file_listings=spark.read.parquet(listings_path).drop("epoch"),
                          decoded_models=spark.read.parquet(answers),
                          extract_records=spark.read.parquet(records))

    def on_batch(batch: DataFrame, epoch: int) -> None:
        # Appending: a micro-batch replayed after a restart only repeats
        # listing rows, which discovery removes as copies.
        batch.write.mode("append").parquet(f"{listings_path}/epoch={epoch}")
        top = spark.read.parquet(listings_path).agg(F.max("run_id")).first()[0]
        if top is not None:
            I.ingest_runs(landed(), store, upto=int(top) - 2, keep_transitions=True)

    listings = _listing_fingerprints(read_stream(spark, folder, "file_listings"))
    q = (listings.writeStream.foreachBatch(on_batch)
         .option("checkpointLocation", f"{root}/checkpoints/file_listings").trigger(availableNow=True).start())
    q.awaitTermination()
    if ended and I.path_exists(spark, listings_path):
        I.ingest_runs(landed(), store, keep_transitions=True)
    return store


def stream_ingest_runs(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Final registry after streaming every run in."""
    store = stream_ingest(spark, folder, root or scratch_path(spark, "stream-ingest"))
    return store.read()[REGISTRY]


def stream_status_transitions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Status changes emitted run by run while runs stream in; each run's
    transitions are committed with the run's catalog version, once."""
    root = root or scratch_path(spark, "stream-transitions")
    store = stream_ingest(spark, folder, root)
    return store.committed_extra(I.TRANSITIONS, I.TRANSITION_SCHEMA)
