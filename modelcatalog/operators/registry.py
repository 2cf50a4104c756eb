"""Keyed mutations of the catalog, as pure functions of DataFrames.

Parquet tables cannot be updated in place, so each mutation takes the old
table and a batch and returns the new table: upsert by path key, per-file
outcome, per-file replacement of child rows, and cascading removal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelcatalog.functions.text import path_key, path_parts
from modelcatalog.operators.numbering import dense_index
from modelcatalog.schemas import CATALOG_SCHEMAS, CHILD_TABLES, REGISTRY, conform


def largest_file_id(registry: DataFrame) -> int:
    """The largest registered FileId, 0 without any."""
    return int(registry.agg(F.max("FileId")).first()[0] or 0)


def register_files(registry: DataFrame, discovered_run: DataFrame, last_file_id: int = 0) -> DataFrame:
    """Upsert one run's discovered files by path key, marking them Pending.

    A known path keeps its FileId and takes the run's name, path, size, hash
    and start time, with status ``Pending`` and no finish time or message. A
    new path gets the next FileId in scan order, above ``last_file_id`` (the
    largest ever given out) so that ids of removed files are not used again.
    Other rows are untouched.
    ``discovered_run`` has one row per path (see
    :func:`modelcatalog.sources.discovery.discovered_files`).
    """
    batch = discovered_run.select(
        "file_path", "FileName", "FileSizeBytes", "FileHash", "started_at",
        path_key(F.col("file_path")).alias("FilePathHash"))
    known = registry.select("FilePathHash", "FileId")
    matched = batch.join(known, "FilePathHash", "left")
    old = matched.where(F.col("FileId").isNotNull())
    new = matched.where(F.col("FileId").isNull()).drop("FileId")
    start = max(last_file_id, largest_file_id(registry)) + 1
    new = dense_index(new, [path_parts(F.col("file_path"))], "FileId", start=start)
    pending = old.unionByName(new).select(
        F.col("FileId").cast("int").alias("FileId"), "FileName", F.col("file_path").alias("FilePath"),
        "FilePathHash", "FileSizeBytes", "FileHash", F.col("started_at").alias("ScanStartedAt"),
        F.lit(None).cast("timestamp_ntz").alias("ScanFinishedAt"), F.lit("Pending").alias("Status"),
        F.lit(None).cast("string").alias("ErrorMessage"))
    untouched = registry.join(batch.select("FilePathHash"), "FilePathHash", "left_anti")
    return conform(untouched, REGISTRY).unionByName(conform(pending, REGISTRY))


def finalize_files(registry: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Record each attempted file's Status, ErrorMessage and finish time.

    ``outcomes``: FilePath, Status, ErrorMessage, finished_at. A NULL message
    overwrites the old one.
    """
    o = outcomes.select(F.col("FilePath").alias("_path"), F.col("Status").alias("_status"),
                        F.col("ErrorMessage").alias("_message"), F.col("finished_at").alias("_finished"),
                        F.lit(True).alias("_hit"))
    j = registry.join(o, registry["FilePath"] == o["_path"], "left")
    hit = F.col("_hit").isNotNull()
    return conform(j.withColumn("Status", F.when(hit, F.col("_status")).otherwise(F.col("Status")))
                   .withColumn("ErrorMessage", F.when(hit, F.col("_message")).otherwise(F.col("ErrorMessage")))
                   .withColumn("ScanFinishedAt", F.when(hit, F.col("_finished")).otherwise(F.col("ScanFinishedAt"))),
                   REGISTRY)


def replace_children(old: DataFrame, succeeded: DataFrame, new: DataFrame, table: str) -> DataFrame:
    """Replace the rows of files that succeeded; keep every other file's rows.

    Keyed on the files that succeeded, not on the new rows, so a file whose
    new load has no rows in this table loses its old ones.
    """
    kept = old.join(succeeded.select("FileId"), "FileId", "left_anti")
    return conform(kept, table).unionByName(conform(new, table))


def cascade_delete(catalog: dict[str, DataFrame], removed: DataFrame) -> dict[str, DataFrame]:
    """Drop the registry rows of ``removed`` (FileId) and every child row that
    depends on them; nothing else changes."""
    ids = removed.select("FileId").distinct()
    out = {REGISTRY: catalog[REGISTRY].join(ids, "FileId", "left_anti")}
    for t in CHILD_TABLES:
        out[t] = catalog[t].join(ids, "FileId", "left_anti").select(
            *[f.name for f in CATALOG_SCHEMAS[t].fields])
    out[REGISTRY] = out[REGISTRY].select(*[f.name for f in CATALOG_SCHEMAS[REGISTRY].fields])
    return out
