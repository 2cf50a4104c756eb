"""Spark session defaults and lineage cutting.

Jobs on a cluster never use a machine-local scratch folder: intermediate
results that must be fixed (so that a recomputation after a lost executor
cannot change them) are written below the folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "modelcatalog", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the catalog jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: a machine-local fallback would break on
    a cluster, where any executor may need to read what another wrote.
    """
    sc = spark.sparkContext
    directory = sc.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if not directory and re.fullmatch(r"local(\[.*\])?", sc.master):
            # A single-machine session has no shared storage to name; a
            # private folder on this machine serves every task.
            directory = tempfile.mkdtemp(prefix="modelcatalog-")
        if directory:
            sc.setCheckpointDir(directory)
            directory = sc.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; the catalog jobs need a shared "
            "folder to fix intermediate results")
    return directory


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark).rstrip('/')}/modelcatalog-{uuid.uuid4().hex}/{name}"


def stage(df: DataFrame, name: str = "stage", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint root and read it back.

    Cuts the lineage and fixes the rows, so later jobs read them once instead
    of recomputing (and perhaps re-deciding) them. ``partition_by`` names a
    low-cardinality column whose folders later reads can prune.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)  # an empty result may have no file to tell it


@contextmanager
def small_methods(spark: SparkSession) -> Iterator[None]:
    """Run wide projections as many small methods.

    Whole-stage code generation puts hundreds of expressions into one method,
    which the JVM finds too large to compile and interprets.
    """
    key = "spark.sql.codegen.wholeStage"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def fix(df: DataFrame) -> DataFrame:
    """Reliable checkpoint for small iterative state (graph rounds, ids)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
