"""Raw inputs of the catalog job, read from a folder of Parquet tables.

``scan_runs``      the parameters and clock of each scan run;
``file_listings``  the share as seen by each run, with file bytes;
``decoded_models`` the decoder's answer per readable file and run;
``extract_records`` one JSON record per row of a decoded tabular extract;
``removal_requests`` requests to drop a report from the catalog.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = ["scan_runs", "file_listings", "decoded_models", "extract_records",
               "removal_requests"]


@dataclass(frozen=True)
class ScanInputs:
    scan_runs: DataFrame
    file_listings: DataFrame
    decoded_models: DataFrame
    extract_records: DataFrame
    removal_requests: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.scan_runs.sparkSession

    def through_run(self, run_id: int) -> "ScanInputs":
        """The inputs as they stood once runs up to ``run_id`` were in."""
        keep = F.col("run_id") <= F.lit(run_id)
        return replace(self, scan_runs=self.scan_runs.where(keep),
                       file_listings=self.file_listings.where(keep),
                       decoded_models=self.decoded_models.where(keep),
                       extract_records=self.extract_records.where(keep))

    def runs_between(self, after: int, upto: int | None = None) -> "ScanInputs":
        """The inputs of runs after ``after`` and up to ``upto`` (inclusive)."""
        keep = F.col("run_id") > F.lit(after)
        if upto is not None:
            keep = keep & (F.col("run_id") <= F.lit(upto))
        return replace(self, scan_runs=self.scan_runs.where(keep),
                       file_listings=self.file_listings.where(keep),
                       decoded_models=self.decoded_models.where(keep),
                       extract_records=self.extract_records.where(keep))

    def only_run(self, run_id: int) -> "ScanInputs":
        """The inputs of a single run."""
        keep = F.col("run_id") == F.lit(run_id)
        return replace(self, scan_runs=self.scan_runs.where(keep),
                       file_listings=self.file_listings.where(keep),
                       decoded_models=self.decoded_models.where(keep),
                       extract_records=self.extract_records.where(keep))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def inputs_version(spark: SparkSession, folder: str) -> tuple:
    """Changes whenever a file of the input tables is added, removed or rewritten.

    Only names, sizes and times are read, never the files.
    """
    paths = [f"{folder.rstrip('/')}/{n}.parquet" for n in TABLE_NAMES[:4]]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return tuple(files.agg(F.count(F.lit(1)), F.sum(
        F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first())


def read_inputs(spark: SparkSession, folder: str) -> ScanInputs:
    """Lazily open the input tables of ``folder``; nothing is read until used."""
    t = {n: read_table(spark, folder, n) for n in TABLE_NAMES[:4]}
    try:
        removals = read_table(spark, folder, "removal_requests")
    except Exception:
        removals = None
    return ScanInputs(removal_requests=removals, **t)
