"""One scheduled scan of a mounted share, end to end.

List the share (every file, hidden ones included), select the run's files
by root and name pattern, decode each selected readable file once, and
apply the run to the stored catalog: register, record outcomes, replace the
children of files that succeeded, publish a new complete version.
"""

from __future__ import annotations

import datetime as dt
import os
from typing import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from modelcatalog.plans.ingest import CatalogStore, ingest_runs
from modelcatalog.sources.decoders import Decoded, decode_files, json_bundle_decoder
from modelcatalog.sources.discovery import listed_files, selects
from modelcatalog.sources.share import list_share
from modelcatalog.sources.tables import ScanInputs

SCAN_RUN_SCHEMA = ("run_id long, root_path string, name_pattern string, started_at timestamp_ntz, "
                   "finished_at timestamp_ntz, on_disk boolean")


def scan_inputs(spark: SparkSession, root: str, run_id: int, name_pattern: str = "*.pbix",
                decoder: Callable[[str], Decoded] = json_bundle_decoder,
                started_at: dt.datetime | None = None, on_disk: bool = False) -> ScanInputs:
    """The inputs of one scan run of the share at ``root``."""
    root = os.path.abspath(root)
    started = started_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    listing = list_share(spark, root, run_id)
    runs = spark.createDataFrame([(run_id, root, name_pattern, started, started, on_disk)], SCAN_RUN_SCHEMA)
    chosen = selects(runs, listed_files(listing)).select("run_id", "file_path", "readable")
    models, records = decode_files(chosen, decoder)
    finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    runs = runs.withColumn("finished_at", F.lit(finished).cast("timestamp_ntz"))
    return ScanInputs(scan_runs=runs, file_listings=listing, decoded_models=models, extract_records=records)


def scan_share(spark: SparkSession, root: str, store: CatalogStore, name_pattern: str = "*.pbix",
               decoder: Callable[[str], Decoded] = json_bundle_decoder) -> CatalogStore:
    """Run the next scan of the share into ``store``."""
    last = store.last_commit()
    run_id = (last[1] + 1) if last else 1
    return ingest_runs(scan_inputs(spark, root, run_id, name_pattern, decoder), store)
