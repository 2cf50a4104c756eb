"""Step-wise ingestion: apply one scan run at a time to a stored catalog.

A run first registers its discovered files as ``Pending`` and stores that. It
then decodes and validates them, and records each file's outcome as settled.
Files that succeed replace their child rows, failed ones keep their old rows,
and files that the run does not discover are untouched. A run stopped midway
shows how far it came (:meth:`CatalogStore.in_progress`), and the next start
settles only what is still pending.

Each run writes child rows only of files whose decoded content has changed. A
small table names, for every file, the load that its rows come from; readers
take exactly those rows. A version is complete once its commit row exists, so
readers never see a half-written catalog. Nothing is overwritten: what a stopped
attempt left half-written is named nowhere and never read.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelcatalog.operators.normalize import too_long
from modelcatalog.operators.registry import finalize_files, largest_file_id, register_files
from modelcatalog.plans.replay import Replay
from modelcatalog.schemas import ALL_TABLES, CATALOG_SCHEMAS, CHILD_TABLES, REGISTRY, with_catalog_schema
from modelcatalog.session import stage
from modelcatalog.sources.tables import ScanInputs

COMMITS = "_commits"
COMMIT_SCHEMA = ("version long, run_id long, success long, errors long, total long, location string, last_file_id long, "
                 "loads array<string>")
#: Runs whose files are registered, and where.
SCANS = "_scans"
SCAN_SCHEMA = "run_id long, location string, last_file_id long"
#: Files of a run whose outcome is known, with the load that holds their child rows.
SETTLED = "_settled"
SETTLED_SCHEMA = ("FilePath string, FileId int, Status string, ErrorMessage string, finished_at timestamp_ntz, "
                  "load string, fingerprint string, skipped boolean")
#: Which load each file's child rows come from, and what they were made of.
SOURCES = "_sources"
SOURCE_SCHEMA = "FileId int, load string, fingerprint string"
TRANSITIONS = "_transitions"
TRANSITION_SCHEMA = "file_path string, run_id long, previous_status string, status string"
WRITE_PARALLELISM = 6


class StopRequested(RuntimeError):
    """Raised by a stop hook to interrupt ingestion at a chosen step."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_tables(tables: dict[str, DataFrame], names: list[str], base: str, written=None) -> None:
    """Write catalog tables below ``base``; ``written`` hears of each."""
    def write_table(t: str) -> str:
        with_catalog_schema(tables[t], t).write.mode("errorifexists").parquet(f"{base}/{t}")
        return t

    # The tables are independent Spark jobs; submitting them together keeps
    # the executors busy.
    with ThreadPoolExecutor(max_workers=WRITE_PARALLELISM) as pool:
        for t in pool.map(write_table, names):
            if written:
                written(t)


def _loads(sources: DataFrame) -> list[str]:
    """The loads that still supply a file: about one a run, so few."""
    return sorted(r["load"] for r in sources.select("load").distinct().collect())


@dataclass
class CatalogStore:
    """A folder of complete catalog versions, their commit log and the progress of runs."""

    spark: SparkSession
    root: str

    def _path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def _log(self, name: str, schema: str) -> DataFrame:
        path = self._path(name)
        if path_exists(self.spark, path + "/_SUCCESS"):
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    def _append(self, name: str, row: tuple, schema: str) -> None:
        self.spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(self._path(name))

    # ---- complete versions --------------------------------------------------
    def commits(self) -> DataFrame:
        return self._log(COMMITS, COMMIT_SCHEMA)

    def _newest(self):
        return self.commits().orderBy(F.col("version").desc()).first()

    def last_commit(self) -> tuple[int, int] | None:
        """(version, run_id) of the newest complete version, if any."""
        row = self._newest()
        return (int(row["version"]), int(row["run_id"])) if row else None

    def last_file_id(self) -> int:
        """The largest FileId ever given out, also to files removed since."""
        given = self.commits().select("last_file_id").unionByName(self._log(SCANS, SCAN_SCHEMA).select("last_file_id"))
        return int(given.agg(F.max("last_file_id")).first()[0] or 0)

    def location(self, version: int) -> str:
        """Folder of a committed version."""
        row = self.commits().where(F.col("version") == version).first()
        if row is None:
            raise KeyError(f"version {version} is not committed")
        return row["location"]

    def read(self, version: int | None = None) -> dict[str, DataFrame]:
        """Catalog tables of a complete version (the newest by default); empty
        tables when nothing is committed yet."""
        row = self._newest() if version is None else self.commits().where(F.col("version") == version).first()
        if row is None:
            if version is not None:
                raise KeyError(f"version {version} is not committed")
            return {t: self.spark.createDataFrame([], CATALOG_SCHEMAS[t]) for t in ALL_TABLES}
        base = row["location"]
        if row["loads"] is None:
            return {t: self.spark.read.schema(CATALOG_SCHEMAS[t]).parquet(f"{base}/{t}") for t in ALL_TABLES}
        registry = self.spark.read.schema(CATALOG_SCHEMAS[REGISTRY]).parquet(f"{base}/{REGISTRY}")
        sources = self.spark.read.schema(SOURCE_SCHEMA).parquet(f"{base}/{SOURCES}")
        return {REGISTRY: registry} | self._children(sources, row["loads"])

    def registry(self) -> DataFrame:
        """The newest version's registry alone."""
        row = self._newest()
        if row is None:
            return self.spark.createDataFrame([], CATALOG_SCHEMAS[REGISTRY])
        return self.spark.read.schema(CATALOG_SCHEMAS[REGISTRY]).parquet(f"{row['location']}/{REGISTRY}")

    def _children(self, sources: DataFrame, loads: list[str]) -> dict[str, DataFrame]:
        """The child rows of each file from the load that ``sources`` names for it."""
        wanted = sources.select("FileId", F.substring_index("load", "/", -1).alias("_load"))
        out = {}
        for t in CHILD_TABLES:
            schema = CATALOG_SCHEMAS[t]
            if not loads:
                out[t] = self.spark.createDataFrame([], schema)
                continue
            rows = self.spark.read.schema(schema).parquet(*[f"{load}/{t}" for load in loads])
            load = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)/[^/]+/[^/]+$", 1)
            out[t] = rows.withColumn("_load", load).join(wanted, ["FileId", "_load"], "left_semi").select(schema.names)
        return out

    def create_views(self) -> None:
        """Make the newest version's tables available to SQL under their names.

        Columns that can't be NULL say so, and ``FilePathHash`` is binary, as in
        the catalog's relational form.
        """
        for name, table in self.read().items():
            table = with_catalog_schema(table, name)
            if name == REGISTRY:
                key = F.coalesce(F.unhex("FilePathHash"), F.lit(b""))
                table = table.withColumn("FilePathHash", key)
            table.createOrReplaceTempView(name)

    def summaries(self) -> DataFrame:
        """Per-run summaries (success, errors, total) of all committed runs,
        as recorded in their commit rows."""
        return self.commits().where(F.col("total").isNotNull()).select("run_id", "success", "errors", "total")

    def committed_extra(self, name: str, schema: str) -> DataFrame:
        """An extra table (e.g. per-run transitions) over all committed
        versions that carry it."""
        paths = [f"{row['location']}/{name}" for row in self.commits().select("location").collect()]
        paths = [path for path in paths if path_exists(self.spark, path)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, catalog: dict[str, DataFrame], run_id: int, last_file_id: int = 0) -> int:
        """Write a whole catalog as a new version into a fresh folder, then
        commit it with the largest FileId given out so far, at least
        ``last_file_id``."""
        last = self.last_commit()
        version = (last[0] + 1) if last else 1
        base = self._path(f"v{version:06d}-{uuid.uuid4().hex[:12]}")
        write_tables(catalog, ALL_TABLES, base)
        top = max(last_file_id, self.last_file_id(), largest_file_id(self.spark.read.parquet(f"{base}/{REGISTRY}")))
        self._append(COMMITS, (version, run_id, None, None, None, base, top, None), COMMIT_SCHEMA)
        return version

    # ---- runs under way -------------------------------------------------------
    def sources(self) -> DataFrame:
        """The load behind each file's child rows in the newest version."""
        row = self._newest()
        if row is None:
            return self.spark.createDataFrame([], SOURCE_SCHEMA)
        if row["loads"] is not None:
            return self.spark.read.schema(SOURCE_SCHEMA).parquet(f"{row['location']}/{SOURCES}")
        return self.registry().select("FileId", F.lit(row["location"]).alias("load"), F.lit(None).cast("string").alias("fingerprint"))

    def open_scan(self, run_id: int) -> str | None:
        """Where a run keeps its progress, once its files are registered."""
        row = self._log(SCANS, SCAN_SCHEMA).where(F.col("run_id") == run_id).first()
        return row["location"] if row else None

    def register(self, run_id: int, discovered: DataFrame) -> str:
        """Store the registry with the run's discovered files as Pending."""
        scan = self._path(f"run-{run_id:06d}-{uuid.uuid4().hex[:12]}")
        given = self.last_file_id()
        pending = register_files(self.registry(), discovered, given)
        with_catalog_schema(pending, REGISTRY).write.mode("errorifexists").parquet(f"{scan}/registered")
        top = max(given, largest_file_id(self.registered(scan)))
        self._append(SCANS, (run_id, scan, top), SCAN_SCHEMA)
        return scan

    def registered(self, scan: str) -> DataFrame:
        return self.spark.read.schema(CATALOG_SCHEMAS[REGISTRY]).parquet(f"{scan}/registered")

    def settled(self, scan: str) -> DataFrame:
        if path_exists(self.spark, f"{scan}/{SETTLED}"):
            return self.spark.read.schema(SETTLED_SCHEMA).parquet(f"{scan}/{SETTLED}")
        return self.spark.createDataFrame([], SETTLED_SCHEMA)

    def all_settled(self) -> DataFrame:
        """(run_id, *settled columns) of every run registered here."""
        scans = [r.location for r in self._log(SCANS, SCAN_SCHEMA).select("location").collect()]
        paths = [f"{s}/{SETTLED}" for s in scans if path_exists(self.spark, f"{s}/{SETTLED}")]
        if not paths:
            return self.spark.createDataFrame([], f"run_id long, {SETTLED_SCHEMA}")
        rows = self.spark.read.schema(SETTLED_SCHEMA).parquet(*paths)
        run = F.regexp_extract(F.col("_metadata.file_path"), r"/run-(\d+)-[^/]+/[^/]+/[^/]+$", 1).cast("long")
        return rows.select(run.alias("run_id"), "*")

    def skip_unchanged(self, scan: str, discovered: DataFrame) -> DataFrame:
        """Settle the run's files that are loaded and have the content they were loaded with.

        Their Status and child rows stay. Returns (run_id, file_path) of the
        others that are still pending: those to decode.
        """
        done = self.settled(scan).select("FilePath")
        pending = self.registered(scan).join(done, "FilePath", "left_anti").select("FilePath", "FileId", "FileHash")
        loaded = self.registry().where("Status = 'Success'").select("FileId", "FileHash").join(self.sources(), "FileId")
        files = discovered.select("run_id", F.col("file_path").alias("FilePath"), "finished_at")
        same = stage(pending.join(files, "FilePath").join(loaded, ["FileId", "FileHash"]).select(
            "FilePath", "FileId", F.lit("Success").alias("Status"), F.lit(None).cast("string").alias("ErrorMessage"),
            "finished_at", "load", "fingerprint", F.lit(True).alias("skipped")), "unchanged")
        same.write.mode("append").parquet(f"{scan}/{SETTLED}")
        return stage(pending.join(same, "FilePath", "left_anti").join(files, "FilePath")
                     .select("run_id", F.col("FilePath").alias("file_path")), "to-decode")

    def _after(self, scan: str) -> tuple[DataFrame, DataFrame]:
        """Registry and sources with the settled files of a run."""
        settled = self.settled(scan)
        loaded = settled.where(F.col("Status") == "Success").select("FileId", "load", "fingerprint")
        sources = self.sources().join(loaded.select("FileId"), "FileId", "left_anti").unionByName(loaded)
        return finalize_files(self.registered(scan), settled), sources

    def in_progress(self, run_id: int) -> dict[str, DataFrame]:
        """The catalog as a run that hasn't ended leaves it so far."""
        registry, sources = self._after(self.open_scan(run_id))
        return {REGISTRY: registry} | self._children(sources, _loads(sources))

    def complete(self, run_id: int, scan: str, stop_hook=None, keep_transitions: bool = False) -> int:
        """Publish a run all of whose files are settled as the next version."""
        last, settled = self.last_commit(), self.settled(scan)
        registry, sources = self._after(scan)
        base = f"{scan}/version-{uuid.uuid4().hex[:12]}"
        sources.write.mode("errorifexists").parquet(f"{base}/{SOURCES}")
        if keep_transitions:
            run_transitions(self.registry(), settled, run_id).write.mode("errorifexists").parquet(f"{base}/{TRANSITIONS}")
        write_tables({REGISTRY: registry}, [REGISTRY], base, lambda t: stop_hook(("wrote", run_id, t)) if stop_hook else None)
        tally = settled.agg(F.count_if(F.col("Status") == "Success").alias("success"), F.count(F.lit(1)).alias("total")).first()
        version = last[0] + 1 if last else 1
        loads = _loads(self.spark.read.schema(SOURCE_SCHEMA).parquet(f"{base}/{SOURCES}"))
        self._append(COMMITS, (version, run_id, tally.success, tally.total - tally.success, tally.total, base,
                               self.last_file_id(), loads), COMMIT_SCHEMA)
        return version


def run_ids(inputs: ScanInputs) -> list[int]:
    """The scan schedule: run ids in order (one row per run)."""
    return [int(r["run_id"]) for r in inputs.scan_runs.select("run_id").distinct()
            .orderBy("run_id").collect()]


def run_transitions(registry_before: DataFrame, settled: DataFrame, run_id: int) -> DataFrame:
    """Files of a run whose status differs from their status before it (or
    that had none): file_path, run_id, previous_status, status."""
    before = registry_before.select("FilePath", F.col("Status").alias("previous_status"))
    j = settled.select("FilePath", F.col("Status").alias("status")).join(before, "FilePath", "left")
    return j.where(F.col("previous_status").isNull() | (F.col("previous_status") != F.col("status"))) \
        .select(F.col("FilePath").alias("file_path"), F.lit(run_id).cast("long").alias("run_id"), "previous_status", "status")


def settle(store: CatalogStore, scan: str, judged: Replay, run_id: int, until: datetime | None = None,
           stop_hook=None) -> None:
    """Record the outcome of every file of the run that is still pending.

    ``judged`` holds the decoded and validated attempts of this run (and perhaps
    of others, which are ignored). With ``until``, only files whose outcome is
    known by then settle: those that can't be read or registered, and those the
    decoder has answered. Child rows are written of files that succeed and whose
    present rows were made of other content; then the files are recorded.
    """
    pending = store.registered(scan).select(F.col("FilePath").alias("file_path"), "FileId") \
        .join(store.settled(scan).select(F.col("FilePath").alias("file_path")), "file_path", "left_anti")
    tried = judged.attempts.where(F.col("run_id") == run_id).join(pending, "file_path")
    if until is not None:
        answered = F.coalesce(F.col("decoded_at") <= F.lit(until).cast("timestamp_ntz"), F.lit(False))
        tried = tried.where(~F.col("readable") | too_long(F.col("FileName"), 255) | too_long(F.col("file_path"), 1024) | answered)
    before = store.sources().select("FileId", F.col("load").alias("_load"), F.col("fingerprint").alias("_fingerprint"))
    base = f"{scan}/load-{uuid.uuid4().hex[:12]}"
    load = F.when(F.col("fingerprint") == F.col("_fingerprint"), F.col("_load")).otherwise(F.lit(base))
    ended = stage(tried.join(judged.fingerprints, ["run_id", "file_path"], "left").join(before, "FileId", "left").select(
        "run_id", F.col("file_path").alias("FilePath"), "FileId", "Status", "ErrorMessage", "finished_at",
        F.when(F.col("Status") == "Success", load).alias("load"), "fingerprint"), "ended")
    changed = ended.where(F.col("load") == base).select("run_id", F.col("FilePath").alias("file_path"), "FileId")
    if not changed.isEmpty():
        write_tables({t: judged.child_rows(t, changed, run_id=run_id) for t in CHILD_TABLES}, CHILD_TABLES, base,
                     lambda t: stop_hook(("wrote", run_id, t)) if stop_hook else None)
    ended.drop("run_id").write.mode("append").parquet(f"{scan}/{SETTLED}")
    if stop_hook:
        stop_hook(("settled", run_id, None))


def ingest_runs(inputs: ScanInputs, store: CatalogStore, upto: int | None = None,
                stop_hook=None, keep_transitions: bool = False,
                judged: Replay | None = None, until: datetime | None = None,
                changed_only: bool = False) -> CatalogStore:
    """Apply every scan run not yet committed in ``store``, in run order (up
    to ``upto``), publishing one complete version per run.

    With ``keep_transitions``, each run's status changes are written into
    its version and committed with it, so they are emitted exactly once even
    across restarts (see :meth:`CatalogStore.committed_extra`). ``judged`` may
    supply already judged attempts of these inputs (judging a file does not
    depend on the catalog), e.g. a replay the session already holds.

    With ``until``, the first of these runs stops at that time: its files are
    registered and those decoded by then settled, but no version is published.

    With ``changed_only``, files that are loaded and still have the same bytes
    are not decoded; what the catalog holds of them stays.
    """
    last = store.last_commit()
    done = last[1] if last else 0
    pending_runs = [r for r in run_ids(inputs) if r > done and (upto is None or r <= upto)]
    if not pending_runs:
        return store
    judged = judged or Replay(inputs.runs_between(done, upto))
    if missing := set(pending_runs) - set(run_ids(judged.inputs)):
        raise ValueError(f"the judged attempts lack runs {sorted(missing)}")
    for run_id in pending_runs:
        scan = store.open_scan(run_id)
        if scan is None:
            scan = store.register(run_id, judged.discovered.where(F.col("run_id") == run_id))
            if stop_hook:
                stop_hook(("registered", run_id, None))
        found = judged
        if changed_only:
            found = judged.restricted(store.skip_unchanged(scan, judged.discovered.where(F.col("run_id") == run_id)))
        settle(store, scan, found, run_id, until, stop_hook)
        if until is not None:
            break
        store.complete(run_id, scan, stop_hook, keep_transitions)
    return store


def seed_store(store: CatalogStore, catalog: dict[str, DataFrame], run_id: int) -> CatalogStore:
    """Commit a catalog computed elsewhere (e.g. a replay of runs up to
    ``run_id``) as the store's starting version."""
    store.write(catalog, run_id)
    return store
