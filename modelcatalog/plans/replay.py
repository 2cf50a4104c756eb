"""The catalog after a series of scan runs, computed in one pass.

Applying runs one after another to the catalog (register the discovered
files, decode, validate, record the outcome, replace the children of files
that succeeded) has a closed form:

* a path's registry row holds the attributes and outcome of the last run
  that discovered it, and the id given when it was first discovered (ids
  follow the discovering run, then scan order);
* a file's child rows are those of the last run in which it succeeded;
  later failures and runs that do not see it leave them alone.

So every attempt of every run is judged once, in parallel, and the final
state is a pair of "latest per path" aggregations and a join. The step-wise
form, used to apply one new run to a stored catalog, lives in
:mod:`modelcatalog.plans.ingest`; both give the same catalog.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelcatalog.functions.text import path_key, path_parts
from modelcatalog.operators import normalize as N
from modelcatalog.operators.numbering import dense_index
from modelcatalog.operators.outcomes import attempts, violations
from modelcatalog.functions.values import parse_fields
from modelcatalog.operators.records import RECORD_KEYS, distinct_records
from modelcatalog.schemas import CATALOG_SCHEMAS, CHILD_TABLES, REGISTRY, conform
from modelcatalog.session import small_methods, stage
from modelcatalog.sources.discovery import discovered_files
from modelcatalog.sources.tables import ScanInputs

DECODE_KEYS = ["run_id", "file_path"]
ID_SHIFT = 1 << 32

REGISTRY_COLUMNS = ["FileId", "FileName", "FilePath", "FilePathHash", "FileSizeBytes", "FileHash",
                    "ScanStartedAt", "ScanFinishedAt", "Status", "ErrorMessage"]


def child_id(file_id: str = "FileId", ordinal: str = "row_ord"):
    """Stable child key: the file's id in the high 32 bits, the row's
    position in its extract in the low ones. Needs no shuffle or counter and
    does not change when an unchanged file is loaded again."""
    return F.col(file_id).cast("long") * F.lit(ID_SHIFT) + F.col(ordinal).cast("long")


class Replay:
    """Catalog state after all runs of ``inputs`` (restrict with
    :meth:`ScanInputs.through_run`)."""

    def __init__(self, inputs: ScanInputs, staged: bool = True):
        self.inputs = inputs
        self.staged = staged

    # ---- per-attempt work -------------------------------------------------
    @cached_property
    def discovered(self) -> DataFrame:
        """Discovered files of every run; staged, so file bytes are read and
        hashed once."""
        found = discovered_files(self.inputs.scan_runs, self.inputs.file_listings)
        return stage(found, "discovered") if self.staged else found

    @cached_property
    def decodes(self) -> DataFrame:
        return N.model_decodes(self.inputs.decoded_models)

    @cached_property
    def records(self) -> DataFrame:
        """Distinct records, staged in folders per extract so per-extract
        work reads only its own."""
        records = distinct_records(self.inputs.extract_records)
        return stage(records, "records", partition_by=["extract_name"]) if self.staged else records

    @cached_property
    def parsed(self) -> DataFrame:
        """Distinct records with their parsed fields."""
        return self.records.select(*RECORD_KEYS, "record", parse_fields(F.col("record")).alias("fields"))

    @cached_property
    def normalized_all(self) -> DataFrame:
        """Every record normalised once and staged, folders per extract."""
        rows = N.normalize_records(self.parsed)
        if not self.staged:
            return rows
        with small_methods(rows.sparkSession):
            return stage(rows, "normalized", partition_by=["extract_name"])

    @cached_property
    def normalized(self) -> dict[str, DataFrame]:
        return {e: N.extract_rows(self.normalized_all, e) for e in N.EXTRACT_TABLE}

    @cached_property
    def model_tables(self) -> DataFrame:
        return N.model_table_rows(self.decodes, self.normalized["statistics"],
                                  self.normalized["dax_tables"])

    @cached_property
    def metadata_dict(self) -> DataFrame:
        return N.metadata_dict_rows(self.decodes)

    @cached_property
    def rules(self) -> DataFrame:
        bad_meta = N.unparsable_metadata(self.decodes).select(
            *DECODE_KEYS, F.array(F.lit("bad_record")).alias("rules"))
        row_sets = [self.normalized_all, self.model_tables, self.metadata_dict, bad_meta]
        return violations(self.decodes, self.discovered, row_sets)

    @cached_property
    def attempts(self) -> DataFrame:
        """Every file attempt with its outcome; staged, as the registry, the
        child tables and most reports all start from it."""
        rows = attempts(self.discovered, self.decodes, self.rules)
        return stage(rows, "attempts") if self.staged else rows

    @cached_property
    def fingerprints(self) -> DataFrame:
        """(run_id, file_path, fingerprint) of what each decode returned; equal
        ones load equal child rows."""
        def total(*cols):
            return F.sum(F.xxhash64(*cols).cast("decimal(38,0)"))

        content = self.records.groupBy(*DECODE_KEYS).agg(F.concat_ws(
            ".", F.count(F.lit(1)), total("extract_name", "row_ord", "record"), total("record", "row_ord", "extract_name")).alias("_records"))
        listed = F.sha2(F.to_json(F.struct("table_names", "metadata_json", "absent_extracts")), 256)
        both = self.decodes.join(content, DECODE_KEYS, "left").select(*DECODE_KEYS, F.concat_ws("/", listed, "_records").alias("fingerprint"))
        return stage(both, "fingerprints") if self.staged else both

    def restricted(self, files: DataFrame) -> "Replay":
        """The replay of some discovered files (run_id, file_path) alone; nothing
        that the decoder returned for others is judged."""
        def keep(df):
            return df.join(files.select(*DECODE_KEYS), DECODE_KEYS, "left_semi")

        some = Replay(replace(self.inputs, decoded_models=keep(self.inputs.decoded_models),
                              extract_records=keep(self.inputs.extract_records)), self.staged)
        some.discovered = keep(self.discovered)
        return some

    # ---- registry ---------------------------------------------------------
    @cached_property
    def file_ids(self) -> DataFrame:
        """(file_path, first_run_id, FileId) of every path ever discovered."""
        first = self.discovered.groupBy("file_path").agg(F.min("run_id").alias("first_run_id"))
        ids = dense_index(first, [F.col("first_run_id"), path_parts(F.col("file_path"))], "FileId")
        ids = ids.select("file_path", "first_run_id", F.col("FileId").cast("int").alias("FileId"))
        return stage(ids, "file-ids") if self.staged else ids

    @cached_property
    def last_attempts(self) -> DataFrame:
        """The last attempt of each path, with its run_id."""
        cols = [c for c in self.attempts.columns if c != "file_path"]
        latest = self.attempts.groupBy("file_path").agg(
            F.max_by(F.struct(*cols), "run_id").alias("a"))
        return latest.select("file_path", "a.*")

    @cached_property
    def registry(self) -> DataFrame:
        """Final registry: one row per path ever discovered."""
        j = self.file_ids.join(self.last_attempts, "file_path")
        return registry_row(j)

    @cached_property
    def winners(self) -> DataFrame:
        """(run_id, file_path, FileId): the run whose decode supplies each
        file's child rows, i.e. its last successful run."""
        ok = self.attempts.where(F.col("Status") == "Success") \
            .groupBy("file_path").agg(F.max("run_id").alias("run_id"))
        won = ok.join(self.file_ids.select("file_path", "FileId"), "file_path")
        return stage(won, "winners") if self.staged else won

    # ---- child tables -----------------------------------------------------
    def child_rows(self, table: str, winners: DataFrame | None = None, *also: str, run_id: int | None = None) -> DataFrame:
        """Final rows of a child table: each file's last successful load.

        ``winners`` (run_id, file_path, FileId) names the decode that supplies
        each file's rows; by default each file's last successful run here. The
        rows carry its columns ``also``. Where all winners are of one run,
        ``run_id`` names it, and nothing of other runs is joined or shuffled.
        """
        winners = self.winners if winners is None else winners
        if table == "ModelTables":
            rows = self.model_tables
        elif table == "ModelMetadata":
            rows = self.normalized["metadata"].unionByName(self.metadata_dict, allowMissingColumns=True)
        elif table == "ModelRawExtracts":
            rows = N.raw_extract_rows(self.records.join(
                winners.select(*DECODE_KEYS), DECODE_KEYS, "left_semi"))
        else:
            rows = self.normalized[N.TABLE_EXTRACT[table]]
        if run_id is not None:
            rows = rows.where(F.col("run_id") == run_id)
        j = rows.join(winners.select(*DECODE_KEYS, "FileId", *also), DECODE_KEYS)
        idc = CATALOG_SCHEMAS[table].fields[0].name
        return conform(j.withColumn(idc, child_id()), table, *also)

    def catalog(self) -> dict[str, DataFrame]:
        out = {REGISTRY: self.registry}
        for t in CHILD_TABLES:
            out[t] = self.child_rows(t)
        return out

    def child_source_runs(self) -> DataFrame:
        """(FileId, run_id) of files holding child rows from a load."""
        return self.winners.select("FileId", "run_id")

    # ---- per-run views ------------------------------------------------------
    def run_summary(self) -> DataFrame:
        """Per scan run: files that succeeded, failed, and all discovered."""
        per_run = self.attempts.groupBy("run_id").agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("Status") == "Success").alias("success"))
        runs = self.inputs.scan_runs.select("run_id").distinct()
        j = runs.join(per_run, "run_id", "left")
        total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
        success = F.coalesce(F.col("success"), F.lit(0)).cast("long")
        return j.select("run_id", success.alias("success"), (total - success).alias("errors"),
                        total.alias("total"))

    def history(self) -> DataFrame:
        """The registry as it stood after each run: per run r and path
        registered by then, the path's latest attempt up to r.

        ``scan_runs`` has one row per run (a control table), so pairing each
        attempt with the runs at or after it multiplies rows by at most the
        number of runs.
        """
        runs = self.inputs.scan_runs.select(F.col("run_id").alias("as_of"))
        a = self.attempts.select("run_id", "file_path", "FileHash", "Status", "started_at")
        paired = a.join(F.broadcast(runs), F.col("run_id") <= F.col("as_of"))
        latest = paired.groupBy("as_of", "file_path").agg(
            F.max_by(F.struct("FileHash", "Status", "started_at"), "run_id").alias("s"))
        j = latest.join(self.file_ids.select("file_path", "FileId"), "file_path")
        return j.select(F.col("as_of").alias("run_id"), F.col("file_path").alias("FilePath"),
                        "FileId", "s.FileHash", "s.Status",
                        F.col("s.started_at").alias("ScanStartedAt"))

    def attempts_in_order(self) -> DataFrame:
        """Attempts with the previous attempt's status and hash of the same path."""
        w = Window.partitionBy("file_path").orderBy("run_id")
        return self.attempts.select(
            "*", F.lag("Status").over(w).alias("previous_status"),
            F.lag("FileHash").over(w).alias("previous_hash"),
            F.lag("run_id").over(w).alias("previous_run"))


def registry_row(j: DataFrame, *also: str) -> DataFrame:
    """Registry columns (and those named) from an attempt row joined with its FileId."""
    return j.select(
        "FileId", "FileName", F.col("file_path").alias("FilePath"),
        path_key(F.col("file_path")).alias("FilePathHash"),
        "FileSizeBytes", "FileHash",
        F.col("started_at").alias("ScanStartedAt"), F.col("finished_at").alias("ScanFinishedAt"),
        "Status", "ErrorMessage", *also)
