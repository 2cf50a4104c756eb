"""Catalog jobs over a folder of input tables.

Each job takes a Spark session and the folder holding ``scan_runs``,
``file_listings``, ``decoded_models``, ``extract_records`` (and
``removal_requests``) and returns a DataFrame. Jobs over the catalog after
all runs share one :class:`~modelcatalog.plans.replay.Replay` per session
and folder, so the records are parsed and normalised once however many
jobs read them.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelcatalog.operators import expressions as X
from modelcatalog.operators import graphs as G
from modelcatalog.operators import lineage as L
from modelcatalog.operators import records as R
from modelcatalog.operators import reports as P
from modelcatalog.operators import sketches as K
from modelcatalog.operators import type_inference as T
from modelcatalog.operators.outcomes import classify_outcomes as _classify
from modelcatalog.operators.outcomes import decode_outcomes as _decode_outcomes
from modelcatalog.operators.outcomes import validate_rows as _validate_rows
from modelcatalog.operators.registry import register_files as _register_files
from modelcatalog.plans import archive as A
from modelcatalog.plans import ingest as I
from modelcatalog.plans import publish as U
from modelcatalog.plans.changes import ChangeFeed
from modelcatalog.plans.replay import Replay
from modelcatalog.schemas import REGISTRY
from modelcatalog.session import scratch_path
from modelcatalog.sources import discovery as D
from modelcatalog.sources.tables import ScanInputs, inputs_version, read_inputs, read_table

_REPLAYS: dict[tuple[str, str, int | None], tuple[tuple, Replay]] = {}


def inputs(spark: SparkSession, folder: str) -> ScanInputs:
    return read_inputs(spark, folder)


def replay(spark: SparkSession, folder: str, through_run: int | None = None) -> Replay:
    """The shared replay of ``folder`` (optionally of runs up to ``through_run``),
    made anew once the folder's tables have changed."""
    key = (spark.sparkContext.applicationId, folder, through_run)
    version = inputs_version(spark, folder)
    if key not in _REPLAYS or _REPLAYS[key][0] != version:
        inp = inputs(spark, folder)
        _REPLAYS[key] = version, Replay(inp if through_run is None else inp.through_run(through_run))
    return _REPLAYS[key][1]


def last_run(spark: SparkSession, folder: str) -> int:
    return max(I.run_ids(inputs(spark, folder)), default=0)


def _catalog(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return replay(spark, folder).catalog()


# ---- discovery and fingerprints ------------------------------------------
def discover_files(spark: SparkSession, folder: str) -> DataFrame:
    i = inputs(spark, folder)
    return D.discover_files(i.scan_runs, i.file_listings)


def file_attributes(spark: SparkSession, folder: str) -> DataFrame:
    i = inputs(spark, folder)
    return D.file_attributes(i.scan_runs, i.file_listings)


def content_hash(spark: SparkSession, folder: str) -> DataFrame:
    return D.content_hashes(inputs(spark, folder).file_listings)


def path_key(spark: SparkSession, folder: str) -> DataFrame:
    return D.path_keys(inputs(spark, folder).file_listings)


def scan_order(spark: SparkSession, folder: str) -> DataFrame:
    i = inputs(spark, folder)
    return D.scan_order(i.scan_runs, i.file_listings)


def listing_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    i = inputs(spark, folder)
    return P.listing_anomalies(i.file_listings, i.scan_runs)


# ---- decoding, records, validation ------------------------------------------
def decode_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    r = replay(spark, folder)
    return _decode_outcomes(r.discovered, r.decodes, r.parsed)


def parse_extract_records(spark: SparkSession, folder: str) -> DataFrame:
    return R.parse_extract_records(inputs(spark, folder).extract_records)


def quarantined_records(spark: SparkSession, folder: str) -> DataFrame:
    return R.quarantined_records(inputs(spark, folder).extract_records)


def schema_drift_profile(spark: SparkSession, folder: str) -> DataFrame:
    return R.schema_drift_profile(inputs(spark, folder).extract_records)


def resolve_alias(spark: SparkSession, folder: str) -> DataFrame:
    return R.resolve_alias(inputs(spark, folder).extract_records)


def coerce_values(spark: SparkSession, folder: str) -> DataFrame:
    i = inputs(spark, folder)
    return R.coerce_values(i.extract_records, i.decoded_models)


def validate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _validate_rows(replay(spark, folder).attempts)


def classify_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return _classify(replay(spark, folder).attempts)


# ---- registry ------------------------------------------------------------------
def assign_file_ids(spark: SparkSession, folder: str) -> DataFrame:
    return replay(spark, folder).file_ids.select("file_path", "FileId", "first_run_id") \
        .withColumnRenamed("file_path", "FilePath")


def register_files(spark: SparkSession, folder: str) -> DataFrame:
    """Registry after runs 1 to 5, then run 6's files registered as Pending."""
    runs = I.run_ids(inputs(spark, folder))
    last = runs[-1]
    before = replay(spark, folder, through_run=last - 1).registry
    latest = Replay(inputs(spark, folder).only_run(last)).discovered
    return _register_files(before, latest)


def registry_history(spark: SparkSession, folder: str) -> DataFrame:
    return replay(spark, folder).history()


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return replay(spark, folder).run_summary()


def ingest_all_runs(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Apply runs 1 to n in order to an empty catalog store and return the
    final registry. The store keeps one committed version per run, with
    each run's summary."""
    store = I.CatalogStore(spark, store_root or scratch_path(spark, "catalog"))
    I.ingest_runs(inputs(spark, folder), store, judged=replay(spark, folder))
    return store.read()[REGISTRY]


def ingest_changed_files(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Apply all runs, but decode only reports that are new, changed or not loaded yet.

    Per run and file: whether it was skipped, its Status after the run, and the
    run whose decode its catalog rows come from.
    """
    store = I.CatalogStore(spark, store_root or scratch_path(spark, "catalog"))
    I.ingest_runs(inputs(spark, folder), store, changed_only=True)
    so_far = Window.partitionBy("FilePath").orderBy("run_id")
    skipped = F.coalesce("skipped", F.lit(False))
    loaded = F.max(F.when((F.col("Status") == "Success") & ~skipped, F.col("run_id"))).over(so_far)
    return store.all_settled().select("run_id", "FilePath", skipped.alias("skipped"), "Status", loaded.alias("loaded_run_id"))


def ingest_first_load(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    store = I.CatalogStore(spark, store_root or scratch_path(spark, "catalog"))
    i = inputs(spark, folder)
    I.ingest_runs(i, store, upto=I.run_ids(i)[0])
    return store.read()[REGISTRY]


def ingest_next_run(spark: SparkSession, folder: str, run_id: int = 4,
                    store_root: str | None = None) -> DataFrame:
    """Apply run ``run_id`` to the catalog stored after the runs before it.

    Without a store, one is seeded with the catalog of the earlier runs.
    """
    store = I.CatalogStore(spark, store_root or scratch_path(spark, "catalog"))
    if store.last_commit() is None and run_id > 1:
        earlier = replay(spark, folder, through_run=run_id - 1)
        I.seed_store(store, earlier.catalog(), run_id - 1)
    I.ingest_runs(inputs(spark, folder), store, upto=run_id)
    return store.read()[REGISTRY]


def resume_after_stop(spark: SparkSession, folder: str, stop_at: tuple = ("wrote", 3, "DaxMeasures"),
                      store_root: str | None = None) -> DataFrame:
    """Ingest all runs, stopped once at ``stop_at`` and started again with
    the same arguments; returns the final registry."""
    store = I.CatalogStore(spark, store_root or scratch_path(spark, "catalog"))
    fired = []

    def hook(step):
        if step == stop_at and not fired:
            fired.append(step)
            raise I.StopRequested(f"stopped at {step}")

    try:
        I.ingest_runs(inputs(spark, folder), store, stop_hook=hook, judged=replay(spark, folder))
    except I.StopRequested:
        pass
    I.ingest_runs(inputs(spark, folder), store, judged=replay(spark, folder))
    return store.read()[REGISTRY]


def stopped_scan_progress(spark: SparkSession, folder: str, minutes: int = 90, store_root: str | None = None) -> DataFrame:
    """How far the latest run has come when it is stopped ``minutes`` after its start.

    All its files are registered, but those the decoder had not answered by then
    are still Pending. ``child_rows`` counts what the catalog holds of each file.
    The last complete version stays what readers see; starting the run again
    goes on with the pending files.
    """
    store = I.CatalogStore(spark, store_root or scratch_path(spark, "catalog"))
    i, judged = inputs(spark, folder), replay(spark, folder)
    last = I.run_ids(i)[-1]
    I.ingest_runs(i, store, upto=last - 1, judged=judged)
    started = i.scan_runs.where(F.col("run_id") == last).first()["started_at"]
    I.ingest_runs(i, store, judged=judged, until=started + timedelta(minutes=minutes))
    catalog = store.in_progress(last)
    counts = P.child_row_counts(catalog)
    total = sum((F.col(c) for c in counts.columns if c != "FileId"), F.lit(0))
    return catalog[REGISTRY].join(counts, "FileId").select("FilePath", "FileId", "FileHash", "Status", total.cast("long").alias("child_rows"))


# ---- catalog tables ----------------------------------------------------------
def catalog_model_tables(spark: SparkSession, folder: str) -> DataFrame:
    return replay(spark, folder).child_rows("ModelTables")


def catalog_model_columns(spark: SparkSession, folder: str) -> DataFrame:
    return replay(spark, folder).child_rows("ModelColumns")


def catalog_dax_measures(spark: SparkSession, folder: str) -> DataFrame:
    return replay(spark, folder).child_rows("DaxMeasures")


def catalog_calculated_tables(spark: SparkSession, folder: str) -> DataFrame:
    return replay(spark, folder).child_rows("DaxCalculatedTables")


def catalog_power_queries(spark: SparkSession, folder: str) -> DataFrame:
    return replay(spark, folder).child_rows("PowerQueries")


def catalog_m_parameters(spark: SparkSession, folder: str) -> DataFrame:
    return replay(spark, folder).child_rows("MParameters")


def catalog_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return replay(spark, folder).child_rows("ModelRelationships")


def catalog_column_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return replay(spark, folder).child_rows("ModelColumnStatistics")


def catalog_model_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return replay(spark, folder).child_rows("ModelMetadata")


def catalog_raw_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return replay(spark, folder).child_rows("ModelRawExtracts")


# ---- publishing -------------------------------------------------------------------
def publish_catalog_parquet(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    return U.publish_parquet(_catalog(spark, folder), out_root or scratch_path(spark, "published"),
                             last_run(spark, folder))


def publish_catalog_changes(spark: SparkSession, folder: str, feed_root: str | None = None) -> DataFrame:
    """Publish the rows that each run adds to and removes from the catalog, and count them by run, table and file."""
    feed = ChangeFeed(spark, feed_root or scratch_path(spark, "changes"))
    feed.publish(replay(spark, folder))
    return feed.counts()


def export_catalog_jdbc(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    return U.export_jdbc(_catalog(spark, folder), url or U.EMBEDDED_DERBY_URL)


def delete_requested_files(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    i = inputs(spark, folder)
    return U.delete_requested(_catalog(spark, folder), i.removal_requests,
                              out_root or scratch_path(spark, "after-removals"), last_run(spark, folder))


def describe_catalog_tables(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Store the catalog, offer its tables to SQL by name and describe their columns."""
    store = I.CatalogStore(spark, store_root or scratch_path(spark, "described"))
    I.seed_store(store, _catalog(spark, folder), last_run(spark, folder))
    store.create_views()
    return U.describe_tables(spark)


def rebuild_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild seven typed tables from the archived extracts and compare them with the stored ones."""
    return A.rebuild_from_archive(_catalog(spark, folder))


# ---- reports -------------------------------------------------------------------------
def report_table_summary(spark: SparkSession, folder: str) -> DataFrame:
    return P.report_table_summary(replay(spark, folder).child_rows("ModelTables"))


def duplicate_report_content(spark: SparkSession, folder: str) -> DataFrame:
    return P.duplicate_report_content(replay(spark, folder).registry)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return P.status_transitions(replay(spark, folder).attempts_in_order())


def run_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    r = replay(spark, folder)
    return P.run_change_counts(r.attempts_in_order(), r.file_ids, r.inputs.scan_runs)


def rename_candidates(spark: SparkSession, folder: str) -> DataFrame:
    r = replay(spark, folder)
    return P.rename_candidates(r.attempts_in_order(), r.file_ids, r.inputs.scan_runs)


def child_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.child_row_counts(_catalog(spark, folder))


def stale_children(spark: SparkSession, folder: str) -> DataFrame:
    r = replay(spark, folder)
    return P.stale_children(r.registry, P.child_row_counts(r.catalog()), r.child_source_runs())


def live_connection_inventory(spark: SparkSession, folder: str) -> DataFrame:
    r = replay(spark, folder)
    return P.live_connection_inventory(r.registry, r.last_attempts)


def error_triage(spark: SparkSession, folder: str) -> DataFrame:
    r = replay(spark, folder)
    return P.error_triage(r.registry, r.last_attempts)


def vanished_files(spark: SparkSession, folder: str) -> DataFrame:
    r = replay(spark, folder)
    return P.vanished_files(r.registry, r.inputs.file_listings, r.inputs.scan_runs)


def hidden_column_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return P.hidden_column_ratio(replay(spark, folder).child_rows("ModelColumns"))


def relationship_activity(spark: SparkSession, folder: str) -> DataFrame:
    return P.relationship_activity(replay(spark, folder).child_rows("ModelRelationships"))


def encoding_mix(spark: SparkSession, folder: str) -> DataFrame:
    return P.encoding_mix(replay(spark, folder).child_rows("ModelColumnStatistics"))


def storage_top_columns(spark: SparkSession, folder: str) -> DataFrame:
    return P.storage_top_columns(replay(spark, folder).child_rows("ModelColumnStatistics"))


def largest_models(spark: SparkSession, folder: str) -> DataFrame:
    r = replay(spark, folder)
    return P.largest_models(r.child_rows("ModelColumnStatistics"), r.registry)


def duplicate_measure_names(spark: SparkSession, folder: str) -> DataFrame:
    return P.duplicate_measure_names(replay(spark, folder).child_rows("DaxMeasures"))


def shared_dax_expressions(spark: SparkSession, folder: str) -> DataFrame:
    return P.shared_dax_expressions(replay(spark, folder).child_rows("DaxMeasures"))


def parameter_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return P.parameter_inventory(replay(spark, folder).child_rows("MParameters"))


def case_collisions(spark: SparkSession, folder: str) -> DataFrame:
    r = replay(spark, folder)
    return P.case_collisions(r.child_rows("ModelTables"), r.child_rows("ModelColumns"))


def orphan_relationships(spark: SparkSession, folder: str) -> DataFrame:
    r = replay(spark, folder)
    return P.orphan_relationships(r.child_rows("ModelRelationships"), r.child_rows("ModelColumns"))


def catalog_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    return P.catalog_integrity_check(_catalog(spark, folder))


def find_catalog_objects(spark: SparkSession, folder: str, term: str = "amount") -> DataFrame:
    return P.find_catalog_objects(_catalog(spark, folder), term)


def catalog_search_by_expression(spark: SparkSession, folder: str, term: str = "SALES") -> DataFrame:
    return P.expressions_with(_catalog(spark, folder), term)


def report_version_drift(spark: SparkSession, folder: str) -> DataFrame:
    return P.resaved_reports(read_table(spark, folder, "model_snapshots"))


def folder_rollup(spark: SparkSession, folder: str) -> DataFrame:
    r = replay(spark, folder)
    runs = r.inputs.scan_runs
    first = runs.agg(F.min("run_id").alias("run_id"))
    root = runs.join(first, "run_id").select("root_path")
    return P.folder_rollup(r.registry, r.child_rows("DaxMeasures"), root)


# ---- expressions and graphs -----------------------------------------------------------
def dax_function_usage(spark: SparkSession, folder: str) -> DataFrame:
    return X.dax_function_usage(replay(spark, folder).child_rows("DaxMeasures"))


def m_function_usage(spark: SparkSession, folder: str) -> DataFrame:
    return X.m_function_usage(replay(spark, folder).child_rows("PowerQueries"))


def data_source_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return X.data_source_inventory(replay(spark, folder).child_rows("PowerQueries"))


def measure_references(spark: SparkSession, folder: str) -> DataFrame:
    return X.measure_references(replay(spark, folder).child_rows("DaxMeasures"))


def unreferenced_columns(spark: SparkSession, folder: str) -> DataFrame:
    r = replay(spark, folder)
    return X.unreferenced_columns(r.child_rows("ModelColumns"), r.child_rows("DaxMeasures"),
                                  r.child_rows("DaxCalculatedTables"))


def measure_changes_between_runs(spark: SparkSession, folder: str) -> DataFrame:
    r = replay(spark, folder)
    ok = r.attempts.where(F.col("Status") == "Success").select("run_id", "file_path")
    loads = ok.join(r.file_ids.select("file_path", "FileId"), "file_path").withColumn(
        "load_rank", F.row_number().over(Window.partitionBy("FileId").orderBy("run_id")))
    defs = r.normalized["dax_measures"].join(loads.select("run_id", "file_path", "FileId"),
                                             ["run_id", "file_path"])
    return X.measure_changes(loads.select("FileId", "run_id", "load_rank"), defs)


def measure_dependency_depth(spark: SparkSession, folder: str) -> DataFrame:
    measures = replay(spark, folder).child_rows("DaxMeasures")
    edges = X.measure_references(measures).select(
        "FileId", F.col("MeasureName").alias("src"), F.col("referenced").alias("dst"))
    nodes = measures.where(F.col("MeasureName").isNotNull()).select("FileId", F.col("MeasureName").alias("node"))
    out = G.longest_paths(nodes, edges)
    return out.select("FileId", F.col("node").alias("MeasureName"), "depth", "in_cycle")


def measure_column_lineage(spark: SparkSession, folder: str) -> DataFrame:
    r = replay(spark, folder)
    return L.measure_column_lineage(r.child_rows("DaxMeasures"), r.child_rows("ModelColumns"))


def source_impact(spark: SparkSession, folder: str,
                  connectors: tuple[str, ...] = ("Sql.Database", "File.Contents", "Web.Contents", "SharePoint.Files")) -> DataFrame:
    r = replay(spark, folder)
    return L.source_impact(r.child_rows("PowerQueries"), r.child_rows("MParameters"), r.child_rows("DaxCalculatedTables"),
                           r.child_rows("DaxMeasures"), list(connectors))


def relationship_components(spark: SparkSession, folder: str) -> DataFrame:
    r = replay(spark, folder)
    tables = r.child_rows("ModelTables")
    rels = r.child_rows("ModelRelationships")
    nodes = tables.where(F.col("TableName").isNotNull()).select("FileId", F.col("TableName").alias("node")) \
        .unionByName(rels.where(F.col("FromTable").isNotNull()).select("FileId", F.col("FromTable").alias("node"))) \
        .unionByName(rels.where(F.col("ToTable").isNotNull()).select("FileId", F.col("ToTable").alias("node")))
    edges = rels.where(F.col("FromTable").isNotNull() & F.col("ToTable").isNotNull()).select(
        "FileId", F.col("FromTable").alias("src"), F.col("ToTable").alias("dst"))
    out = G.connected_components(nodes, edges)
    return out.select("FileId", F.col("node").alias("TableName"), "component")


def filter_reach(spark: SparkSession, folder: str) -> DataFrame:
    r = replay(spark, folder)
    return G.filter_reach(r.child_rows("ModelTables"), r.child_rows("ModelRelationships"))


# ---- approximate ------------------------------------------------------------------------
def approx_distinct_columns(spark: SparkSession, folder: str) -> DataFrame:
    return K.approx_distinct_columns(replay(spark, folder).child_rows("ModelColumns"))


def row_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return K.row_count_quantiles(replay(spark, folder).child_rows("ModelTables"))


def frequent_table_names(spark: SparkSession, folder: str) -> DataFrame:
    return K.frequent_table_names(replay(spark, folder).child_rows("ModelTables"))


def similar_models(spark: SparkSession, folder: str) -> DataFrame:
    return K.similar_models(replay(spark, folder).child_rows("ModelColumns"))


def audit_sample(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return K.audit_sample(replay(spark, folder).child_rows("ModelColumns"), "ModelColumnId", seed)


# ---- learned -------------------------------------------------------------------------------
def data_type_from_name(spark: SparkSession, folder: str) -> DataFrame:
    return T.data_type_from_name(replay(spark, folder).child_rows("ModelColumns"))
