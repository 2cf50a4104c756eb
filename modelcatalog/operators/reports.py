"""Reports over the catalog and the scan history.

All are DataFrame aggregations and joins keyed by FileId or path; any
per-file grouping aggregates partially before its shuffle, so a very large
report does not overload one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelcatalog.functions.text import under_root
from modelcatalog.schemas import CHILD_TABLES, REGISTRY

STATUSES = ["Success", "LiveConnection", "NoModel", "Error"]


def report_table_summary(model_tables: DataFrame) -> DataFrame:
    """Per report: model tables, calculated ones, and the recorded row counts."""
    return model_tables.groupBy("FileId").agg(
        F.count(F.lit(1)).alias("table_count"),
        F.count_if(F.col("IsCalculatedTable")).alias("calculated_tables"),
        F.count("TableRowCount").alias("tables_with_row_count"),
        F.sum("TableRowCount").cast("long").alias("row_count_sum"))


def duplicate_report_content(registry: DataFrame) -> DataFrame:
    """Registered files whose bytes are identical under different paths."""
    return registry.where(F.col("FileHash").isNotNull()).groupBy("FileHash").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.array_sort(F.collect_list("FilePath")).alias("paths")).where(F.col("file_count") >= 2)


def status_transitions(ordered_attempts: DataFrame) -> DataFrame:
    """Per path, each run whose outcome differs from the path's previous attempt."""
    a = ordered_attempts
    changed = F.col("previous_status").isNull() | (F.col("previous_status") != F.col("Status"))
    return a.where(changed).select("file_path", "run_id", "previous_status",
                                   F.col("Status").alias("status"))


def hidden_column_ratio(columns: DataFrame) -> DataFrame:
    agg = columns.groupBy("FileId").agg(
        F.count(F.lit(1)).alias("column_count"),
        F.count_if(F.col("IsHidden")).alias("hidden"),
        F.count_if(F.col("IsHidden").isNull()).alias("unknown_hidden"))
    return agg.withColumn("hidden_share", F.col("hidden") / F.col("column_count"))


def relationship_activity(relationships: DataFrame) -> DataFrame:
    return relationships.groupBy("FileId").agg(
        F.count(F.lit(1)).alias("relationships"),
        F.count_if(F.col("IsActive")).alias("active"),
        F.count_if(~F.col("IsActive")).alias("inactive"),
        F.count_if(F.col("IsActive").isNull()).alias("unknown_state"))


def encoding_mix(statistics: DataFrame) -> DataFrame:
    return statistics.groupBy("FileId", "Encoding").agg(
        F.count(F.lit(1)).alias("column_count"),
        F.sum("TotalSizeBytes").cast("long").alias("total_bytes"))


def top_with_ties(df: DataFrame, value: str, k: int, rank_name: str) -> DataFrame:
    """Rows whose rank (1 + number of rows with a larger ``value``) is at most
    ``k``; ties at the boundary are all kept.

    The ``k``-th largest value comes from ``orderBy().limit(k)``, which keeps
    a top ``k`` per task and merges those, so no task sees more than a few
    ``k`` rows. At most ``k`` distinct values reach that cut; they are ranked
    by their counts, so rows tied at the cut never meet in one task.
    """
    nonnull = df.where(F.col(value).isNotNull())
    cut = nonnull.select(value).orderBy(F.col(value).desc()).limit(k).agg(F.min(value).alias("_cut"))
    cand = nonnull.join(F.broadcast(cut), F.col(value) >= F.col("_cut")).drop("_cut")
    larger = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = cand.groupBy(value).count().select(
        value, (F.coalesce(F.sum("count").over(larger), F.lit(0)) + 1).cast("int").alias(rank_name))
    return cand.join(F.broadcast(ranks), value).select(*df.columns, rank_name)


def storage_top_columns(statistics: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` statistics rows with the largest stored size, ties kept."""
    s = statistics.select("FileId", "TableName", "ColumnName", "TotalSizeBytes")
    return top_with_ties(s, "TotalSizeBytes", k, "size_rank")


def largest_models(statistics: DataFrame, registry: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` reports with the most stored bytes, ties kept."""
    per_file = statistics.groupBy("FileId").agg(
        F.count(F.lit(1)).alias("column_count"),
        F.sum("TotalSizeBytes").cast("long").alias("total_bytes"))
    ranked = top_with_ties(per_file, "total_bytes", k, "size_rank")
    return ranked.join(registry.select("FileId", "FilePath"), "FileId", "left").select(
        "FileId", "FilePath", "column_count", "total_bytes", "size_rank")


def duplicate_measure_names(measures: DataFrame) -> DataFrame:
    return measures.where(F.col("MeasureName").isNotNull()).groupBy("FileId", "MeasureName").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("Expression").alias("expressions"),
        F.array_sort(F.collect_set("TableName")).alias("table_list")).where(F.col("occurrences") >= 2)


def shared_dax_expressions(measures: DataFrame, min_files: int = 5) -> DataFrame:
    m = measures.where(F.col("Expression").isNotNull())
    return m.groupBy("Expression").agg(
        F.count_distinct("FileId").alias("files"),
        F.count(F.lit(1)).alias("measures"),
        F.count_distinct("MeasureName").alias("names")).where(F.col("files") >= min_files)


def parameter_inventory(parameters: DataFrame) -> DataFrame:
    return parameters.where(F.col("ParameterName").isNotNull()).groupBy("ParameterName").agg(
        F.count_distinct("FileId").alias("files"),
        F.count_distinct("Expression").alias("definitions"),
        F.max("ModifiedTime").alias("last_modified"))


def case_collisions(model_tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Table names within a report differing only by case or surrounding blanks."""
    names = model_tables.select("FileId", "TableName").unionByName(
        columns.select("FileId", "TableName")).where(F.col("TableName").isNotNull()).distinct()
    folded = F.lower(F.regexp_replace(F.col("TableName"), r"(?U)^\s+|\s+$", ""))
    g = names.groupBy("FileId", folded.alias("folded_name")).agg(
        F.array_sort(F.collect_set("TableName")).alias("variants"))
    return g.where(F.size("variants") >= 2)


def orphan_relationships(relationships: DataFrame, columns: DataFrame) -> DataFrame:
    """Relationship rows whose endpoint column is not in the report's columns."""
    cols = columns.where(F.col("TableName").isNotNull() & F.col("ColumnName").isNotNull()) \
        .select("FileId", "TableName", "ColumnName").distinct()
    r = relationships
    frm = cols.select("FileId", F.col("TableName").alias("FromTable"),
                      F.col("ColumnName").alias("FromColumn"), F.lit(True).alias("_from_ok"))
    to = cols.select("FileId", F.col("TableName").alias("ToTable"),
                     F.col("ColumnName").alias("ToColumn"), F.lit(True).alias("_to_ok"))
    j = r.join(frm, ["FileId", "FromTable", "FromColumn"], "left") \
        .join(to, ["FileId", "ToTable", "ToColumn"], "left")
    f_missing = F.col("_from_ok").isNull()
    t_missing = F.col("_to_ok").isNull()
    missing = (F.when(f_missing & t_missing, F.lit("both")).when(f_missing, F.lit("from"))
               .when(t_missing, F.lit("to")))
    return j.where(f_missing | t_missing).select("FileId", "FromTable", "FromColumn", "ToTable",
                                                 "ToColumn", missing.alias("missing"))


def child_row_counts(catalog: dict[str, DataFrame]) -> DataFrame:
    """Per registered report, its row count in each child table (0 included).

    One union of FileIds tagged by table and a single pivoted count, which
    aggregates on the map side before its shuffle.
    """
    names = ["model_tables", "model_columns", "measures", "calculated_tables", "power_queries",
             "m_parameters", "relationships", "column_statistics", "metadata", "raw_extracts"]
    tagged = reduce(DataFrame.unionByName, [
        catalog[t].select("FileId", F.lit(i).alias("_t")) for i, t in enumerate(CHILD_TABLES)])
    counts = tagged.groupBy("FileId").agg(*[F.count_if(F.col("_t") == i).alias(n) for i, n in enumerate(names)])
    reg = catalog[REGISTRY].select("FileId")
    j = reg.join(counts, "FileId", "left")
    return j.select("FileId", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])


def stale_children(registry: DataFrame, counts: DataFrame, sources: DataFrame) -> DataFrame:
    """Files whose latest scan failed but which still show rows of an older load."""
    total = reduce(lambda a, b: a + b, [F.col(c) for c in counts.columns if c != "FileId"])
    c = counts.select("FileId", total.alias("child_rows"))
    j = registry.where(F.col("Status") != "Success").join(c, "FileId").where(F.col("child_rows") > 0)
    return j.join(sources.select("FileId", F.col("run_id").alias("last_success_run")), "FileId", "left") \
        .select("FileId", "FilePath", "Status", "last_success_run", "child_rows")


def live_connection_inventory(registry: DataFrame, last_attempts: DataFrame) -> DataFrame:
    live = registry.where(F.col("Status") == "LiveConnection").select(F.col("FilePath").alias("file_path"))
    j = live.join(last_attempts.select("file_path", "connection_type", "database_name"), "file_path")
    return j.groupBy("connection_type", "database_name").agg(F.count(F.lit(1)).alias("files"))


def error_triage(registry: DataFrame, last_attempts: DataFrame) -> DataFrame:
    err = registry.where(F.col("Status") == "Error").select(F.col("FilePath").alias("file_path"))
    j = err.join(last_attempts.select("file_path", "cause"), "file_path")
    return j.groupBy("cause").agg(F.count(F.lit(1)).alias("files"))


def vanished_files(registry: DataFrame, file_listings: DataFrame, scan_runs: DataFrame) -> DataFrame:
    """Registered files absent from the latest run's listing, with the last run listing them."""
    last_run = scan_runs.agg(F.max("run_id").alias("_last"))
    seen = file_listings.select("run_id", F.col("file_path").alias("FilePath")) \
        .groupBy("FilePath").agg(F.max("run_id").alias("last_seen_run"))
    j = registry.join(seen, "FilePath", "left").join(F.broadcast(last_run), how="cross")
    return j.where(F.col("last_seen_run").isNull() | (F.col("last_seen_run") != F.col("_last"))) \
        .select("FileId", "FilePath", "last_seen_run", "Status")


def listing_anomalies(file_listings: DataFrame, scan_runs: DataFrame) -> DataFrame:
    """Suspicious listing entries: clock skew, placeholder dates, empty or
    unreadable files, repeated entries."""
    per = file_listings.groupBy("run_id", "file_path").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("modified_at").alias("_max_mod"), F.min("modified_at").alias("_min_mod"),
        F.min("file_size").alias("_min_size"),
        F.max(F.col("content").isNull().cast("int")).alias("_unreadable"))
    runs = scan_runs.select("run_id", "started_at")
    j = per.join(F.broadcast(runs), "run_id", "left")
    flags = F.array_compact(F.array(
        F.when(F.col("_max_mod") > F.col("started_at"), F.lit("future_time")),
        F.when(F.col("_min_mod") < F.lit("1990-01-01").cast("timestamp_ntz"), F.lit("old_time")),
        F.when(F.col("_min_size") == 0, F.lit("empty")),
        F.when(F.col("_unreadable") == 1, F.lit("unreadable")),
        F.when(F.col("_n") > 1, F.lit("repeated"))))
    return j.select("run_id", "file_path", F.array_sort(flags).alias("anomalies")) \
        .where(F.size("anomalies") > 0)


def run_change_counts(ordered_attempts: DataFrame, file_ids: DataFrame, scan_runs: DataFrame) -> DataFrame:
    """Per run: discovered files new, changed or unchanged against the
    registry of earlier runs, and registered files under its root it did not
    discover."""
    a = ordered_attempts
    is_new = F.col("previous_run").isNull()
    changed = ~is_new & ~F.col("FileHash").eqNullSafe(F.col("previous_hash"))
    per_run = a.groupBy("run_id").agg(
        F.count_if(is_new).alias("new_files"), F.count_if(changed).alias("changed_files"),
        F.count_if(~is_new & ~changed).alias("unchanged_files"))
    vanished = vanished_by_run(a, file_ids, scan_runs).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("vanished_files"))
    runs = scan_runs.select("run_id").distinct()
    j = runs.join(per_run, "run_id", "left").join(vanished, "run_id", "left")
    return j.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                for c in ["new_files", "changed_files", "unchanged_files", "vanished_files"]])


def vanished_by_run(ordered_attempts: DataFrame, file_ids: DataFrame, scan_runs: DataFrame) -> DataFrame:
    """(run_id, file_path, FileHash): paths registered before a run, under its
    root, that it did not discover, with their registered hash then.

    Pairs each registered path with the later runs whose root holds it:
    ``scan_runs`` is a control table with one row per run, so the pairing
    grows rows by at most the number of runs.
    """
    runs = scan_runs.select(F.col("run_id").alias("r"), "root_path")
    reg = file_ids.select("file_path", "first_run_id")
    pairs = reg.join(F.broadcast(runs), (F.col("first_run_id") < F.col("r"))
                     & under_root(F.col("file_path"), F.col("root_path")))
    seen = ordered_attempts.select(F.col("run_id").alias("r"), "file_path")
    missing = pairs.join(seen, ["r", "file_path"], "left_anti")
    hist = ordered_attempts.select("file_path", F.col("run_id").alias("ar"), "FileHash")
    with_hash = missing.join(hist, "file_path").where(F.col("ar") < F.col("r")) \
        .groupBy("r", "file_path").agg(F.max_by("FileHash", "ar").alias("FileHash"))
    return with_hash.select(F.col("r").alias("run_id"), "file_path", "FileHash")


def rename_candidates(ordered_attempts: DataFrame, file_ids: DataFrame, scan_runs: DataFrame) -> DataFrame:
    """Pairs of a newly appearing path and a vanished registered path with
    identical bytes, per run."""
    new = ordered_attempts.where(F.col("previous_run").isNull() & F.col("FileHash").isNotNull()) \
        .select("run_id", F.col("file_path").alias("new_path"), "FileHash")
    gone = vanished_by_run(ordered_attempts, file_ids, scan_runs).where(F.col("FileHash").isNotNull()) \
        .select("run_id", F.col("file_path").alias("old_path"), "FileHash")
    return gone.join(new, ["run_id", "FileHash"]).select("run_id", "old_path", "new_path", "FileHash")


def catalog_integrity_check(catalog: dict[str, DataFrame]) -> DataFrame:
    """Every violated catalog invariant; a correct catalog gives no rows."""
    reg = catalog[REGISTRY]
    pieces = []
    ids = reg.select("FileId")
    for t in CHILD_TABLES:
        orphans = catalog[t].join(ids, "FileId", "left_anti").select(
            F.lit("orphan").alias("rule"), F.lit(t).alias("table_name"), "FileId",
            F.lit("child row without a registry row").alias("detail"))
        pieces.append(orphans)
        idc = catalog[t].columns[0]
        dup = catalog[t].groupBy(idc).agg(F.count(F.lit(1)).alias("_n"), F.min("FileId").alias("FileId")) \
            .where(F.col("_n") > 1).select(F.lit("duplicate_id").alias("rule"), F.lit(t).alias("table_name"),
                                            "FileId", F.concat(F.lit(f"{idc}="), F.col(idc).cast("string")).alias("detail"))
        pieces.append(dup)
    dup_ids = reg.groupBy("FileId").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(
        F.lit("duplicate_id").alias("rule"), F.lit(REGISTRY).alias("table_name"), "FileId",
        F.lit("FileId used twice").alias("detail"))
    pieces.append(dup_ids)
    hashes = reg.groupBy("FilePathHash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    pieces.append(reg.join(hashes, "FilePathHash").select(
        F.lit("duplicate_path_key").alias("rule"), F.lit(REGISTRY).alias("table_name"), "FileId",
        F.col("FilePathHash").alias("detail")))
    pieces.append(reg.where(~F.col("Status").isin(*STATUSES) | F.col("Status").isNull()).select(
        F.lit("bad_status").alias("rule"), F.lit(REGISTRY).alias("table_name"), "FileId",
        F.coalesce(F.col("Status"), F.lit("NULL")).alias("detail")))
    pieces.append(reg.where(F.col("ScanFinishedAt").isNull()).select(
        F.lit("open_scan").alias("rule"), F.lit(REGISTRY).alias("table_name"), "FileId",
        F.lit("ScanFinishedAt is NULL").alias("detail")))
    return reduce(DataFrame.unionByName, pieces).select(
        "rule", "table_name", F.col("FileId").cast("int"), "detail")


def find_catalog_objects(catalog: dict[str, DataFrame], term: str) -> DataFrame:
    """Tables, columns, measures and parameters whose name contains ``term``,
    ignoring case."""
    needle = F.lit(term.lower())
    parts = [
        catalog["ModelTables"].select(F.lit("table").alias("kind"), "FileId",
                                      F.lit(None).cast("string").alias("owner"),
                                      F.col("TableName").alias("name")),
        catalog["ModelColumns"].select(F.lit("column").alias("kind"), "FileId",
                                       F.col("TableName").alias("owner"), F.col("ColumnName").alias("name")),
        catalog["DaxMeasures"].select(F.lit("measure").alias("kind"), "FileId",
                                      F.col("TableName").alias("owner"), F.col("MeasureName").alias("name")),
        catalog["MParameters"].select(F.lit("parameter").alias("kind"), "FileId",
                                      F.lit(None).cast("string").alias("owner"),
                                      F.col("ParameterName").alias("name")),
    ]
    found = reduce(DataFrame.unionByName, parts).where(F.contains(F.lower(F.col("name")), needle))
    j = found.join(catalog[REGISTRY].select("FileId", "FilePath"), "FileId", "left")
    return j.select("kind", "FileId", "FilePath", "owner", "name")


def folder_rollup(registry: DataFrame, measures: DataFrame, root: DataFrame) -> DataFrame:
    """Files, successful files and measures by the first two folder levels
    below the share root, with subtotals and a grand total.

    ``root`` is a one-row DataFrame holding ``root_path``.
    """
    per_file = measures.groupBy("FileId").agg(F.count(F.lit(1)).alias("_m"))
    r = registry.join(F.broadcast(root), how="cross").where(under_root(F.col("FilePath"), F.col("root_path")))
    rest = F.expr("substring(FilePath, length(root_path) + 2)")
    folders = F.slice(F.split(rest, "/", -1), 1, F.greatest(F.size(F.split(rest, "/", -1)) - 1, F.lit(0)))
    r = r.withColumn("_folders", folders)
    lvl1 = F.coalesce(F.try_element_at(F.col("_folders"), F.lit(1)), F.lit(""))
    lvl2 = F.coalesce(F.try_element_at(F.col("_folders"), F.lit(2)), F.lit(""))
    j = r.select("FileId", "Status", lvl1.alias("level1"), lvl2.alias("level2")) \
        .join(per_file, "FileId", "left")
    g = j.rollup("level1", "level2").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("Status") == "Success").alias("success_files"),
        F.coalesce(F.sum("_m"), F.lit(0)).cast("long").alias("measures"))
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return g.select(level.cast("int").alias("grouping_level"), "level1", "level2", "files",
                    "success_files", "measures")


def resaved_reports(snapshots: DataFrame) -> DataFrame:
    """Runs in which a report's file changed but its set of columns did not.

    Each snapshot with a hash and a column list is compared with the path's one
    before, however many runs lie between. Column order, repeats and types don't
    matter; names are compared exactly, NULL equal to NULL.
    """
    pairs = F.transform(F.filter("columns", lambda c: c.isNotNull()), lambda c: F.to_json(F.struct(c["table_name"], c["column_name"])))
    kept = snapshots.where(F.col("file_hash").isNotNull() & F.col("columns").isNotNull()) \
        .select("file_path", "run_id", "file_hash", F.sha2(F.to_json(F.array_sort(F.array_distinct(pairs))), 256).alias("_structure")) \
        .dropDuplicates(["file_path", "run_id"])
    path = Window.partitionBy("file_path").orderBy("run_id")
    before = kept.select("*", F.lag("run_id").over(path).alias("previous_run_id"), F.lag("file_hash").over(path).alias("previous_hash"),
                         F.lag("_structure").over(path).alias("_before"))
    return before.where((F.col("file_hash") != F.col("previous_hash")) & (F.col("_structure") == F.col("_before"))) \
        .select("file_path", "run_id", "previous_run_id", "previous_hash", "file_hash")


def expressions_with(catalog: dict[str, DataFrame], term: str) -> DataFrame:
    """Measures, calculated tables and load queries whose expression contains ``term``, ignoring case."""
    kinds = [("measure", "DaxMeasures", F.col("TableName"), "MeasureName"), ("calculated_table", "DaxCalculatedTables", F.lit(None), "TableName"),
             ("power_query", "PowerQueries", F.lit(None), "TableName")]
    found = reduce(DataFrame.unionByName, [
        catalog[t].where(F.contains(F.lower("Expression"), F.lower(F.lit(term)))).select(
            F.lit(kind).alias("kind"), "FileId", owner.cast("string").alias("owner"), F.col(name).alias("name")) for kind, t, owner, name in kinds])
    return found.join(catalog["PbixFiles"].select("FileId", "FilePath"), "FileId").select("kind", "FileId", "FilePath", "owner", "name")
