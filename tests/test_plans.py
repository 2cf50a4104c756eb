"""Physical plans stay JVM-side and read only the columns they need."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from modelcatalog.operators import graphs, records
from modelcatalog.plans import ingest, jobs, replay
from modelcatalog.schemas import ALL_TABLES, CHILD_TABLES
from modelcatalog.sources.tables import ScanInputs

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("table", ALL_TABLES)
def test_catalog_plans_have_no_python(spark, folder, table):
    r = jobs.replay(spark, folder)
    df = r.registry if table == "PbixFiles" else r.child_rows(table)
    assert not PYTHON_NODES.search(plan_of(df))


@pytest.mark.parametrize("name", ["report_table_summary", "dax_function_usage", "relationship_components",
                                  "status_transitions", "similar_models", "run_change_counts"])
def test_report_plans_have_no_python(spark, folder, name):
    assert not PYTHON_NODES.search(plan_of(getattr(jobs, name)(spark, folder)))


def test_listing_scan_reads_only_needed_columns(spark, folder):
    plan = plan_of(jobs.discover_files(spark, folder))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas and all("content" not in s for s in schemas)


def some_records(spark, n: int):
    """Records made up for the test, each one twice."""
    rows = [(1, "/a.pbix", "schema", i % n, '{"Table": "T", "Column": "C"}') for i in range(2 * n)]
    return spark.createDataFrame(rows, "run_id long, file_path string, extract_name string, row_ord long, record string")


def test_records_are_normalised_by_small_methods(spark, monkeypatch):
    key, seen = "spark.sql.codegen.wholeStage", {}
    monkeypatch.setattr(replay, "stage", lambda df, name, **_: seen.update({name: spark.conf.get(key)}) or df)
    rows = replay.Replay(ScanInputs(None, None, None, some_records(spark, 5))).normalized_all
    assert seen == {"records": "true", "normalized": "false"} and spark.conf.get(key) == "true"
    assert [r.schema.TableName for r in rows.collect()] == ["T"] * 5


def test_more_records_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(records, "TASK_RECORDS", 100)
    kept = records.distinct_records(some_records(spark, 1000))
    assert kept.count() == 1000 and kept.rdd.getNumPartitions() == 20


def test_copies_are_found_in_order_of_extract(spark):
    """So that no task sorts its records again to write them in folders per extract."""
    rows = some_records(spark, 50).withColumn("file_path", F.concat(F.lit("/"), F.col("row_ord") % 5)) \
        .withColumn("extract_name", F.explode(F.array(*map(F.lit, ["schema", "metadata", "statistics"]))))
    tasks = records.distinct_records(rows).rdd.map(lambda r: r.extract_name).glom().collect()
    assert sum(map(len, tasks)) == 150 and all(t == sorted(t) for t in tasks)


def test_neighbouring_records_stay_together(spark):
    tasks = records.distinct_records(some_records(spark, 10_000)).rdd.map(lambda r: r.row_ord // records.CHUNK).glom().collect()
    assert sum(map(len, tasks)) == 10_000 and sorted(c for t in tasks for c in set(t)) == [0, 1, 2]


def test_a_run_joins_its_own_records_only(spark, folder, monkeypatch, tmp_path):
    plans, write = {}, ingest.write_tables
    monkeypatch.setattr(ingest, "write_tables", lambda tables, *rest: plans.update({t: plan_of(df) for t, df in tables.items()}) or write(tables, *rest))
    ingest.ingest_runs(jobs.inputs(spark, folder), ingest.CatalogStore(spark, str(tmp_path)), upto=1, judged=jobs.replay(spark, folder))
    assert [t for t in CHILD_TABLES if not re.search(r"run_id#\d+L? = 1\)", plans[t])] == []


def test_depth_builds_pairs_of_cycles_only(spark, monkeypatch):
    """A chain into a cycle of three, from which another chain leads out, and a chain by itself."""
    chains = [(1, f"{name}{i}", f"{name}{i + 1}") for name in "abc" for i in range(9)]
    edges = spark.createDataFrame([*chains, (1, "a9", "x"), (1, "x", "y"), (1, "y", "z"), (1, "z", "x"), (1, "z", "b0")], "FileId int, src string, dst string")
    nodes = edges.select("FileId", F.explode(F.array("src", "dst")).alias("node"))
    paired, closure = [], graphs.transitive_closure
    monkeypatch.setattr(graphs, "transitive_closure", lambda e: paired.append(e.count()) or closure(e))
    got = {r.node: (r.depth, r.in_cycle) for r in graphs.longest_paths(nodes, edges).collect()}
    assert paired == [3]
    assert got == {f"{n}{i}": (None if n == "a" else 9 - i, False) for n in "abc" for i in range(10)} | dict.fromkeys("xyz", (None, True))
