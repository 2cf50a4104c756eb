"""Changes of each run as a feed, and scans that decode only changed files, against a plain model."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from modelcatalog.plans import jobs
from modelcatalog.plans.changes import ChangeFeed, change_fields, changed_rows
from modelcatalog.plans.ingest import CatalogStore
from modelcatalog.schemas import ALL_TABLES, CHILD_TABLES, REGISTRY
from modelcatalog.session import scratch_path
from modelcatalog.sources.tables import TABLE_NAMES, read_table
from tests.brute_force import Model


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def model(folder):
    return Model(folder)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_changes_lead_to_the_catalog(spark, folder, model):
    root = scratch_path(spark, "feed")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.publish_catalog_changes(spark, folder, root).collect()}
    want, held, tried = {}, {}, set()
    for (run, path), attempt in sorted(model.attempts.items()):
        file_id = model.registry[path]["FileId"]
        want[run, REGISTRY, file_id] = (1, int(path in tried))
        tried.add(path)
        for t in CHILD_TABLES[:-1] if attempt["status"] == "Success" else []:
            rows = Counter(tuple(sorted(r.items())) for r in attempt["rows"].get(t, []))
            old = held.get((t, path), Counter())
            if rows != old:
                want[run, t, file_id] = ((rows - old).total(), (old - rows).total())
            held[t, path] = rows
    assert {k: v for k, v in got.items() if k[1] != "ModelRawExtracts"} == want
    assert any(k[0] > 1 for k in got if k[1] == "ModelRawExtracts")

    feed, catalog = ChangeFeed(spark, root), jobs.replay(spark, folder).catalog()
    for t in ALL_TABLES:
        changes, names = feed.changes(t), [f.name for f in change_fields(t)]
        added, removed = (bag(changes.where(F.col("change") == c).select(names)) for c in ("added", "removed"))
        added.subtract(removed)
        assert +added == bag(catalog[t].select(names)) and not -added, t
    before = feed.published().count()
    assert bag(jobs.publish_catalog_changes(spark, folder, root)) == Counter({k + v: 1 for k, v in got.items()})
    assert feed.published().count() == before


def test_equal_rows_cancel_out(spark):
    """Repeats count, NULL equals NULL, and archived JSON is compared by value."""
    rows = [(2, 1, 7, "schema", '[{"a": 1.50, "b": null}]')] * 3 + [(2, -1, 7, "schema", '[{"b":null,"a":1.5}]')] * 2
    rows += [(2, 1, 7, None, None), (2, -1, 7, None, None), (3, -1, 7, "tables", "[1]"), (3, 1, 7, "tables", '["1"]')]
    df = spark.createDataFrame(rows, "as_of long, sign int, FileId int, ExtractName string, ExtractJson string")
    got = Counter((r.run_id, r.change, r.ExtractName) for r in changed_rows(df, "ModelRawExtracts").collect())
    assert got == {(2, "added", "schema"): 1, (3, "removed", "tables"): 1, (3, "added", "tables"): 1}


def test_only_changed_files_are_decoded(spark, folder, model, tmp_path):
    """The decoder's answers for files that are to be skipped are taken away, so using one would show."""
    want, state = {}, {}
    for (run, path), a in sorted(model.attempts.items()):
        status, content, loaded = state.get(path, (None, None, None))
        skipped = status == "Success" and content is not None and content == a["hash"]
        if not skipped:
            status, loaded = a["status"], run if a["status"] == "Success" else loaded
        state[path] = status, a["hash"], loaded
        want[run, path] = skipped, status, loaded
    skips = [k for k, v in want.items() if v[0]]
    assert len(skips) > len(want) / 3
    gone = spark.createDataFrame(skips, "run_id long, file_path string")
    for name in TABLE_NAMES[:4]:
        rows = read_table(spark, folder, name)
        if name in ("decoded_models", "extract_records"):
            rows = rows.join(gone, ["run_id", "file_path"], "left_anti")
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    root = scratch_path(spark, "changed-only")
    got = {(r.run_id, r.FilePath): tuple(r)[2:] for r in jobs.ingest_changed_files(spark, str(tmp_path), root).collect()}
    assert got == want
    catalog = CatalogStore(spark, root).read()
    assert {r.FilePath: (r.FileId, r.FileHash, r.Status, r.ScanStartedAt, r.ScanFinishedAt) for r in catalog[REGISTRY].collect()} == {
        p: (r["FileId"], r["FileHash"], state[p][0], r["ScanStartedAt"], r["ScanFinishedAt"]) for p, r in model.registry.items()}
    for t in CHILD_TABLES:
        rows = Counter({model.registry[p]["FileId"]: len(model.attempts[s[2], p]["rows"].get(t, [])) for p, s in state.items() if s[2]})
        assert {r.FileId: r["count"] for r in catalog[t].groupBy("FileId").count().collect()} == dict(+rows), t
