"""The Spark catalog after all runs equals a plain-Python model of the rules."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from modelcatalog.plans.replay import Replay
from modelcatalog.sources.tables import read_inputs
from tests.brute_force import Model

FOLDERS = ["sf0.001", "odd", "sf0.01"]

CHILD_COLUMNS = {
    "ModelTables": ["FileId", "TableName", "IsCalculatedTable", "TableRowCount"],
    "ModelColumns": ["FileId", "TableName", "ColumnName", "DataType", "IsHidden", "IsKey", "SortByColumn"],
    "DaxMeasures": ["FileId", "TableName", "MeasureName", "Expression", "FormatString", "IsHidden", "Description"],
    "DaxCalculatedTables": ["FileId", "TableName", "Expression"],
    "PowerQueries": ["FileId", "TableName", "Expression"],
    "MParameters": ["FileId", "ParameterName", "Description", "Expression", "ModifiedTime"],
    "ModelRelationships": ["FileId", "FromTable", "FromColumn", "ToTable", "ToColumn", "Cardinality",
                           "CrossFilterDirection", "IsActive"],
    "ModelColumnStatistics": ["FileId", "TableName", "ColumnName", "Cardinality", "TotalSizeBytes",
                              "DataSizeBytes", "DictionarySizeBytes", "Encoding"],
    "ModelMetadata": ["FileId", "MetadataKey", "MetadataValue"],
    "ModelRawExtracts": ["FileId", "ExtractName"],
}


@pytest.fixture(scope="module", params=FOLDERS)
def pair(request, spark, data_root):
    folder = str(data_root / request.param)
    return Replay(read_inputs(spark, folder)), Model(folder)


def test_registry(pair):
    replay, model = pair
    got = {r["FilePath"]: r.asDict() for r in replay.registry.collect()}
    assert set(got) == set(model.registry)
    for path, want in model.registry.items():
        row = got[path]
        for c in ["FileId", "FileName", "FilePathHash", "FileSizeBytes", "FileHash", "ScanStartedAt",
                  "ScanFinishedAt", "Status"]:
            assert row[c] == want[c], (path, c, row[c], want[c])
        if want["Status"] in ("Success", "LiveConnection", "NoModel"):
            assert row["ErrorMessage"] == want["ErrorMessage"], path
        else:
            assert row["ErrorMessage"] is not None


@pytest.mark.parametrize("table", list(CHILD_COLUMNS))
def test_child_table(pair, table):
    replay, model = pair
    cols = CHILD_COLUMNS[table]
    got = Counter(tuple(r[c] for c in cols) for r in replay.child_rows(table).select(*cols).collect())
    want = Counter(tuple(row.get(c) for c in cols) for row in model.children.get(table, []))
    assert got == want


def test_child_ids_unique(pair):
    replay, _ = pair
    for table in CHILD_COLUMNS:
        df = replay.child_rows(table)
        idc = df.columns[0]
        assert df.count() == df.select(idc).distinct().count(), table


def test_outcomes_and_rules(pair):
    replay, model = pair
    got = {(r["run_id"], r["file_path"]): (r["Status"], r["broken_rules"]) for r in replay.attempts.collect()}
    assert set(got) == set(model.attempts)
    for key, a in model.attempts.items():
        assert got[key][0] == a["status"], key
        if "rules" in a:
            assert got[key][1] == a["rules"], key


def test_status_transitions_and_summary(pair):
    replay, model = pair
    from modelcatalog.operators.reports import status_transitions
    want = Counter()
    last = {}
    for (run, path) in sorted(model.attempts, key=lambda k: k[0]):
        s = model.attempts[(run, path)]["status"]
        prev = last.get(path)
        if prev != s:
            want[(path, run, prev, s)] += 1
        last[path] = s
    got = Counter(tuple(r) for r in status_transitions(replay.attempts_in_order()).collect())
    assert got == want
    per_run = Counter()
    ok = Counter()
    for (run, _), a in model.attempts.items():
        per_run[run] += 1
        ok[run] += a["status"] == "Success"
    for r in replay.run_summary().collect():
        assert (r["success"], r["errors"], r["total"]) == (ok[r["run_id"]], per_run[r["run_id"]] - ok[r["run_id"]],
                                                          per_run[r["run_id"]])


def test_registry_history(pair):
    replay, model = pair
    runs = sorted({r for r, _ in model.attempts})
    ids = {p: v["FileId"] for p, v in model.registry.items()}
    want = Counter()
    for r in runs:
        latest = {}
        for (run, path), a in model.attempts.items():
            if run <= r and (path not in latest or latest[path][0] < run):
                latest[path] = (run, a)
        for path, (_, a) in latest.items():
            want[(r, path, ids[path], a["hash"], a["status"], a["started"])] += 1
    got = Counter(tuple(x) for x in replay.history().where(F.col("run_id").isin(runs)).collect())
    assert got == want


def test_stale_children(pair):
    replay, model = pair
    from modelcatalog.operators.reports import child_row_counts, stale_children
    counts = Counter()
    for rows in model.children.values():
        for row in rows:
            counts[row["FileId"]] += 1
    want = Counter()
    for path, reg in model.registry.items():
        if reg["Status"] != "Success" and counts[reg["FileId"]]:
            last_ok = max(r for (r, p) in model.attempts if p == path and model.attempts[(r, p)]["status"] == "Success")
            want[(reg["FileId"], path, reg["Status"], last_ok, counts[reg["FileId"]])] += 1
    got = stale_children(replay.registry, child_row_counts(replay.catalog()), replay.child_source_runs())
    assert Counter(tuple(r) for r in got.collect()) == want
