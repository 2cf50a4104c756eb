"""Reports that need the scan history, checked against the plain-Python model."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from modelcatalog.plans import jobs
from tests.brute_force import Model, rows


def bag(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def model(folder):
    return Model(folder)


def last_attempt(model, path):
    run = max(r for (r, p) in model.attempts if p == path)
    return model.attempts[(run, path)]


def test_error_triage(spark, folder, model):
    want = Counter(last_attempt(model, p)["cause"] for p, r in model.registry.items() if r["Status"] == "Error")
    assert bag(jobs.error_triage(spark, folder)) == Counter({(c, n): 1 for c, n in want.items()})


def test_live_connection_inventory(spark, folder, model):
    want = Counter()
    for p, r in model.registry.items():
        if r["Status"] == "LiveConnection":
            d = last_attempt(model, p)["decode"]
            want[(d["connection_type"], d["database_name"])] += 1
    assert bag(jobs.live_connection_inventory(spark, folder)) == Counter({(a, b, n): 1 for (a, b), n in want.items()})


def test_vanished_files(spark, folder, model):
    listing = defaultdict(set)
    for r in rows(folder, "file_listings"):
        listing[r["file_path"]].add(r["run_id"])
    top = max(r["run_id"] for r in rows(folder, "scan_runs"))
    want = Counter((r["FileId"], p, max(listing[p]) if listing[p] else None, r["Status"])
                   for p, r in model.registry.items() if top not in listing[p])
    assert bag(jobs.vanished_files(spark, folder)) == want


def test_measure_changes_between_runs(spark, folder, model):
    want = Counter()
    for p, reg in model.registry.items():
        ok = sorted(r for (r, q) in model.attempts if q == p and model.attempts[(r, q)]["status"] == "Success")
        defs = [{(m["MeasureName"], m["Expression"]) for m in model.attempts[(r, p)]["rows"].get("DaxMeasures", [])}
                for r in ok]
        for i in range(1, len(ok)):
            for m in defs[i] - defs[i - 1]:
                want[(reg["FileId"], ok[i], "added", *m)] += 1
            for m in defs[i - 1] - defs[i]:
                want[(reg["FileId"], ok[i], "removed", *m)] += 1
    assert bag(jobs.measure_changes_between_runs(spark, folder)) == want


def test_folder_rollup(spark, folder, model):
    root = min(rows(folder, "scan_runs"), key=lambda r: r["run_id"])["root_path"]
    measures = Counter(m["FileId"] for m in model.children.get("DaxMeasures", []))
    groups = defaultdict(lambda: [0, 0, 0])
    for p, r in model.registry.items():
        if not p.startswith(root + "/"):
            continue
        folders = p[len(root) + 1:].split("/")[:-1]
        l1 = folders[0] if folders else ""
        l2 = folders[1] if len(folders) > 1 else ""
        for key in [(2, l1, l2), (1, l1, None), (0, None, None)]:
            g = groups[key]
            g[0] += 1
            g[1] += r["Status"] == "Success"
            g[2] += measures[r["FileId"]]
    want = Counter((*k, *v) for k, v in groups.items())
    assert bag(jobs.folder_rollup(spark, folder)) == want


def test_filter_reach(spark, folder):
    cat = {t: [r.asDict() for r in df.collect()] for t, df in jobs.replay(spark, folder).catalog().items()}
    out = defaultdict(set)
    nodes = defaultdict(set)
    for r in cat["ModelTables"]:
        if r["TableName"] is not None:
            nodes[r["FileId"]].add(r["TableName"])
    for r in cat["ModelRelationships"]:
        if not r["IsActive"] or r["FromTable"] is None or r["ToTable"] is None or r["FromTable"] == r["ToTable"]:
            continue
        out[(r["FileId"], r["ToTable"])].add(r["FromTable"])
        nodes[r["FileId"]] |= {r["ToTable"]}
        if r["Cardinality"] == "1:1" or r["CrossFilterDirection"] in ("Both", "2"):
            out[(r["FileId"], r["FromTable"])].add(r["ToTable"])
            nodes[r["FileId"]] |= {r["FromTable"]}
    want = Counter()
    for f, ns in nodes.items():
        for n in ns:
            seen, todo = set(), [n]
            while todo:
                for m in out[(f, todo.pop())]:
                    if m not in seen:
                        seen.add(m)
                        todo.append(m)
            seen.discard(n)
            want[(f, n, tuple(sorted(seen)), len(seen))] += 1
    assert bag(jobs.filter_reach(spark, folder)) == want


def test_data_type_prediction_beats_majority(spark, folder):
    pred = [r.asDict() for r in jobs.data_type_from_name(spark, folder).collect()]
    labelled = [r for r in pred if r["DataType"] is not None]
    held = [r for r in labelled if r["held_out"]]
    train = Counter(r["DataType"] for r in labelled if not r["held_out"])
    if not held or not train:
        pytest.skip("too few labelled columns")
    majority = train.most_common(1)[0][0]
    acc = sum(r["predicted_type"] == r["DataType"] for r in held) / len(held)
    base = sum(r["DataType"] == majority for r in held) / len(held)
    assert acc >= base
