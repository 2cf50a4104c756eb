"""Reports over the catalog equal plain-Python computations over the
collected catalog rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
import regex

from modelcatalog.operators import expressions, reports
from modelcatalog.plans import jobs

FOLDERS = ["sf0.01", "odd"]


def bag(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def cat(spark, folder):
    return {t: [r.asDict() for r in df.collect()] for t, df in jobs.replay(spark, folder).catalog().items()}


def test_report_table_summary(spark, folder, cat):
    per = defaultdict(list)
    for r in cat["ModelTables"]:
        per[r["FileId"]].append(r)
    want = Counter()
    for f, rows in per.items():
        counts = [r["TableRowCount"] for r in rows if r["TableRowCount"] is not None]
        want[(f, len(rows), sum(r["IsCalculatedTable"] for r in rows), len(counts),
              sum(counts) if counts else None)] += 1
    assert bag(jobs.report_table_summary(spark, folder)) == want


def test_hidden_column_ratio(spark, folder, cat):
    per = defaultdict(list)
    for r in cat["ModelColumns"]:
        per[r["FileId"]].append(r["IsHidden"])
    want = Counter((f, len(h), sum(x is True for x in h), sum(x is None for x in h),
                    sum(x is True for x in h) / len(h)) for f, h in per.items())
    assert bag(jobs.hidden_column_ratio(spark, folder)) == want


def test_relationship_activity(spark, folder, cat):
    per = defaultdict(list)
    for r in cat["ModelRelationships"]:
        per[r["FileId"]].append(r["IsActive"])
    want = Counter((f, len(a), sum(x is True for x in a), sum(x is False for x in a), sum(x is None for x in a))
                   for f, a in per.items())
    assert bag(jobs.relationship_activity(spark, folder)) == want


def test_encoding_mix(spark, folder, cat):
    per = defaultdict(list)
    for r in cat["ModelColumnStatistics"]:
        per[(r["FileId"], r["Encoding"])].append(r["TotalSizeBytes"])
    want = Counter()
    for (f, e), sizes in per.items():
        s = [x for x in sizes if x is not None]
        want[(f, e, len(sizes), sum(s) if s else None)] += 1
    assert bag(jobs.encoding_mix(spark, folder)) == want


def test_storage_top_columns(spark, folder, cat):
    rows = [r for r in cat["ModelColumnStatistics"] if r["TotalSizeBytes"] is not None]
    want = Counter()
    for r in rows:
        rank = 1 + sum(o["TotalSizeBytes"] > r["TotalSizeBytes"] for o in rows)
        if rank <= 100:
            want[(r["FileId"], r["TableName"], r["ColumnName"], r["TotalSizeBytes"], rank)] += 1
    assert bag(jobs.storage_top_columns(spark, folder)) == want


def test_largest_models(spark, folder, cat):
    paths = {r["FileId"]: r["FilePath"] for r in cat["PbixFiles"]}
    per = defaultdict(list)
    for r in cat["ModelColumnStatistics"]:
        per[r["FileId"]].append(r["TotalSizeBytes"])
    totals = {f: (len(s), sum(x for x in s if x is not None)) for f, s in per.items()
              if any(x is not None for x in s)}
    want = Counter()
    for f, (n, total) in totals.items():
        rank = 1 + sum(t > total for _, t in totals.values())
        if rank <= 50:
            want[(f, paths.get(f), n, total, rank)] += 1
    assert bag(jobs.largest_models(spark, folder)) == want


def test_duplicate_measure_names(spark, folder, cat):
    per = defaultdict(list)
    for r in cat["DaxMeasures"]:
        if r["MeasureName"] is not None:
            per[(r["FileId"], r["MeasureName"])].append(r)
    want = Counter()
    for (f, m), rows in per.items():
        if len(rows) >= 2:
            want[(f, m, len(rows), len({r["Expression"] for r in rows if r["Expression"] is not None}),
                  tuple(sorted({r["TableName"] for r in rows if r["TableName"] is not None})))] += 1
    assert bag(jobs.duplicate_measure_names(spark, folder)) == want


def test_shared_dax_expressions(spark, folder, cat):
    per = defaultdict(list)
    for r in cat["DaxMeasures"]:
        if r["Expression"] is not None:
            per[r["Expression"]].append(r)
    want = Counter()
    for e, rows in per.items():
        files = {r["FileId"] for r in rows}
        if len(files) >= 5:
            want[(e, len(files), len(rows), len({r["MeasureName"] for r in rows if r["MeasureName"] is not None}))] += 1
    assert bag(jobs.shared_dax_expressions(spark, folder)) == want


def test_parameter_inventory(spark, folder, cat):
    per = defaultdict(list)
    for r in cat["MParameters"]:
        if r["ParameterName"] is not None:
            per[r["ParameterName"]].append(r)
    want = Counter()
    for p, rows in per.items():
        times = [r["ModifiedTime"] for r in rows if r["ModifiedTime"] is not None]
        want[(p, len({r["FileId"] for r in rows}), len({r["Expression"] for r in rows if r["Expression"] is not None}),
              max(times) if times else None)] += 1
    assert bag(jobs.parameter_inventory(spark, folder)) == want


def test_case_collisions(spark, folder, cat):
    per = defaultdict(set)
    for t in ("ModelTables", "ModelColumns"):
        for r in cat[t]:
            if r["TableName"] is not None:
                per[(r["FileId"], r["TableName"].strip().lower())].add(r["TableName"])
    want = Counter((f, k, tuple(sorted(v))) for (f, k), v in per.items() if len(v) >= 2)
    assert bag(jobs.case_collisions(spark, folder)) == want


def test_orphan_relationships(spark, folder, cat):
    cols = {(r["FileId"], r["TableName"], r["ColumnName"]) for r in cat["ModelColumns"]}
    want = Counter()
    for r in cat["ModelRelationships"]:
        f_ok = (r["FileId"], r["FromTable"], r["FromColumn"]) in cols and None not in (r["FromTable"], r["FromColumn"])
        t_ok = (r["FileId"], r["ToTable"], r["ToColumn"]) in cols and None not in (r["ToTable"], r["ToColumn"])
        if not (f_ok and t_ok):
            miss = "both" if not f_ok and not t_ok else "from" if not f_ok else "to"
            want[(r["FileId"], r["FromTable"], r["FromColumn"], r["ToTable"], r["ToColumn"], miss)] += 1
    assert bag(jobs.orphan_relationships(spark, folder)) == want


def test_child_row_counts(spark, folder, cat):
    order = ["ModelTables", "ModelColumns", "DaxMeasures", "DaxCalculatedTables", "PowerQueries", "MParameters",
             "ModelRelationships", "ModelColumnStatistics", "ModelMetadata", "ModelRawExtracts"]
    counts = {t: Counter(r["FileId"] for r in cat[t]) for t in order}
    want = Counter(tuple([r["FileId"]] + [counts[t][r["FileId"]] for t in order]) for r in cat["PbixFiles"])
    assert bag(jobs.child_row_counts(spark, folder)) == want


def test_find_catalog_objects(spark, folder, cat):
    paths = {r["FileId"]: r["FilePath"] for r in cat["PbixFiles"]}
    want = Counter()
    for kind, t, name, owner in [("table", "ModelTables", "TableName", None),
                                 ("column", "ModelColumns", "ColumnName", "TableName"),
                                 ("measure", "DaxMeasures", "MeasureName", "TableName"),
                                 ("parameter", "MParameters", "ParameterName", None)]:
        for r in cat[t]:
            if r[name] is not None and "amount" in r[name].lower():
                want[(kind, r["FileId"], paths.get(r["FileId"]), r[owner] if owner else None, r[name])] += 1
    assert bag(jobs.find_catalog_objects(spark, folder)) == want


DAX_SKIP = regex.compile(r'"[^"]*"|\'[^\']*\'|\[[^\]]*\]')
DAX_CALL = regex.compile(r"(?<![\p{L}\p{Nd}._])(\p{L}[\p{L}\p{Nd}._]*)\(")
M_CALL = regex.compile(r'(?<![\p{L}\p{Nd}.#"])(\p{L}[\p{L}\p{Nd}]*(?:\.\p{L}[\p{L}\p{Nd}]*)+)\(')
REF = regex.compile(r"(?<![\p{L}\p{Nd}_'\]])\[([^\]]*)\]")


def test_dax_function_usage(spark, folder, cat):
    rows, files = Counter(), defaultdict(set)
    for r in cat["DaxMeasures"]:
        if r["Expression"] is None:
            continue
        for fn in {m.upper() for m in DAX_CALL.findall(DAX_SKIP.sub(" ", r["Expression"]))}:
            rows[fn] += 1
            files[fn].add(r["FileId"])
    want = Counter((fn, n, len(files[fn])) for fn, n in rows.items())
    assert bag(jobs.dax_function_usage(spark, folder)) == want


def test_m_function_usage(spark, folder, cat):
    rows, files = Counter(), defaultdict(set)
    for r in cat["PowerQueries"]:
        if r["Expression"] is None:
            continue
        for fn in set(M_CALL.findall(r["Expression"])):
            rows[fn] += 1
            files[fn].add(r["FileId"])
    want = Counter((fn, n, len(files[fn])) for fn, n in rows.items())
    assert bag(jobs.m_function_usage(spark, folder)) == want


def _references(cat):
    names = defaultdict(set)
    for r in cat["DaxMeasures"]:
        if r["MeasureName"] is not None:
            names[r["FileId"]].add(r["MeasureName"])
    edges = set()
    for r in cat["DaxMeasures"]:
        if r["MeasureName"] is None or r["Expression"] is None:
            continue
        for ref in REF.findall(r["Expression"]):
            if ref in names[r["FileId"]]:
                edges.add((r["FileId"], r["MeasureName"], ref))
    return names, edges


def test_measure_references(spark, folder, cat):
    _, edges = _references(cat)
    assert bag(jobs.measure_references(spark, folder)) == Counter(edges)


def test_measure_dependency_depth(spark, folder, cat):
    names, edges = _references(cat)
    out = defaultdict(set)
    for f, a, b in edges:
        out[(f, a)].add((f, b))

    def reach(n):
        seen, todo = set(), [n]
        while todo:
            for m in out[todo.pop()]:
                if m not in seen:
                    seen.add(m)
                    todo.append(m)
        return seen

    cyclic = {n for f in names for n in [(f, m) for m in names[f]] if n in reach(n)}

    def depth(n, memo={}):
        if n not in memo:
            memo[n] = max((1 + depth(m) for m in out[n]), default=0)
        return memo[n]

    want = Counter()
    for f in names:
        for m in names[f]:
            n = (f, m)
            doomed = n in cyclic or any(x in cyclic for x in reach(n))
            want[(f, m, None if doomed else depth(n), n in cyclic)] += 1
    assert bag(jobs.measure_dependency_depth(spark, folder)) == want


def test_relationship_components(spark, folder, cat):
    nodes = defaultdict(set)
    adj = defaultdict(set)
    for r in cat["ModelTables"]:
        if r["TableName"] is not None:
            nodes[r["FileId"]].add(r["TableName"])
    for r in cat["ModelRelationships"]:
        for end in ("FromTable", "ToTable"):
            if r[end] is not None:
                nodes[r["FileId"]].add(r[end])
        if r["FromTable"] is not None and r["ToTable"] is not None:
            adj[(r["FileId"], r["FromTable"])].add(r["ToTable"])
            adj[(r["FileId"], r["ToTable"])].add(r["FromTable"])
    want = Counter()
    for f, ns in nodes.items():
        for n in ns:
            seen, todo = {n}, [n]
            while todo:
                for m in adj[(f, todo.pop())]:
                    if m not in seen:
                        seen.add(m)
                        todo.append(m)
            want[(f, n, min(seen))] += 1
    assert bag(jobs.relationship_components(spark, folder)) == want


def test_unreferenced_columns(spark, folder, cat):
    quoted = regex.compile(r"'((?:[^']|'')*)'\[([^\]]*)\]")
    bare = regex.compile(r"(?<![\p{L}\p{Nd}_'])([\p{L}\p{Nd}_]+)\[([^\]]*)\]")
    refs = set()
    for t in ("DaxMeasures", "DaxCalculatedTables"):
        for r in cat[t]:
            e = r["Expression"]
            if e is None:
                continue
            refs |= {(r["FileId"], a.replace("''", "'"), b) for a, b in quoted.findall(e)}
            refs |= {(r["FileId"], a, b) for a, b in bare.findall(e)}
    cols = {(r["FileId"], r["TableName"], r["ColumnName"]) for r in cat["ModelColumns"]
            if r["TableName"] is not None and r["ColumnName"] is not None}
    assert bag(jobs.unreferenced_columns(spark, folder)) == Counter(cols - refs)


def test_catalog_integrity_check_is_empty(spark, folder):
    assert jobs.catalog_integrity_check(spark, folder).count() == 0


def test_frequent_table_names(spark, folder, cat):
    names = Counter(r["TableName"] for r in cat["ModelTables"] if r["TableName"] is not None)
    n = sum(names.values())
    got = {r["TableName"]: r["approx_rows"] for r in jobs.frequent_table_names(spark, folder).collect()}
    for name, c in names.items():
        if c >= 0.01 * n:
            assert name in got
        if c < 0.009 * n:
            assert name not in got
    for name, c in got.items():
        assert abs(c - names[name]) <= 0.001 * n


def test_row_count_quantiles(spark, folder, cat):
    vals = sorted(r["TableRowCount"] for r in cat["ModelTables"] if r["TableRowCount"] is not None)
    row = jobs.row_count_quantiles(spark, folder).first()
    n = len(vals)
    for q, v in zip([0.5, 0.9, 0.99], [row["p50"], row["p90"], row["p99"]]):
        ranks = [i + 1 for i, x in enumerate(vals) if x == v]
        assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_approx_distinct_columns(spark, folder, cat):
    exact = len({(r["TableName"], r["ColumnName"]) for r in cat["ModelColumns"]
                 if r["TableName"] is not None and r["ColumnName"] is not None})
    got = jobs.approx_distinct_columns(spark, folder).first()["approx_pairs"]
    assert abs(got - exact) <= 0.05 * exact


def test_similar_models(spark, folder, cat):
    sets = defaultdict(set)
    for r in cat["ModelColumns"]:
        if r["TableName"] is not None and r["ColumnName"] is not None:
            sets[r["FileId"]].add((r["TableName"], r["ColumnName"]))
    ids = sorted(sets)
    truth = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            truth[(a, b)] = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    got = {(r["FileId_a"], r["FileId_b"]): r["similarity"] for r in jobs.similar_models(spark, folder).collect()}
    high = [p for p, s in truth.items() if s >= 0.9]
    assert sum(p in got for p in high) >= 0.9 * len(high)
    for p, s in got.items():
        assert truth[p] >= 0.8 and abs(s - truth[p]) < 1e-9


def test_audit_sample_is_reproducible(spark, folder):
    a = bag(jobs.audit_sample(spark, folder, seed=7))
    b = bag(jobs.audit_sample(spark, folder, seed=7).repartition(3))
    assert a == b
    n = jobs.catalog_model_columns(spark, folder).count()
    assert abs(sum(a.values()) - 0.01 * n) <= 4 * (0.01 * n) ** 0.5 + 1


SOURCE = regex.compile(r'(?<![\p{L}\p{Nd}.#"])(\p{L}[\p{L}\p{Nd}]*(?:\.\p{L}[\p{L}\p{Nd}]*)+)\(\s*"([^"]*)"(?:\s*,\s*"([^"]*)")?')


def test_data_source_inventory(spark, folder, cat):
    rows, files = Counter(), defaultdict(set)
    for r in cat["PowerQueries"]:
        if r["Expression"] is None:
            continue
        calls = {m.group(0) for m in SOURCE.finditer(r["Expression"])}
        for call in calls:
            m = SOURCE.match(call)
            key = (m.group(1), m.group(2), m.group(3) or None)
            rows[key] += 1
            files[key].add(r["FileId"])
    want = Counter((*k, n, len(files[k])) for k, n in rows.items())
    assert bag(jobs.data_source_inventory(spark, folder)) == want


def test_sources_are_not_value_functions(spark):
    # Made-up load query: one connector among functions that take literals.
    m = 'Table.Sort(Sql.Database("db1", "sales"), Text.Split("a,b", ",")), DateTime.FromText("2020-01-01")'
    got = expressions.data_source_inventory(spark.createDataFrame([(1, m)], "FileId int, Expression string")).collect()
    assert [tuple(r) for r in got] == [("Sql.Database", "db1", "sales", 1, 1)]


def test_top_with_ties_counts_larger_rows(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([9, 9, 7, 7, 7, 5, None])], "id int, v long")
    got = {(r.id, r.place) for r in reports.top_with_ties(df, "v", 3, "place").collect()}
    assert got == {(0, 1), (1, 1), (2, 3), (3, 3), (4, 3)}
