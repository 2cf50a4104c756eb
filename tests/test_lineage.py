"""Lineage, archive, description and drift of the catalog against plain Python over its rows."""

from __future__ import annotations

from collections import Counter, defaultdict, deque

import pytest
import regex

from modelcatalog.operators import lineage
from modelcatalog.plans import archive, jobs
from modelcatalog.schemas import CATALOG_SCHEMAS, REGISTRY

WORD = r"\p{L}\p{Nd}_"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def cat(spark, folder):
    return {t: [r.asDict() for r in df.collect()] for t, df in jobs.replay(spark, folder).catalog().items()}


def measure_refs(text, names):
    return {n for n in regex.findall(rf"(?<![{WORD}'\]])\[([^\]]*)\]", text) if n in names}


def test_measure_column_lineage(spark, folder, cat):
    columns, texts = defaultdict(set), defaultdict(lambda: defaultdict(list))
    for r in cat["ModelColumns"]:
        columns[r["FileId"]].add((r["TableName"], r["ColumnName"]))
    for r in cat["DaxMeasures"]:
        texts[r["FileId"]][r["MeasureName"]].append(r["Expression"] or "")
    want = set()
    for f, own in texts.items():
        direct = {m: {(t.replace("''", "'"), c) for e in es for t, c in regex.findall(r"'((?:[^']|'')*+)'\[([^\]]*)\]", e)
                      + regex.findall(rf"(?<![{WORD}'])([{WORD}]+)\[([^\]]*)\]", e)} & columns[f] for m, es in own.items()}
        for m in own:
            seen, todo, first = {m}, deque([(m, 0)]), {}
            while todo:
                at, d = todo.popleft()
                for c in direct[at]:
                    first.setdefault(c, d)
                for n in {n for e in own[at] for n in measure_refs(e, own)} - seen:
                    seen.add(n)
                    todo.append((n, d + 1))
            want |= {(f, m, *c, d) for c, d in first.items()}
    got = [tuple(r) for r in jobs.measure_column_lineage(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want and max(w[-1] for w in want) > 0


def test_source_impact(spark):
    """A made-up model with a cycle, quoted names and a source named by a parameter."""
    queries = [(1, "A b", 'Sql.Database("s""1", "d")'), (1, "C", "Sql.Database( #\"The server\" , 1)"), (1, "D", 'Other.Call("x")'), (1, "E", "Sql.Database(Gone)"),
               (2, "C", 'Sql.Database("s2" & x)'), (2, None, 'Sql.Database("n")'), (1, "E", None)]
    parameters = [(1, "The server", ' "par" meta [x=1]'), (2, "Gone", '"g"')]
    calculated = [(1, "K", "FILTER('A b', 1)"), (1, "K2", "K[x] + [m1]"), (2, "K", "'A b'")]
    measures = [(1, "m1", "SUM(C[x]) + [m2]"), (1, "m2", "[m1] + 'D'[y]"), (1, "m3", "'K2'[x]"), (1, "m4", "XC[x] + 'E'"), (2, "m1", "C [x]"), (2, "m2", "1 + C[x]"), (1, None, "C[x]")]
    make = lambda rows, name: spark.createDataFrame(rows, f"FileId int, {name} string, Expression string")
    got = {tuple(r)[1:] for r in lineage.source_impact(make(queries, "TableName"), make(parameters, "ParameterName"), make(calculated, "TableName"),
                                                       make(measures, "MeasureName"), ["Sql.Database"]).collect()}
    par = [("table", "C"), ("measure", "m1"), ("measure", "m2"), ("calculated_table", "K2"), ("measure", "m3")]
    assert got == {*[("par", 1, *x) for x in par], ("s2", 2, "table", "C"), ("s2", 2, "measure", "m2"),
                   *[('s"1', 1, *x) for x in [("table", "A b"), ("calculated_table", "K"), ("calculated_table", "K2"), ("measure", "m3")]]}


def test_sources_reach_further_objects(spark, folder):
    kinds = Counter(r.kind for r in jobs.source_impact(spark, folder).collect())
    assert kinds["table"] and kinds["measure"]


def test_rebuild_from_archive(spark, folder, cat):
    want = {t: (len(cat[t]), 0, 0) for t in archive.REBUILT.values()}
    got = {r.table_name: tuple(r)[1:] for r in jobs.rebuild_from_archive(spark, folder).collect()}
    assert got == want
    catalog = jobs.replay(spark, folder).catalog()
    lost = cat["DaxMeasures"][0]
    gone = next(r for r in cat["ModelRawExtracts"] if r["ExtractName"] == "relationships")
    catalog["DaxMeasures"] = catalog["DaxMeasures"].where(f"MeasureId != {lost['MeasureId']}")
    catalog["ModelRawExtracts"] = catalog["ModelRawExtracts"].where(f"RawExtractId != {gone['RawExtractId']}")
    got = {r.table_name: tuple(r)[1:] for r in archive.rebuild_from_archive(catalog).collect()}
    missing = sum(r["FileId"] == gone["FileId"] for r in cat["ModelRelationships"])
    assert got == want | {"DaxMeasures": (want["DaxMeasures"][0], 0, 1), "ModelRelationships": (want["ModelRelationships"][0] - missing, missing, 0)}


def test_describe_catalog_tables(spark, folder, cat):
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in jobs.describe_catalog_tables(spark, folder).collect()}
    names = {"FilePathHash": "binary"}
    assert got == {(t, f.name): (i + 1, names.get(f.name, f.dataType.simpleString()), f.nullable, len(cat[t]), sum(r[f.name] is not None for r in cat[t]))
                   for t, schema in CATALOG_SCHEMAS.items() for i, f in enumerate(schema)}
    assert spark.sql(f"SELECT count(*) FROM {REGISTRY} WHERE length(FilePathHash) = 32").first()[0] == len(cat[REGISTRY])


@pytest.mark.parametrize("term", ["SALES", "'", "%", "[", "\\"])
def test_catalog_search_by_expression(spark, folder, cat, term):
    paths = {r["FileId"]: r["FilePath"] for r in cat[REGISTRY]}
    want = Counter((kind, r["FileId"], paths[r["FileId"]], r["TableName"] if kind == "measure" else None, r[name])
                   for kind, t, name in [("measure", "DaxMeasures", "MeasureName"), ("calculated_table", "DaxCalculatedTables", "TableName"),
                                         ("power_query", "PowerQueries", "TableName")]
                   for r in cat[t] if term.lower() in (r["Expression"] or "").lower())
    assert Counter(map(tuple, jobs.catalog_search_by_expression(spark, folder, term).collect())) == want
