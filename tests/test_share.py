"""Scanning a real folder of report files: listing, selection, decoding and
loading, with awkward names, an empty file and a rescan."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from modelcatalog.plans.ingest import CatalogStore
from modelcatalog.plans.scan import scan_share
from modelcatalog.schemas import REGISTRY
from modelcatalog.session import scratch_path

# A made-up decoded model used as the content of several test files.
GOLDEN = {
    "tables": ["Sales", "Customer", "Calendar"],
    "schema": [
        {"TableName": "Sales", "ColumnName": "CustomerId", "PandasDataType": "Int64", "IsHidden": True},
        {"TableName": "Sales", "ColumnName": "Amount", "PandasDataType": "Float64", "IsHidden": False},
        {"TableName": "Customer", "ColumnName": "Id", "PandasDataType": "Int64", "IsHidden": None},
    ],
    "statistics": [
        {"TableName": "Sales", "ColumnName": "CustomerId", "Cardinality": 40, "DataSize": 128.9, "Extra": 1},
        {"TableName": "Sales", "ColumnName": "Amount", "Cardinality": 900, "DataSize": 4096, "Extra": 2},
        {"TableName": "Customer", "ColumnName": "Id", "Cardinality": 50, "DataSize": None, "Extra": 3},
    ],
    "dax_measures": [{"Table": "Sales", "Name": "Total", "DAXExpression": "SUM(Sales[Amount])"}],
    "dax_tables": [{"Name": "Calendar", "Expression": "CALENDARAUTO()"}],
    "power_query": [{"TableName": "Sales", "Expression": "let s = 1 in s"}],
    "m_parameters": [],
    "relationships": [{"FromTable": "Sales", "FromColumn": "CustomerId", "ToTable": "Customer",
                       "ToColumn": "Id", "Cardinality": "M:1", "Active": 1}],
    "metadata": {"Version": 3, "Owner": None},
}


def write(root, rel, content):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(content if isinstance(content, bytes) else json.dumps(content).encode())
    return path


@pytest.fixture()
def share(tmp_path):
    root = str(tmp_path / "share")
    write(root, "a.pbix", GOLDEN)
    write(root, "_u.pbix", GOLDEN)
    write(root, ".h.pbix", GOLDEN)
    write(root, "k=1/z.pbix", GOLDEN)
    write(root, "sub/b c%.pbix", {"error": {"kind": "LiveConnection", "connection_type": "x"}})
    write(root, "empty.pbix", b"")
    write(root, "UP.PBIX", GOLDEN)
    write(root, "n.txt", GOLDEN)
    return root


def test_scan_and_rescan(spark, share):
    store = CatalogStore(spark, scratch_path(spark, "share-catalog"))
    scan_share(spark, share, store)
    reg = {r["FileName"]: r for r in store.read()[REGISTRY].collect()}
    assert set(reg) == {"a.pbix", "_u.pbix", ".h.pbix", "z.pbix", "b c%.pbix", "empty.pbix"}
    assert reg["a.pbix"]["Status"] == "Success"
    assert reg["b c%.pbix"]["Status"] == "LiveConnection"
    assert reg["b c%.pbix"]["ErrorMessage"] == "connection_type=x, database=None"
    assert reg["empty.pbix"]["Status"] == "Error"
    assert reg["empty.pbix"]["FileHash"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    cat = store.read()
    a = reg["a.pbix"]["FileId"]
    tables = sorted(tuple(r)[2:] for r in cat["ModelTables"].where(F.col("FileId") == a).collect())
    assert tables == sorted([("Sales", False, 40), ("Customer", False, 50), ("Calendar", True, None)])
    stats = sorted((r["ColumnName"], r["DataSizeBytes"]) for r in
                   cat["ModelColumnStatistics"].where(F.col("FileId") == a).collect())
    assert stats == [("Amount", 4096), ("CustomerId", 128), ("Id", None)]
    meta = sorted(tuple(r)[2:] for r in cat["ModelMetadata"].where(F.col("FileId") == a).collect())
    assert meta == [("Owner", "None"), ("Version", "3")]
    rel = cat["ModelRelationships"].where(F.col("FileId") == a).first()
    assert (rel["IsActive"], rel["CrossFilterDirection"]) == (True, None)
    raw = [r["ExtractName"] for r in cat["ModelRawExtracts"].where(F.col("FileId") == a).orderBy("RawExtractId").collect()]
    assert raw == ["schema", "relationships", "dax_measures", "dax_tables", "power_query", "statistics"]

    # Rescan: measures removed from a.pbix, _u.pbix corrupted, a new file sorting first.
    changed = dict(GOLDEN, dax_measures=[])
    write(share, "a.pbix", changed)
    write(share, "_u.pbix", b"{not json")
    write(share, "0.pbix", GOLDEN)
    scan_share(spark, share, store)
    cat = store.read()
    reg2 = {r["FileName"]: r for r in cat[REGISTRY].collect()}
    assert reg2["a.pbix"]["FileId"] == a and reg2["a.pbix"]["Status"] == "Success"
    assert cat["DaxMeasures"].where(F.col("FileId") == a).count() == 0
    u = reg2["_u.pbix"]
    assert u["Status"] == "Error" and u["FileHash"] != reg["_u.pbix"]["FileHash"]
    assert cat["DaxMeasures"].where(F.col("FileId") == u["FileId"]).count() == 1
    assert reg2["0.pbix"]["FileId"] == max(r["FileId"] for r in reg.values()) + 1
