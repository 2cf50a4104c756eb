"""Field resolution, value coercion, record quarantine and fingerprints on
small hand-built rows, including deliberately odd ones."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from modelcatalog.functions import values as V
from modelcatalog.functions.aliases import resolve_position, reversed_lower_keys, value_at
from modelcatalog.functions.text import glob_regex, path_key, utf16_length
from modelcatalog.operators.records import quarantined_records, resolve_alias

RECORD_SCHEMA = "run_id long, file_path string, extract_name string, row_ord int, record string"


def coerce(spark, *json_values):
    df = spark.createDataFrame([(f'{{"v": {j}}}',) for j in json_values], "record string")
    v = F.element_at(V.parse_fields(F.col("record")), F.lit("v"))
    return [tuple(r) for r in df.select(V.as_text(v), V.as_flag(v), V.as_integer(v), V.integer_ok(v)).collect()]


def test_flags_follow_truthiness(spark):
    got = [r[1] for r in coerce(spark, '"false"', '""', "0", "2", "null", "true", "false", '"0"', "0.0")]
    assert got == [True, False, False, True, None, True, False, True, False]


def test_integers_truncate_and_parse(spark):
    got = [(r[2], r[3]) for r in coerce(spark, "-3.9", '"12"', '"3.9"', '" -7 "', "true", "null", '"abc"',
                                         "123456789012345678901234567890", '""')]
    assert got == [(-3, True), (12, True), (None, False), (-7, True), (1, True), (None, True),
                   (None, False), (None, False), (None, False)]


def test_text_forms(spark):
    got = [r[0] for r in coerce(spark, '"x"', "true", "false", "12", "12.0", "128.9", "null", '{"a":1}')]
    assert got == ["x", "True", "False", "12", "12", "128.9", None, '{"a":1}']


def test_timestamps_iso_only(spark):
    df = spark.createDataFrame([(f'{{"v": {j}}}',) for j in
                                ['"2025-05-04"', '"2026-01-23 00:47:38"', '"2025-06-26T13:56:36.000000"',
                                 '"05/04/2025 10:00:00"', '"n/a"', '""', "null", '"2025-02-30"']], "record string")
    v = F.element_at(V.parse_fields(F.col("record")), F.lit("v"))
    got = [r[0] for r in df.select(V.timestamp_ok(v)).collect()]
    assert got == [True, True, True, False, False, False, True, False]


def test_alias_priority_case_and_present_null(spark):
    # Made-up records: a present NULL first alias must not fall through, and
    # among keys equal but for case the last one wins.
    rows = [('{"TableName": null, "Table": "B"}',), ('{"tablename": "x", "TABLENAME": "y"}',),
            ('{"Table": "only"}',), ('{"Other": 1}',)]
    df = spark.createDataFrame(rows, "record string").select(V.parse_fields(F.col("record")).alias("f"))
    pos = resolve_position(reversed_lower_keys(F.col("f")), ["TableName", "Table"])
    v = value_at(F.map_values("f"), pos)
    got = [tuple(r) for r in df.select(pos.isNotNull(), V.as_text(v)).collect()]
    assert got == [(True, None), (True, "y"), (True, "only"), (False, None)]


def test_text_after_an_object_makes_it_invalid(spark):
    # Made-up records: whole objects, then objects that more text follows.
    whole = ['{"a": 1}', ' {"a": "}"} \n', '{"a": [{"b": 1}]}', "{}"]
    more = [" x", "]", "}", "] }", "} ]", ",", ', {"b": 2}', ' {"b": 2}', "/**/"]
    rows = [(t, True) for t in whole] + [(t + m, False) for t in whole for m in more]
    df = spark.createDataFrame(rows, "record string, valid boolean")
    assert not df.where(V.parse_fields(F.col("record")).isNotNull() != F.col("valid")).collect()


def test_resolve_alias_reports_source_keys(spark):
    rows = [(1, "/r/a.pbix", "schema", 0, '{"tablename": "x", "TABLENAME": "y", "Column": "c"}'),
            (1, "/r/a.pbix", "schema", 1, '{"tablename": "x2", "TABLENAME": "y2", "Column": "c2"}')]
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    got = {r["target"]: r["source_key"] for r in resolve_alias(df).collect()}
    assert got["TableName"] == "TABLENAME"
    assert got["ColumnName"] == "Column"
    assert got["DataType"] is None


def test_quarantine_keeps_reason(spark):
    # Made-up corrupt records: truncated text, an array and an object followed by text.
    rows = [(1, "/r/a.pbix", "schema", 0, '{"TableName": "T"'),
            (1, "/r/a.pbix", "schema", 1, "[1, 2]"),
            (1, "/r/a.pbix", "schema", 2, '{"TableName": "ok"}'),
            (1, "/r/a.pbix", "schema", 2, '{"TableName": "ok"}'),
            (1, "/r/a.pbix", "schema", 3, '{"TableName": "T"} x')]
    got = {r["row_ord"]: r["reason"] for r in quarantined_records(spark.createDataFrame(rows, RECORD_SCHEMA)).collect()}
    assert got == {0: "invalid JSON", 1: "not a JSON object", 3: "invalid JSON"}


@pytest.mark.parametrize("path", ["/r/a.pbix", "/r/Zákazníci 📊.pbix", "/r/é.pbix", "/r/é.pbix"])
def test_path_key_is_utf16le_sha256(spark, path):
    got = spark.createDataFrame([(path,)], "p string").select(path_key(F.col("p")), utf16_length(F.col("p"))).first()
    assert got[0] == hashlib.sha256(path.encode("utf-16-le")).hexdigest()
    assert got[1] == len(path.encode("utf-16-le")) // 2


def test_path_key_known_value(spark):
    got = spark.createDataFrame([("/r/a.pbix",)], "p string").select(path_key(F.col("p"))).first()[0]
    assert got == "c00545e2ed6116c2917b81a8fbf98f4b408ce2be6aa75cabcfda2cc5578399b4"


def test_glob_is_case_sensitive_and_literal(spark):
    names = ["a.pbix", ".h.pbix", "_u.pbix", "UP.PBIX", "x.pbix~", "x.pbix.bak", "n.txt", "we(ird)+.pbix", "a\nb.pbix"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.where(F.rlike(F.col("n"), glob_regex(F.lit("*.pbix")))).collect()]
    assert got == ["a.pbix", ".h.pbix", "_u.pbix", "we(ird)+.pbix", "a\nb.pbix"]
