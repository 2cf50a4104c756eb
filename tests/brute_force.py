"""A plain-Python model of the catalog after all runs, for checking the
Spark jobs on small inputs.

It follows the catalog rules one file and one record at a time with the
standard library (``json``, ``hashlib``, ``re``) and shares no code with
the library.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re

import pyarrow.parquet as pq

ALIASES = {
    "schema": [("TableName", ["TableName", "Table"], "text"), ("ColumnName", ["ColumnName", "Column"], "text"),
               ("DataType", ["PandasDataType", "DataType", "Type"], "text"), ("IsHidden", ["IsHidden", "Hidden"], "flag"),
               ("IsKey", ["IsKey", "Key"], "flag"), ("SortByColumn", ["SortByColumn", "SortBy"], "text")],
    "statistics": [("TableName", ["TableName", "Table"], "text"), ("ColumnName", ["ColumnName", "Column"], "text"),
                   ("Cardinality", ["Cardinality"], "int"), ("TotalSizeBytes", ["TotalSize", "TotalSizeBytes"], "int"),
                   ("DataSizeBytes", ["DataSize", "DataSizeBytes"], "int"),
                   ("DictionarySizeBytes", ["DictionarySize", "DictionarySizeBytes"], "int"),
                   ("Encoding", ["Encoding"], "text")],
    "dax_measures": [("TableName", ["TableName", "Table"], "text"), ("MeasureName", ["MeasureName", "Name"], "text"),
                     ("Expression", ["Expression", "DAXExpression"], "text"),
                     ("FormatString", ["FormatString", "Format"], "text"), ("IsHidden", ["IsHidden", "Hidden"], "flag"),
                     ("Description", ["Description"], "text")],
    "dax_tables": [("TableName", ["TableName", "Name"], "text"), ("Expression", ["Expression"], "text")],
    "power_query": [("TableName", ["TableName", "Name"], "text"), ("Expression", ["Expression"], "text")],
    "m_parameters": [("ParameterName", ["ParameterName", "Name"], "text"), ("Description", ["Description"], "text"),
                     ("Expression", ["Expression"], "text"), ("ModifiedTime", ["ModifiedTime", "ModifiedDate"], "ts")],
    "relationships": [("FromTable", ["FromTableName", "FromTable"], "text"),
                      ("FromColumn", ["FromColumnName", "FromColumn"], "text"),
                      ("ToTable", ["ToTableName", "ToTable"], "text"), ("ToColumn", ["ToColumnName", "ToColumn"], "text"),
                      ("Cardinality", ["Cardinality"], "text"),
                      ("CrossFilterDirection", ["CrossFilterDirection", "FilterDirection"], "text"),
                      ("IsActive", ["IsActive", "Active"], "flag")],
}
TABLE_OF = {"schema": "ModelColumns", "statistics": "ModelColumnStatistics", "dax_measures": "DaxMeasures",
            "dax_tables": "DaxCalculatedTables", "power_query": "PowerQueries", "m_parameters": "MParameters",
            "relationships": "ModelRelationships", "metadata": "ModelMetadata"}
NOT_NULL = {"ModelColumns": ["TableName", "ColumnName"], "DaxMeasures": ["MeasureName"],
            "DaxCalculatedTables": ["TableName"], "PowerQueries": ["TableName"], "MParameters": ["ParameterName"],
            "ModelMetadata": ["MetadataKey"], "ModelTables": ["TableName"]}
LIMITS = {"ModelTables": {"TableName": 255},
          "ModelColumns": {"TableName": 255, "ColumnName": 255, "DataType": 100, "SortByColumn": 255},
          "DaxMeasures": {"TableName": 255, "MeasureName": 255, "FormatString": 255},
          "DaxCalculatedTables": {"TableName": 255}, "PowerQueries": {"TableName": 255},
          "MParameters": {"ParameterName": 255},
          "ModelRelationships": {"FromTable": 255, "FromColumn": 255, "ToTable": 255, "ToColumn": 255,
                                 "Cardinality": 50, "CrossFilterDirection": 50},
          "ModelColumnStatistics": {"TableName": 255, "ColumnName": 255, "Encoding": 100},
          "ModelMetadata": {"MetadataKey": 255}}
ARCHIVED = ["schema", "relationships", "dax_measures", "dax_tables", "power_query", "m_parameters", "statistics"]
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?")
BAD = object()


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def u16(s):
    return len(s.encode("utf-16-le")) // 2


def glob_re(p):
    return re.compile("".join(".*" if c == "*" else "." if c == "?" else re.escape(c) for c in p), re.S)


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "True" if v else "False"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() and abs(v) < 9e18 else repr(v)
    return json.dumps(v, separators=(",", ":"))


def flag(v):
    if v is None:
        return None
    if isinstance(v, (bool, int, float)):
        return bool(v)
    if isinstance(v, str):
        return len(v) > 0
    return len(v) > 0


def integer(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v if -2**63 <= v < 2**63 else BAD
    if isinstance(v, float):
        if not math.isfinite(v):
            return BAD
        n = int(v)
        return n if -2**63 <= n < 2**63 else BAD
    if isinstance(v, str) and re.fullmatch(r"[ \t\n\x0b\f\r]*[+-]?[0-9]+[ \t\n\x0b\f\r]*", v):
        n = int(v.strip(" \t\n\x0b\f\r"))
        return n if -2**63 <= n < 2**63 else BAD
    return BAD


def timestamp(v):
    if v is None:
        return None
    if not isinstance(v, str) or not ISO.fullmatch(v):
        return BAD
    try:
        return dt.datetime.fromisoformat(v.replace(" ", "T") if "T" not in v and " " in v else v)
    except ValueError:
        return BAD


def pick(pairs, aliases):
    for a in aliases:
        hits = [(k, v) for k, v in pairs if k.lower() == a.lower()]
        if hits:
            return hits[-1]
    return None


def normalize(extract, pairs):
    """(row dict, broken rules) of one record."""
    rules = set()
    out = {}
    if extract == "metadata":
        k = pick(pairs, ["Key", "Name", "MetadataKey"])
        v = pick(pairs, ["Value", "MetadataValue"])
        out["MetadataKey"] = "unknown" if k is None else ("None" if k[1] is None else text(k[1]))
        out["MetadataValue"] = None if v is None else text(v[1])
    else:
        for target, aliases, conv in ALIASES[extract]:
            e = pick(pairs, aliases)
            v = None if e is None else e[1]
            if conv == "text":
                out[target] = text(v)
            elif conv == "flag":
                out[target] = flag(v)
            elif conv == "int":
                n = integer(v)
                if n is BAD:
                    rules.add("bad_integer")
                    n = None
                out[target] = n
            else:
                t = timestamp(v)
                if t is BAD:
                    rules.add("bad_timestamp")
                    t = None
                out[target] = t
    table = TABLE_OF[extract]
    rules |= limit_rules(table, out)
    return out, rules


def limit_rules(table, row):
    r = set()
    if any(row.get(c) is None for c in NOT_NULL.get(table, [])):
        r.add("not_null")
    if any(row.get(c) is not None and u16(row[c]) > n for c, n in LIMITS.get(table, {}).items()):
        r.add("too_long")
    return r


class Model:
    """Catalog state after all runs of a folder."""

    def __init__(self, folder):
        runs = sorted(rows(folder, "scan_runs"), key=lambda r: r["run_id"])
        listing = {}
        for r in rows(folder, "file_listings"):
            listing.setdefault((r["run_id"], r["file_path"]), r)
        decodes = {}
        for d in rows(folder, "decoded_models"):
            decodes.setdefault((d["run_id"], d["file_path"]), d)
        recs = {}
        for r in rows(folder, "extract_records"):
            recs.setdefault((r["run_id"], r["file_path"]), {}).setdefault(r["extract_name"], {}) \
                .setdefault(r["row_ord"], r["record"])
        self.attempts = {}
        self.children = {}
        for run in runs:
            rx = glob_re(run["name_pattern"])
            for (rid, path), l in listing.items():
                name = path.rsplit("/", 1)[-1]
                if rid != run["run_id"] or not path.startswith(run["root_path"] + "/") or not rx.fullmatch(name):
                    continue
                self.attempts[(rid, path)] = self.judge(run, path, name, l, decodes.get((rid, path)),
                                                        recs.get((rid, path), {}))
        self.registry = {}
        order = sorted({p for (_, p) in self.attempts},
                       key=lambda p: (min(r for (r, q) in self.attempts if q == p), p.split("/")))
        for i, p in enumerate(order, 1):
            last = max(r for (r, q) in self.attempts if q == p)
            a = self.attempts[(last, p)]
            self.registry[p] = dict(FileId=i, FileName=p.rsplit("/", 1)[-1], FilePath=p,
                                    FilePathHash=hashlib.sha256(p.encode("utf-16-le")).hexdigest(),
                                    FileSizeBytes=a["size"], FileHash=a["hash"], ScanStartedAt=a["started"],
                                    ScanFinishedAt=a["finished"], Status=a["status"], ErrorMessage=a["message"])
            ok = [r for (r, q) in self.attempts if q == p and self.attempts[(r, q)]["status"] == "Success"]
            if ok:
                for t, trows in self.attempts[(max(ok), p)]["rows"].items():
                    self.children.setdefault(t, []).extend(dict(FileId=i, **row) for row in trows)

    def judge(self, run, path, name, listing, decode, recs):
        content = listing["content"]
        a = dict(size=listing["file_size"], started=run["started_at"], finished=run["finished_at"],
                 hash=None if content is None else hashlib.sha256(content).hexdigest(), rows={})
        path_bad = u16(name) > 255 or u16(path) > 1024
        if content is None:
            return dict(a, status="Error", message="unreadable", cause="unreadable")
        if decode is None:
            return dict(a, status="Error", message="no answer", cause="no_answer")
        kind = decode["error_kind"]
        a["decode"] = decode
        if kind == "Error":
            text_ = decode["error_text"] or "Error"
            return dict(a, status="Error", message=text_, cause=text_.split("\n", 1)[0].split(":", 1)[0])
        if path_bad:
            return dict(a, status="Error", message="too long", cause="invalid_row")
        if kind == "LiveConnection":
            return dict(a, status=kind, message=f"connection_type={decode['connection_type']}, "
                                                f"database={decode['database_name']}")
        if kind == "NoModel":
            return dict(a, status=kind, message=decode["error_text"] or "")
        rules = set()
        if {"schema", "tables"} & set(decode["absent_extracts"] or []):
            rules.add("missing_extract")
        built = {}
        for extract, by_ord in recs.items():
            for o, text_ in sorted(by_ord.items()):
                try:
                    pairs = json.loads(text_, object_pairs_hook=lambda kv: ("obj", kv))
                except ValueError:
                    pairs = None
                if not (isinstance(pairs, tuple) and pairs[0] == "obj"):
                    rules.add("bad_record")
                    continue
                row, broken = normalize(extract, pairs[1])
                rules |= broken
                built.setdefault(extract, []).append((o, row, pairs[1]))
        stats_first = {}
        for o, row, pairs in built.get("statistics", []):
            t = row["TableName"]
            if t is not None and t not in stats_first:
                e = pick(pairs, ["RowCount", "Cardinality", "Rows"])
                stats_first[t] = integer(None if e is None else e[1])
        calc = {row["TableName"] for _, row, _ in built.get("dax_tables", [])}
        out = {TABLE_OF[e]: [r for _, r, _ in built[e]] for e in built}
        mt = []
        for name_ in decode["table_names"] or []:
            n = stats_first.get(name_)
            if n is BAD:
                rules.add("bad_integer")
                n = None
            row = dict(TableName=name_, IsCalculatedTable=name_ in calc, TableRowCount=n)
            rules |= limit_rules("ModelTables", row)
            mt.append(row)
        out["ModelTables"] = mt
        if decode["metadata_json"] is not None:
            for k, v in json.loads(decode["metadata_json"], object_pairs_hook=list):
                row = dict(MetadataKey=k, MetadataValue="None" if v is None else text(v))
                rules |= limit_rules("ModelMetadata", row)
                out.setdefault("ModelMetadata", []).append(row)
        out["ModelRawExtracts"] = [dict(ExtractName=e) for e in ARCHIVED if built.get(e)]
        if rules:
            cause = ("missing_extract" if "missing_extract" in rules else
                     "bad_record" if "bad_record" in rules else "invalid_row")
            return dict(a, status="Error", message="invalid", rules=sorted(rules), cause=cause)
        return dict(a, status="Success", message=None, rows=out, rules=[])
