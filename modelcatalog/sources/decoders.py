"""Decoding report files into model answers and extract records.

A decoder is a function from a file path to a :class:`Decoded` answer. The
decode job runs it once per file on the executors (``mapInPandas``), turns
exceptions into ``Error`` answers so one bad file never stops the others,
and stages the answers so every later output reads them instead of decoding
again. The answers are then split into ``decoded_models`` and
``extract_records`` shaped DataFrames.

Two decoders are provided: one for JSON bundles (an already-decoded model
stored as one JSON object keyed by extract name), and an adapter for the
third-party ``pbixray`` package, imported on the executors.
"""

from __future__ import annotations
import datetime as dt
import json
import math
import traceback
from contextlib import suppress
from dataclasses import dataclass, field
from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelcatalog.session import stage

TABULAR = ["schema", "statistics", "dax_measures", "dax_tables", "power_query", "m_parameters",
           "relationships"]

ANSWER_SCHEMA = (
    "run_id long, file_path string, decoded_at timestamp_ntz, error_kind string, error_text string, "
    "connection_type string, database_name string, table_names array<string>, metadata_json string, "
    "absent_extracts array<string>, records array<struct<extract_name: string, row_ord: int, record: string>>")


@dataclass
class Decoded:
    """One decoder answer. ``extracts`` maps tabular extract names to lists
    of records (dicts); ``metadata`` is a dict or a list of records."""

    tables: list | None = None
    extracts: dict[str, list[dict]] = field(default_factory=dict)
    metadata: dict | list | None = None
    absent: list[str] = field(default_factory=list)
    error_kind: str | None = None
    error_text: str | None = None
    connection_type: str | None = None
    database_name: str | None = None


class LiveConnection(Exception):
    def __init__(self, connection_type, database_name=None):
        super().__init__(f"live connection {connection_type}")
        self.connection_type = connection_type
        self.database_name = database_name


class NoModel(Exception):
    pass


def _json_value(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _record_text(rec: dict) -> str:
    return json.dumps({k: _json_value(v) for k, v in rec.items()}, ensure_ascii=False, default=str)


def json_bundle_decoder(path: str) -> Decoded:
    """Decode a JSON bundle file: ``{"tables": [...], "schema": [...], ...}``
    or ``{"error": {"kind": "LiveConnection" | "NoModel", ...}}``."""
    with open(path, "rb") as f:
        bundle = json.loads(f.read().decode("utf-8"))
    if not isinstance(bundle, dict):
        raise ValueError("bundle is not a JSON object")
    err = bundle.get("error")
    if err:
        if err.get("kind") == "LiveConnection":
            raise LiveConnection(err.get("connection_type"), err.get("database_name"))
        raise NoModel(err.get("text", ""))
    present = set(bundle)
    absent = [n for n in ["tables", "schema"] + TABULAR[1:] if n not in present]
    return Decoded(tables=bundle.get("tables"),
                   extracts={n: bundle[n] for n in TABULAR if isinstance(bundle.get(n), list)},
                   metadata=bundle.get("metadata"), absent=absent)


def pbixray_decoder(path: str, on_disk: bool = False) -> Decoded:
    """Decode a ``.pbix`` file with the ``pbixray`` package (imported here,
    on the executor)."""
    from pbixray import PBIXRay, LiveConnectionError, NoEmbeddedModelError
    try:
        model = PBIXRay(path, on_disk=on_disk)
    except LiveConnectionError as e:
        raise LiveConnection(getattr(e, "connection_type", None), getattr(e, "database_name", None))
    except NoEmbeddedModelError as e:
        raise NoModel(str(e))
    try:
        absent = [n for n in ["tables"] + TABULAR + ["metadata"] if not hasattr(model, n)]
        extracts = {}
        for n in TABULAR:
            frame = getattr(model, n, None)
            if isinstance(frame, pd.DataFrame) and not frame.empty:
                extracts[n] = frame.to_dict(orient="records")
        tables = getattr(model, "tables", None)
        meta = getattr(model, "metadata", None)
        if isinstance(meta, pd.DataFrame):
            meta = meta.to_dict(orient="records")
        return Decoded(tables=None if tables is None else [None if t is None else str(t) for t in tables],
                       extracts=extracts, metadata=meta, absent=absent)
    finally:
        with suppress(AttributeError):  # not every version needs closing
            model.close()


def require_pbixray() -> None:
    """Fail the job up front when the ``pbixray`` package is missing, rather
    than marking every file as an error."""
    import importlib.util
    if importlib.util.find_spec("pbixray") is None:
        raise ImportError("the pbixray package is not installed")


def _answer(run_id: int, path: str, decoder: Callable[[str], Decoded]) -> dict:
    row = dict(run_id=run_id, file_path=path, error_kind=None, error_text=None, connection_type=None,
               database_name=None, table_names=None, metadata_json=None, absent_extracts=[], records=[])
    try:
        d = decoder(path)
        row["table_names"] = d.tables
        row["absent_extracts"] = list(d.absent)
        recs = []
        for name, records in d.extracts.items():
            recs += [dict(extract_name=name, row_ord=i, record=_record_text(r)) for i, r in enumerate(records)]
        if isinstance(d.metadata, dict):
            row["metadata_json"] = json.dumps({str(k): _json_value(v) for k, v in d.metadata.items()},
                                              ensure_ascii=False, default=str)
        elif isinstance(d.metadata, list):
            recs += [dict(extract_name="metadata", row_ord=i, record=_record_text(r))
                     for i, r in enumerate(d.metadata)]
        row["records"] = recs
    except LiveConnection as e:
        row.update(error_kind="LiveConnection", error_text="Report uses a live connection",
                   connection_type=e.connection_type, database_name=e.database_name)
    except NoModel as e:
        row.update(error_kind="NoModel", error_text=str(e))
    except Exception as e:
        row.update(error_kind="Error", error_text=f"{type(e).__name__}: {e}\n{traceback.format_exc()}")
    row["decoded_at"] = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return row


def decode_files(files: DataFrame, decoder: Callable[[str], Decoded] = json_bundle_decoder,
                 partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Decode each readable file of ``files`` (run_id, file_path, readable)
    exactly once; returns (decoded_models, extract_records).

    Files are spread over tasks by path, so the decoder runs in parallel on
    the executors; the answers are staged before being split.
    """
    spark = files.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    todo = files.where(F.col("readable")).select("run_id", "file_path").distinct()

    def run(batches):
        for pdf in batches:
            yield pd.DataFrame([_answer(int(r), p, decoder) for r, p in zip(pdf["run_id"], pdf["file_path"])])

    answers = stage(todo.repartition(n, "file_path").mapInPandas(run, ANSWER_SCHEMA), "decoded")
    models = answers.drop("records")
    records = answers.select("run_id", "file_path", F.explode("records").alias("r")).select(
        "run_id", "file_path", "r.extract_name", "r.row_ord", "r.record")
    return models, records
