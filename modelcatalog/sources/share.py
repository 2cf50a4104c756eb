"""Listing a mounted share of report files as a Spark job.

The share is walked breadth-first, one directory level per round: each
round's directories are spread over tasks, each task lists its directories
and returns their files and sub-directories. Unlike the ``binaryFile``
source, nothing is skipped: names starting with ``.`` or ``_`` and empty
files are listed, as a recursive glob would. File bytes are never shipped:
each task hashes its files in 1 MiB chunks where it lists them.

The result has the shape of ``file_listings`` with the content already
reduced to ``FileHash`` and ``readable``, which discovery accepts.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelcatalog.session import fix

ENTRY_SCHEMA = "path string, is_dir boolean, file_size long, modified_at timestamp_ntz"
LISTING_SCHEMA = ("run_id long, file_path string, file_size long, modified_at timestamp_ntz, "
                  "FileHash string, readable boolean")


def _list_dirs(batches):
    for pdf in batches:
        out = []
        for d in pdf["path"]:
            try:
                with os.scandir(d) as it:
                    for e in it:
                        try:
                            is_dir = e.is_dir(follow_symlinks=False)
                            st = e.stat(follow_symlinks=False)
                            out.append((e.path, is_dir, None if is_dir else st.st_size,
                                        dt.datetime.fromtimestamp(st.st_mtime, dt.timezone.utc).replace(tzinfo=None)))
                        except OSError:
                            out.append((e.path, False, None, None))
            except OSError:
                continue
        yield pd.DataFrame(out, columns=["path", "is_dir", "file_size", "modified_at"])


def sha256_file(path: str) -> str | None:
    """Lower-hex SHA-256 of a file, read in parts; None if unreadable."""
    try:
        with open(path, "rb", buffering=0) as content:
            return hashlib.file_digest(content, "sha256").hexdigest()
    except OSError:
        return None


def _fingerprint(batches):
    for pdf in batches:
        hashes = [sha256_file(p) for p in pdf["file_path"]]
        pdf = pdf.assign(FileHash=hashes, readable=[h is not None for h in hashes])
        yield pdf


def list_share(spark: SparkSession, root: str, run_id: int, partitions: int | None = None) -> DataFrame:
    """Every file below ``root`` (recursively) for scan run ``run_id``.

    A missing root is an error; an empty share gives no rows.
    """
    if not os.path.isdir(root):
        raise FileNotFoundError(f"share root does not exist: {root}")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    frontier = spark.createDataFrame([(os.path.abspath(root),)], "path string")
    files = spark.createDataFrame([], ENTRY_SCHEMA)
    while True:
        entries = fix(frontier.repartition(n, "path").mapInPandas(_list_dirs, ENTRY_SCHEMA))
        files = files.unionByName(entries.where(~F.col("is_dir")))
        frontier = entries.where(F.col("is_dir")).select("path")
        if frontier.limit(1).count() == 0:
            break
    listed = files.select(F.lit(run_id).cast("long").alias("run_id"), F.col("path").alias("file_path"),
                          "file_size", "modified_at")
    return listed.repartition(n, "file_path").mapInPandas(_fingerprint, LISTING_SCHEMA)
