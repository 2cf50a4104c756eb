"""Discovery of the report files each scan run selects, with their
attributes, fingerprints and scan order.

A run selects the files of its own listing that lie below its root folder
(``root + '/'``, so a sibling ``Sales Archive`` is not under ``Sales``) and
whose last path component matches its name pattern case-sensitively. Hidden
names, names starting with ``_``, ``k=1`` folders, empty and unreadable files
are all selected, as a recursive glob would.

File bytes are hashed where they are read and dropped at once: no later
shuffle carries file content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelcatalog.functions.text import (content_hash, file_name, glob_regex, path_key,
                                         path_parts, under_root)
from modelcatalog.operators.numbering import dense_index


def listed_files(file_listings: DataFrame) -> DataFrame:
    """One row per (run_id, file_path) of the listing, content reduced to its hash.

    Repeated listing rows are copies of each other, so any one of them stands
    for all. Listings that arrive already fingerprinted (``FileHash``,
    ``readable`` instead of ``content``) are taken as they are.
    """
    if "content" in file_listings.columns:
        fingerprinted = file_listings.select(
            "run_id", "file_path", "file_size", "modified_at",
            content_hash(F.col("content")).alias("FileHash"),
            F.col("content").isNotNull().alias("readable"))
    else:
        fingerprinted = file_listings.select("run_id", "file_path", "file_size", "modified_at",
                                             "FileHash", "readable")
    return fingerprinted.dropDuplicates(["run_id", "file_path"])


def selects(scan_runs: DataFrame, listings: DataFrame) -> DataFrame:
    """Listing rows joined to their run, kept when the run selects them.

    ``scan_runs`` holds one row per scan run, a control table whose size does
    not grow with the share, so it is broadcast.
    """
    runs = scan_runs.select("run_id", "root_path", "name_pattern", "started_at", "finished_at")
    j = listings.join(F.broadcast(runs), "run_id")
    name = file_name(F.col("file_path"))
    return j.where(under_root(F.col("file_path"), F.col("root_path"))
                   & F.rlike(name, glob_regex(F.col("name_pattern"))))


def discovered_files(scan_runs: DataFrame, file_listings: DataFrame) -> DataFrame:
    """Per run, the files it discovers with their attributes and fingerprint.

    Columns: run_id, file_path, FileName, FileSizeBytes, FileHash, readable,
    modified_at, root_path, started_at, finished_at.
    """
    if "content" in file_listings.columns:
        # Select first: the broadcast join keeps rows in place, so only the
        # selected files' bytes are hashed, and the de-duplicating shuffle
        # carries hashes, not bytes.
        chosen = selects(scan_runs, file_listings).select(
            "run_id", "file_path", "file_size", "modified_at",
            content_hash(F.col("content")).alias("FileHash"),
            F.col("content").isNotNull().alias("readable"),
            "root_path", "started_at", "finished_at")
        sel = chosen.dropDuplicates(["run_id", "file_path"])
    else:
        sel = selects(scan_runs, listed_files(file_listings))
    return sel.select("run_id", "file_path", file_name(F.col("file_path")).alias("FileName"),
                      F.col("file_size").alias("FileSizeBytes"), "FileHash", "readable",
                      "modified_at", "root_path", "started_at", "finished_at")


def discover_files(scan_runs: DataFrame, file_listings: DataFrame) -> DataFrame:
    """(run_id, file_path) of every file each run selects."""
    return selects(scan_runs, file_listings.select("run_id", "file_path")
                   .dropDuplicates(["run_id", "file_path"])).select("run_id", "file_path")


def file_attributes(scan_runs: DataFrame, file_listings: DataFrame) -> DataFrame:
    """Base name, path as spelled and size of each discovered file of each run."""
    listing = file_listings.select("run_id", "file_path", "file_size") \
        .dropDuplicates(["run_id", "file_path"])
    return selects(scan_runs, listing).select(
        "run_id", F.col("file_path").alias("FilePath"),
        file_name(F.col("file_path")).alias("FileName"),
        F.col("file_size").alias("FileSizeBytes"))


def content_hashes(file_listings: DataFrame) -> DataFrame:
    """SHA-256 of every listed file's bytes, whatever its name or folder."""
    return listed_files(file_listings).select("run_id", "file_path", "FileHash")


def path_keys(file_listings: DataFrame) -> DataFrame:
    """The 32-byte natural key of each distinct listed path, as lower hex."""
    paths = file_listings.select("file_path").distinct()
    return paths.select("file_path", path_key(F.col("file_path")).alias("FilePathHash"))


def scan_order(scan_runs: DataFrame, file_listings: DataFrame) -> DataFrame:
    """Position of each discovered file within its run, in the order the scan
    walks the share: by path, compared folder by folder."""
    found = discover_files(scan_runs, file_listings)
    numbered = dense_index(found, [F.col("run_id"), path_parts(F.col("file_path"))], "_global")
    first = numbered.groupBy("run_id").agg(F.min("_global").alias("_first"))
    return (numbered.join(F.broadcast(first), "run_id")
            .select("run_id", "file_path",
                    (F.col("_global") - F.col("_first") + 1).cast("int").alias("scan_position")))
