"""WARC archives of web pages, compressed with Zstandard and a dictionary.

An archive starts with a skippable frame that holds the dictionary; then each
record is a frame of its own, so that any record can be read alone. Spark's
text writer puts the archives in place, which works on every store it can
write and leaves no part files of lost tasks. Its line ends would break the
frames apart, so each row ends in the header of a one-byte skippable frame,
whose content is the line end. Readers pass over such frames.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelcatalog.llm.common import map_batches, utf8
from modelcatalog.session import scratch_path

DICTIONARY_FRAME = 0x184D2A5D
LINE_END_FRAME = struct.pack("<II", 0x184D2A50, 1)
FRAME = 0xFD2FB528
#: Bytes of the first pages of an archive that its dictionary is trained on, and the dictionary's size.
SAMPLE_BYTES, DICTIONARY_BYTES = 1 << 20, 1 << 15
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record(page_id: int, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit that names the record with the same payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
              ("WARC-Date", "1970-01-01T00:00:00Z"),
              ("WARC-Target-URI", "".join(url.split()) if url else None),
              ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("WARC-Refers-To", None if refers_to is None else f"<urn:page:{refers_to}>"),
              ("WARC-Profile", None if refers_to is None
               else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
              ("Content-Type", "application/http; msgtype=response")]
    block = http + (payload if refers_to is None else b"")
    head = "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields and content of a record; ValueError where header, lengths or digest don't fit."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not gap or not version.startswith("WARC/1."):
        raise ValueError("not a WARC record")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon or not name.strip():
            raise ValueError(f"bad header line: {line[:80]!r}")
        fields[name.strip().lower()] = value.strip()
    for name in ("warc-type", "warc-record-id", "warc-date", "content-length"):
        if name not in fields:
            raise ValueError(f"no {name}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError("the block's length differs from Content-Length")
    http, gap, payload = rest[:size].partition(b"\r\n\r\n")
    sizes = [int(x[15:]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    if not gap or len(sizes) != 1:
        raise ValueError("bad HTTP header")
    if fields["warc-type"] == "response":
        if len(payload) != sizes[0]:
            raise ValueError("the payload's length differs from its header")
        if fields.get("warc-payload-digest") != f"sha1:{sha1_base32(payload)}":
            raise ValueError("the payload's digest differs from its header")
    return fields | {"payload": payload, "payload_bytes": sizes[0]}


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def frames(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, decompressed one frame at a time."""
    reader, at, view = None, 0, memoryview(archive)
    while at < len(archive):
        if len(archive) - at < 8:
            raise ValueError("the archive ends within a frame")
        magic, size = struct.unpack_from("<II", archive, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if at + 8 + size > len(archive):
                raise ValueError("the archive ends within a frame")
            if at == 0 and magic == DICTIONARY_FRAME:
                content = archive[8:8 + size]
                if content[:4] == struct.pack("<I", FRAME):  # the dictionary may be compressed itself
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
        elif magic == FRAME:
            reader = reader or zstandard.ZstdDecompressor()
            one = reader.decompressobj()
            parts, fed = [], at
            while not one.eof:
                if fed >= len(archive):
                    raise ValueError("the archive ends within a frame")
                parts.append(one.decompress(view[fed:fed + 65536]))
                fed = min(fed + 65536, len(archive))
            at = fed - len(one.unused_data)
            yield b"".join(parts)
        else:
            raise ValueError(f"no frame at byte {at}")


def dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples' start where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES] or b"<html>  "


def first_of_equal(pages: DataFrame, least: int) -> DataFrame:
    """Add ``refers_to``: the smallest page_id with the same payload, null on that page itself.

    Only digests that occur more than once are joined; payloads below
    ``least`` bytes never refer to another.
    """
    copies = pages.where(F.octet_length("payload") >= least).groupBy("_digest") \
        .agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return pages.join(copies, "_digest", "left").withColumn(
        "refers_to", F.when((F.octet_length("payload") >= least) & (F.col("_first") != F.col("page_id")),
                            F.col("_first"))).drop("_first")


def write_archives(pages: DataFrame, path: str, least_revisit: int = 0) -> None:
    """Write a record for each page into archives below ``path``, one per partition.

    Needs ``page_id``, ``url`` and ``html``. A null page is an empty payload.
    """

    def step(batches):
        writer = None
        for b in batches:
            payloads, out = utf8(b["payload"]), []
            if writer is None and payloads:
                samples, size = [], 0
                for p in payloads:
                    samples.append(p[:1 << 16])
                    size += len(samples[-1])
                    if size >= SAMPLE_BYTES:
                        break
                content = dictionary(samples)
                out.append(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content + LINE_END_FRAME)
                writer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(content))
            for page_id, url, payload, refers_to in zip(b["page_id"].to_pylist(), b["url"].to_pylist(), payloads,
                                                        b["refers_to"].to_pylist()):
                data = record(page_id, url, payload, len(payload), sha1_base32(payload), refers_to)
                out.append(writer.compress(data) + LINE_END_FRAME)
            yield {"frame": out}

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce("html", F.lit("")).alias("payload")).withColumn("_digest", F.sha1("payload"))
    framed = map_batches(first_of_equal(rows, least_revisit).drop("_digest"), step, "frame binary")
    framed.select(F.col("frame").cast("string")).write.option("lineSep", "\n").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``.

    Damaged archives and records end the job with the reason. An archive is
    read whole by one task, so its size is bounded by how it was written.
    """

    def step(batches):
        def number(name):
            digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
            return int(digits) if digits else None

        for b in batches:
            for archive in b["content"]:
                rows = []
                for data in frames(archive.as_py()):
                    r = parse(data)
                    rows.append((number(r["warc-record-id"]), r["payload_bytes"],
                                 r["warc-payload-digest"].removeprefix("sha1:"), r["warc-type"],
                                 number(r.get("warc-refers-to"))))
                yield dict(zip(["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
                               zip(*rows) if rows else [[]] * 5))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return map_batches(files.select("content"), step, RECORD)


def archive_round_trip(pages: DataFrame, least_revisit: int = 0) -> DataFrame:
    """Archive the pages in the shared scratch folder and return what the archives say.

    Pages with equal payloads of at least ``least_revisit`` bytes are stored
    once, by the smallest page_id. Rows that repeat a page_id each have a
    record. Other columns are ignored; an empty table gives an empty result.
    """
    path = scratch_path(pages.sparkSession, "archives")
    write_archives(pages, path, least_revisit)
    return read_archives(pages.sparkSession, path)
