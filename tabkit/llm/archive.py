"""Web archives with dictionary compression (``.warc.zst``).

Each file starts with a Zstandard dictionary, built from its own first records and kept
in a skippable frame.  Every record is a frame of its own, so readers can start at any
record.  A page whose payload is already archived is written as a revisit.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import fresh_folder
from .tables import written
from .words import bounded

#: Marks the skippable frame that holds a dictionary.
_DICTIONARY_FRAME = 0x184D2A5D
_CHUNK = 1 << 16
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there.  Spark's names for
    S3, ``s3a`` and ``s3n``, are those of its connectors; Arrow knows only ``s3``."""
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]://", "s3://", path))


def _record(page: dict, date: str) -> bytes:
    payload = (page["html"] or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    # a revisit keeps the HTTP head, so the payload's size is known, but not the payload
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = {
        "WARC-Type": "response" if page["refers_to"] is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", page["url"] or f"urn:page:{page['page_id']}"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["refers_to"] is None:
        block += payload
    else:
        head |= {"WARC-Refers-To": f"<urn:page:{page['refers_to']}>", "WARC-Profile": _PROFILE}
    head["Content-Length"] = len(block)
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes], size: int) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like these, or none if they are too few or too alike."""
    try:
        return zstandard.train_dictionary(size, [r[: 1 << 15] for r in records], k=256, d=8)
    except zstandard.ZstdError:
        return None


def _writer(folder: str, date: str, dictionary_bytes: int, sample_bytes: int, file_bytes: int):
    def write(batches):
        pages = (page for batch in bounded(batches, "html") for page in batch.to_pylist())
        store, root = open_store(folder)
        store.create_dir(root)
        waiting: list[bytes] = []
        more = True
        while more:
            # the sample for the dictionary, then the rest of the file
            size = sum(map(len, waiting))
            while size < sample_bytes and (page := next(pages, None)) is not None:
                waiting.append(_record(page, date))
                size += len(waiting[-1])
            if not waiting:
                return
            trained = _dictionary(waiting, dictionary_bytes)
            compressor = zstandard.ZstdCompressor(level=3, dict_data=trained)
            # a name of its own for each attempt: a lost task leaves no half of another's file
            name = f"{uuid.uuid4().hex}.warc.zst"
            n = 0
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                if trained:
                    data = trained.as_bytes()
                    out.write(struct.pack("<II", _DICTIONARY_FRAME, len(data)) + data)
                for record in waiting:
                    out.write(compressor.compress(record))
                n, waiting = len(waiting), []
                while (more := (page := next(pages, None)) is not None) and out.tell() < file_bytes:
                    out.write(compressor.compress(_record(page, date)))
                    n += 1
            if more:
                waiting = [_record(page, date)]
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_records": [n]})

    return write


def write_archives(
    pages: DataFrame,
    folder: str,
    least_bytes: int = 0,
    dictionary_bytes: int = 1 << 16,
    sample_bytes: int = 4 << 20,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Write one record per page into archives in ``folder``; returns ``path`` and
    ``n_records`` of every file that counts.

    ``pages`` has ``page_id``, ``url`` and ``html`` (null: an empty payload).  Of pages
    with equal payloads of ``least_bytes`` or more, the one with the largest id is
    written in full and the others refer to it; pages without an id are always written
    in full.  ``folder`` must be one that all executors reach.  Files of lost tasks may
    stay behind in it, but aren't listed.
    """
    pages = pages.select("page_id", "url", "html")
    payload = F.coalesce("html", F.lit(""))
    digests = pages.where((F.octet_length(payload) >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", F.sha1(payload).alias("digest"))
    latest = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(latest, "digest").where("page_id < refers_to").select("page_id", F.col("digest").alias("_digest"), "refers_to").distinct()
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    planned = (
        pages.withColumn("digest", F.sha1(payload))
        .join(revisits.withColumnRenamed("page_id", "_page"), (F.col("page_id") == F.col("_page")) & (F.col("digest") == F.col("_digest")), "left")
        .select("page_id", "url", "html", "refers_to")
    )
    write = _writer(folder, date, dictionary_bytes, sample_bytes, file_bytes)
    return written(planned.mapInArrow(write, "path string, n_records long"), "archives")


def records(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive (an open binary file)."""
    start = source.read(8)
    trained = None
    if len(start) == 8 and struct.unpack("<I", start[:4])[0] == _DICTIONARY_FRAME:
        trained = zstandard.ZstdCompressionDict(source.read(struct.unpack("<I", start[4:])[0]))
    else:
        source.seek(0)
    decompressor = zstandard.ZstdDecompressor(dict_data=trained) if trained else zstandard.ZstdDecompressor()
    data = source.read(_CHUNK)
    while data:  # a frame each
        frame = decompressor.decompressobj()
        parts = [frame.decompress(data)]
        while not frame.eof:
            if not (data := source.read(_CHUNK)):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(data))
        data = frame.unused_data or source.read(_CHUNK)
        top, _, block = b"".join(parts).partition(b"\r\n\r\n")
        head = dict(line.split(": ", 1) for line in top.decode().split("\r\n")[1:])
        yield head, block[: int(head["Content-Length"])]


def _read(batches):
    page = lambda head, name: int(found[1]) if (found := re.match(r"<urn:page:(-?\d+)>", head.get(name, ""))) else None
    for batch in batches:
        for path in batch.column("path").to_pylist():
            store, name = open_store(path)
            rows = []
            with store.open_input_file(name) as source:
                for head, block in records(source):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    kind = head["WARC-Type"]
                    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{path}: payload of {head['WARC-Record-ID']} is damaged")
                    rows.append((page(head, "WARC-Record-ID"), size, digest, kind, page(head, "WARC-Refers-To")))
                    if len(rows) == 10_000:
                        yield _rows(rows)
                        rows = []
            yield _rows(rows)


_RECORD_TYPES = {
    "page_id": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
}


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(_RECORD_TYPES)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _RECORD_TYPES.values())], names=list(_RECORD_TYPES))


def read_archives(files: DataFrame) -> DataFrame:
    """What the records of these archives (column ``path``) say; payloads are checked
    against their digests."""
    n = max(1, files.count())
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return files.select("path").repartition(n).mapInArrow(_read, schema)


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages archived, and the archives read back."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return read_archives(write_archives(pages, fresh_folder(spark, "archives")))
