"""Web pages as sharded WARC archives, written deterministically and read back.

Pages are put in the order of their ids and cut into ranges.  One task writes a
range, record by record, and starts a new file whenever the compressed size
passes a limit.  Headers and digests are made anew, and a payload that
another page has too is stored once; the other records refer to it.  Files get
their final names only after a manifest names the attempt that counts, so lost
or repeated tasks leave no trace in the result, and equal input gives equal
files.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.ordering import with_positions
from tallyframe.session import fresh_dir
from tallyframe.sources.tables import read_table

FILE_BYTES = 64 << 20
#: What one task writes; real pages of some 25 KB compressed fill two files.
RANGE_PAGES = 5_000
#: The most tasks that commit or read archives.
MOST_TASKS = 10_000
#: Shorter payloads are stored each time.
SHARED_FROM_BYTES = 1000
#: The capture date of pages that come without one.
CAPTURED = "2026-01-01T00:00:00Z"

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_MANIFEST = "name string, written string, n_records bigint, n_bytes bigint"
_RECORDS = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string,"
            " refers_to bigint")


def _file(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system and local part of a path that may have a scheme."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(path)


def _sha1(digest: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()


def _record_id(page_id, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def make_record(page_id, url, payload: bytes, digest: str, refers_to) -> bytes:
    """One gzip member with the response record of a page, or a revisit record if it ``refers_to`` a page."""
    block = _HTTP + (b"" if refers_to is not None else payload)
    kind = "response" if refers_to is None else "revisit"
    headers = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", _record_id(page_id, digest)),
        ("WARC-Date", CAPTURED),
        ("WARC-Target-URI", None if url is None else "".join(url.split())),
        ("WARC-Payload-Digest", _sha1(digest)),
        ("WARC-Block-Digest", _sha1(hashlib.sha1(block).hexdigest())),
        ("Content-Type", "application/http;msgtype=response"),
        ("Page-ID", page_id),
        ("Page-Payload-Length", len(payload)),
    ]
    if refers_to is not None:
        headers += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                    ("WARC-Refers-To", _record_id(refers_to, digest)), ("Page-Refers-To", refers_to)]
    head = "".join(f"{name}: {value}\r\n" for name, value in headers if value is not None)
    record = f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def _records(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    for columns in batches:
        yield pa.array([make_record(page, url, html.encode(), digest, original)
                        for page, url, html, digest, original in zip(*(c.to_pylist() for c in columns))], pa.binary())


def _writer(folder: str, file_bytes: int):
    """A task function that writes sorted records to new files and returns their manifest rows."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _file(folder)
        store.create_dir(f"{root}/_written")
        out, name, written, part, range_no, count, size = None, "", "", 0, None, 0, 0

        def done() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"name": [name], "written": [written], "n_records": [count], "n_bytes": [size]})

        for batch in batches:
            for number, record in zip(batch["range_no"].to_pylist(), batch["record"]):
                if out is not None and (number != range_no or size >= file_bytes):
                    yield done()
                    part, out = (part + 1 if number == range_no else 0), None
                if out is None:
                    range_no, count, size = number, 0, 0
                    name = f"pages-{number:08d}-{part:04d}.warc.gz"
                    written = f"_written/{name}.{uuid.uuid4().hex}"
                    out = store.open_output_stream(f"{root}/{written}")
                out.write(record.as_buffer())
                count, size = count + 1, size + record.as_buffer().size
        if out is not None:
            yield done()

    return write


def _committer(folder: str):
    """A task function that gives the files of a manifest their final names; it can run again."""
    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _file(folder)
        for batch in batches:
            for name, written in zip(batch["name"].to_pylist(), batch["written"].to_pylist()):
                if store.get_file_info(f"{root}/{written}").type != pafs.FileType.NotFound:
                    store.move(f"{root}/{written}", f"{root}/{name}")
            yield batch

    return commit


def _spread(manifest: DataFrame) -> DataFrame:
    """``manifest`` with a task for each file, as a few names stand for much data."""
    return manifest.repartition(max(1, min(manifest.count(), MOST_TASKS)))


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` of ``pages`` as archives in the new ``folder``; returns the manifest.

    A file ends with the record that takes it to ``file_bytes``.  A null page is an empty payload.  Of pages with equal payloads of at least ``SHARED_FROM_BYTES``
    the one with the largest id is stored; rows that repeat both id and payload are all stored.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"))
    known = pages.select("page_id", "digest", (F.octet_length("html") >= SHARED_FROM_BYTES).alias("long")).distinct()
    placed = with_positions(known, ["page_id", "digest"]).withColumn(
        "range_no", F.floor((F.col("position") - 1) / RANGE_PAGES))
    shared = (placed.where("long").groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    plan = placed.join(shared, "digest", "left").select(
        F.col("page_id").alias("page"), F.col("digest").alias("its"), "range_no",
        F.when(F.col("original") != F.col("page_id"), F.col("original")).alias("original"))
    record = F.arrow_udf(_records, "binary").asNondeterministic()
    records = (pages.join(plan, F.col("page_id").eqNullSafe(F.col("page")) & (F.col("digest") == F.col("its")))
               .select("range_no", "page_id", "digest", record("page_id", "url", "html", "digest", "original").alias("record")))
    manifest = f"{folder}/manifest"
    (records.repartition("range_no").sortWithinPartitions("range_no", "page_id", "digest")
     .select("range_no", "record").mapInArrow(_writer(folder, file_bytes), _MANIFEST).write.parquet(manifest))
    spark = pages.sparkSession
    _spread(spark.read.parquet(manifest)).mapInArrow(_committer(folder), _MANIFEST).write.parquet(f"{folder}/committed")
    return spark.read.parquet(f"{folder}/committed")


def members(stream) -> Iterator[bytes]:
    """The gzip members of a file, one at a time."""
    unpacker, parts = zlib.decompressobj(31), []
    while data := stream.read(1 << 20):
        while data:
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = zlib.decompressobj(31), []
            else:
                break


def parse_record(record: bytes) -> tuple:
    """A record's ``_RECORDS`` columns; raises ValueError if a digest doesn't fit what is stored."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(headers["Content-Length"])]
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if _sha1(hashlib.sha1(block).hexdigest()) != headers["WARC-Block-Digest"]:
        raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
    size, refers_to = int(headers["Page-Payload-Length"]), headers.get("Page-Refers-To")
    if headers["WARC-Type"] == "response":
        payload = block.partition(b"\r\n\r\n")[2]
        size = len(payload)
        if hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"record {headers['WARC-Record-ID']} has another payload")
    page = headers.get("Page-ID")
    return (page and int(page), headers.get("WARC-Target-URI"), size, digest, headers["WARC-Type"],
            refers_to and int(refers_to))


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record of the archives that ``manifest`` names, with sizes and digests of the full payload."""
    names = [column.split()[0] for column in _RECORDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _file(folder)
        schema = pa.schema([(name, pa.int64() if name in ("page_id", "payload_bytes", "refers_to") else pa.string())
                            for name in names])
        for batch in batches:
            for name in batch["name"].to_pylist():
                rows = []
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for record in members(stream):
                        rows.append(dict(zip(names, parse_record(record))))
                        if len(rows) == 1000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return _spread(manifest.select("name")).mapInArrow(read, _RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives and read back: per page its payload's size and digest, and its record."""
    folder = fresh_dir(spark, "archives")
    manifest = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(manifest, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
