"""Web archives: pages written as WARC records and read back sequentially.

An archive file is a run of gzip members, one per record, so a reader can stop
or start at any record.  Pages with equal payloads are stored once: the page
with the largest id is the response record, the others are revisit records
that refer to it.

Spark's text writer puts the files into any file system it knows, with its
commit protocol: a retried task never leaves half an archive.  The writer ends
every row with a separator; here that is an empty gzip member, which readers
of concatenated members pass over.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderweave.llm.common import read_corpus
from orderweave.session import checkpoint_dir

EMPTY_MEMBER = bytes.fromhex("1f8b080000000000000303000000000000000000")
CAPTURED = "2026-01-01T00:00:00Z"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class WarcError(ValueError):
    """An archive that is cut short, wrongly framed or damaged."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(uri: str) -> int | None:
    number = uri.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC 1.1 record as a gzip member; a revisit keeps the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_uri(page_id)}",
        f"WARC-Date: {CAPTURED}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"WARC-Block-Digest: sha1:{payload_digest(block)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [f"WARC-Refers-To: {_uri(refers_to)}", f"WARC-Profile: {IDENTICAL}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    record = "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n"
    return packer.compress(record) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


@dataclass(frozen=True)
class Record:
    headers: dict[str, str]
    block: bytes


def _headers(raw: bytes) -> dict[str, str]:
    lines = raw.decode("utf-8", "surrogatepass").split("\r\n")
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}


def members(archive: bytes | memoryview, piece: int = 1 << 16) -> Iterator[bytes]:
    """The content of each gzip member in turn, decompressed piece by piece."""
    view, at = memoryview(archive), 0
    while at < len(view):
        unpacker, out = zlib.decompressobj(31), []
        while not unpacker.eof:
            if at >= len(view):
                raise WarcError("the last record is cut short")
            part = view[at : at + piece]
            try:
                out.append(unpacker.decompress(part))
            except zlib.error as error:
                raise WarcError(f"damaged gzip member: {error}") from error
            at += len(part) - len(unpacker.unused_data)
        yield b"".join(out)


def read_records(archive: bytes | memoryview) -> Iterator[Record]:
    """The records of an archive in order, each framed by its Content-Length and checked against its block digest."""
    for content in members(archive):
        if not content:
            continue
        head, gap, rest = content.partition(b"\r\n\r\n")
        headers = _headers(head)
        size = int(headers.get("content-length", "-1"))
        if not head.startswith(b"WARC/") or not gap or size < 0 or rest[size:] != b"\r\n\r\n":
            raise WarcError("a record does not have the length it states")
        block = rest[:size]
        if headers.get("warc-block-digest", "") != f"sha1:{payload_digest(block)}":
            raise WarcError(f"the block of {headers.get('warc-record-id')} does not match its digest")
        yield Record(headers, block)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) as gzipped WARC files in a new folder.

    Of rows with equal payloads of at least ``least_bytes`` bytes those with
    the largest page_id are responses and the others revisits; smaller
    payloads are always responses.  A null html is an empty payload, a null
    page_id ranks below every number.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", body.alias("payload")).withColumn("same", F.sha1("payload"))
    first = keyed.groupBy("same").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
    first = first.filter("copies > 1").select(F.col("same").alias("shared"), "refers_to")
    long_enough = F.octet_length("payload") >= least_bytes
    rows = keyed.join(first, (F.col("same") == F.col("shared")) & long_enough, "left").select(
        "page_id",
        "url",
        "payload",
        "refers_to",
        (F.col("shared").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to"))).alias("revisit"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [encode_record(*(c.as_py() for c in row)) for row in zip(*batch.columns, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], names=["record"])

    records = rows.mapInArrow(run, "record binary").select(F.col("record").cast("string").alias("record"))
    separator = EMPTY_MEMBER.decode("latin-1")
    records.write.option("lineSep", separator).option("encoding", "ISO-8859-1").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files in a folder.

    page_id, record_type, refers_to, url, payload_bytes and payload_digest as
    the record states them, and payload (null for revisits).  Each file is
    read by one task from start to end, and one record at a time is unpacked.
    A response whose payload does not match its digest fails the job.
    """
    schema = (
        "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
        "payload_digest string, payload binary"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows: list[dict] = []
                held = 0
                for record in read_records(memoryview(archive.as_buffer())):
                    rows.append(_row(record))
                    held += len(record.block)
                    if held > 1 << 23 or len(rows) >= 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema=ARROW)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=ARROW)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, schema)


ARROW = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


def _row(record: Record) -> dict:
    headers = record.headers
    http, _, payload = record.block.partition(b"\r\n\r\n")
    revisit = headers["warc-type"] == "revisit"
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    size = int(_headers(http)["content-length"])
    if not revisit and (len(payload) != size or payload_digest(payload) != digest):
        raise WarcError(f"the payload of {headers['warc-record-id']} does not match its digest")
    return {
        "page_id": _page_id(headers["warc-record-id"]),
        "url": headers["warc-target-uri"],
        "record_type": headers["warc-type"],
        "refers_to": _page_id(headers["warc-refers-to"]) if revisit else None,
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC files in the shared checkpoint folder and list the records read back from them."""
    path = f"{checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    write_archives(read_corpus(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
