"""Decoding and shredding of received order messages.

A message body is legacy-encoded XML with no declaration and no root element:
HEADER and ITEM records in any order.  ``decode_messages`` checks and decodes
the bytes inside the JVM; ``shred_messages`` turns each decoded text into one
row per record.

Shredding runs Python's expat parser on the executors, one Arrow batch of
messages at a time.  ``from_xml`` cannot express the record rules: records
count at any depth (also inside wrapper elements), only unprefixed upper-case
tags are records, a DTD anywhere rejects the message, and a repeated field
keeps its last non-empty copy.  One message is one request body, so a message
is always shredded whole by one task; the work across messages is spread by
Spark's partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from orderweave.functions.charset import strict_decode

SOURCE_CHARSET = "EUC-KR"

# Error codes of the intake flow.
EMPTY_OR_PARSE = "EAI-1003"
SOURCE_ENCODING = "EAI-1004"

HEADER = "HEADER"
ITEM = "ITEM"
# Fields of each record kind, in check order.
HEADER_FIELDS = ("USER_ID", "NAME", "ADDRESS", "STATUS")
ITEM_FIELDS = ("USER_ID", "ITEM_ID", "ITEM_NAME", "PRICE")
RECORD_FIELDS = {HEADER: HEADER_FIELDS, ITEM: ITEM_FIELDS}
# Output columns of a shredded record (fields of the other kind stay null).
RECORD_COLUMNS = ("user_id", "name", "address", "status", "item_id", "item_name", "price")

SHRED_SCHEMA = StructType(
    [
        StructField("msg_id", StringType()),
        StructField("record", StringType()),
        StructField("seq", IntegerType()),
        *[StructField(c, StringType()) for c in RECORD_COLUMNS],
        StructField("parse_error", StringType()),
    ]
)

_ASCII_BLANK = r"\A[\t\n\x0B\f\r\x1C-\x1F ]*\z"
_TEXT_BLANK = r"\A\p{javaWhitespace}*\z"


def decode_messages(
    messages: DataFrame, charset: str = SOURCE_CHARSET, partitions: int | None = None
) -> DataFrame:
    """One row per distinct ``msg_id`` with the decoded text or the error code.

    Empty or white-space bodies are ``EAI-1003``; bodies with any byte sequence
    that is not valid in ``charset`` are ``EAI-1004`` and never yield
    replacement characters.  With ``partitions``, the result is
    hash-partitioned on ``msg_id`` into exactly that many partitions, so
    every later per-message step can reuse the partitioning.
    """
    if partitions:
        messages = messages.repartition(partitions, "msg_id")
    distinct = messages.dropDuplicates(["msg_id"])
    payload = F.col("payload")
    text = strict_decode(payload, F.lit(charset))
    ascii_blank = F.call_function("decode", payload, F.lit("ISO-8859-1")).rlike(_ASCII_BLANK)
    error = (
        F.when(payload.isNull() | ascii_blank, F.lit(EMPTY_OR_PARSE))
        .when(text.isNull(), F.lit(SOURCE_ENCODING))
        .when(text.rlike(_TEXT_BLANK), F.lit(EMPTY_OR_PARSE))
    )
    return distinct.select(
        "msg_id",
        "tenant_key",
        "occurred_at",
        F.octet_length(payload).cast("bigint").alias("byte_length"),
        F.when(error.isNull(), text).alias("text"),
        error.alias("error_code"),
    )


_TRIM_CHARS = "".join(chr(i) for i in range(0x21))
_FIELD_TO_COLUMN = {
    "USER_ID": "user_id",
    "NAME": "name",
    "ADDRESS": "address",
    "STATUS": "status",
    "ITEM_ID": "item_id",
    "ITEM_NAME": "item_name",
    "PRICE": "price",
}


class _DoctypeFound(Exception):
    pass


def shred_text(text: str) -> tuple[list[tuple[str, int, dict[str, str]]], bool]:
    """Records of one message text, and whether the text is acceptable XML.

    The text is wrapped in one root element.  A record is a HEADER or ITEM
    element at any depth; its fields are its direct child elements named in
    ``RECORD_FIELDS``.  A field value is the element's own text (CDATA and
    character references resolved), trimmed of code points up to U+0020; an
    empty value leaves the field as it was, so the last non-empty copy wins.
    """
    records: list[tuple[str, int, dict[str, str]]] = []
    counters = {HEADER: 0, ITEM: 0}
    stack: list[list] = []  # open elements: [name, record or None, text parts or None]

    def start(name, _attrs):
        parent = stack[-1] if stack else None
        if name in RECORD_FIELDS:
            counters[name] += 1
            record = (name, counters[name], {})
            records.append(record)
            stack.append([name, record, None])
        elif parent is not None and parent[1] is not None and name in RECORD_FIELDS[parent[1][0]]:
            stack.append([name, None, [], parent[1]])
        else:
            stack.append([name, None, None])

    def end(_name):
        frame = stack.pop()
        if frame[2] is not None:
            value = "".join(frame[2]).strip(_TRIM_CHARS)
            if value:
                frame[3][2][frame[0]] = value

    def chars(data):
        if stack and stack[-1][2] is not None:
            stack[-1][2].append(data)

    def doctype(*_args):
        raise _DoctypeFound()

    parser = expat.ParserCreate()
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    parser.StartDoctypeDeclHandler = doctype
    try:
        parser.Parse("<ROOT>" + text + "</ROOT>", True)
    except (expat.ExpatError, _DoctypeFound, ValueError):
        return [], False
    return records, True


def _shred_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.name for f in SHRED_SCHEMA.fields]
    for batch in batches:
        out: dict[str, list] = {n: [] for n in names}

        def emit(msg_id, record=None, seq=None, fields=None, error=None):
            out["msg_id"].append(msg_id)
            out["record"].append(record)
            out["seq"].append(seq)
            for field, column in _FIELD_TO_COLUMN.items():
                out[column].append(fields.get(field) if fields else None)
            out["parse_error"].append(error)

        cols = batch.to_pydict()
        for msg_id, text in zip(cols["msg_id"], cols["text"]):
            records, ok = shred_text(text)
            if not ok:
                emit(msg_id, error=EMPTY_OR_PARSE)
                continue
            emit(msg_id)  # marker row: the message parsed, even with no records
            for kind, seq, fields in records:
                emit(msg_id, kind, seq, fields)
        yield pa.RecordBatch.from_pydict(
            out,
            schema=pa.schema(
                [pa.field(n, pa.int32() if n == "seq" else pa.string()) for n in names]
            ),
        )


def shred_messages(decoded: DataFrame) -> DataFrame:
    """Shred decoded texts into record rows plus one marker row per message.

    A marker row has a null ``record``; its ``parse_error`` is null when the
    text is well-formed once wrapped in one root and holds no DTD, else
    ``EAI-1003``.
    """
    texts = decoded.where(F.col("text").isNotNull()).select("msg_id", "text")
    return texts.mapInArrow(_shred_batches, SHRED_SCHEMA)


def records_of(shredded: DataFrame) -> DataFrame:
    """Record rows of shredded messages."""
    return shredded.where(F.col("record").isNotNull()).drop("parse_error")


def headers_of(records: DataFrame) -> DataFrame:
    return records.where(F.col("record") == HEADER).select(
        "msg_id", "seq", "user_id", "name", "address", "status"
    )


def items_of(records: DataFrame) -> DataFrame:
    return records.where(F.col("record") == ITEM).select(
        "msg_id", "seq", "user_id", "item_id", "item_name", "price"
    )


def parse_outcomes(shredded: DataFrame) -> DataFrame:
    """One row per shredded message: ``msg_id`` and ``parse_error``."""
    return shredded.where(F.col("record").isNull()).select("msg_id", "parse_error")


def record_counts(shredded: DataFrame) -> DataFrame:
    """Header and item counts per message that parsed (zero for empty messages)."""
    counts = shredded.groupBy("msg_id").agg(
        F.count(F.when(F.col("record") == HEADER, 1)).alias("headers"),
        F.count(F.when(F.col("record") == ITEM, 1)).alias("items"),
        F.max("parse_error").alias("_err"),
    )
    return counts.where(F.col("_err").isNull()).drop("_err")


def is_record(kind: str) -> Column:
    return F.col("record") == kind
