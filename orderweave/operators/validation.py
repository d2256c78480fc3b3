"""Structural rules of order messages and the checks that precede numbering.

Rules, per record:

* V-01 (HEADER) / V-02 (ITEM): a required field is blank.
* V-06: a non-blank field is longer than 100 UTF-8 bytes.
* V-05: a non-blank ITEM price is not only the ASCII digits 0-9.

A blank field raises only its required rule; a long non-numeric price raises
both V-06 and V-05.  Violations never carry field values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderweave.functions.charset import encodable
from orderweave.functions.text import blank, only_ascii_digits, utf8_length
from orderweave.operators.intake import HEADER, HEADER_FIELDS, ITEM, ITEM_FIELDS

MAX_FIELD_BYTES = 100

REQUIRED_RULE = {HEADER: "V-01", ITEM: "V-02"}
LENGTH_RULE = "V-06"
PATTERN_RULE = "V-05"

VALIDATION = "EAI-1001"
MAPPING = "EAI-1002"
FILE_ENCODING = "EAI-3004"

# Receipt line fields, in line order.
RECEIPT_FIELDS = ("order_id", "user_id", "item_id", "tenant_key", "name", "address", "item_name", "price")


def _violation(rule: str, field: str, byte_length: Column | None = None) -> Column:
    return F.struct(
        F.lit(rule).alias("rule"),
        F.lit(field).alias("field"),
        (byte_length if byte_length is not None else F.lit(None)).cast("int").alias("byte_length"),
    )


def record_checks(kind: str, fields: tuple[str, ...]) -> Column:
    """Array of this record's violations in check order (nulls for passed checks)."""
    checks = []
    for f in fields:
        checks.append(F.when(blank(f.lower()), _violation(REQUIRED_RULE[kind], f)))
    for f in fields:
        c = F.col(f.lower())
        checks.append(
            F.when(~blank(c) & (utf8_length(c) > MAX_FIELD_BYTES), _violation(LENGTH_RULE, f, utf8_length(c)))
        )
    if kind == ITEM:
        price = F.col("price")
        checks.append(F.when(~blank(price) & ~only_ascii_digits(price), _violation(PATTERN_RULE, "PRICE")))
    return F.array_compact(F.array(*checks))


def order_violations(records: DataFrame) -> DataFrame:
    """Every rule violation of each message, numbered in check order.

    Columns: msg_id, ordinal, rule, record, seq, field, byte_length.
    """
    found = records.select(
        "msg_id",
        "record",
        "seq",
        F.when(F.col("record") == HEADER, record_checks(HEADER, HEADER_FIELDS))
        .otherwise(record_checks(ITEM, ITEM_FIELDS))
        .alias("checks"),
    ).where(F.size("checks") > 0)
    exploded = found.select("msg_id", "record", "seq", F.posexplode("checks").alias("pos", "v"))
    order = Window.partitionBy("msg_id").orderBy(
        F.when(F.col("record") == HEADER, 0).otherwise(1), "seq", "pos"
    )
    return exploded.select(
        "msg_id",
        F.row_number().over(order).cast("int").alias("ordinal"),
        F.col("v.rule").alias("rule"),
        "record",
        "seq",
        F.col("v.field").alias("field"),
        F.col("v.byte_length").alias("byte_length"),
    )


def violation_summary(violations: DataFrame) -> DataFrame:
    """Per rejected message: total, the first three violations as text, and how many remain."""
    label = F.concat(
        F.col("rule"), F.lit(" "), F.col("record"), F.lit("["), F.col("seq").cast("string"), F.lit("]."), F.col("field")
    )
    # only the first three are collected, so no group grows with the message
    first = F.collect_list(F.when(F.col("ordinal") <= 3, F.struct("ordinal", label.alias("label"))))
    summary = violations.groupBy("msg_id").agg(F.count(F.lit(1)).alias("total"), first.alias("first"))
    return summary.select(
        "msg_id",
        "total",
        F.array_join(F.transform(F.array_sort("first"), lambda x: x["label"]), ", ").alias("first_three"),
        F.greatest(F.col("total") - 3, F.lit(0)).cast("bigint").alias("remaining"),
    )


def headers_with_items(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Headers whose user id appears on at least one item of the same message."""
    return headers.join(items.select("msg_id", "user_id"), ["msg_id", "user_id"], "left_semi")


def duplicate_headers(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Messages where one user id sits on two or more headers that have items.

    Columns: msg_id, first_repeat_seq, user_id, repeats.
    """
    matched = headers_with_items(headers, items)
    per_user = Window.partitionBy("msg_id", "user_id").orderBy("seq")
    repeats = matched.select("msg_id", "user_id", "seq", F.row_number().over(per_user).alias("nth")).where(
        F.col("nth") >= 2
    )
    return repeats.groupBy("msg_id").agg(
        F.min("seq").cast("int").alias("first_repeat_seq"),
        F.min_by("user_id", "seq").alias("user_id"),
        F.count(F.lit(1)).alias("repeats"),
    )


def matched_rows(headers: DataFrame, items: DataFrame) -> DataFrame:
    """The 1:N join of items to the headers of the same message and user id.

    Columns: msg_id, header_seq, item_seq, user_id, item_id, name, address,
    item_name, price.
    """
    h = headers.select(
        "msg_id", "user_id", F.col("seq").alias("header_seq"), "name", "address"
    )
    i = items.select("msg_id", "user_id", F.col("seq").alias("item_seq"), "item_id", "item_name", "price")
    return h.join(i, ["msg_id", "user_id"], "inner")


def _receipt_offender(charset: Column) -> Column:
    """First offending field of a row as struct(field, error_code), or null."""
    broken = [
        F.when(F.col(f).isNull() | F.col(f).rlike("[\\^\r\n]"), F.lit(f)) for f in RECEIPT_FIELDS if f != "order_id"
    ]
    unencodable = [F.when(~encodable(F.col(f), charset), F.lit(f)) for f in RECEIPT_FIELDS if f != "order_id"]
    first_broken = F.coalesce(*broken)
    first_unencodable = F.coalesce(*unencodable)
    return (
        F.when(first_broken.isNotNull(), F.struct(first_broken.alias("field"), F.lit(MAPPING).alias("error_code")))
        .when(
            first_unencodable.isNotNull(),
            F.struct(first_unencodable.alias("field"), F.lit(FILE_ENCODING).alias("error_code")),
        )
    )


def receipt_field_checks(rows: DataFrame) -> DataFrame:
    """First row and field per message whose receipt line cannot be written.

    ``rows`` are matched rows with ``tenant_key`` and ``receipt_charset``.
    A null field or one holding ``^``, CR or LF is EAI-1002; otherwise a
    character the charset cannot hold is EAI-3004.  Columns: msg_id,
    item_seq, field, error_code.
    """
    flagged = rows.select(
        "msg_id", "header_seq", "item_seq", _receipt_offender(F.col("receipt_charset")).alias("bad")
    ).where(F.col("bad").isNotNull())
    first = flagged.groupBy("msg_id").agg(
        F.min_by(F.struct("item_seq", "bad"), F.struct("header_seq", "item_seq")).alias("first")
    )
    return first.select(
        "msg_id",
        F.col("first.item_seq").alias("item_seq"),
        F.col("first.bad.field").alias("field"),
        F.col("first.bad.error_code").alias("error_code"),
    )


def order_skips(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Items with no header (ORPHAN_ITEM) and headers with no item (HEADER_WITHOUT_ITEM).

    Columns: msg_id, reason, seq, skip_key.
    """
    orphans = items.join(headers.select("msg_id", "user_id"), ["msg_id", "user_id"], "left_anti").select(
        "msg_id", F.lit("ORPHAN_ITEM").alias("reason"), "seq", F.col("item_id").alias("skip_key")
    )
    childless = headers.join(items.select("msg_id", "user_id"), ["msg_id", "user_id"], "left_anti").select(
        "msg_id", F.lit("HEADER_WITHOUT_ITEM").alias("reason"), "seq", F.col("user_id").alias("skip_key")
    )
    return orphans.unionByName(childless)
