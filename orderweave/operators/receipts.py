"""Receipt files: naming, building, parsing, verifying and reconciling them.

A receipt file holds one line per order row,
``order_id^user_id^item_id^tenant_key^name^address^item_name^price``, each
ending in LF, ordered by order id and encoded in the tenant's receipt
charset.  Its name is ``RCPT_{owner}_{yyyyMMddHHmmss}.txt``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderweave.functions.charset import strict_decode
from orderweave.functions.text import trim_controls
from orderweave.operators.sizing import broadcast_if_small
from orderweave.operators.validation import FILE_ENCODING, RECEIPT_FIELDS

FILE_PREFIX = "RCPT"
FLOW_ERROR = "EAI-4005"


def owner_problem(owner: Column) -> Column:
    """'BLANK', 'SLASH' or 'CONTROL' for an owner name unfit for a file name, else null."""
    trimmed = trim_controls(owner)
    return (
        F.when(trimmed == "", F.lit("BLANK"))
        .when(trimmed.rlike(r"[/\\]"), F.lit("SLASH"))
        .when(trimmed.rlike(r"[\x00-\x1F\x7F]"), F.lit("CONTROL"))
    )


def receipt_owner_check(tenants: DataFrame) -> DataFrame:
    """One row per tenant with its trimmed owner name and the first problem found."""
    return tenants.select(
        "tenant_key",
        trim_controls("owner_name").alias("trimmed"),
        owner_problem(F.col("owner_name")).alias("problem"),
    )


def file_name(owner: Column, at: Column, slash_as_underscore: bool = False) -> Column:
    """``RCPT_{trimmed owner}_{yyyyMMddHHmmss}.txt``."""
    name = trim_controls(owner)
    if slash_as_underscore:
        name = F.regexp_replace(name, "/", "_")
    return F.concat(F.lit(FILE_PREFIX + "_"), name, F.lit("_"), F.date_format(at, "yyyyMMddHHmmss"), F.lit(".txt"))


def receipt_line(nulls_as_empty: bool = True) -> Column:
    """The receipt line of an order row (without its LF)."""
    fields = [F.coalesce(F.col(f), F.lit("")) if nulls_as_empty else F.col(f) for f in RECEIPT_FIELDS]
    return F.concat_ws("^", *fields)


def build_files(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Assemble one file per group of ``keys`` from rows with order_id, a line and receipt_charset.

    Lines are sorted by order id inside the group; each ends in LF.  The text
    is encoded strictly: a character the charset lacks gives null content and
    error EAI-3004.  One file is one group by nature; its size is bounded by
    the rows of one insert.
    """
    grouped = rows.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("order_id", "line"))).alias("_lines"),
        F.first("receipt_charset").alias("receipt_charset"),
        F.count(F.lit(1)).alias("rows"),
    )
    text = F.concat(F.array_join(F.transform("_lines", lambda x: x["line"]), "\n"), F.lit("\n"))
    cs = F.col("receipt_charset")
    encoded = F.call_function("encode", text, cs)
    ok = F.call_function("decode", encoded, cs) == text
    content = F.when(ok, encoded)
    return grouped.select(
        *keys,
        "rows",
        content.alias("content"),
        F.octet_length(content).cast("bigint").alias("size"),
        F.when(~F.coalesce(ok, F.lit(False)), F.lit(FILE_ENCODING)).alias("error"),
    )


def order_receipts(rows: DataFrame, messages: DataFrame, tenants: DataFrame) -> DataFrame:
    """The receipt file of each message with rows: name, bytes and byte size."""
    lined = rows.select("msg_id", "tenant_key", "order_id", receipt_line(nulls_as_empty=True).alias("line"))
    with_cs = lined.join(tenants.select("tenant_key", "receipt_charset"), "tenant_key", "left")
    files = build_files(with_cs, ["msg_id", "tenant_key"])
    named = files.join(messages.select("msg_id", "occurred_at"), "msg_id").join(
        tenants.select("tenant_key", "owner_name"), "tenant_key", "left"
    )
    return named.select(
        "msg_id",
        "tenant_key",
        file_name(F.col("owner_name"), F.col("occurred_at")).alias("file_name"),
        "content",
        "size",
    )


def rebuild_receipts(order_tb: DataFrame, tenants: DataFrame) -> DataFrame:
    """The receipt file each past insert (tenant, create_time) of the order table should have."""
    rows = order_tb.select("tenant_key", "create_time", "order_id", receipt_line(nulls_as_empty=True).alias("line"))
    with_cs = rows.join(tenants.select("tenant_key", "receipt_charset"), "tenant_key", "left")
    files = build_files(with_cs, ["tenant_key", "create_time"])
    named = files.join(tenants.select("tenant_key", "owner_name"), "tenant_key", "left")
    return named.select(
        "tenant_key",
        "create_time",
        file_name(F.col("owner_name"), F.col("create_time"), slash_as_underscore=True).alias("file_name"),
        "rows",
        "content",
        "size",
        "error",
    )


def receipt_name_collisions(receipts: DataFrame) -> DataFrame:
    """File names that two or more messages would produce for one tenant."""
    named = receipts.where(F.col("tenant_key").isNotNull() & F.col("file_name").isNotNull())
    # the list is the result itself; a name that no other message has keeps a list of one
    per_name = named.select("tenant_key", "file_name", "msg_id").distinct().groupBy("tenant_key", "file_name").agg(
        F.count(F.lit(1)).alias("messages"), F.array_sort(F.collect_list("msg_id")).alias("msg_ids")
    )
    return per_name.where(F.col("messages") >= 2)


def tenant_folder(path: Column) -> Column:
    """The second folder of a receipt path (``/inbound/{tenant}/...``)."""
    return F.get(F.split(path, "/"), 2)


def receipt_lines(files: DataFrame, tenants: DataFrame) -> DataFrame:
    """One row per line of each stored receipt file, with its format problem.

    Columns: path, file_tenant (tenant of the folder), line_no, line (CR removed), problem
    ('UNDECODABLE', 'NO_EOL', 'CRLF' or null before field checks).
    """
    t, _ = broadcast_if_small(
        tenants.select(F.lower("tenant_key").alias("_folder"), F.col("tenant_key").alias("file_tenant"), "receipt_charset")
    )
    with_t = files.select("path", "content", tenant_folder(F.col("path")).alias("_folder")).join(t, "_folder", "left")
    text = strict_decode(F.col("content"), F.col("receipt_charset"))
    decoded = with_t.select("path", "file_tenant", text.alias("text"))
    bad = decoded.where(F.col("text").isNull()).select(
        "path",
        "file_tenant",
        F.lit(None).cast("int").alias("line_no"),
        F.lit(None).cast("string").alias("line"),
        F.lit("UNDECODABLE").alias("problem"),
    )
    pieces = decoded.where(F.col("text").isNotNull()).select(
        "path",
        "file_tenant",
        F.size(F.split("text", "\n", -1)).alias("_n"),
        F.posexplode(F.split("text", "\n", -1)).alias("_pos", "_piece"),
    )
    last = F.col("_pos") == F.col("_n") - 1
    lines = pieces.where(~(last & (F.col("_piece") == ""))).select(
        "path",
        "file_tenant",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace("_piece", "\r\\z", "").alias("line"),
        F.when(last, F.lit("NO_EOL")).when(F.col("_piece").endswith("\r"), F.lit("CRLF")).alias("problem"),
    )
    return lines.unionByName(bad)


def split_fields(lines: DataFrame) -> DataFrame:
    """Split receipt lines into their eight fields; other field counts give 'FIELD_COUNT'."""
    parts = F.split(F.col("line"), r"\^", -1)
    ok = F.size(parts) == len(RECEIPT_FIELDS)
    return lines.select(
        "*",
        *[F.when(ok, F.get(parts, i)).alias(f) for i, f in enumerate(RECEIPT_FIELDS)],
        ok.alias("_ok"),
    )


def parse_receipt_files(files: DataFrame, tenants: DataFrame) -> DataFrame:
    lines = split_fields(receipt_lines(files, tenants))
    problem = F.when(F.col("line").isNotNull() & ~F.col("_ok"), F.lit("FIELD_COUNT")).otherwise(F.col("problem"))
    return lines.select("path", "line_no", *RECEIPT_FIELDS, problem.alias("problem"))


def file_time(path: Column) -> Column:
    """The second in a receipt file's name, or null; it does not depend on the session's time zone."""
    stamp = F.regexp_extract(path, r"([0-9]{14})\.txt\z", 1)
    return F.regexp_replace(stamp, r"(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6").try_cast("timestamp_ntz")


def lost_orders(files: DataFrame, stored: DataFrame, shipment_tb: DataFrame, tenants: DataFrame) -> DataFrame:
    """Order rows that receipt lines hold and the stored order table lacks, one per (order_id, tenant_key).

    Lines that broke off or have another number of fields are not used.  The
    rows have the columns of the order table: empty fields are null, status is
    ``Y`` for orders with a shipment, create_time is the earliest second in the
    names of the files that hold the order.  ``contradicted`` is true where
    lines of one key differ in any field; such a row must not be restored.

    Smallest and greatest line of a key are compared, so a key with very many
    lines is never collected.
    """
    lines = parse_receipt_files(files, tenants).where(F.col("problem").isNull() | (F.col("problem") == "CRLF"))
    keyed = lines.where((F.col("order_id") != "") & (F.col("tenant_key") != ""))
    line = F.struct(*RECEIPT_FIELDS)
    per_key = keyed.groupBy("order_id", "tenant_key").agg(
        F.min(line).alias("line"), F.max(line).alias("other"), F.min(file_time(F.col("path"))).alias("create_time")
    )
    lost = per_key.join(stored.select("order_id", "tenant_key"), ["order_id", "tenant_key"], "left_anti")
    shipped = shipment_tb.select("order_id", "tenant_key", F.lit("Y").alias("status")).distinct()
    values = [F.nullif(F.col(f"line.{f}"), F.lit("")).alias(f) for f in
              ("user_id", "item_id", "name", "address", "item_name", "price")]
    return lost.join(shipped, ["order_id", "tenant_key"], "left").select(
        "order_id", "tenant_key", *values, F.coalesce("status", F.lit("N")).alias("status"), "create_time",
        (F.col("line") != F.col("other")).alias("contradicted"),
    )


def reconcile_receipts(files: DataFrame, order_tb: DataFrame, tenants: DataFrame) -> DataFrame:
    """Lines with no order, orders of a file with no line, and differing values.

    Columns: path, kind ('BAD_LINE', 'NO_ORDER', 'MISMATCH', 'MISSING_LINE'),
    line_no, order_id, field.
    """
    lines = split_fields(receipt_lines(files, tenants).where(F.col("line").isNotNull()))
    bad = lines.where(~F.col("_ok")).select(
        "path", F.lit("BAD_LINE").alias("kind"), "line_no", F.lit(None).cast("string").alias("order_id"),
        F.lit(None).cast("string").alias("field"),
    )
    parsed = lines.where(F.col("_ok")).select("path", "line_no", *[F.col(f).alias(f"r_{f}") for f in RECEIPT_FIELDS])
    orders = order_tb.dropDuplicates(["order_id", "tenant_key"]).select(
        *[F.col(f).alias(f"o_{f}") for f in RECEIPT_FIELDS]
    )
    joined = parsed.join(
        orders,
        (F.col("r_order_id") == F.col("o_order_id")) & (F.col("r_tenant_key") == F.col("o_tenant_key")),
        "left",
    )
    no_order = joined.where(F.col("o_order_id").isNull()).select(
        "path", F.lit("NO_ORDER").alias("kind"), "line_no", F.col("r_order_id").alias("order_id"),
        F.lit(None).cast("string").alias("field"),
    )
    diffs = F.array_compact(
        F.array(
            *[
                F.when(F.col(f"r_{f}") != F.coalesce(F.col(f"o_{f}"), F.lit("")), F.lit(f))
                for f in RECEIPT_FIELDS
            ]
        )
    )
    mismatch = joined.where(F.col("o_order_id").isNotNull()).select(
        "path", "line_no", F.col("r_order_id").alias("order_id"), F.explode(diffs).alias("field")
    ).select("path", F.lit("MISMATCH").alias("kind"), "line_no", "order_id", "field")
    # orders that a stored file should list: same tenant folder and the second in the name
    stamp = F.regexp_extract("path", r"_([0-9]{14})\.txt\z", 1)
    file_keys = files.select(
        "path",
        tenant_folder(F.col("path")).alias("_folder"),
        F.try_to_timestamp(stamp, F.lit("yyyyMMddHHmmss")).cast("timestamp_ntz").alias("_second"),
    ).where(F.col("_second").isNotNull())
    expected = order_tb.dropDuplicates(["order_id", "tenant_key"]).select(
        "order_id", "tenant_key", F.lower("tenant_key").alias("_folder"),
        F.date_trunc("second", "create_time").cast("timestamp_ntz").alias("_second"),
    ).join(file_keys, ["_folder", "_second"], "inner")
    listed = parsed.select("path", F.col("r_order_id").alias("order_id"), F.col("r_tenant_key").alias("tenant_key"))
    missing = expected.join(listed, ["path", "order_id", "tenant_key"], "left_anti").select(
        "path", F.lit("MISSING_LINE").alias("kind"), F.lit(None).cast("int").alias("line_no"), "order_id",
        F.lit(None).cast("string").alias("field"),
    )
    return bad.unionByName(no_order).unionByName(mismatch).unionByName(missing)


def verify_receipts(files: DataFrame, order_tb: DataFrame, tenants: DataFrame) -> DataFrame:
    """Expected receipt files of recent inserts against the file server listing."""
    since = files.select(F.to_date(F.min("modification_time"))).scalar()
    recent = order_tb.where(F.to_date("create_time") >= since)
    expected = rebuild_receipts(recent, tenants).select(
        "tenant_key", "file_name", F.col("size").alias("expected_size")
    )
    listing = files.select(
        tenant_folder(F.col("path")).alias("_folder"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("length").alias("stored_size"),
    )
    keyed = expected.withColumn("_folder", F.lower("tenant_key"))
    joined = keyed.join(listing, ["_folder", "file_name"], "left")
    finding = (
        F.when(F.col("stored_size").isNull(), F.lit("MISSING"))
        .when(F.col("stored_size") != F.col("expected_size"), F.lit("SIZE_MISMATCH"))
        .otherwise(F.lit("OK"))
    )
    return joined.select(
        "tenant_key", "file_name", "expected_size", "stored_size", finding.alias("finding")
    ).dropDuplicates(["tenant_key", "file_name", "expected_size"])


def receipts_to_resend(files: DataFrame, order_tb: DataFrame, tenants: DataFrame) -> DataFrame:
    """Rebuilt receipt files of recent inserts that the file server lacks or holds with another size.

    Recent means on or after the day of the oldest listed file, the window
    the listing covers.  Files that cannot be encoded are left out (they
    cannot be sent).  Columns: tenant_key, create_time, file_name, reason
    ('MISSING' or 'SIZE_MISMATCH'), stored_size, size, content.
    """
    since = files.select(F.to_date(F.min("modification_time"))).scalar()
    recent = order_tb.where(F.to_date("create_time") >= since)
    rebuilt = rebuild_receipts(recent, tenants).where(F.col("content").isNotNull())
    # a name may be listed under several nodes of the tenant's folder; any copy of the right size will do
    listing = files.groupBy(
        tenant_folder(F.col("path")).alias("_folder"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
    ).agg(F.min("length").alias("stored_size"), F.collect_set("length").alias("_sizes"))
    joined = rebuilt.withColumn("_folder", F.lower("tenant_key")).join(listing, ["_folder", "file_name"], "left")
    reason = F.when(F.col("stored_size").isNull(), F.lit("MISSING")).when(
        ~F.array_contains("_sizes", F.col("size")), F.lit("SIZE_MISMATCH")
    )
    return joined.select(
        "tenant_key", "create_time", "file_name", reason.alias("reason"), "stored_size", "size", "content"
    ).where(F.col("reason").isNotNull())
