"""Operational reports over the order, shipment and message tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderweave.functions.text import blank, untrimmed, utf8_length
from orderweave.operators.ordering import sequential_index

ORDER_TEXT_COLUMNS = ("order_id", "tenant_key", "user_id", "item_id", "name", "address", "item_name", "price", "status")


def status_counts(order_tb: DataFrame) -> DataFrame:
    """Rows per tenant and status (null status is its own group), with the tenant's total."""
    counts = order_tb.groupBy("tenant_key", "status").agg(F.count(F.lit(1)).alias("rows"))
    # the window runs over the aggregate: a handful of statuses per tenant
    return counts.withColumn("tenant_rows", F.sum("rows").over(Window.partitionBy("tenant_key")))


def rows_for_day(order_tb: DataFrame, shipment_tb: DataFrame, tenant, day: str) -> DataFrame:
    """One tenant's orders and shipments registered on one day, numbered in id order per kind."""
    start = F.lit(day).cast("timestamp_ntz")
    end = F.lit(day).cast("date") + 1
    end_ts = end.cast("timestamp_ntz")
    orders = order_tb.where(
        (F.col("tenant_key") == tenant) & (F.col("create_time") >= start) & (F.col("create_time") < end_ts)
    ).select(
        F.lit("order").alias("kind"), F.col("order_id").alias("id"), "order_id", "item_id", "address",
        F.col("create_time").alias("registered_at"),
    )
    ships = shipment_tb.where(
        (F.col("tenant_key") == tenant) & (F.col("create_date") >= start) & (F.col("create_date") < end_ts)
    ).select(
        F.lit("shipment").alias("kind"), F.col("shipment_id").alias("id"), "order_id", "item_id", "address",
        F.col("create_date").alias("registered_at"),
    )
    both = orders.unionByName(ships)
    numbered = sequential_index(both, ["kind"], ["id", "order_id"], name="_k")
    return numbered.select(
        "kind", (F.col("_k") + 1).alias("seq"), "id", "order_id", "item_id", "address", "registered_at"
    )


def profile_fields(df: DataFrame, columns=ORDER_TEXT_COLUMNS, limit: int = 100) -> DataFrame:
    """Per text column: nulls, blanks, untrimmed values, longest value, values over ``limit`` bytes, distinct values."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in columns])
        ).alias("p")
    ).select("p.column_name", "p.v")
    v = F.col("v")
    stats = long.groupBy("column_name").agg(
        F.count(F.when(v.isNull(), 1)).alias("nulls"),
        F.count(F.when(v.isNotNull() & blank(v), 1)).alias("blanks"),
        F.count(F.when(v.isNotNull() & untrimmed(v), 1)).alias("untrimmed"),
        F.max(F.length(v)).cast("int").alias("max_chars"),
        F.max(utf8_length(v)).cast("int").alias("max_bytes"),
        F.count(F.when(utf8_length(v) > limit, 1)).alias("over_limit"),
    )
    distinct = (
        long.where(v.isNotNull()).distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct"))
    )
    return stats.join(distinct, "column_name", "left").select(
        "column_name", "nulls", "blanks", "untrimmed", "max_chars", "max_bytes", "over_limit",
        F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"),
    )


def tenant_daily_orders(order_tb: DataFrame, shipment_tb: DataFrame) -> DataFrame:
    """Per tenant and day: rows, distinct users and items, and rows shipped the same day."""
    shipped = shipment_tb.select("order_id", "tenant_key", F.to_date("create_date").alias("day"))
    orders = order_tb.select(
        "order_id", "tenant_key", "user_id", "item_id", F.to_date("create_time").alias("day")
    )
    same_day = orders.join(shipped, ["order_id", "tenant_key", "day"], "left_semi").withColumn("_s", F.lit(1))
    flagged = orders.join(
        same_day.select("order_id", "tenant_key", "day", "_s").distinct(), ["order_id", "tenant_key", "day"], "left"
    )
    return flagged.groupBy("tenant_key", "day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("items"),
        F.count("_s").alias("shipped_same_day"),
    )


def top_items(order_tb: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most ordered items per tenant with their most frequent item name.

    Counting aggregates map-side first, so a hot item never moves as rows;
    the rank filter is planned as a per-tenant group limit.
    """
    rows = order_tb.where(~blank("item_id"))
    per_name = rows.groupBy("tenant_key", "item_id", "item_name").agg(F.count(F.lit(1)).alias("n"))
    per_item = per_name.groupBy("tenant_key", "item_id").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.min_by(
            "item_name", F.when(F.col("item_name").isNotNull(), F.struct((-F.col("n")).alias("m"), "item_name"))
        ).alias("item_name"),
    )
    w = Window.partitionBy("tenant_key").orderBy(F.desc("rows"), "item_id")
    ranked = per_item.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("tenant_key", "rank", "item_id", "rows", "item_name")


def first_shipments(order_tb: DataFrame, shipment_tb: DataFrame) -> DataFrame:
    """Each shipped order's first shipment time and its latency in minutes."""
    first = shipment_tb.groupBy("order_id", "tenant_key").agg(F.min("create_date").alias("shipped_at"))
    orders = order_tb.select("order_id", "tenant_key", "create_time").dropDuplicates(["order_id", "tenant_key"])
    joined = orders.join(first, ["order_id", "tenant_key"])
    minutes = F.timestamp_diff("SECOND", F.col("create_time"), F.col("shipped_at")).cast("double") / 60.0
    return joined.withColumn("latency", minutes)


def shipment_latency(order_tb: DataFrame, shipment_tb: DataFrame) -> DataFrame:
    lat = first_shipments(order_tb, shipment_tb)
    return lat.groupBy("tenant_key", F.to_date(F.date_trunc("week", "create_time")).alias("week")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg("latency").alias("mean_minutes"),
        F.max("latency").alias("max_minutes"),
    )


def approx_latency_quantiles(order_tb: DataFrame, shipment_tb: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per tenant: shipments and approximate 50th, 90th and 99th latency percentiles (bounded sketches).

    Only shipments with a latency count: an order or shipment without a time
    has none, and ranks are taken among the latencies that exist.
    """
    lat = first_shipments(order_tb, shipment_tb).where(F.col("latency").isNotNull())
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    return lat.groupBy("tenant_key").agg(F.count(F.lit(1)).alias("shipments"), q.alias("_q")).select(
        "tenant_key", "shipments",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def approx_distinct_users(order_tb: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per tenant and day: exact rows and a HyperLogLog++ estimate of distinct users."""
    per_day = order_tb.groupBy("tenant_key", F.to_date("create_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("user_id").alias("_known"),
        F.approx_count_distinct("user_id", rsd).alias("_users"),
    )
    return per_day.select("tenant_key", "day", "rows", F.least("_users", "_known").cast("bigint").alias("users"))


def heavy_items(order_tb: DataFrame, share: float = 0.01) -> DataFrame:
    """Items making up at least ``share`` of all rows with a non-blank item id.

    Counts are exact: they aggregate map-side, so even an item holding a third
    of all rows is summed from per-partition partial counts.
    """
    rows = order_tb.where(~blank("item_id"))
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") >= total * F.lit(share))


def message_size_profile(messages: DataFrame, counts: DataFrame) -> DataFrame:
    """Per tenant: messages, payload bytes (total, max, empty) and the largest record counts."""
    distinct = messages.dropDuplicates(["msg_id"]).select(
        "msg_id", "tenant_key", F.octet_length("payload").cast("bigint").alias("bytes")
    )
    joined = distinct.join(counts, "msg_id", "left")
    return joined.groupBy("tenant_key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.max("bytes").alias("max_bytes"),
        F.count(F.when(F.col("bytes") == 0, 1)).alias("empty"),
        F.max("headers").cast("bigint").alias("max_headers"),
        F.max("items").cast("bigint").alias("max_items"),
    )


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """msg_ids received more than once, with their count and whether all copies are identical."""
    return (
        messages.groupBy("msg_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct(F.struct("tenant_key", "occurred_at", "payload")).alias("_variants"),
        )
        .where(F.col("deliveries") > 1)
        .select("msg_id", "deliveries", (F.col("_variants") == 1).alias("identical"))
    )


def resent_messages(messages: DataFrame) -> DataFrame:
    """Messages repeating an earlier message's payload under another msg_id.

    Copies are grouped by (tenant, digest of the payload), so no body is
    shuffled, with one aggregate row per content, then joined back; no pairs are formed.
    """
    digests = messages.where(F.octet_length("payload") > 0).select(
        "msg_id", "tenant_key", "occurred_at", F.sha2("payload", 256).alias("payload")
    )
    distinct = digests.dropDuplicates(["msg_id"])
    groups = distinct.groupBy("tenant_key", "payload").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct("occurred_at", "msg_id")).alias("_first")
    ).where(F.col("_n") >= 2)
    joined = distinct.join(groups, ["tenant_key", "payload"])
    return joined.where(F.col("msg_id") != F.col("_first.msg_id")).select(
        "msg_id", "tenant_key", F.col("_first.msg_id").alias("original_msg_id"),
        (F.col("_n") - 1).cast("bigint").alias("copies"),
    )


def late_messages(messages: DataFrame) -> DataFrame:
    """Messages whose start time is older than that of a message earlier in table order.

    Table order is the order of the files' names and of the rows within each
    file, so ``messages`` has to come straight from files.  The running
    maximum of earlier start times is computed per range of rows and carried
    across ranges through a small table, so no step sees the whole table.
    Columns: msg_id, tenant_key, occurred_at, file, position (row in the
    file), newest_before, lag_seconds.
    """
    tagged = messages.select(
        "msg_id", "tenant_key", "occurred_at",
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("position"),
    )
    first = tagged.groupBy("msg_id").agg(F.min(F.struct("file", "position")).alias("_at"))
    first = first.select("msg_id", "_at.file", "_at.position")
    once = tagged.join(first, ["msg_id", "file", "position"]).withColumn("_part", F.floor(F.col("position") / 10_000))
    per_part = once.groupBy("file", "_part").agg(F.max("occurred_at").alias("_pmax"))
    earlier = Window.orderBy("file", "_part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("file", "_part", F.max("_pmax").over(earlier).alias("_carry"))
    within = Window.partitionBy("file", "_part").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    local = once.withColumn("_local", F.max("occurred_at").over(within))
    newest = F.greatest("_local", "_carry")
    late = local.join(before, ["file", "_part"]).where(F.col("occurred_at") < newest)
    return late.select(
        "msg_id", "tenant_key", "occurred_at", "file", "position", newest.alias("newest_before"),
        F.timestamp_diff("SECOND", F.col("occurred_at"), newest).alias("lag_seconds"),
    )
