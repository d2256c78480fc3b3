"""Shipment dispatch: pending orders, screening, chunking, numbering, status.

The shipment table is the truth: an order counts as sent when a shipment row
has its (order_id, tenant_key), even if the status update was lost.  A run
reads each tenant's pending rows in order-id order (binary text), at most
``max_chunks`` chunks of ``size`` rows; skipped rows use up places and stay
pending, so they return on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderweave.functions.serial import encode_serial
from orderweave.functions.text import blank
from orderweave.operators.ordering import sequential_index

CHUNK_SIZE = 100
MAX_CHUNKS = 50
MISSING_ORDER_KEY = "MISSING_ORDER_KEY"
MISSING_SHIPPING_ADDRESS = "MISSING_SHIPPING_ADDRESS"
ACCEPTED = "ACCEPTED"


def pending_rows(order_tb: DataFrame, shipment_tb: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Orders with status exactly 'N' and no shipment row.

    Only the columns a carrier needs are read (plus ``extra``), so the scan
    prunes names, item names and prices.
    """
    unsent = order_tb.where(F.col("status") == "N").select("tenant_key", "order_id", "item_id", "address", *extra)
    shipped = shipment_tb.select("order_id", "tenant_key")
    return unsent.join(shipped, ["order_id", "tenant_key"], "left_anti").select(
        "tenant_key", "order_id", "item_id", "address", *extra
    )


def screen_outcome():
    return (
        F.when(blank("order_id") | blank("item_id"), F.lit(MISSING_ORDER_KEY))
        .when(blank("address"), F.lit(MISSING_SHIPPING_ADDRESS))
        .otherwise(F.lit(ACCEPTED))
    )


def screen_pending(pending: DataFrame) -> DataFrame:
    """Add ``outcome``: missing keys first, then a missing address; never fatal."""
    return pending.withColumn("outcome", screen_outcome())


def assign_chunks(pending: DataFrame, size: int = CHUNK_SIZE, max_chunks: int | None = MAX_CHUNKS) -> DataFrame:
    """Add ``place`` (0-based rank by order id per tenant) and ``chunk_no``; apply the cap.

    Places come from the numbering by ranges of ids, with or without a cap, so
    no task ever holds a tenant's whole backlog.
    """
    ranked = sequential_index(pending, ["tenant_key"], ["order_id"], name="place")
    if max_chunks is not None:
        ranked = ranked.where(F.col("place") < size * max_chunks)
    place = F.col("place").cast("bigint")
    return ranked.withColumn("place", place).withColumn("chunk_no", (F.floor(place / size) + 1).cast("int"))


def pending_page(pending: DataFrame, after, size: int = CHUNK_SIZE) -> DataFrame:
    """The ``size`` smallest pending rows with order id strictly above ``after``."""
    return pending.where(F.col("order_id") > after).orderBy("order_id").limit(size)


def number_shipments(read: DataFrame, counters: DataFrame) -> DataFrame:
    """Shipments for the accepted rows of a run, numbered per tenant in order-id order.

    ``read`` is the run's screened, chunked rows; ``counters`` holds
    tenant_key and next_index (null for a malformed counter: nothing ships).
    Positions come from the numbering by ranges of ids, so a huge tenant is
    numbered by many tasks.
    """
    accepted = read.where(F.col("outcome") == ACCEPTED)
    numbered = sequential_index(accepted, ["tenant_key"], ["order_id"], name="_k").join(
        counters.where(F.col("next_index").isNotNull()).select("tenant_key", "next_index"), "tenant_key"
    )
    return numbered.select(
        encode_serial(F.col("next_index") + F.col("_k")).alias("shipment_id"),
        "tenant_key",
        "order_id",
        "item_id",
        "address",
        "chunk_no",
    )


def mark_sent(order_tb: DataFrame, shipment_tb: DataFrame) -> DataFrame:
    """The order table with status 'Y' for every order that has a shipment."""
    shipped = shipment_tb.select("order_id", "tenant_key").distinct().withColumn("_shipped", F.lit(True))
    joined = order_tb.join(shipped, ["order_id", "tenant_key"], "left")
    return joined.select(
        "order_id",
        "tenant_key",
        "user_id",
        "item_id",
        "name",
        "address",
        "item_name",
        "price",
        F.when(F.col("_shipped"), F.lit("Y")).otherwise(F.col("status")).alias("status"),
        "create_time",
    )


def reconcile_shipments(order_tb: DataFrame, shipment_tb: DataFrame) -> DataFrame:
    """Status disagreements, double shipments, and shipments that no longer match their order.

    Columns: tenant_key, order_id, kind, shipment_id (set for NO_ORDER,
    ADDRESS_CHANGED and ITEM_CHANGED), shipments (the order's shipment rows).
    """
    orders = order_tb.dropDuplicates(["order_id", "tenant_key"]).select(
        "order_id", "tenant_key", "status", F.col("item_id").alias("o_item"), F.col("address").alias("o_addr")
    )
    ships = shipment_tb.dropDuplicates(["shipment_id", "tenant_key"])
    per_order = ships.groupBy("order_id", "tenant_key").agg(F.count(F.lit(1)).cast("bigint").alias("shipments"))
    none = F.lit(None).cast("string")
    o = orders.join(per_order, ["order_id", "tenant_key"], "left").withColumn(
        "shipments", F.coalesce("shipments", F.lit(0)).cast("bigint")
    )
    status_rows = o.select(
        "tenant_key",
        "order_id",
        F.when((F.col("status") == "N") & (F.col("shipments") > 0), F.lit("SHIPPED_BUT_N"))
        .when((F.col("status") == "Y") & (F.col("shipments") == 0), F.lit("Y_WITHOUT_SHIPMENT"))
        .alias("kind"),
        none.alias("shipment_id"),
        "shipments",
    ).where(F.col("kind").isNotNull())
    twice = per_order.where(F.col("shipments") >= 2).select(
        "tenant_key", "order_id", F.lit("SHIPPED_TWICE").alias("kind"), none.alias("shipment_id"), "shipments"
    )
    s = (
        ships.select("shipment_id", "tenant_key", "order_id", "item_id", "address")
        .join(per_order, ["order_id", "tenant_key"], "left")
        .join(orders.withColumn("_has_order", F.lit(True)), ["order_id", "tenant_key"], "left")
    )
    matched = F.coalesce(F.col("_has_order"), F.lit(False))
    per_ship = F.array_compact(
        F.array(
            F.when(~matched, F.lit("NO_ORDER")),
            F.when(matched & ~F.col("address").eqNullSafe(F.col("o_addr")), F.lit("ADDRESS_CHANGED")),
            F.when(matched & ~F.col("item_id").eqNullSafe(F.col("o_item")), F.lit("ITEM_CHANGED")),
        )
    )
    ship_rows = s.select(
        "tenant_key",
        "order_id",
        F.explode(per_ship).alias("kind"),
        "shipment_id",
        F.coalesce("shipments", F.lit(0)).cast("bigint").alias("shipments"),
    )
    return status_rows.unionByName(twice).unionByName(ship_rows)
