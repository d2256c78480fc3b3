"""Streaming jobs over a folder of tables, run once to completion.

Each job reads its table as a stream (``availableNow``: every file present,
in as many micro-batches as the source makes), writes into a fresh folder
under the shared checkpoint folder, and returns what it wrote, read back.
A deployment starts the same streams with a processing-time trigger instead
(see ``orderweave.streaming``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderweave.plans.intake import ORDER_COLUMNS
from orderweave.session import configure, scratch_path
from orderweave.sources.streams import table_stream
from orderweave.sources.tables import Tables
from orderweave.streaming.fulfilment import FulfilmentStream
from orderweave.streaming.orders import appended_rows, start_order_stream, stored_receipts
from orderweave.streaming.run_log import start_run_log_stream, stream_history
from orderweave.streaming.shipments import ShipmentStream, start_shipment_stream

ONCE = {"availableNow": True}


def stream_orders(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Intake over the received messages read as a stream; the order rows it appended."""
    configure(spark)
    out = scratch_path(spark, "stream-orders")
    t = Tables(spark, base)
    messages = table_stream(spark, base, "order_messages", max_files_per_trigger)
    query = start_order_stream(messages, t.order_tb, t.tenants, out, f"{out}/_checkpoint", ONCE)
    query.awaitTermination()
    return appended_rows(spark, out).select(*ORDER_COLUMNS)


def stream_receipts(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Intake over the received messages read as a stream; the receipt files that stand in the end."""
    configure(spark)
    out = scratch_path(spark, "stream-receipts")
    t = Tables(spark, base)
    messages = table_stream(spark, base, "order_messages", max_files_per_trigger)
    query = start_order_stream(
        messages, t.order_tb, t.tenants, out, f"{out}/_checkpoint", ONCE, f"{out}/inbound", latest_receipts=True
    )
    query.awaitTermination()
    return stored_receipts(spark, out, f"{out}/inbound").select(
        "tenant_key", "file_name", "msg_id", "messages", "line_count", "size"
    )


def stream_shipments(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Dispatch over the order table read as a stream, then until nothing ships; the shipments made."""
    out = scratch_path(spark, "stream-shipments")
    t = Tables(spark, base)
    stream = ShipmentStream(t.shipment_tb, out)
    orders = table_stream(spark, base, "order_tb", max_files_per_trigger)
    query = start_shipment_stream(orders, stream, f"{out}/_checkpoint", ONCE)
    query.awaitTermination()
    progress = query.lastProgress
    last = progress["batchId"] if progress else None
    stream.drain(spark, last)
    return stream.shipments(spark).select("shipment_id", "tenant_key", "order_id", "item_id", "address")


def stream_fulfilment(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Intake and dispatch over the received messages read as one stream; each new order row with its shipment."""
    configure(spark)
    out = scratch_path(spark, "stream-fulfilment")
    t = Tables(spark, base)
    stream = FulfilmentStream(t.order_tb, t.shipment_tb, t.tenants, out)
    messages = table_stream(spark, base, "order_messages", max_files_per_trigger)
    stream.start(messages, f"{out}/_checkpoint", ONCE).awaitTermination()
    return stream.fulfilled(spark)


def stream_run_log(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The run log parsed as a stream; the history rows written."""
    out = scratch_path(spark, "stream-run-log")
    lines = table_stream(spark, base, "run_log", max_files_per_trigger)
    query = start_run_log_stream(lines, out, f"{out}/_checkpoint", ONCE)
    query.awaitTermination()
    return stream_history(spark, out)
