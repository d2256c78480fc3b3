"""Messages taken in and shipped by one stream, in several micro-batches with a restart."""

from pyspark.sql import functions as F

from orderweave.functions.serial import decode_serial, is_serial
from orderweave.operators.shipments import pending_rows, screen_pending
from orderweave.plans import intake
from orderweave.session import configure
from orderweave.sources.streams import read_stream
from orderweave.sources.tables import Tables
from orderweave.streaming.fulfilment import FulfilmentStream
from tests.test_streaming import ONCE, feed, split_table


def test_every_order_ships_once_across_batches_and_restarts(spark, data_dir, scratch_dir):
    base = f"{data_dir}/sf0.001"
    t = Tables(configure(spark), base)
    files = split_table(t.order_messages, "occurred_at", 3, f"{scratch_dir}/split")
    source = f"{scratch_dir}/src"
    for part in (files[:2], files[2:]):
        feed(part, source)
        stream = FulfilmentStream(t.order_tb, t.shipment_tb, t.tenants, f"{scratch_dir}/out")
        stream.start(read_stream(spark, source, "order_messages", 1), f"{scratch_dir}/ckpt", ONCE).awaitTermination()

    got = stream.fulfilled(spark).cache()
    want = intake.ingest_orders(spark, base)
    keys = ["msg_id", "item_seq", "tenant_key", "item_id", "address"]
    assert got.count() == want.count() > 0 and got.select(keys).exceptAll(want.select(keys)).count() == 0

    greatest = {r[0]: r for r in t.shipment_tb.groupBy("tenant_key").agg(F.max("shipment_id").alias("id")).select(
        "tenant_key", is_serial("id").alias("good"), decode_serial("id").alias("index")).collect()}
    bad = {tenant for tenant, r in greatest.items() if not r.good}
    assert {r.tenant_key for r in got.where("shipment_id is null").select("tenant_key").distinct().collect()} <= bad
    made = stream.dispatch.shipments(spark).cache()
    older = screen_pending(pending_rows(t.order_tb, t.shipment_tb)).where("outcome = 'ACCEPTED'").where(~F.col("tenant_key").isin(*bad) if bad else F.lit(True))
    assert made.count() == made.select("order_id", "tenant_key").distinct().count() == got.where("shipment_id is not null").count() + older.count()
    for r in made.groupBy("tenant_key").agg(F.min("shipment_id").alias("a"), F.max("shipment_id").alias("b"), F.count("*").alias("n")).select(
        "tenant_key", decode_serial("a").alias("first"), decode_serial("b").alias("last"), "n").collect():
        start = greatest[r.tenant_key]["index"] + 1 if r.tenant_key in greatest else 0
        assert (r["first"], r["last"]) == (start, start + r.n - 1)
