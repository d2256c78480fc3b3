"""Dispatch runs that the shipment table interrupts, on small made-up order tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderweave.plans import dispatch
from orderweave.sources.tables import SCHEMAS

AT = dt.datetime(2026, 3, 1, 9, 0, 0)


def oid(i):
    return f"A{i:09d}"


def tables(spark):
    """Three tenants with 10 orders each; every fourth order lacks its address.  BAD has a malformed shipment id."""
    orders = [
        (oid(i), t, "u", "item", "n", None if i % 4 == 3 else "Seoul", "pen", "1", "N", AT)
        for t in ("ONE", "TWO", "BAD") for i in range(10)
    ]
    stored = [("A000000041", "ONE", "OLD", "i", "a", AT), ("a1", "BAD", "OLD", "i", "a", AT)]
    tenants = [(t, "Shop", "EUC-KR") for t in ("ONE", "TWO", "BAD", "IDLE")]
    return (spark.createDataFrame(orders, SCHEMAS["order_tb"]), spark.createDataFrame(stored, SCHEMAS["shipment_tb"]),
            spark.createDataFrame(tenants, SCHEMAS["tenants"]))


def refusing(order_id):
    def refused(shipments):
        hit = (F.col("order_id") == order_id) & (F.col("tenant_key") == "ONE")
        return shipments.where(hit).withColumn("error_code", F.lit("EAI-2001"))

    return refused


# chunks of three rows: the outage hits the first, a middle and the last chunk of tenant ONE
@pytest.mark.parametrize(("at", "chunk", "processed", "skipped", "result"),
                         [(1, 1, 0, 0, "FAIL"), (5, 2, 3, 1, "PARTIAL"), (9, 4, 7, 2, "PARTIAL")])
def test_committed_chunks_stay_and_the_rest_ships_later(spark, scratch_dir, at, chunk, processed, skipped, result):
    orders, stored, tenants = tables(spark)
    first = dispatch.deliver_dispatch(spark, orders, stored, tenants, scratch_dir, "run-1", AT, 3, None, refusing(oid(at)))
    got = {r.tenant_key: r for r in first["results"].collect()}
    one = got["ONE"]
    assert (one.result, one.processed, one.skipped, one.failed_chunk) == (result, processed, skipped, chunk)
    assert (one.error_code, one.unsent) == ("EAI-2001", 10 - processed)
    two, bad, idle = got["TWO"], got["BAD"], got["IDLE"]
    assert (two.result, two.processed, two.skipped, two.failed_chunk, two.unsent) == ("PARTIAL", 8, 2, None, 2)
    assert (bad.result, bad.processed, bad.failed_chunk, bad.error_code) == ("FAIL", 0, 1, "EAI-4002")
    assert (idle.result, idle.processed, idle.unsent, idle.error_code) == ("SUCCESS", 0, 0, None)

    second = dispatch.deliver_dispatch(spark, orders, stored, tenants, scratch_dir, "run-2", AT, 3, None)
    assert second["shipments"].where("tenant_key = 'ONE'").count() == 8 - processed
    everything = spark.read.parquet(f"{scratch_dir}/shipments").where("tenant_key = 'ONE'").orderBy("order_id").collect()
    assert [r.order_id for r in everything] == [oid(i) for i in range(10) if i % 4 != 3]
    assert [r.shipment_id for r in everything] == [oid(42 + i) for i in range(8)]


def test_history_names_the_step_that_failed(spark, scratch_dir):
    orders, stored, tenants = tables(spark)
    dispatch.deliver_dispatch(spark, orders, stored, tenants, scratch_dir, "run-1", AT, 3, None, refusing(oid(5)))
    history = spark.read.parquet(f"{scratch_dir}/history").where("step not in ('START', 'END')")
    failed = {r.detail: r.step for r in history.where("result = 'FAIL'").collect()}
    assert failed == {"EAI-2001": "RECEIVER_JDBC", "EAI-4002": "MAPPER"}


def test_pending_orders_are_looked_up_once_for_all_outputs_of_a_run(spark, scratch_dir):
    orders, stored, tenants = tables(spark)
    seen = spark.sparkContext.accumulator(0)

    def counted(address):
        seen.add(1)
        return address

    orders = orders.withColumn("address", F.udf(counted)("address"))
    made = dispatch.deliver_dispatch(spark, orders, stored, tenants, scratch_dir, "run-1", AT)
    assert made["shipments"].count() == 16 and seen.value <= 2 * orders.count()
