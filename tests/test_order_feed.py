"""Orders written as messages and read back by intake."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from orderweave.operators import intake, validation
from orderweave.plans import order_feed
from orderweave.plans.order_feed import write_order_feed
from orderweave.sources.tables import SCHEMAS, Tables


def records_of(spark, folder):
    feed = spark.read.schema(SCHEMAS["order_messages"]).parquet(f"{folder}/order_messages.parquet")
    return feed, intake.shred_messages(intake.decode_messages(feed)).where("record is not null").cache()


def test_users_with_several_addresses_take_several_messages(spark, scratch_dir):
    time = dt.datetime(2026, 3, 1, 9)
    rows = [  # users and addresses made up for the test
        ("A000000003", "u1", " Kim ", "Busan", "pen"), ("A000000001", "u1", "Kim", "Seoul", "<a&b>"), ("A000000002", "u2", "이😀", "Jeju", "cup"),
        ("A000000004", "u1", "Kim", "Seoul", "ink"), ("A000000005", "u3", "Kim^", "Seoul", "ink"), ("A000000006", "u3", "Kim", " ", "ink"),
    ]
    orders = spark.createDataFrame([(i, "ONE", u, "i", n, a, p, "10", "Y", time) for i, u, n, a, p in rows], SCHEMAS["order_tb"])
    tenants = spark.createDataFrame([("ONE", "Shop", "UTF-8")], SCHEMAS["tenants"])
    made = write_order_feed(spark, orders, tenants, scratch_dir).orderBy("message_no").collect()
    assert [(r.message_no, r.headers, r.items) for r in made] == [(1, 2, 3), (2, 1, 1)]
    _, records = records_of(spark, scratch_dir)
    assert {r.name for r in records.collect() if r.name} == {"Kim", "이😀"}
    assert {r.item_name for r in records.collect() if r.item_name} == {"<a&b>", "cup", "ink", "pen"}
    left = spark.read.parquet(f"{scratch_dir}/left_out").select("order_id", "problem").collect()
    assert sorted(map(tuple, left)) == [("A000000005", "SEPARATOR"), ("A000000006", "V-01")]


def test_more_orders_are_dealt_to_more_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(order_feed, "TASK_ORDERS", 20)
    # the user and address are made up for the test
    rows = [(f"A{i:09d}", "ONE", "u", "i", "Kim", "Seoul", "pen", "1", "Y", dt.datetime(2026, 3, 1, i // 20, i % 20)) for i in range(400)]
    tenants = spark.createDataFrame([("ONE", "Shop", "UTF-8")], SCHEMAS["tenants"])
    made = write_order_feed(spark, spark.createDataFrame(rows, SCHEMAS["order_tb"]), tenants, scratch_dir)
    assert made.count() == 400
    assert len(glob.glob(f"{scratch_dir}/made/*.parquet")) > 15


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_intake_reads_the_stored_orders_back(spark, data_dir, scratch_dir, folder):
    t = Tables(spark, f"{data_dir}/{folder}")
    made = write_order_feed(spark, t.order_tb, t.tenants, scratch_dir)
    feed, records = records_of(spark, scratch_dir)
    headers, items = (records.where(F.col("record") == kind) for kind in (intake.HEADER, intake.ITEM))
    total = made.agg(F.sum("headers"), F.sum("items"), F.count("*")).first()
    assert (headers.count(), items.count(), feed.select("msg_id").distinct().count()) == tuple(total)
    assert total[1] + spark.read.parquet(f"{scratch_dir}/left_out").count() == t.order_tb.count() and total[1] > 0
    for found in (validation.order_violations(records), validation.duplicate_headers(headers, items), validation.order_skips(headers, items)):
        assert found.count() == 0
    fields = ["user_id", "item_id", "name", "address", "item_name", "price"]
    left = spark.read.parquet(f"{scratch_dir}/left_out").select("order_id", "tenant_key")
    stored = t.order_tb.join(left, ["order_id", "tenant_key"], "left_anti").select(*(F.regexp_replace(f, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "").alias(f) for f in fields))
    back = validation.matched_rows(headers, items).select(*fields)
    assert stored.exceptAll(back).count() == 0 and back.count() == stored.count()
