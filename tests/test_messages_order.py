"""Late messages in table order against a scan of the Parquet file in Python."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderweave.plans import reports


def make_file(folder, name):
    os.makedirs(folder, exist_ok=True)
    return f"{folder}/{name}.parquet"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_messages(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    seen, newest, want = set(), None, {}
    for m in pq.read_table(f"{base}/order_messages.parquet").to_pylist():
        if m["msg_id"] in seen:
            continue
        seen.add(m["msg_id"])
        if newest is not None and m["occurred_at"] < newest:
            want[m["msg_id"]] = (newest, int((newest - m["occurred_at"]).total_seconds()))
        newest = m["occurred_at"] if newest is None else max(newest, m["occurred_at"])
    got = {r.msg_id: (r.newest_before, r.lag_seconds) for r in reports.late_messages(spark, base).collect()}
    assert got == want


def test_table_order_follows_file_names_not_sizes(spark, scratch_dir):
    """Rising start times over a small early file and a large later one: nothing is late."""
    start = F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")
    rows = spark.range(3000).select(
        F.col("id").cast("string").alias("msg_id"), F.lit("T").alias("tenant_key"),
        (start + F.make_interval(secs=F.col("id"))).alias("occurred_at"), F.lit(b"x").alias("payload"), "id",
    )
    folder = f"{scratch_dir}/order_messages.parquet"
    for name, part in (("a", "id < 100"), ("b", "id >= 100")):
        pq.write_table(rows.filter(part).orderBy("id").drop("id").toArrow(), make_file(folder, name))
    assert reports.late_messages(spark, scratch_dir).count() == 0
