"""Jobs that write their results: repeatable runs, versions and resent files."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F
from orderweave.plans import audit, dispatch
from orderweave.sources.tables import Tables

WHEN = dt.datetime(2026, 4, 1, 0, 5, 0)


def test_dispatch_runs_ship_each_order_once_and_repeat_exactly(spark, data_dir, scratch_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    first = dispatch.deliver_dispatch(spark, t.order_tb, t.shipment_tb, t.tenants, scratch_dir, "run-1", WHEN)
    made = sorted(first["shipments"].select("shipment_id", "tenant_key", "order_id").collect())
    assert len(made) > 0
    results = first["results"].collect()
    assert len(results) == t.tenants.count()

    again = dispatch.deliver_dispatch(spark, t.order_tb, t.shipment_tb, t.tenants, scratch_dir, "run-1", WHEN)
    assert sorted(again["shipments"].select("shipment_id", "tenant_key", "order_id").collect()) == made

    second = dispatch.deliver_dispatch(spark, t.order_tb, t.shipment_tb, t.tenants, scratch_dir, "run-2", WHEN)
    assert second["shipments"].count() == 0
    skipped = {r.tenant_key: r.skipped for r in results}
    assert {r.tenant_key: r.skipped for r in second["results"].collect()} == skipped


def test_order_version_marks_every_shipped_order(spark, data_dir, scratch_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    out = f"{scratch_dir}/runs"
    dispatch.deliver_dispatch(spark, t.order_tb, t.shipment_tb, t.tenants, out, "run-1", WHEN)
    shipped = dispatch.shipped_so_far(spark, t.shipment_tb, out)
    path = dispatch.write_order_version(t.order_tb, shipped, f"{scratch_dir}/order_tb", 1)
    assert os.path.exists(f"{path}/_SUCCESS")
    dispatch.write_order_version(t.order_tb, t.shipment_tb, f"{scratch_dir}/order_tb", 0)
    version = dispatch.read_latest_version(spark, f"{scratch_dir}/order_tb")
    assert version.count() == t.order_tb.count()
    keys = shipped.select("order_id", "tenant_key").distinct()
    assert version.join(keys, ["order_id", "tenant_key"], "left_semi").where("status != 'Y'").count() == 0
    assert dispatch.Dispatch(version, shipped).screened.where("outcome = 'ACCEPTED'").count() == 0


def test_run_history_write_is_repeatable(spark, data_dir, scratch_dir):
    base = f"{data_dir}/sf0.01"
    run_log = Tables(spark, base).run_log
    audit.write_run_history(spark, run_log, scratch_dir, "load-1")
    audit.write_run_history(spark, run_log, scratch_dir, "load-1")
    hist = spark.read.parquet(f"{scratch_dir}/history")
    assert hist.count() == audit.load_run_history(spark, base).count()
    assert hist.where(F.col("day") != F.to_date("ts")).count() == 0
    assert spark.read.parquet(f"{scratch_dir}/quarantine").count() == audit.bad_log_lines(spark, base).count()
