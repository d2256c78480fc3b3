"""Catching up, refusing taken ids and restoring lost orders, on small made-up messages and files."""

import datetime as dt
import glob

from pyspark.sql import functions as F
from orderweave.plans.intake import Intake
from orderweave.sources.run_tables import write_run
from orderweave.sources.tables import SCHEMAS
from tests.made_up_messages import message

WHEN = dt.datetime(2026, 4, 1)


def order(order_id, tenant):
    return order_id, tenant, "u", "i", "n", "a", "pen", "1", "N", dt.datetime(2026, 1, 1)


def tables(spark, stored=()):
    messages = [message(1, "ONE", 1), message(2, "ONE", 1), message(3, "TWO", 1), message(4, "ONE", 2, 0),
                message(5, "ONE", 3, 3), message(6, "TWO", 3), message(7, "ONE", 3)]
    tenants = [(t, "Shop", "EUC-KR") for t in ("ONE", "TWO")]
    return (spark.createDataFrame(messages, SCHEMAS["order_messages"]), spark.createDataFrame(list(stored), SCHEMAS["order_tb"]),
            spark.createDataFrame(tenants, SCHEMAS["tenants"]))


def ids(rows):
    return sorted((r.msg_id, r.item_seq, r.order_id) for r in rows.collect())


def test_each_day_of_a_run_is_one_file_however_many_tasks_hold_its_rows(spark, scratch_dir):
    rows = spark.range(400).repartition(8).selectExpr("id", "concat('2026-03-0', 1 + id % 4) as day")
    write_run(rows, f"{scratch_dir}/parts", "run-1", part="day")
    write_run(rows, f"{scratch_dir}/days", "run-1", partition_by=("day",))
    assert len(glob.glob(f"{scratch_dir}/parts/*/*.parquet")) == len(glob.glob(f"{scratch_dir}/days/*/*/*.parquet")) == 4
    assert spark.read.parquet(f"{scratch_dir}/parts").count() == 400


def test_records_are_matched_once_for_checks_once_for_counts_and_once_for_rows(spark):
    intake = Intake(spark, *tables(spark))
    matched, seen = intake.matched, spark.sparkContext.accumulator(0)
    rows = matched.count()

    def counted(_):
        seen.add(1)
        return True

    intake.matched = matched.where(F.udf(counted, "boolean").asNondeterministic()("msg_id"))
    processed = sum(r.processed for r in intake.results.collect())
    assert intake.repeated_keys.count() == 0 and processed == intake.order_rows.count() > 0
    assert seen.value <= 3 * rows
