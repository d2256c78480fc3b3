"""Statuses repaired in an order table stored by day, on made-up orders."""

import datetime as dt
import glob
import os

from orderweave.plans.dispatch import repair_dispatch
from orderweave.sources.order_days import read_days, store_by_day
from orderweave.sources.tables import SCHEMAS


def order(number, day, status, address="Seoul"):
    time = dt.datetime(2026, 3, day, 9) if day else None
    return f"A{number:09d}", "ONE", "u", "i", "n", address, "pen", "1", status, time


def files(path):
    return {os.path.basename(f): set(glob.glob(f"{f}/*.parquet")) for f in glob.glob(f"{path}/day=*")}


def test_only_days_with_changed_orders_are_rewritten(spark, scratch_dir):
    rows = [
        order(1, 1, "Y"), order(2, 1, "N", " "),  # right as they are: shipped, and waiting for an address
        order(3, 2, "N"), order(4, 2, None),  # shipped, but not marked sent
        order(5, 3, "Y"), order(6, None, "Y", None),  # marked sent, but never shipped; the second cannot ship
        order(7, 4, "N"),  # waits for its first dispatch
        order(8, 5, "Y"),
    ]
    stored = [(f"A{n:09d}", "ONE", f"A{n:09d}", "i", "a", dt.datetime(2026, 3, 6)) for n in (1, 3, 4, 8)]
    shipments = spark.createDataFrame(stored, SCHEMAS["shipment_tb"])
    tenants = spark.createDataFrame([("ONE", "Shop", "EUC-KR")], SCHEMAS["tenants"])
    path, out, when = f"{scratch_dir}/orders", f"{scratch_dir}/runs", dt.datetime(2026, 4, 1)
    store_by_day(spark.createDataFrame(rows, SCHEMAS["order_tb"]), path)
    before = files(path)

    got = {int(r.order_id[1:]): tuple(r)[2:] for r in repair_dispatch(spark, path, shipments, tenants, out, "run-1", when).collect()}
    assert got == {3: ("CLOSE", "Y", None), 4: ("CLOSE", "Y", None), 5: ("REOPEN", "Y", "A000000009"), 6: ("REOPEN", "N", None)}
    statuses = {int(r.order_id[1:]): r.status for r in read_days(spark, path).collect()}
    assert statuses == {1: "Y", 2: "N", 3: "Y", 4: "Y", 5: "Y", 6: "N", 7: "Y", 8: "Y"}
    after = files(path)
    assert {day for day in before if before[day] == after[day]} == {"day=2026-03-01", "day=2026-03-05"}

    assert repair_dispatch(spark, path, shipments, tenants, out, "run-2", when).count() == 0
    assert files(path) == after
