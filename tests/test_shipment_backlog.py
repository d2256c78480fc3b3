"""What a shipment stream carries from run to run, on made-up orders."""

import datetime as dt

from orderweave.sources.run_tables import batch_run_id
from orderweave.sources.tables import SCHEMAS
from orderweave.streaming.shipments import ShipmentStream

AT = dt.datetime(2026, 3, 1)


def orders(spark, *numbers):
    """Orders by number; those that end in 5 lack an address and never ship."""
    rows = [(f"A{n:09d}", "ONE", "u", "i", "n", None if n % 10 == 5 else "Seoul", "pen", "1", "N", AT) for n in numbers]
    return spark.createDataFrame(rows, SCHEMAS["order_tb"])


def test_a_run_reads_new_and_waiting_orders_only(spark, scratch_dir):
    stored = spark.createDataFrame([("A000000007", "ONE", "A000000002", "i", "a", AT)], SCHEMAS["shipment_tb"])
    stream = ShipmentStream(stored, scratch_dir, size=2, max_chunks=2)
    stream.prepare(spark)
    arrivals = [range(1, 9), [9, 15, 1], []]  # order 1 arrives again after it has shipped
    read, made = [], []
    for number, numbers in enumerate(arrivals):
        batch = orders(spark, *numbers)
        for _ in range(2):  # every run is repeated, as after a failure
            made_now = stream.run(spark, batch, batch_run_id(number))
        made.append(made_now)
        rows = spark.read.parquet(f"{scratch_dir}/pending").where(f"run_id = '{batch_run_id(number)}'").collect()
        read.append(sorted(int(r.order_id[1:]) for r in rows))
    assert read == [[1, 3, 4, 5, 6, 7, 8], [5, 6, 7, 8, 9, 15], [5, 9, 15]]
    assert made == [3, 3, 1]
    shipped = sorted((r.order_id[-2:], r.shipment_id[-2:]) for r in stream.shipments(spark).collect())
    assert shipped == [("01", "08"), ("03", "09"), ("04", "10"), ("06", "11"), ("07", "12"), ("08", "13"), ("09", "14")]
