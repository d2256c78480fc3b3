"""Streams over tables that arrive in several files: results, restarts and replays.

Each test splits a table of the smallest data set into files, feeds them to
the stream a few at a time, restarts the stream from its checkpoint in
between, and compares the final output with the batch job.
"""

import glob
import os
import shutil
import time

from pyspark.sql import functions as F

from orderweave.functions.serial import decode_serial
from orderweave.plans import audit, dispatch, intake
from orderweave.sources.streams import read_stream
from orderweave.sources.tables import Tables
from orderweave.streaming.orders import appended_rows, intake_batch, prepare, start_order_stream
from orderweave.streaming.run_log import run_log_batch, start_run_log_stream, stream_history, stream_quarantine
from orderweave.streaming.shipments import ShipmentStream, start_shipment_stream

ONCE = {"availableNow": True}


def split_table(df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files in ``order_col`` order; return the file paths in that order."""
    df.repartitionByRange(parts, order_col).sortWithinPartitions(order_col).write.parquet(folder)
    return sorted(glob.glob(f"{folder}/part-*.parquet"))


def feed(files, source):
    """Copy files into the stream's source folder one by one, so each gets a later time."""
    os.makedirs(source, exist_ok=True)
    for f in files:
        shutil.copy(f, source)
        time.sleep(0.02)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_run_log_stream_equals_batch_in_line_order(spark, data_dir, scratch_dir):
    base = f"{data_dir}/sf0.001"
    run_log = Tables(spark, base).run_log
    files = split_table(run_log, "line_id", 4, f"{scratch_dir}/split")
    source, out, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    feed(files[:2], source)
    start_run_log_stream(read_stream(spark, source, "run_log", 1), out, ckpt, ONCE).awaitTermination()
    feed(files[2:], source)  # a restart from the checkpoint reads only the new files
    start_run_log_stream(read_stream(spark, source, "run_log", 1), out, ckpt, ONCE).awaitTermination()
    assert same_rows(stream_history(spark, out), audit.load_run_history(spark, base))
    assert same_rows(stream_quarantine(spark, out), audit.bad_log_lines(spark, base))


def test_run_log_replayed_batch_adds_nothing(spark, data_dir, scratch_dir):
    lines = Tables(spark, f"{data_dir}/sf0.001").run_log
    first = lines.where(F.col("line_id") % 2 == 0)
    run = run_log_batch(scratch_dir)
    run(first, 0)
    before = stream_history(spark, scratch_dir).count()
    run(first, 0)
    assert stream_history(spark, scratch_dir).count() == before


def test_order_stream_numbers_across_batches_and_restarts(spark, data_dir, scratch_dir):
    base = f"{data_dir}/sf0.001"
    t = Tables(spark, base)
    messages = t.order_messages
    files = split_table(messages, "occurred_at", 3, f"{scratch_dir}/split")
    # a redelivery: the first message row again, arriving after everything else
    first_msg = messages.orderBy("occurred_at", "msg_id").limit(1)
    first_msg.coalesce(1).write.parquet(f"{scratch_dir}/again")
    files += glob.glob(f"{scratch_dir}/again/part-*.parquet")
    source, out, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"

    feed(files[:1], source)
    start_order_stream(read_stream(spark, source, "order_messages", 1), t.order_tb, t.tenants, out, ckpt, ONCE
                       ).awaitTermination()
    feed(files[1:], source)
    start_order_stream(read_stream(spark, source, "order_messages", 1), t.order_tb, t.tenants, out, ckpt, ONCE
                       ).awaitTermination()

    got = appended_rows(spark, out)
    want = intake.ingest_orders(spark, base)
    assert same_rows(got.drop("order_id"), want.drop("order_id"))

    # per tenant: consecutive indexes from one above the greatest stored id, no repeats
    start = t.order_tb.groupBy("tenant_key").agg(F.max("order_id").alias("m")).select(
        "tenant_key", (decode_serial("m") + 1).alias("start")
    )
    idx = got.select("tenant_key", decode_serial("order_id").alias("i"))
    per = idx.groupBy("tenant_key").agg(
        F.min("i").alias("lo"), F.max("i").alias("hi"), F.count("*").alias("n"), F.count_distinct("i").alias("d")
    ).join(start, "tenant_key", "left")
    bad = per.where(
        (F.col("n") != F.col("d")) | (F.col("hi") - F.col("lo") + 1 != F.col("n"))
        | (F.col("lo") != F.coalesce(F.col("start"), F.lit(0)))
    )
    assert bad.count() == 0


def test_order_batch_replay_gives_same_ids(spark, data_dir, scratch_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    prepare(spark, t.order_tb, scratch_dir)
    run = intake_batch(t.tenants, scratch_dir)
    run(t.order_messages, 0)
    first = appended_rows(spark, scratch_dir).collect()
    run(t.order_messages, 0)
    again = appended_rows(spark, scratch_dir).collect()
    assert sorted(first) == sorted(again)
    run(t.order_messages, 1)  # the same messages in a later batch are redeliveries
    assert appended_rows(spark, scratch_dir).count() == len(first)


def test_shipment_stream_ships_each_accepted_order_once(spark, data_dir, scratch_dir):
    base = f"{data_dir}/sf0.001"
    t = Tables(spark, base)
    files = split_table(t.order_tb, "create_time", 3, f"{scratch_dir}/split")
    source, out, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    stream = ShipmentStream(t.shipment_tb, out)

    feed(files[:2], source)
    q = start_shipment_stream(read_stream(spark, source, "order_tb", 1), stream, ckpt, ONCE)
    q.awaitTermination()
    feed(files[2:], source)
    q = start_shipment_stream(read_stream(spark, source, "order_tb", 1), stream, ckpt, ONCE)
    q.awaitTermination()
    stream.drain(spark, q.lastProgress["batchId"] if q.lastProgress else None)

    made = stream.shipments(spark)
    accepted = dispatch.screen_pending(spark, base).where(F.col("outcome") == "ACCEPTED")
    assert same_rows(made.select("tenant_key", "order_id"), accepted.select("tenant_key", "order_id"))
    assert made.groupBy("tenant_key", "order_id").count().where("count > 1").count() == 0

    start = t.shipment_tb.groupBy("tenant_key").agg(F.max("shipment_id").alias("m")).select(
        "tenant_key", (decode_serial("m") + 1).alias("start")
    )
    per = made.select("tenant_key", decode_serial("shipment_id").alias("i")).groupBy("tenant_key").agg(
        F.min("i").alias("lo"), F.max("i").alias("hi"), F.count("*").alias("n")
    ).join(start, "tenant_key", "left")
    assert per.where((F.col("hi") - F.col("lo") + 1 != F.col("n"))
                     | (F.col("lo") != F.coalesce("start", F.lit(0)))).count() == 0

    # a further run over the updated tables ships nothing
    assert stream.drain(spark, 99) == 1
    assert stream.shipments(spark).count() == made.count()
