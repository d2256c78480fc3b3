"""Order intake over a stream of received messages.

Every micro-batch runs the whole intake flow on its messages: messages whose
msg_id already has a result from an earlier micro-batch are dropped (a
redelivery adds nothing), numbering continues from the greatest id of the
order table plus the ids earlier micro-batches issued, and the rows, the
receipt files, the results and the audit history are written as that
micro-batch's run.  Blocks of ids therefore follow arrival order across
micro-batches and (occurred_at, msg_id) order within one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from orderweave.operators.results import RESULT_SCHEMA
from orderweave.plans.delivery import AFTER_COMMIT, RECEIPT_SCHEMA, deliver_intake
from orderweave.plans.intake import ORDER_COLUMNS, Intake
from orderweave.sources.run_tables import batch_run_id, read_runs, runs_before, stored_schema, write_run

# The order rows intake appends: the ingest columns plus the write time.
ORDER_ROW_SCHEMA = StructType(
    [StructField(c, IntegerType() if c == "item_seq" else StringType()) for c in ORDER_COLUMNS]
    + [StructField("create_time", TimestampNTZType())]
)


MAXIMA_SCHEMA = StructType([StructField("tenant_key", StringType()), StructField("order_id", StringType())])


def prepare(spark: SparkSession, order_tb: DataFrame, out_dir: str) -> None:
    """Take the order table's greatest id per tenant once, when the stream starts for the first time."""
    if read_runs(spark, f"{out_dir}/stored_maxima", stored_schema(MAXIMA_SCHEMA)) is None:
        maxima = order_tb.groupBy("tenant_key").agg(F.max("order_id").alias("order_id"))
        write_run(maxima, f"{out_dir}/stored_maxima", "start")


def intake_batch(tenants: DataFrame, out_dir: str, receipt_dir: str | None = None, latest_receipts: bool = False):
    """The ``foreachBatch`` function: deliver one micro-batch of messages as run ``batch-N``.

    Numbering continues from the stored greatest ids (taken once by
    ``prepare``) and the greatest ids earlier micro-batches issued (one row
    per tenant and micro-batch), so no micro-batch rescans the order table.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run_id = batch_run_id(batch_id)
        done = runs_before(spark, f"{out_dir}/results", run_id, stored_schema(RESULT_SCHEMA))
        fresh = batch if done is None else batch.join(done.select("msg_id"), "msg_id", "left_anti")
        ids = read_runs(spark, f"{out_dir}/stored_maxima", stored_schema(MAXIMA_SCHEMA)).drop("run_id")
        issued = runs_before(spark, f"{out_dir}/issued_maxima", run_id, stored_schema(MAXIMA_SCHEMA))
        if issued is not None:
            ids = ids.unionByName(issued)
        intake = Intake(spark, fresh, ids, tenants)
        written = deliver_intake(
            spark, intake, out_dir, run_id, dt.datetime.now(), receipt_dir, continues=False, latest_receipts=latest_receipts
        )
        maxima = written["order_rows"].groupBy("tenant_key").agg(F.max("order_id").alias("order_id"))
        write_run(maxima, f"{out_dir}/issued_maxima", run_id)

    return run


def start_order_stream(
    messages: DataFrame,
    order_tb: DataFrame,
    tenants: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    receipt_dir: str | None = None,
    latest_receipts: bool = False,
) -> StreamingQuery:
    """Start intake over the streaming DataFrame ``messages``.

    Output tables under ``out_dir``: order_rows, receipts, deliveries,
    results, quarantine and history.  Receipt files go to ``receipt_dir``
    (default: ``out_dir/files``); with ``latest_receipts`` that of the latest
    message stands where several have one name.
    ``trigger`` is passed to ``DataStreamWriter.trigger``, for example
    ``{"processingTime": "1 minute"}`` or ``{"availableNow": True}``.
    """
    prepare(messages.sparkSession, order_tb, out_dir)
    writer = messages.writeStream.foreachBatch(intake_batch(tenants, out_dir, receipt_dir, latest_receipts)).option(
        "checkpointLocation", checkpoint
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def appended_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """All order rows the stream has appended so far, in the ingest columns."""
    rows = read_runs(spark, f"{out_dir}/order_rows", stored_schema(ORDER_ROW_SCHEMA))
    if rows is None:
        return spark.createDataFrame([], stored_schema(ORDER_ROW_SCHEMA)).select(*ORDER_COLUMNS)
    return rows.select(*ORDER_COLUMNS)


def stream_results(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """One result row per message the stream has processed."""
    res = read_runs(spark, f"{out_dir}/results", stored_schema(RESULT_SCHEMA))
    return None if res is None else res.drop("run_id")


def stored_receipts(spark: SparkSession, out_dir: str, receipt_dir: str | None = None) -> DataFrame:
    """The receipt files a stream with ``latest_receipts`` keeps, checked against the files that are there.

    One row per tenant and file name: the message whose file stands, how many
    messages produced the name, the file's lines, its size as stored (null if
    it is missing) and EAI-3005 if that is not the size that was sent.
    """
    receipts = read_runs(spark, f"{out_dir}/receipts", stored_schema(RECEIPT_SCHEMA))
    per_name = receipts.groupBy("tenant_key", "file_name").agg(
        F.max(F.struct("occurred_at", "msg_id", "size")).alias("last"), F.count_distinct("msg_id").alias("messages")
    )
    rows = read_runs(spark, f"{out_dir}/order_rows", stored_schema(ORDER_ROW_SCHEMA))
    lines = rows.groupBy("msg_id").agg(F.count(F.lit(1)).alias("line_count"))
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(receipt_dir or f"{out_dir}/files")
    parts = F.split("path", "/")
    listing = files.select(
        F.element_at(parts, -2).alias("_folder"), F.element_at(parts, -1).alias("file_name"), F.col("length").alias("size")
    )
    named = per_name.select("*", F.lower("tenant_key").alias("_folder"), "last.msg_id").join(lines, "msg_id", "left")
    sent = F.col("last.size")
    return named.join(listing, ["_folder", "file_name"], "left").select(
        "tenant_key", "file_name", "msg_id", "messages", "line_count", "size",
        F.when(~sent.eqNullSafe(F.col("size")), F.lit(AFTER_COMMIT)).alias("error_code"),
    )
