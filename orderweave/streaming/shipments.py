"""Shipment dispatch over the order table read as a stream.

Each trigger is one dispatch run over the unsent rows that arrive and those
that still wait.  Every run leaves a table of what waits after it (skipped rows
and rows beyond a cap), and the next run reads only that one, so a trigger's
input grows with the backlog, never with the orders already shipped.

Whether an arriving order has a shipment already is looked up in two tables
that are ordered by order id, and only for the range of ids that arrived: the
keys of the stored shipment table, taken once when the stream starts, and the
stream's own shipments.  Ids continue from the greatest id per tenant that the
stored table had and that each run issued.

After the source is drained a file stream fires no more triggers, so
``drain`` runs further dispatch runs until one ships nothing (with the
default of no per-run cap, that is one run).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from orderweave.operators import shipments as ship_ops
from orderweave.operators.results import RESULT_SCHEMA
from orderweave.plans.dispatch import Dispatch
from orderweave.sources.run_tables import (
    batch_run_id,
    one_run,
    read_runs,
    runs_before,
    stored_schema,
    write_run,
)

PENDING_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ("tenant_key", "order_id", "item_id", "address", "status")]
)
SHIPMENT_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ("shipment_id", "tenant_key", "order_id", "item_id", "address")]
    + [StructField("chunk_no", IntegerType()), StructField("create_date", TimestampNTZType())]
)
MAXIMA_SCHEMA = StructType([StructField("tenant_key", StringType()), StructField("shipment_id", StringType())])
KEY_SCHEMA = StructType([StructField("order_id", StringType()), StructField("tenant_key", StringType())])
DISPATCH_RESULT_SCHEMA = StructType(
    [f for f in RESULT_SCHEMA.fields if f.name != "msg_id"] + [StructField("chunks", IntegerType())]
)


class ShipmentStream:
    """State and outputs of one shipment stream under ``out_dir``.

    Tables, one partition per run: ``pending`` (the rows the run could ship),
    ``read`` (those within its cap, screened), ``waiting`` (those it left), ``shipments``, ``sent`` (order keys marked Y),
    ``issued_maxima`` (greatest shipment id per tenant) and ``results`` (one row
    per tenant); and, taken once at the start, ``stored_maxima`` and ``stored_keys``.
    """

    def __init__(self, shipment_tb: DataFrame, out_dir: str, size: int = ship_ops.CHUNK_SIZE,
                 max_chunks: int | None = None):
        self.shipment_tb = shipment_tb
        self.out_dir = out_dir
        self.size = size
        self.max_chunks = max_chunks

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def prepare(self, spark: SparkSession) -> None:
        """Take what the stream needs to know of the stored shipments, once."""
        if read_runs(spark, self.path("stored_maxima"), stored_schema(MAXIMA_SCHEMA)) is None:
            keys = self.shipment_tb.select(*KEY_SCHEMA.fieldNames())
            ordered = keys.repartitionByRange("order_id").sortWithinPartitions("order_id")
            write_run(ordered, self.path("stored_keys"), "start")
            maxima = self.shipment_tb.groupBy("tenant_key").agg(F.max("shipment_id").alias("shipment_id"))
            write_run(maxima, self.path("stored_maxima"), "start")

    def _new_orders(self, spark: SparkSession, arrived: DataFrame, run_id: str) -> DataFrame:
        """The unsent rows that arrived and have no shipment yet."""
        unsent = arrived.where(F.col("status") == "N").select(*PENDING_SCHEMA.fieldNames())
        span = unsent.agg(F.min("order_id").alias("first"), F.max("order_id").alias("last")).first()
        if span["first"] is None:
            return unsent
        for shipped in (
            read_runs(spark, self.path("stored_keys"), stored_schema(KEY_SCHEMA)),
            runs_before(spark, self.path("shipments"), run_id, stored_schema(SHIPMENT_SCHEMA)),
        ):
            if shipped is not None:
                near = shipped.where(F.col("order_id").between(span["first"], span["last"]))
                unsent = unsent.join(near.select(*KEY_SCHEMA.fieldNames()), KEY_SCHEMA.fieldNames(), "left_anti")
        return unsent.select(*PENDING_SCHEMA.fieldNames())

    def _waiting(self, spark: SparkSession, run_id: str) -> DataFrame | None:
        """What the last run before ``run_id`` left."""
        left = runs_before(spark, self.path("waiting"), run_id, stored_schema(PENDING_SCHEMA))
        runs = {part for file in (left.inputFiles() if left is not None else ()) for part in file.split("/") if part.startswith("run_id=")}
        earlier = [run.removeprefix("run_id=") for run in runs if run < f"run_id={run_id}"]
        if not earlier:
            return None
        return one_run(spark, self.path("waiting"), max(earlier), stored_schema(PENDING_SCHEMA)).where("order_id is not null")

    def run(self, spark: SparkSession, arrived: DataFrame, run_id: str) -> int:
        """One dispatch run over the rows arrived in this trigger plus all still pending; returns shipments made."""
        pending, waiting = self._new_orders(spark, arrived, run_id), self._waiting(spark, run_id)
        if waiting is not None:
            pending = pending.unionByName(waiting)
        pending = pending.dropDuplicates(KEY_SCHEMA.fieldNames())  # an order may arrive again while it waits
        pending = one_run(spark, self.path("pending"), run_id, write_run(pending, self.path("pending"), run_id))

        maxima = read_runs(spark, self.path("stored_maxima"), stored_schema(MAXIMA_SCHEMA)).drop("run_id")
        issued = runs_before(spark, self.path("issued_maxima"), run_id, stored_schema(MAXIMA_SCHEMA))
        if issued is not None:
            maxima = maxima.unionByName(issued)
        # all pending rows are known to have no shipment, so only the ids are needed
        ids = maxima.select("tenant_key", "shipment_id", F.lit(None).cast("string").alias("order_id"))
        dispatch = Dispatch(pending, ids, self.size, self.max_chunks)
        dispatch.store_read(spark, self.path("read"), run_id)

        made = dispatch.shipments.withColumn("create_date", F.lit(dt.datetime.now()).cast("timestamp_ntz"))
        made = made.sortWithinPartitions("order_id")
        stored = one_run(spark, self.path("shipments"), run_id, write_run(made, self.path("shipments"), run_id))
        write_run(stored.select("order_id", "tenant_key", F.lit("Y").alias("status")), self.path("sent"), run_id)
        last = stored.groupBy("tenant_key").agg(F.max("shipment_id").alias("shipment_id"))
        write_run(last, self.path("issued_maxima"), run_id)
        results = dispatch.results(pending.select("tenant_key").distinct())
        write_run(results, self.path("results"), run_id)
        left = pending.join(stored, KEY_SCHEMA.fieldNames(), "left_anti").select(*PENDING_SCHEMA.fieldNames())
        # a row without an order makes sure that the run has a partition even if nothing waits
        nothing = spark.createDataFrame([(None,) * len(PENDING_SCHEMA)], PENDING_SCHEMA)
        write_run(left.unionByName(nothing), self.path("waiting"), run_id)
        return stored.count()

    def batch_function(self):
        def run(batch: DataFrame, batch_id: int) -> None:
            self.run(batch.sparkSession, batch, batch_run_id(batch_id))

        return run

    def drain(self, spark: SparkSession, last_batch: int | None) -> int:
        """Run dispatch with no new arrivals until a run ships nothing; returns the runs made.

        The runs are named after the last micro-batch, so they sort after it
        and before any later micro-batch of the same stream.
        """
        base = batch_run_id(last_batch) if last_batch is not None else "batch-"
        empty = spark.createDataFrame([], PENDING_SCHEMA)
        runs = 1
        while self.run(spark, empty, f"{base}-drain-{runs:06d}"):
            runs += 1
        return runs

    def shipments(self, spark: SparkSession) -> DataFrame:
        made = read_runs(spark, self.path("shipments"), stored_schema(SHIPMENT_SCHEMA))
        return made if made is not None else spark.createDataFrame([], stored_schema(SHIPMENT_SCHEMA))


def start_shipment_stream(
    orders: DataFrame,
    stream: ShipmentStream,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start dispatch over the streaming DataFrame ``orders`` (rows of the order table)."""
    stream.prepare(orders.sparkSession)
    writer = orders.writeStream.foreachBatch(stream.batch_function()).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
