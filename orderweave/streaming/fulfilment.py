"""The whole service as one stream: messages come in, become order rows and ship.

Every micro-batch is one intake run followed by one dispatch run over the rows
it made and the orders that still wait.  The first micro-batch also ships the
orders that were stored before the stream began.  Both runs replace their own
partitions when a micro-batch is repeated, so a restart adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderweave.sources.run_tables import batch_run_id, one_run, stored_schema
from orderweave.streaming.orders import ORDER_ROW_SCHEMA, appended_rows, intake_batch, prepare
from orderweave.streaming.shipments import PENDING_SCHEMA, ShipmentStream


class FulfilmentStream:
    """Intake under ``out_dir/intake`` and dispatch under ``out_dir/dispatch``, one run of each per micro-batch."""

    def __init__(self, order_tb: DataFrame, shipment_tb: DataFrame, tenants: DataFrame, out_dir: str):
        self.order_tb = order_tb
        self.tenants = tenants
        self.intake_dir = f"{out_dir}/intake"
        self.dispatch = ShipmentStream(shipment_tb, f"{out_dir}/dispatch")

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Start the stream over the streaming DataFrame ``messages``."""
        spark = messages.sparkSession
        prepare(spark, self.order_tb, self.intake_dir)
        self.dispatch.prepare(spark)
        take_in = intake_batch(self.tenants, self.intake_dir)

        def run(batch: DataFrame, batch_id: int) -> None:
            take_in(batch, batch_id)
            session, run_id = batch.sparkSession, batch_run_id(batch_id)
            rows = one_run(session, f"{self.intake_dir}/order_rows", run_id, stored_schema(ORDER_ROW_SCHEMA))
            arrived = rows.select(*PENDING_SCHEMA.fieldNames())
            if batch_id == 0:
                arrived = arrived.unionByName(self.order_tb.select(*arrived.columns))
            self.dispatch.run(session, arrived, run_id)

        writer = messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def fulfilled(self, spark: SparkSession) -> DataFrame:
        """Every order row taken in so far, with its shipment."""
        shipped = self.dispatch.shipments(spark).select("order_id", "tenant_key", "shipment_id")
        rows = appended_rows(spark, self.intake_dir).join(shipped, ["order_id", "tenant_key"], "left")
        return rows.select("msg_id", "item_seq", "tenant_key", "order_id", "shipment_id", "item_id", "address")
