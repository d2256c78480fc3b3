"""Structured Streaming versions of the intake, dispatch and run-log jobs.

Each stream reads its table with the declared schema, runs the batch job's
operators on every micro-batch inside ``foreachBatch``, and writes each
micro-batch's output as its own run partition (see
``orderweave.sources.run_tables``).  A replayed micro-batch (after a restart
from the checkpoint) excludes its own earlier output from everything it looks
up, so it computes the same ids and replaces the same partition.
"""

from orderweave.streaming.orders import start_order_stream
from orderweave.streaming.run_log import start_run_log_stream
from orderweave.streaming.shipments import start_shipment_stream

__all__ = ["start_order_stream", "start_run_log_stream", "start_shipment_stream"]
