"""Run-log parsing over lines read as a stream.

Each micro-batch splits its lines once: lines that are not history lines go
to the quarantine, the rest become history rows.  A row's full transaction id
comes from the latest START line of the same interface and short id at or
before it, among the START lines read so far: those of this micro-batch and
the ones earlier micro-batches kept in the ``starts`` table.  Only START lines
whose keys occur in the micro-batch are looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from orderweave.operators import history
from orderweave.sources.run_tables import batch_run_id, read_runs, runs_before, stored_schema, write_run

HISTORY_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("log_file", StringType()),
        StructField("ts", TimestampNTZType()),
        *[StructField(c, StringType()) for c in ("if_id", "tx_id", "full_tx_id", "step", "result")],
        *[StructField(c, LongType()) for c in ("ok", "skip", "fail", "elapsed_ms")],
        StructField("detail", StringType()),
    ]
)
# history rows as stored: partitioned by day of ts, then by run
HISTORY_STORED = StructType([*HISTORY_SCHEMA.fields, StructField("day", DateType()), StructField("run_id", StringType())])
BAD_LINE_SCHEMA = StructType(
    [StructField("line_id", LongType()), StructField("log_file", StringType()), StructField("reason", StringType()),
     StructField("line", StringType())]
)
START_COLUMNS = ("line_id", "log_file", "ts", "if_id", "tx_id", "step", "result", "ok", "skip", "fail",
                 "elapsed_ms", "detail")
START_SCHEMA = StructType([HISTORY_SCHEMA[c] for c in START_COLUMNS])


def run_log_batch(out_dir: str):
    """The ``foreachBatch`` function: parse one micro-batch of lines as run ``batch-N``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run_id = batch_run_id(batch_id)
        lines = batch.select("line_id", "log_file", "line")
        write_run(history.bad_log_lines(lines), f"{out_dir}/quarantine", run_id)
        parsed = history.parsed_lines(lines)
        write_run(parsed.where(F.col("step") == "START"), f"{out_dir}/starts", run_id)
        earlier = runs_before(spark, f"{out_dir}/starts", run_id, stored_schema(START_SCHEMA))
        current = parsed.withColumn("_current", F.lit(True))
        if earlier is not None:
            keys = parsed.select("if_id", "tx_id").distinct()
            looked_up = earlier.join(keys, ["if_id", "tx_id"], "left_semi").withColumn("_current", F.lit(False))
            current = current.unionByName(looked_up)
        resolved = history.resolve_full_ids(current).where(F.col("_current"))
        rows = resolved.select(*history.HISTORY_COLUMNS).withColumn("day", F.to_date("ts"))
        write_run(rows, f"{out_dir}/history", run_id, partition_by=("day",))

    return run


def start_run_log_stream(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start parsing the streaming DataFrame ``lines`` (rows of the run log) into ``out_dir``.

    Tables: ``history`` (partitioned by day, then run), ``quarantine`` and
    ``starts`` (the START lines read so far).
    """
    writer = lines.writeStream.foreachBatch(run_log_batch(out_dir)).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def stream_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """The history rows the stream has written so far."""
    rows = read_runs(spark, f"{out_dir}/history", HISTORY_STORED)
    if rows is None:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return rows.select(*history.HISTORY_COLUMNS)


def stream_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined lines the stream has written so far."""
    bad = read_runs(spark, f"{out_dir}/quarantine", stored_schema(BAD_LINE_SCHEMA))
    return spark.createDataFrame([], BAD_LINE_SCHEMA) if bad is None else bad.drop("run_id")
