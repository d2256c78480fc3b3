"""Tables written one run at a time, safe to write again.

Every batch job and every micro-batch writes its output under a ``run_id``
partition with dynamic partition overwrite: a run that is repeated (a task
retry, a replayed micro-batch, a rerun after a crash) replaces exactly its own
partition and adds nothing twice.  Readers can see all runs, the runs before a
given one, or one run alone.  Run ids are fixed-width strings, so text order is
run order.

A run may be split into parts, such as the days it catches up on.  The parts are
partitions of their own named ``{run_id}.{part}``; readers of the run see them all.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

RUN = "run_id"


def batch_run_id(batch_id: int) -> str:
    """Run id of a micro-batch (sorts in batch order)."""
    return f"batch-{batch_id:012d}"


def of_run(run_id: str) -> Column:
    """Whether a stored row belongs to run ``run_id`` or to one of its parts."""
    return (F.col(RUN) == run_id) | F.col(RUN).startswith(f"{run_id}.")


def write_run(
    df: DataFrame, path: str, run_id: str, partition_by: tuple[str, ...] = (), part: str | None = None
) -> StructType:
    """Replace run ``run_id`` of the table at ``path`` with ``df``; return the stored schema.

    ``part`` names a text column of ``df`` that splits the run; it is not stored itself.
    Where a run has several partitions, their rows are brought together first, so
    that not every task writes a file into each; large partitions stay in several tasks.
    """
    name = F.lit(run_id) if part is None else F.concat(F.lit(f"{run_id}."), part)
    out = df.withColumn(RUN, name)
    if part is not None:
        out, df = out.drop(part), df.drop(part)
    if part is not None or partition_by:
        out = out.hint("rebalance", *partition_by, RUN)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, RUN)
        .parquet(path)
    )
    return stored_schema(df.schema, partition_by)


def stored_schema(schema: StructType, partition_by: tuple[str, ...] = ()) -> StructType:
    """Schema of a run table as read back: data columns, then partition columns, then ``run_id``."""
    data = [f for f in schema.fields if f.name not in partition_by]
    parts = [schema[p] for p in partition_by]
    return StructType([*data, *parts, StructField(RUN, StringType())])


def read_runs(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """All runs of the table at ``path`` (with ``run_id``), or None when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def runs_before(spark: SparkSession, path: str, run_id: str, schema: StructType) -> DataFrame | None:
    """Rows of runs before ``run_id`` (without ``run_id``), or None when there are none yet."""
    df = read_runs(spark, path, schema)
    return None if df is None else df.where(F.col(RUN) < run_id).drop(RUN)


def one_run(spark: SparkSession, path: str, run_id: str, schema: StructType) -> DataFrame:
    """Rows of run ``run_id`` alone (without ``run_id``)."""
    return spark.read.schema(schema).parquet(path).where(of_run(run_id)).drop(RUN)
