"""The order table stored by day, so that a status change rewrites its day only.

A row's day is the date of its create_time, which never changes.  Rows without
a create_time share one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from orderweave.session import scratch_path
from orderweave.sources.tables import SCHEMAS

DAY = "day"
KEY = ["order_id", "tenant_key"]
STORED = StructType([*SCHEMAS["order_tb"].fields, StructField(DAY, DateType())])


def _write(rows: DataFrame, path: str, mode: str) -> None:
    by_day = rows.withColumn(DAY, F.to_date("create_time"))
    writer = by_day.repartition(DAY, F.pmod(F.xxhash64("order_id"), F.lit(8))).write.mode(mode)  # a few files a day
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path)


def store_by_day(order_tb: DataFrame, path: str) -> None:
    """Write an order table to the new folder ``path``, one partition per day."""
    _write(order_tb, path, "errorifexists")


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """The stored order table."""
    return spark.read.schema(STORED).parquet(path).drop(DAY)


def _among(days: list) -> Column:
    known = [day for day in days if day is not None]
    return F.col(DAY).isin(known) | (F.col(DAY).isNull() & F.lit(len(known) < len(days)))


def set_status(spark: SparkSession, path: str, changes: DataFrame) -> list:
    """Give orders another status and return the days that were rewritten.

    ``changes`` holds order_id, tenant_key, the order's create_time and the new
    ``status``, one row per order.  The days that hold such an order are written
    to the checkpoint folder first and from there over the old ones, so a failed
    call can be repeated.
    """
    days = [row[0] for row in changes.select(F.to_date("create_time")).distinct().collect()]  # at most one per calendar day
    if not days:
        return days
    held = spark.read.schema(STORED).parquet(path).where(_among(days)).drop(DAY)
    new = changes.select(*KEY, F.col("status").alias("_new"))
    changed = held.join(new, KEY, "left").withColumn("status", F.coalesce("_new", "status")).drop("_new")
    copy = scratch_path(spark, "changed-days")
    changed.select(*SCHEMAS["order_tb"].fieldNames()).write.parquet(copy)
    _write(spark.read.schema(SCHEMAS["order_tb"]).parquet(copy), path, "overwrite")
    return sorted(days, key=str)
