"""Schemas of the service's tables and a reader for a folder of Parquet tables.

Every reader names its columns and types explicitly; nothing is inferred.
Readers only declare the scan, so Catalyst prunes columns and pushes filters
into the Parquet reader for each job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, TS, B, L = StringType(), TimestampNTZType(), BinaryType(), LongType()

SCHEMAS: dict[str, StructType] = {
    # one row per tenant: the applicant key, the owner name used in receipt
    # file names and the charset receipts are written in
    "tenants": _schema(("tenant_key", S), ("owner_name", S), ("receipt_charset", S)),
    # the order target table; key (order_id, tenant_key)
    "order_tb": _schema(
        ("order_id", S),
        ("tenant_key", S),
        ("user_id", S),
        ("item_id", S),
        ("name", S),
        ("address", S),
        ("item_name", S),
        ("price", S),
        ("status", S),
        ("create_time", TS),
    ),
    # the shipment target table; key (shipment_id, tenant_key)
    "shipment_tb": _schema(
        ("shipment_id", S),
        ("tenant_key", S),
        ("order_id", S),
        ("item_id", S),
        ("address", S),
        ("create_date", TS),
    ),
    # one row per received request body
    "order_messages": _schema(("msg_id", S), ("tenant_key", S), ("occurred_at", TS), ("payload", B)),
    # listing and bytes of receipt files on the file server
    "receipt_files": _schema(("path", S), ("modification_time", TS), ("length", L), ("content", B)),
    # one row per line of the daily run logs
    "run_log": _schema(("line_id", L), ("log_file", S), ("line", S)),
    # one row per line of the daily logs of order intake
    "intake_log": _schema(("line_id", L), ("log_file", S), ("line", S)),
    # provisioning responses as received
    "envelopes": _schema(("envelope_id", S), ("received_at", TS), ("body", S)),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """The tables under one folder, read lazily and at most once per job."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def tenants(self) -> DataFrame:
        return self.read("tenants")

    @cached_property
    def order_tb(self) -> DataFrame:
        return self.read("order_tb")

    @cached_property
    def shipment_tb(self) -> DataFrame:
        return self.read("shipment_tb")

    @cached_property
    def order_messages(self) -> DataFrame:
        return self.read("order_messages")

    @cached_property
    def receipt_files(self) -> DataFrame:
        return self.read("receipt_files")

    @cached_property
    def run_log(self) -> DataFrame:
        return self.read("run_log")

    @cached_property
    def intake_log(self) -> DataFrame:
        return self.read("intake_log")

    @cached_property
    def envelopes(self) -> DataFrame:
        return self.read("envelopes")
