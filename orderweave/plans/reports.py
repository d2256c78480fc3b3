"""Report and audit jobs over the order, shipment and message tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderweave.operators import numbering, reports
from orderweave.plans.dispatch import busiest_tenant
from orderweave.plans.intake import Intake
from orderweave.sources.tables import Tables

CHECK_DAY = "2026-03-15"  # the day the operators check by hand in rows_for_day


def status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Order rows per tenant and status, with each tenant's total."""
    return reports.status_counts(Tables(spark, base).order_tb)


def rows_for_day(spark: SparkSession, base: str, day: str = CHECK_DAY) -> DataFrame:
    """The busiest tenant's orders and shipments registered on one day, in id order."""
    t = Tables(spark, base)
    return reports.rows_for_day(t.order_tb, t.shipment_tb, busiest_tenant(t.order_tb), day)


def profile_fields(spark: SparkSession, base: str) -> DataFrame:
    """Length, blank, untrimmed and distinct profile of each order table text column."""
    return reports.profile_fields(Tables(spark, base).order_tb)


def tenant_daily_orders(spark: SparkSession, base: str) -> DataFrame:
    """Per tenant and day: rows, users, items, and rows shipped the same day."""
    t = Tables(spark, base)
    return reports.tenant_daily_orders(t.order_tb, t.shipment_tb)


def top_items(spark: SparkSession, base: str) -> DataFrame:
    """The ten most ordered items per tenant."""
    return reports.top_items(Tables(spark, base).order_tb)


def shipment_latency(spark: SparkSession, base: str) -> DataFrame:
    """Order-to-shipment time per tenant and week."""
    t = Tables(spark, base)
    return reports.shipment_latency(t.order_tb, t.shipment_tb)


def approx_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate latency percentiles per tenant."""
    t = Tables(spark, base)
    return reports.approx_latency_quantiles(t.order_tb, t.shipment_tb)


def approx_distinct_users(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct ordering users per tenant and day."""
    return reports.approx_distinct_users(Tables(spark, base).order_tb)


def heavy_items(spark: SparkSession, base: str) -> DataFrame:
    """Items that each make up at least 1% of order rows."""
    return reports.heavy_items(Tables(spark, base).order_tb)


def message_size_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per tenant: message sizes and the largest record counts."""
    intake = Intake.from_tables(spark, base)
    return reports.message_size_profile(intake.messages, intake.message_counts)


def redelivered_messages(spark: SparkSession, base: str) -> DataFrame:
    """msg_ids received more than once."""
    return reports.redelivered_messages(Tables(spark, base).order_messages)


def resent_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages resending an earlier message's payload under a new msg_id."""
    return reports.resent_messages(Tables(spark, base).order_messages)


def late_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages older than one already received earlier in table order."""
    return reports.late_messages(Tables(spark, base).order_messages)


def next_serial(spark: SparkSession, base: str) -> DataFrame:
    """Per tenant: the next free order id and shipment id, or the counter's error."""
    t = Tables(spark, base)
    return numbering.next_serial(t.tenants, t.order_tb, "order_id", "order").unionByName(
        numbering.next_serial(t.tenants, t.shipment_tb, "shipment_id", "shipment")
    )


def audit_serial_ids(spark: SparkSession, base: str) -> DataFrame:
    """Every stored order and shipment id decoded to its index, or flagged malformed."""
    t = Tables(spark, base)
    return numbering.audit_serial_ids(t.order_tb, t.shipment_tb)


def id_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Gaps in each tenant's order and shipment id sequences."""
    t = Tables(spark, base)
    return numbering.id_gaps(numbering.audit_serial_ids(t.order_tb, t.shipment_tb))
