"""Per-message outcomes of order intake and what is derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

IF_ORDER = "IF-ORD-001"
IF_SHIPMENT = "IF-SHP-001"

SUCCESS, PARTIAL, FAIL = "SUCCESS", "PARTIAL", "FAIL"

# One outcome per message (intake) or per tenant run (dispatch).
RESULT_SCHEMA = StructType(
    [
        StructField("msg_id", StringType()),
        StructField("tenant_key", StringType()),
        StructField("result", StringType()),
        StructField("processed", LongType()),
        StructField("skipped", LongType()),
        StructField("skip_detail", MapType(StringType(), LongType())),
        StructField("error_code", StringType()),
    ]
)

# Error codes: code, name, area and whether a retry can help.
ERROR_CODES = [
    ("EAI-1001", "validation", "message", False),
    ("EAI-1002", "mapping", "message", False),
    ("EAI-1003", "parse", "message", False),
    ("EAI-1004", "source_encoding", "message", False),
    ("EAI-2001", "connection", "table", True),
    ("EAI-2002", "execution", "table", False),
    ("EAI-3001", "file_connection", "file", True),
    ("EAI-3002", "upload", "file", True),
    ("EAI-3004", "file_encoding", "file", False),
    ("EAI-3005", "after_commit", "file", False),
    ("EAI-4001", "lock_held", "operations", False),
    ("EAI-4002", "id_issue", "operations", True),
    ("EAI-4003", "id_exhausted", "operations", False),
    ("EAI-4004", "delivery", "operations", False),
    ("EAI-4005", "flow", "operations", False),
    ("EAI-4006", "lock_store", "operations", True),
]


def error_catalog(spark) -> DataFrame:
    """The 16 error codes as a table (a fixed dimension, so it is always broadcast)."""
    return spark.createDataFrame(ERROR_CODES, "error_code string, error_name string, area string, retryable boolean")


def skip_detail(skips: DataFrame, key: str) -> DataFrame:
    """Per ``key``: ``skipped`` and ``skip_detail`` (reason to count, reasons sorted).

    The map is built from per-reason counts, so at most one entry per reason
    is collected for any key.
    """
    per_reason = skips.groupBy(key, "reason").agg(F.count(F.lit(1)).alias("n"))
    return per_reason.groupBy(key).agg(
        F.sum("n").cast("bigint").alias("skipped"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("reason", "n")))).alias("skip_detail"),
    )


def empty_detail() -> Column:
    return F.create_map().cast("map<string,bigint>")


def message_results(outcomes: DataFrame, processed: DataFrame, skips: DataFrame) -> DataFrame:
    """Exactly one result per message.

    ``outcomes`` holds msg_id, tenant_key and the deciding ``error_code`` (null
    when no check failed); ``processed`` the rows made per message; ``skips``
    the skipped records.  A failure reports zero processed and zero skipped;
    any skip makes the result PARTIAL, even with nothing processed.
    """
    detail = skip_detail(skips, "msg_id")
    joined = outcomes.join(processed, "msg_id", "left").join(detail, "msg_id", "left")
    failed = F.col("error_code").isNotNull()
    skipped = F.coalesce(F.col("skipped"), F.lit(0)).cast("bigint")
    return joined.select(
        "msg_id",
        "tenant_key",
        F.when(failed, F.lit(FAIL)).when(skipped > 0, F.lit(PARTIAL)).otherwise(F.lit(SUCCESS)).alias("result"),
        F.when(failed, F.lit(0)).otherwise(F.coalesce(F.col("processed"), F.lit(0))).cast("bigint").alias("processed"),
        F.when(failed, F.lit(0)).otherwise(skipped).cast("bigint").alias("skipped"),
        F.when(failed | F.col("skip_detail").isNull(), empty_detail())
        .otherwise(F.col("skip_detail"))
        .alias("skip_detail"),
        "error_code",
    )


def label_errors(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Results with an error code, labelled with its name, area and retryability."""
    labelled = results.where(F.col("error_code").isNotNull()).join(F.broadcast(catalog), "error_code", "left")
    area = (
        F.when(F.substring("error_code", 5, 1) == "1", "message")
        .when(F.substring("error_code", 5, 1) == "2", "table")
        .when(F.substring("error_code", 5, 1) == "3", "file")
        .when(F.substring("error_code", 5, 1) == "4", "operations")
    )
    return labelled.select(
        "msg_id",
        "error_code",
        "error_name",
        F.coalesce(F.col("area"), area).alias("area"),
        F.coalesce(F.col("retryable"), F.lit(False)).alias("retryable"),
    )


def export_results(results: DataFrame, if_id: str = IF_ORDER) -> DataFrame:
    """One compact JSON acknowledgement per result; empty or null fields are left out."""
    detail = F.when(F.size("skip_detail") > 0, F.col("skip_detail"))
    ack = F.struct(
        F.lit(if_id).alias("ifId"),
        F.col("msg_id").alias("txId"),
        F.col("result").alias("result"),
        F.col("processed").alias("processed"),
        F.col("skipped").alias("skipped"),
        detail.alias("skipDetail"),
        F.col("error_code").alias("errorCode"),
    )
    return results.select("msg_id", F.to_json(ack).alias("json"))
