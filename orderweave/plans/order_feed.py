"""Stored orders turned back into order messages, to feed a fresh instance of the service.

Orders of one tenant and time came in together, so they leave in one message:
a HEADER for each user and an ITEM for each order.  A message can hold one name
and address per user; a user with several is spread over further messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderweave.functions.charset import encodable
from orderweave.functions.text import trim_controls
from orderweave.operators.intake import HEADER, HEADER_FIELDS, ITEM, ITEM_FIELDS, SOURCE_CHARSET
from orderweave.operators.validation import record_checks
from orderweave.session import configure, scratch_path
from orderweave.sources.tables import Tables

FIELDS = ("user_id", "item_id", "name", "address", "item_name", "price")
MESSAGE = ["tenant_key", "create_time", "message_no"]
TASK_ORDERS = 50_000  # orders that one task turns into messages, on average
UNWRITABLE = r"[\^\x00-\x1F\uFFFE\uFFFF]"  # separators of receipt files, and characters that XML cannot hold


def _problem() -> Column:
    """Why an order cannot come from a message: a broken rule, SEPARATOR or CHARSET; null if it can."""
    broken = F.concat(record_checks(HEADER, HEADER_FIELDS), record_checks(ITEM, ITEM_FIELDS))
    charset = F.col("receipt_charset")
    separator, foreign = F.lit(False), charset.isNull()
    for field in FIELDS:
        separator = separator | F.col(field).rlike(UNWRITABLE)
        foreign = foreign | ~encodable(F.col(field), charset)
    return F.coalesce(F.get(broken, 0)["rule"], F.when(separator, "SEPARATOR"), F.when(foreign, "CHARSET"))


def checked_orders(order_tb: DataFrame, tenants: DataFrame) -> DataFrame:
    """Orders with trimmed fields, the row as ``stored``, and the ``problem`` that keeps it out of a message."""
    rows = order_tb.join(tenants.select("tenant_key", "receipt_charset"), "tenant_key", "left")
    trimmed = rows.select(
        "tenant_key", "create_time", "order_id", *(trim_controls(f).alias(f) for f in FIELDS), "receipt_charset",
        F.lit("N").alias("status"), F.struct(*(rows[c] for c in order_tb.columns)).alias("stored"),
    )
    return trimmed.withColumn("problem", _problem())


def _element(name: str, *content: Column) -> Column:
    return F.concat(F.lit(f"<{name}>"), *content, F.lit(f"</{name}>"))


def _record(kind: str, fields: tuple[str, ...]) -> Column:
    """A record as XML that the source charset can hold; other characters become references."""

    def written(field: str) -> Column:
        text = F.col(field)
        for character, name in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
            text = F.replace(text, F.lit(character), F.lit(name))
        reference = lambda c: F.when(encodable(c, SOURCE_CHARSET), c).otherwise(F.concat(F.lit("&#"), F.ascii(c), F.lit(";")))
        return F.when(encodable(text, SOURCE_CHARSET), text).otherwise(F.array_join(F.transform(F.split(text, ""), reference), ""))

    return _element(kind, *(_element(f, written(f.lower())) for f in fields))


def order_messages(usable: DataFrame, tasks: int) -> DataFrame:
    """One message per tenant, time and number: (tenant_key, create_time, message_no, headers, items, payload).

    All windows and the final grouping follow tenant and time, so the orders are
    shuffled once, into ``tasks`` parts: a part is sorted in memory, so their
    number has to follow that of the orders.  Orders without a time form one
    message per tenant.
    """
    user = ["tenant_key", "create_time", "user_id"]
    first = F.min("order_id").over(Window.partitionBy(*user, "name", "address"))
    number = F.dense_rank().over(Window.partitionBy(*user).orderBy("first", "name", "address"))
    rows = usable.repartition(tasks, "tenant_key", "create_time").withColumn("first", first).withColumn("message_no", number)
    opens = F.row_number().over(Window.partitionBy(*user, "name", "address").orderBy("order_id")) == 1
    records = rows.select(
        *MESSAGE, "order_id", _record(ITEM, ITEM_FIELDS).alias("item"), F.when(opens, _record(HEADER, HEADER_FIELDS)).alias("header")
    )
    whole = records.groupBy(*MESSAGE).agg(
        F.count("header").alias("headers"), F.count("*").alias("items"),
        F.array_sort(F.collect_list(F.struct("order_id", "item", "header"))).alias("records"),
    )
    text = F.concat(F.array_join("records.header", ""), F.array_join("records.item", ""))
    return whole.select(*MESSAGE, "headers", "items", F.encode(text, SOURCE_CHARSET).alias("payload"))


def write_order_feed(spark: SparkSession, order_tb: DataFrame, tenants: DataFrame, out_dir: str) -> DataFrame:
    """Write ``order_messages.parquet``, which intake reads, and ``left_out`` with the orders that fit no message.

    Returns the messages with their counts.  A message's time is that of its
    orders, or 1970 where they have none.
    """
    configure(spark)
    checked = checked_orders(order_tb, tenants)
    left_out = checked.where("problem is not null").select("stored.*", "problem")
    left_out.write.mode("errorifexists").parquet(f"{out_dir}/left_out")
    made = order_messages(checked.where("problem is null"), order_tb.count() // TASK_ORDERS + 1)
    made.write.mode("errorifexists").parquet(f"{out_dir}/made")
    made = spark.read.schema(made.schema).parquet(f"{out_dir}/made")
    at = F.coalesce("create_time", F.lit("1970-01-01").cast("timestamp_ntz"))
    name = F.sha2(F.to_json(F.struct(*MESSAGE)), 256)
    feed = made.select(name.alias("msg_id"), "tenant_key", at.alias("occurred_at"), "payload")
    feed.write.mode("errorifexists").parquet(f"{out_dir}/order_messages.parquet")
    return made


def export_order_messages(spark: SparkSession, base: str) -> DataFrame:
    """The messages that would bring in the stored orders again."""
    t = Tables(spark, base)
    return write_order_feed(spark, t.order_tb, t.tenants, scratch_path(spark, "order-feed"))
