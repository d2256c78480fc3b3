"""New ids for stored orders and shipments whose ids are malformed.

A tenant whose greatest id is malformed can take no orders (EAI-4002).  Its
malformed ids get the next free well-formed ones, in text order, and shipments
follow the orders that they name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderweave.functions.serial import decode_serial, encode_serial
from orderweave.operators.numbering import ID_EXHAUSTED, audit_serial_ids
from orderweave.operators.ordering import sequential_index
from orderweave.session import scratch_path
from orderweave.sources.tables import Tables

KEYS = ["id_kind", "tenant_key"]
COMMITTED = "version int"


def replacement_ids(order_tb: DataFrame, shipment_tb: DataFrame) -> DataFrame:
    """(id_kind, tenant_key, old_id, new_id) for every malformed id; null ids are left alone.

    Order ids that only shipments name count as taken, so no shipment of a lost
    order gains another order.  ``new_id`` is null past the end of the id space.
    """
    audited = audit_serial_ids(order_tb, shipment_tb).where("id is not null")
    named = shipment_tb.select(F.lit("order").alias("id_kind"), "tenant_key", decode_serial("order_id").alias("id_index"))
    taken = audited.select(*KEYS, "id_index").unionByName(named).groupBy(*KEYS).agg(F.max("id_index").alias("last"))
    placed = sequential_index(audited.where("malformed").select(*KEYS, "id").distinct(), KEYS, ["id"], name="place")
    index = F.coalesce("last", F.lit(-1)) + 1 + F.col("place")
    return placed.join(taken, KEYS).select(*KEYS, F.col("id").alias("old_id"), encode_serial(index).alias("new_id"))


def _replaced(table: DataFrame, ids: DataFrame, kind: str, column: str) -> DataFrame:
    new = ids.where(F.col("id_kind") == kind).select("tenant_key", F.col("old_id").alias(column), "new_id")
    changed = table.join(new, ["tenant_key", column], "left").withColumn(column, F.coalesce("new_id", column))
    return changed.select(*table.columns)


def renumber_ids(spark: SparkSession, order_tb: DataFrame, shipment_tb: DataFrame, root: str, version: int) -> DataFrame:
    """Write both tables with new ids as ``version`` under ``root``; return one row per replaced id.

    The replaced ids are stored beside the tables, since receipt files hold the
    old ones; ``shipments`` counts the shipments that name a renumbered order.
    A version exists for readers (``read_renumbered``) only once its number is
    committed, after both tables are complete, so they change together or not at
    all.  A tenant without enough free ids stops the run before either is written.
    """
    path = f"{root.rstrip('/')}/{version:09d}"
    orders = replacement_ids(order_tb, shipment_tb)
    named = shipment_tb.groupBy("tenant_key", F.col("order_id").alias("old_id")).agg(F.count("*").alias("n"))
    count = F.when(F.col("id_kind") == "order", F.coalesce("n", F.lit(0)))
    ids = orders.join(named, ["tenant_key", "old_id"], "left").select(*KEYS, "old_id", "new_id", count.alias("shipments"))
    ids.write.mode("overwrite").parquet(f"{path}/ids")
    ids = spark.read.schema(ids.schema).parquet(f"{path}/ids")
    full = ids.where("new_id is null").first()
    if full:
        raise ValueError(f"{ID_EXHAUSTED}: tenant {full.tenant_key} has too few free {full.id_kind} ids")
    _replaced(order_tb, ids, "order", "order_id").write.mode("overwrite").parquet(f"{path}/order_tb")
    shipments = _replaced(_replaced(shipment_tb, ids, "order", "order_id"), ids, "shipment", "shipment_id")
    shipments.write.mode("overwrite").parquet(f"{path}/shipment_tb")
    spark.createDataFrame([(version,)], COMMITTED).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/committed")
    return ids


def read_renumbered(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The order table and the shipment table of the last committed version under ``root``."""
    root = root.rstrip("/")
    version = spark.read.schema(COMMITTED).parquet(f"{root}/committed").agg(F.max("version")).first()[0]
    return tuple(spark.read.parquet(f"{root}/{version:09d}/{name}") for name in ("order_tb", "shipment_tb"))


def renumber_legacy_ids(spark: SparkSession, base: str) -> DataFrame:
    """Renumber a copy of both tables; one row per id that was malformed."""
    t = Tables(spark, base)
    return renumber_ids(spark, t.order_tb, t.shipment_tb, scratch_path(spark, "renumbered"), 1)
