"""Per-tenant id counters kept in the tables themselves.

The next id of a tenant follows from the greatest stored id (binary text
order) decoded to its index.  A greatest id that is not one upper-case letter
plus nine digits stops numbering for that tenant (EAI-4002); running past
``Z999999999`` is EAI-4003.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderweave.functions.serial import capacity, decode_serial, encode_serial, is_serial
from orderweave.operators.ordering import running_total, sequential_index, value_range

ID_ISSUE = "EAI-4002"
ID_EXHAUSTED = "EAI-4003"


def with_next_index(maxima: DataFrame) -> DataFrame:
    """Decode ``max_id`` (may be null) into the next free index or an error code."""
    max_index = decode_serial("max_id")
    next_index = F.when(F.col("max_id").isNull(), F.lit(0).cast("bigint")).otherwise(max_index + 1)
    error = F.when(F.col("max_id").isNotNull() & ~is_serial("max_id"), F.lit(ID_ISSUE)).when(
        next_index >= F.lit(capacity()), F.lit(ID_EXHAUSTED)
    )
    return maxima.select(
        "*",
        max_index.alias("max_index"),
        F.when(error.isNull(), next_index).alias("next_index"),
        error.alias("error_code"),
    )


def counters_for(keys: DataFrame, table: DataFrame, id_column: str) -> DataFrame:
    """Next free index of ``table`` for every tenant in ``keys`` (0 when it has no ids yet)."""
    maxima = table.groupBy("tenant_key").agg(F.max(id_column).alias("max_id"))
    return with_next_index(keys.select("tenant_key").distinct().join(maxima, "tenant_key", "left"))


def next_serial(tenants: DataFrame, table: DataFrame, id_column: str, id_kind: str) -> DataFrame:
    """One row per tenant of ``tenants`` with the next free id of ``table``."""
    maxima = table.groupBy("tenant_key").agg(F.max(id_column).alias("max_id"))
    per_tenant = with_next_index(tenants.select("tenant_key").join(maxima, "tenant_key", "left"))
    return per_tenant.select(
        "tenant_key",
        F.lit(id_kind).alias("id_kind"),
        "max_id",
        "max_index",
        encode_serial("next_index").alias("next_id"),
        F.when(F.col("next_index").isNotNull(), F.lit(capacity()) - F.col("next_index")).alias("remaining"),
        "error_code",
    )


def id_blocks(
    sizes: DataFrame, starts: DataFrame, unit_order: list, unit: str = "msg_id", group_col: str = "tenant_key"
) -> DataFrame:
    """The block of ids each unit takes: unit, tenant, ``first_index`` and ``rows``.

    ``sizes`` has one row per unit with the number of its ``rows``.  A unit (a
    message) takes one consecutive block; blocks follow ``unit_order``
    (constant within a unit, such as the message's start time and id) from the
    tenant's ``next_index`` in ``starts`` on.  Only this table, one row per unit,
    is ordered across a tenant, by ``running_total``.  Units of tenants with no
    start (a malformed counter) get no block.
    """
    usable = starts.where(F.col("next_index").isNotNull()).select(group_col, "next_index")
    placed = running_total(sizes, [group_col], [*unit_order, unit], "rows", name="_before").join(usable, group_col)
    return placed.select(unit, group_col, (F.col("next_index") + F.col("_before")).alias("first_index"), "rows")


def assign_ids(rows: DataFrame, blocks: DataFrame, row_order: list, id_column: str, unit: str = "msg_id") -> DataFrame:
    """Number ``rows`` inside the blocks of ``id_blocks``, in ``row_order``.

    Rows keep their partitioning by unit and are numbered inside their unit, so
    they are never reshuffled for numbering.  Rows of units without a block are
    dropped, and rows past the id space get a null id.
    """
    in_unit = Window.partitionBy(unit).orderBy(*row_order)
    positioned = rows.withColumn("_pos", F.row_number().over(in_unit) - 1)
    numbered = positioned.join(blocks.select(unit, F.col("first_index").alias("_first")), unit, "inner")
    return numbered.withColumn(id_column, encode_serial(F.col("_first") + F.col("_pos"))).drop("_pos", "_first")


def repeated_ids(blocks: DataFrame, table: DataFrame, id_column: str, unit: str = "msg_id") -> DataFrame:
    """``conflicts`` per unit: how many ids of its block ``table`` already holds for its tenant.

    Stored ids below a tenant's smallest new one are left out first; where the
    counters follow the table nothing is left to compare.
    """
    lowest = blocks.groupBy("tenant_key").agg(F.min("first_index").alias("_lowest"))
    stored = table.select("tenant_key", decode_serial(id_column).alias("_index")).join(lowest, "tenant_key")
    stored = stored.where(F.col("_index") >= F.col("_lowest")).select("tenant_key", "_index").distinct()
    last = F.col("first_index") + F.col("rows") - 1
    taken = blocks.select(unit, "tenant_key", F.explode(F.sequence("first_index", last)).alias("_index"))
    return taken.join(stored, ["tenant_key", "_index"]).groupBy(unit).agg(F.count(F.lit(1)).alias("conflicts"))


def audit_serial_ids(order_tb: DataFrame, shipment_tb: DataFrame) -> DataFrame:
    """Every stored order and shipment id with its index, or flagged malformed."""
    ids = order_tb.select(F.lit("order").alias("id_kind"), "tenant_key", F.col("order_id").alias("id")).unionByName(
        shipment_tb.select(F.lit("shipment").alias("id_kind"), "tenant_key", F.col("shipment_id").alias("id"))
    )
    return ids.select("id_kind", "tenant_key", "id", decode_serial("id").alias("id_index"), (~is_serial("id")).alias("malformed"))


def id_gaps(audited: DataFrame) -> DataFrame:
    """Gaps between neighbouring well-formed indexes per (id_kind, tenant_key).

    The ids are shuffled once, by tenant and range of indexes, and each is
    compared with the one before it.  So that gaps across the border of a range
    are found too, every range also gets the last id of the range before it.
    Only the ranges, far fewer than the ids, are ranked for that, so no tenant's
    ids meet in one task.  Ids without a tenant have no neighbours.
    """
    keys = ["id_kind", "tenant_key"]
    ids = audited.where(~F.col("malformed") & F.col("id_kind").isNotNull() & F.col("tenant_key").isNotNull())
    ids = ids.select(*keys, "id_index", value_range(ids, F.col("id_index")).alias("range"))

    ranges = ids.groupBy(*keys, "range").agg(F.max("id_index").alias("last"))
    ranked = sequential_index(ranges, keys, ["last"], name="k")
    # the last id of range k goes to range k + 1
    none, k = F.lit(None).cast("bigint"), F.col("k")
    sides = F.stack(F.lit(2), k + 1, F.col("last"), none, k, none, F.col("range")).alias("k", "id_index", "range")
    carried = ranked.select(*keys, sides).groupBy(*keys, "k").agg(F.max("id_index").alias("id_index"), F.max("range").alias("range"))
    carried = carried.where(F.col("id_index").isNotNull() & F.col("range").isNotNull()).drop("k")

    before = F.lag("id_index").over(Window.partitionBy(*keys, "range").orderBy("id_index"))
    missing = F.col("id_index") - F.col("before") - 1
    return ids.unionByName(carried).withColumn("before", before).where(missing > 0).select(
        *keys, encode_serial("before").alias("gap_after_id"), encode_serial("id_index").alias("next_id"), missing.alias("missing")
    )
