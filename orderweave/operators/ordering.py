"""Consecutive numbering within groups without moving a group into one task.

``row_number`` over a window partitioned by the group sends each whole group
to one task, so a tenant holding a third of all rows would be numbered by a
single core.  Here every group is cut into ranges of the first order column,
and each range is numbered by itself.  A small table of row counts per group
and range turns into offsets with a running sum; offset plus place within the
range gives the index.

The range of a row follows from its stored values alone: ten-thousand ids or
a thousand numbers wide, or one hour.  Whatever Spark does with the rows (prune columns,
coalesce partitions, run a task again), the counts and the places agree.

``running_total`` uses the same layout for a running sum of a value column
(the sizes of messages, to give each message its block of ids).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

TEXT_PREFIX = 6  # of ids with one letter and nine digits
NUMBERS = 1024


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def value_range(df: DataFrame, order: Column) -> Column:
    """The range that a value of the first order column falls into; ranges sort like the values."""
    kind = df.select(order).schema[0].dataType
    if isinstance(kind, StringType):
        return F.substring(order, 1, TEXT_PREFIX)
    if isinstance(kind, IntegralType):
        return F.floor(order / NUMBERS)
    return F.struct(F.to_date(order).alias("day"), F.hour(order).alias("hour"))


def _with_offsets(
    df: DataFrame, group_cols: list[str], order: list[Column], size: Column, place: Column, name: str, partitions: int | None
) -> DataFrame:
    """Add ``name``: ``place`` within the row's range plus the ``size`` of the ranges before it."""
    tagged = df.withColumn("_ow_range", value_range(df, order[0]))
    totals = tagged.groupBy(*group_cols, "_ow_range").agg(size.alias("_ow_n"))
    running = Window.partitionBy(*group_cols).orderBy("_ow_range")
    offsets = totals.select(
        *[F.col(g).alias(f"_ow_g_{i}") for i, g in enumerate(group_cols)],
        F.col("_ow_range").alias("_ow_of"),
        (F.sum("_ow_n").over(running) - F.col("_ow_n")).alias("_ow_before"),
    )
    if partitions:
        tagged = tagged.repartition(partitions, *group_cols, "_ow_range")
    local = tagged.withColumn("_ow_place", place)
    cond = local["_ow_range"].eqNullSafe(offsets["_ow_of"])
    for i, g in enumerate(group_cols):
        cond = cond & local[g].eqNullSafe(offsets[f"_ow_g_{i}"])
    joined = local.join(offsets, cond, "inner")
    return joined.select(*[local[c] for c in df.columns], (F.col("_ow_before") + F.col("_ow_place")).alias(name))


def sequential_index(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    name: str = "idx",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its group in ``order_cols`` order."""
    group_cols, order = list(group_cols), _cols(order_cols)
    place = F.row_number().over(Window.partitionBy(*group_cols, "_ow_range").orderBy(*order)) - 1
    return _with_offsets(df, group_cols, order, F.count(F.lit(1)), place, name, partitions)


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    value_col: str,
    name: str = "before",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``value_col`` over the rows before each row of its group, in ``order_cols`` order."""
    group_cols, order = list(group_cols), _cols(order_cols)
    earlier = Window.partitionBy(*group_cols, "_ow_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    place = F.coalesce(F.sum(value_col).over(earlier), F.lit(0))
    return _with_offsets(df, group_cols, order, F.sum(value_col), place, name, partitions)
