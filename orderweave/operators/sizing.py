"""Broadcast only what is proven small.

A dimension such as the tenants table is small by nature, but nothing in the
data guarantees it.  ``broadcast_if_small`` counts at most ``max_rows + 1``
rows (a cheap, limit-bounded job) and hints a broadcast only when the table
fits; otherwise the join stays a shuffle join and adaptive execution decides
at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSION_ROWS = 100_000


def fits(df: DataFrame, max_rows: int = DIMENSION_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DIMENSION_ROWS) -> tuple[DataFrame, bool]:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows, and whether it does."""
    small = fits(df, max_rows)
    return (F.broadcast(df) if small else df), small
