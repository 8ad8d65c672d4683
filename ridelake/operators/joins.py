"""Join helpers: broadcasting only sides whose size has been measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension rows we are willing to ship to every executor.  A silver stop row
# is about 150 bytes, so this bounds a broadcast side near 300 MB.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The count is taken on the (small, already filtered) dimension itself, so
    the bound is proven rather than estimated.  Above the bound the join is
    left to a shuffle join, where adaptive execution splits skewed keys.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
