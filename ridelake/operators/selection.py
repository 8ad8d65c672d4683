"""Row selection: latest snapshots, deterministic de-duplication, limits, search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_asc(cols: list[str]) -> list[Column]:
    """Ascending, nulls last, on every column: a total order for ties."""
    return [F.col(c).asc_nulls_last() for c in cols]


def first_per_group(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order``.

    A ranking window with ``row_number() == 1``; Spark plans it with a
    group-limit so each task keeps one candidate per key before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_snapshot_rows(df: DataFrame, keys: list[str], ts_col: str = "snapshot_ts") -> DataFrame:
    """Rows of the latest ``ts_col`` within each ``keys`` group.

    A null key is a group of its own.  Uses a max-per-group aggregate joined back, which pre-aggregates map-side,
    instead of a window that would gather a whole hot group in one task.
    """
    latest = df.groupBy(*keys).agg(F.max(ts_col).alias("_latest"))
    joined = join_null_safe(df, latest, keys)
    return joined.where(F.col(ts_col) == F.col("_latest")).drop("_latest")


def smallest_keys(df: DataFrame, key: str, n: int | None) -> DataFrame:
    """The ``n`` numerically smallest distinct values of ``key`` (all when n is None)."""
    distinct = df.select(key).where(F.col(key).isNotNull()).distinct()
    if n is None:
        return distinct
    return distinct.orderBy(key).limit(n)


def contains_ignoring_case(text: Column, term: str) -> Column:
    """True when ``text`` contains ``term`` in Unicode lower case; null text is false."""
    return F.coalesce(F.lower(text).contains(term.lower()), F.lit(False))


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; the keys appear once, from the left."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def union_snapshots(*frames: DataFrame) -> DataFrame:
    """UNION ALL of snapshot frames by column name; columns missing in one are null there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def sum_column(df: DataFrame, column: str) -> DataFrame:
    """Distributed sum of one column (partial sums per task, then one final sum)."""
    return df.agg(F.sum(column).alias(f"sum_{column}"))
