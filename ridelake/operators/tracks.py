"""Ordered-sequence operators for vehicle tracks and poll series.

A vehicle's (or a line's) history can be arbitrarily long, and one key can
carry a large share of all rows.  Ordering windows are therefore never
partitioned by the key alone: they run per key *and UTC day*, which bounds a
window partition by what one key can produce in a day, and the day
boundaries are stitched through a small per-(key, day) table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import haversine_m, utc_date
from ridelake.operators.selection import first_per_group, join_null_safe


def track_points(track_elements: DataFrame) -> DataFrame:
    """One point per distinct (p, ta): the copy with the smallest cl, then (py, px).

    Input holds vehicle elements already filtered to valid vehicle, time and
    coordinates.  Output columns: p, ta, cl, py, px.
    """
    order = [F.col("cl").asc_nulls_last(), F.col("py").asc(), F.col("px").asc()]
    return first_per_group(track_elements.select("p", "ta", "cl", "py", "px"), ["p", "ta"], order)


def consecutive_pairs(
    df: DataFrame,
    keys: list[str],
    ts: str,
    tiebreak: list[str] | None = None,
    payload: list[str] | None = None,
) -> DataFrame:
    """Each row with its predecessor in ``keys`` order by (ts, *tiebreak), over the whole history.

    Adds ``prev`` (a struct of ts, tiebreak and payload columns of the
    previous row, null for a key's first row) and ``day`` (UTC date of ts).
    (ts, *tiebreak) must be unique within a key.
    """
    tiebreak = tiebreak or []
    payload = payload or []
    carried = [ts] + tiebreak + [c for c in payload if c not in tiebreak]
    rec = F.struct(*[F.col(c) for c in carried])
    base = df.withColumn("day", utc_date(ts))
    w = Window.partitionBy(*keys, "day").orderBy(*[F.col(c).asc_nulls_last() for c in [ts] + tiebreak])
    local = base.withColumn("prev", F.lag(rec).over(w)).withColumn("_last", F.lead(F.col(ts)).over(w).isNull())

    # One row per (key, day): its last record, then the previous day's last record.
    lasts = local.where("_last").select(*keys, "day", rec.alias("_rec"))
    by_day = Window.partitionBy(*keys).orderBy("day")
    carried_in = lasts.select(*keys, "day", F.lag("_rec").over(by_day).alias("_carried"))

    firsts = join_null_safe(local.where(F.col("prev").isNull()), carried_in, keys + ["day"], "left")
    firsts = firsts.withColumn("prev", F.col("_carried")).drop("_carried")
    rest = local.where(F.col("prev").isNotNull())
    return rest.unionByName(firsts).drop("_last")


def with_segment_metrics(pairs: DataFrame) -> DataFrame:
    """Adds metres, seconds and km/h between each point and its predecessor."""
    metres = haversine_m(F.col("prev.py"), F.col("prev.px"), F.col("py"), F.col("px"))
    seconds = (F.unix_micros("ta") - F.unix_micros("prev.ta")) / F.lit(1e6)
    return (
        pairs.withColumn("metres", metres)
        .withColumn("seconds", seconds)
        .withColumn("kmh", F.col("metres") / F.col("seconds") * F.lit(3.6))
    )


def session_starts(pairs: DataFrame, keys: list[str], ts: str, gap_s: float, change: str | None = None) -> DataFrame:
    """Assign each row the start time of its gap-separated session.

    A session starts at a key's first row and wherever the time since the
    previous row exceeds ``gap_s`` or the column ``change`` differs from the previous
    row's.  The start is found within the (key, day)
    window, or carried from earlier days through the per-day table.
    """
    gap = (F.unix_micros(ts) - F.unix_micros(F.col("prev")[ts])) / F.lit(1e6)
    breaks = F.col("prev").isNull() | (gap > F.lit(gap_s))
    if change:
        breaks |= ~F.col("prev")[change].eqNullSafe(F.col(change))
    flagged = pairs.withColumn("_start", breaks)
    start_ts: Column = F.when(F.col("_start"), F.col(ts))
    w = Window.partitionBy(*keys, "day").orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = flagged.withColumn("_local_start", F.last(start_ts, ignorenulls=True).over(w))
    per_day = flagged.groupBy(*keys, "day").agg(F.max(start_ts).alias("_day_start"))
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.select(*keys, "day", F.last("_day_start", ignorenulls=True).over(earlier).alias("_carried"))
    joined = join_null_safe(local, carry, keys + ["day"], "left")
    return joined.withColumn("session_start", F.coalesce("_local_start", "_carried")).drop(
        "_start", "_local_start", "_carried"
    )
