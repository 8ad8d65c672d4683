"""Flattening of the nested feed replies into one row per list element."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import capture_time, line_code, utc_date


def on_day(df: DataFrame, day: dt.date | None, ts_col: str = "snapshot_ts") -> DataFrame:
    """Rows whose ``ts_col`` falls on UTC ``day`` (all rows when day is None).

    Expressed as a half-open range on the raw timestamp so that the filter is
    pushed into the Parquet scan and prunes row groups.
    """
    if day is None:
        return df
    start = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    return df.where((F.col(ts_col) >= F.lit(start)) & (F.col(ts_col) < F.lit(end)))


def vehicle_elements(polls: DataFrame, keep_text_cl: bool = False) -> DataFrame:
    """One row per ``vs`` element of every poll row, repeated rows included.

    Columns: snapshot_ts, date (UTC fetch date), cl (bigint), hr, p, a,
    ta_text, ta (parsed), py, px; plus ``cl_text`` when asked.  Rows with a
    null or empty ``vs`` give no element.
    """
    cols = [
        "snapshot_ts",
        utc_date("snapshot_ts").alias("date"),
        line_code("cl").alias("cl"),
        "hr",
    ]
    if keep_text_cl:
        cols.append(F.col("cl").alias("cl_text"))
    flat = polls.select(*cols, F.inline("vs"))
    return flat.withColumnRenamed("ta", "ta_text").withColumn("ta", capture_time("ta_text"))


def stop_elements(stops: DataFrame, key: str = "cl") -> DataFrame:
    """One row per ``paradas`` element: snapshot_ts, date, <key> (bigint), cp, np, ed, py, px, pos.

    ``pos`` is the element's 0-based position in its list.
    """
    return stops.select(
        "snapshot_ts",
        utc_date("snapshot_ts").alias("date"),
        line_code(key).alias(key),
        F.posexplode("paradas").alias("pos", "e"),
    ).select("snapshot_ts", "date", key, "e.cp", "e.np", "e.ed", "e.py", "e.px", "pos")
