"""Silver layer: one day's raw snapshots flattened, typed and dated.

Each builder is a pure DataFrame function of the raw table; each ``*_job``
writes its result into the lake, replacing only the dates it rebuilt, and
returns those dates read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake import schemas
from ridelake.functions import line_code, utc_date
from ridelake.operators.flatten import on_day, stop_elements, vehicle_elements
from ridelake.operators.selection import latest_snapshot_rows
from ridelake.sinks.lake import lake_for, read_dates, write_dates
from ridelake.sources import tables


def _select(df: DataFrame, schema) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])


def build_silver_lines(route_lines: DataFrame, day: dt.date | None = None, latest_only: bool = False) -> DataFrame:
    """The day's line records (every day when ``day`` is None), fields unchanged.

    With ``latest_only`` only the rows of the day's latest search snapshot stay.
    """
    df = on_day(route_lines, day).withColumn("date", utc_date("snapshot_ts"))
    if latest_only:
        df = latest_snapshot_rows(df, ["date"])
    return _select(df, schemas.SILVER_LINES)


def build_silver_stops(stop_lists: DataFrame, day: dt.date | None = None, latest_only: bool = False) -> DataFrame:
    """One row per listed stop of the day's stop snapshots.

    With ``latest_only`` each line keeps only its latest snapshot of the day.
    """
    df = on_day(stop_lists, day)
    if latest_only:
        df = df.withColumn("_date", utc_date("snapshot_ts")).withColumn("_cl", line_code("cl"))
        df = latest_snapshot_rows(df, ["_date", "_cl"]).drop("_date", "_cl")
    return _select(stop_elements(df), schemas.SILVER_STOPS)


def build_silver_positions(position_polls: DataFrame, day: dt.date | None = None) -> DataFrame:
    """One typed row per reported vehicle of the day's polls; ``date`` is the fetch date."""
    return _select(vehicle_elements(on_day(position_polls, day)), schemas.SILVER_POSITIONS)


def snapshot_dates(df: DataFrame, ts_col: str = "snapshot_ts") -> list[dt.date]:
    """Distinct UTC dates of ``ts_col``: a tiny list, one entry per day of data."""
    return sorted(r[0] for r in df.select(utc_date(ts_col).alias("d")).distinct().collect() if r[0] is not None)


class Lake:
    """Paths of the stored tables built from one input root."""

    def __init__(self, spark: SparkSession, input_root: str, lake_root: str | None = None):
        self.spark = spark
        self.input_root = input_root
        self.root = lake_root or lake_for(spark, input_root)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    @property
    def silver_lines(self) -> str:
        return self.path("silver/lines")

    @property
    def silver_stops(self) -> str:
        return self.path("silver/stops")

    @property
    def silver_positions(self) -> str:
        return self.path("silver/positions")

    @property
    def gold(self) -> str:
        return self.path("gold/positions")


def _replace(df: DataFrame, path: str, day: dt.date | None) -> list[dt.date]:
    """Write ``df`` over ``path``: one day (cleared if empty) or every day it holds."""
    return write_dates(df, path, [day] if day is not None else None)


def silver_lines_job(lake: Lake, day: dt.date | None = None, latest_only: bool = False) -> DataFrame:
    raw = tables.route_lines(lake.spark, lake.input_root)
    days = _replace(build_silver_lines(raw, day, latest_only), lake.silver_lines, day)
    return read_dates(lake.spark, lake.silver_lines, schemas.SILVER_LINES, days)


def silver_stops_job(lake: Lake, day: dt.date | None = None, latest_only: bool = False) -> DataFrame:
    raw = tables.stop_lists(lake.spark, lake.input_root)
    days = _replace(build_silver_stops(raw, day, latest_only), lake.silver_stops, day)
    return read_dates(lake.spark, lake.silver_stops, schemas.SILVER_STOPS, days)


def silver_positions_job(lake: Lake, day: dt.date | None = None) -> DataFrame:
    raw = tables.position_polls(lake.spark, lake.input_root)
    days = _replace(build_silver_positions(raw, day), lake.silver_positions, day)
    return read_dates(lake.spark, lake.silver_positions, schemas.SILVER_POSITIONS, days)


def silver_lines(spark: SparkSession, input_root: str) -> DataFrame:
    """Silver lines rebuilt for every fetch date of the input, all rows kept."""
    return silver_lines_job(Lake(spark, input_root))


def silver_stops(spark: SparkSession, input_root: str) -> DataFrame:
    """Silver stops rebuilt for every fetch date of the input."""
    return silver_stops_job(Lake(spark, input_root))


def silver_positions(spark: SparkSession, input_root: str) -> DataFrame:
    """Silver positions rebuilt for every fetch date of the input."""
    return silver_positions_job(Lake(spark, input_root))


# DuckDB statements stating what the silver tables hold, over the raw tables
# registered as views.  Used by the test-suite as an independent check.
LINE_CODE_SQL = r"TRY_CAST(NULLIF(regexp_extract({c}, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT)"
CAPTURE_TIME_SQL = (
    r"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
    r"THEN TRY_CAST(try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AT TIME ZONE 'UTC' END"
)
UTC_DATE_SQL = "CAST(timezone('UTC', {c}) AS DATE)"

SILVER_LINES_SQL = f"""
SELECT cl, lc, lt, sl, tl, tp, ts, {UTC_DATE_SQL.format(c='snapshot_ts')} AS date, snapshot_ts
FROM route_lines
"""

SILVER_STOPS_SQL = f"""
SELECT {LINE_CODE_SQL.format(c='cl')} AS cl, e.cp, e.np, e.ed, e.py, e.px,
       {UTC_DATE_SQL.format(c='snapshot_ts')} AS date, snapshot_ts
FROM (SELECT cl, snapshot_ts, unnest(paradas) AS e FROM stop_lists)
"""

SILVER_POSITIONS_SQL = f"""
SELECT {LINE_CODE_SQL.format(c='cl')} AS cl, hr, e.p, e.a, {CAPTURE_TIME_SQL.format(c='e.ta')} AS ta,
       e.py, e.px, {UTC_DATE_SQL.format(c='snapshot_ts')} AS date, snapshot_ts
FROM (SELECT cl, hr, snapshot_ts, unnest(vs) AS e FROM position_polls)
"""
