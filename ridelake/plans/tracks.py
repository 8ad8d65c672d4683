"""Vehicle track reports: speeds, jumps, daily distance, sessions and line switches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions import is_valid_capture_time, utc_date, utc_hour
from ridelake.operators.tracks import consecutive_pairs, track_points, with_segment_metrics
from ridelake.plans.fleet import ELEMENTS_SQL, TRACK_ELEMENTS_SQL, VALID_TA_SQL, elements, track_elements


def points(spark: SparkSession, input_root: str) -> DataFrame:
    """Distinct track points (p, ta, cl, py, px) of the whole history."""
    return track_points(track_elements(spark, input_root))


def _segments(spark: SparkSession, input_root: str, pts: DataFrame | None = None) -> DataFrame:
    pts = pts if pts is not None else points(spark, input_root)
    pairs = consecutive_pairs(pts, ["p"], "ta", payload=["py", "px", "cl"])
    return with_segment_metrics(pairs.where(F.col("prev").isNotNull()))


def _speed_rows(segments: DataFrame) -> DataFrame:
    return segments.select(
        "p", F.col("prev.ta").alias("ta_from"), F.col("ta").alias("ta_to"), "metres", "seconds", "kmh"
    )


def vehicle_speed_between_pings(spark: SparkSession, input_root: str) -> DataFrame:
    """Speed of each vehicle between consecutive distinct pings."""
    return _speed_rows(_segments(spark, input_root))


def jumps_over(spark: SparkSession, input_root: str, limit_kmh: float = 120.0) -> DataFrame:
    """Consecutive pings implying more than ``limit_kmh``."""
    return _speed_rows(_segments(spark, input_root).where(F.col("kmh") > F.lit(limit_kmh)))


def gps_jump_detection(spark: SparkSession, input_root: str) -> DataFrame:
    return jumps_over(spark, input_root)


def daily_distance(spark: SparkSession, input_root: str, limit_kmh: float = 120.0) -> DataFrame:
    """Kilometres per vehicle and UTC capture date, skipping impossible jumps."""
    base = points(spark, input_root)
    pts = base.withColumn("date", utc_date("ta"))
    segs = _segments(spark, input_root, base).where(
        (F.col("kmh") <= F.lit(limit_kmh)) & (utc_date(F.col("prev.ta")) == utc_date("ta"))
    )
    seg_agg = segs.groupBy(utc_date("ta").alias("date"), "p").agg(
        F.sum("metres").alias("m"), F.count(F.lit(1)).alias("segments")
    )
    pt_agg = pts.groupBy("date", "p").agg(F.count(F.lit(1)).alias("points"))
    out = pt_agg.join(seg_agg, ["date", "p"], "left")
    return out.select(
        "date",
        "p",
        (F.coalesce("m", F.lit(0.0)) / 1000).alias("km"),
        F.coalesce("segments", F.lit(0)).cast("bigint").alias("segments"),
        "points",
    )


def vehicle_daily_distance(spark: SparkSession, input_root: str) -> DataFrame:
    return daily_distance(spark, input_root)


def service_sessions(pts: DataFrame, gap_s: float = 1800.0) -> DataFrame:
    """Gap-separated sessions of each vehicle: start, end, points and distinct lines.

    Points are first gathered into the sessions of one vehicle and UTC day, in one pass; only
    these few rows are then put together across days.
    """

    def starts(first: str, keys: list[str]) -> Column:
        """Start of the session that a row belongs to; rows begin at ``first``, the row before ended at ``_before``."""
        w = Window.partitionBy(*keys).orderBy(first)
        gap = (F.unix_micros(first) - F.unix_micros(F.col("_before"))) / F.lit(1e6)
        start = F.when(F.col("_before").isNull() | (gap > F.lit(gap_s)), F.col(first))
        return F.last(start, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    day = pts.select("p", "ta", "cl", utc_date("ta").alias("day"))
    day = day.withColumn("_before", F.lag("ta").over(Window.partitionBy("p", "day").orderBy("ta")))
    parts = day.withColumn("start", starts("ta", ["p", "day"])).groupBy("p", "day", "start").agg(
        F.max("ta").alias("end"), F.count(F.lit(1)).alias("pings"), F.collect_set("cl").alias("lines")
    )
    parts = parts.withColumn("_before", F.lag("end").over(Window.partitionBy("p").orderBy("start")))
    return parts.withColumn("session_start", starts("start", ["p"])).groupBy("p", "session_start").agg(
        F.max("end").alias("session_end"), F.sum("pings").alias("pings"),
        F.size(F.array_distinct(F.flatten(F.collect_list("lines")))).cast("bigint").alias("lines"),
    )


def vehicle_service_sessions(spark: SparkSession, input_root: str) -> DataFrame:
    """Each vehicle's service sessions, split at silences over 30 minutes."""
    return service_sessions(points(spark, input_root))


def vehicle_direction_switches(spark: SparkSession, input_root: str) -> DataFrame:
    """How often each vehicle changes line within a UTC capture day."""
    e = elements(spark, input_root)
    pings = (
        e.where(F.col("p").isNotNull() & F.col("cl").isNotNull() & is_valid_capture_time("ta"))
        .select("p", "ta", "cl")
        .distinct()
        .withColumn("date", utc_date("ta"))
    )
    w = Window.partitionBy("date", "p").orderBy("ta", "cl")
    marked = pings.withColumn("_switch", (F.lag("cl").over(w) != F.col("cl")).cast("int"))
    return marked.groupBy("date", "p").agg(
        F.countDistinct("cl").alias("lines"),
        F.coalesce(F.sum("_switch"), F.lit(0)).cast("bigint").alias("switches"),
        F.count(F.lit(1)).alias("pings"),
    )


GRID_DEGREES = 0.01


def ping_heatmap_hourly(spark: SparkSession, input_root: str) -> DataFrame:
    """Distinct pings and vehicles per 0.01-degree cell and UTC capture hour."""
    pts = points(spark, input_root)
    cells = pts.select(
        utc_hour("ta").alias("hour"),
        F.floor(F.col("py") / GRID_DEGREES).cast("bigint").alias("cell_lat"),
        F.floor(F.col("px") / GRID_DEGREES).cast("bigint").alias("cell_lon"),
        "p",
    )
    return cells.groupBy("hour", "cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("pings"), F.countDistinct("p").alias("vehicles")
    )


# ---------------------------------------------------------------------------
# DuckDB statements.

HAVERSINE_SQL = (
    "(2 * 6371008.8 * asin(sqrt(CASE WHEN {h} > 1 THEN 1 ELSE {h} END)))".replace(
        "{h}",
        "(pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        "cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))",
    )
)

POINTS_SQL = f"""
SELECT p, ta, cl, py, px FROM (
  SELECT *, row_number() OVER (PARTITION BY p, ta ORDER BY cl NULLS LAST, py, px) AS rn FROM ({TRACK_ELEMENTS_SQL}))
WHERE rn = 1
"""

SEGMENTS_SQL = f"""
SELECT p, ta_from, ta_to, metres, seconds, metres / seconds * 3.6 AS kmh FROM (
  SELECT p, lag(ta) OVER w AS ta_from, ta AS ta_to,
         {HAVERSINE_SQL.format(lat1='lag(py) OVER w', lon1='lag(px) OVER w', lat2='py', lon2='px')} AS metres,
         (epoch_us(ta) - epoch_us(lag(ta) OVER w)) / 1e6 AS seconds
  FROM ({POINTS_SQL}) WINDOW w AS (PARTITION BY p ORDER BY ta))
WHERE ta_from IS NOT NULL
"""

VEHICLE_SPEED_BETWEEN_PINGS_SQL = SEGMENTS_SQL

GPS_JUMP_DETECTION_SQL = f"SELECT * FROM ({SEGMENTS_SQL}) WHERE kmh > 120"

VEHICLE_DAILY_DISTANCE_SQL = f"""
WITH pts AS (SELECT CAST(timezone('UTC', ta) AS DATE) AS date, p FROM ({POINTS_SQL})),
pa AS (SELECT date, p, count(*) AS points FROM pts GROUP BY ALL),
sg AS (SELECT CAST(timezone('UTC', ta_to) AS DATE) AS date, p, sum(metres) AS m, count(*) AS segments
       FROM ({SEGMENTS_SQL})
       WHERE kmh <= 120 AND CAST(timezone('UTC', ta_to) AS DATE) = CAST(timezone('UTC', ta_from) AS DATE)
       GROUP BY ALL)
SELECT pa.date, pa.p, coalesce(sg.m, 0) / 1000 AS km, CAST(coalesce(sg.segments, 0) AS BIGINT) AS segments,
       CAST(pa.points AS BIGINT) AS points
FROM pa LEFT JOIN sg ON pa.date = sg.date AND pa.p = sg.p
"""

VEHICLE_SERVICE_SESSIONS_SQL = f"""
WITH s AS (
  SELECT *, sum(CASE WHEN prev_ta IS NULL OR (epoch_us(ta) - epoch_us(prev_ta)) / 1e6 > 1800 THEN 1 ELSE 0 END)
              OVER (PARTITION BY p ORDER BY ta) AS sid
  FROM (SELECT *, lag(ta) OVER (PARTITION BY p ORDER BY ta) AS prev_ta FROM ({POINTS_SQL})))
SELECT p, min(ta) AS session_start, max(ta) AS session_end, count(*) AS pings, count(DISTINCT cl) AS lines
FROM s GROUP BY p, sid
"""

VEHICLE_DIRECTION_SWITCHES_SQL = f"""
WITH pg AS (SELECT DISTINCT p, ta, cl FROM ({ELEMENTS_SQL}) WHERE p IS NOT NULL AND cl IS NOT NULL AND {VALID_TA_SQL}),
d AS (SELECT CAST(timezone('UTC', ta) AS DATE) AS date, p, ta, cl FROM pg),
m AS (SELECT *, CASE WHEN lag(cl) OVER (PARTITION BY date, p ORDER BY ta, cl) <> cl THEN 1 ELSE 0 END AS sw FROM d)
SELECT date, p, count(DISTINCT cl) AS lines, CAST(sum(sw) AS BIGINT) AS switches, count(*) AS pings FROM m GROUP BY date, p
"""

PING_HEATMAP_HOURLY_SQL = f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', ta))) AS hour,
       CAST(floor(py / 0.01) AS BIGINT) AS cell_lat, CAST(floor(px / 0.01) AS BIGINT) AS cell_lon,
       count(*) AS pings, count(DISTINCT p) AS vehicles
FROM ({POINTS_SQL}) GROUP BY ALL
"""
