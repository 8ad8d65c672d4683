"""Reports on travelling: where to change lines, where buses crawl, and how long trips take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import line_code
from ridelake.operators.geo import near_pairs
from ridelake.operators.selection import latest_snapshot_rows
from ridelake.operators.tracks import consecutive_pairs, session_starts, track_points, with_segment_metrics
from ridelake.plans.fleet import TRACK_ELEMENTS_SQL, track_elements
from ridelake.plans.silver import LINE_CODE_SQL
from ridelake.plans.tracks import GRID_DEGREES, HAVERSINE_SQL, SEGMENTS_SQL, points
from ridelake.sinks.lake import cut_lineage
from ridelake.sources import tables

WALK_M = 200.0


def line_stops(stop_lists: DataFrame) -> DataFrame:
    """The stops (cl, cp, py, px) of each line's latest list; of a stop listed more than once the first."""
    lists = stop_lists.withColumn("cl", line_code("cl")).where("cl IS NOT NULL")
    listed = latest_snapshot_rows(lists, ["cl"]).select("cl", F.posexplode("paradas").alias("at", "stop"))
    known = listed.where("stop.cp IS NOT NULL AND stop.py IS NOT NULL AND stop.px IS NOT NULL")
    place = F.min(F.struct("at", "stop.py", "stop.px")).alias("place")
    return known.groupBy("cl", F.col("stop.cp").alias("cp")).agg(place).select("cl", "cp", "place.py", "place.px")


def transfers(stops: DataFrame, walk_m: float = WALK_M) -> DataFrame:
    """Pairs of lines with stops (cl, cp, py, px) within walking distance, their closest stops, and how many pairs of stops are close.

    Places are compared once, however many lines share them.  Only then do the lines of
    both ends meet, one close pair of places after the other, so the lines of a busy
    terminal are spread over as many tasks as it has close places, and counts are added up
    before they travel.
    """
    place = F.struct("cp", "py", "px")
    stops = cut_lineage(stops.withColumn("place", place))
    places = cut_lineage(stops.select("place", "py", "px").distinct())
    if places.isEmpty():
        return stops.sparkSession.createDataFrame([], "cl_a bigint, cl_b bigint, cp_a bigint, cp_b bigint, metres double, places bigint")
    close = cut_lineage(near_pairs(places, [], "place", walk_m))
    both = close.select(F.col("place1").alias("a"), F.col("place2").alias("b"), "metres")
    both = both.unionByName(close.select(F.col("place2").alias("a"), F.col("place1").alias("b"), "metres"))
    both = both.unionByName(places.select(F.col("place").alias("a"), F.col("place").alias("b"), F.lit(0.0).alias("metres")))
    lines = [stops.select(F.col("place").alias(x), F.col("cl").alias(f"cl_{x}")) for x in "ab"]
    met = both.join(lines[0], "a").join(lines[1], "b").where("cl_a < cl_b")
    best = F.min(F.struct("metres", F.col("a.cp").alias("cp_a"), F.col("b.cp").alias("cp_b"))).alias("best")
    pairs = met.groupBy("cl_a", "cl_b").agg(best, F.count(F.lit(1)).alias("places"))
    return pairs.select("cl_a", "cl_b", "best.cp_a", "best.cp_b", "best.metres", "places")


def line_transfers(spark: SparkSession, input_root: str) -> DataFrame:
    """Where passengers can change: every pair of lines with stops within walking distance."""
    return transfers(line_stops(tables.stop_lists(spark, input_root)))


# Longer silences between two pings say nothing about the way between them.
SEGMENT_S = 300
LIMIT_KMH = 120
FEED_UTC_OFFSET_H = -3


def congestion_by_hour(spark: SparkSession, input_root: str) -> DataFrame:
    """Travel speed per map cell and local hour of day, beside the cell's best hour; standing vehicles count."""
    pairs = consecutive_pairs(points(spark, input_root), ["p"], "ta", payload=["py", "px", "cl"])
    ways = with_segment_metrics(pairs.where("prev IS NOT NULL AND prev.cl = cl")).where(
        (F.col("seconds") <= SEGMENT_S) & (F.col("kmh") <= LIMIT_KMH)
    )
    hour = F.pmod(F.floor(F.unix_micros("prev.ta") / F.lit(3_600_000_000)) + FEED_UTC_OFFSET_H, F.lit(24)).cast("int")
    cell = [F.floor(F.col(f"prev.{c}") / GRID_DEGREES).cast("bigint").alias(name) for c, name in (("py", "cell_lat"), ("px", "cell_lon"))]
    speeds = ways.groupBy(*cell, hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("segments"), (F.sum("metres") / F.sum("seconds") * 3.6).alias("kmh")
    )
    speeds = cut_lineage(speeds)
    best = speeds.groupBy("cell_lat", "cell_lon").agg(F.max("kmh").alias("best_kmh"))
    return speeds.join(best, ["cell_lat", "cell_lon"]).select("cell_lat", "cell_lon", "hour", "segments", "kmh", "best_kmh")


TRIP_GAP_S = 1800.0


def trips(pts: DataFrame, gap_s: float = TRIP_GAP_S) -> DataFrame:
    """Trips of vehicles from their points (p, ta, cl): one for each stretch on one line without a silence over ``gap_s``.

    A trip is complete if the vehicle was seen at most ``gap_s`` before it and after it, on
    another line.  ``usual_seconds`` is the median time of its line's complete trips.
    """
    pairs = consecutive_pairs(pts, ["p"], "ta", payload=["cl"])
    tagged = session_starts(pairs, ["p"], "ta", gap_s, change="cl")
    runs = tagged.groupBy("p", F.col("session_start").alias("trip_start")).agg(
        F.min("cl").alias("cl"), F.max("ta").alias("trip_end"), F.count(F.lit(1)).alias("pings")
    )
    runs = cut_lineage(runs)
    after = consecutive_pairs(runs.select("p", "trip_start", "trip_end"), ["p"], "trip_start", payload=["trip_end"])
    near = cut_lineage(after.where((F.unix_micros("trip_start") - F.unix_micros("prev.trip_end")) / 1e6 <= gap_s))
    ends = near.select("p", "trip_start").unionByName(near.select("p", F.col("prev.trip_start").alias("trip_start")))
    seen = ends.groupBy("p", "trip_start").agg(F.count(F.lit(1)).alias("ends"))
    seconds = ((F.unix_micros("trip_end") - F.unix_micros("trip_start")) / F.lit(1_000_000)).cast("bigint")
    runs = runs.join(seen, ["p", "trip_start"], "left").withColumn("complete", F.coalesce(F.col("ends") == 2, F.lit(False))).withColumn("seconds", seconds)
    usual = runs.where("complete").groupBy("cl").agg(F.median("seconds").alias("usual_seconds"))
    return runs.join(usual, "cl", "left").select("p", "cl", "trip_start", "trip_end", "pings", "seconds", "complete", "usual_seconds")


def trip_log(spark: SparkSession, input_root: str) -> DataFrame:
    """When each vehicle ran each line, whether it was seen end to end, and how long that usually takes."""
    return trips(track_points(track_elements(spark, input_root).where("cl IS NOT NULL")))


# ---------------------------------------------------------------------------
# DuckDB statements.

_WALK_SQL = HAVERSINE_SQL.format(lat1="a.py", lon1="a.px", lat2="b.py", lon2="b.px")

LINE_TRANSFERS_SQL = f"""
WITH lists AS (SELECT DISTINCT {LINE_CODE_SQL.format(c='cl')} AS line, snapshot_ts, paradas FROM stop_lists),
latest AS (SELECT line, paradas FROM lists WHERE line IS NOT NULL QUALIFY rank() OVER (PARTITION BY line ORDER BY snapshot_ts DESC) = 1),
listed AS (SELECT line, unnest(paradas) AS s, generate_subscripts(paradas, 1) AS place FROM latest),
stops AS (
  SELECT line AS cl, s.cp AS cp, s.py AS py, s.px AS px FROM listed
  WHERE s.cp IS NOT NULL AND s.py IS NOT NULL AND s.px IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY line, s.cp ORDER BY place) = 1),
close AS (
  SELECT a.cl AS cl_a, b.cl AS cl_b, a.cp AS cp_a, b.cp AS cp_b, {_WALK_SQL} AS metres
  FROM stops a JOIN stops b ON a.cl < b.cl WHERE {_WALK_SQL} <= {WALK_M})
SELECT cl_a, cl_b, cp_a, cp_b, metres, places
FROM (SELECT *, count(*) OVER (PARTITION BY cl_a, cl_b) AS places,
             row_number() OVER (PARTITION BY cl_a, cl_b ORDER BY metres, cp_a, cp_b) AS n FROM close)
WHERE n = 1
"""

CONGESTION_BY_HOUR_SQL = f"""
WITH ways AS (
  SELECT *, lag(cl) OVER w AS from_cl, lag(py) OVER w AS from_py, lag(px) OVER w AS from_px
  FROM (SELECT p, ta, cl, py, px FROM (
          SELECT *, row_number() OVER (PARTITION BY p, ta ORDER BY cl NULLS LAST, py, px) AS rn FROM ({TRACK_ELEMENTS_SQL})) WHERE rn = 1)
  WINDOW w AS (PARTITION BY p ORDER BY ta)),
speeds AS (
  SELECT CAST(floor(from_py / 0.01) AS BIGINT) AS cell_lat, CAST(floor(from_px / 0.01) AS BIGINT) AS cell_lon,
         CAST((date_part('hour', timezone('UTC', ta_from)) + 21) % 24 AS INTEGER) AS hour,
         count(*) AS segments, 3.6 * sum(metres) / sum(seconds) AS kmh
  FROM ({SEGMENTS_SQL}) s JOIN ways ON s.p = ways.p AND s.ta_to = ways.ta
  WHERE cl = from_cl AND seconds <= {SEGMENT_S} AND kmh <= {LIMIT_KMH} GROUP BY ALL)
SELECT *, max(kmh) OVER (PARTITION BY cell_lat, cell_lon) AS best_kmh FROM speeds
"""

TRIP_LOG_SQL = f"""
WITH pts AS (
  SELECT p, ta, cl FROM (
    SELECT *, row_number() OVER (PARTITION BY p, ta ORDER BY cl, py, px) AS rn FROM ({TRACK_ELEMENTS_SQL}) WHERE cl IS NOT NULL)
  WHERE rn = 1),
numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR was <> cl OR epoch_us(ta) - epoch_us(before) > 1800e6 THEN 1 ELSE 0 END) OVER (PARTITION BY p ORDER BY ta) AS n
  FROM (SELECT *, lag(ta) OVER w AS before, lag(cl) OVER w AS was FROM pts WINDOW w AS (PARTITION BY p ORDER BY ta))),
trips AS (
  SELECT p, min(cl) AS cl, min(ta) AS trip_start, max(ta) AS trip_end, count(*) AS pings,
         CAST((epoch_us(max(ta)) - epoch_us(min(ta))) // 1000000 AS BIGINT) AS seconds
  FROM numbered GROUP BY p, n),
seen AS (
  SELECT *, coalesce(epoch_us(trip_start) - epoch_us(lag(trip_end) OVER w) <= 1800e6 AND epoch_us(lead(trip_start) OVER w) - epoch_us(trip_end) <= 1800e6, false) AS complete
  FROM trips WINDOW w AS (PARTITION BY p ORDER BY trip_start))
SELECT p, cl, trip_start, trip_end, pings, seconds, complete,
       median(seconds) FILTER (WHERE complete) OVER (PARTITION BY cl) AS usual_seconds
FROM seen
"""
