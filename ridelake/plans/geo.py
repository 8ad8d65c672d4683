"""Vehicle-to-stop geometry reports: nearest stop, off-route pings, stop visits,
headways and bunching."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions import EARTH_RADIUS_M, haversine_m, line_code, utc_date, utc_hour, valid_coordinates
from ridelake.operators.joins import broadcast_if_bounded
from ridelake.operators.geo import near_pairs
from ridelake.plans.fleet import VALID_XY_SQL
from ridelake.plans.silver import LINE_CODE_SQL
from ridelake.plans.stops import LATEST_STOPS_SQL, latest_stops
from ridelake.plans.tracks import HAVERSINE_SQL, POINTS_SQL, points
from ridelake.sources import tables


# Stop rows (one per stop of a line's latest list per day) shipped to every
# executor at most; each is a few numbers.
STOP_ROWS = 5_000_000


def _line_stops(spark: SparkSession, input_root: str) -> DataFrame:
    """Stops of each line's latest stop list per UTC date, with coordinates."""
    st = latest_stops(tables.stop_lists(spark, input_root)).where(F.col("py").isNotNull() & F.col("px").isNotNull())
    return st.select("date", "cl", "cp", F.col("py").alias("sy"), F.col("px").alias("sx"))


def with_line_stops(pts: DataFrame, stops: DataFrame, within_m: float | None = None) -> DataFrame:
    """Each point next to every stop of its line that day, or those ``within_m``, with the distance.

    The stop side is broadcast once its size is measured, so the points keep
    their partitioning and order: the candidates are produced and reduced in
    the same task, never shuffled, and a hot line cannot skew the join.
    """
    joined = pts.join(broadcast_if_bounded(stops, STOP_ROWS), ["date", "cl"], "left")
    metres = haversine_m(F.col("py"), F.col("px"), F.col("sy"), F.col("sx"))
    if within_m is None:
        return joined.withColumn("metres", metres)
    # Most stops are too far north or south already, which is far cheaper to tell than the distance.
    reach = math.degrees(within_m / EARTH_RADIUS_M) * 1.000001
    return joined.where(F.abs(F.col("py") - F.col("sy")) <= F.lit(reach)).withColumn("metres", metres).where(F.col("metres") <= F.lit(within_m))


def nearest_stop_per_ping(spark: SparkSession, input_root: str) -> DataFrame:
    """For every distinct ping, the nearest stop of its line that day and the distance.

    Ties go to the smaller stop code; both are null when the line has no stop
    that day.  The points come out of their de-duplication window partitioned
    and sorted by (p, ta), which the final aggregate reuses without a shuffle.
    """
    pts = points(spark, input_root).withColumn("date", utc_date("ta"))
    cand = with_line_stops(pts, _line_stops(spark, input_root))
    best = F.min(F.when(F.col("cp").isNotNull(), F.struct(F.col("metres"), F.col("cp"))))
    out = cand.groupBy("p", "ta").agg(F.first("date").alias("date"), F.first("cl").alias("cl"), best.alias("b"))
    return out.select("date", "cl", "p", "ta", F.col("b.cp").alias("cp"), F.col("b.metres").alias("metres"))


def off_route(spark: SparkSession, input_root: str, distance_m: float = 500.0) -> DataFrame:
    """Pings lying more than ``distance_m`` from every stop of their line that day."""
    return nearest_stop_per_ping(spark, input_root).where(F.col("metres") > F.lit(distance_m))


def vehicles_off_route(spark: SparkSession, input_root: str) -> DataFrame:
    return off_route(spark, input_root)


def visits(spark: SparkSession, input_root: str, radius_m: float = 50.0) -> DataFrame:
    """Runs of a vehicle's consecutive points (on its line and day) within ``radius_m`` of a stop.

    Gaps and islands: in the (p, cl, date) sequence each point has an index;
    for the points at one stop, index minus rank is constant along a run.
    """
    pts = points(spark, input_root).where(F.col("cl").isNotNull()).withColumn("date", utc_date("ta"))
    seq = Window.partitionBy("p", "cl", "date").orderBy("ta")
    indexed = pts.withColumn("_i", F.row_number().over(seq))
    at = with_line_stops(indexed, _line_stops(spark, input_root), radius_m)
    at = at.select("date", "cl", "p", "ta", "_i", "cp")
    run = Window.partitionBy("p", "cl", "date", "cp").orderBy("_i")
    islands = at.withColumn("_run", F.col("_i") - F.row_number().over(run))
    return islands.groupBy("date", "cl", "cp", "p", "_run").agg(
        F.min("ta").alias("arrived"), F.max("ta").alias("departed"), F.count(F.lit(1)).alias("pings")
    ).drop("_run")


def stop_visits(spark: SparkSession, input_root: str) -> DataFrame:
    """Vehicle visits to the stops of their line: runs of pings within 50 m of a stop."""
    return visits(spark, input_root)


def stop_visits_hourly(spark: SparkSession, input_root: str) -> DataFrame:
    """Visits per stop, line and UTC arrival hour, with distinct vehicles."""
    v = visits(spark, input_root)
    return v.groupBy("cl", "cp", utc_hour("arrived").alias("hour")).agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct("p").alias("vehicles")
    )


def stop_headways(spark: SparkSession, input_root: str) -> DataFrame:
    """Time between consecutive vehicle arrivals at each stop of each line."""
    v = visits(spark, input_root)
    w = Window.partitionBy("date", "cl", "cp").orderBy("arrived", "p")
    prev = v.withColumn("previous_p", F.lag("p").over(w)).withColumn("_prev_arrived", F.lag("arrived").over(w))
    out = prev.where(F.col("_prev_arrived").isNotNull())
    return out.select(
        "date",
        "cl",
        "cp",
        "arrived",
        "p",
        "previous_p",
        ((F.unix_micros("arrived") - F.unix_micros("_prev_arrived")) / F.lit(1e6)).alias("headway_s"),
    )


def stop_dwell_times(spark: SparkSession, input_root: str) -> DataFrame:
    """Per line, stop and day: visits and how long vehicles stayed (departed minus arrived)."""
    v = visits(spark, input_root).withColumn(
        "dwell_s", (F.unix_micros("departed") - F.unix_micros("arrived")) / F.lit(1e6)
    )
    return v.groupBy("date", "cl", "cp").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg("dwell_s").alias("mean_dwell_s"),
        F.max("dwell_s").alias("max_dwell_s"),
        F.count_if(F.col("pings") == 1).alias("single_ping_visits"),
    )


def headway_regularity(spark: SparkSession, input_root: str) -> DataFrame:
    """How even the service of each line is per day: spread of the headways at its stops.

    ``cv`` is the population standard deviation of the headways over their
    mean; 0 means perfectly even arrivals, and bunched service pushes it
    towards and above 1.
    """
    h = stop_headways(spark, input_root)
    agg = h.groupBy("date", "cl").agg(
        F.count(F.lit(1)).alias("headways"),
        F.countDistinct("cp").alias("stops"),
        F.avg("headway_s").alias("mean_s"),
        F.stddev_pop("headway_s").alias("stddev_s"),
    )
    return agg.withColumn("cv", F.when(F.col("mean_s") > 0, F.col("stddev_s") / F.col("mean_s")))


def bunching(spark: SparkSession, input_root: str, distance_m: float = 100.0) -> DataFrame:
    """Pairs of vehicles of the same line reported within ``distance_m`` in the same poll."""
    # Repeated copies of a reply give identical (pos, element) rows; keeping the
    # first element per vehicle also keeps one copy.  The vehicles of a poll and line
    # come together once, for this and for the pairs.
    polls = tables.position_polls(spark, input_root)
    el = polls.select("snapshot_ts", line_code("cl").alias("cl"), F.posexplode("vs").alias("pos", "e")).select(
        "snapshot_ts", "cl", "pos", "e.p", "e.py", "e.px"
    )
    el = el.where(F.col("p").isNotNull() & valid_coordinates("py", "px")).repartition("snapshot_ts", "cl")
    first = Window.partitionBy("snapshot_ts", "cl", "p").orderBy("pos")
    vehicles = el.withColumn("_rn", F.row_number().over(first)).where("_rn = 1").drop("_rn", "pos")
    return near_pairs(vehicles, ["snapshot_ts", "cl"], "p", distance_m)


def bunching_events(spark: SparkSession, input_root: str) -> DataFrame:
    return bunching(spark, input_root)


# ---------------------------------------------------------------------------
# DuckDB statements.

_DIST = HAVERSINE_SQL.format(lat1="pt.py", lon1="pt.px", lat2="st.py", lon2="st.px")

NEAREST_STOP_PER_PING_SQL = f"""
WITH pt AS (SELECT CAST(timezone('UTC', ta) AS DATE) AS date, cl, p, ta, py, px FROM ({POINTS_SQL})),
st AS (SELECT * FROM ({LATEST_STOPS_SQL}) WHERE py IS NOT NULL AND px IS NOT NULL),
c AS (SELECT pt.date, pt.cl, pt.p, pt.ta, st.cp, {_DIST} AS metres FROM pt JOIN st ON pt.cl = st.cl AND pt.date = st.date),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY p, ta ORDER BY metres, cp) AS rn FROM c) WHERE rn = 1)
SELECT pt.date, pt.cl, pt.p, pt.ta, b.cp, b.metres FROM pt LEFT JOIN b ON pt.p = b.p AND pt.ta = b.ta
"""

VEHICLES_OFF_ROUTE_SQL = f"SELECT * FROM ({NEAREST_STOP_PER_PING_SQL}) WHERE metres > 500"

STOP_VISITS_SQL = f"""
WITH pt AS (SELECT CAST(timezone('UTC', ta) AS DATE) AS date, cl, p, ta, py, px,
                   row_number() OVER (PARTITION BY p, cl, CAST(timezone('UTC', ta) AS DATE) ORDER BY ta) AS i
            FROM ({POINTS_SQL}) WHERE cl IS NOT NULL),
st AS (SELECT * FROM ({LATEST_STOPS_SQL}) WHERE py IS NOT NULL AND px IS NOT NULL),
a AS (SELECT pt.date, pt.cl, st.cp, pt.p, pt.ta, pt.i FROM pt JOIN st ON pt.cl = st.cl AND pt.date = st.date
      WHERE {_DIST} <= 50),
r AS (SELECT *, i - row_number() OVER (PARTITION BY p, cl, date, cp ORDER BY i) AS run FROM a)
SELECT date, cl, cp, p, min(ta) AS arrived, max(ta) AS departed, count(*) AS pings FROM r GROUP BY date, cl, cp, p, run
"""

STOP_VISITS_HOURLY_SQL = f"""
SELECT cl, cp, timezone('UTC', date_trunc('hour', timezone('UTC', arrived))) AS hour, count(*) AS visits,
       count(DISTINCT p) AS vehicles
FROM ({STOP_VISITS_SQL}) GROUP BY ALL
"""

STOP_HEADWAYS_SQL = f"""
SELECT date, cl, cp, arrived, p, previous_p, headway_s FROM (
  SELECT date, cl, cp, arrived, p, lag(p) OVER w AS previous_p,
         (epoch_us(arrived) - epoch_us(lag(arrived) OVER w)) / 1e6 AS headway_s
  FROM ({STOP_VISITS_SQL}) WINDOW w AS (PARTITION BY date, cl, cp ORDER BY arrived, p))
WHERE previous_p IS NOT NULL
"""

STOP_DWELL_TIMES_SQL = f"""
SELECT date, cl, cp, count(*) AS visits,
       avg((epoch_us(departed) - epoch_us(arrived)) / 1e6) AS mean_dwell_s,
       max((epoch_us(departed) - epoch_us(arrived)) / 1e6) AS max_dwell_s,
       count(*) FILTER (WHERE pings = 1) AS single_ping_visits
FROM ({STOP_VISITS_SQL}) GROUP BY date, cl, cp
"""

HEADWAY_REGULARITY_SQL = f"""
SELECT date, cl, count(*) AS headways, count(DISTINCT cp) AS stops, avg(headway_s) AS mean_s,
       stddev_pop(headway_s) AS stddev_s,
       CASE WHEN avg(headway_s) > 0 THEN stddev_pop(headway_s) / avg(headway_s) END AS cv
FROM ({STOP_HEADWAYS_SQL}) GROUP BY date, cl
"""

BUNCHING_EVENTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (snapshot_ts, cl) snapshot_ts, cl, vs FROM position_polls),
e AS (SELECT snapshot_ts, {LINE_CODE_SQL.format(c='cl')} AS cl, x.p AS p, x.py AS py, x.px AS px, i
      FROM (SELECT snapshot_ts, cl, unnest(vs) AS x, unnest(generate_series(1, len(vs))) AS i FROM r)),
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_ts, cl, p ORDER BY i) AS rn FROM e
                     WHERE p IS NOT NULL AND {VALID_XY_SQL}) WHERE rn = 1)
SELECT a.snapshot_ts, a.cl, a.p AS p1, b.p AS p2, {HAVERSINE_SQL.format(lat1='a.py', lon1='a.px', lat2='b.py', lon2='b.px')} AS metres
FROM v a JOIN v b ON a.snapshot_ts = b.snapshot_ts AND a.cl IS NOT DISTINCT FROM b.cl AND a.p < b.p
WHERE {HAVERSINE_SQL.format(lat1='a.py', lon1='a.px', lat2='b.py', lon2='b.px')} <= 100
"""
