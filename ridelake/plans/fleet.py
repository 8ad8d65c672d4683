"""Fleet reports over the vehicle elements of the position polls.

All of them start from one flattening of ``vs`` (``vehicle_elements``) and end
in a hash aggregate keyed by line, day, hour or poll, which Spark
pre-aggregates on the map side, so a hot line costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import capture_time, is_valid_capture_time, line_code, utc_date, utc_hour, valid_coordinates
from ridelake.operators.flatten import vehicle_elements
from ridelake.operators.selection import first_per_group
from ridelake.plans.silver import CAPTURE_TIME_SQL, LINE_CODE_SQL, UTC_DATE_SQL, Lake, snapshot_dates
from ridelake.sinks.lake import read_dates, write_dates
from ridelake.sources import tables


def _age_s(snapshot_ts: str = "snapshot_ts", ta: str = "ta") -> Column:
    return (F.unix_micros(snapshot_ts) - F.unix_micros(ta)) / F.lit(1e6)


def elements(spark: SparkSession, input_root: str, keep_text_cl: bool = False) -> DataFrame:
    return vehicle_elements(tables.position_polls(spark, input_root), keep_text_cl)


def line_fleet_per_poll(spark: SparkSession, input_root: str) -> DataFrame:
    """Vehicles each line reports in each poll; repeated copies of a reply count once.

    Each reply is first reduced to a compact summary (counts and its vehicle
    codes); copies are then dropped on those summaries, so the shuffle never
    carries whole replies.
    """
    polls = tables.position_polls(spark, input_root)
    per_row = polls.select(
        "snapshot_ts",
        F.col("cl").alias("cl_text"),
        F.greatest(F.coalesce(F.size("vs"), F.lit(0)), F.lit(0)).cast("bigint").alias("n"),
        F.greatest(F.coalesce(F.size(F.filter("vs", lambda v: v["a"])), F.lit(0)), F.lit(0)).alias("acc"),
        F.coalesce(F.array_distinct(F.filter(F.col("vs.p"), lambda p: p.isNotNull())), F.array()).alias("ps"),
    ).dropDuplicates(["snapshot_ts", "cl_text"])
    per_line = per_row.withColumn("cl", line_code("cl_text"))
    return per_line.groupBy("snapshot_ts", "cl").agg(
        F.sum("n").cast("bigint").alias("vehicles"),
        F.size(F.array_distinct(F.flatten(F.collect_list("ps")))).cast("bigint").alias("distinct_vehicles"),
        F.sum("acc").cast("bigint").alias("accessible"),
    )


def fleet_in_service_hourly(spark: SparkSession, input_root: str) -> DataFrame:
    """Distinct vehicles and polls per line and UTC fetch hour."""
    polls = tables.position_polls(spark, input_root)
    rows = polls.select(
        line_code("cl").alias("cl"),
        utc_hour("snapshot_ts").alias("hour"),
        "snapshot_ts",
        F.explode_outer("vs.p").alias("p"),
    )
    return rows.groupBy("cl", "hour").agg(
        F.countDistinct("p").alias("vehicles"), F.countDistinct("snapshot_ts").alias("polls")
    )


def accessible_fleet_share(spark: SparkSession, input_root: str) -> DataFrame:
    """Share of each line's vehicles per day seen accessible at least once."""
    e = elements(spark, input_root).where(F.col("p").isNotNull())
    agg = e.groupBy("date", "cl").agg(
        F.countDistinct("p").alias("vehicles"),
        F.countDistinct(F.when(F.col("a"), F.col("p"))).alias("accessible"),
    )
    return agg.withColumn("share", F.col("accessible") / F.col("vehicles"))


def _aged(spark: SparkSession, input_root: str) -> DataFrame:
    e = elements(spark, input_root)
    return e.where(is_valid_capture_time("ta")).withColumn("age_s", _age_s())


def ping_age_stats(spark: SparkSession, input_root: str) -> DataFrame:
    """Age of served positions at fetch time, per line and day."""
    return _aged(spark, input_root).groupBy("date", "cl").agg(
        F.count(F.lit(1)).alias("pings"),
        F.min("age_s").alias("min_age_s"),
        F.avg("age_s").alias("avg_age_s"),
        F.max("age_s").alias("max_age_s"),
    )


def stale_pings_over(spark: SparkSession, input_root: str, limit_s: float = 600.0) -> DataFrame:
    """Served positions older than ``limit_s`` seconds at fetch time."""
    return _aged(spark, input_root).where(F.col("age_s") > F.lit(limit_s)).select("snapshot_ts", "cl", "p", "ta", "age_s")


def stale_pings(spark: SparkSession, input_root: str) -> DataFrame:
    return stale_pings_over(spark, input_root)


def gps_quality_by_line_day(spark: SparkSession, input_root: str) -> DataFrame:
    """Faulty vehicle records per line and day, by kind of fault."""
    e = elements(spark, input_root)
    return e.groupBy("date", "cl").agg(
        F.count(F.lit(1)).alias("pings"),
        F.count_if(~is_valid_capture_time("ta")).alias("bad_time"),
        F.count_if(F.col("py").isNull() | F.col("px").isNull()).alias("null_coords"),
        F.count_if((F.col("py") == 0.0) & (F.col("px") == 0.0)).alias("zero_coords"),
        F.count_if(F.col("a").isNull()).alias("null_access"),
    )


def line_daily_summary(spark: SparkSession, input_root: str) -> DataFrame:
    """Polls answered, empty polls, pings, vehicles and capture-time span per line and day."""
    polls = tables.position_polls(spark, input_root)
    rows = polls.select(
        utc_date("snapshot_ts").alias("date"),
        line_code("cl").alias("cl"),
        "snapshot_ts",
        (F.coalesce(F.size("vs"), F.lit(0)) <= 0).alias("empty"),
        F.posexplode_outer("vs").alias("pos", "e"),
    ).withColumn("ta", capture_time("e.ta"))
    valid_ta = F.when(is_valid_capture_time("ta"), F.col("ta"))
    return rows.groupBy("date", "cl").agg(
        F.countDistinct("snapshot_ts").alias("polls"),
        F.countDistinct(F.when(F.col("empty"), F.col("snapshot_ts"))).alias("empty_polls"),
        F.count("pos").alias("pings"),
        F.countDistinct("e.p").alias("vehicles"),
        F.min(valid_ta).alias("first_ping"),
        F.max(valid_ta).alias("last_ping"),
    )


def cross_midnight_pings(spark: SparkSession, input_root: str) -> DataFrame:
    """Pings by fetch date and capture date, exposing pings filed under another day."""
    e = elements(spark, input_root)
    return (
        e.select(F.col("date").alias("fetch_date"), utc_date("ta").alias("captured_on"))
        .groupBy("fetch_date", "captured_on")
        .agg(F.count(F.lit(1)).alias("pings"))
    )


def distinct_pings_per_day(spark: SparkSession, input_root: str) -> DataFrame:
    """Each (vehicle, capture time) once per fetch date, with how often it was served."""
    e = elements(spark, input_root).where(F.col("p").isNotNull() & F.col("ta").isNotNull())
    keys = ["date", "p", "ta"]
    counts = e.groupBy(*keys).agg(F.min("snapshot_ts").alias("first_seen"), F.count(F.lit(1)).alias("times_seen"))
    order = [F.col("snapshot_ts").asc(), F.col("cl").asc_nulls_last(), F.col("py").asc_nulls_last(), F.col("px").asc_nulls_last(), F.col("a").asc_nulls_last()]
    chosen = first_per_group(e.select(*keys, "snapshot_ts", "cl", "a", "py", "px"), keys, order)
    return chosen.join(counts, keys).select("date", "p", "ta", "cl", "a", "py", "px", "first_seen", "times_seen")


def track_elements(spark: SparkSession, input_root: str) -> DataFrame:
    """Elements usable as track points: vehicle known, valid time, valid coordinates."""
    e = elements(spark, input_root)
    return e.where(F.col("p").isNotNull() & is_valid_capture_time("ta") & valid_coordinates("py", "px"))


def vehicle_last_known_position(spark: SparkSession, input_root: str) -> DataFrame:
    """Each vehicle's latest valid position over the whole history."""
    e = track_elements(spark, input_root).select("p", "cl", "ta", "py", "px", "snapshot_ts")
    order = [F.col("ta").desc(), F.col("snapshot_ts").desc(), F.col("cl").asc_nulls_last(), F.col("py").asc(), F.col("px").asc()]
    return first_per_group(e, ["p"], order)


# HLL sketch size: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14


def distinct_estimate(df: DataFrame, keys: list[str], column: str, alias: str) -> DataFrame:
    """Estimated distinct non-null values of ``column`` per ``keys`` from mergeable HLL sketches.

    The sketch keeps exact coupon lists while a group is small, so small counts
    come out exact; large ones stay within a few standard errors (0.8% each).
    Sketches merge map-side, so a hot key costs one sketch per task.
    """
    sketches = df.where(F.col(column).isNotNull()).groupBy(*keys).agg(F.hll_sketch_agg(column, HLL_LG_K).alias("_sketch"))
    return sketches.select(*keys, F.hll_sketch_estimate("_sketch").alias(alias))


def approx_distinct_vehicles(spark: SparkSession, input_root: str) -> DataFrame:
    """Estimated distinct vehicles per line and day, cheap at scale."""
    return distinct_estimate(elements(spark, input_root), ["date", "cl"], "p", "vehicles")


QUANTILE_ACCURACY = 10_000


def approx_ping_age_quantiles(spark: SparkSession, input_root: str) -> DataFrame:
    """Approximate median and 95th percentile ping age per line and day."""
    qs = F.percentile_approx("age_s", [0.5, 0.95], QUANTILE_ACCURACY)
    agg = _aged(spark, input_root).groupBy("date", "cl").agg(F.count(F.lit(1)).alias("pings"), qs.alias("q"))
    return agg.select("date", "cl", "pings", F.col("q")[0].alias("p50_age_s"), F.col("q")[1].alias("p95_age_s"))


def quarantine_reasons(e: DataFrame) -> DataFrame:
    """Reason of the first failing type check of each element, null when all pass."""
    reason = (
        F.when(F.col("cl").isNull(), "bad_line_code")
        .when(F.col("ta").isNull(), "bad_capture_time")
        .when(F.col("py").isNull() | F.col("px").isNull(), "missing_coordinates")
        .when((F.col("py") == 0.0) & (F.col("px") == 0.0), "zero_coordinates")
    )
    return e.withColumn("reason", reason)


def position_type_quarantine(spark: SparkSession, input_root: str) -> DataFrame:
    """Vehicle records failing the declared types, written to a quarantine table with a reason."""
    lake = Lake(spark, input_root)
    e = quarantine_reasons(elements(spark, input_root, keep_text_cl=True)).where(F.col("reason").isNotNull())
    bad = e.select("snapshot_ts", F.col("cl_text").alias("cl"), "p", F.col("ta_text").alias("ta"), "reason", "date")
    path = lake.path("quarantine/positions")
    # Checked dates without bad records are cleared.
    dates = write_dates(bad, path, snapshot_dates(tables.position_polls(spark, input_root)))
    from pyspark.sql import types as T

    schema = T.StructType(
        [
            T.StructField("snapshot_ts", T.TimestampType()),
            T.StructField("cl", T.StringType()),
            T.StructField("p", T.StringType()),
            T.StructField("ta", T.StringType()),
            T.StructField("reason", T.StringType()),
            T.StructField("date", T.DateType()),
        ]
    )
    return read_dates(spark, path, schema, dates).drop("date")


# ---------------------------------------------------------------------------
# DuckDB statements stating each report, over the raw tables as views.

ELEMENTS_SQL = f"""
SELECT snapshot_ts, {UTC_DATE_SQL.format(c='snapshot_ts')} AS date, {LINE_CODE_SQL.format(c='cl')} AS cl,
       cl AS cl_text, hr, e.p AS p, e.a AS a, e.ta AS ta_text, {CAPTURE_TIME_SQL.format(c='e.ta')} AS ta,
       e.py AS py, e.px AS px
FROM (SELECT snapshot_ts, cl, hr, unnest(vs) AS e FROM position_polls)
"""

VALID_TA_SQL = "(ta IS NOT NULL AND ta >= TIMESTAMPTZ '2000-01-01 00:00:00+00')"
VALID_XY_SQL = "(py IS NOT NULL AND px IS NOT NULL AND NOT (py = 0 AND px = 0))"
AGE_SQL = "((epoch_us(snapshot_ts) - epoch_us(ta)) / 1e6)"

LINE_FLEET_PER_POLL_SQL = f"""
WITH r AS (SELECT DISTINCT ON (snapshot_ts, cl) snapshot_ts, cl, vs FROM position_polls),
n AS (SELECT snapshot_ts, {LINE_CODE_SQL.format(c='cl')} AS cl, vs FROM r),
g AS (SELECT snapshot_ts, cl, sum(coalesce(len(vs), 0)) AS vehicles FROM n GROUP BY ALL),
e AS (SELECT snapshot_ts, cl, count(DISTINCT x.p) AS dv, count(*) FILTER (WHERE x.a) AS acc
      FROM (SELECT snapshot_ts, cl, unnest(vs) AS x FROM n) GROUP BY ALL)
SELECT g.snapshot_ts, g.cl, CAST(g.vehicles AS BIGINT) AS vehicles,
       CAST(coalesce(e.dv, 0) AS BIGINT) AS distinct_vehicles, CAST(coalesce(e.acc, 0) AS BIGINT) AS accessible
FROM g LEFT JOIN e ON g.snapshot_ts = e.snapshot_ts AND g.cl IS NOT DISTINCT FROM e.cl
"""

FLEET_IN_SERVICE_HOURLY_SQL = f"""
WITH r AS (SELECT {LINE_CODE_SQL.format(c='cl')} AS cl, date_trunc('hour', timezone('UTC', snapshot_ts)) AS h,
                  snapshot_ts, vs FROM position_polls),
g AS (SELECT cl, h, count(DISTINCT snapshot_ts) AS polls FROM r GROUP BY ALL),
v AS (SELECT cl, h, count(DISTINCT x.p) AS vehicles FROM (SELECT cl, h, unnest(vs) AS x FROM r) GROUP BY ALL)
SELECT g.cl, timezone('UTC', g.h) AS hour, CAST(coalesce(v.vehicles, 0) AS BIGINT) AS vehicles, CAST(g.polls AS BIGINT) AS polls
FROM g LEFT JOIN v ON g.cl IS NOT DISTINCT FROM v.cl AND g.h = v.h
"""

ACCESSIBLE_FLEET_SHARE_SQL = f"""
WITH e AS ({ELEMENTS_SQL})
SELECT date, cl, count(DISTINCT p) AS vehicles, count(DISTINCT p) FILTER (WHERE a) AS accessible,
       (count(DISTINCT p) FILTER (WHERE a)) / count(DISTINCT p) AS share
FROM e WHERE p IS NOT NULL GROUP BY date, cl
"""

PING_AGE_STATS_SQL = f"""
WITH e AS ({ELEMENTS_SQL})
SELECT date, cl, count(*) AS pings, min({AGE_SQL}) AS min_age_s, avg({AGE_SQL}) AS avg_age_s, max({AGE_SQL}) AS max_age_s
FROM e WHERE {VALID_TA_SQL} GROUP BY date, cl
"""

STALE_PINGS_SQL = f"""
WITH e AS ({ELEMENTS_SQL})
SELECT snapshot_ts, cl, p, ta, {AGE_SQL} AS age_s FROM e WHERE {VALID_TA_SQL} AND {AGE_SQL} > 600
"""

GPS_QUALITY_BY_LINE_DAY_SQL = f"""
WITH e AS ({ELEMENTS_SQL})
SELECT date, cl, count(*) AS pings,
       count(*) FILTER (WHERE NOT {VALID_TA_SQL}) AS bad_time,
       count(*) FILTER (WHERE py IS NULL OR px IS NULL) AS null_coords,
       count(*) FILTER (WHERE py = 0 AND px = 0) AS zero_coords,
       count(*) FILTER (WHERE a IS NULL) AS null_access
FROM e GROUP BY date, cl
"""

LINE_DAILY_SUMMARY_SQL = f"""
WITH r AS (SELECT {UTC_DATE_SQL.format(c='snapshot_ts')} AS date, {LINE_CODE_SQL.format(c='cl')} AS cl,
                  snapshot_ts, vs FROM position_polls),
g AS (SELECT date, cl, count(DISTINCT snapshot_ts) AS polls,
             count(DISTINCT snapshot_ts) FILTER (WHERE coalesce(len(vs), 0) = 0) AS empty_polls,
             sum(coalesce(len(vs), 0)) AS pings FROM r GROUP BY ALL),
e AS ({ELEMENTS_SQL}),
v AS (SELECT date, cl, count(DISTINCT p) AS vehicles,
             min(ta) FILTER (WHERE {VALID_TA_SQL}) AS first_ping, max(ta) FILTER (WHERE {VALID_TA_SQL}) AS last_ping
      FROM e GROUP BY ALL)
SELECT g.date, g.cl, CAST(g.polls AS BIGINT) AS polls, CAST(g.empty_polls AS BIGINT) AS empty_polls,
       CAST(g.pings AS BIGINT) AS pings, CAST(coalesce(v.vehicles, 0) AS BIGINT) AS vehicles, v.first_ping, v.last_ping
FROM g LEFT JOIN v ON g.date = v.date AND g.cl IS NOT DISTINCT FROM v.cl
"""

CROSS_MIDNIGHT_PINGS_SQL = f"""
WITH e AS ({ELEMENTS_SQL})
SELECT date AS fetch_date, CAST(timezone('UTC', ta) AS DATE) AS captured_on, count(*) AS pings FROM e GROUP BY ALL
"""

DISTINCT_PINGS_PER_DAY_SQL = f"""
WITH e AS ({ELEMENTS_SQL})
SELECT date, p, ta,
       first(cl ORDER BY snapshot_ts, cl NULLS LAST, py NULLS LAST, px NULLS LAST, a NULLS LAST) AS cl,
       first(a ORDER BY snapshot_ts, cl NULLS LAST, py NULLS LAST, px NULLS LAST, a NULLS LAST) AS a,
       first(py ORDER BY snapshot_ts, cl NULLS LAST, py NULLS LAST, px NULLS LAST, a NULLS LAST) AS py,
       first(px ORDER BY snapshot_ts, cl NULLS LAST, py NULLS LAST, px NULLS LAST, a NULLS LAST) AS px,
       min(snapshot_ts) AS first_seen, count(*) AS times_seen
FROM e WHERE p IS NOT NULL AND ta IS NOT NULL GROUP BY date, p, ta
"""

TRACK_ELEMENTS_SQL = f"SELECT * FROM ({ELEMENTS_SQL}) WHERE p IS NOT NULL AND {VALID_TA_SQL} AND {VALID_XY_SQL}"

VEHICLE_LAST_KNOWN_POSITION_SQL = f"""
WITH e AS ({TRACK_ELEMENTS_SQL})
SELECT p, cl, ta, py, px, snapshot_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY p ORDER BY ta DESC, snapshot_ts DESC, cl NULLS LAST, py, px) AS rn FROM e)
WHERE rn = 1
"""

POSITION_TYPE_QUARANTINE_SQL = f"""
WITH e AS ({ELEMENTS_SQL})
SELECT snapshot_ts, cl_text AS cl, p, ta_text AS ta,
       CASE WHEN cl IS NULL THEN 'bad_line_code' WHEN ta IS NULL THEN 'bad_capture_time'
            WHEN py IS NULL OR px IS NULL THEN 'missing_coordinates' ELSE 'zero_coordinates' END AS reason
FROM e WHERE cl IS NULL OR ta IS NULL OR py IS NULL OR px IS NULL OR (py = 0 AND px = 0)
"""
