"""Feed-quality reports: coverage, failures, latency, gaps, duplicates and
positions that cannot find their line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake import schemas
from ridelake.functions import line_code, utc_date
from ridelake.operators.joins import broadcast_if_bounded
from ridelake.operators.tracks import consecutive_pairs
from ridelake.plans.fleet import ELEMENTS_SQL, QUANTILE_ACCURACY, elements
from ridelake.plans.silver import LINE_CODE_SQL, UTC_DATE_SQL
from ridelake.sources import tables
from ridelake.sources.feeds import with_kind


def poll_coverage_by_line_day(spark: SparkSession, input_root: str) -> DataFrame:
    """Per line and day: polls answered, answered empty, and failed."""
    polls = tables.position_polls(spark, input_root).select(
        utc_date("snapshot_ts").alias("date"),
        line_code("cl").alias("cl"),
        "snapshot_ts",
        (F.coalesce(F.size("vs"), F.lit(0)) <= 0).alias("empty"),
    )
    answered = polls.groupBy("date", "cl").agg(
        F.countDistinct("snapshot_ts").alias("polls_ok"),
        F.countDistinct(F.when(F.col("empty"), F.col("snapshot_ts"))).alias("empty_polls"),
        F.lit(0).cast("bigint").alias("polls_failed"),
    )
    calls = with_kind(tables.feed_replies(spark, input_root).where(F.col("endpoint") == schemas.POSITIONS_BY_LINE))
    failed = calls.where(F.col("status").isNull() | (F.col("status") != 200) | (F.coalesce(F.col("kind"), F.lit("")) != "object"))
    failures = failed.groupBy(utc_date("requested_at").alias("date"), line_code("request_key").alias("cl")).agg(
        F.lit(0).cast("bigint").alias("polls_ok"),
        F.lit(0).cast("bigint").alias("empty_polls"),
        F.count(F.lit(1)).alias("polls_failed"),
    )
    both = answered.unionByName(failures)
    return both.groupBy("date", "cl").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["polls_ok", "empty_polls", "polls_failed"]]
    )


def fetch_error_rates(spark: SparkSession, input_root: str) -> DataFrame:
    """Per endpoint and day: calls, timeouts, HTTP errors, bad bodies and the failure rate."""
    calls = with_kind(tables.feed_replies(spark, input_root))
    array_endpoint = F.col("endpoint").isin(*schemas.ARRAY_ENDPOINTS)
    bad_body = (F.col("status") == 200) & (
        F.col("kind").isNull() | F.col("kind").isin("null", "invalid") | ((F.col("kind") == "object") & array_endpoint)
    )
    agg = calls.groupBy(utc_date("requested_at").alias("date"), "endpoint").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("status").isNull()).alias("timeouts"),
        F.count_if(F.col("status") != 200).alias("http_errors"),
        F.count_if(bad_body).alias("bad_bodies"),
    )
    rate = (F.col("timeouts") + F.col("http_errors") + F.col("bad_bodies")) / F.col("calls")
    return agg.withColumn("failure_rate", rate.cast("double"))


def fetch_latency_quantiles(spark: SparkSession, input_root: str) -> DataFrame:
    """Approximate p50, p90 and p99 call durations per endpoint (timeouts included)."""
    calls = tables.feed_replies(spark, input_root).where(F.col("elapsed_ms").isNotNull())
    q = F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = calls.groupBy("endpoint").agg(F.count(F.lit(1)).alias("calls"), q.alias("q"))
    return agg.select(
        "endpoint", "calls", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50_ms", "p90_ms", "p99_ms"])]
    )


def gaps_over(spark: SparkSession, input_root: str, limit_s: float = 240.0) -> DataFrame:
    """Stretches longer than ``limit_s`` between consecutive polls of a line."""
    series = (
        tables.position_polls(spark, input_root).select(line_code("cl").alias("cl"), "snapshot_ts").distinct()
    )
    pairs = consecutive_pairs(series, ["cl"], "snapshot_ts").where(F.col("prev").isNotNull())
    seconds = (F.unix_micros("snapshot_ts") - F.unix_micros(F.col("prev.snapshot_ts"))) / F.lit(1e6)
    out = pairs.select(
        "cl", F.col("prev.snapshot_ts").alias("gap_start"), F.col("snapshot_ts").alias("gap_end"), seconds.alias("seconds")
    )
    return out.where(F.col("seconds") > F.lit(limit_s))


def poll_gaps(spark: SparkSession, input_root: str) -> DataFrame:
    """Lines left unpolled or unanswered for more than two poll intervals."""
    return gaps_over(spark, input_root)


def duplicate_snapshots(spark: SparkSession, input_root: str) -> DataFrame:
    """Poll replies landed more than once, and whether the copies are identical.

    Keys are counted first (a narrow shuffle of two columns); only the rows of
    repeated keys are then compared in full.
    """
    polls = tables.position_polls(spark, input_root)
    repeated = polls.groupBy("snapshot_ts", "cl").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    rows = polls.join(repeated, ["snapshot_ts", "cl"], "left_semi")
    versions = rows.groupBy("snapshot_ts", "cl").agg(
        F.count(F.lit(1)).alias("copies"), F.size(F.collect_set(F.struct("hr", "vs"))).alias("_versions")
    )
    return versions.select("snapshot_ts", "cl", "copies", (F.col("_versions") == 1).alias("identical"))


def orphan_positions(spark: SparkSession, input_root: str) -> DataFrame:
    """Vehicle records whose line has no line snapshot on their fetch date."""
    per = elements(spark, input_root).groupBy("date", "cl").agg(
        F.count(F.lit(1)).alias("pings"), F.countDistinct("snapshot_ts").alias("polls")
    )
    known = tables.route_lines(spark, input_root).select(utc_date("snapshot_ts").alias("date"), "cl").distinct()
    return per.join(known, ["date", "cl"], "left_anti")


def positions_before_dimensions(spark: SparkSession, input_root: str) -> DataFrame:
    """Positions fetched before their day's first line snapshot, per day and line."""
    first = tables.route_lines(spark, input_root).groupBy(utc_date("snapshot_ts").alias("date")).agg(
        F.min("snapshot_ts").alias("first_line_snapshot")
    )
    polls = tables.position_polls(spark, input_root).select(
        utc_date("snapshot_ts").alias("date"),
        line_code("cl").alias("cl"),
        "snapshot_ts",
        F.coalesce(F.size("vs"), F.lit(0)).alias("n"),
    ).where(F.col("n") > 0)
    early = polls.join(broadcast_if_bounded(first), "date", "left").where(
        F.col("first_line_snapshot").isNull() | (F.col("snapshot_ts") < F.col("first_line_snapshot"))
    )
    return early.groupBy("date", "cl").agg(
        F.sum("n").cast("bigint").alias("pings"),
        F.countDistinct("snapshot_ts").alias("polls"),
        F.first("first_line_snapshot").alias("first_line_snapshot"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements.

_KIND_SQL = """CASE WHEN body IS NULL THEN NULL WHEN trim(body, ' ' || chr(9) || chr(10) || chr(13)) = 'null' THEN 'null'
  WHEN json_valid(trim(body)) AND json_type(trim(body)) = 'ARRAY' THEN 'array'
  WHEN json_valid(trim(body)) AND json_type(trim(body)) = 'OBJECT' THEN 'object'
  WHEN json_valid(trim(body)) THEN 'scalar' ELSE 'invalid' END"""

POLL_COVERAGE_BY_LINE_DAY_SQL = f"""
WITH a AS (SELECT {UTC_DATE_SQL.format(c='snapshot_ts')} AS date, {LINE_CODE_SQL.format(c='cl')} AS cl,
                  count(DISTINCT snapshot_ts) AS ok,
                  count(DISTINCT snapshot_ts) FILTER (WHERE coalesce(len(vs), 0) = 0) AS em, 0 AS fl
           FROM position_polls GROUP BY ALL),
f AS (SELECT {UTC_DATE_SQL.format(c='requested_at')} AS date, {LINE_CODE_SQL.format(c='request_key')} AS cl,
             0 AS ok, 0 AS em, count(*) AS fl
      FROM (SELECT *, {_KIND_SQL} AS kind FROM feed_replies WHERE endpoint = '/Posicao/Linha')
      WHERE status IS NULL OR status <> 200 OR kind IS NULL OR kind <> 'object' GROUP BY ALL)
SELECT date, cl, CAST(sum(ok) AS BIGINT) AS polls_ok, CAST(sum(em) AS BIGINT) AS empty_polls,
       CAST(sum(fl) AS BIGINT) AS polls_failed
FROM (SELECT * FROM a UNION ALL SELECT * FROM f) GROUP BY date, cl
"""

FETCH_ERROR_RATES_SQL = f"""
WITH c AS (SELECT *, {_KIND_SQL} AS kind FROM feed_replies),
g AS (SELECT {UTC_DATE_SQL.format(c='requested_at')} AS date, endpoint, count(*) AS calls,
             count(*) FILTER (WHERE status IS NULL) AS timeouts,
             count(*) FILTER (WHERE status <> 200) AS http_errors,
             count(*) FILTER (WHERE status = 200 AND (kind IS NULL OR kind IN ('null', 'invalid')
                   OR (kind = 'object' AND endpoint IN ('/Linha/Buscar', '/Parada/BuscarParadasPorLinha')))) AS bad_bodies
      FROM c GROUP BY ALL)
SELECT *, CAST(timeouts + http_errors + bad_bodies AS DOUBLE) / calls AS failure_rate FROM g
"""

POLL_GAPS_SQL = f"""
WITH s AS (SELECT DISTINCT {LINE_CODE_SQL.format(c='cl')} AS cl, snapshot_ts FROM position_polls),
l AS (SELECT cl, lag(snapshot_ts) OVER (PARTITION BY cl ORDER BY snapshot_ts) AS gap_start, snapshot_ts AS gap_end FROM s)
SELECT cl, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS seconds
FROM l WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 240
"""

DUPLICATE_SNAPSHOTS_SQL = """
SELECT snapshot_ts, cl, count(*) AS copies, count(DISTINCT {'hr': hr, 'vs': vs}) = 1 AS identical
FROM position_polls GROUP BY snapshot_ts, cl HAVING count(*) > 1
"""

ORPHAN_POSITIONS_SQL = f"""
WITH e AS ({ELEMENTS_SQL}),
k AS (SELECT DISTINCT {UTC_DATE_SQL.format(c='snapshot_ts')} AS date, cl FROM route_lines)
SELECT date, cl, count(*) AS pings, count(DISTINCT snapshot_ts) AS polls FROM e
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.date = e.date AND k.cl = e.cl)
GROUP BY date, cl
"""

POSITIONS_BEFORE_DIMENSIONS_SQL = f"""
WITH e AS ({ELEMENTS_SQL}),
f AS (SELECT {UTC_DATE_SQL.format(c='snapshot_ts')} AS date, min(snapshot_ts) AS first_line_snapshot FROM route_lines GROUP BY ALL)
SELECT e.date, e.cl, count(*) AS pings, count(DISTINCT e.snapshot_ts) AS polls, any_value(f.first_line_snapshot) AS first_line_snapshot
FROM e LEFT JOIN f ON e.date = f.date
WHERE f.first_line_snapshot IS NULL OR e.snapshot_ts < f.first_line_snapshot
GROUP BY e.date, e.cl
"""
