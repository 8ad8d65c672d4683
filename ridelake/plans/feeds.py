"""Feed ingestion from recorded replies: bronze records per endpoint, per-call
validation with a quarantine, and reconciliation of landed stop snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake import schemas
from ridelake.functions import utc_date
from ridelake.operators.selection import first_per_group
from ridelake.plans.quality import _KIND_SQL
from ridelake.plans.silver import Lake, snapshot_dates
from ridelake.sinks.bronze import land_snapshots
from ridelake.sinks.lake import read_dates, write_dates
from ridelake.sources import feeds, tables


def fetch_line_search(spark: SparkSession, input_root: str) -> DataFrame:
    """Replayed line searches: line records of good replies, one error row per failed call.

    Successful records are landed as bronze lines.
    """
    lake = Lake(spark, input_root)
    rows = feeds.line_search_records(tables.feed_replies(spark, input_root))
    good = rows.where(F.col("error").isNull()).select("snapshot_ts", *schemas.LINE_FIELDS)
    land_snapshots(good, lake.path("bronze/fetched"), "linhas")
    return rows.select("reply_id", "snapshot_ts", *schemas.LINE_FIELDS, "error")


def fetch_stops_by_line(spark: SparkSession, input_root: str) -> DataFrame:
    """Replayed stop calls: non-empty replies as {cl, paradas} snapshots, failures per key."""
    lake = Lake(spark, input_root)
    rows = feeds.stop_snapshots(tables.feed_replies(spark, input_root))
    good = rows.where(F.col("error").isNull()).select("snapshot_ts", "cl", "paradas")
    land_snapshots(good, lake.path("bronze/fetched"), "paradas_by_linha")
    return rows


def fetch_positions_by_line(spark: SparkSession, input_root: str) -> DataFrame:
    """Replayed position calls: {cl, hr, vs} tagged with the request key, failures per key."""
    lake = Lake(spark, input_root)
    rows = feeds.position_snapshots(tables.feed_replies(spark, input_root))
    good = rows.where(F.col("error").isNull()).select("snapshot_ts", "cl", "hr", "vs")
    land_snapshots(good, lake.path("bronze/fetched"), "posicao_by_linha")
    return rows


QUARANTINE = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("elements", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)


def fetch_reply_validation(spark: SparkSession, input_root: str) -> DataFrame:
    """Outcome of every recorded call; unusable replies go to a quarantine table."""
    lake = Lake(spark, input_root)
    replies = tables.feed_replies(spark, input_root)
    out = feeds.reply_outcomes(replies)
    bad = out.where(~F.col("outcome").isin("ok", "empty")).withColumn("date", utc_date("requested_at"))
    # Checked dates without bad replies are cleared.
    write_dates(bad, lake.path("quarantine/replies"), snapshot_dates(replies, "requested_at"))
    return out


RECONCILE_WINDOW_S = 600


def stop_reply_reconciliation(spark: SparkSession, input_root: str, window_s: int = RECONCILE_WINDOW_S) -> DataFrame:
    """Landed stop snapshots checked against the raw replies they came from.

    Each usable stop reply is paired with the latest snapshot of its line
    taken at most ``window_s`` before the call.  The as-of pairing is an
    equi-join on (line, time bucket) with the reply copied into its own and
    the previous bucket, so only snapshots of the same ten minutes meet.
    """
    replies = feeds.with_kind(tables.feed_replies(spark, input_root)).where(
        (F.col("endpoint") == schemas.STOPS_BY_LINE) & (F.col("status") == 200) & (F.col("kind") == "array")
    )
    expected = replies.select(
        "reply_id", F.col("request_key").alias("cl"), "requested_at", F.from_json("body", T.ArrayType(schemas.STOP_ELEMENT)).alias("reply")
    ).where(F.size("reply") > 0)
    snaps = tables.stop_lists(spark, input_root).dropDuplicates(["cl", "snapshot_ts"])
    bucket_us = window_s * 1_000_000
    snaps_b = snaps.withColumn("_b", F.floor(F.unix_micros("snapshot_ts") / F.lit(bucket_us)))
    exp_b = expected.withColumn("_b0", F.floor(F.unix_micros("requested_at") / F.lit(bucket_us))).select(
        "*", F.explode(F.array(F.col("_b0"), F.col("_b0") - 1)).alias("_b")
    )
    cand = exp_b.join(snaps_b, ["cl", "_b"], "inner").where(
        (F.col("snapshot_ts") <= F.col("requested_at"))
        & (F.unix_micros("snapshot_ts") >= F.unix_micros("requested_at") - F.lit(bucket_us))
    )
    paired = first_per_group(cand.select("reply_id", "snapshot_ts", "paradas"), ["reply_id"], [F.col("snapshot_ts").desc()])
    joined = expected.join(paired, "reply_id", "left")
    state = F.when(F.col("snapshot_ts").isNull(), "missing").when(~F.col("reply").eqNullSafe(F.col("paradas")), "different")
    problems = joined.withColumn("state", state).where(F.col("state").isNotNull()).select(
        "reply_id", "cl", "snapshot_ts", "state"
    )
    used = paired.select("snapshot_ts", F.col("reply_id")).join(expected.select("reply_id", "cl"), "reply_id")
    extra = snaps.join(used, ["cl", "snapshot_ts"], "left_anti").select(
        F.lit(None).cast("bigint").alias("reply_id"), "cl", "snapshot_ts", F.lit("extra").alias("state")
    )
    return problems.unionByName(extra)


# ---------------------------------------------------------------------------
# DuckDB statements.

_LINE_STRUCT = '[{"cl":"BIGINT","lc":"BOOLEAN","lt":"VARCHAR","sl":"BIGINT","tl":"BIGINT","tp":"VARCHAR","ts":"VARCHAR"}]'
_STOP_STRUCT = '[{"cp":"BIGINT","np":"VARCHAR","ed":"VARCHAR","py":"DOUBLE","px":"DOUBLE"}]'
_POS_STRUCT = '{"hr":"VARCHAR","vs":[{"p":"VARCHAR","a":"BOOLEAN","ta":"VARCHAR","py":"DOUBLE","px":"DOUBLE"}]}'


def _error_sql(expects_array: bool) -> str:
    wanted = "array" if expects_array else "object"
    obj = "WHEN kind = 'object' THEN 'error_object'" if expects_array else ""
    return f"""CASE WHEN status IS NULL THEN 'timeout' WHEN status <> 200 THEN 'http_' || CAST(status AS VARCHAR)
      WHEN kind IS NULL OR kind = 'null' THEN 'null_body' WHEN kind = '{wanted}' THEN NULL {obj} ELSE 'not_json' END"""


FETCH_LINE_SEARCH_SQL = f"""
WITH c AS (SELECT *, {_error_sql(True)} AS error FROM (SELECT *, {_KIND_SQL} AS kind FROM feed_replies WHERE endpoint = '/Linha/Buscar'))
SELECT reply_id, requested_at AS snapshot_ts, x.cl, x.lc, x.lt, x.sl, x.tl, x.tp, x.ts, error
FROM (SELECT *, unnest(from_json(body, '{_LINE_STRUCT}')) AS x FROM c WHERE error IS NULL)
UNION ALL
SELECT reply_id, requested_at, NULL, NULL, NULL, NULL, NULL, NULL, NULL, error FROM c WHERE error IS NOT NULL
"""

FETCH_STOPS_BY_LINE_SQL = f"""
WITH c AS (SELECT *, {_error_sql(True)} AS error FROM (SELECT *, {_KIND_SQL} AS kind FROM feed_replies
           WHERE endpoint = '/Parada/BuscarParadasPorLinha'))
SELECT reply_id, requested_at AS snapshot_ts, request_key AS cl,
       CASE WHEN error IS NULL THEN from_json(body, '{_STOP_STRUCT}') END AS paradas, error
FROM c WHERE error IS NOT NULL OR json_array_length(trim(body)) > 0
"""

FETCH_POSITIONS_BY_LINE_SQL = f"""
WITH c AS (SELECT *, {_error_sql(False)} AS error FROM (SELECT *, {_KIND_SQL} AS kind FROM feed_replies
           WHERE endpoint = '/Posicao/Linha')),
p AS (SELECT *, CASE WHEN error IS NULL THEN from_json(body, '{_POS_STRUCT}') END AS r FROM c)
SELECT reply_id, requested_at AS snapshot_ts, request_key AS cl, r.hr AS hr, r.vs AS vs, error FROM p
"""

FETCH_REPLY_VALIDATION_SQL = f"""
WITH c AS (SELECT *, {_KIND_SQL} AS kind FROM feed_replies),
o AS (SELECT *, CASE WHEN status IS NULL THEN 'timeout' WHEN status <> 200 THEN 'http_error'
        WHEN kind IS NULL OR kind = 'null' THEN 'null_body' WHEN kind = 'invalid' THEN 'not_json'
        WHEN kind = 'object' AND endpoint IN ('/Linha/Buscar', '/Parada/BuscarParadasPorLinha') THEN 'error_object'
        WHEN kind = 'array' AND json_array_length(trim(body)) = 0 THEN 'empty' ELSE 'ok' END AS outcome FROM c)
SELECT reply_id, endpoint, request_key, requested_at, outcome,
       CAST(CASE WHEN outcome IN ('ok', 'empty') AND kind = 'array' THEN json_array_length(trim(body))
                 WHEN outcome = 'ok' AND kind = 'object' THEN json_array_length(trim(body), '$.vs') END AS BIGINT) AS elements
FROM o
"""

STOP_REPLY_RECONCILIATION_SQL = f"""
WITH e AS (SELECT reply_id, request_key AS cl, requested_at, from_json(body, '{_STOP_STRUCT}') AS reply
           FROM (SELECT *, {_KIND_SQL} AS kind FROM feed_replies)
           WHERE endpoint = '/Parada/BuscarParadasPorLinha' AND status = 200 AND kind = 'array'
             AND json_array_length(trim(body)) > 0),
s AS (SELECT DISTINCT ON (cl, snapshot_ts) cl, snapshot_ts, paradas FROM stop_lists),
c AS (SELECT e.reply_id, s.snapshot_ts, s.paradas,
             row_number() OVER (PARTITION BY e.reply_id ORDER BY s.snapshot_ts DESC) AS rn
      FROM e JOIN s ON e.cl = s.cl AND s.snapshot_ts <= e.requested_at
                   AND epoch_us(s.snapshot_ts) >= epoch_us(e.requested_at) - 600000000),
p AS (SELECT * FROM c WHERE rn = 1)
SELECT e.reply_id, e.cl, p.snapshot_ts, CASE WHEN p.snapshot_ts IS NULL THEN 'missing' ELSE 'different' END AS state
FROM e LEFT JOIN p ON e.reply_id = p.reply_id
WHERE p.snapshot_ts IS NULL OR e.reply IS DISTINCT FROM p.paradas
UNION ALL
SELECT NULL, s.cl, s.snapshot_ts, 'extra' FROM s
WHERE NOT EXISTS (SELECT 1 FROM p JOIN e ON p.reply_id = e.reply_id WHERE e.cl = s.cl AND p.snapshot_ts = s.snapshot_ts)
"""
