"""What the feed really sends: its fields and types, since when, and bronze read by them.

Declared schemas read a renamed field as null and say nothing.  This report lists every
field of every usable reply, so a new, missing or retyped one shows on its first day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake import schemas
from ridelake.operators.json_fields import inferred_type, json_fields
from ridelake.sources import tables

ENDPOINTS = dict(zip(schemas.BRONZE_DATASETS, (schemas.LINE_SEARCH, schemas.STOPS_BY_LINE, schemas.POSITIONS_BY_LINE)))


def reply_fields(replies: DataFrame) -> DataFrame:
    """Fields of all replies with status 200 that are JSON: endpoint, path, type, occurrences, first_seen, last_seen."""
    return json_fields(replies.where("status = 200"), "endpoint", "body", "requested_at")


def infer_feed_schema(spark: SparkSession, input_root: str) -> DataFrame:
    """Fields and types found in all recorded replies, those of the two-minute polls included."""
    columns = ["endpoint", "requested_at", "status", "body"]
    polls = tables.poll_replies(spark, input_root).withColumn("endpoint", F.lit(schemas.POSITIONS_BY_LINE))
    return reply_fields(tables.feed_replies(spark, input_root).select(columns).unionByName(polls.select(columns)))


def bronze_schema(fields: DataFrame, dataset: str) -> T.StructType:
    """Schema of a landed dataset by what its endpoint sends, for ``read_snapshots``.

    Landing adds the fetch time, and the key of the call as ``cl`` where calls have one.
    An endpoint that sent no records leaves only these.  Replies of another shape, such as
    an error object in place of a list, are not landed and do not count.
    """
    records = "object" if ENDPOINTS[dataset] == schemas.POSITIONS_BY_LINE else "array"
    shape = F.col("path").startswith("$[]") if records == "array" else F.col("path").startswith("$.")
    reply = inferred_type(fields, (F.col("endpoint") == ENDPOINTS[dataset]) & (shape | ((F.col("path") == "$") & (F.col("type") == records))))
    added = [T.StructField("snapshot_ts", T.TimestampType())]
    if ENDPOINTS[dataset] == schemas.STOPS_BY_LINE:
        own = [T.StructField("paradas", reply)] if isinstance(reply, T.ArrayType) else []
    else:
        record = reply.elementType if isinstance(reply, T.ArrayType) else reply
        own = record.fields if isinstance(record, T.StructType) else []
    if ENDPOINTS[dataset] != schemas.LINE_SEARCH:
        added.append(T.StructField("cl", T.StringType()))
    taken = {f.name for f in added}
    return T.StructType(added + [f for f in own if f.name.lower() not in taken])


# ---------------------------------------------------------------------------
# DuckDB statement.

INFER_FEED_SCHEMA_SQL = r"""
WITH replies AS (
  SELECT endpoint, requested_at, status, body FROM feed_replies
  UNION ALL SELECT '/Posicao/Linha', requested_at, status, body FROM poll_replies),
v AS (SELECT endpoint, requested_at, unnest((SELECT list({'k': t.fullkey, 't': t.type}) FROM json_tree(body) t)) AS f
      FROM replies WHERE status = 200 AND json_valid(body))
SELECT endpoint, replace(regexp_replace(f.k, '\[[0-9]+\]', '[]', 'g'), '"', '') AS path,
       CASE f.t WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer' ELSE lower(f.t) END AS type,
       count(*) AS occurrences, min(requested_at) AS first_seen, max(requested_at) AS last_seen
FROM v GROUP BY ALL
"""
