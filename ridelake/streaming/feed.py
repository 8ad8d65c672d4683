"""Streaming from the vehicle feed itself: replies to bronze, and an account of every call.

Each micro-batch lands its usable replies, one snapshot per poll, and stores what it saw of
each poll and line under its batch id.  Landing skips what is landed, and a replayed batch
replaces its own account, so a restart repeats nothing.  A call that is made again later lands in a
later batch and is added to its own poll when the account is read.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import line_code, utc_date
from ridelake.plans.quality import _KIND_SQL
from ridelake.plans.silver import LINE_CODE_SQL, Lake
from ridelake.sinks.bronze import land_snapshots
from ridelake.sources.feeds import POSITION_REPLY, call_error, with_kind
from ridelake.sources.poll_feed import PollFeed
from ridelake.streaming.common import POSITIONS_DATASET, checkpoint_for, for_each_batch, run_until_caught_up, write_batch_partitioned

FIRST = "struct<answered_at:timestamp,reply_id:bigint,vehicles:bigint>"
ACCOUNT = f"polled_at timestamp, cl bigint, calls bigint, failed bigint, first {FIRST}, date date, batch_id bigint"


def judged_calls(replies: DataFrame) -> DataFrame:
    """Recorded vehicle calls with their line code ``cl`` and ``error``, null for a usable reply."""
    return with_kind(replies).select("*", line_code("request_key").alias("cl"), call_error(False).alias("error"))


def account(calls: DataFrame) -> DataFrame:
    """Calls, failures and the first usable reply per poll and line: polled_at, cl, calls, failed, first."""
    vehicles = F.from_json("body", "vs array<string>")["vs"]
    first = F.struct(F.col("requested_at").alias("answered_at"), "reply_id", F.when(vehicles.isNull(), 0).otherwise(F.size(vehicles)).cast("bigint").alias("vehicles"))
    return calls.groupBy("polled_at", "cl").agg(
        F.count(F.lit(1)).alias("calls"), F.count("error").alias("failed"), F.min(F.when(F.col("error").isNull(), first)).alias("first")
    )


def merged_accounts(parts: DataFrame) -> DataFrame:
    """One row per poll and line from the accounts of any number of batches."""
    total = parts.groupBy("polled_at", "cl").agg(F.sum("calls").alias("calls"), F.sum("failed").alias("failed"), F.min("first").alias("first"))
    return total.select("polled_at", "cl", "calls", "failed", "first.answered_at", "first.vehicles")


def run_feed_stream(lake: Lake, feed: str, root: str) -> None:
    """Bring all calls that ``feed`` gained since the last run into ``root``: ``bronze`` and ``calls``."""
    spark = lake.spark
    spark.dataSource.register(PollFeed)

    def handle(batch: DataFrame, batch_id: int) -> None:
        calls = judged_calls(batch).persist(StorageLevel.DISK_ONLY)
        reply = calls.where("error IS NULL").withColumn("reply", F.from_json("body", POSITION_REPLY))
        # A key that is no line code stays as it was sent.
        key = F.coalesce(F.col("cl").cast("string"), "request_key").alias("cl")
        land_snapshots(reply.select(F.col("polled_at").alias("snapshot_ts"), key, "reply.hr", "reply.vs"), f"{root}/bronze", POSITIONS_DATASET)
        write_batch_partitioned(account(calls).withColumn("date", utc_date("polled_at")), f"{root}/calls", batch_id, ["date"])
        calls.unpersist()

    stream = spark.readStream.format(PollFeed.name()).load(feed)
    run_until_caught_up(stream.writeStream.foreachBatch(for_each_batch(handle)), checkpoint_for(lake, "feed_polls"))


def read_account(spark: SparkSession, root: str) -> DataFrame:
    """Every line called in every poll so far: polled_at, cl, calls, failed, answered_at, vehicles."""
    try:
        parts = spark.read.schema(ACCOUNT).parquet(f"{root}/calls")
    except AnalysisException:
        parts = spark.createDataFrame([], ACCOUNT)
    return merged_accounts(parts)


def stream_feed_polls(spark: SparkSession, input_root: str) -> DataFrame:
    """Read the recorded vehicle calls as a stream; how each line was answered in each poll."""
    lake = Lake(spark, input_root)
    root = lake.path("stream/feed_polls")
    run_feed_stream(lake, f"{input_root.rstrip('/')}/poll_replies.parquet", root)
    return read_account(spark, root)


# ---------------------------------------------------------------------------
# DuckDB statement.

STREAM_FEED_POLLS_SQL = f"""
WITH c AS (SELECT *, {LINE_CODE_SQL.format(c='request_key')} AS cl, coalesce(status = 200 AND {_KIND_SQL} = 'object', false) AS usable FROM poll_replies),
r AS (SELECT *, CASE WHEN usable THEN trim(body) END AS reply, row_number() OVER (PARTITION BY polled_at, cl, usable ORDER BY requested_at, reply_id) AS nth FROM c)
SELECT polled_at, cl, count(*) AS calls, count(*) FILTER (WHERE NOT usable) AS failed,
       min(requested_at) FILTER (WHERE usable) AS answered_at,
       CAST(max(CASE WHEN json_type(reply, '$.vs') = 'ARRAY' THEN json_array_length(reply, '$.vs') ELSE 0 END)
            FILTER (WHERE usable AND nth = 1) AS BIGINT) AS vehicles
FROM r GROUP BY polled_at, cl
"""
