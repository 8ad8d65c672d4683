"""Streams equal their batch counterparts, survive restarts and heal late dimensions."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake import schemas
from ridelake.plans.silver import SILVER_POSITIONS_SQL

UTC = dt.timezone.utc


def _write_raw(spark, root, name, rows):
    spark.createDataFrame(rows, schemas.RAW_TABLES[name]).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))


def test_a_stream_does_not_take_folders_for_partitions(spark, scratch_dir):
    from ridelake.streaming.common import position_stream, run_until_caught_up

    poll = spark.createDataFrame([(dt.datetime(2025, 3, 10, tzinfo=UTC), "11", "21:02", [])], schemas.POSITION_POLLS)
    for folder in ("dt_ingestion=2025-03-10_00-00-00", "day=2025-03-11/dt_ingestion=2025-03-11_00-00-00"):
        poll.write.json(f"{scratch_dir}/landed/{folder}")
    writer = position_stream(spark, f"{scratch_dir}/landed").writeStream.format("parquet").option("path", f"{scratch_dir}/out")
    run_until_caught_up(writer, f"{scratch_dir}/checkpoint")
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 2


def test_a_stream_reads_many_small_files_in_each_task(spark, scratch_dir):
    from ridelake.streaming.common import position_stream, run_until_caught_up

    start = dt.datetime(2025, 3, 10, tzinfo=UTC)
    polls = [(start + dt.timedelta(minutes=2 * i), "11", "21:02", [("70001", True, "2025-03-10T00:01:40Z", -23.5, None)]) for i in range(200)]
    raw = spark.createDataFrame(polls, schemas.POSITION_POLLS)
    raw.repartition(200, "snapshot_ts").write.option("maxRecordsPerFile", 1).json(f"{scratch_dir}/landed")
    tasks, before = [], spark.conf.get("spark.sql.files.maxPartitionBytes")

    def handle(batch, batch_id):
        tasks.append(batch.rdd.getNumPartitions())
        batch.write.parquet(f"{scratch_dir}/out")

    spark.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    try:
        run_until_caught_up(position_stream(spark, f"{scratch_dir}/landed").writeStream.foreachBatch(handle), f"{scratch_dir}/checkpoint")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(tasks) == 1 and tasks[0] < 50
    streamed = spark.read.schema(raw.schema).parquet(f"{scratch_dir}/out")
    assert streamed.count() == 200 and streamed.exceptAll(raw).isEmpty()
