"""Shared pieces of the streaming jobs: the bronze source and the run helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from ridelake import schemas
from ridelake.plans.silver import Lake
from ridelake.plans.storage import land_all
from ridelake.sinks.bronze import JSON_TIMESTAMP_FORMAT, few_listing_tasks

POSITIONS_DATASET = "posicao_by_linha"
# Snapshot files taken per micro-batch at most.  One poll of one fetcher is
# one file of some kilobytes; live polling brings a few per trigger, and a catch-up
# run after a pause is split into batches of this many, about a month and a half of
# polls.  Every batch has a fixed cost of seconds, so small ones would make up most of the run.
DEFAULT_FILES_PER_BATCH = 32_768
WHOLE_FILES = "path string, modificationTime timestamp, length bigint, content binary"
# What opening a file counts for when files are dealt to tasks.  Spark's 4 MB is two hundred times
# what a poll's file holds, and would start a task for every few files.
OPEN_COST = "spark.sql.files.openCostInBytes"
POLL_OPEN_COST = 256 * 1024


def bronze_positions_root(lake: Lake) -> str:
    return f"{lake.path('bronze/landed')}/{POSITIONS_DATASET}"


def position_stream(
    spark: SparkSession, path: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH, schema: T.StructType = schemas.POSITION_POLLS
) -> DataFrame:
    """New position snapshot records under ``path`` as a stream, with the raw table's columns or those of ``schema``.

    Records carry their time themselves, so the folders' labels are not read: Spark would make
    a partition of each folder, at every listing and again in every batch.  Files are read whole
    and their lines parsed afterwards, as Spark's JSON reader takes far longer to get ready for
    a file than to parse the few records of a poll; so they must not be compressed.
    """
    reader = spark.readStream.format("binaryFile").schema(WHOLE_FILES).option("recursiveFileLookup", "true")
    with few_listing_tasks(spark):
        files = reader.option("maxFilesPerTrigger", files_per_batch).load(path)
    lines = files.select(F.explode(F.split(F.col("content").cast("string"), "\n")).alias("line")).where("line != ''")
    record = F.from_json("line", schema, {"timestampFormat": JSON_TIMESTAMP_FORMAT})
    return lines.select(record.alias("record")).select("record.*")


def landed_position_stream(
    lake: Lake, files_per_batch: int = DEFAULT_FILES_PER_BATCH, schema: T.StructType = schemas.POSITION_POLLS
) -> DataFrame:
    """Land any new raw polls as bronze snapshots, then stream the bronze folder."""
    land_all(lake, [POSITIONS_DATASET])
    return position_stream(lake.spark, bronze_positions_root(lake), files_per_batch, schema)


def checkpoint_for(lake: Lake, name: str) -> str:
    return lake.path(f"stream/_checkpoints/{name}")


@contextmanager
def many_files_a_task(spark: SparkSession) -> Iterator[None]:
    """Let streams that are started meanwhile read many small files in each task."""
    before = spark.conf.get(OPEN_COST)
    spark.conf.set(OPEN_COST, POLL_OPEN_COST)
    try:
        yield
    finally:
        spark.conf.set(OPEN_COST, before)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> None:
    """Process everything available now in micro-batches, then stop; running out of time is an error."""
    spark = SparkSession.active()
    with few_listing_tasks(spark), many_files_a_task(spark):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"streaming query not caught up after {timeout_s} s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def write_batch_partitioned(df: DataFrame, path: str, batch_id: int, partitions: list[str]) -> None:
    """Write one micro-batch under ``batch_id``; a replayed batch replaces its own partitions."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions, "batch_id")
        .parquet(path)
    )


def for_each_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a batch function so an empty micro-batch costs one cheap check."""

    def run(df: DataFrame, batch_id: int) -> None:
        if df.isEmpty():
            return
        fn(df, batch_id)

    return run
