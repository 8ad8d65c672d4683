"""Raw feed tables stored as Parquet under one input root.

Each table lives at ``<root>/<name>.parquet`` and is read with its declared
schema, so no footer-merging pass is needed and every job sees the same types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` (one of ``schemas.RAW_TABLES``) under ``root``."""
    schema = schemas.RAW_TABLES[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


def route_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "route_lines")


def stop_lists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_lists")


def position_polls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "position_polls")


def feed_replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_replies")


def poll_replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "poll_replies")


def corridors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "corridors")


def corridor_stops(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "corridor_stops")
