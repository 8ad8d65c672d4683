"""Where the lake's tables live, and how a job replaces some dates of a table.

Tables are Parquet folders partitioned by ``date``.  A job that rebuilds some
dates replaces exactly those partitions: dates with rows are swapped in by a
dynamic partition overwrite, and a rebuilt date that came out empty is
overwritten with an empty frame, so it reads back empty instead of keeping
stale rows.  Other dates are never touched, and running a job twice leaves the
same table.
"""

from __future__ import annotations

import datetime as dt
import gc
import hashlib
import os
import uuid
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions import utc_date

LAKE_CONF = "spark.ridelake.lake"


def lake_base(spark: SparkSession) -> str:
    """The shared folder that holds the lake.

    ``spark.ridelake.lake`` if set; otherwise a ``ridelake`` folder inside the
    cluster's shared ``spark.checkpoint.dir``.
    """
    explicit = spark.conf.get(LAKE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    ckpt = conf_dir or spark.sparkContext.getCheckpointDir()
    if not ckpt:
        raise RuntimeError(f"set {LAKE_CONF} or spark.checkpoint.dir to a shared folder")
    return ckpt.rstrip("/") + "/ridelake"


def lake_for(spark: SparkSession, input_root: str) -> str:
    """Lake folder for one input root and library version.

    Lakes built from different inputs never mix, and a release that changes
    table layouts starts a fresh lake instead of resuming old stream
    checkpoints against new formats.
    """
    from ridelake import __version__

    key = os.path.abspath(input_root) if "://" not in input_root else input_root
    digest = hashlib.sha1(key.encode()).hexdigest()[:12]
    return f"{lake_base(spark)}/lake-{digest}-v{__version__}"


def checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the session has a reliable checkpoint folder and return it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        sc.setCheckpointDir(lake_base(spark) + "/_checkpoints")
        current = sc.getCheckpointDir()
    return current


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, keep it in the shared checkpoint folder and forget how it was made.

    A plain ``checkpoint()`` computes its last stage twice, for the count and for the
    files; here the second pass reads a copy on the executors' disks, which is dropped
    afterwards and recomputed if an executor is lost meanwhile.
    """
    checkpoint_dir(df.sparkSession)
    computed = df.persist(StorageLevel.DISK_ONLY)
    out = computed.checkpoint(eager=True)
    computed.unpersist()
    return out


def release_unused(spark: SparkSession) -> None:
    """Delete shuffle files and copies that no DataFrame needs any more.

    Spark does so when the driver's memory is collected, which a loop of small jobs
    rarely causes; until then every round's files stay on the executors' disks.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


# Tasks that the snapshots of one date are dealt to, and so files of that date.
DATE_PARTS = 4


def gather_dates(snapshots: DataFrame, ts_col: str = "snapshot_ts") -> DataFrame:
    """Bring the snapshots of a UTC date into a few tasks, for a table written by date.

    Spark packs small files into tasks by size, so that each task holds many dates and writes a
    file for every one of them.
    """
    return snapshots.repartition(utc_date(ts_col), F.pmod(F.hash(ts_col), F.lit(DATE_PARTS)))


def write_dates(
    df: DataFrame,
    path: str,
    dates: Iterable[dt.date] | None = None,
    partition_col: str = "date",
    max_records_per_file: int | None = None,
    compression: str | None = None,
) -> list[dt.date]:
    """Replace the given dates of the table at ``path`` with the rows of ``df``.

    ``dates`` lists every date being rebuilt; those without rows in ``df`` are
    cleared.  When ``dates`` is None only the dates present in ``df`` change.
    Returns the dates replaced, observed while writing (no extra pass).
    """
    seen = Observation("written_dates")
    observed = df.observe(seen, F.collect_set(F.col(partition_col)).alias("dates"))
    writer = observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if compression:
        writer = writer.option("compression", compression)
    writer.partitionBy(partition_col).parquet(path)
    written = set(seen.get.get("dates") or [])
    if dates is None:
        return sorted(written)
    empty = df.drop(partition_col).limit(0)
    for day in sorted(set(dates) - written):
        # A rebuilt date without rows: overwrite its folder with an empty frame.
        empty.write.mode("overwrite").parquet(f"{path}/{partition_col}={day.isoformat()}")
    return sorted(set(dates) | written)


def read_dates(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    dates: Iterable[dt.date] | None = None,
    partition_col: str = "date",
) -> DataFrame:
    """Read a date-partitioned table back in ``schema`` column order."""
    df = spark.read.schema(schema).parquet(path)
    if dates is not None:
        df = df.where(F.col(partition_col).isin(sorted(set(dates))))
    return df.select([f.name for f in schema.fields])


def write_table(df: DataFrame, path: str, replace: str = "dates", partition_col: str = "date", dates: Iterable[dt.date] | None = None) -> list[dt.date]:
    """Write a date-partitioned table.

    ``replace='dates'`` swaps in only the dates written (see ``write_dates``);
    ``replace='table'`` replaces the whole table, schema included.
    """
    if replace == "table":
        df.write.mode("overwrite").partitionBy(partition_col).parquet(path)
        return []
    if replace != "dates":
        raise ValueError("replace must be 'dates' or 'table'")
    return write_dates(df, path, dates, partition_col)


def not_built(state: DataFrame, path: str) -> DataFrame:
    """Rows of ``state`` that ``note_built`` has not noted at ``path``."""
    try:
        return state.join(state.sparkSession.read.schema(state.schema).parquet(path), state.columns, "left_anti")
    except AnalysisException:
        return state


def note_built(state: DataFrame, path: str) -> None:
    """Note, once their results are stored, the rows that they were built from."""
    state.coalesce(1).write.mode("append").parquet(path)


VERSIONS = "number bigint, folder string"


def _latest_version(spark: SparkSession, path: str) -> tuple[int, str] | None:
    try:
        return spark.read.schema(VERSIONS).parquet(f"{path}/versions").orderBy(F.desc("number"), "folder").first()
    except AnalysisException:
        return None


def write_version(df: DataFrame, path: str) -> None:
    """Store ``df`` as the newest version of the table at ``path``.

    ``df`` may read the version before.  A run that is cut off leaves that one in force, as
    readers take a version only once it is complete and listed.  Earlier versions stay until a
    retention rule of the storage removes them.
    """
    folder = f"version-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{folder}")
    latest = _latest_version(df.sparkSession, path)
    listed = df.sparkSession.range(1).select(F.lit(latest[0] + 1 if latest else 1).cast("bigint").alias("number"), F.lit(folder).alias("folder"))
    note_built(listed, f"{path}/versions")


def read_version(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest version of a table stored by ``write_version``; without any, an empty table."""
    latest = _latest_version(spark, path)
    return spark.createDataFrame([], schema) if latest is None else spark.read.schema(schema).parquet(f"{path}/{latest[1]}")
