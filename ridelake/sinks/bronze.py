"""Bronze layer: raw snapshots landed as JSON, one folder per fetch time.

A snapshot lands under ``<root>/<dataset>/dt_ingestion=<label>/`` where the
label is the UTC fetch time as ``yyyy-MM-dd_HH-mm-ss``.  Landing is
write-once: records already present are skipped, so a repeated run never
duplicates a snapshot, one that was cut off is completed, and a streaming
reader of the folder never sees rewritten files.  Records keep null fields and
microsecond timestamps so that reading them back gives the input rows.

A ledger beside the root notes what each run landed: number of records and an
order-free sum over them, per label.  So a run looks only at the folder names of the
days it brings, never at what other days hold, and at the records of a folder only
where the ledger does not vouch for them.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby

from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions import snapshot_label
from ridelake.sinks.lake import cut_lineage

LABEL_COL = "dt_ingestion"
# For more days than these, one listing of the whole dataset is cheaper.
FEW_DAYS = 7
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List folders with a few tasks a core; Spark would start one task for each, up to 10,000 a listing."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, 4 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Files stored under ``root`` with their sizes (file contents are not read).

    Columns: path, length, plus any partition columns found in the folder
    names.  A missing root lists nothing.
    """
    try:
        with few_listing_tasks(spark):
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(root)
    except AnalysisException:
        return spark.createDataFrame([], "path string, length bigint")
    return files.drop("content", "modificationTime")


def files_state(spark: SparkSession, root: str) -> DataFrame:
    """One row that changes when files under ``root`` are added, removed or rewritten: files, bytes, content."""
    files = spark.read.format("binaryFile").load(root)
    content = F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(20,0)")
    return files.agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"), F.sum(content).cast("decimal(38,0)").alias("content"))


def landed_labels(spark: SparkSession, dataset_root: str, days: list[dt.date] | None = None) -> DataFrame:
    """Distinct snapshot labels already landed under one dataset folder; for a few ``days`` only their folders are listed."""
    few = days is not None and len(days) <= FEW_DAYS
    labels = spark.createDataFrame([], f"{LABEL_COL} string")
    for root in [f"{dataset_root}/{LABEL_COL}={day.isoformat()}_*/*" for day in days] if few else [dataset_root]:
        files = list_objects(spark, root)
        labels = labels.unionByName(files.select(F.regexp_extract("path", rf"/{LABEL_COL}=([^/]+)/[^/]+$", 1).alias(LABEL_COL)))
    return labels.where(F.col(LABEL_COL) != "").distinct()


LEDGER = "dt_ingestion string, records bigint, content decimal(38,0), first_ts timestamp, last_ts timestamp, date date"


def read_ledger(spark: SparkSession, root: str, dataset: str, days: Iterable[dt.date] | None = None) -> DataFrame:
    """What is known to be landed: records, content, first_ts and last_ts of each label, of all days or the given ones."""
    try:
        entries = spark.read.schema(LEDGER).parquet(f"{root.rstrip('/')}-ledger/{dataset}")
    except AnalysisException:
        entries = spark.createDataFrame([], LEDGER)
    if days is not None:
        entries = entries.where(F.col("date").isin(list(days)))
    return entries.groupBy(LABEL_COL, "date").agg(
        F.sum("records").alias("records"), F.sum("content").cast("decimal(38,0)").alias("content"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
    )


def label_contents(snapshots: DataFrame, ts_col: str) -> DataFrame:
    """Of each label: number of records, an order-free sum over them, and their first and last time."""
    record = F.xxhash64(*snapshots.drop(LABEL_COL).columns).cast("decimal(20,0)")
    return snapshots.groupBy(LABEL_COL).agg(
        F.count(F.lit(1)).alias("records"), F.sum(record).cast("decimal(38,0)").alias("content"),
        F.min(ts_col).alias("first_ts"), F.max(ts_col).alias("last_ts"),
    )


def _local_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as a plain path if it is on a local or mounted disk."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    on_disk = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme() == "file"
    return place.toUri().getPath() if on_disk else None


def _file_writer(folder: str) -> Callable[[Iterable[Row]], None]:
    """A function that writes a task's rows (label, record), sorted by label, as one JSON file per label.

    A file gets its name once it is complete, and a task that is run again replaces its own files.
    """
    run = uuid.uuid4().hex

    def write(rows: Iterable[Row]) -> None:
        name = f"part-{TaskContext.get().partitionId():05d}-{run}.json"
        for label, records in groupby(rows, key=lambda row: row[0]):
            place = f"{folder}/{LABEL_COL}={label}"
            os.makedirs(place, exist_ok=True)
            unfinished = f"{place}/.{name}-{uuid.uuid4().hex}"
            with open(unfinished, "w", encoding="utf-8", newline="\n") as out:
                out.writelines(f"{record}\n" for _, record in records)
            os.replace(unfinished, f"{place}/{name}")

    return write


def _write(records: DataFrame, target: str) -> None:
    """Append records to the folders of their labels.

    Labels are dealt out over all cores, however few files the records come from, and a
    label's records come together in one file.  On a disk the tasks create the many small files
    themselves: Hadoop starts a process to set permissions for each folder and file, which
    takes far longer than writing them.
    """
    options = {"ignoreNullFields": "false", "timestampFormat": JSON_TIMESTAMP_FORMAT}
    folder = _local_folder(records.sparkSession, target)
    if folder is None:
        records.hint("rebalance", LABEL_COL).write.mode("append").partitionBy(LABEL_COL).options(**options).json(target)
        return
    record = F.to_json(F.struct(*[c for c in records.columns if c != LABEL_COL]), options)
    rows = records.select(LABEL_COL, record.alias("record")).repartition(LABEL_COL).sortWithinPartitions(LABEL_COL)
    rows.foreachPartition(_file_writer(folder))


def land_snapshots(df: DataFrame, root: str, dataset: str, ts_col: str = "snapshot_ts") -> list[dt.date]:
    """Append the records of ``df`` that are not landed yet; returns the UTC dates it holds.

    Records without a time have no label and are not landed.

    Labels without a folder are written as they are, and those that the ledger has with
    the same content are skipped.  What is left, such as a label whose landing was cut off
    or that gained records, is compared with its folder record by record.
    """
    spark = df.sparkSession
    target = f"{root.rstrip('/')}/{dataset}"
    labelled = df.withColumn(LABEL_COL, snapshot_label(ts_col))
    brought = cut_lineage(label_contents(labelled, ts_col).withColumn("date", F.to_date(F.left(LABEL_COL, F.lit(10)))))
    # One entry per day of data.
    days = sorted(r.date for r in brought.select("date").distinct().collect() if r.date is not None)
    if not days:
        return []
    known = cut_lineage(landed_labels(spark, target, days))
    new = brought.join(known, LABEL_COL, "left_anti")
    if known.isEmpty():
        _write(labelled.where(F.col(LABEL_COL).isNotNull()), target)
    else:
        ledger = read_ledger(spark, root, dataset, days)
        _write(labelled.join(new.select(LABEL_COL), LABEL_COL, "left_semi"), target)
        same = [LABEL_COL, "records", "content"]
        open_ = cut_lineage(brought.join(known, LABEL_COL, "left_semi").join(ledger.select(*same), same, "left_anti").select(LABEL_COL))
        if not open_.isEmpty():
            open_days = [r[0] for r in open_.select(F.to_date(F.left(LABEL_COL, F.lit(10)))).distinct().collect()]
            landed = read_snapshots(spark, root, dataset, df.schema, day_folders(open_days)).where(of_days(open_days)).select(labelled.columns)
            landed = cut_lineage(_of_labels(landed, open_))
            missing = cut_lineage(_of_labels(labelled, open_).exceptAll(landed))
            _write(missing, target)
            # The ledger gains what it lacks, whether this run landed it or one that was cut off.
            every = label_contents(landed.unionByName(missing), ts_col).join(ledger.select(LABEL_COL, F.col("records").alias("r"), F.col("content").alias("c")), LABEL_COL, "left")
            lacking = every.select(
                LABEL_COL, (F.col("records") - F.coalesce("r", F.lit(0))).alias("records"),
                (F.col("content") - F.coalesce("c", F.lit(0))).cast("decimal(38,0)").alias("content"), "first_ts", "last_ts",
                F.to_date(F.left(LABEL_COL, F.lit(10))).alias("date"),
            )
            new = new.unionByName(cut_lineage(lacking.where("records != 0 OR content != 0")))
    # One file a day, written by as many tasks as there are cores.
    by_day = new.repartition(spark.sparkContext.defaultParallelism, "date")
    by_day.write.mode("append").partitionBy("date").parquet(f"{root.rstrip('/')}-ledger/{dataset}")
    return days


def _of_labels(records: DataFrame, labels: DataFrame) -> DataFrame:
    return records.join(labels, LABEL_COL, "left_semi").select(records.columns)


def read_snapshots(spark: SparkSession, root: str, dataset: str, schema: T.StructType | None, folders: list[str] | None = None) -> DataFrame:
    """Read a landed dataset back with a declared schema (plus the label column).

    Without a schema, Spark reads all files once more beforehand to infer one.  ``folders`` limits the reading, and the listing before it, to folder names or patterns
    of names below the dataset; at least one must exist.
    """
    base = f"{root.rstrip('/')}/{dataset}"
    reader = spark.read.option("timestampFormat", JSON_TIMESTAMP_FORMAT).option("basePath", base)
    if schema is None:
        reader = reader.option("inferTimestamp", "true")
    else:
        reader = reader.schema(T.StructType(list(schema.fields) + [T.StructField(LABEL_COL, T.StringType())]))
    with few_listing_tasks(spark):
        return reader.json(base if folders is None else [f"{base}/{folder}" for folder in folders])


def day_folders(days: Iterable[dt.date]) -> list[str] | None:
    """Patterns of the folders of a few days, for ``read_snapshots``; for more days None, which is all folders.

    Each pattern goes through the names of all folders, so for many days one listing is
    cheaper; ``of_days`` then chooses from it.
    """
    names = sorted({day.isoformat() for day in days})
    return [f"{LABEL_COL}={name}_*" for name in names] if len(names) <= FEW_DAYS else None


def of_days(days: Iterable[dt.date]) -> Column:
    """Whether a record's label is of one of the days; other days' files are not opened."""
    return F.left(LABEL_COL, F.lit(10)).isin(sorted({day.isoformat() for day in days}))


def scan_snapshots(spark: SparkSession, root: str, dataset: str, schema: T.StructType, day: str | None = None) -> DataFrame:
    """One day's snapshots of a landed dataset (all when ``day``, ``yyyy-MM-dd``, is None); a day without any gives an empty frame."""
    try:
        return read_snapshots(spark, root, dataset, schema, None if day is None else [f"{LABEL_COL}={day}_*"])
    except AnalysisException:
        return spark.createDataFrame([], T.StructType(list(schema.fields) + [T.StructField(LABEL_COL, T.StringType())]))
