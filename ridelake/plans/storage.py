"""Storage and ingestion utilities: bronze landing, listings, labels, URIs,
JSON encoding, CSV export, key selection, and the daily and backfill jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake import schemas
from ridelake.functions import encode_json, label_to_timestamp, request_url, snapshot_label, split_uri, utc_date
from ridelake.operators.flatten import on_day
from ridelake.operators.selection import contains_ignoring_case, smallest_keys
from ridelake.plans import gold as gold_plan
from ridelake.plans import silver
from ridelake.plans.silver import LINE_CODE_SQL, UTC_DATE_SQL, Lake
from ridelake.sinks.bronze import LABEL_COL, files_state, land_snapshots, list_objects, read_snapshots
from ridelake.sinks.lake import checkpoint_dir, not_built, note_built, read_dates, write_dates
from ridelake.sources import tables

DATASETS = list(schemas.BRONZE_DATASETS.items())


def _raw(spark: SparkSession, input_root: str, table: str) -> DataFrame:
    return tables.read_table(spark, input_root, table)


def land_all(lake: Lake, datasets: list[str] | None = None) -> str:
    """Land the raw feeds (all three, or the named datasets) as bronze JSON snapshots.

    A feed whose files are the same as at its last landing is not read again.  Returns the
    bronze root.
    """
    root = lake.path("bronze/landed")
    for dataset, table in DATASETS:
        if datasets is None or dataset in datasets:
            files, noted = files_state(lake.spark, f"{lake.input_root.rstrip('/')}/{table}.parquet"), f"{root}-inputs/{dataset}"
            if not not_built(files, noted).isEmpty():
                land_snapshots(_raw(lake.spark, lake.input_root, table), root, dataset)
                note_built(files, noted)
    return root


def land_bronze_snapshots(spark: SparkSession, input_root: str) -> DataFrame:
    """Land every snapshot once under a folder named by its fetch time; report what was landed."""
    root = land_all(Lake(spark, input_root))
    parts = [
        read_snapshots(spark, root, dataset, schemas.RAW_TABLES[table])
        .groupBy(LABEL_COL)
        .agg(F.count(F.lit(1)).alias("records"), F.min("snapshot_ts").alias("first_ts"), F.max("snapshot_ts").alias("last_ts"))
        .select(F.lit(dataset).alias("dataset"), LABEL_COL, "records", "first_ts", "last_ts")
        for dataset, table in DATASETS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_listing(spark: SparkSession, input_root: str) -> DataFrame:
    """Object paths and byte sizes stored under the landed bronze layer."""
    lake = Lake(spark, input_root)
    root = land_all(lake)
    parts = []
    for dataset, _ in DATASETS:
        files = list_objects(spark, f"{root}/{dataset}")
        if LABEL_COL not in files.columns:
            files = files.withColumn(LABEL_COL, F.lit(None).cast("string"))
        parts.append(
            files.select(
                F.lit(dataset).alias("dataset"),
                F.col(LABEL_COL).cast("string").alias(LABEL_COL),
                F.concat(
                    F.lit(f"{dataset}/{LABEL_COL}="), F.col(LABEL_COL).cast("string"), F.lit("/"),
                    F.regexp_extract("path", r"([^/]+)$", 1),
                ).alias("object"),
                F.col("length").alias("bytes"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_record_counts(spark: SparkSession, input_root: str) -> DataFrame:
    """Records, list elements and distinct line texts per dataset snapshot."""
    elements = {"linhas": None, "paradas_by_linha": "paradas", "posicao_by_linha": "vs"}
    parts = []
    for dataset, table in DATASETS:
        df = _raw(spark, input_root, table)
        arr = elements[dataset]
        n = F.lit(1) if arr is None else F.greatest(F.coalesce(F.size(arr), F.lit(0)), F.lit(0))
        parts.append(
            df.groupBy("snapshot_ts").agg(
                F.count(F.lit(1)).alias("records"),
                F.sum(n).cast("bigint").alias("elements"),
                F.countDistinct(F.col("cl").cast("string")).alias("lines"),
            ).select(F.lit(dataset).alias("dataset"), "snapshot_ts", "records", "elements", "lines")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _all_snapshot_times(spark: SparkSession, input_root: str) -> DataFrame:
    out = None
    for _, table in DATASETS:
        ts = _raw(spark, input_root, table).select("snapshot_ts")
        out = ts if out is None else out.unionByName(ts)
    return out.distinct()


def snapshot_labels(spark: SparkSession, input_root: str) -> DataFrame:
    """Snapshot times as sortable, path-safe labels, and the labels parsed back."""
    ts = _all_snapshot_times(spark, input_root)
    labelled = ts.withColumn("label", snapshot_label("snapshot_ts"))
    return labelled.withColumn("parsed_back", label_to_timestamp("label"))


BRONZE_URI_ROOT = "s3a://bronze"


def split_storage_uri(spark: SparkSession, input_root: str) -> DataFrame:
    """Object-store URIs of every landed snapshot, split into bucket and object key."""
    parts = []
    for dataset, table in DATASETS:
        labels = _raw(spark, input_root, table).select(snapshot_label("snapshot_ts").alias("label")).distinct()
        parts.append(
            labels.select(
                F.concat(F.lit(f"{BRONZE_URI_ROOT}/{dataset}/{LABEL_COL}="), "label", F.lit("/data.json")).alias("uri")
            )
        )
    uris = parts[0]
    for p in parts[1:]:
        uris = uris.unionByName(p)
    bucket, key = split_uri("uri")
    return uris.select("uri", bucket.alias("bucket"), key.alias("object_key"))


def encode_lines_json(spark: SparkSession, input_root: str) -> DataFrame:
    """Each line record as JSON text that keeps null fields, as landed in bronze."""
    rl = tables.route_lines(spark, input_root)
    return rl.select("snapshot_ts", "cl", encode_json(F.struct(*schemas.LINE_FIELDS)).alias("json"))


FEED_BASE_URL = "https://transit-feed.invalid/v2.1"


def line_request_urls(lines: DataFrame, base_url: str) -> DataFrame:
    """Stop and position request URLs for every distinct line code."""
    codes = lines.select("cl").where(F.col("cl").isNotNull()).distinct()
    return codes.select(
        "cl",
        request_url(base_url, schemas.STOPS_BY_LINE + "?codigoLinha=", F.col("cl")).alias("stops_url"),
        request_url(base_url, schemas.POSITIONS_BY_LINE + "?codigoLinha=", F.col("cl")).alias("positions_url"),
    )


def request_urls(spark: SparkSession, input_root: str) -> DataFrame:
    return line_request_urls(tables.route_lines(spark, input_root), FEED_BASE_URL)


def search_lines(lines: DataFrame, term: str) -> DataFrame:
    """Line records whose terminal signs contain ``term``, ignoring case."""
    return lines.where(contains_ignoring_case(F.col("tp"), term) | contains_ignoring_case(F.col("ts"), term))


def search_lines_by_term(spark: SparkSession, input_root: str, term: str = "TERM") -> DataFrame:
    return search_lines(tables.route_lines(spark, input_root), term).select(
        "snapshot_ts", "cl", "lc", "lt", "sl", "tl", "tp", "ts"
    )


def latest_day(df: DataFrame) -> dt.date | None:
    """The most recent UTC date with data (one aggregate row)."""
    row = df.select(F.max(utc_date("snapshot_ts"))).first()
    return row[0] if row else None


def keys_for_day(lines: DataFrame, day: dt.date | None, n: int | None = 50) -> DataFrame:
    """The ``n`` numerically smallest distinct line codes known on ``day``."""
    return smallest_keys(on_day(lines, day), "cl", n)


def limit_line_keys(spark: SparkSession, input_root: str, n: int | None = 50) -> DataFrame:
    """Line codes to fetch on the latest day with line snapshots."""
    lines = tables.route_lines(spark, input_root)
    day = latest_day(lines)
    if day is None:
        return lines.select("cl").limit(0)
    return keys_for_day(lines, day, n)


# ---------------------------------------------------------------------------
# CSV export


# Spark's CSV reader cannot tell an empty quoted field from an empty null, so
# nulls are written as the conventional \N marker and empty texts as "".
CSV_OPTIONS = {
    "header": "true",
    "timeZone": "UTC",
    "escape": '"',
    "quote": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def _change_texts(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    changed = {f.name: F.regexp_replace(f.name, pattern, replacement) for f in df.schema.fields if f.dataType == T.StringType()}
    return df.withColumns(changed) if changed else df


# A file whose texts may hold line breaks is read by one task, so files stay small.
CSV_FILE_ROWS = 1_000_000


def write_csv(df: DataFrame, path: str, rows_per_file: int = CSV_FILE_ROWS, compression: str = "none") -> None:
    """Replace the table at ``path`` with header CSV that round-trips every value.

    A text that reads like the null marker gets one more backslash in front.  With
    ``compression``, such as gzip, the files are named and packed accordingly.
    """
    df = _change_texts(df, r"^(\\+N)\z", r"\\$1")
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", rows_per_file).csv(path, compression=compression)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read header CSV written by ``write_csv`` with a declared schema, or one inferred from all of its values."""
    reader = spark.read.options(**CSV_OPTIONS)
    stored = (reader.option("inferSchema", "true") if schema is None else reader.schema(schema).option("enforceSchema", "false")).csv(path)
    return _change_texts(stored, r"^\\(\\+N)\z", "$1")


def gold_csv_export(spark: SparkSession, input_root: str) -> DataFrame:
    """Gold exported as gzipped header CSV for desktop tools and read back with the gold schema.

    Gold repeats every stop for every position, so plain text takes over a hundred times the room of the input.
    """
    lake = Lake(spark, input_root)
    gold = gold_plan.gold_positions(spark, input_root)
    path = lake.path("export/gold_csv")
    write_csv(gold, path, compression="gzip")
    return read_csv(spark, path, schemas.GOLD)


# ---------------------------------------------------------------------------
# Daily refresh and backfill


def refresh_dimensions(lake: Lake, day: dt.date, rebuild_positions: bool = False) -> DataFrame:
    """Daily job: rebuild silver lines and stops for ``day``, then that day's gold.

    Positions that streamed in before the dimensions landed get them now.
    Other dates of every table stay untouched.
    """
    silver.silver_lines_job(lake, day)
    silver.silver_stops_job(lake, day)
    if rebuild_positions:
        silver.silver_positions_job(lake, day)
    return gold_plan.rebuild_gold(lake, [day])


def daily_dimension_refresh(spark: SparkSession, input_root: str) -> DataFrame:
    """The daily refresh run for the latest day with line snapshots; returns that day's gold."""
    lake = Lake(spark, input_root)
    day = latest_day(tables.route_lines(spark, input_root))
    return refresh_dimensions(lake, day, rebuild_positions=True)


def _date_range(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def backfill(lake: Lake, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Rebuild all four tables for every date in [first, last]; report rows per table and date."""
    spark = lake.spark
    raw = {t: tables.read_table(spark, lake.input_root, t) for t in ("route_lines", "stop_lists", "position_polls")}
    if first is None or last is None:
        bounds = [
            df.agg(F.min(utc_date("snapshot_ts")).alias("lo"), F.max(utc_date("snapshot_ts")).alias("hi")).first()
            for df in raw.values()
        ]
        los = [b.lo for b in bounds if b.lo is not None]
        his = [b.hi for b in bounds if b.hi is not None]
        if not los:
            return spark.createDataFrame([], "table string, date date, rows bigint")
        first = first or min(los)
        last = last or max(his)
    days = _date_range(first, last)
    start = dt.datetime.combine(first, dt.time(), tzinfo=dt.timezone.utc)
    end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)

    def in_range(df: DataFrame) -> DataFrame:
        return df.where((F.col("snapshot_ts") >= F.lit(start)) & (F.col("snapshot_ts") < F.lit(end)))

    write_dates(silver.build_silver_lines(in_range(raw["route_lines"])), lake.silver_lines, days)
    write_dates(silver.build_silver_stops(in_range(raw["stop_lists"])), lake.silver_stops, days)
    write_dates(silver.build_silver_positions(in_range(raw["position_polls"])), lake.silver_positions, days)
    gold_plan.rebuild_gold(lake, days)

    calendar = spark.createDataFrame([(d,) for d in days], "date date")
    reports = []
    for name, path, schema in [
        ("silver_lines", lake.silver_lines, schemas.SILVER_LINES),
        ("silver_stops", lake.silver_stops, schemas.SILVER_STOPS),
        ("silver_positions", lake.silver_positions, schemas.SILVER_POSITIONS),
        ("gold", lake.gold, schemas.GOLD),
    ]:
        counts = read_dates(spark, path, schema, days).groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
        reports.append(
            calendar.join(counts, "date", "left").select(
                F.lit(name).alias("table"), "date", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    # Materialise the small report so that it describes this run even if the
    # tables are rewritten before it is read.
    checkpoint_dir(spark)
    return out.checkpoint(eager=True)


def backfill_history(spark: SparkSession, input_root: str) -> DataFrame:
    """Rebuild silver and gold for every date with data; rows written per table and date."""
    return backfill(Lake(spark, input_root))


# ---------------------------------------------------------------------------
# DuckDB statements.

_LABEL_SQL = "strftime(timezone('UTC', {c}), '%Y-%m-%d_%H-%M-%S')"

LAND_BRONZE_SNAPSHOTS_SQL = " UNION ALL ".join(
    f"""SELECT '{ds}' AS dataset, {_LABEL_SQL.format(c='snapshot_ts')} AS dt_ingestion, count(*) AS records,
       min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts FROM {tb} GROUP BY ALL"""
    for ds, tb in DATASETS
)

SNAPSHOT_RECORD_COUNTS_SQL = f"""
SELECT 'linhas' AS dataset, snapshot_ts, count(*) AS records, count(*) AS elements, count(DISTINCT CAST(cl AS VARCHAR)) AS lines
FROM route_lines GROUP BY ALL
UNION ALL
SELECT 'paradas_by_linha', snapshot_ts, count(*), CAST(sum(coalesce(len(paradas), 0)) AS BIGINT), count(DISTINCT cl)
FROM stop_lists GROUP BY ALL
UNION ALL
SELECT 'posicao_by_linha', snapshot_ts, count(*), CAST(sum(coalesce(len(vs), 0)) AS BIGINT), count(DISTINCT cl)
FROM position_polls GROUP BY ALL
"""

SNAPSHOT_LABELS_SQL = f"""
SELECT snapshot_ts, {_LABEL_SQL.format(c='snapshot_ts')} AS label,
       timezone('UTC', date_trunc('second', timezone('UTC', snapshot_ts))) AS parsed_back
FROM (SELECT snapshot_ts FROM position_polls UNION SELECT snapshot_ts FROM route_lines UNION SELECT snapshot_ts FROM stop_lists)
"""

SPLIT_STORAGE_URI_SQL = " UNION ".join(
    f"""SELECT 's3a://bronze/{ds}/dt_ingestion=' || {_LABEL_SQL.format(c='snapshot_ts')} || '/data.json' AS uri,
       'bronze' AS bucket, '{ds}/dt_ingestion=' || {_LABEL_SQL.format(c='snapshot_ts')} || '/data.json' AS object_key
       FROM {tb}"""
    for ds, tb in DATASETS
)

ENCODE_LINES_JSON_SQL = """
SELECT snapshot_ts, cl, CAST(to_json({'cl': cl, 'lc': lc, 'lt': lt, 'sl': sl, 'tl': tl, 'tp': tp, 'ts': ts}) AS VARCHAR) AS json
FROM route_lines
"""

REQUEST_URLS_SQL = f"""
SELECT DISTINCT cl, '{FEED_BASE_URL}/Parada/BuscarParadasPorLinha?codigoLinha=' || CAST(cl AS VARCHAR) AS stops_url,
       '{FEED_BASE_URL}/Posicao/Linha?codigoLinha=' || CAST(cl AS VARCHAR) AS positions_url
FROM route_lines WHERE cl IS NOT NULL
"""

SEARCH_LINES_BY_TERM_SQL = """
SELECT snapshot_ts, cl, lc, lt, sl, tl, tp, ts FROM route_lines
WHERE coalesce(contains(lower(tp), 'term'), false) OR coalesce(contains(lower(ts), 'term'), false)
"""

LIMIT_LINE_KEYS_SQL = f"""
SELECT DISTINCT cl FROM route_lines
WHERE {UTC_DATE_SQL.format(c='snapshot_ts')} = (SELECT max({UTC_DATE_SQL.format(c='snapshot_ts')}) FROM route_lines)
ORDER BY cl LIMIT 50
"""

GOLD_CSV_EXPORT_SQL = gold_plan.GOLD_POSITIONS_SQL

DAILY_DIMENSION_REFRESH_SQL = f"""
SELECT * FROM ({gold_plan.GOLD_POSITIONS_SQL})
WHERE date = (SELECT max({UTC_DATE_SQL.format(c='snapshot_ts')}) FROM route_lines)
"""

BACKFILL_HISTORY_SQL = f"""
WITH bounds AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT {UTC_DATE_SQL.format(c='snapshot_ts')} AS d FROM route_lines UNION ALL
    SELECT {UTC_DATE_SQL.format(c='snapshot_ts')} FROM stop_lists UNION ALL
    SELECT {UTC_DATE_SQL.format(c='snapshot_ts')} FROM position_polls)),
cal AS (SELECT CAST(g AS DATE) AS date FROM bounds, generate_series(lo, hi, INTERVAL 1 DAY) AS t(g)),
n AS (
  SELECT 'silver_lines' AS tbl, date, count(*) AS c FROM ({silver.SILVER_LINES_SQL}) GROUP BY ALL UNION ALL
  SELECT 'silver_stops', date, count(*) FROM ({silver.SILVER_STOPS_SQL}) GROUP BY ALL UNION ALL
  SELECT 'silver_positions', date, count(*) FROM ({silver.SILVER_POSITIONS_SQL}) GROUP BY ALL UNION ALL
  SELECT 'gold', date, count(*) FROM ({gold_plan.GOLD_POSITIONS_SQL}) GROUP BY ALL),
t AS (SELECT * FROM (VALUES ('silver_lines'), ('silver_stops'), ('silver_positions'), ('gold')) v(tbl))
SELECT t.tbl AS "table", cal.date, CAST(coalesce(n.c, 0) AS BIGINT) AS rows
FROM t CROSS JOIN cal LEFT JOIN n ON n.tbl = t.tbl AND n.date = cal.date
"""
