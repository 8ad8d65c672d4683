"""Date-replacing writes, silver options, bronze landing and CSV round trips."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ridelake import schemas
from ridelake.plans import fleet, silver, stops, storage
from ridelake.plans.silver import Lake
from ridelake.sinks.bronze import land_snapshots, read_snapshots
from ridelake.sinks import lake as sink
from ridelake.sinks.lake import write_dates
from ridelake.sources import tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_write_dates_replaces_only_requested_dates(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    d1, d2, d3 = dt.date(2025, 3, 9), dt.date(2025, 3, 10), dt.date(2025, 3, 11)
    first = spark.createDataFrame([(1, d1), (2, d2), (3, d3)], "v int, date date")
    write_dates(first, path, [d1, d2, d3])
    write_dates(spark.createDataFrame([(20, d2)], "v int, date date"), path, [d2])
    write_dates(spark.createDataFrame([(20, d2)], "v int, date date"), path, [d2])
    write_dates(spark.createDataFrame([], "v int, date date"), path, [d3])
    got = _rows(spark.read.parquet(path).select("v", "date"))
    assert got == [(1, d1), (20, d2)]


def test_a_version_counts_only_once_it_is_listed(spark, scratch_dir, monkeypatch):
    schema = spark.createDataFrame([], "v int").schema
    read = lambda: _rows(sink.read_version(spark, scratch_dir, schema))
    assert read() == []
    sink.write_version(spark.createDataFrame([(1,)], schema), scratch_dir)
    grown = lambda: sink.read_version(spark, scratch_dir, schema).union(spark.createDataFrame([(2,)], schema))
    with monkeypatch.context() as cut_off:
        cut_off.setattr(sink, "note_built", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            sink.write_version(grown(), scratch_dir)
    assert read() == [(1,)]
    sink.write_version(grown(), scratch_dir)
    assert read() == [(1,), (2,)]


def test_stop_master_by_days_equals_one_pass(spark, odd, fresh_lake):
    lake = Lake(spark, odd)
    for day in reversed(silver.snapshot_dates(tables.stop_lists(spark, odd))):
        stops.apply_stops(lake, day)
    master = lambda: _rows(sink.read_version(spark, lake.path("master/stop_versions"), stops.STOP_MASTER))
    by_days = master()
    stops.apply_stops(lake)
    assert by_days and master() == by_days


def test_quarantine_forgets_days_that_became_clean(spark, fresh_lake, scratch_dir):
    def positions(lat):
        # Positions made up for the test.
        rows = [(dt.datetime(2025, 3, d, 12, tzinfo=dt.timezone.utc), "7", "09:00", [("1", True, "2025-03-09T12:00:00Z", y, -46.6)]) for d, y in ((9, lat), (10, None))]
        spark.createDataFrame(rows, schemas.POSITION_POLLS).write.mode("overwrite").parquet(f"{scratch_dir}/position_polls.parquet")
        return [(r.snapshot_ts.day, r.reason) for r in fleet.position_type_quarantine(spark, scratch_dir).orderBy("snapshot_ts").collect()]

    assert positions(None) == [(9, "missing_coordinates"), (10, "missing_coordinates")]
    assert positions(-23.5) == [(10, "missing_coordinates")]
    stored = spark.read.parquet(Lake(spark, scratch_dir).path("quarantine/positions"))
    assert [r.date.day for r in stored.select("date").collect()] == [10]


def test_silver_day_and_latest_only(spark, odd):
    raw = tables.route_lines(spark, odd)
    day = dt.date(2025, 3, 9)
    every = silver.build_silver_lines(raw, day)
    latest = silver.build_silver_lines(raw, day, latest_only=True)
    assert every.where(F.col("date") != F.lit(day)).count() == 0
    assert every.count() == raw.where(F.to_date("snapshot_ts") == F.lit(day)).count()
    assert latest.select("snapshot_ts").distinct().count() == 1
    assert silver.build_silver_lines(raw, dt.date(2030, 1, 1)).count() == 0
    assert silver.build_silver_lines(raw, dt.date(2030, 1, 1)).schema == schemas.SILVER_LINES


def test_silver_stops_latest_only_keeps_last_snapshot_per_line(spark, odd):
    raw = tables.stop_lists(spark, odd)
    st = silver.build_silver_stops(raw, dt.date(2025, 3, 9), latest_only=True)
    per_line = st.groupBy("cl").agg(F.countDistinct("snapshot_ts").alias("n")).where("n > 1")
    assert per_line.count() == 0


def test_rerunning_jobs_changes_nothing(spark, sf001, fresh_lake):
    cols = ["cl", "p", F.unix_micros("ta").alias("ta"), "date"]
    first = _rows(silver.silver_positions(spark, sf001).select(*cols))
    again = _rows(silver.silver_positions(spark, sf001).select(*cols))
    assert first == again


def test_bronze_landing_round_trip_and_write_once(spark, odd, scratch_dir):
    polls = tables.position_polls(spark, odd)
    land_snapshots(polls, scratch_dir, "posicao_by_linha")
    land_snapshots(polls, scratch_dir, "posicao_by_linha")
    back = read_snapshots(spark, scratch_dir, "posicao_by_linha", schemas.POSITION_POLLS).drop("dt_ingestion")
    assert back.count() == polls.count()
    assert back.exceptAll(polls).count() == 0 and polls.exceptAll(back).count() == 0


def test_csv_round_trip_keeps_every_value(spark, scratch_dir):
    # Text values made up for the test: delimiters, quotes, newlines, padding, accents, empty and null.
    texts = ['a,b', 'say "hi"', "line1\nline2", "  padded  ", "AÇÃO", "", None, "0412", "back\\slash", "\\N", "\\\\N", "\\N\n"]
    rows = [(i, t, float(i) / 3, dt.datetime(2025, 3, 9, 23, 59, 59, 123456, tzinfo=dt.timezone.utc)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "i bigint, t string, x double, ts timestamp")
    path = os.path.join(scratch_dir, "csv")
    storage.write_csv(df, path)
    back = storage.read_csv(spark, path, df.schema)
    assert sorted(back.collect(), key=lambda r: r.i) == sorted(df.collect(), key=lambda r: r.i)
    storage.write_csv(df.coalesce(1), path, rows_per_file=5)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 3
    inferred = storage.read_csv(spark, path)
    assert [f.dataType.typeName() for f in inferred.schema] == ["integer", "string", "double", "timestamp"]
    assert sorted(inferred.collect(), key=lambda r: r.i) == sorted(df.collect(), key=lambda r: r.i)


def test_backfill_reports_every_table_and_date(spark, odd, fresh_lake):
    report = storage.backfill(Lake(spark, odd))
    again = storage.backfill(Lake(spark, odd))
    assert _rows(report) == _rows(again)
    assert {r.table for r in report.collect()} == {"silver_lines", "silver_stops", "silver_positions", "gold"}


def test_limit_line_keys_is_order_free(spark, odd):
    lines = tables.route_lines(spark, odd)
    day = dt.date(2025, 3, 9)
    a = sorted(r.cl for r in storage.keys_for_day(lines, day, 5).collect())
    b = sorted(r.cl for r in storage.keys_for_day(lines.repartition(7).orderBy(F.rand(3)), day, 5).collect())
    every = sorted({r.cl for r in lines.where(F.to_date("snapshot_ts") == F.lit(day)).collect()})
    assert a == b == every[:5]
    assert storage.keys_for_day(lines, day, None).count() == len(every)


def test_landing_completes_labels_landed_in_part(spark, scratch_dir):
    # Made-up polls of one instant: the second and a repeat of the first land later.
    ts = dt.datetime(2025, 3, 9, 13, 0, tzinfo=dt.timezone.utc)
    rows = [(ts, "11", "10:00", [("70001", True, "2025-03-09T12:59:40Z", -23.5, -46.6)]), (ts, "12", "10:00", None)]
    names = schemas.POSITION_POLLS.fieldNames()
    every = spark.createDataFrame([*rows, rows[0]], schemas.POSITION_POLLS)
    for part in (every.limit(1), every, every, every.where("cl = '12'")):
        land_snapshots(part, scratch_dir, "posicao_by_linha")
    back = read_snapshots(spark, scratch_dir, "posicao_by_linha", schemas.POSITION_POLLS).select(names)
    assert back.count() == 3 and back.exceptAll(every).isEmpty()


def test_each_label_is_landed_as_one_file(spark, scratch_dir):
    start = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    polls = [(start + dt.timedelta(hours=7 * i), str(line), "21:02", []) for i in range(40) for line in (11, 12)]
    raw = spark.createDataFrame(polls, schemas.POSITION_POLLS).repartition(5)
    land_snapshots(raw, scratch_dir, "posicao_by_linha")
    files = [f for _, _, names in os.walk(os.path.join(scratch_dir, "posicao_by_linha")) for f in names]
    assert len(files) == 40 and all(f.endswith(".json") for f in files)
    back = read_snapshots(spark, scratch_dir, "posicao_by_linha", schemas.POSITION_POLLS).select(raw.columns)
    assert _rows(back) == _rows(raw)


def test_csv_export_is_packed(spark, scratch_dir):
    df = spark.range(20_000).selectExpr("id % 7 AS line", "'a stop, \"named\"' AS stop")
    for name in ("none", "gzip"):
        storage.write_csv(df.coalesce(1), f"{scratch_dir}/{name}", compression=name)
        assert storage.read_csv(spark, f"{scratch_dir}/{name}", df.schema).exceptAll(df).isEmpty()
    sizes = [sum(os.path.getsize(f"{scratch_dir}/{name}/{f}") for f in os.listdir(f"{scratch_dir}/{name}")) for name in ("none", "gzip")]
    assert sizes[1] < sizes[0] / 20
