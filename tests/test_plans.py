"""Physical plans: filters reach the scan, dimensions are broadcast, no Python in the hot path."""

import datetime as dt
import re

from ridelake.plans import fleet, silver, tracks
from ridelake.plans.silver import Lake
from ridelake.sources import tables


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_day_filter_reaches_parquet_scan(spark, odd, capsys):
    df = silver.build_silver_positions(tables.position_polls(spark, odd), dt.date(2025, 3, 9))
    plan = _plan(df, capsys)
    assert "PushedFilters: [IsNotNull(snapshot_ts), GreaterThanOrEqual(snapshot_ts" in plan
    assert "ReadSchema: struct<snapshot_ts:timestamp,cl:string,hr:string,vs:array" in plan


def test_column_pruning_reads_only_needed_columns(spark, odd, capsys):
    plan = _plan(fleet.fleet_in_service_hourly(spark, odd), capsys)
    assert "ReadSchema: struct<snapshot_ts:timestamp,cl:string,vs:array<struct<p:string>>>" in plan


def test_no_python_evaluation_in_core_reports(spark, odd, capsys):
    # The static plan shows codegen stages; the adaptive one only after it runs.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        _check_jvm_only(spark, odd, capsys)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def _check_jvm_only(spark, odd, capsys):
    for df in [
        silver.build_silver_positions(tables.position_polls(spark, odd)),
        fleet.line_daily_summary(spark, odd),
        tracks.vehicle_speed_between_pings(spark, odd),
    ]:
        plan = _plan(df, capsys)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        tree = plan.split("\n\n")[0]
        # Operators inside whole-stage codegen are starred in the formatted tree.
        assert re.search(r"\* (Project|HashAggregate|Filter|Generate)", tree)


def test_ordering_windows_are_bounded_by_day(spark, odd, capsys):
    plan = _plan(tracks.vehicle_speed_between_pings(spark, odd), capsys)
    assert "hashpartitioning(p#" in plan and "day#" in plan


def test_stored_tables_prune_date_partitions(spark, odd, capsys):
    from ridelake import schemas
    from ridelake.sinks.lake import read_dates

    lake = Lake(spark, odd)
    silver.silver_positions(spark, odd)
    df = read_dates(spark, lake.silver_positions, schemas.SILVER_POSITIONS, [dt.date(2025, 3, 10)])
    plan = _plan(df, capsys)
    assert "PartitionFilters: [isnotnull(date" in plan and "date#" in plan
