"""Column functions on small rows built here, odd rows included."""

import datetime as dt
import math

from pyspark.sql import functions as F

from ridelake.functions import (
    capture_time,
    haversine_m,
    json_kind,
    label_to_timestamp,
    line_code,
    normal_stop_name,
    snapshot_label,
    utc_date,
    utc_hour,
)


def test_line_code_reads_base10_text_only(spark):
    rows = [("70001",), (" 12 ",), ("\t7\n",), ("+5",), ("0x1A",), ("1.5",), ("",), (None,), ("99999999999999999999",), ("1e3",)]
    got = [r[0] for r in spark.createDataFrame(rows, "cl string").select(line_code("cl")).collect()]
    assert got == [70001, 12, 7, 5, None, None, None, None, None, None]


def test_capture_time_parses_exact_form_only(spark):
    rows = [
        ("2025-03-09T23:29:27Z",),
        ("2025-13-09T23:29:27Z",),
        ("2025-02-30T00:00:00Z",),
        ("2025-03-09 23:29:27Z",),
        ("2025-03-09T23:29:27.5Z",),
        ("2025-03-09T23:29:27",),
        ("",),
        (None,),
        ("0001-01-01T00:00:00Z",),
    ]
    df = spark.createDataFrame(rows, "ta string").select(F.unix_micros(capture_time("ta")).alias("us"))
    got = [r.us for r in df.collect()]
    assert got[0] == int(dt.datetime(2025, 3, 9, 23, 29, 27, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got[1:8] == [None] * 7
    assert got[8] == -62135596800000000


def test_calendar_functions_ignore_session_zone(spark):
    ts = dt.datetime(2025, 3, 10, 1, 30, 5, 250000, tzinfo=dt.timezone.utc)
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([(ts,)], "t timestamp")
        row = df.select(
            utc_date("t").alias("d"),
            F.unix_micros(utc_hour("t")).alias("h"),
            snapshot_label("t").alias("label"),
            F.unix_micros(label_to_timestamp(snapshot_label("t"))).alias("back"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.d == dt.date(2025, 3, 10)
    assert row.h == int(dt.datetime(2025, 3, 10, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert row.label == "2025-03-10_01-30-05"
    assert row.back == int(dt.datetime(2025, 3, 10, 1, 30, 5, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_labels_sort_like_times(spark):
    times = [dt.datetime(2024, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=k * 3607) for k in range(50)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp").select("t", snapshot_label("t").alias("l"))
    rows = df.collect()
    assert [r.t for r in sorted(rows, key=lambda r: r.l)] == sorted(r.t for r in rows)


def _haversine(lat1, lon1, lat2, lon2, r=6371008.8):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, h)))


def test_haversine_matches_python_formula_and_keeps_nulls(spark):
    pts = [(-23.55, -46.63, -23.56, -46.64), (0.0, 0.0, 0.0, 180.0), (10.0, 10.0, 10.0, 10.0), (-23.5, -46.6, None, -46.6)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    for (a, b, c, d), g in zip(pts[:3], got[:3]):
        assert math.isclose(g, _haversine(a, b, c, d), rel_tol=1e-12, abs_tol=1e-9)
    assert got[3] is None


def test_json_kind_classifies_reply_bodies(spark):
    # Reply bodies made up for the test: arrays, objects, literal null, HTML, cut-off JSON.
    bodies = ['[{"cp":1}]', " [] ", '{"Message":"denied"}', "null", " null ", "<!DOCTYPE html><html>", '[{"cp":1', "42", None]
    got = [r[0] for r in spark.createDataFrame([(b,) for b in bodies], "b string").select(json_kind("b")).collect()]
    assert got == ["array", "array", "object", "null", "null", "invalid", "invalid", "scalar", None]


def test_stop_name_normal_form_collapses_case_spacing_and_accents(spark):
    names = ["TERMINAL GUARÁ-MIRIM", "  terminal   guará-mirim ", "TERMINAL GUARÁ-MIRIM", "TERMINAL GUARÁ-MIRIM - PROVISÓRIO"]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "np string").select(normal_stop_name("np")).collect()]
    assert got[0] == got[1] == got[2] == "TERMINAL GUARÁ-MIRIM"
    assert got[3] != got[0]
