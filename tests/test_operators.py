"""Sequence and geometry operators against brute force on rows built here."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from ridelake.operators.geo import near_pairs
from ridelake.operators.tracks import consecutive_pairs, session_starts
from ridelake.plans.tracks import service_sessions

UTC = dt.timezone.utc


def _ts(day, h, m, s=0):
    return dt.datetime(2025, 3, day, h, m, s, tzinfo=UTC)


POINTS = [
    # vehicle A: crosses midnight twice, with a day without points in between
    ("A", _ts(9, 23, 50), 1), ("A", _ts(9, 23, 58), 1), ("A", _ts(10, 0, 5), 2), ("A", _ts(10, 0, 30), 2),
    ("A", _ts(12, 7, 0), 1),
    # vehicle B: one point only
    ("B", _ts(10, 12, 0), 3),
    # vehicle with a null key is its own sequence
    (None, _ts(9, 10, 0), 4), (None, _ts(10, 10, 0), 4),
]


def _n(t):
    """Collected timestamps come back naive in UTC; compare expected values the same way."""
    return None if t is None else t.astimezone(UTC).replace(tzinfo=None) if t.tzinfo else t


def _frame(spark):
    return spark.createDataFrame(POINTS, "p string, ta timestamp, cl bigint")


def test_consecutive_pairs_cross_days(spark):
    pairs = consecutive_pairs(_frame(spark), ["p"], "ta", payload=["cl"])
    got = sorted(((r.p, _n(r.ta), _n(r.prev.ta) if r.prev else None) for r in pairs.collect()), key=str)
    want = []
    by_key = {}
    for p, ta, _ in POINTS:
        by_key.setdefault(p, []).append(ta)
    for p, ts in by_key.items():
        ts = sorted(ts)
        want += [(p, _n(t), _n(prev)) for t, prev in zip(ts, [None] + ts[:-1])]
    assert got == sorted(want, key=str)


def test_sessions_across_midnight(spark):
    pts = _frame(spark).where(F.col("p").isNotNull()).withColumn("py", F.lit(1.0)).withColumn("px", F.lit(1.0))
    got = sorted((r.p, _n(r.session_start), _n(r.session_end), r.pings, r.lines) for r in service_sessions(pts, 1800).collect())
    assert got == [
        ("A", _n(_ts(9, 23, 50)), _n(_ts(10, 0, 30)), 4, 2),
        ("A", _n(_ts(12, 7, 0)), _n(_ts(12, 7, 0)), 1, 1),
        ("B", _n(_ts(10, 12, 0)), _n(_ts(10, 12, 0)), 1, 1),
    ]


def test_session_gap_boundary_is_inclusive(spark):
    rows = [("C", _ts(9, 10, 0), 1), ("C", _ts(9, 10, 30), 1), ("C", _ts(9, 11, 0, 1), 1)]
    df = spark.createDataFrame(rows, "p string, ta timestamp, cl bigint")
    tagged = session_starts(consecutive_pairs(df, ["p"], "ta"), ["p"], "ta", 1800)
    starts = sorted({_n(r.session_start) for r in tagged.collect()})
    assert starts == [_n(_ts(9, 10, 0)), _n(_ts(9, 11, 0, 1))]


def _hav(a, b, c, d, r=6371008.8):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, h)))


def test_near_pairs_equal_all_pairs_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for g in range(4):
        base_lat = [-23.5, 0.0, 60.0, -75.0][g]
        for i in range(60):
            rows.append((g, f"v{i:03d}", base_lat + rng.uniform(-0.004, 0.004), -46.6 + rng.uniform(-0.01, 0.01)))
    df = spark.createDataFrame(rows, "g int, p string, py double, px double")
    got = {(r.g, r.p1, r.p2) for r in near_pairs(df, ["g"], "p", 100.0).collect()}
    want = set()
    for g in range(4):
        pts = [r for r in rows if r[0] == g]
        for a in pts:
            for b in pts:
                if a[1] < b[1] and _hav(a[2], a[3], b[2], b[3]) <= 100.0:
                    want.add((g, a[1], b[1]))
    assert want and got == want


def test_near_pairs_across_the_antimeridian_and_with_wide_radius(spark):
    rows = [
        (0, "a", 10.0, 179.9995), (0, "b", 10.0, -179.9995), (0, "c", 10.0, 179.99),
        (1, "a", 89.9999, 0.0), (1, "b", 89.9999, 120.0), (1, "c", 89.9999, -120.0), (1, "d", 0.0, 0.0),
    ]
    df = spark.createDataFrame(rows, "g int, p string, py double, px double")
    for radius in (150.0, 2000.0):
        got = {(r.g, r.p1, r.p2) for r in near_pairs(df, ["g"], "p", radius).collect()}
        want = {
            (a[0], a[1], b[1])
            for a in rows
            for b in rows
            if a[0] == b[0] and a[1] < b[1] and _hav(a[2], a[3], b[2], b[3]) <= radius
        }
        assert got == want


def test_latest_rows_keep_a_null_key(spark):
    from ridelake.operators.selection import latest_snapshot_rows

    rows = spark.createDataFrame([(None, 1, "a"), (None, 2, "b"), ("1", 1, "c")], "cl string, snapshot_ts long, v string")
    assert {r.v for r in latest_snapshot_rows(rows, ["cl"]).collect()} == {"b", "c"}


def test_bunching_brings_each_poll_together_once(spark, odd):
    from ridelake.plans.geo import bunching_events

    plan = bunching_events(spark, odd)._jdf.queryExecution().sparkPlan().toString()
    prepared = bunching_events(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and prepared.count("Exchange") == 1
