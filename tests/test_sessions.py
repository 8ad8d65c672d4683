"""Sessions are cut in one pass over the points and put together across days."""

import datetime as dt

from ridelake.plans.tracks import service_sessions

UTC = dt.timezone.utc


def _points(spark, *rows):
    start = dt.datetime(2025, 3, 10, 23, 0, tzinfo=UTC)
    return spark.createDataFrame([(p, start + dt.timedelta(minutes=m), cl) for p, m, cl in rows], "p string, ta timestamp, cl bigint")


def test_a_session_goes_on_over_midnight_until_a_gap(spark):
    # Gaps of exactly 30 minutes belong to the session; a line seen on both days counts once.
    pts = _points(spark, ("a", 0, 1), ("a", 31, 1), ("a", 45, 2), ("a", 75, 1), ("a", 105, None), ("a", 136, 3), ("b", 59, None), ("b", 1500, 4), ("b", 2900, 4))
    got = sorted((r.p, r.session_start.timestamp(), r.session_end.timestamp(), r.pings, r.lines) for r in service_sessions(pts).collect())
    at = lambda m: dt.datetime(2025, 3, 10, 23, 0, tzinfo=UTC).timestamp() + 60 * m
    assert got == [
        ("a", at(0), at(0), 1, 1), ("a", at(31), at(105), 4, 2), ("a", at(136), at(136), 1, 1),
        ("b", at(59), at(59), 1, 0), ("b", at(1500), at(1500), 1, 1), ("b", at(2900), at(2900), 1, 1),
    ]


def test_points_are_not_joined_to_themselves(spark):
    plan = service_sessions(_points(spark, ("a", 0, 1)))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
