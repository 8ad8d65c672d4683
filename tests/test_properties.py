"""Property tests: day-bounded sequence operators equal a plain Python computation
on random pings spread over several days."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridelake.operators.tracks import consecutive_pairs
from ridelake.plans.tracks import service_sessions

UTC = dt.timezone.utc
BASE = dt.datetime(2025, 3, 9, 22, 0, tzinfo=UTC)

pings = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(min_value=0, max_value=3 * 86400)),
    min_size=1,
    max_size=40,
    unique=True,
)


def _naive(t):
    return t.astimezone(UTC).replace(tzinfo=None)


def _expected_sessions(rows, gap):
    out = set()
    by_p = {}
    for p, s in rows:
        by_p.setdefault(p, []).append(s)
    for p, secs in by_p.items():
        secs.sort()
        start = prev = secs[0]
        n = 1
        for s in secs[1:]:
            if s - prev > gap:
                out.add((p, start, prev, n))
                start, n = s, 0
            n += 1
            prev = s
        out.add((p, start, prev, n))
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=pings, gap=st.sampled_from([60, 1800, 7200]))
def test_pairs_and_sessions_match_python(spark, rows, gap):
    data = [(p, BASE + dt.timedelta(seconds=s), 1, 0.5, 0.5) for p, s in rows]
    df = spark.createDataFrame(data, "p string, ta timestamp, cl bigint, py double, px double")

    got_pairs = {(r.p, _naive(r.ta), _naive(r.prev.ta) if r.prev else None) for r in consecutive_pairs(df, ["p"], "ta").collect()}
    want_pairs = set()
    for p in {p for p, _ in rows}:
        times = sorted(BASE + dt.timedelta(seconds=s) for q, s in rows if q == p)
        want_pairs |= {(p, _naive(t), _naive(prev) if prev else None) for t, prev in zip(times, [None] + times[:-1])}
    assert got_pairs == want_pairs

    got = {
        (r.p, int((r.session_start.replace(tzinfo=UTC) - BASE).total_seconds()),
         int((r.session_end.replace(tzinfo=UTC) - BASE).total_seconds()), r.pings)
        for r in service_sessions(df, gap).collect()
    }
    assert got == _expected_sessions(rows, gap)
