"""Executor-side fetching through an injected transport, and the small storage operators."""

import datetime as dt
import os
import urllib.request

from pyspark.sql import functions as F

from ridelake import schemas
from ridelake.functions import run_date
from ridelake.operators.selection import sum_column, union_snapshots
from ridelake.sinks.bronze import land_snapshots, scan_snapshots
from ridelake.sinks.lake import write_table
from ridelake.sources.fetch import fetch_and_land

# Replies made up for the test, keyed by line code: a stop list, an empty
# list, an HTML error page, and a timeout.
REPLIES = {
    "11": (200, '[{"cp":501,"np":"FEIRA","ed":"R UM","py":-23.51,"px":-46.61}]'),
    "12": (200, "[]"),
    "13": (500, "<!DOCTYPE html><html><title>Runtime Error</title></html>"),
    "14": (None, None),
}


def replay_transport():
    def call(endpoint, key):
        status, body = REPLIES.get(key, (404, '{"Message":"not found"}'))
        return status, body, 7

    return call


def test_fetch_and_land_reads_back_what_was_fetched(spark, scratch_dir):
    keys = spark.createDataFrame([("11",), ("13",)], "key string")
    path = os.path.join(scratch_dir, "replies")
    first = fetch_and_land(keys, schemas.STOPS_BY_LINE, replay_transport, path)
    assert sorted(r.request_key for r in first.collect()) == ["11", "13"]
    fetch_and_land(keys, schemas.STOPS_BY_LINE, replay_transport, path)
    assert spark.read.parquet(path).count() == 4


def test_scan_one_day_of_snapshots(spark, odd, scratch_dir):
    polls = spark.read.schema(schemas.POSITION_POLLS).parquet(f"{odd}/position_polls.parquet")
    land_snapshots(polls, scratch_dir, "posicao_by_linha")
    day = scan_snapshots(spark, scratch_dir, "posicao_by_linha", schemas.POSITION_POLLS, "2025-03-10")
    want = polls.where(F.to_date("snapshot_ts") == F.lit(dt.date(2025, 3, 10))).count()
    assert day.count() == want > 0
    none = scan_snapshots(spark, scratch_dir, "posicao_by_linha", schemas.POSITION_POLLS, "2031-01-01")
    assert none.count() == 0 and "vs" in none.columns


def test_whole_table_replacement(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    d1, d2 = dt.date(2025, 3, 9), dt.date(2025, 3, 10)
    write_table(spark.createDataFrame([(1, d1), (2, d2)], "v int, date date"), path, replace="table")
    write_table(spark.createDataFrame([(3, d2)], "v int, date date"), path, replace="table")
    assert [tuple(r) for r in spark.read.parquet(path).select("v", "date").collect()] == [(3, d2)]


def test_union_sum_and_run_date(spark):
    a = spark.createDataFrame([(1, "x")], "v int, s string")
    b = spark.createDataFrame([(2,)], "v int")
    u = union_snapshots(a, b)
    assert sorted((r.v, r.s) for r in u.collect()) == [(1, "x"), (2, None)]
    assert sum_column(spark.range(101), "id").first()[0] == 5050
    ts = dt.datetime(2025, 3, 10, 1, 30, tzinfo=dt.timezone.utc)
    row = spark.createDataFrame([(ts,)], "t timestamp").select(run_date("t").alias("u"), run_date("t", "America/Sao_Paulo").alias("l")).first()
    assert (row.u, row.l) == (dt.date(2025, 3, 10), dt.date(2025, 3, 9))


def test_run_date_in_an_hour_that_the_session_clock_repeats(spark):
    ts = dt.datetime(2024, 11, 3, 6, 30, tzinfo=dt.timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        dates = spark.createDataFrame([(ts,), (None,)], "t timestamp").select(run_date("t", "-06:00"), run_date("t", "-07:00")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in dates] == [(dt.date(2024, 11, 3), dt.date(2024, 11, 2)), (None, None)]


def test_snapshot_listing_matches_files_on_disk(spark, odd, fresh_lake):
    from ridelake.plans import storage
    from ridelake.plans.silver import Lake

    listed = storage.snapshot_listing(spark, odd).collect()
    root = Lake(spark, odd).path("bronze/landed")
    on_disk = {}
    for dirpath, _, files in os.walk(root):
        for name in files:
            if not name.startswith((".", "_")):
                full = os.path.join(dirpath, name)
                on_disk[os.path.relpath(full, root)] = os.path.getsize(full)
    assert {r.object: r.bytes for r in listed} == on_disk
    assert {r.dataset for r in listed} == {"linhas", "paradas_by_linha", "posicao_by_linha"}


class _ReplayHandler(urllib.request.BaseHandler):
    """urllib handler answering a made-up ``replay://`` feed from a dict, no network."""

    def __init__(self, answers, calls):
        self.answers = answers
        self.calls = calls

    def replay_open(self, req):
        import io
        import urllib.error
        import urllib.response

        url = req.full_url
        self.calls.append(url)
        if "/Login/" in url:
            return urllib.response.addinfourl(io.BytesIO(b"true"), {}, url, 200)
        key = url.rsplit("=", 1)[1]
        answer = self.answers[key]
        if callable(answer):
            answer = answer()
        status, body = answer
        if status is None:
            raise urllib.error.URLError("timed out")
        if status >= 400:
            raise urllib.error.HTTPError(url, status, "error", {}, io.BytesIO(body.encode()))
        return urllib.response.addinfourl(io.BytesIO(body.encode()), {}, url, status)


def test_http_transport_statuses_retries_and_timeouts():
    from ridelake.sources.fetch import http_transport

    flaky = iter([(500, "<html>busy</html>"), (200, '[{"cp":1}]')])
    # Replies made up for the test; the token is a placeholder, not a credential.
    answers = {"11": (200, "[]"), "12": (401, '{"Message":"denied"}'), "13": (None, None), "14": lambda: next(flaky)}
    calls = []
    factory = http_transport(
        "replay://feed", lambda: "placeholder", retries=2, backoff_s=0.0, handlers=lambda: [_ReplayHandler(answers, calls)]
    )
    call = factory()
    assert call(schemas.STOPS_BY_LINE, "11")[:2] == (200, "[]")
    assert call(schemas.STOPS_BY_LINE, "12")[:2] == (401, '{"Message":"denied"}')
    assert call(schemas.STOPS_BY_LINE, "13")[:2] == (None, None)
    assert call(schemas.STOPS_BY_LINE, "14")[:2] == (200, '[{"cp":1}]')
    assert sum("codigoLinha=13" in u for u in calls) == 3
    assert sum("codigoLinha=12" in u for u in calls) == 1
    assert sum("/Login/" in u for u in calls) == 1
