"""Stop-reply reconciliation on made-up replies and snapshots covering every state."""

import datetime as dt
import json
import os

from ridelake import schemas
from ridelake.plans import feeds, quality
from tests.oracle import assert_same

UTC = dt.timezone.utc


def _t(h, m):
    return dt.datetime(2025, 3, 9, h, m, tzinfo=UTC)


A = (501, "FEIRA", "R UM", -23.51, -46.61)
B = (502, "ESCOLA", None, -23.52, -46.62)
A_RENAMED = (501, "FEIRA LIVRE", "R UM", -23.51, -46.61)


def _body(stops):
    return json.dumps([dict(zip(["cp", "np", "ed", "py", "px"], s)) for s in stops], ensure_ascii=False)


def _root(spark, scratch_dir):
    # Recorded calls and landed snapshots made up for the test.
    replies = [
        (1, _t(10, 0), schemas.STOPS_BY_LINE, "11", 200, _body([A, B]), 5),
        (2, _t(10, 0), schemas.STOPS_BY_LINE, "12", 200, _body([A]), 5),
        (3, _t(10, 0), schemas.STOPS_BY_LINE, "13", 200, _body([A]), 5),
        (4, _t(10, 0), schemas.STOPS_BY_LINE, "14", 200, "[]", 5),
        (5, _t(10, 5), schemas.STOPS_BY_LINE, "16", 200, _body([B]), 5),
        (6, _t(10, 5), schemas.STOPS_BY_LINE, "17", 500, "<html></html>", 5),
    ]
    snaps = [
        (_t(9, 55), "11", [A, B]),
        (_t(9, 55), "11", [A, B]),
        (_t(9, 58), "12", [A_RENAMED]),
        (_t(9, 40), "13", [A]),
        (_t(10, 0), "15", [A]),
        (_t(10, 4), "16", [B]),
        (_t(10, 3), "16", [B]),
    ]
    root = os.path.join(scratch_dir, "input")
    spark.createDataFrame(replies, schemas.FEED_REPLIES).write.parquet(os.path.join(root, "feed_replies.parquet"))
    spark.createDataFrame(snaps, schemas.STOP_LISTS).write.parquet(os.path.join(root, "stop_lists.parquet"))
    return root


def test_every_state_is_reported(spark, scratch_dir):
    root = _root(spark, scratch_dir)
    got = {(r.reply_id, r.cl, r.snapshot_ts.replace(tzinfo=UTC) if r.snapshot_ts else None, r.state)
           for r in feeds.stop_reply_reconciliation(spark, root).collect()}
    assert got == {
        (2, "12", _t(9, 58), "different"),
        (3, "13", None, "missing"),
        (None, "13", _t(9, 40), "extra"),
        (None, "15", _t(10, 0), "extra"),
        (None, "16", _t(10, 3), "extra"),
    }
    assert_same(feeds.stop_reply_reconciliation(spark, root), root, feeds.STOP_REPLY_RECONCILIATION_SQL)


def test_error_rates_on_made_up_calls(spark, scratch_dir):
    root = _root(spark, scratch_dir)
    assert_same(quality.fetch_error_rates(spark, root), root, quality.FETCH_ERROR_RATES_SQL)
