import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from ridelake import schemas
from ridelake.plans.silver import Lake
from ridelake.sinks.bronze import read_snapshots
from ridelake.sources.poll_feed import BEFORE_ALL, PollFeed, PollFeedStream
from ridelake.streaming import feed

POLLS = [dt.datetime(2025, 3, 9, 12, m, tzinfo=dt.timezone.utc) for m in (0, 2, 4)]


def append(folder, name, calls, **options):
    """Calls made up for the test: id, number of the poll, seconds after it, key, status, body."""
    rows = [(i, POLLS[p], POLLS[p] + dt.timedelta(seconds=s), key, status, body, 5) for i, p, s, key, status, body in calls]
    times, number = pa.timestamp("us", "UTC"), pa.int32()
    kinds = [pa.int64(), times, times, pa.string(), number, pa.string(), number]
    columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
    pq.write_table(pa.table(columns, schemas.POLL_REPLIES.fieldNames()), f"{folder}/{name}.parquet", **options)


def test_late_and_repeated_calls_count_once_in_their_own_poll(spark, fresh_lake, tmp_path):
    lake, source, root = Lake(spark, str(tmp_path)), str(tmp_path / "feed"), f"{fresh_lake}/out"
    (tmp_path / "feed").mkdir()
    one = '{"hr":"09:00","vs":[{"p":"1"}]}'
    append(source, "a", [(1, 0, 1, " 7 ", 500, None), (2, 0, 2, "8", 200, one), (3, 0, 3, "x", 200, '{"vs":"[1,2]"}'), (4, 1, 1, "8", None, None)], row_group_size=2)
    feed.run_feed_stream(lake, source, root)
    # Line 7 is asked again for the first poll after the second; line 8 gets a second answer.
    append(source, "b", [(5, 0, 200, "7", 200, ' {"hr":"09:03","vs":[{"p":"2"},{"p":"3"}]}\n'), (6, 0, 201, "8", 200, '{"vs":[]}')], write_statistics=False)
    feed.run_feed_stream(lake, source, root)
    feed.run_feed_stream(lake, source, root)

    at = lambda poll, s: POLLS[poll] + dt.timedelta(seconds=s)
    utc = lambda t: t and t.astimezone(dt.timezone.utc)
    rows = {(utc(r.polled_at), r.cl): (r.calls, r.failed, utc(r.answered_at), r.vehicles) for r in feed.read_account(spark, root).collect()}
    assert rows == {
        (POLLS[0], 7): (2, 1, at(0, 200), 2), (POLLS[0], 8): (2, 0, at(0, 2), 1),
        (POLLS[0], None): (1, 0, at(0, 3), 0), (POLLS[1], 8): (1, 1, None, None),
    }
    landed = read_snapshots(spark, f"{root}/bronze", "posicao_by_linha", schemas.POSITION_POLLS).collect()
    assert sorted((r.cl, r.hr or "") for r in landed) == [("7", "09:03"), ("8", ""), ("8", "09:00"), ("x", "")]

    spark.dataSource.register(PollFeed)
    batch = spark.read.format("poll_feed").load(source)
    assert batch.count() == 6
    assert sorted(map(str, feed.merged_accounts(feed.account(feed.judged_calls(batch))).collect())) == sorted(map(str, feed.read_account(spark, root).collect()))


def test_only_row_groups_with_new_calls_are_read(tmp_path):
    append(tmp_path, "a", [(i, i, 1, "7", 200, "{}") for i in range(3)], row_group_size=1)
    stream = PollFeedStream(str(tmp_path))
    seen = stream.latestOffset()
    assert [len(list(stream.read(p))[0]) for p in stream.partitions(BEFORE_ALL, seen)] == [1, 1, 1]
    append(tmp_path, "b", [(9, 0, 500, "7", 200, "{}")])
    new = stream.partitions(seen, stream.latestOffset())
    assert [batch["reply_id"].to_pylist() for p in new for batch in stream.read(p)] == [[9]]


def test_feed_without_calls(spark, fresh_lake, tmp_path):
    feed.run_feed_stream(Lake(spark, str(tmp_path)), str(tmp_path), f"{fresh_lake}/out")
    assert feed.read_account(spark, f"{fresh_lake}/out").count() == 0
    assert spark.read.format("poll_feed").load(str(tmp_path)).count() == 0
