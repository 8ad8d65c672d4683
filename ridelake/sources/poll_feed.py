"""The recorded vehicle calls as a Spark data source whose stream progresses by poll time.

``spark.dataSource.register(PollFeed)`` makes it known; then both read the same rows::

    spark.read.format("poll_feed").load(path)
    spark.readStream.format("poll_feed").load(path)

The feed is one Parquet file or a folder that fetchers append to.  A stream's offset is the
latest poll time, and the latest time of a call, that were on record.  So a call that is made
again for an old poll is still new to the stream, while nothing is read twice.  Files that
appear later must not hold calls older than both.  Row groups without new calls are told by
their statistics and not opened, and every other one is a task of its own.  The path must be one
that pyarrow can open on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from ridelake import schemas

TIMES = ("polled_at", "requested_at")
BEFORE_ALL = {name: -(2**62) for name in TIMES}
MICROS = pa.timestamp("us", "UTC")


class RowGroup(NamedTuple):
    """A row group and the latest times in it, in microseconds."""

    file: str
    number: int
    polled_at: int
    requested_at: int


class Calls(InputPartition):
    """The calls of one row group that are on record at ``end`` but were not at ``start``."""

    def __init__(self, group: RowGroup, start: dict, end: dict | None) -> None:
        self.group, self.start, self.end = group, start, end


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def _files(path: str) -> list[str]:
    store, inside = _open(path)
    if store.get_file_info(inside).type == fs.FileType.File:
        return [path]
    names = [f.path for f in store.get_file_info(fs.FileSelector(inside, recursive=True)) if f.type == fs.FileType.File]
    # Names that start so belong to files still being written.
    shown = [n for n in names if not any(part[:1] in "_." for part in n[len(inside) :].strip("/").split("/"))]
    return sorted(path[: len(path) - len(inside)] + n for n in shown)


def _micros(column: pa.ChunkedArray | pa.Array) -> pa.ChunkedArray | pa.Array:
    return column.cast(MICROS).cast(pa.int64())


def _groups(file: str) -> list[RowGroup]:
    """Row groups of a file that have rows."""
    store, inside = _open(file)
    with pq.ParquetFile(store.open_input_file(inside)) as stored:
        places = {stored.metadata.schema.column(i).path: i for i in range(stored.metadata.num_columns)}
        groups = []
        for number in range(stored.num_row_groups):
            meta = stored.metadata.row_group(number)
            if meta.num_rows == 0:
                continue
            latest = []
            for name in TIMES:
                known = meta.column(places[name]).statistics
                times = pa.array([known.max]) if known is not None and known.has_min_max else stored.read_row_group(number, [name])[name]
                latest.append(pc.max(_micros(times)).as_py())
            groups.append(RowGroup(file, number, *latest))
    return groups


def _on_record(times: list[pa.Array], offset: dict) -> pa.Array:
    return pc.and_(*(pc.less_equal(t, offset[name]) for t, name in zip(times, TIMES)))


def _read(calls: Calls) -> Iterator[pa.RecordBatch]:
    names = schemas.POLL_REPLIES.fieldNames()
    store, inside = _open(calls.group.file)
    with pq.ParquetFile(store.open_input_file(inside)) as stored:
        for batch in stored.iter_batches(row_groups=[calls.group.number], columns=names, batch_size=1024):
            times = [_micros(batch[name]) for name in TIMES]
            new = pc.invert(_on_record(times, calls.start))
            if calls.end is not None:
                new = pc.and_(new, _on_record(times, calls.end))
            kept = batch.filter(new)
            yield pa.RecordBatch.from_arrays([kept[n].cast(MICROS) if n in TIMES else kept[n] for n in names], names)


class PollFeedReader(DataSourceReader):
    def __init__(self, path: str) -> None:
        self.path = path

    def partitions(self) -> list[Calls]:
        return [Calls(group, BEFORE_ALL, None) for file in _files(self.path) for group in _groups(file)]

    def read(self, partition: Calls) -> Iterator[pa.RecordBatch]:
        # A feed without any row group still gets one, empty, task.
        return iter(()) if partition is None else _read(partition)


class PollFeedStream(DataSourceStreamReader):
    def __init__(self, path: str) -> None:
        self.path = path
        self.known: dict[str, list[RowGroup]] = {}

    def __getstate__(self) -> dict:
        return {"path": self.path, "known": {}}

    def _row_groups(self) -> list[RowGroup]:
        """All row groups; only files that are new since the last look are opened."""
        self.known = {file: self.known.get(file) or _groups(file) for file in _files(self.path)}
        return [group for groups in self.known.values() for group in groups]

    def initialOffset(self) -> dict:
        return BEFORE_ALL

    def latestOffset(self) -> dict:
        groups = self._row_groups()
        return {name: max((getattr(g, name) for g in groups), default=BEFORE_ALL[name]) for name in TIMES}

    def partitions(self, start: dict, end: dict) -> list[Calls]:
        return [Calls(g, start, end) for g in self._row_groups() if any(getattr(g, name) > start[name] for name in TIMES)]

    def read(self, partition: Calls) -> Iterator[pa.RecordBatch]:
        return _read(partition)


class PollFeed(DataSource):
    """Recorded vehicle calls under ``path``, with the columns of the raw table."""

    @classmethod
    def name(cls) -> str:
        return "poll_feed"

    def schema(self) -> StructType:
        return schemas.POLL_REPLIES

    def reader(self, schema: StructType) -> PollFeedReader:
        return PollFeedReader(self.options["path"])

    def streamReader(self, schema: StructType) -> PollFeedStream:
        return PollFeedStream(self.options["path"])
