"""Which fields JSON texts hold, at any depth, and a Spark schema made of them.

Fields of unknown names at unknown depth are beyond declared schemas, so every text is
walked in Python, in Arrow batches.  Each task hands on one row per field and type that it
met, not one per value.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "double"}
# Fields counted in a task before their counts are passed on.
COUNTED_FIELDS = 100_000


def _no_number(name: str):
    raise ValueError(f"{name} is not JSON")


def json_values(text: str) -> Iterator[tuple[str, str]]:
    """Path and type of every value in a JSON text; nothing for text that is not one JSON value."""
    try:
        whole = json.loads(text, parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return
    open_ = [("$", whole)]
    while open_:
        path, value = open_.pop()
        yield path, TYPES[type(value)]
        if isinstance(value, dict):
            open_ += [(f"{path}.{name}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            open_ += [(f"{path}[]", inner) for inner in value]


def json_fields(texts: DataFrame, group: str, body: str, at: str) -> DataFrame:
    """Fields and types found in ``body``, per ``group``.

    Output: the group, ``path``, ``type``, ``occurrences``, and ``first_seen`` and
    ``last_seen``, the smallest and largest ``at`` of the texts that hold them.  The path
    of a text's own value is ``$``; a field adds ``.name``, an element of a list ``[]``.
    Types are object, array, string, boolean, null, integer and double.  Of a name that an
    object repeats, the last value counts.  Null texts, text that is not exactly one JSON
    value, and values nested too deeply for the parser (thousands of levels) have no fields.
    """
    names = [group, "path", "type", "occurrences", "first_seen", "last_seen"]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple, list] = {}

        def rows() -> pa.RecordBatch:
            # A name may hold half of a surrogate pair, which has no UTF-8 form.
            keys = [(g, path.encode(errors="replace").decode(), kind) for g, path, kind in seen]
            columns = [*zip(*keys)] or [[]] * 3
            counts = [*zip(*seen.values())] or [[]] * 3
            kinds = [pa.string()] * 3 + [pa.int64()] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip([*columns, *counts], kinds)], names)

        for batch in batches:
            for key, text, micros in zip(*(column.to_pylist() for column in batch.columns)):
                for path, kind in json_values(text):
                    entry = seen.setdefault((key, path, kind), [0, micros, micros])
                    entry[0] += 1
                    entry[1], entry[2] = min(entry[1], micros), max(entry[2], micros)
                if len(seen) > COUNTED_FIELDS:
                    yield rows()
                    seen.clear()
        yield rows()

    known = texts.select(F.col(group).cast("string").alias(group), body, F.unix_micros(at).alias("at")).where(F.col(body).isNotNull() & F.col("at").isNotNull())
    parts = known.mapInArrow(found, f"`{group}` string, path string, type string, occurrences bigint, first_seen bigint, last_seen bigint")
    return parts.groupBy(group, "path", "type").agg(
        F.sum("occurrences").alias("occurrences"),
        F.timestamp_micros(F.min("first_seen")).alias("first_seen"),
        F.timestamp_micros(F.max("last_seen")).alias("last_seen"),
    )


def inferred_type(fields: DataFrame, where: Column | None = None) -> T.DataType:
    """Spark type that reads every value whose fields ``json_fields`` found.

    Integers and doubles meet as double; other mixed types, empty objects and fields that
    are always null are read as text.  Of names that differ only in case, which Spark cannot
    tell apart, the most frequent one stays.  The driver holds one entry per distinct field.
    """
    chosen = fields if where is None else fields.where(where)
    rows = chosen.groupBy("path").agg(F.collect_set("type").alias("types"), F.sum("occurrences").alias("n")).collect()
    types = {r.path: set(r.types) - {"null"} for r in rows}
    inner: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (-r.n, r.path)):
        at = r.path.rfind(".")
        # A name may itself hold dots: the object is the longest known path before one.
        while at > 0 and "object" not in types.get(r.path[:at], ()):
            at = r.path.rfind(".", 0, at)
        if at > 0 and not (r.path.endswith("[]") and "array" in types.get(r.path[:-2], ())):
            inner.setdefault(r.path[:at], []).append(r.path[at + 1 :])

    def type_at(path: str) -> T.DataType:
        kinds = types.get(path, set())
        if kinds == {"array"}:
            return T.ArrayType(type_at(f"{path}[]"))
        if kinds == {"object"} and path in inner:
            names: dict[str, str] = {}
            for name in inner[path]:
                names.setdefault(name.lower(), name)
            return T.StructType([T.StructField(name, type_at(f"{path}.{name}")) for name in sorted(names.values())])
        if kinds and kinds <= {"integer", "double"}:
            return T.DoubleType() if "double" in kinds else T.LongType()
        return T.BooleanType() if kinds == {"boolean"} else T.StringType()

    return type_at("$")
