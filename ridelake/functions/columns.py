"""Scalar column functions.

Every function here takes and returns ``Column`` objects built from
``pyspark.sql.functions``, so the work stays in the JVM.  Calendar functions
never depend on the session time zone: a job run from a session in another
zone still files data under UTC dates and hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

import pandas as pd

# Mean Earth radius (IUGG), metres, for great-circle distances.
EARTH_RADIUS_M = 6371008.8

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Capture times come as text of exactly this shape, always in UTC.
CAPTURE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
# A line code is base-10 digits, optionally signed, with surrounding blanks.
LINE_CODE_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_code(c: Column | str) -> Column:
    """Line code text -> bigint: blanks trimmed, base-10 digits; anything else null."""
    digits = F.regexp_extract(_col(c), LINE_CODE_PATTERN, 1)
    return F.when(digits != "", digits).try_cast("bigint")


def capture_time(c: Column | str) -> Column:
    """Capture time text -> timestamp.

    Only text of the exact form ``yyyy-MM-ddTHH:mm:ssZ`` that names a real
    instant parses; empty text, other layouts and impossible dates give null.
    The trailing ``Z`` is read as an offset, so the session zone does not matter.
    """
    text = _col(c)
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.when(text.rlike(CAPTURE_TIME_PATTERN), parsed)


def is_valid_capture_time(ta: Column | str) -> Column:
    """A parsed capture time usable for tracking: not null and from year 2000 on."""
    t = _col(ta)
    return t.isNotNull() & (F.unix_micros(t) >= F.lit(946_684_800_000_000))


def valid_coordinates(py: Column | str, px: Column | str) -> Column:
    """Coordinates usable for geometry: both present and not both exactly zero."""
    lat, lon = _col(py), _col(px)
    return lat.isNotNull() & lon.isNotNull() & ~((lat == 0.0) & (lon == 0.0))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def run_date(ts: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of an instant on the wall clock of zone ``tz``.

    The session's zone plays no part, also not in an hour that its clock repeats.
    """
    if tz == "UTC":
        return utc_date(ts)
    since_midnight = F.make_dt_interval(secs=F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY)).cast("decimal(18,0)") / F.lit(1_000_000))
    utc_clock = utc_date(ts).cast("timestamp_ntz") + since_midnight
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_clock))


def utc_hour(ts: Column | str) -> Column:
    """The instant truncated to its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def _two(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def snapshot_label(ts: Column | str) -> Column:
    """Sortable, path-safe UTC label ``yyyy-MM-dd_HH-mm-ss``; fractions dropped."""
    t = _col(ts)
    secs = F.floor(F.unix_micros(t) / F.lit(1_000_000))
    day_secs = F.pmod(secs, F.lit(86_400))
    return F.concat(
        F.date_format(utc_date(t), "yyyy-MM-dd"),
        F.lit("_"),
        _two(F.floor(day_secs / 3600)),
        F.lit("-"),
        _two(F.floor(F.pmod(day_secs, F.lit(3600)) / 60)),
        F.lit("-"),
        _two(F.pmod(day_secs, F.lit(60))),
    )


def label_to_timestamp(label: Column | str) -> Column:
    """Inverse of :func:`snapshot_label`: the label read back as a UTC instant."""
    iso = F.concat(F.regexp_replace(_col(label), r"^(\d{4}-\d{2}-\d{2})_(\d{2})-(\d{2})-(\d{2})$", "$1T$2:$3:$4"), F.lit("Z"))
    return F.try_to_timestamp(iso, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius ``EARTH_RADIUS_M``."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    # Clamp rounding overshoot above 1; a null coordinate stays null (least() would skip it).
    clamped = F.when(h > F.lit(1.0), F.lit(1.0)).otherwise(h)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(clamped))


def encode_json(c: Column) -> Column:
    """Serialise a struct as JSON text that keeps null fields."""
    return F.to_json(c, {"ignoreNullFields": "false"})


def split_uri(uri: Column | str) -> tuple[Column, Column]:
    """Storage URI -> (bucket, object key without the leading slash)."""
    u = _col(uri)
    bucket = F.parse_url(u, F.lit("HOST"))
    key = F.regexp_replace(F.parse_url(u, F.lit("PATH")), r"^/", "")
    return bucket, key


def request_url(base: str, path_and_query: str, code: Column) -> Column:
    """``base + path_and_query + url_encode(code)`` with the code in base 10."""
    return F.concat(F.lit(base + path_and_query), F.url_encode(code.cast("string")))


def nfc(c: Column | str) -> Column:
    """Unicode NFC form of text (Spark has no built-in normaliser).

    An Arrow-batched pandas UDF; callers apply it after aggregating to distinct
    texts so that it sees each text once.
    """
    return _nfc_udf(_col(c))


@F.pandas_udf(T.StringType())
def _nfc_udf(texts: pd.Series) -> pd.Series:
    import unicodedata

    return texts.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else None)


def normal_stop_name(np_: Column | str) -> Column:
    """Stop name normal form: NFC, trimmed, inner white space collapsed, upper case."""
    collapsed = F.regexp_replace(nfc(np_), r"\s+", " ")
    return F.upper(F.regexp_replace(collapsed, r"^ | $", ""))


def json_kind(body: Column | str) -> Column:
    """Top-level JSON kind of a reply body.

    ``'array'``, ``'object'``, ``'null'`` (the literal), ``'scalar'`` (another
    valid JSON value) or ``'invalid'`` (HTML pages, cut-off text, a JSON value
    followed by anything but white space).  A null body gives null.

    Spark's JSON functions stop reading after the first value.  So the body is
    read as the first of two array elements, whose second is the body's own
    digest: it is found only if the body is exactly one value.
    """
    b = _col(body)
    t = F.btrim(b, F.lit(" \t\r\n"))
    pair = F.concat(F.lit("["), t, F.lit(',"'), F.md5(t), F.lit('"]'))
    one_value = (t != "") & (F.json_array_length(pair) == 2) & F.get_json_object(pair, "$[1]").eqNullSafe(F.md5(t))
    return (
        F.when(b.isNull(), F.lit(None).cast("string"))
        .when(t == "null", "null")
        .when(~F.coalesce(one_value, F.lit(False)), "invalid")
        .when(t.startswith("["), "array")
        .when(t.startswith("{"), "object")
        .otherwise("scalar")
    )


def array_of_objects(body: Column | str) -> Column:
    """Whether every element of a JSON array text is an object (an empty array has none that is not)."""
    elements = F.from_json(_col(body), T.ArrayType(T.StringType()))
    return F.coalesce(F.forall(elements, lambda e: F.coalesce(e.startswith("{"), F.lit(False))), F.lit(False))
