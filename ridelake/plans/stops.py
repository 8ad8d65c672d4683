"""Line and stop dimension jobs: latest snapshots, attribute histories, the stop
master, corridors and stop geometry reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake import schemas
from ridelake.functions import haversine_m, line_code, normal_stop_name, utc_date
from ridelake.operators.flatten import on_day, stop_elements
from ridelake.operators.joins import broadcast_if_bounded
from ridelake.operators.selection import first_per_group, latest_snapshot_rows, ordered_asc
from ridelake.plans import gold as gold_plan
from ridelake.plans.silver import LINE_CODE_SQL, UTC_DATE_SQL, Lake, build_silver_lines, build_silver_positions, build_silver_stops, snapshot_dates
from ridelake.sinks.lake import cut_lineage, read_dates, read_version, write_dates, write_version
from ridelake.sources import tables

LINE_ATTRS = ["lc", "lt", "sl", "tl", "tp", "ts"]
STOP_ATTRS = ["np", "ed", "py", "px"]
GRID_DEGREES = 0.01


# ---------------------------------------------------------------------------
# Latest snapshot of the day


def latest_lines(route_lines: DataFrame) -> DataFrame:
    """Per UTC date, the lines of that date's latest search snapshot, one per cl."""
    df = route_lines.withColumn("date", utc_date("snapshot_ts"))
    latest = latest_snapshot_rows(df, ["date"])
    one = first_per_group(latest, ["date", "cl"], ordered_asc(LINE_ATTRS))
    return one.select("date", "cl", *LINE_ATTRS, "snapshot_ts")


def latest_lines_per_day(spark: SparkSession, input_root: str) -> DataFrame:
    """Each day's last line-search snapshot as that day's line dimension."""
    return latest_lines(tables.route_lines(spark, input_root))


def latest_stops(stop_lists: DataFrame) -> DataFrame:
    """Per UTC date and line, the distinct stops of that line's latest stop snapshot."""
    df = stop_lists.withColumn("date", utc_date("snapshot_ts")).withColumn("_cl", line_code("cl"))
    latest = latest_snapshot_rows(df, ["date", "_cl"]).drop("date", "_cl")
    el = stop_elements(latest)
    one = first_per_group(el, ["date", "cl", "cp"], [F.col("pos").asc()])
    return one.select("date", "cl", "cp", "np", "ed", "py", "px", "snapshot_ts")


def latest_stops_per_day(spark: SparkSession, input_root: str) -> DataFrame:
    """Per line and day, the stops of that line's last stop snapshot of the day."""
    return latest_stops(tables.stop_lists(spark, input_root))


def gold_latest_dims(spark: SparkSession, input_root: str) -> DataFrame:
    """Gold joined to each day's latest dimensions only, so a second fetch does not multiply rows."""
    positions = gold_plan.spread_for_fan_out(build_silver_positions(tables.position_polls(spark, input_root)))
    stops = latest_stops(tables.stop_lists(spark, input_root))
    lines = latest_lines(tables.route_lines(spark, input_root))
    return gold_plan.join_gold(positions, stops, lines)


def _gold_sources(spark: SparkSession, input_root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Silver positions, stops and lines of every date, not stored."""
    return (
        build_silver_positions(tables.position_polls(spark, input_root)),
        build_silver_stops(tables.stop_lists(spark, input_root)),
        build_silver_lines(tables.route_lines(spark, input_root)),
    )


# Gold is ordered by the columns of the position first, then of the stop, then of the line.
POSITION_ORDER = ["cl", "date", "hr", "p", "a", "ta", "py", "px"]
STOP_ORDER = ["cp", "np", "ed", "py", "px"]


def dedupe_gold_by_line_day(spark: SparkSession, input_root: str) -> DataFrame:
    """One deterministic gold row per line and fetch date: the first in full column order.

    That row holds the first position, the first stop and the first line of its line and date,
    so each is chosen before they are joined, and gold is never built.
    """
    orders = (POSITION_ORDER, STOP_ORDER, LINE_ATTRS)
    firsts = [first_per_group(df, ["cl", "date"], ordered_asc(o)) for df, o in zip(_gold_sources(spark, input_root), orders, strict=True)]
    return gold_plan.join_gold(*firsts)


def preview(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows in a stable order (a top-k, not a scan of everything to the driver)."""
    return df.orderBy(*order).limit(n)


def preview_gold(spark: SparkSession, input_root: str, n: int = 20) -> DataFrame:
    """The first n gold rows ordered by every column.

    Every position has at least one gold row, so the first n positions hold them all; only
    these are joined with their stops and lines.
    """
    positions, stops, lines = _gold_sources(spark, input_root)
    first = cut_lineage(preview(positions, n, ordered_asc(POSITION_ORDER)))
    # At most n rows.
    keys = F.broadcast(first.select("cl", "date").distinct())
    own = [side.join(keys, ["cl", "date"], "left_semi") for side in (stops, lines)]
    return preview(gold_plan.join_gold(first, *own), n, ordered_asc(schemas.GOLD_COLUMNS))


# ---------------------------------------------------------------------------
# Shared stops and lines without stops


def stop_line_counts(spark: SparkSession, input_root: str) -> DataFrame:
    """How many lines and days each stop is listed for, and how many listings."""
    el = stop_elements(tables.stop_lists(spark, input_root))
    return el.groupBy("cp").agg(
        F.countDistinct("cl").alias("lines"), F.countDistinct("date").alias("days"), F.count(F.lit(1)).alias("listings")
    )


def lines_without_stops(spark: SparkSession, input_root: str) -> DataFrame:
    """Per day, the lines known that day for which no non-empty stop list was landed."""
    lines = tables.route_lines(spark, input_root).select(utc_date("snapshot_ts").alias("date"), "cl").distinct()
    stops = (
        tables.stop_lists(spark, input_root)
        .where(F.size("paradas") > 0)
        .select(utc_date("snapshot_ts").alias("date"), line_code("cl").alias("cl"))
        .distinct()
    )
    return lines.join(stops, ["date", "cl"], "left_anti")


def stop_name_normalization(spark: SparkSession, input_root: str) -> DataFrame:
    """Stop name variants that differ only in case, spacing or Unicode form, collapsed."""
    el = stop_elements(tables.stop_lists(spark, input_root)).where(F.col("np").isNotNull())
    raw = el.groupBy("cp", "np").agg(F.count(F.lit(1)).alias("n"))
    named = raw.withColumn("name", normal_stop_name("np"))
    return named.groupBy("cp", "name").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").cast("bigint").alias("listings")
    )


# ---------------------------------------------------------------------------
# Stop geometry


def stop_density_grid(spark: SparkSession, input_root: str) -> DataFrame:
    """Stops per 0.01-degree cell, each stop placed by its latest listed position."""
    el = stop_elements(tables.stop_lists(spark, input_root))
    order = [F.col("snapshot_ts").desc(), F.col("py").asc_nulls_last(), F.col("px").asc_nulls_last()]
    placed = first_per_group(el.select("cp", "snapshot_ts", "py", "px"), ["cp"], order)
    placed = placed.where(F.col("py").isNotNull() & F.col("px").isNotNull())
    cells = placed.select(
        F.floor(F.col("py") / GRID_DEGREES).cast("bigint").alias("cell_lat"),
        F.floor(F.col("px") / GRID_DEGREES).cast("bigint").alias("cell_lon"),
        "cp",
    )
    return cells.groupBy("cell_lat", "cell_lon").agg(F.countDistinct("cp").alias("stops"))


def path_metres(stops: Column) -> Column:
    """Length of the path through a stop list in list order, skipping pairs lacking coordinates.

    Computed with higher-order array functions inside the row, so no shuffle
    or explode is needed.
    """
    n = F.size(stops)

    def hop(acc: Column, i: Column) -> Column:
        a = F.element_at(stops, i - 1)
        b = F.element_at(stops, i)
        ok = a["py"].isNotNull() & a["px"].isNotNull() & b["py"].isNotNull() & b["px"].isNotNull()
        return acc + F.when(ok, haversine_m(a["py"], a["px"], b["py"], b["px"])).otherwise(F.lit(0.0))

    return F.when(n >= 2, F.aggregate(F.sequence(F.lit(2), n), F.lit(0.0), hop)).otherwise(F.lit(0.0))


def line_stop_path_length(spark: SparkSession, input_root: str) -> DataFrame:
    """Length of each line's path through its stops, in reply order, per stop snapshot."""
    rows = tables.stop_lists(spark, input_root).withColumn("cl", line_code("cl")).dropDuplicates(["snapshot_ts", "cl"])
    return rows.select(
        "snapshot_ts", "cl", F.size("paradas").cast("bigint").alias("stops"), path_metres(F.col("paradas")).alias("metres")
    )


# ---------------------------------------------------------------------------
# Attribute histories (type-2 slowly changing dimensions)


def _same(cols: list[str]) -> Column:
    prev = [F.col(f"_prev.{c}") for c in cols]
    cond = F.lit(True)
    for c, p in zip(cols, prev):
        cond = cond & F.col(c).eqNullSafe(p)
    return cond


def versions(observed: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Collapse per-snapshot observations into versions with validity intervals.

    ``observed`` has one row per (key, snapshot_ts).  A version starts at a
    key's first snapshot and whenever the attributes differ (null-safe) from
    the previous snapshot's.  The window per key holds one row per snapshot
    listing it, which a daily feed bounds by its snapshot count.
    """
    w = Window.partitionBy(key).orderBy("snapshot_ts")
    rec = F.struct(*[F.col(c) for c in attrs])
    marked = observed.withColumn("_prev", F.lag(rec).over(w))
    starts = marked.where(F.col("_prev").isNull() | ~_same(attrs)).drop("_prev")
    out = starts.withColumn("valid_to", F.lead("snapshot_ts").over(w)).withColumnRenamed("snapshot_ts", "valid_from")
    return out.select(key, *attrs, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def stop_attribute_history(spark: SparkSession, input_root: str) -> DataFrame:
    """Versions of each stop's name, address and position with validity intervals."""
    el = stop_elements(tables.stop_lists(spark, input_root))
    observed = first_per_group(el.select("cp", "snapshot_ts", *STOP_ATTRS), ["cp", "snapshot_ts"], ordered_asc(STOP_ATTRS))
    return versions(observed, "cp", STOP_ATTRS)


def line_attribute_history(spark: SparkSession, input_root: str) -> DataFrame:
    """Versions of each line's attributes with validity intervals."""
    rl = tables.route_lines(spark, input_root)
    observed = first_per_group(rl.select("cl", "snapshot_ts", *LINE_ATTRS), ["cl", "snapshot_ts"], ordered_asc(LINE_ATTRS))
    return versions(observed, "cl", LINE_ATTRS)


# ---------------------------------------------------------------------------
# Stop master: a merge-by-stop-code table maintained day by day

STOP_MASTER = T.StructType(
    [
        T.StructField("cp", T.LongType()),
        T.StructField("np", T.StringType()),
        T.StructField("ed", T.StringType()),
        T.StructField("py", T.DoubleType()),
        T.StructField("px", T.DoubleType()),
        T.StructField("first_seen", T.TimestampType()),
        T.StructField("last_seen", T.TimestampType()),
        T.StructField("line_codes", T.ArrayType(T.LongType())),
    ]
)


def _master_rows(el: DataFrame) -> DataFrame:
    """Summarise stop listings into master-shaped rows, one per cp."""
    value_order = [F.col("snapshot_ts").desc()] + ordered_asc(STOP_ATTRS)
    current = first_per_group(el.select("cp", "snapshot_ts", *STOP_ATTRS), ["cp"], value_order)
    seen = el.groupBy("cp").agg(
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
        F.array_sort(F.collect_set("cl")).alias("line_codes"),
    )
    return current.drop("snapshot_ts").join(seen, "cp").select(*[f.name for f in STOP_MASTER.fields])


def merge_master(master: DataFrame, day_rows: DataFrame) -> DataFrame:
    """Upsert ``day_rows`` into ``master`` by cp.

    Values come from the row last seen most recently (ties: smallest values);
    sightings widen; line codes are unioned.  The merge is commutative and
    idempotent, so re-applying a day, or applying days in any order, gives
    the same table.
    """
    both = master.unionByName(day_rows)
    value_order = [F.col("last_seen").desc()] + ordered_asc(STOP_ATTRS)
    current = first_per_group(both.select("cp", "last_seen", *STOP_ATTRS), ["cp"], value_order).drop("last_seen")
    seen = both.groupBy("cp").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("line_codes")))).alias("line_codes"),
    )
    return current.join(seen, "cp").select(*[f.name for f in STOP_MASTER.fields])


def apply_stops(lake: Lake, day: dt.date | None = None) -> None:
    """Merge the stop snapshots of one UTC day, or of the whole history in one pass, into the stored stop master."""
    path = lake.path("master/stop_versions")
    listed = stop_elements(on_day(tables.stop_lists(lake.spark, lake.input_root), day))
    write_version(merge_master(read_version(lake.spark, path, STOP_MASTER), _master_rows(listed)), path)


def stop_master_upsert(spark: SparkSession, input_root: str) -> DataFrame:
    """Merge all stop snapshots into the stored stop master."""
    lake = Lake(spark, input_root)
    apply_stops(lake)
    master = read_version(spark, lake.path("master/stop_versions"), STOP_MASTER)
    return master.select("cp", *STOP_ATTRS, "first_seen", "last_seen", F.size("line_codes").cast("bigint").alias("lines"))


# ---------------------------------------------------------------------------
# Corridors


def corridor_stop_elements(spark: SparkSession, input_root: str) -> DataFrame:
    return stop_elements(tables.corridor_stops(spark, input_root), key="cc")


def silver_corridor_stops(spark: SparkSession, input_root: str) -> DataFrame:
    """Corridor stop replies flattened to one typed row per stop, with the corridor name."""
    lake = Lake(spark, input_root)
    el = corridor_stop_elements(spark, input_root)
    names = broadcast_if_bounded(tables.corridors(spark, input_root))
    out = el.join(names, "cc", "left").select("cc", "nc", "cp", "np", "ed", "py", "px", "date", "snapshot_ts")
    path = lake.path("silver/corridor_stops")
    days = snapshot_dates(tables.corridor_stops(spark, input_root))
    write_dates(out, path, days)
    schema = T.StructType(
        [T.StructField("cc", T.LongType()), T.StructField("nc", T.StringType())]
        + [f for f in schemas.SILVER_STOPS.fields if f.name != "cl"]
    )
    return read_dates(spark, path, schema, days)


def corridor_lines(spark: SparkSession, input_root: str) -> DataFrame:
    """Each corridor linked to its stops and to the lines that serve them (inner joins)."""
    cor = tables.corridors(spark, input_root)
    cstops = corridor_stop_elements(spark, input_root).select("cc", "cp").distinct()
    served = stop_elements(tables.stop_lists(spark, input_root)).select("cp", "cl").distinct()
    return cor.join(cstops, "cc").join(served, "cp").select("cc", "nc", "cp", "cl").distinct()


def corridor_coverage(spark: SparkSession, input_root: str) -> DataFrame:
    """Per corridor: its stops, how many any line serves, and how many lines serve them."""
    cor = tables.corridors(spark, input_root)
    cstops = corridor_stop_elements(spark, input_root).select("cc", "cp").distinct()
    served = stop_elements(tables.stop_lists(spark, input_root)).select("cp", "cl").distinct()
    linked = cstops.join(served.withColumn("_served", F.lit(True)), "cp", "left")
    per = linked.groupBy("cc").agg(
        F.countDistinct("cp").alias("stops"),
        F.countDistinct(F.when(F.col("_served"), F.col("cp"))).alias("served_stops"),
        F.countDistinct("cl").alias("lines"),
    )
    out = cor.join(per, "cc", "left")
    return out.select(
        "cc",
        "nc",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["stops", "served_stops", "lines"]],
    )


# ---------------------------------------------------------------------------
# DuckDB statements.

STOP_ELEMENTS_SQL = f"""
SELECT snapshot_ts, {UTC_DATE_SQL.format(c='snapshot_ts')} AS date, {LINE_CODE_SQL.format(c='cl')} AS cl,
       e.cp AS cp, e.np AS np, e.ed AS ed, e.py AS py, e.px AS px, pos
FROM (SELECT snapshot_ts, cl, unnest(paradas) AS e, unnest(generate_series(0, len(paradas) - 1)) AS pos
      FROM stop_lists WHERE len(paradas) > 0)
"""

CORRIDOR_ELEMENTS_SQL = f"""
SELECT snapshot_ts, {UTC_DATE_SQL.format(c='snapshot_ts')} AS date, {LINE_CODE_SQL.format(c='cc')} AS cc,
       e.cp AS cp, e.np AS np, e.ed AS ed, e.py AS py, e.px AS px
FROM (SELECT snapshot_ts, cc, unnest(paradas) AS e FROM corridor_stops)
"""

LATEST_LINES_PER_DAY_SQL = f"""
WITH d AS (SELECT *, {UTC_DATE_SQL.format(c='snapshot_ts')} AS date FROM route_lines),
l AS (SELECT * FROM d WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM d d2 WHERE d2.date = d.date))
SELECT date, cl, lc, lt, sl, tl, tp, ts, snapshot_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY date, cl ORDER BY lc NULLS LAST, lt NULLS LAST, sl NULLS LAST,
                                tl NULLS LAST, tp NULLS LAST, ts NULLS LAST) AS rn FROM l)
WHERE rn = 1
"""

LATEST_STOPS_SQL = f"""
WITH e AS ({STOP_ELEMENTS_SQL}),
mx AS (SELECT date, cl, max(snapshot_ts) AS m FROM (
         SELECT {UTC_DATE_SQL.format(c='snapshot_ts')} AS date, {LINE_CODE_SQL.format(c='cl')} AS cl, snapshot_ts FROM stop_lists)
       GROUP BY ALL),
l AS (SELECT e.* FROM e JOIN mx ON e.date = mx.date AND e.cl IS NOT DISTINCT FROM mx.cl AND e.snapshot_ts = mx.m)
SELECT date, cl, cp, np, ed, py, px, snapshot_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY date, cl, cp ORDER BY pos) AS rn FROM l)
WHERE rn = 1
"""

LATEST_STOPS_PER_DAY_SQL = LATEST_STOPS_SQL

GOLD_LATEST_DIMS_SQL = f"""
WITH pos AS ({gold_plan.silver.SILVER_POSITIONS_SQL}),
     st AS ({LATEST_STOPS_SQL}),
     ln AS ({LATEST_LINES_PER_DAY_SQL})
SELECT pos.cl AS codigo_linha, pos.date, pos.hr AS hora_extracao_api, pos.p AS prefixo_veiculo,
       pos.a AS acessibilidade, pos.ta AS loc_capturada_hora, pos.py AS latitude, pos.px AS longitude,
       st.cp AS codigo_parada, st.np AS nome_parada, st.ed AS endereco_parada,
       st.py AS latitude_parada, st.px AS longitude_parada,
       ln.lc AS circular, ln.lt AS prefixo_numero, ln.sl AS sentido, ln.tl AS sufixo_numero,
       ln.tp AS letreiro_term_principal, ln.ts AS letreiro_term_secundario
FROM pos
LEFT JOIN st ON pos.cl = st.cl AND pos.date = st.date
LEFT JOIN ln ON pos.cl = ln.cl AND pos.date = ln.date
"""

_GOLD_ORDER = ", ".join(f"{c} NULLS LAST" for c in schemas.GOLD_COLUMNS)

DEDUPE_GOLD_BY_LINE_DAY_SQL = f"""
SELECT {', '.join(schemas.GOLD_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY codigo_linha, date ORDER BY {_GOLD_ORDER}) AS rn
  FROM ({gold_plan.GOLD_POSITIONS_SQL}))
WHERE rn = 1
"""

PREVIEW_GOLD_SQL = f"SELECT * FROM ({gold_plan.GOLD_POSITIONS_SQL}) ORDER BY {_GOLD_ORDER} LIMIT 20"

STOP_LINE_COUNTS_SQL = f"""
SELECT cp, count(DISTINCT cl) AS lines, count(DISTINCT date) AS days, count(*) AS listings
FROM ({STOP_ELEMENTS_SQL}) GROUP BY cp
"""

LINES_WITHOUT_STOPS_SQL = f"""
SELECT DISTINCT {UTC_DATE_SQL.format(c='snapshot_ts')} AS date, cl FROM route_lines r
WHERE NOT EXISTS (SELECT 1 FROM stop_lists s WHERE len(s.paradas) > 0
                  AND {UTC_DATE_SQL.format(c='s.snapshot_ts')} = {UTC_DATE_SQL.format(c='r.snapshot_ts')}
                  AND {LINE_CODE_SQL.format(c='s.cl')} = r.cl)
"""

STOP_NAME_NORMALIZATION_SQL = f"""
SELECT cp, upper(trim(regexp_replace(nfc_normalize(np), '\\s+', ' ', 'g'))) AS name,
       count(DISTINCT np) AS variants, count(*) AS listings
FROM ({STOP_ELEMENTS_SQL}) WHERE np IS NOT NULL GROUP BY ALL
"""

STOP_DENSITY_GRID_SQL = f"""
WITH placed AS (
  SELECT cp, py, px FROM (
    SELECT cp, py, px, row_number() OVER (PARTITION BY cp ORDER BY snapshot_ts DESC, py NULLS LAST, px NULLS LAST) AS rn
    FROM ({STOP_ELEMENTS_SQL}))
  WHERE rn = 1 AND py IS NOT NULL AND px IS NOT NULL)
SELECT CAST(floor(py / 0.01) AS BIGINT) AS cell_lat, CAST(floor(px / 0.01) AS BIGINT) AS cell_lon, count(DISTINCT cp) AS stops
FROM placed GROUP BY ALL
"""


def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    _h = (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))"
    )
    return (
        f"(2 * 6371008.8 * asin(sqrt(CASE WHEN {_h} > 1 THEN 1 ELSE {_h} END)))"
    )


LINE_STOP_PATH_LENGTH_SQL = f"""
WITH r AS (SELECT DISTINCT ON (snapshot_ts, c) snapshot_ts, {LINE_CODE_SQL.format(c='cl')} AS c, paradas
           FROM stop_lists),
e AS (SELECT snapshot_ts, c, x.py AS py, x.px AS px, i
      FROM (SELECT snapshot_ts, c, unnest(paradas) AS x, unnest(generate_series(1, len(paradas))) AS i FROM r)),
l AS (SELECT snapshot_ts, c, py, px, lag(py) OVER w AS py0, lag(px) OVER w AS px0
      FROM e WINDOW w AS (PARTITION BY snapshot_ts, c ORDER BY i)),
s AS (SELECT snapshot_ts, c, sum({_haversine_sql('py0', 'px0', 'py', 'px')}) AS metres FROM l GROUP BY ALL)
SELECT r.snapshot_ts, r.c AS cl, CAST(len(r.paradas) AS BIGINT) AS stops, coalesce(s.metres, 0.0) AS metres
FROM r LEFT JOIN s ON r.snapshot_ts = s.snapshot_ts AND r.c IS NOT DISTINCT FROM s.c
"""


def _history_sql(source: str, key: str, attrs: list[str]) -> str:
    order = ", ".join(f"{a} NULLS LAST" for a in attrs)
    changed = " OR ".join(f"{a} IS DISTINCT FROM lag({a}) OVER w" for a in attrs)
    return f"""
WITH o AS (SELECT {key}, snapshot_ts, {', '.join(attrs)} FROM (
             SELECT *, row_number() OVER (PARTITION BY {key}, snapshot_ts ORDER BY {order}) AS rn FROM ({source}))
           WHERE rn = 1),
m AS (SELECT *, (lag(snapshot_ts) OVER w IS NULL) OR {changed} AS starts FROM o WINDOW w AS (PARTITION BY {key} ORDER BY snapshot_ts)),
v AS (SELECT * FROM m WHERE starts)
SELECT {key}, {', '.join(attrs)}, snapshot_ts AS valid_from,
       lead(snapshot_ts) OVER (PARTITION BY {key} ORDER BY snapshot_ts) AS valid_to,
       lead(snapshot_ts) OVER (PARTITION BY {key} ORDER BY snapshot_ts) IS NULL AS is_current
FROM v
"""


STOP_ATTRIBUTE_HISTORY_SQL = _history_sql(STOP_ELEMENTS_SQL, "cp", STOP_ATTRS)
LINE_ATTRIBUTE_HISTORY_SQL = _history_sql("SELECT * FROM route_lines", "cl", LINE_ATTRS)

STOP_MASTER_UPSERT_SQL = f"""
WITH e AS ({STOP_ELEMENTS_SQL}),
cur AS (SELECT cp, np, ed, py, px FROM (
          SELECT *, row_number() OVER (PARTITION BY cp ORDER BY snapshot_ts DESC, np NULLS LAST, ed NULLS LAST,
                                       py NULLS LAST, px NULLS LAST) AS rn FROM e) WHERE rn = 1),
seen AS (SELECT cp, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen, count(DISTINCT cl) AS lines FROM e GROUP BY cp)
SELECT cur.cp, np, ed, py, px, first_seen, last_seen, lines FROM cur JOIN seen ON cur.cp IS NOT DISTINCT FROM seen.cp
"""

SILVER_CORRIDOR_STOPS_SQL = f"""
SELECT e.cc, c.nc, e.cp, e.np, e.ed, e.py, e.px, e.date, e.snapshot_ts
FROM ({CORRIDOR_ELEMENTS_SQL}) e LEFT JOIN corridors c ON e.cc = c.cc
"""

CORRIDOR_LINES_SQL = f"""
SELECT DISTINCT c.cc, c.nc, cs.cp, s.cl
FROM corridors c JOIN ({CORRIDOR_ELEMENTS_SQL}) cs ON c.cc = cs.cc JOIN ({STOP_ELEMENTS_SQL}) s ON cs.cp = s.cp
"""

CORRIDOR_COVERAGE_SQL = f"""
WITH cs AS (SELECT DISTINCT cc, cp FROM ({CORRIDOR_ELEMENTS_SQL})),
sv AS (SELECT DISTINCT cp, cl FROM ({STOP_ELEMENTS_SQL})),
per AS (SELECT cs.cc, count(DISTINCT cs.cp) AS stops,
               count(DISTINCT CASE WHEN sv.cp IS NOT NULL THEN cs.cp END) AS served_stops,
               count(DISTINCT sv.cl) AS lines
        FROM cs LEFT JOIN sv ON cs.cp = sv.cp GROUP BY cs.cc)
SELECT c.cc, c.nc, CAST(coalesce(per.stops, 0) AS BIGINT) AS stops,
       CAST(coalesce(per.served_stops, 0) AS BIGINT) AS served_stops, CAST(coalesce(per.lines, 0) AS BIGINT) AS lines
FROM corridors c LEFT JOIN per ON c.cc = per.cc
"""
