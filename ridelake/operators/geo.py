"""Geometry operators: near pairs of points.

Distances are great-circle metres (``haversine_m``).  Near pairs are found
through strips or cells wide enough that any pair within the radius lies in
neighbouring ones, so only candidates close by are ever compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import EARTH_RADIUS_M, haversine_m


def near_pairs(points: DataFrame, group: list[str], key: str, radius_m: float) -> DataFrame:
    """Pairs of points of the same ``group`` within ``radius_m``, with ``key`` a < b.

    Points carry ``py``/``px``.  Output: group columns, ``<key>1``, ``<key>2``, metres.
    Each group is brought together once; without groups the points are spread by cell.
    """
    pairs = _pairs_by_strip(points, group, key, radius_m) if group else _pairs_by_cell(points, key, radius_m)
    metres = haversine_m(F.col("_apy"), F.col("_apx"), F.col("_bpy"), F.col("_bpx"))
    out = pairs.select(*group, F.col("_a").alias(f"{key}1"), F.col("_b").alias(f"{key}2"), metres.alias("metres"))
    return out.where(F.col("metres") <= F.lit(radius_m))


def _pairs_by_strip(points: DataFrame, group: list[str], key: str, radius_m: float) -> DataFrame:
    """Pairs of the same group whose latitudes lie in the same or neighbouring strips, ``radius`` tall.

    A window over the group's strips gives each point its partners, so no point is copied
    to other tasks, and points that are already partitioned by ``group`` are not shuffled.
    """
    strip = F.floor(F.col("py") / F.lit(math.degrees(radius_m / EARTH_RADIUS_M)))
    near = Window.partitionBy(*group).orderBy("_strip").rangeBetween(0, 1)
    point = F.struct(F.col(key).alias("key"), "py", "px", "_strip")
    partners = points.withColumn("_strip", strip).withColumn("_near", F.collect_list(point).over(near))
    both = partners.select(*group, point.alias("_p"), F.explode("_near").alias("_q"))
    # Two points of one strip meet twice, those of neighbouring strips once.
    p, q = F.col("_p"), F.col("_q")
    once = (p["key"] != q["key"]) & ((p["_strip"] < q["_strip"]) | (p["key"] < q["key"]))
    ordered = both.where(once).select(*group, F.least(p, q).alias("_p"), F.greatest(p, q).alias("_q"))
    return ordered.select(
        *group, F.col("_p.key").alias("_a"), F.col("_p.py").alias("_apy"), F.col("_p.px").alias("_apx"),
        F.col("_q.key").alias("_b"), F.col("_q.py").alias("_bpy"), F.col("_q.px").alias("_bpx"),
    )


def _pairs_by_cell(points: DataFrame, key: str, radius_m: float) -> DataFrame:
    """Pairs of points in the same or neighbouring cells of a grid.

    Cells are ``radius`` tall in latitude; in longitude the circle is cut into N equal
    cells, each at least as wide as a ``radius`` can span at the highest latitude, and
    cell indices wrap around at +/-180 degrees.  A pair within the radius therefore
    always sits in the same or neighbouring cells, so each point is compared only with
    the points of its 3 x 3 neighbourhood.
    """
    dlat = math.degrees(radius_m / EARTH_RADIUS_M)
    half = math.sin(radius_m / (2 * EARTH_RADIUS_M))
    phi = F.radians(F.lit(points.agg(F.max(F.abs(F.col("py")))).first()[0]).cast("double"))
    ratio = F.lit(half) / F.cos(phi)
    dlon = F.when(ratio >= 1, F.lit(360.0)).otherwise(F.degrees(2 * F.asin(ratio)))
    n_cells = F.greatest(F.lit(1), F.floor(F.lit(360.0) / dlon))
    cells = (
        points.withColumn("_n", n_cells)
        .withColumn("_cy", F.floor(F.col("py") / F.lit(dlat)))
        .withColumn("_cx", F.pmod(F.floor((F.col("px") + F.lit(180.0)) / (F.lit(360.0) / F.col("_n"))), F.col("_n")))
    )
    a = cells.select(F.col(key).alias("_a"), F.col("py").alias("_apy"), F.col("px").alias("_apx"), "_cy", "_cx")
    # Neighbouring cells of each point, wrapped around the antimeridian; with
    # fewer than three longitude cells the wrapped shifts repeat, so keep each once.
    shifts = F.array_distinct(
        F.array(
            *[
                F.struct((F.col("_cy") + F.lit(i)).alias("cy"), F.pmod(F.col("_cx") + F.lit(j), F.col("_n")).alias("cx"))
                for i in (-1, 0, 1)
                for j in (-1, 0, 1)
            ]
        )
    )
    b = cells.select(
        F.col(key).alias("_b"), F.col("py").alias("_bpy"), F.col("px").alias("_bpx"), F.explode(shifts).alias("_s")
    ).select("_b", "_bpy", "_bpx", F.col("_s.cy").alias("_cy"), F.col("_s.cx").alias("_cx"))
    return a.join(b, [a["_cy"] == b["_cy"], a["_cx"] == b["_cx"], a["_a"] < b["_b"]], "inner")
