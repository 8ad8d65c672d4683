"""Iterative graph algorithms on DataFrames of edges.

Each algorithm is a loop of joins and aggregations on the executors; the
driver only holds loop counters and convergence numbers.  Every iteration
cuts its lineage with a reliable ``checkpoint()`` into the session's shared
checkpoint folder, so plans stay small and a lost executor recomputes one
iteration at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.sinks.lake import cut_lineage, release_unused


def list_edges(lists: DataFrame, list_col: str, node: str = "cp") -> DataFrame:
    """Distinct directed edges (src, dst) between consecutive list elements, src != dst."""
    arr = F.col(list_col)
    n = F.size(arr)

    def pair(i: Column) -> Column:
        return F.struct(F.element_at(arr, i - 1)[node].alias("src"), F.element_at(arr, i)[node].alias("dst"))

    pairs = lists.where(n >= 2).select(F.explode(F.transform(F.sequence(F.lit(2), n), pair)).alias("e"))
    edges = pairs.select("e.src", "e.dst").where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
    )
    return edges.distinct()


def _undirected(edges: DataFrame) -> DataFrame:
    """Both orientations of each edge, as (u, v)."""
    ways = [F.struct(F.col(a).alias("u"), F.col(b).alias("v")) for a, b in (("src", "dst"), ("dst", "src"))]
    return edges.select(F.inline(F.array(*ways))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and an order-free sum over them; equal for equal edge sets."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every node: the smallest node id reachable from it.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    contract each component into a star around its smallest id in O(log^2 n)
    rounds; a round touches only edges, never a whole component at once.
    Rounds go on until one changes no edge.  Output: node, component.
    """
    e = cut_lineage(_undirected(edges))
    before, now = None, _fingerprint(e)
    while now != before and now[0]:
        # Large star: connect every larger neighbour of u to u's smallest neighbour-or-self.
        m = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = e.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
        e = cut_lineage(_undirected(large))
        # Small star: connect u and its smaller neighbours to the smallest of them.
        lower = e.where(F.col("v") < F.col("u"))
        m2 = lower.groupBy("u").agg(F.min("v").alias("m"))
        to_smallest = [F.struct(F.col(c).alias("src"), F.col("m").alias("dst")) for c in ("v", "u")]
        small = lower.join(m2, "u").select(F.inline(F.array(*to_smallest)))
        e = cut_lineage(_undirected(small.where(F.col("src") != F.col("dst"))))
        before, now = now, _fingerprint(e)
        release_unused(e.sparkSession)
    centre = e.groupBy("u").agg(F.min("v").alias("c"))
    out = nodes.select(F.col("node")).join(centre, nodes["node"] == centre["u"], "left")
    return out.select("node", F.least(F.coalesce("c", "node"), F.col("node")).alias("component"))


CHECKPOINT_EVERY = 10


def hop_distances(nodes: DataFrame, edges: DataFrame, source, max_hops: int | None = None) -> DataFrame:
    """Breadth-first hop counts along directed edges from ``source``.

    Each round expands the frontier by one hop with a join on the edge list
    and an anti-join against the nodes already reached; both are checkpointed
    every round because each feeds the next.  A source without edges reaches
    itself; one that is no node reaches nothing.  Output: node, hops.
    """
    spark = edges.sparkSession
    out_edges = cut_lineage(edges.select("src", "dst"))
    if nodes.where(F.col("node") == F.lit(source)).isEmpty():
        return spark.createDataFrame([], "node bigint, hops bigint")
    reached = cut_lineage(spark.createDataFrame([(source, 0)], "node bigint, hops bigint"))
    frontier = reached
    hops = 0
    while max_hops is None or hops < max_hops:
        hops += 1
        nxt = (
            frontier.join(out_edges, frontier["node"] == out_edges["src"])
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(reached.select("node"), "node", "left_anti")
            .select("node", F.lit(hops).cast("bigint").alias("hops"))
        )
        nxt = cut_lineage(nxt)
        if nxt.isEmpty():
            break
        reached = cut_lineage(reached.unionByName(nxt))
        frontier = nxt
    return reached


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 500) -> DataFrame:
    """PageRank by power iteration; rank mass of dangling nodes is spread evenly.

    rank(v) = (1 - d)/N + d * (sum over (u, v) of rank(u)/out(u) + dangling/N).
    Each round references the previous ranks once (the dangling mass comes
    back to the driver as one number) and is checkpointed; every tenth round
    tests convergence: the L1 change of the rank vector below ``tol``.
    Output: node, rank.
    """
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = cut_lineage(edges.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")))
    dangling_nodes = cut_lineage(nodes.join(out_deg, nodes["node"] == out_deg["src"], "left_anti").select("node"))
    nodes = cut_lineage(nodes.select("node"))
    ranks = cut_lineage(nodes.select("node", F.lit(1.0 / n_nodes).alias("rank")))
    base = (1.0 - damping) / n_nodes
    for it in range(1, max_iter + 1):
        dangling = dangling_nodes.join(ranks, "node").agg(F.sum("rank")).first()[0] or 0.0
        flow = weighted.join(ranks, weighted["src"] == ranks["node"]).groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("w")).alias("inflow")
        )
        new = nodes.join(flow, nodes["node"] == flow["dst"], "left").select(
            "node",
            (F.lit(base) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling / n_nodes))).alias("rank"),
        )
        prev, ranks = ranks, cut_lineage(new)
        if it % CHECKPOINT_EVERY == 0:
            delta = ranks.join(prev.withColumnRenamed("rank", "old"), "node").agg(
                F.sum(F.abs(F.col("rank") - F.col("old")))
            ).first()[0]
            if delta is not None and delta < tol:
                return ranks
    raise RuntimeError(f"ranks still change by {tol} or more after {max_iter} rounds")
