"""Approximate reports stay within their stated error bounds."""

from pyspark.sql import functions as F

from ridelake.plans import fleet, quality


def _rank_ok(values, v, q, slack=0.01):
    """v is a value of the group whose rank lies within slack*n of q*n.

    Ranks are integers, so for small groups one rank of discreteness is
    allowed on top (e.g. n = 33, q = 0.5: no value has a rank within 0.33
    of 16.5).
    """
    n = len(values)
    rank = sum(1 for x in values if x <= v)
    return v in values and abs(rank - q * n) <= slack * n + 1


def test_approx_distinct_vehicles_bounds(spark, odd):
    approx = {(r.date, r.cl): r.vehicles for r in fleet.approx_distinct_vehicles(spark, odd).collect()}
    e = fleet.elements(spark, odd).where(F.col("p").isNotNull())
    exact = {(r.date, r.cl): r.n for r in e.groupBy("date", "cl").agg(F.countDistinct("p").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def test_approx_ping_age_quantiles_rank_bounds(spark, sf001):
    got = {(r.date, r.cl): r for r in fleet.approx_ping_age_quantiles(spark, sf001).collect()}
    ages = {}
    for r in fleet._aged(spark, sf001).select("date", "cl", "age_s").collect():
        ages.setdefault((r.date, r.cl), []).append(r.age_s)
    assert got.keys() == ages.keys()
    for k, vals in ages.items():
        assert got[k].pings == len(vals)
        assert _rank_ok(vals, got[k].p50_age_s, 0.5)
        assert _rank_ok(vals, got[k].p95_age_s, 0.95)


def test_fetch_latency_quantiles_rank_bounds(spark, odd):
    got = {r.endpoint: r for r in quality.fetch_latency_quantiles(spark, odd).collect()}
    calls = {}
    for r in spark.read.parquet(f"{odd}/feed_replies.parquet").where("elapsed_ms IS NOT NULL").collect():
        calls.setdefault(r.endpoint, []).append(r.elapsed_ms)
    assert got.keys() == calls.keys()
    for ep, vals in calls.items():
        assert got[ep].calls == len(vals)
        for q, col in [(0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")]:
            assert _rank_ok(vals, getattr(got[ep], col), q)


def test_distinct_estimate_bounds_on_large_groups(spark):
    sizes = [1, 50, 99, 150, 1000, 20000]
    rows = spark.range(sum(sizes)).select(F.col("id"))
    bounds = []
    start = 0
    for g, n in enumerate(sizes):
        bounds.append((g, start, start + n))
        start += n
    cases = F.lit(None)
    for g, lo, hi in bounds:
        cases = F.when((F.col("id") >= lo) & (F.col("id") < hi), F.lit(g)).otherwise(cases)
    # Made-up vehicle codes, each value repeated three times to check repeats count once.
    df = rows.withColumn("g", cases).withColumn("v", F.concat(F.lit("bus-"), F.col("id").cast("string")))
    df = df.unionByName(df).unionByName(df)
    got = {r.g: r.n for r in fleet.distinct_estimate(df, ["g"], "v", "n").collect()}
    for g, n in enumerate(sizes):
        if n < 100:
            assert got[g] == n
        else:
            assert abs(got[g] - n) <= 0.05 * n
