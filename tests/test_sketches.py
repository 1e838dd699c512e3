from pyspark.sql import functions as F

from hostlens.operators import clicks as ops
from hostlens.operators.sketches import approx_quantiles, heavy_hitters
from hostlens.plans import click_stats as cs


def test_distinct_queries_estimate_within_bounds(spark, sf001):
    est = {r["host"]: r["queries_est"] for r in cs.approx_distinct_queries_per_host(spark, sf001).collect()}
    exact = {r["host"]: r["queries"] for r in cs.host_click_totals(spark, sf001).collect()}
    assert set(est) == set(exact)
    within5 = 0
    for host, n in exact.items():
        err = abs(est[host] - n) / n
        assert err <= 0.15
        within5 += err <= 0.05
        if n < 100:
            assert est[host] == n
    assert within5 >= 0.95 * len(exact)


def test_heavy_queries_meet_their_bounds(spark, sf001):
    accepted = ops.click_hosts(cs._clicks(spark, sf001)).repartition(7)
    total = accepted.count()
    exact = {r["query"]: r["n"] for r in accepted.groupBy("query").agg(F.count("*").alias("n")).collect()}
    found = {r["query"]: r["clicks_est"] for r in heavy_hitters(accepted, "query", 0.001).collect()}
    for q, n in exact.items():
        if n >= 0.001 * total:
            assert q in found
        if n < 0.0005 * total:
            assert q not in found
    for q, e in found.items():
        assert abs(e - exact[q]) <= 0.0005 * total


def test_heavy_hitters_with_few_tracked_items(spark):
    # Made-up skewed items: item i appears 200 // (i + 1) times, over many partitions.
    exact = {f"q{i}": 200 // (i + 1) for i in range(60)}
    rows = [(q,) for q, n in exact.items() for _ in range(n)]
    df = spark.createDataFrame(rows, "query string").repartition(5)
    total = len(rows)
    found = {r["query"]: r["clicks_est"] for r in heavy_hitters(df, "query", 0.05, tracked=40).collect()}
    for q, n in exact.items():
        if n >= 0.05 * total:
            assert q in found
        if q in found:
            assert 0 <= found[q] - n <= 3.5 / 40 * total
    assert heavy_hitters(df.limit(0), "query", 0.05).count() == 0


def test_quantiles_positions(spark):
    df = spark.range(0, 10_000).select((F.col("id") * 7 % 10_000).cast("double").alias("v"))
    got = {r["q"]: r["value"] for r in approx_quantiles(df, "v", [0.5, 0.9, 0.99, 0.999]).collect()}
    for q, v in got.items():
        assert abs(v - q * 10_000) <= 10
