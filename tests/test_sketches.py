"""Approximate jobs stay within their stated error bounds against exact counts."""

from __future__ import annotations

from tallyloom.operators import graph, text
from tallyloom.plans import sketch_jobs, staff_jobs, text_jobs


def test_heavy_hitters_and_frequencies(spark, sf001):
    exact = {r["word"]: r["cnt"] for r in text_jobs.word_count(spark, sf001).collect()}
    n = sum(exact.values())
    hh = {r["word"]: r["est_cnt"] for r in sketch_jobs.approx_heavy_hitter_words(spark, sf001).collect()}
    assert {w for w, c in exact.items() if c > 0.005 * n} <= set(hh)
    assert all(exact[w] >= 0.004 * n for w in hh)
    assert all(abs(hh[w] - exact[w]) <= 0.001 * n for w in hh)
    # A tiny summary still never over-reports a count.
    tiny = {r["word"]: r["est_cnt"] for r in sketch_jobs.approx_heavy_hitter_words(spark, sf001, slack=0.05).collect()}
    assert all(tiny[w] <= exact[w] for w in tiny)
    est = {r["word"]: r["est_cnt"] for r in sketch_jobs.approx_word_frequencies(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(est[w] >= exact[w] for w in exact)
    close = sum(est[w] - exact[w] <= 0.001 * n for w in exact)
    assert close >= 0.99 * len(exact)


def test_quantiles_and_dead_ends(spark, sf001):
    edges = spark.read.parquet(f"{sf001}/road_edges.parquet")
    degrees = sorted(r["degree"] for r in graph.out_degree(edges).where("node IS NOT NULL").collect())
    m = len(degrees)
    for r in sketch_jobs.approx_degree_quantiles(spark, sf001).collect():
        assert r["degree"] in set(degrees)
        assert sum(d < r["degree"] for d in degrees) <= (r["p"] + 0.01) * m
        assert sum(d <= r["degree"] for d in degrees) >= (r["p"] - 0.01) * m
    exact = graph.dead_end_percentage(edges).first()["pct"]
    assert abs(sketch_jobs.approx_dead_end_percentage(spark, sf001).first()["pct"] - exact) <= 0.5


def test_median_salary_by_city(spark, sf001):
    s = spark.read.parquet(f"{sf001}/staff.parquet")
    d = spark.read.parquet(f"{sf001}/departments.parquet")
    pairs = s.where("sal IS NOT NULL").join(d, "deptno").select("loc", "sal").collect()
    by_loc = {}
    for r in pairs:
        by_loc.setdefault(r["loc"], []).append(r["sal"])
    got = {r["loc"]: r["median_sal"] for r in staff_jobs.approx_median_salary_by_city(spark, sf001).collect()}
    assert set(got) == set(by_loc)
    for loc, sals in by_loc.items():
        m, med = len(sals), got[loc]
        assert med in sals
        assert sum(x < med for x in sals) <= 0.51 * m
        assert sum(x <= med for x in sals) >= 0.49 * m


def test_dead_end_share_stays_within_its_error_on_large_graphs(spark):
    from pyspark.sql import functions as F

    from tallyloom.operators import sketches

    for seed in range(3):
        node = lambda c: F.concat(F.lit(f"{seed}-"), c.cast("string"))
        edges = spark.range(200_000).select(node(F.col("id")).alias("src"), node(F.col("id") + 200_000).alias("dst"))
        assert abs(sketches.dead_end_share(edges).first()[0] - 50) < 0.5
