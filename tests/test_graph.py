"""Graph jobs: golden values on a small graph, laws and DuckDB SQL."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import graph
from tallyloom.plans import graph_jobs
from tests import fixtures
from tests.oracle import assert_same


def test_degrees_golden(spark):
    e = fixtures.edges(spark)
    assert {r["node"]: r["degree"] for r in graph.out_degree(e).collect()} == {"a": 2, "b": 2, "c": 3, "f": 1}
    assert sorted(tuple(r) for r in graph.degree_histogram(e).collect()) == [(1, 1), (2, 2), (3, 1)]
    assert graph.average_degree(e).first()["avg_degree"] == 2.0


def test_dead_ends_golden(spark):
    e = fixtures.edges(spark)
    assert graph.edge_successors(e).count() == 15
    assert graph.edge_successors(e).where(F.col("next_src").isNotNull()).count() == 12
    assert sorted(tuple(r) for r in graph.dead_end_edges(e).collect()) == [("b", "d"), ("c", "d"), ("c", "e")]
    assert sorted(r["node"] for r in graph.dead_end_nodes(e).collect()) == ["d", "e"]
    assert round(graph.dead_end_percentage(e).first()["pct"], 6) == 33.333333
    assert tuple(graph.dead_end_pct_join_rows(e).first()) == (3, 15, 20.0)
    assert tuple(graph.dead_end_pct_literal(e).first()) == (0, 12, 0.0)


def test_empty_graph_gives_one_null_row(spark):
    e = spark.createDataFrame([], "src string, dst string")
    assert tuple(graph.dead_end_percentage(e).first()) == (0, 0, None)
    assert graph.average_degree(e).first()["avg_degree"] is None
    assert tuple(graph.dead_end_pct_join_rows(e).first()) == (0, 0, None)


def test_null_source_group(spark):
    e = spark.createDataFrame([(None, "x"), (None, "y"), ("x", "y")], "src string, dst string")
    degrees = {r["node"]: r["degree"] for r in graph.out_degree(e).collect()}
    assert degrees == {None: 0, "x": 1}
    assert graph.average_degree(e).first()["avg_degree"] == 0.5


def test_laws(spark, sf001):
    e = spark.read.parquet(f"{sf001}/road_edges.parquet")
    deg = graph.out_degree(e)
    assert deg.where("node IS NOT NULL").agg(F.sum("degree")).first()[0] == e.where("src IS NOT NULL").count()
    hist = graph.degree_histogram(e).agg(F.sum(F.col("degree") * F.col("n_nodes")) / F.sum("n_nodes")).first()[0]
    assert abs(hist - graph.average_degree(e).first()[0]) < 1e-9
    dead = graph.dead_end_edges(e).count()
    assert dead == graph.edge_successors(e).where("next_src IS NULL").count()
    assert graph.dead_end_nodes(e).count() == graph.dead_end_percentage(e).first()["dead"]


SQL_CASES = [(n[:-4].lower(), getattr(graph_jobs, n)) for n in dir(graph_jobs) if n.endswith("_SQL")]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_graph_jobs_match_duckdb_sql(spark, sf001, odd_dir, name, sql):
    for data_dir in (sf001, odd_dir):
        assert_same(getattr(graph_jobs, name)(spark, data_dir), data_dir, sql)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    e = spark.read.parquet(f"{sf001}/road_edges.parquet")
    for op in (graph.degree_histogram, graph.dead_end_pct_join_rows, graph.two_hop_path_count):
        a = op(e)
        b = op(e.repartition(7, "dst"))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dead_end_basis_selector(spark):
    e = fixtures.edges(spark)
    assert round(graph.dead_end_pct(e).first()["pct"], 6) == 33.333333
    assert graph.dead_end_pct(e, "join_rows").first()["pct"] == 20.0
    assert graph.dead_end_pct(e, "literal").first()["pct"] == 0.0
    with pytest.raises(ValueError):
        graph.dead_end_pct(e, "edges")


def test_successors_with_hubs_on_either_side(spark):
    from tallyloom.operators import graph

    edges = [("hub", str(k)) for k in range(60)] + [(str(k), "hub") for k in range(0, 60, 2)] + [(None, "hub"), ("1", None)]
    df = spark.createDataFrame(edges, "src string, dst string")
    after = lambda d: [e for e in edges if d is not None and e[0] == d] or [(None, None)]
    expected = sorted([(*e, *n) for e in edges for n in after(e[1])], key=str)
    assert sorted([tuple(r) for r in graph.edge_successors(df).collect()], key=str) == expected
    paths = {r.node: r.paths for r in graph.two_hop_path_count(df).collect()}
    assert paths["hub"] == sum(len(after(d)) for s, d in edges if s == "hub" and after(d)[0][0])


def test_dead_ends_with_a_hub(spark):
    """A hub as source and a hub as target: right results, and neither stays in one task."""
    rows = [("hub", str(k)) for k in range(3000)] + [(str(k), "hub") for k in range(3000)] + [("1", "end")] * 4000
    edges = spark.createDataFrame(rows, "src string, dst string").repartition(4)
    dead = graph.dead_end_edges(edges)
    assert dead.groupBy("src", "dst").count().collect() == [("1", "end", 4000)]
    plan = dead._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Join \[dst#\d+, _salt#\d+\]", plan), plan
    joined = edges.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(8)))
    assert joined.where("dst = 'end'").groupBy("_salt").count().agg(F.max("count")).first()[0] < 4000 / 4
