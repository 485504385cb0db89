"""Graph questions in rounds: brute force on small graphs, and DuckDB SQL."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tallyloom.operators import routes
from tallyloom.plans import graph_jobs, staff_jobs, text_jobs
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def small_graph():
    """Made-up edges with a hub, repeats, self-loops, null ends and lone nodes."""
    draw = random.Random(4)
    rows = [(str(draw.randint(0, 60)), str(draw.randint(0, 90))) for _ in range(70)]
    rows += [("5", str(k)) for k in range(20)] + [rows[0]] * 3
    return rows + [("7", "7"), ("lone", None), (None, "end"), (None, None), ("#", "7 ")]


def test_components(spark, small_graph):
    root = {n: n for row in small_graph for n in row if n is not None}
    for _ in root:
        for a, b in small_graph:
            if a is not None and b is not None:
                root[a] = root[b] = min(root[a], root[b])
    found = routes.components(spark.createDataFrame(small_graph, "src string, dst string")).collect()
    assert len(found) == len(root)
    assert {r.node: r.component for r in found} == root


def test_visit_shares_are_those_of_the_transition_matrix(spark, small_graph):
    nodes = sorted({n for row in small_graph for n in row if n is not None})
    at = {n: i for i, n in enumerate(nodes)}
    moves = np.zeros((len(nodes), len(nodes)))
    for a, b in small_graph:
        if a is not None and b is not None:
            moves[at[a], at[b]] += 1
    out = moves.sum(axis=1, keepdims=True)
    steps = np.where(out > 0, 0.85 * moves / np.maximum(out, 1) + 0.15 / len(nodes), 1 / len(nodes))
    share = np.full(len(nodes), 1 / len(nodes))
    for _ in range(500):
        share = share @ steps
    found = routes.visit_shares(spark.createDataFrame(small_graph, "src string, dst string")).collect()
    assert len(found) == len(nodes)
    assert all(abs(r["rank"] / share[at[r.node]] - 1) < 1e-3 for r in found)


def saved_plans(monkeypatch):
    """Collects the plan of every table that a graph job saves, by label."""
    plans, save = [], routes.saved

    def noted(df, label):
        plans.append((label, df._jdf.queryExecution().executedPlan().toString()))
        return save(df, label)

    monkeypatch.setattr(routes, "saved", noted)
    return plans


def test_visits_move_but_links_stay(spark, small_graph, monkeypatch):
    plans = saved_plans(monkeypatch)
    routes.visit_shares(spark.createDataFrame(small_graph, "src string, dst string"), stride=8)
    shuffles = [plan.count("Exchange hashpartitioning") for label, plan in plans if label == "visits"]
    assert len(shuffles) > 1 and max(shuffles) <= 8 + 3


@pytest.mark.parametrize("job", [routes.components, routes.critical_links])
def test_values_of_nodes_are_not_copied_for_joins(spark, small_graph, monkeypatch, job):
    plans = saved_plans(monkeypatch)
    result = job(spark.createDataFrame(small_graph, "src string, dst string"))
    plans.append(("result", result._jdf.queryExecution().executedPlan().toString()))
    assert not [label for label, plan in plans if "explode([0,1,2" in plan]


def reachable(graph):
    """Nodes that each node can reach, itself included."""
    nodes = {n for row in graph for n in row if n is not None}
    ahead = {n: {b for a, b in graph if a == n and b is not None} for n in nodes}
    found = {}
    for n in nodes:
        seen, todo = {n}, [n]
        while todo:
            new = ahead[todo.pop()] - seen
            seen |= new
            todo += new
        found[n] = seen
    return found


@pytest.mark.parametrize("more", [[], [(str(k), str(k + 1)) for k in range(100, 112)] + [("112", "108"), ("12", "30"), ("30", "12")]])
def test_round_trip_areas(spark, small_graph, more):
    graph = small_graph + more
    to = reachable(graph)
    expected = {n: min(m for m in to[n] if n in to[m]) for n in to}
    found = routes.round_trip_areas(spark.createDataFrame(graph, "src string, dst string")).collect()
    assert len(found) == len(expected) and {r.node: r.area for r in found} == expected


def test_the_largest_area_needs_no_colours(spark, monkeypatch):
    monkeypatch.setattr(routes, "_least_upstream", lambda *args: pytest.fail("the area was not found from its busiest node"))
    ring = [(str(k), str((k + 1) % 9)) for k in range(9)] + [("3", "6"), ("in", "2"), ("5", "out")]
    found = routes.round_trip_areas(spark.createDataFrame(ring, "src string, dst string")).collect()
    assert {r.node: r.area for r in found} == {str(k): "0" for k in range(9)} | {"in": "in", "out": "out"}


def test_removal_rounds(spark, small_graph):
    graph = small_graph + [("t1", "t2"), ("t2", "t3"), ("t3", "t4"), ("t1", "t4"), ("u", None), ("u", "t4"), ("v", "u")]
    exits = {n: {b for a, b in graph if a == n} for row in graph for n in row if n is not None}
    expected, number = dict.fromkeys(exits), 0
    while True:
        gone = {n for n, r in expected.items() if r}
        falls = [n for n in exits if n not in gone and exits[n] <= gone]
        if not falls:
            break
        number += 1
        expected.update(dict.fromkeys(falls, number))
    found = routes.removal_rounds(spark.createDataFrame(graph, "src string, dst string")).collect()
    assert len(found) == len(expected) and {r.node: r["round"] for r in found} == expected


def cut_links(graph):
    """Critical links by taking every link away in turn."""
    links = {(min(r), max(r)) for r in graph if None not in r and r[0] != r[1]}

    def side(start, without):
        seen, todo = {start}, [start]
        while todo:
            at = todo.pop()
            for link in links:
                if link != without and at in link:
                    other = link[0] if link[1] == at else link[1]
                    if other not in seen:
                        seen.add(other)
                        todo.append(other)
        return seen

    return {(a, b, min(len(side(a, (a, b))), len(side(b, (a, b))))) for a, b in links if b not in side(a, (a, b))}


@pytest.mark.parametrize("more", [[], [("12", "t1"), ("t1", "t2"), ("t2", "t3"), ("t3", "t1"), ("t3", "t4"), ("t4", "t3")]])
def test_critical_links(spark, small_graph, more):
    graph = small_graph + more + [("p", "q"), ("q", "r"), ("r", "p"), ("r", "s")]
    found = [tuple(r) for r in routes.critical_links(spark.createDataFrame(graph, "src string, dst string")).collect()]
    assert len(found) == len(set(found)) and set(found) == cut_links(graph)


def test_long_chain_keeps_the_plan_small(spark):
    edges = spark.createDataFrame([(str(k), str(k + 1)) for k in range(40)], "src string, dst string")
    found = routes.hop_distances(edges, spark.createDataFrame([("0",)], "node string"))
    assert {r.node: r.hops for r in found.collect()} == {str(k): k for k in range(41)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") <= routes.HELD + 1


def test_empty_graph(spark):
    edges = spark.createDataFrame([], "src string, dst string")
    assert routes.components(edges).count() == 0
    assert routes.visit_shares(edges).count() == 0
    assert routes.round_trip_areas(edges).count() == 0
    assert routes.removal_rounds(edges).count() == 0
    assert routes.critical_links(edges).count() == 0
    assert routes.hop_distances(edges, edges.select("src")).count() == 0


@pytest.mark.parametrize("job, sql", [
    (graph_jobs.two_hop_paths_from_hub, graph_jobs.TWO_HOP_PATHS_FROM_HUB_SQL),
    (graph_jobs.road_hop_distances, graph_jobs.ROAD_HOP_DISTANCES_SQL),
    (graph_jobs.road_clustering, graph_jobs.ROAD_CLUSTERING_SQL),
    (staff_jobs.org_reports_all_levels, staff_jobs.ORG_REPORTS_ALL_LEVELS_SQL),
    (text_jobs.file_keywords, text_jobs.FILE_KEYWORDS_SQL),
    (text_jobs.word_collocations, text_jobs.WORD_COLLOCATIONS_SQL),
])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_jobs_equal_their_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)
