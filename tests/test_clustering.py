"""Clustering: golden rounds on five points, a NumPy implementation of Lloyd rounds and DuckDB SQL."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyloom.operators import clustering as km
from tallyloom.plans import cluster_jobs
from tests import fixtures
from tests.oracle import assert_same, duckdb_result


def test_assignment_ties_go_to_lowest(spark):
    valid = km.valid_points(fixtures.points(spark))
    centres = [(0, 0.0, 0.0), (1, 10.0, 0.0), (2, 100.0, 100.0)]
    got = {r["point_id"]: r["cluster"] for r in km.assign_clusters(valid, centres).collect()}
    assert got[4] == 0
    sizes = {r["cluster"]: r["n"] for r in km.cluster_means(km.assign_clusters(valid, centres)).collect()}
    assert sizes == {0: 3, 1: 2}


def test_step_and_loop_golden(spark):
    valid = km.valid_points(fixtures.points(spark))
    centres = [(0, 0.0, 0.0), (1, 10.0, 0.0), (2, 100.0, 100.0)]
    step = {r["cluster"]: r for r in km.kmeans_step(valid, centres).collect()}
    assert set(step) == {0, 1}
    assert round(step[0]["x"], 6) == 1.666667 and step[0]["y"] == 1.0
    assert round(step[0]["mean_shift"], 6) == 0.981217
    run = km.kmeans(valid, centres)
    assert run.rounds == 2 and run.history[-1][1] == 0.0 and run.converged


def test_rejects(spark):
    # Made-up bad points of every kind.
    rows = [(1, None), (2, [1.0]), (3, [1.0, 2.0, 3.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]),
            (6, [None, 1.0]), (7, [1.0, 2.0]), (7, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "point_id bigint, coords array<double>")
    reasons = {r["point_id"]: r["reason"] for r in km.point_rejects(df).collect()}
    assert reasons == {1: "null", 2: "dimension", 3: "dimension", 4: "bad_value", 5: "bad_value", 6: "bad_value"}
    assert km.valid_points(df).count() == 1


def numpy_lloyd(pts, init, tol=1e-6, max_iter=100):
    cent = {c: (x, y) for c, x, y in init}
    rounds = 0
    for _ in range(max_iter):
        rounds += 1
        keys = sorted(cent)
        c = np.array([cent[k] for k in keys])
        d = np.sqrt(((pts[:, None, :] - c[None, :, :]) ** 2).sum(-1))
        a = np.argmin(d, axis=1)
        new = {keys[i]: (pts[a == i, 0].mean(), pts[a == i, 1].mean()) for i in range(len(keys)) if (a == i).any()}
        shift = sum(math.dist(cent[k], new[k]) for k in new) / len(keys)
        cent = new
        if shift <= tol:
            break
    return cent, rounds


def test_kmeans_job_matches_numpy(spark, sf001):
    pts = duckdb_result(sf001, cluster_jobs._VALID_POINTS_SQL + "SELECT x, y FROM valid").to_numpy()
    init = duckdb_result(sf001, cluster_jobs.SAMPLE_CENTERS_SQL)[["cluster", "x", "y"]].itertuples(index=False)
    want, rounds = numpy_lloyd(pts, list(init))
    got = {r["cluster"]: (r["x"], r["y"]) for r in cluster_jobs.kmeans_job(spark, sf001).collect()}
    assert set(got) == set(want)
    for c in got:
        assert math.dist(got[c], want[c]) < 1e-9
    assert cluster_jobs.kmeans_shift_history(spark, sf001).count() == rounds
    cost = cluster_jobs.kmeans_cost(spark, sf001).first()
    assert cost["rounds"] == rounds and cost["n_points"] == len(pts)


def test_restarts_keep_lowest_cost(spark, sf001):
    best = cluster_jobs.kmeans_random_restarts(spark, sf001, restarts=3).collect()
    valid = km.valid_points(spark.read.parquet(f"{sf001}/points.parquet"))
    costs = []
    for r in range(3):
        run = km.kmeans(valid, km.collect_centres(km.sample_centers(valid, 3, 99 + r)))
        costs.append(km.clustering_cost(valid, run.centres).first()["cost"])
    assert abs(best[0]["cost"] - min(costs)) < 1e-6 * min(costs)


SQL_CASES = [(n[:-4].lower(), getattr(cluster_jobs, n)) for n in dir(cluster_jobs)
             if n.endswith("_SQL") and not n.startswith("_")]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_cluster_jobs_match_duckdb_sql(spark, sf001, odd_dir, name, sql):
    for data_dir in (sf001, odd_dir):
        assert_same(getattr(cluster_jobs, name)(spark, data_dir), data_dir, sql)


def test_lloyd_rounds_never_raise_cost(spark, sf001):
    valid = km.valid_points(spark.read.parquet(f"{sf001}/points.parquet"))
    centres = km.collect_centres(km.sample_centers(valid, 4, 7))
    costs = []
    for _ in range(4):
        costs.append(km.clustering_cost(valid, centres).first()["cost"])
        step = km.kmeans_step(valid, centres).collect()
        centres = sorted((r["cluster"], r["x"], r["y"]) for r in step)
    costs.append(km.clustering_cost(valid, centres).first()["cost"])
    assert all(b <= a * (1 + 1e-12) for a, b in zip(costs, costs[1:]))


def numpy_lloyd_vectors(pts, init, tol=1e-6, max_iter=100):
    cent = {c: np.array(v) for c, v in init}
    for rnd in range(1, max_iter + 1):
        keys = sorted(cent)
        c = np.array([cent[k] for k in keys])
        d = np.sqrt(((pts[:, None, :] - c[None, :, :]) ** 2).sum(-1))
        a = np.argmin(d, axis=1)
        new = {keys[i]: pts[a == i].mean(axis=0) for i in range(len(keys)) if (a == i).any()}
        shift = sum(np.linalg.norm(cent[k] - new[k]) for k in new) / len(keys)
        cent = new
        if shift <= tol:
            return cent, rnd
    return cent, max_iter


def test_vector_kmeans_matches_numpy(spark):
    rng = np.random.default_rng(5)
    blobs = np.concatenate([rng.normal(m, 1.0, size=(60, 5)) for m in (0.0, 6.0, 12.0)])
    rows = [(i, [float(v) for v in p]) for i, p in enumerate(blobs)]
    # Made-up bad rows: wrong size, NaN, null element, null vector.
    rows += [(1000, [1.0, 2.0]), (1001, [float("nan")] * 5), (1002, [1.0, None, 1.0, 1.0, 1.0]), (1003, None)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    valid = km.valid_vectors(df, "vec_id", "embedding", 5)
    assert valid.count() == len(blobs)
    init = km.sample_vector_centres(valid, 3, 99)
    run = km.kmeans_vectors(valid, init, 5)
    want, rounds = numpy_lloyd_vectors(blobs, init)
    assert len(run.history) == rounds
    for c, v in run.centres:
        assert np.linalg.norm(np.array(v) - want[c]) < 1e-9


def test_embeddings_job(spark, sf001):
    emb = duckdb_result(sf001, "SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM read_parquet("
                        f"'{sf001}/embeddings.parquet') ORDER BY vec_id")
    got = {r["cluster"]: (r["n"], np.array(r["center"])) for r in cluster_jobs.kmeans_embeddings(spark, sf001).collect()}
    assert sum(n for n, _ in got.values()) == len(emb)
    pts = np.array([np.array(v, dtype=float) for v in emb["v"]])
    valid = km.valid_vectors(spark.read.parquet(f"{sf001}/embeddings.parquet"), "vec_id", "embedding", pts.shape[1])
    want, _ = numpy_lloyd_vectors(pts, km.sample_vector_centres(valid, 3, 99))
    for c, (_, centre) in got.items():
        assert np.linalg.norm(centre - want[c]) < 1e-6


def test_embeddings_of_a_rare_size_do_not_set_the_dimension(spark, scratch_dir):
    from tallyloom.plans.cluster_jobs import kmeans_embeddings

    rows = [(0, [1.0])] + [(k, [float(k % 2), float(k // 5)]) for k in range(1, 9)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1).write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = kmeans_embeddings(spark, scratch_dir, k=2).collect()
    assert sum(r.n for r in found) == 8 and all(len(r.center) == 2 for r in found)
