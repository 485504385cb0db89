"""Clustering jobs over the ``points`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import clustering as km
from tallyloom.operators import density
from tallyloom.session import fresh_path, saved
from tallyloom.sources import tables
from tallyloom.sources.files import read_points

# Fixed centres (cluster, x, y) of the given-centre jobs.
GIVEN_CENTRES: list[km.Centre] = [(0, 0.0, 0.0), (1, 10.0, 5.0), (2, 5.0, 15.0)]

_CENTRES_SCHEMA = "cluster int, x double, y double, n bigint"


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return km.valid_points(tables.points(spark, data_dir))


def point_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points that cannot be clustered, with why: point_id, reason."""
    return km.point_rejects(tables.points(spark, data_dir))


def sample_centers(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 99) -> DataFrame:
    """Seeded initial centres from distinct point positions: cluster, point_id, x, y."""
    return km.sample_centers(_valid(spark, data_dir), k, seed)


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense areas of points, and outliers without a cluster: point_id, cluster, is_core."""
    return density.density_clusters(_valid(spark, data_dir))


def center_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from every valid point to each fixed centre: point_id, cluster, dist."""
    return km.center_distances(_valid(spark, data_dir), GIVEN_CENTRES)


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest fixed centre of every valid point: point_id, x, y, cluster, dist."""
    return km.assign_clusters(_valid(spark, data_dir), GIVEN_CENTRES)


def cluster_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean position and size of each cluster under the fixed centres: cluster, x, y, n."""
    return km.cluster_means(km.assign_clusters(_valid(spark, data_dir), GIVEN_CENTRES))


def kmeans_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Lloyd round from the fixed centres, with how far each centre moved."""
    return km.kmeans_step(_valid(spark, data_dir), GIVEN_CENTRES)


def _initial(valid: DataFrame, k: int, seed: int) -> list[km.Centre]:
    return km.collect_centres(km.sample_centers(valid, k, seed))


def _centres_df(spark: SparkSession, run: km.KMeansRun) -> DataFrame:
    rows = [(c, x, y, run.sizes.get(c, 0)) for c, x, y in run.centres]
    return spark.createDataFrame(rows, _CENTRES_SCHEMA)


def run_kmeans(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 99, tol: float = 1e-6,
               max_iter: int = 100, initial: list[km.Centre] | None = None) -> tuple[DataFrame, km.KMeansRun]:
    """Valid points and the finished k-means run (seeded sample or given start)."""
    valid = _valid(spark, data_dir)
    start = initial if initial is not None else _initial(valid, k, seed)
    return valid, km.kmeans(valid, start, tol, max_iter)


def kmeans_job(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 99, tol: float = 1e-6,
               max_iter: int = 100, report_path: str | None = None) -> DataFrame:
    """Cluster the valid points from seeded initial centres: cluster, x, y, n.

    Writes the initial and the final centres as Parquet below ``report_path``.
    """
    _, run = run_kmeans(spark, data_dir, k, seed, tol, max_iter)
    report_path = report_path or fresh_path(spark, "kmeans")
    spark.createDataFrame(run.initial, "cluster int, x double, y double").write.mode(
        "errorifexists").parquet(f"{report_path}/initial")
    _centres_df(spark, run).write.mode("errorifexists").parquet(f"{report_path}/final")
    return spark.read.parquet(f"{report_path}/final")


def kmeans_file(spark: SparkSession, path: str, k: int = 3, seed: int = 99, tol: float = 1e-6,
                max_iter: int = 100) -> DataFrame:
    """Cluster the points of tab-separated text files, and tell whether the run converged.

    One row per initial centre: cluster, start_x, start_y, x, y, n, rounds, converged. A
    centre that lost all its points has no final position.
    """
    valid = km.valid_points(read_points(spark, path))
    run = km.kmeans(valid, _initial(valid, k, seed), tol, max_iter)
    final = {c: (x, y) for c, x, y in run.centres}
    rows = [
        (c, x, y, *final.get(c, (None, None)), run.sizes.get(c, 0) if c in final else 0, run.rounds, run.converged)
        for c, x, y in run.initial
    ]
    return spark.createDataFrame(
        rows, "cluster int, start_x double, start_y double, x double, y double, n bigint, rounds int, converged boolean"
    )


def kmeans_shift_history(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 99,
                         tol: float = 1e-6, max_iter: int = 100) -> DataFrame:
    """One row per round: round, shift, n_centres."""
    _, run = run_kmeans(spark, data_dir, k, seed, tol, max_iter)
    return spark.createDataFrame(run.history, "round int, shift double, n_centres int")


def kmeans_assignments(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 99,
                       tol: float = 1e-6, max_iter: int = 100) -> DataFrame:
    """Final cluster of every valid point: point_id, cluster, dist."""
    valid, run = run_kmeans(spark, data_dir, k, seed, tol, max_iter)
    return km.assign_clusters(valid, run.centres).select("point_id", "cluster", "dist")


def kmeans_cost(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 99,
                tol: float = 1e-6, max_iter: int = 100) -> DataFrame:
    """Quality of the final clustering: n_points, rounds, cost (sum of squared distances)."""
    valid, run = run_kmeans(spark, data_dir, k, seed, tol, max_iter)
    cost = km.clustering_cost(valid, run.centres)
    return cost.select("n_points", F.lit(run.rounds).cast("int").alias("rounds"), "cost")


def kmeans_given_centers(spark: SparkSession, data_dir: str, tol: float = 1e-6, max_iter: int = 100) -> DataFrame:
    """K-means to convergence from the fixed given centres: cluster, x, y, n."""
    _, run = run_kmeans(spark, data_dir, tol=tol, max_iter=max_iter, initial=GIVEN_CENTRES)
    return _centres_df(spark, run)


def kmeans_random_restarts(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 99,
                           restarts: int = 5, tol: float = 1e-6, max_iter: int = 100) -> DataFrame:
    """Run k-means from ``restarts`` seeded samples and keep the lowest-cost clustering.

    Seeds are ``seed``, ``seed + 1``, ...; all runs share one pass over the points per
    round. Returns the winning run's centres: seed, cluster, x, y, n, cost.
    """
    valid = saved(_valid(spark, data_dir), "points")
    starts = {r: _initial(valid, k, seed + r) for r in range(restarts)}
    runs = km.kmeans_runs(valid, starts, tol, max_iter)
    costs = km.run_costs(valid, {r: run.centres for r, run in runs.items()})
    rows = []
    if costs:
        best = min(costs, key=lambda r: (costs[r], r))
        run = runs[best]
        rows = [(seed + best, c, x, y, run.sizes.get(c, 0), costs[best]) for c, x, y in run.centres]
    return spark.createDataFrame(rows, "seed int, cluster int, x double, y double, n bigint, cost double")


# DuckDB SQL stating the results over a view ``points``.
_VALID_POINTS_SQL = """
WITH one AS (SELECT DISTINCT ON (point_id) point_id, coords FROM points),
valid AS (SELECT point_id, coords[1] AS x, coords[2] AS y FROM one
          WHERE coords IS NOT NULL AND len(coords) = 2
            AND coords[1] IS NOT NULL AND coords[2] IS NOT NULL
            AND isfinite(coords[1]) AND isfinite(coords[2])),
centres AS (SELECT * FROM (VALUES (0, 0.0::DOUBLE, 0.0::DOUBLE), (1, 10.0, 5.0), (2, 5.0, 15.0)) t(cluster, cx, cy)),
dists AS (SELECT point_id, x, y, cluster, cx, cy, sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy)) AS dist
          FROM valid, centres),
best AS (SELECT DISTINCT ON (point_id) point_id, x, y, cluster, dist FROM dists ORDER BY point_id, dist, cluster)
"""

POINT_REJECTS_SQL = """
WITH one AS (SELECT DISTINCT ON (point_id) point_id, coords FROM points)
SELECT point_id, CASE WHEN coords IS NULL THEN 'null' WHEN len(coords) <> 2 THEN 'dimension'
                      ELSE 'bad_value' END AS reason
FROM one WHERE coords IS NULL OR len(coords) <> 2 OR coords[1] IS NULL OR coords[2] IS NULL
            OR NOT isfinite(coords[1]) OR NOT isfinite(coords[2])"""

SAMPLE_CENTERS_SQL = _VALID_POINTS_SQL + """,
cand AS (SELECT x, y, min(point_id) AS point_id FROM valid GROUP BY x, y)
SELECT CAST(row_number() OVER (ORDER BY md5('99:' || CAST(point_id AS VARCHAR))) - 1 AS INT) AS cluster,
       point_id, x, y
FROM cand ORDER BY md5('99:' || CAST(point_id AS VARCHAR)) LIMIT 3"""

CENTER_DISTANCES_SQL = _VALID_POINTS_SQL + "SELECT point_id, CAST(cluster AS INT) AS cluster, dist FROM dists"

ASSIGN_CLUSTERS_SQL = _VALID_POINTS_SQL + "SELECT point_id, x, y, CAST(cluster AS INT) AS cluster, dist FROM best"

CLUSTER_MEANS_SQL = _VALID_POINTS_SQL + (
    "SELECT CAST(cluster AS INT) AS cluster, avg(x) AS x, avg(y) AS y, count(*) AS n FROM best GROUP BY cluster"
)

KMEANS_STEP_SQL = _VALID_POINTS_SQL + """,
m AS (SELECT cluster, avg(x) AS x, avg(y) AS y, count(*) AS n FROM best GROUP BY cluster),
s AS (SELECT m.*, sqrt((m.x - c.cx) * (m.x - c.cx) + (m.y - c.cy) * (m.y - c.cy)) AS shift
      FROM m JOIN centres c USING (cluster))
SELECT CAST(cluster AS INT) AS cluster, x, y, n, shift, sum(shift) OVER () / 3.0 AS mean_shift FROM s"""


def kmeans_embeddings(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 99, tol: float = 1e-6,
                      max_iter: int = 100, dim: int | None = None) -> DataFrame:
    """K-means over the document embedding vectors, in their own dimension: cluster, n, center.

    The dimension is ``dim``, else the most common vector size (of equally common ones
    the smallest). Rows of another size, or with a null, NaN or infinite value, cannot
    be clustered; they are saved with a reason in the shared folder.
    """
    raw = tables.read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    if dim is None:
        sizes = raw.where(F.col("embedding").isNotNull()).groupBy(F.size("embedding").alias("dim")).count()
        common = sizes.orderBy(F.desc("count"), "dim").first()
        if common is None:
            return spark.createDataFrame([], "cluster int, n bigint, center array<double>")
        dim = common["dim"]
    km.vector_rejects(raw, "embedding", dim).write.parquet(fresh_path(spark, "embedding-rejects"))
    valid = km.valid_vectors(raw, "vec_id", "embedding", dim)
    run = km.kmeans_vectors(valid, km.sample_vector_centres(valid, k, seed), dim, tol, max_iter)
    rows = [(c, run.sizes.get(c, 0), list(v)) for c, v in run.centres]
    return spark.createDataFrame(rows, "cluster int, n bigint, center array<double>")
