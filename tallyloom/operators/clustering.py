"""Lloyd's k-means over 2-D points (point_id, coords).

Points whose coords do not hold exactly two finite, non-null numbers are set aside
with a reason. Centres are few (k per run), so they travel inside the query as
literals: assigning a point to its nearest centre needs no join and never moves a
point across the network. Each round aggregates partial sums per task and brings
only k rows per run back to the driver, where the convergence test runs. Several
independent runs (random restarts) share one pass over the points per round.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.points import distance, reject_reason

# A centre: (cluster number, x, y).
Centre = tuple[int, float, float]


def point_rejects(points: DataFrame) -> DataFrame:
    """Points that cannot be clustered: point_id, reason ('null', 'dimension' or 'bad_value')."""
    one = points.select("point_id", "coords").distinct()
    return one.select("point_id", reject_reason(F.col("coords")).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def valid_points(points: DataFrame) -> DataFrame:
    """Distinct valid points: point_id, x, y.

    Rows sharing point_id are copies of one point, so a hash de-duplication of the
    projected rows is exact and needs no sort.
    """
    ok = points.where(reject_reason(F.col("coords")).isNull())
    return ok.select(
        "point_id",
        F.col("coords")[0].alias("x"),
        F.col("coords")[1].alias("y"),
    ).distinct()


def sample_centers(valid: DataFrame, k: int = 3, seed: int = 99) -> DataFrame:
    """A seeded sample of k distinct positions: cluster, point_id, x, y.

    Equal positions are one candidate, represented by its lowest point_id. Candidates
    are ordered by the hex MD5 of ``'<seed>:<point_id>'`` and the first k taken, so
    the sample depends on neither partitioning nor a random generator.
    """
    candidates = valid.groupBy("x", "y").agg(F.min("point_id").alias("point_id"))
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("point_id").cast("string")))
    first = candidates.withColumn("_key", key).orderBy("_key").limit(max(k, 0))
    numbered = first.withColumn("cluster", (F.row_number().over(Window.orderBy("_key")) - 1).cast("int"))
    return numbered.select("cluster", "point_id", "x", "y")


def collect_centres(centres: DataFrame) -> list[Centre]:
    """Bring a small centre table (cluster, x, y) to the driver."""
    return [(int(r["cluster"]), float(r["x"]), float(r["y"])) for r in centres.collect()]


def _nearest(centres: Sequence[Centre]) -> Column:
    """struct(dist, cluster) of the nearest centre; equal distances go to the lower number."""
    x, y = F.col("x"), F.col("y")
    options = [
        F.struct(distance(x, y, F.lit(cx), F.lit(cy)).alias("dist"), F.lit(c).alias("cluster"))
        for c, cx, cy in sorted(centres)
    ]
    return F.array_min(F.array(*options))


def center_distances(valid: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Distance from every point to every centre: point_id, cluster, dist."""
    x, y = F.col("x"), F.col("y")
    per_centre = F.array(
        *[
            F.struct(F.lit(c).alias("cluster"), distance(x, y, F.lit(cx), F.lit(cy)).alias("dist"))
            for c, cx, cy in sorted(centres)
        ]
    )
    return valid.select("point_id", F.inline(per_centre))


def assign_clusters(valid: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Nearest centre of every point: point_id, x, y, cluster, dist."""
    best = _nearest(centres)
    return valid.select("point_id", "x", "y", best["cluster"].alias("cluster"), best["dist"].alias("dist"))


def cluster_means(assigned: DataFrame) -> DataFrame:
    """Mean position and size of each non-empty cluster: cluster, x, y, n."""
    return assigned.groupBy("cluster").agg(
        F.avg("x").alias("x"), F.avg("y").alias("y"), F.count(F.lit(1)).alias("n")
    )


def kmeans_step(valid: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """One round: cluster, x, y, n, shift (distance moved), mean_shift.

    mean_shift sums the shifts of the non-empty clusters and divides by the number of
    old centres, so a vanished centre counts 0.
    """
    old = F.create_map(*[v for c, cx, cy in centres for v in (F.lit(c), F.struct(F.lit(cx).alias("x"), F.lit(cy).alias("y")))])
    means = cluster_means(assign_clusters(valid, centres))
    prev = old[F.col("cluster")]
    with_shift = means.withColumn("shift", distance(F.col("x"), F.col("y"), prev["x"], prev["y"]))
    # At most k rows: the global window below runs on one small partition.
    return with_shift.withColumn(
        "mean_shift", F.sum("shift").over(Window.partitionBy()) / F.lit(float(len(centres)))
    )


@dataclass
class KMeansRun:
    """Outcome of one k-means run."""

    run: int
    initial: list[Centre]
    centres: list[Centre]
    sizes: dict[int, int] = field(default_factory=dict)
    history: list[tuple[int, float, int]] = field(default_factory=list)
    converged: bool = False

    @property
    def rounds(self) -> int:
        return len(self.history)


def _shift(old: Sequence[Centre], new: dict[int, tuple[float, float]]) -> float:
    moved = 0.0
    for c, cx, cy in old:
        if c in new:
            nx, ny = new[c]
            moved += math.sqrt((nx - cx) * (nx - cx) + (ny - cy) * (ny - cy))
    return moved / len(old) if old else 0.0


def kmeans_runs(
    valid: DataFrame,
    initial: dict[int, Sequence[Centre]],
    tol: float = 1e-6,
    max_iter: int = 100,
) -> dict[int, KMeansRun]:
    """Lloyd iterations for several independent runs at once.

    Every round, each still-active run assigns every point to its nearest centre; each
    centre with points moves to their mean and the others vanish, keeping numbers. A
    run stops after its first round whose mean shift over the round's old centres is
    at most ``tol``, or after ``max_iter`` rounds. The points are persisted once and
    every round is a single aggregation that returns at most k rows per run.
    """
    runs = {r: KMeansRun(r, sorted(c), sorted(c)) for r, c in initial.items()}
    active = [r for r in runs if runs[r].centres]
    cached = valid.select("x", "y").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for rnd in range(1, max_iter + 1):
            if not active:
                break
            choice = F.array(
                *[F.struct(F.lit(r).alias("run"), _nearest(runs[r].centres)["cluster"].alias("cluster")) for r in active]
            )
            rows = (
                cached.select("x", "y", F.inline(choice))
                .groupBy("run", "cluster")
                .agg(F.avg("x").alias("x"), F.avg("y").alias("y"), F.count(F.lit(1)).alias("n"))
                .collect()
            )
            new: dict[int, dict[int, tuple[float, float, int]]] = {r: {} for r in active}
            for row in rows:
                new[int(row["run"])][int(row["cluster"])] = (float(row["x"]), float(row["y"]), int(row["n"]))
            still = []
            for r in active:
                run = runs[r]
                moved = _shift(run.centres, {c: (v[0], v[1]) for c, v in new[r].items()})
                run.centres = sorted((c, v[0], v[1]) for c, v in new[r].items())
                run.sizes = {c: v[2] for c, v in new[r].items()}
                run.history.append((rnd, moved, len(run.centres)))
                if moved <= tol:
                    run.converged = True
                else:
                    still.append(r)
            active = still
    finally:
        cached.unpersist()
    return runs


def kmeans(valid: DataFrame, initial: Sequence[Centre], tol: float = 1e-6, max_iter: int = 100) -> KMeansRun:
    """One k-means run from the given initial centres."""
    return kmeans_runs(valid, {0: initial}, tol, max_iter)[0]


def clustering_cost(valid: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Points and total squared distance to the nearest centre: n_points, cost."""
    best = _nearest(centres)
    return valid.select((best["dist"] * best["dist"]).alias("d2")).agg(
        F.count(F.lit(1)).alias("n_points"), F.sum("d2").alias("cost")
    )


def run_costs(valid: DataFrame, centres: dict[int, Sequence[Centre]]) -> dict[int, float]:
    """Total squared distance to the nearest centre for each of several runs, in one pass."""
    scored = {r: _nearest(c)["dist"] for r, c in centres.items() if c}
    if not scored:
        return {}
    row = valid.agg(*[F.sum(dist * dist).alias(f"run_{r}") for r, dist in scored.items()]).first()
    return {r: float(row[f"run_{r}"]) for r in scored}


# Vector k-means: the same Lloyd rounds for points of any fixed dimension d.
VectorCentre = tuple[int, tuple[float, ...]]


def valid_vectors(df: DataFrame, id_col: str, vec_col: str, dim: int) -> DataFrame:
    """Distinct points with exactly ``dim`` finite coordinates: point_id, vec (array<double>)."""
    vec = F.col(vec_col).cast("array<double>")
    ok = vec.isNotNull() & (F.size(vec) == dim) & F.forall(vec, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    return df.where(ok).select(F.col(id_col).alias("point_id"), vec.alias("vec")).distinct()


def vector_rejects(df: DataFrame, vec_col: str, dim: int) -> DataFrame:
    """Rows that :func:`valid_vectors` leaves out, with the ``reason``."""
    vec = F.col(vec_col).cast("array<double>")
    odd = F.exists(vec, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    reason = F.when(vec.isNull(), "missing").when(F.size(vec) != dim, "wrong size").when(odd, "not finite")
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull())


def _vector_distance(centre: tuple[float, ...]) -> Column:
    """Euclidean distance from ``vec`` to a centre held as an array constant.

    The centre stays a single array value, so the generated code does not change
    when the centres move between rounds and is compiled once per run.
    """
    diffs = F.zip_with(F.col("vec"), F.array(*[F.lit(float(v)) for v in centre]), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x))


def _nearest_vector(centres: Sequence[VectorCentre]) -> Column:
    options = [F.struct(_vector_distance(v).alias("dist"), F.lit(c).alias("cluster")) for c, v in sorted(centres)]
    return F.array_min(F.array(*options))


def sample_vector_centres(valid: DataFrame, k: int, seed: int) -> list[VectorCentre]:
    """k distinct positions ordered by the MD5 of '<seed>:<point_id>' (lowest id per position)."""
    candidates = valid.groupBy("vec").agg(F.min("point_id").alias("point_id"))
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("point_id").cast("string")))
    rows = candidates.withColumn("_key", key).orderBy("_key").limit(max(k, 0)).collect()
    return [(i, tuple(float(v) for v in r["vec"])) for i, r in enumerate(rows)]


def assign_vectors(valid: DataFrame, centres: Sequence[VectorCentre]) -> DataFrame:
    """Nearest centre of every vector: point_id, cluster, dist (ties to the lower number)."""
    best = _nearest_vector(centres)
    return valid.select("point_id", best["cluster"].alias("cluster"), best["dist"].alias("dist"))


@dataclass
class VectorRun:
    """Outcome of a vector k-means run."""

    initial: list[VectorCentre]
    centres: list[VectorCentre]
    sizes: dict[int, int] = field(default_factory=dict)
    history: list[tuple[int, float, int]] = field(default_factory=list)
    converged: bool = False


def kmeans_vectors(valid: DataFrame, initial: Sequence[VectorCentre], dim: int, tol: float = 1e-6,
                   max_iter: int = 100) -> VectorRun:
    """Lloyd rounds over vectors; same rules as :func:`kmeans_runs` (vanished centres
    count 0 in the mean shift, numbers are kept). Each round is one aggregation of
    per-dimension means that returns k rows."""
    run = VectorRun(sorted(initial), sorted(initial))
    cached = valid.select("vec").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for rnd in range(1, max_iter + 1):
            if not run.centres:
                break
            best = _nearest_vector(run.centres)
            rows = (
                cached.select("vec", best["cluster"].alias("cluster"))
                .groupBy("cluster")
                .agg(F.count(F.lit(1)).alias("n"), *[F.avg(F.col("vec")[i]).alias(f"m{i}") for i in range(dim)])
                .collect()
            )
            new = {int(r["cluster"]): (tuple(float(r[f"m{i}"]) for i in range(dim)), int(r["n"])) for r in rows}
            moved = sum(math.dist(v, new[c][0]) for c, v in run.centres if c in new) / len(run.centres)
            run.centres = sorted((c, v[0]) for c, v in new.items())
            run.sizes = {c: v[1] for c, v in new.items()}
            run.history.append((rnd, moved, len(run.centres)))
            if moved <= tol:
                run.converged = True
                break
    finally:
        cached.unpersist()
    return run
