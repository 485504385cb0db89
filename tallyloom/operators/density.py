"""Clusters of any shape: points in dense areas, joined where dense areas touch.

The plane is cut into square cells whose diagonal is the radius, so all points of a
cell are close to each other. A cell with ``min_points`` points needs no comparison
to know its core points, and its cluster is that of any of them. What is left grows
with the number of points, however many of them share a cell:

* the few points of sparse cells are compared with the points around them;
* whether two cells touch is decided on the bounding boxes of ever smaller parts of
  them, of which only those that could go either way are looked at again.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.points import distance
from tallyloom.operators.joins import salted_join
from tallyloom.operators.routes import connected
from tallyloom.session import saved

SAME = 1e-9  # distances that differ by less are equal
FINEST = 32  # halvings after which parts of a cell are smaller than that
BOX = ["x0", "x1", "y0", "y1"]


def _around(df: DataFrame) -> DataFrame:
    """Each row once for every cell that may hold points close to its own: columns near_x, near_y."""
    steps = F.sequence(F.lit(-2), F.lit(2))
    return df.withColumn("near_x", F.explode(F.transform(steps, lambda s: F.col("cx") + s))).withColumn(
        "near_y", F.explode(F.transform(steps, lambda s: F.col("cy") + s)))


def _parts(core: DataFrame, side: float, level: int) -> DataFrame:
    """Bounding boxes of the core points in each part of a cell: cell, px, py and the box."""
    part = [F.floor(F.col(c) / F.lit(side / 2**level)).alias(f"p{c}") for c in "xy"]
    return core.groupBy("cell", *part).agg(
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))


def _side(df: DataFrame, end: str) -> DataFrame:
    return df.toDF(*[f"{end}_{c}" for c in df.columns])


def _touching(core: DataFrame, side: float, radius: float) -> DataFrame:
    """Pairs of cells with a core point each that are close to each other: a, b (cell names)."""
    def gap(c: str):
        return F.greatest(F.col(f"a_{c}0") - F.col(f"b_{c}1"), F.col(f"b_{c}0") - F.col(f"a_{c}1"), F.lit(0.0))

    def span(c: str):
        return F.greatest(F.col(f"a_{c}1") - F.col(f"b_{c}0"), F.col(f"b_{c}1") - F.col(f"a_{c}0"))

    nearest, farthest = (F.sqrt(f("x") * f("x") + f("y") * f("y")) for f in (gap, span))
    limit = F.lit(radius + SAME)

    def judged(pairs: DataFrame) -> DataFrame:
        """Pairs of parts that may hold close points; ``sure`` if all their points are close."""
        kept = pairs.where(nearest < limit).withColumn("sure", farthest < limit)
        return saved(kept.select("a_cell", "a_px", "a_py", "b_cell", "b_px", "b_py", "sure"), "cell-pairs")

    cells = saved(core.groupBy("cell", "cx", "cy").agg(
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1")), "cells")
    boxes = cells.select("cell", F.col("cx").alias("px"), F.col("cy").alias("py"), *BOX)
    ahead = _around(cells).select("cell", F.col("cx").alias("px"), F.col("cy").alias("py"), *BOX, "near_x", "near_y")
    pairs = judged(_side(ahead, "a").join(
        _side(boxes, "b"), F.expr("a_near_x = b_px and a_near_y = b_py and a_cell < b_cell")))
    links = pairs.where("sure").select("a_cell", "b_cell")
    level = 0
    while level < FINEST:
        open_pairs = pairs.where("not sure").join(pairs.where("sure").select("a_cell", "b_cell"), ["a_cell", "b_cell"], "left_anti")
        if open_pairs.isEmpty():
            return links.distinct().toDF("a", "b")
        level += 1
        asked = open_pairs.select(F.explode(F.array("a_cell", "b_cell")).alias("cell")).distinct()
        parts = saved(_parts(core.join(asked, "cell", "left_semi"), side, level), "cell-parts")
        halves = parts.withColumn("ux", F.floor(F.col("px") / 2)).withColumn("uy", F.floor(F.col("py") / 2))
        for end in "ab":
            upper = {"cell": f"{end}_cell", "ux": f"{end}_px", "uy": f"{end}_py"}
            named = halves.select(*[F.col(c).alias(n) for c, n in upper.items()],
                                  *[F.col(c).alias(f"{end}_new_{c}") for c in ("px", "py")],
                                  *[F.col(c).alias(f"{end}_{c}") for c in BOX])
            open_pairs = open_pairs.join(named, list(upper.values())).drop(f"{end}_px", f"{end}_py").withColumnsRenamed(
                {f"{end}_new_px": f"{end}_px", f"{end}_new_py": f"{end}_py"})
        pairs = judged(open_pairs)
        links = saved(links.unionByName(pairs.where("sure").select("a_cell", "b_cell")).distinct(), "cell-links")
    return links.unionByName(pairs.select("a_cell", "b_cell")).distinct().toDF("a", "b")


def density_clusters(valid: DataFrame, radius: float = 0.25, min_points: int = 10) -> DataFrame:
    """Dense areas of points and the outliers between them: point_id, cluster, is_core.

    ``valid`` holds point_id, x and y, one row per point. A core point has at least
    ``min_points`` points within ``radius``, itself included. Core points within
    ``radius`` of each other share a cluster, named by its lowest core point_id. Other
    points join the nearest core point within ``radius`` (ties: the lowest point_id);
    without one, ``cluster`` is null. Coordinates are to stay below 1e15 radii.
    """
    side = radius / sqrt(2)
    limit = F.lit(radius + SAME)
    placed = saved(valid.select("point_id", "x", "y", *[F.floor(F.col(c) / F.lit(side)).alias(f"c{c}") for c in "xy"]), "points")
    sizes = placed.groupBy("cx", "cy").agg(F.count("*").alias("held"))
    placed = saved(salted_join(placed, sizes, ["cx", "cy"]), "points")

    def near(asking: DataFrame, others: DataFrame) -> DataFrame:
        """Each asking point with the other points within the radius: point_id, other, dist."""
        asking = _around(asking).select("point_id", F.col("x").alias("ax"), F.col("y").alias("ay"), "near_x", "near_y")
        others = others.select(F.col("point_id").alias("other"), "x", "y", F.col("cx").alias("near_x"), F.col("cy").alias("near_y"))
        dist = distance(F.col("ax"), F.col("ay"), F.col("x"), F.col("y"))
        return asking.join(others, ["near_x", "near_y"]).select("point_id", "other", dist.alias("dist")).where(F.col("dist") < limit)

    sparse = placed.where(F.col("held") < min_points)
    close = near(sparse, placed).groupBy("point_id").agg(F.count("*").alias("close"))
    known = sparse.join(close, "point_id").withColumn("is_core", F.col("close") >= min_points).drop("close")
    points = saved(placed.where(F.col("held") >= min_points).withColumn("is_core", F.lit(True)).unionByName(known), "points")

    core = points.where("is_core")
    names = core.groupBy("cx", "cy").agg(F.min("point_id").alias("cell"))
    core = saved(salted_join(core, names, ["cx", "cy"]).select("point_id", "x", "y", "cx", "cy", "cell"), "core-points")
    roots = connected(_touching(core, side, radius)).withColumnRenamed("node", "cell")
    clustered = salted_join(core, roots, ["cell"], "left").select("point_id", F.coalesce("root", "cell").alias("cluster"))
    clustered = saved(clustered, "core-clusters")

    # A point that is no core point has fewer than min_points neighbours to choose from.
    choices = near(points.where("not is_core"), core).groupBy("point_id").agg(
        F.collect_list(F.struct("dist", "other")).alias("all"), F.min("dist").alias("least"))
    equal = F.filter("all", lambda c: c["dist"] < F.col("least") + SAME)
    chosen = choices.select("point_id", F.array_min(F.transform(equal, lambda c: c["other"])).alias("other"))
    joined = chosen.join(clustered.withColumnRenamed("point_id", "other"), "other").select("point_id", "cluster")
    others = points.where("not is_core").join(joined, "point_id", "left").select("point_id", "cluster", "is_core")
    return clustered.select("point_id", "cluster", F.lit(True).alias("is_core")).unionByName(others)
