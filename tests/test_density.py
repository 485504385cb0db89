"""Density clusters against a comparison of all pairs of a few points."""

from __future__ import annotations

import random
from math import dist

import pytest

from tallyloom.operators.density import density_clusters


def expected(points, radius, min_points):
    near = {p: [q for q in points if dist(points[p], points[q]) < radius + 1e-9] for p in points}
    core = {p for p in points if len(near[p]) >= min_points}
    cluster = {p: p for p in core}
    for _ in core:
        for p in core:
            cluster[p] = min(cluster[q] for q in near[p] if q in core)
    result = {p: (cluster[p], True) for p in core}
    for p in points.keys() - core:
        options = [(dist(points[p], points[q]), q) for q in near[p] if q in core]
        least = min(options, default=(0, None))[0]
        result[p] = (cluster[min(q for d, q in options if d < least + 1e-9)] if options else None, False)
    return result


def made_up_points(seed):
    """Loose blobs, a dense spot, a line of points exactly one radius apart, and lone points."""
    draw = random.Random(seed)
    places = [(draw.gauss(x, 0.3), draw.gauss(0, 0.3)) for x in (0, 1.5, 4) for _ in range(60)]
    places += [(8 + draw.random() / 50, 8.0) for _ in range(40)] + [(8.25 + draw.random() / 50, 8.0) for _ in range(40)]
    places += [(-5 + k / 4, -3.0) for k in range(8) for _ in range(4)] + [(50.0, 50.0), (-1e6, 3.0)]
    draw.shuffle(places)
    return dict(enumerate(places))


@pytest.mark.parametrize("seed, radius, min_points", [(1, 0.25, 10), (2, 0.25, 4), (3, 0.1, 3), (4, 0.5, 1)])
def test_equals_comparison_of_all_pairs(spark, seed, radius, min_points):
    points = made_up_points(seed)
    df = spark.createDataFrame([(k, x, y) for k, (x, y) in points.items()], "point_id bigint, x double, y double")
    found = density_clusters(df, radius, min_points).collect()
    assert len(found) == len(points)
    assert {r.point_id: (r.cluster, r.is_core) for r in found} == expected(points, radius, min_points)


def test_no_points(spark):
    assert density_clusters(spark.createDataFrame([], "point_id bigint, x double, y double")).count() == 0
