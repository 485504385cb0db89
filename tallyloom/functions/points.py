"""Point validation and distance expressions for 2-D clustering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def reject_reason(coords: Column) -> Column:
    """Why a point cannot be clustered, or null for a valid point.

    'null' when coords is null, 'dimension' when it does not hold exactly two
    elements, 'bad_value' when an element is null, NaN or infinite.
    """
    return (
        F.when(coords.isNull(), F.lit("null"))
        .when(F.size(coords) != 2, F.lit("dimension"))
        .when(~F.forall(coords, _finite), F.lit("bad_value"))
    )


def distance(x: Column, y: Column, cx: Column, cy: Column) -> Column:
    """Euclidean distance between (x, y) and (cx, cy)."""
    dx = x - cx
    dy = y - cy
    return F.sqrt(dx * dx + dy * dy)


def squared_distance(x: Column, y: Column, cx: Column, cy: Column) -> Column:
    dx = x - cx
    dy = y - cy
    return dx * dx + dy * dy
