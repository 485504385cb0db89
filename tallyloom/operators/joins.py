"""Join helpers: a size-checked broadcast and a range join that scales past it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count of a side that is broadcast to every executor.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """``df`` hinted for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the side is
    returned as it is and Spark shuffles both sides instead.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return (F.broadcast(df) if small else df), small


def salted_join(many: DataFrame, few: DataFrame, keys: list[str], how: str = "inner", salts: int = 8) -> DataFrame:
    """Join ``many`` with ``few``, which has one row for each value of the shared ``keys``.

    Rows of ``many`` are dealt over ``salts`` copies of ``few``, so a key that holds a
    large share of them is spread over as many tasks; adaptive execution can split
    these further, as no aggregate lies directly below the join.
    """
    dealt = many.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(salts)).cast("int"))
    copies = few.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(copies, [*keys, "_salt"], how).drop("_salt")


def range_join(
    left: DataFrame,
    value: str,
    ranges: DataFrame,
    lo: str,
    hi: str,
    how: str = "inner",
    bucket_width: int = 1000,
) -> DataFrame:
    """Pair each left row with every range row whose closed interval holds ``value``.

    ``how`` is 'inner' or 'left_anti'. Ranges are cut into buckets of
    ``bucket_width`` values and equi-joined on the bucket, so no task compares
    all pairs; integer bounds are assumed for the bucketing.
    """
    cond: Column = (F.col(value) >= F.col(lo)) & (F.col(value) <= F.col(hi))
    w = F.lit(bucket_width)
    buckets = ranges.withColumn(
        "_bucket", F.explode(F.sequence(F.floor(F.col(lo) / w), F.floor(F.col(hi) / w)))
    )
    keyed = left.withColumn("_bucket", F.floor(F.col(value) / w))
    cond_b = (keyed["_bucket"] == buckets["_bucket"]) & cond
    if how == "left_anti":
        return keyed.join(buckets, cond_b, "left_anti").drop("_bucket")
    return keyed.join(buckets, cond_b, how).drop(keyed["_bucket"]).drop(buckets["_bucket"])
