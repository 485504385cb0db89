"""Top-k ranking, global and per group, with a total order that settles ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order``, numbered from 1.

    ``order`` must be a total order (end it with a unique key) so the cut is stable.
    Spark runs this as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition; no full sort happens. k <= 0 gives no rows.
    """
    if k <= 0:
        return df.limit(0).select(F.lit(0).cast("int").alias(rank_col), *df.columns)
    head = df.orderBy(*order).limit(k)
    # At most k rows reach this window, so the single partition it needs is small.
    numbered = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank_col, *df.columns)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    k: int,
    order: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group under ``order``, numbered from 1.

    The rank filter lets Spark insert a partial group limit before the shuffle, so
    even a group that holds a large share of the rows sends at most ``k`` rows per
    input partition across the network.
    """
    if k <= 0:
        return df.limit(0).select(*group_cols, F.lit(0).cast("int").alias(rank_col),
                                  *[c for c in df.columns if c not in group_cols])
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
    rest = [c for c in df.columns if c not in group_cols]
    return ranked.select(*group_cols, rank_col, *rest)
