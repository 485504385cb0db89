"""Fixed-size summaries for corpora and graphs too large to count exactly.

* distinct counts: HyperLogLog (``approx_count_distinct``), insensitive to repeats;
* frequencies: a count-min sketch built as one small aggregation over hashed keys;
* heavy hitters: Misra-Gries summaries kept per task in bounded memory, then summed;
* set differences: theta sketches, whose difference estimates the dead-end share;
* quantiles: ``percentile_approx`` (a Greenwald-Khanna summary per group).

Every summary has a size bound set by its parameters, never by the data, so the
summaries (and only they) may be broadcast or brought to the driver.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.session import checkpointed, saved

# The per-task summary functions below travel to executors by value, so they run
# even where this package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01, alias: str = "n_distinct") -> DataFrame:
    """Estimated number of distinct non-null values of ``col`` (relative std. error ``rsd``)."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("bigint").alias(alias))


def cms_shape(eps: float, delta: float) -> tuple[int, int]:
    """(depth, width) of a count-min sketch whose per-row error exceeds eps*N with
    probability at most ``delta`` (width ceil(e/eps), depth ceil(ln(1/delta)))."""
    return max(1, math.ceil(math.log(1.0 / delta))), max(1, math.ceil(math.e / eps))


def _cms_cells(key: Column, depth: int, width: int) -> Column:
    """Array of struct(row, bucket): the cell of ``key`` in every row of the sketch."""
    return F.array(
        *[
            F.struct(F.lit(r).alias("row"), F.pmod(F.xxhash64(F.lit(r), key), F.lit(width)).alias("bucket"))
            for r in range(depth)
        ]
    )


def count_min_sketch(counted: DataFrame, col: str, depth: int, width: int) -> DataFrame:
    """Count-min sketch of counted keys (``col``, n): row, bucket, cnt (at most depth*width rows)."""
    cells = counted.select("n", F.inline(_cms_cells(F.col(col), depth, width)))
    return cells.groupBy("row", "bucket").agg(F.sum("n").alias("cnt"))


def count_min_estimates(distinct_keys: DataFrame, col: str, sketch: DataFrame, depth: int, width: int) -> DataFrame:
    """Estimated count of every key: col, est_cnt (never below the true count).

    The sketch has at most depth*width rows, a bound fixed by its parameters, so it
    is broadcast; the keys keep their partitioning through the lookup.
    """
    cells = distinct_keys.select(col, F.inline(_cms_cells(F.col(col), depth, width)))
    looked_up = cells.join(F.broadcast(sketch), ["row", "bucket"], "left")
    return looked_up.groupBy(col).agg(F.min(F.coalesce("cnt", F.lit(0))).cast("bigint").alias("est_cnt"))


def frequency_estimates(keys: DataFrame, col: str, depth: int, width: int) -> DataFrame:
    """Exact set of distinct keys with count-min estimates: col, est_cnt.

    Keys are counted first, so each distinct one adds its ``depth`` cells to the sketch
    once, however often it occurs.
    """
    counted = saved(keys.groupBy(col).agg(F.count(F.lit(1)).alias("n")).where(F.col(col).isNotNull()), "key-counts")
    return count_min_estimates(counted, col, count_min_sketch(counted, col, depth, width), depth, width)


def _misra_gries(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of one task's words, in memory bounded by ``capacity``.

    Emits (word, cnt) lower bounds within N_task/(capacity+1) of the true counts,
    and one row (None, N_task) with the task's number of words.
    """
    counters = pd.Series(dtype="int64")
    total = 0
    for batch in batches:
        words = batch["word"]
        total += len(words)
        counters = counters.add(words.value_counts(), fill_value=0).astype("int64")
        if len(counters) > capacity:
            cut = counters.nlargest(capacity + 1).iloc[-1]
            counters = counters - cut
            counters = counters[counters > 0]
    out = pd.DataFrame({"word": counters.index.astype(object), "cnt": counters.values.astype("int64")})
    yield pd.concat([out, pd.DataFrame({"word": [None], "cnt": [total]})], ignore_index=True)


def heavy_hitters(words: DataFrame, share: float = 0.005, slack: float = 0.001,
                  capacity: int | None = None) -> DataFrame:
    """Words above ``share`` of all words, with counts: word, est_cnt.

    Each task keeps a Misra-Gries summary of ``capacity`` counters (default
    ceil(2/slack)), so every estimate is at most slack/2 of N below the true count.
    Words whose estimate reaches ``share - slack/2`` of N are reported: all words
    above ``share`` are found and none below ``share - slack``.
    """
    capacity = capacity or math.ceil(2.0 / slack)
    summaries = words.select("word").mapInPandas(
        lambda it: _misra_gries(it, capacity), "word string, cnt bigint"
    )
    # At most capacity + 1 rows per task: small, so it is checkpointed once and both
    # the total and the filter read it instead of summarising the words twice.
    summed = checkpointed(summaries.groupBy("word").agg(F.sum("cnt").alias("cnt")))
    total = summed.where(F.col("word").isNull()).select("cnt").scalar()
    cut = total.cast("double") * F.lit(share - slack / 2.0)
    return summed.where(F.col("word").isNotNull() & (F.col("cnt") >= cut)).select(
        "word", F.col("cnt").cast("bigint").alias("est_cnt")
    )


def dead_end_share(edges: DataFrame, lg_nom_entries: int = 20) -> DataFrame:
    """Estimated percentage of nodes that are never a source: pct.

    Theta sketches of all nodes and of the sources are built in one aggregation;
    their set difference estimates the dead ends.
    """
    nodes = edges.select(F.col("src").alias("node"), F.lit(True).alias("is_src")).unionByName(
        edges.select(F.col("dst").alias("node"), F.lit(False).alias("is_src"))
    ).where(F.col("node").isNotNull())
    sk = nodes.agg(
        F.theta_sketch_agg("node", lg_nom_entries).alias("all_nodes"),
        F.theta_sketch_agg(F.when(F.col("is_src"), F.col("node")), lg_nom_entries).alias("sources"),
    )
    dead = F.theta_sketch_estimate(F.theta_difference("all_nodes", "sources"))
    total = F.theta_sketch_estimate("all_nodes")
    return sk.select(F.try_divide(dead.cast("double") * F.lit(100.0), total.cast("double")).alias("pct"))


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float], accuracy: int = 10_000,
                     out: str = "value") -> DataFrame:
    """Approximate quantiles of ``col``: p, value (a value that occurs), rank error 1/accuracy."""
    agg = df.agg(F.percentile_approx(col, list(probs), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias(out))
    return agg.select(F.inline(pairs))
