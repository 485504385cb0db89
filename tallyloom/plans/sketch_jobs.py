"""Approximate jobs: the same questions as the exact jobs, answered from bounded summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import tokens
from tallyloom.operators import graph, sequence, sketches, text
from tallyloom.plans.text_jobs import corpus_lines
from tallyloom.sources import tables


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tokens. Repeated lines cannot change a distinct count, so the
    lines are not de-duplicated first and the job is a single pass with no shuffle of text."""
    raw = tables.text_lines(spark, data_dir).select(F.explode(tokens("line")).alias("word"))
    return sketches.approx_distinct(raw, "word", rsd, "distinct_words")


def approx_distinct_ngrams(spark: SparkSession, data_dir: str, n: int = 2, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct n-grams (across line breaks within files)."""
    grams = sequence.ngrams(tables.text_lines(spark, data_dir).select("file_path", "line_no", "line"), n)
    return sketches.approx_distinct(grams, "ngram", rsd, "distinct_ngrams")


def approx_heavy_hitter_words(spark: SparkSession, data_dir: str, share: float = 0.005,
                              slack: float = 0.001) -> DataFrame:
    """Tokens above ``share`` of all token occurrences, with estimated counts: word, est_cnt."""
    return sketches.heavy_hitters(text.words(corpus_lines(spark, data_dir)), share, slack)


def approx_word_frequencies(spark: SparkSession, data_dir: str, eps: float = 0.00025,
                            delta: float = 0.001) -> DataFrame:
    """Estimated count of every distinct token from a count-min sketch: word, est_cnt.

    eps = 0.00025 keeps each estimate within 0.1% of all tokens with a per-row failure
    chance far below 1%; the sketch is depth*width counters whatever the corpus size.
    """
    depth, width = sketches.cms_shape(eps, delta)
    words = text.words(corpus_lines(spark, data_dir))
    return sketches.frequency_estimates(words, "word", depth, width)


def approx_degree_quantiles(spark: SparkSession, data_dir: str,
                            probs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Approximate out-degree quantiles over non-null source nodes: p, degree."""
    degrees = graph.out_degree(tables.road_edges(spark, data_dir)).where(F.col("node").isNotNull())
    q = sketches.approx_quantiles(degrees, "degree", probs, out="degree")
    return q.select("p", F.col("degree").cast("bigint").alias("degree"))


def approx_dead_end_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated share of nodes that are dead ends, in percent: pct."""
    return sketches.dead_end_share(tables.road_edges(spark, data_dir))
