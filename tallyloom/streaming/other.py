"""Streaming jobs over edges, saved count lines and points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.points import reject_reason
from tallyloom.operators import clustering as km
from tallyloom.operators import counts
from tallyloom.sources.tables import COUNT_LINES_SCHEMA, EDGES_SCHEMA, POINTS_SCHEMA
from tallyloom.streaming.common import RunningTable, output_path, read_batches, reused, run, stream_table, write_batch


def streaming_out_degree(spark: SparkSession, data_dir: str, out_path: str | None = None,
                         available_now: bool = True, max_files: int | None = None) -> DataFrame:
    """Every source node's out-degree while edges stream in: node, degree.

    Every edge row counts (the graph is a multigraph); null-src rows form (null, 0).
    """
    out_path = output_path(spark, "stream-out-degree", out_path)
    edges = stream_table(spark, data_dir, "road_edges", EDGES_SCHEMA, max_files)
    degrees = edges.groupBy(F.col("src").alias("node")).agg(F.count("src").alias("degree"))
    current = RunningTable(f"{out_path}/updates", ("node",), "degree bigint", "max(degree)")
    run(degrees, f"{out_path}/_checkpoint", current.add, available_now=available_now)
    return current.read(spark)


def streaming_count_merge(spark: SparkSession, data_dir: str, out_path: str | None = None,
                          available_now: bool = True, max_files: int | None = None) -> DataFrame:
    """Running totals of key-tab-count files as they land: word, cnt.

    Each distinct (file_path, line_no) is taken once. Every batch quarantines its
    malformed lines and writes its partial sums; the totals are the sums of the
    partials.
    """
    out_path = output_path(spark, "stream-count-merge", out_path)
    lines = stream_table(spark, data_dir, "count_lines", COUNT_LINES_SCHEMA, max_files).dropDuplicates(
        ["file_path", "line_no"]
    )

    totals = RunningTable(f"{out_path}/partials", ("word",), "cnt bigint", "cast(sum(cnt) as bigint)")

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(counts.count_line_rejects(batch), f"{out_path}/rejects", batch_id)
        totals.add(counts.merge_counts(counts.parse_count_lines(batch)), batch_id)

    run(lines, f"{out_path}/_checkpoint", reused(apply), output_mode="append", available_now=available_now)
    return totals.read(spark)


def streaming_cluster_assignment(spark: SparkSession, data_dir: str, centres: list[km.Centre],
                                 out_path: str | None = None, available_now: bool = True,
                                 max_files: int | None = None) -> DataFrame:
    """Nearest fixed centre of every arriving point, written once per point:
    point_id, cluster, dist. Invalid points are quarantined with their reason."""
    out_path = output_path(spark, "stream-cluster-assignment", out_path)
    pts = stream_table(spark, data_dir, "points", POINTS_SCHEMA, max_files).dropDuplicates(["point_id"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("reason", reject_reason(F.col("coords")))
        write_batch(flagged.where(F.col("reason").isNotNull()).select("point_id", "reason"),
                    f"{out_path}/rejects", batch_id)
        valid = flagged.where(F.col("reason").isNull()).select(
            "point_id", F.col("coords")[0].alias("x"), F.col("coords")[1].alias("y")
        )
        write_batch(km.assign_clusters(valid, centres).select("point_id", "cluster", "dist"),
                    f"{out_path}/assigned", batch_id)

    run(pts, f"{out_path}/_checkpoint", reused(apply), output_mode="append", available_now=available_now)
    return read_batches(spark, f"{out_path}/assigned", "point_id bigint, cluster int, dist double").drop("batch_id")
