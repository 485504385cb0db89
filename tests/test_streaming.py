"""Streaming jobs: input lands in waves, the job restarts after each, and the final
result equals the batch job over everything that arrived."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import clustering as km
from tallyloom.plans import cluster_jobs, count_jobs
from tallyloom.streaming import files, other


def waves(df, n_waves=3):
    """Split rows into waves by a hash, so files arrive out of line order and copies
    of a line can land in different waves."""
    tagged = df.withColumn("_w", F.pmod(F.xxhash64(*df.columns, F.monotonically_increasing_id()), F.lit(n_waves)))
    return [tagged.where(F.col("_w") == i).drop("_w") for i in range(n_waves)]


def run_in_waves(spark, source_dir, table, landing, job, **kwargs):
    """Land each wave as new files and restart the job with the same output folder."""
    src = spark.read.parquet(f"{source_dir}/{table}.parquet")
    parts = waves(src) + [src.limit(50)]  # the last wave repeats rows that already arrived
    out = f"{landing}/out"
    result = None
    for part in parts:
        part.write.mode("append").parquet(f"{landing}/data/{table}.parquet")
        result = job(spark, f"{landing}/data", out_path=out, **kwargs)
    return result


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def small(spark):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_out_degree_and_count_merge(spark, small, scratch_dir):
    deg = run_in_waves(spark, small, "road_edges", f"{scratch_dir}/deg", other.streaming_out_degree)
    # The repeated last wave adds real edge rows: a multigraph counts every row.
    edges = spark.read.parquet(f"{small}/road_edges.parquet")
    want = edges.unionByName(edges.limit(50)).groupBy(F.col("src").alias("node")).agg(F.count("src").alias("degree"))
    same(deg, want)
    merged = run_in_waves(spark, small, "count_lines", f"{scratch_dir}/cnt", other.streaming_count_merge)
    same(merged, count_jobs.merged_counts(spark, small))


def test_cluster_assignment_once_per_point(spark, small, scratch_dir):
    got = run_in_waves(spark, small, "points", scratch_dir, other.streaming_cluster_assignment,
                       centres=cluster_jobs.GIVEN_CENTRES)
    valid = km.valid_points(spark.read.parquet(f"{small}/points.parquet"))
    want = km.assign_clusters(valid, cluster_jobs.GIVEN_CENTRES).select("point_id", "cluster", "dist")
    same(got, want)


def _folder(spark, path):
    lines = [("f", 1, "a b"), ("f", 2, "b a b"), ("g", 1, "c")]
    spark.createDataFrame(lines, "file_path string, line_no long, line string").withColumn(
        "ingested_at", F.lit("2024-01-01").cast("timestamp")).write.parquet(f"{path}/text_lines.parquet")
    spark.createDataFrame([("f", 2)], "file_path string, last_line_no long").withColumn(
        "reported_at", F.lit("2024-01-01").cast("timestamp")).write.parquet(f"{path}/file_ends.parquet")
    return path
