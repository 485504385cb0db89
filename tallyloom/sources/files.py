"""Delimited text files of the graph and clustering inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.sources.tables import EDGES_SCHEMA
from tallyloom.sources.text import read_lines


def read_edges(spark: SparkSession, path: str, comment: str | None = None) -> DataFrame:
    """Scan a tab-separated edge list as two string fields: src, dst.

    Fields are unquoted; an empty or missing field is null and extra fields are
    dropped. Lines starting with ``comment`` are skipped only when it is given.
    """
    reader = (
        spark.read.schema(EDGES_SCHEMA)
        .option("sep", "\t")
        .option("quote", "")
        .option("mode", "PERMISSIVE")
    )
    if comment:
        reader = reader.option("comment", comment)
    return reader.csv(path)


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Scan tab-separated numbers, one point per line: point_id, coords.

    A point's id is its line number from 1, counted through the files in the order of
    their names. Trailing tabs are ignored; anything that is not a number fails the job.
    """
    lines = read_lines(spark, path)
    files = lines.groupBy("file_path").agg(F.max("line_no").alias("n"))
    # One row per file passes the global window.
    earlier = F.sum("n").over(Window.orderBy("file_path")) - F.col("n")
    numbered = lines.join(files.select("file_path", earlier.alias("earlier")), "file_path")

    def number(part):
        return F.coalesce(part.try_cast("double"), F.raise_error(F.concat(F.lit("not a number: "), part)).cast("double"))

    parts = F.split(F.regexp_replace("line", "[\\t\\r]+$", ""), "\t")
    return numbered.select((F.col("earlier") + F.col("line_no")).alias("point_id"), F.transform(parts, number).alias("coords"))
