"""Plain-text sources and sinks: line files and ``key TAB count`` files.

Count files are written raw, one ``key TAB count`` line each, never through the CSV
writer, which would quote keys holding quotes and trim leading control characters.
Lines are split on LF only when read back, so a key may hold a carriage return.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.counts import count_key, count_value, is_valid_count_line

MARK = "\ufeff"  # byte-order mark


def read_text(spark: SparkSession, path: str, whole_file: bool = False) -> DataFrame:
    """Scan text files as lines (file_path, line), or as whole files (file_path, text).

    Lines end at LF, CR or CRLF, as a line reader splits them.
    """
    if whole_file:
        df = spark.read.text(path, wholetext=True)
        return df.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("text"))
    df = spark.read.text(path)
    return df.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan text files as numbered lines: file_path, line_no (1-based), line.

    Line numbers are exact without gathering a file: every input split counts its
    lines, a running sum over the (few) splits of each file gives the lines before
    the split, and a line's number is that plus its place in the split. Splits of
    one file are read in order, and row ids grow along a task, so the place in the
    split is the row id minus the split's first row id.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file_path", "split_start").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_id")
    )
    by_file = Window.partitionBy("file_path").orderBy("split_start")
    splits = splits.select(
        "file_path",
        "split_start",
        "first_id",
        F.coalesce(F.sum("n").over(by_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
    )
    return raw.join(splits, ["file_path", "split_start"]).select(
        "file_path",
        (F.col("before") + F.col("row_id") - F.col("first_id") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def render_lines(df: DataFrame, fields: Sequence[Column | str]) -> DataFrame:
    """One ``value`` column: the fields as text joined by tabs, unquoted."""
    cols = [F.col(f) if isinstance(f, str) else f for f in fields]
    return df.select(F.concat_ws("\t", *[c.cast("string") for c in cols]).alias("value"))


def write_lines(df: DataFrame, path: str, sort_by: Sequence[str] = (),
                fields: Sequence[Column | str] = ()) -> None:
    """Write ``fields`` of ``df`` as tab-separated text lines below ``path``.

    With ``sort_by`` the part files are range-partitioned and sorted, so reading the
    parts in name order gives the lines in order. Fails if ``path`` exists.

    Text readers drop a byte-order mark at the start of a file. So if the first text of a
    part begins with that character, another one is put before it for them to drop.
    """
    ordered = df.orderBy(*sort_by) if sort_by else df
    lines = render_lines(ordered, fields).withColumn("place", F.monotonically_increasing_id())
    first = F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) == 0
    marked = F.when(first & F.col("value").startswith(MARK), F.concat(F.lit(MARK), "value")).otherwise(F.col("value"))
    lines.select(marked.alias("value")).write.mode("errorifexists").option("lineSep", "\n").text(path)


def write_counts(df: DataFrame, path: str, key: str = "word", value: str = "cnt",
                 tag: str | None = None) -> None:
    """Write ``key TAB count`` lines sorted by key in binary order; fails if ``path`` exists.

    With ``tag`` every line starts with that routing key and a tab. The same counts are
    kept as a Parquet table in ``<path>.table``.
    """
    fields: list[Column | str] = [F.lit(tag)] if tag is not None else []
    fields += [key, value]
    df.select(key, value).write.mode("errorifexists").parquet(f"{path}.table")
    write_lines(saved_counts(df.sparkSession, path), path, sort_by=[key], fields=fields)


def saved_counts(spark: SparkSession, path: str) -> DataFrame:
    """The exact counts that :func:`write_counts` saved for ``path``."""
    return spark.read.parquet(f"{path}.table")


def read_count_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of saved count files: file_path, line."""
    df = spark.read.option("lineSep", "\n").text(path)
    return df.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def read_counts(spark: SparkSession, path: str, key: str = "word", value: str = "cnt") -> DataFrame:
    """Read saved count files back into typed rows, splitting each line at its last tab.

    Malformed lines are dropped here; use the count-line jobs to inspect them.
    """
    raw = read_count_lines(spark, path)
    line = F.col("line")
    return raw.where(is_valid_count_line(line)).select(
        count_key(line).alias(key), count_value(line).alias(value)
    )
