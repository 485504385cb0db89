"""Saved ``key TAB count`` lines: parsing, quarantine and merging of partial counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.counts import count_key, count_value, is_valid_count_line

LINE_KEY = ["file_path", "line_no"]


def _flagged(count_lines: DataFrame) -> DataFrame:
    # Rows sharing (file_path, line_no) are copies, so a hash distinct is exact.
    one = count_lines.select(*LINE_KEY, "line").distinct()
    return one.withColumn("valid", is_valid_count_line(F.col("line")))


def parse_count_lines(count_lines: DataFrame) -> DataFrame:
    """Valid lines as typed rows: file_path, line_no, word, cnt.

    Rows sharing (file_path, line_no) are one line. The key is the text before the
    last tab, kept exactly.
    """
    line = F.col("line")
    return _flagged(count_lines).where("valid").select(
        "file_path", "line_no", count_key(line).alias("word"), count_value(line).alias("cnt")
    )


def count_line_rejects(count_lines: DataFrame) -> DataFrame:
    """Invalid lines, raw: file_path, line_no, line."""
    return _flagged(count_lines).where(~F.col("valid")).select("file_path", "line_no", "line")


def merge_counts(parsed: DataFrame) -> DataFrame:
    """One total per exact key: word, cnt. Partial sums are formed before the shuffle."""
    return parsed.groupBy("word").agg(F.sum("cnt").cast("bigint").alias("cnt"))
