"""Jobs over saved ``key TAB count`` files (the ``count_lines`` table).

Count files from earlier runs hold sub-totals of the same keys; these jobs parse
them, set malformed lines aside and merge the totals, so ranking can run without
recounting the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import counts
from tallyloom.operators.ranking import top_k
from tallyloom.session import fresh_path
from tallyloom.sources import tables
from tallyloom.sources.text import saved_counts, write_counts


def parse_count_lines(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Valid lines as typed rows (file_path, line_no, word, cnt).

    Invalid lines are written, raw and with their place, to ``quarantine_path`` as
    Parquet for inspection.
    """
    raw = tables.count_lines(spark, data_dir)
    quarantine_path = quarantine_path or fresh_path(spark, "count-line-rejects")
    counts.count_line_rejects(raw).write.mode("errorifexists").parquet(quarantine_path)
    return counts.parse_count_lines(raw)


def count_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed lines of the saved count files: file_path, line_no, line."""
    return counts.count_line_rejects(tables.count_lines(spark, data_dir))


def merged_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One total per exact key over all valid lines: word, cnt."""
    return counts.merge_counts(counts.parse_count_lines(tables.count_lines(spark, data_dir)))


def merge_count_files(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Merge the partial counts and save ``word TAB cnt`` lines sorted by word.

    Returns the merged totals read back from the written files.
    """
    out_path = out_path or fresh_path(spark, "merged-counts")
    write_counts(merged_counts(spark, data_dir), out_path)
    return saved_counts(spark, out_path)


def top_k_from_counts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k keys with the highest merged totals: rank, word, cnt."""
    return top_k(merged_counts(spark, data_dir), k, [F.desc("cnt"), F.asc("word")])


def max_word_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key with the highest merged total: word, cnt."""
    return top_k_from_counts(spark, data_dir, 1).select("word", "cnt")


# DuckDB SQL stating the results over a view ``count_lines``.
_PARSED_COUNT_LINES_SQL = r"""
WITH l AS (SELECT DISTINCT ON (file_path, line_no) file_path, line_no, line FROM count_lines),
s AS (SELECT file_path, line_no, line, string_split(line, chr(9)) AS parts FROM l),
p AS (SELECT file_path, line_no, line, parts[len(parts)] AS tail,
             left(line, length(line) - length(parts[len(parts)]) - 1) AS word,
             len(parts) > 1 AS has_tab FROM s),
v AS (SELECT *, coalesce(has_tab AND length(word) > 0 AND regexp_full_match(tail, '[0-9]+')
                         AND TRY_CAST(tail AS BIGINT) IS NOT NULL, false) AS valid FROM p)
"""

PARSE_COUNT_LINES_SQL = _PARSED_COUNT_LINES_SQL + (
    "SELECT file_path, line_no, word, CAST(tail AS BIGINT) AS cnt FROM v WHERE valid"
)

COUNT_LINE_REJECTS_SQL = _PARSED_COUNT_LINES_SQL + "SELECT file_path, line_no, line FROM v WHERE NOT valid"

MERGE_COUNT_FILES_SQL = _PARSED_COUNT_LINES_SQL + (
    "SELECT word, CAST(sum(CAST(tail AS BIGINT)) AS BIGINT) AS cnt FROM v WHERE valid GROUP BY word"
)

TOP_K_FROM_COUNTS_SQL = _PARSED_COUNT_LINES_SQL + """,
m AS (SELECT word, CAST(sum(CAST(tail AS BIGINT)) AS BIGINT) AS cnt FROM v WHERE valid GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INT) AS rank, word, cnt
FROM m ORDER BY cnt DESC, word LIMIT 10"""

MAX_WORD_FROM_COUNTS_SQL = _PARSED_COUNT_LINES_SQL + """,
m AS (SELECT word, CAST(sum(CAST(tail AS BIGINT)) AS BIGINT) AS cnt FROM v WHERE valid GROUP BY word)
SELECT word, cnt FROM m ORDER BY cnt DESC, word LIMIT 1"""
