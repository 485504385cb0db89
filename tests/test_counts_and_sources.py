"""Count-file parsing and merging, and the text, edge, point and typed-table readers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import counts
from tallyloom.plans import count_jobs
from tallyloom.sources import files, staff, text
from tests.oracle import assert_same

# Made-up count lines: (line, valid?)
COUNT_LINE_CASES = [
    ("word\t12", True),
    ("two words\t3", True),
    ('"quoted"\t7', True),
    ("inner\ttab\t5", True),
    ("lead\t0007", True),
    ("max\t9223372036854775807", True),
    ("over\t9223372036854775808", False),
    ("notab 5", False),
    ("\t5", False),
    ("empty\t", False),
    ("neg\t-5", False),
    ("plus\t+5", False),
    ("dec\t5.0", False),
    ("space\t5 ", False),
    ("cr\t5\r", False),
    ("letters\t5a", False),
    ("arabic\t٥", False),
    ("", False),
]


def test_count_line_validity(spark):
    rows = [("f", i + 1, line) for i, (line, _) in enumerate(COUNT_LINE_CASES)]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    valid = {r["line_no"] for r in counts.parse_count_lines(df).collect()}
    rejected = {r["line_no"] for r in counts.count_line_rejects(df).collect()}
    assert valid == {i + 1 for i, (_, ok) in enumerate(COUNT_LINE_CASES) if ok}
    assert rejected == {i + 1 for i, (_, ok) in enumerate(COUNT_LINE_CASES) if not ok}
    parsed = {r["line_no"]: (r["word"], r["cnt"]) for r in counts.parse_count_lines(df).collect()}
    assert parsed[4] == ("inner\ttab", 5)
    assert parsed[5] == ("lead", 7)


def test_count_files_round_trip(spark, scratch_dir):
    keys = [('"hi"', 1), ("a\\b", 2), ("two words", 3), ("tab\tinside", 4), ("cr\rinside", 5)]
    df = spark.createDataFrame(keys, "word string, cnt bigint")
    path = f"{scratch_dir}/counts"
    text.write_counts(df, path)
    back = sorted(tuple(r) for r in text.read_counts(spark, path).collect())
    assert back == sorted(keys)
    marked = [("\ufeff", 1), ("\ufeffa", 2), ("\ufeff\ufeffb", 3)]
    text.write_counts(spark.createDataFrame(marked, "word string, cnt bigint"), f"{path}-marked")
    assert sorted(tuple(r) for r in text.read_counts(spark, f"{path}-marked").collect()) == sorted(marked)
    with pytest.raises(Exception):
        text.write_counts(df, path)


def test_read_text_splits_all_line_ends(spark, scratch_dir):
    path = os.path.join(scratch_dir, "in.txt")
    with open(path, "wb") as fh:
        fh.write(b"a\r\nb\rc\n\nd")
    lines = [r["line"] for r in text.read_text(spark, path).collect()]
    assert lines == ["a", "b", "c", "", "d"]
    whole = text.read_text(spark, path, whole_file=True).first()["text"]
    assert whole == "a\r\nb\rc\n\nd"


def test_read_edges_is_lenient(spark, scratch_dir):
    path = os.path.join(scratch_dir, "edges.txt")
    with open(path, "w") as fh:
        fh.write("3\n\t4\n5\t6\t7\n# hdr\n")
    got = [tuple(r) for r in files.read_edges(spark, path).collect()]
    assert got == [("3", None), (None, "4"), ("5", "6"), ("# hdr", None)]
    assert files.read_edges(spark, path, comment="#").count() == 3


def test_read_points_is_strict(spark, scratch_dir):
    good = os.path.join(scratch_dir, "good.txt")
    with open(good, "w") as fh:
        fh.write("1\t2\t\n")
    assert files.read_points(spark, good).first()["coords"] == [1.0, 2.0]
    bad = os.path.join(scratch_dir, "bad.txt")
    with open(bad, "w") as fh:
        fh.write("1\tx\n")
    with pytest.raises(Exception):
        files.read_points(spark, bad).collect()


def test_load_table_typed(spark, scratch_dir):
    path = os.path.join(scratch_dir, "emp.csv")
    with open(path, "w") as fh:
        fh.write("1\tROOT\tPRESIDENT\t\\N\t2001-11-01\t5000\t10\n")
    row = staff.load_table(spark, path, staff.STAFF_SCHEMA, null_marker="\\N").first()
    assert row["mgr"] is None and row["sal"] == 5000
    bad = os.path.join(scratch_dir, "bad.csv")
    with open(bad, "w") as fh:
        fh.write("1\tROOT\tPRESIDENT\t\\N\t2001-11-01\tabc\t10\n")
    with pytest.raises(Exception):
        staff.load_table(spark, bad, staff.STAFF_SCHEMA, null_marker="\\N").collect()


def test_parse_and_rejects_cover_every_line(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/count_lines.parquet")
    distinct = raw.select("file_path", "line_no").distinct().count()
    assert counts.parse_count_lines(raw).count() + counts.count_line_rejects(raw).count() == distinct


def test_parse_count_lines_quarantines(spark, sf001, scratch_dir):
    q = f"{scratch_dir}/rejects"
    valid = count_jobs.parse_count_lines(spark, sf001, q)
    assert valid.count() > 0
    assert spark.read.parquet(q).count() == count_jobs.count_line_rejects(spark, sf001).count()


def test_top_k_law(spark, sf001):
    top = count_jobs.top_k_from_counts(spark, sf001).where(F.col("rank") == 1).select("word", "cnt")
    assert top.collect() == count_jobs.max_word_from_counts(spark, sf001).collect()


SQL_CASES = [
    ("parse_count_lines", count_jobs.PARSE_COUNT_LINES_SQL),
    ("count_line_rejects", count_jobs.COUNT_LINE_REJECTS_SQL),
    ("merge_count_files", count_jobs.MERGE_COUNT_FILES_SQL),
    ("top_k_from_counts", count_jobs.TOP_K_FROM_COUNTS_SQL),
    ("max_word_from_counts", count_jobs.MAX_WORD_FROM_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_count_jobs_match_duckdb_sql(spark, sf001, odd_dir, name, sql):
    for data_dir in (sf001, odd_dir):
        assert_same(getattr(count_jobs, name)(spark, data_dir), data_dir, sql)


def test_read_lines_numbers_lines_exactly(spark, scratch_dir):
    # Made-up files, one large enough to be cut into several input splits.
    big = [f"line {i} " + "x" * (i % 50) for i in range(3000)]
    small = ["alpha", "", "beta\r", "gamma"]
    os.makedirs(f"{scratch_dir}/in", exist_ok=True)
    with open(f"{scratch_dir}/in/big.txt", "w") as fh:
        fh.write("\n".join(big) + "\n")
    with open(f"{scratch_dir}/in/small file.txt", "w", newline="") as fh:
        fh.write("\n".join(small))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = {(os.path.basename(r["file_path"]).replace("%20", " "), r["line_no"]): r["line"]
               for r in text.read_lines(spark, f"{scratch_dir}/in").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = {("big.txt", i + 1): v for i, v in enumerate(big)}
    want.update({("small file.txt", i + 1): v.rstrip("\r") for i, v in enumerate(small)})
    assert got == want


def test_saved_counts_keep_a_leading_byte_order_mark(spark, scratch_dir):
    from tallyloom.sources.text import saved_counts, write_counts

    rows = [("﻿hello", 2), ("hello", 1)]
    write_counts(spark.createDataFrame(rows, "word string, cnt bigint"), f"{scratch_dir}/counts")
    assert sorted(tuple(r) for r in saved_counts(spark, f"{scratch_dir}/counts").collect()) == sorted(rows)


def test_local_folders_are_refused_on_a_cluster():
    import pytest

    from tallyloom.session import check_shared

    check_shared("/data/warehouse", "local[4]")
    check_shared("hdfs://data/warehouse", "yarn")
    for path in ("/data/warehouse", "file:/data/warehouse", "spark-warehouse"):
        with pytest.raises(ValueError):
            check_shared(path, "yarn")
