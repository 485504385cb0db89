"""Text jobs: golden values on a small corpus, laws, brute-force n-grams and DuckDB SQL."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.operators import text
from tallyloom.plans import text_jobs
from tests import fixtures
from tests.oracle import assert_same

SEPARATORS = " \t\n\r\f"


def brute_tokens(line: str) -> list[str]:
    out, cur = [], []
    for ch in line:
        if ch in SEPARATORS:
            if cur:
                out.append("".join(cur))
                cur = []
        else:
            cur.append(ch)
    if cur:
        out.append("".join(cur))
    return out


def brute_ngrams(rows, n, drop_last=False):
    """Expected n-grams from a plain Python scan of each file in line order."""
    files = {}
    for path, line_no, line in rows:
        files.setdefault(path, {})[line_no] = line
    out = []
    for path, lines in files.items():
        seq = [t for k in sorted(lines) for t in brute_tokens(lines[k])]
        grams = [(path, i + 1, " ".join(seq[i:i + n])) for i in range(len(seq) - n + 1)]
        if drop_last and grams:
            grams = grams[:-1]
        out += grams
    return out


def counts(df, key="word", value="cnt"):
    return {r[key]: r[value] for r in df.collect()}


def test_word_count_golden(spark):
    lines = text.distinct_lines(fixtures.corpus(spark))
    assert counts(text.word_count(lines)) == {
        "cat": 3, "the": 2, "The": 1, "dog": 1, "ran": 1, "sat": 1, "sat.": 1,
    }
    assert text.tokenize(lines).count() == 10


def test_top_k_and_max_word(spark):
    c = text.word_count(text.distinct_lines(fixtures.corpus(spark)))
    top = [(r["rank"], r["word"], r["cnt"]) for r in text.top_k_words(c, 3).orderBy("rank").collect()]
    assert top == [(1, "cat", 3), (2, "the", 2), (3, "The", 1)]
    assert [tuple(r) for r in text.max_word(c).collect()] == [("cat", 3)]
    assert text.top_k_words(c, 0).count() == 0
    assert text.top_k_words(c, 100).count() == 7


def test_word_length_histogram_golden(spark):
    hist = counts(text.word_length_histogram(text.distinct_lines(fixtures.corpus(spark))), "word_len")
    assert hist == {3: 9, 4: 1}


def test_tokenizer_keeps_other_whitespace(spark):
    # Made-up line: vertical tab, no-break space, a decomposed accent and CJK belong to tokens.
    line = "a\u000bb c\u00a0d e\u0301 \u5b57\r"
    df = spark.createDataFrame([("f", 1, line)], fixtures.LINES_SCHEMA)
    words = [r["word"] for r in text.tokenize(df).orderBy("pos").collect()]
    assert words == brute_tokens(line) == ["a\u000bb", "c\u00a0d", "e\u0301", "\u5b57"]
    assert counts(text.word_length_histogram(df), "word_len") == {1: 1, 2: 1, 3: 2}


TOKENS = st.sampled_from(["a", "b", "c", "ab", "B", "a.", "é"])
LINE = st.lists(st.tuples(TOKENS, st.sampled_from([" ", "  ", "\t", "\f", "\r"])), max_size=5).map(
    lambda parts: "".join(t + s for t, s in parts)
)


def test_count_jobs_write_sorted_files(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/counts"
    result = text_jobs.word_count_job(spark, sf001, out)
    lines = [r["value"] for r in spark.read.option("lineSep", "\n").text(out).collect()]
    keys = [line.rsplit("\t", 1)[0] for line in lines]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
    assert len(lines) == result.count()
    with pytest.raises(Exception):
        text_jobs.word_count_job(spark, sf001, out)


SQL_CASES = [
    ("tokenize", text_jobs.TOKENIZE_SQL),
    ("word_count_job", text_jobs.WORD_COUNT_SQL),
    ("line_term_counts", text_jobs.LINE_TERM_COUNTS_SQL),
    ("word_count_by_file", text_jobs.WORD_COUNT_BY_FILE_SQL),
    ("top_k_words_by_file", text_jobs.TOP_K_WORDS_BY_FILE_SQL),
    ("word_length_histogram", text_jobs.WORD_LENGTH_HISTOGRAM_SQL),
    ("tokens_per_line_histogram", text_jobs.TOKENS_PER_LINE_HISTOGRAM_SQL),
    ("vocabulary_size", text_jobs.VOCABULARY_SIZE_SQL),
    ("assemble_files", text_jobs.ASSEMBLE_FILES_SQL),
    ("max_word_job", text_jobs.MAX_WORD_SQL),
    ("top_k_words_job", text_jobs.TOP_K_WORDS_SQL),
    ("count_file_lines", text_jobs.COUNT_FILE_LINES_SQL),
    ("ngrams", text_jobs.NGRAMS_SQL),
    ("ngram_count_job", text_jobs.NGRAM_COUNT_SQL),
    ("ngram_count_drop_last", text_jobs.NGRAM_COUNT_DROP_LAST_SQL),
    ("ngram_top_k", text_jobs.NGRAM_TOP_K_SQL),
    ("trigram_count", text_jobs.TRIGRAM_COUNT_SQL),
    ("word_count_by_hour", text_jobs.WORD_COUNT_BY_HOUR_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_text_jobs_match_duckdb_sql(spark, sf001, odd_dir, name, sql):
    for data_dir in (sf001, odd_dir):
        assert_same(getattr(text_jobs, name)(spark, data_dir), data_dir, sql)


def test_assemble_files_across_chunks(spark):
    # Made-up file with gaps, a copy, a trailing CR, tabs and an empty line.
    rows = [("f", 5, "five\r"), ("f", 1, "one\tone"), ("f", 2, ""), ("f", 9, " nine "), ("f", 1, "one\tone"),
            ("g", 3, "only")]
    df = text.distinct_lines(spark.createDataFrame(rows, fixtures.LINES_SCHEMA))
    got = {r["file_path"]: (r["n_lines"], r["text"]) for r in text.assemble_files(df, chunk_lines=2).collect()}
    assert got == {"f": (4, "one\tone\n\nfive\r\n nine "), "g": (1, "only")}


def test_max_word_is_top_one(spark, sf001):
    c = text_jobs.word_count(spark, sf001)
    top1 = text.top_k_words(c, 1).select("word", "cnt").collect()
    assert top1 == text.max_word(c).collect()


def test_line_counts_hold_one_line_at_a_time(spark):
    rows = [("a", 1, "b a b  c b a"), ("a", 2, " "), ("b", 1, "x"), ("b", 2, None)]
    found = text.line_term_counts(spark.createDataFrame(rows, "file_path string, line_no long, line string"))
    assert sorted(tuple(r) for r in found.collect()) == [("a", 1, "a", 2), ("a", 1, "b", 3), ("a", 1, "c", 1), ("b", 1, "x", 1)]
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [text.next_word_model, lambda pairs: text.collocations(pairs, 3)])
def test_values_of_words_are_not_copied_for_joins(spark, job):
    pairs = spark.createDataFrame([("a b", 3), ("a c", 1), ("b c", 2)], "ngram string, cnt bigint")
    assert "explode([0,1,2" not in job(pairs)._jdf.queryExecution().executedPlan().toString()


def test_keywords_copy_no_values_of_words(spark):
    lines = spark.createDataFrame([("f", 1, "a b c"), ("g", 1, "c d")], fixtures.LINES_SCHEMA)
    assert "explode([0,1,2" not in text.file_keywords(lines, 2)._jdf.queryExecution().executedPlan().toString()


def test_tasks_for_words_of_files_grow_with_the_table(spark, scratch_dir):
    rows = [("f", 1, "a b a"), ("f", 5000, "b"), ("f", 5000, "b"), ("g", 2, "a"), ("g", 3, "a a")]
    spark.createDataFrame(rows, fixtures.LINES_SCHEMA).repartition(3).write.parquet(f"{scratch_dir}/text_lines.parquet")
    table = spark.read.parquet(f"{scratch_dir}/text_lines.parquet")
    assert text.shuffle_tasks(table) == 8 * table.rdd.getNumPartitions()
    counts = text.word_count_by_file(table, 19)
    assert {tuple(r) for r in counts.collect()} == {("f", "a", 2), ("f", "b", 2), ("g", "a", 3)}
    index = text.inverted_index(table, 19)
    assert {(r[0], r[1], r[2], tuple(r[3])) for r in index.collect()} == {
        ("a", "f", 2, (1,)), ("b", "f", 2, (1, 5000)), ("a", "g", 3, (2, 3))}
    for found in (counts, index):
        assert found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count(", 19), REPARTITION_BY_NUM") == 2


def test_tasks_for_top_words_of_files_grow_with_the_table(spark, scratch_dir):
    rows = [("f", 1, "a b a"), ("f", 2, "b c a"), ("g", 2, "a")]
    lines = spark.createDataFrame(rows, fixtures.LINES_SCHEMA).withColumn("ingested_at", F.lit("2024-01-01").cast("timestamp"))
    lines.write.parquet(f"{scratch_dir}/text_lines.parquet")
    found = text_jobs.top_k_words_by_file(spark, scratch_dir, 2)
    assert {tuple(r) for r in found.collect()} == {("f", 1, "a", 3), ("f", 2, "b", 2), ("g", 1, "a", 1)}
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()


def test_tasks_grow_with_the_text_though_one_task_reads_it(spark, scratch_dir):
    long_line = F.repeat(F.lit("a "), text.TASK_BYTES // 20)
    lines = spark.range(0, 90, 1, 1).select(F.lit("f").alias("file_path"), F.col("id").alias("line_no"), long_line.alias("line"))
    lines.write.parquet(f"{scratch_dir}/lines.parquet")
    table = spark.read.parquet(f"{scratch_dir}/lines.parquet")
    assert table.rdd.getNumPartitions() == 1 and text.shuffle_tasks(table) == 9


def test_only_large_files_are_ranked_in_parts(spark):
    rows = [("large", i, f"w{i} w{i % 7} w{i % 3}") for i in range(100)] + [(f"small{i}", 1, "b a b c") for i in range(5)]
    lines = spark.createDataFrame(rows + rows[:9], fixtures.LINES_SCHEMA)
    counts = text.word_count_by_file_part(lines, 6, part_bytes=100)
    parts = {r.file_path: r.n for r in counts.groupBy("file_path").agg(F.count_distinct("part").alias("n")).collect()}
    assert parts.pop("large") > 5 and set(parts.values()) == {1}
    assert {tuple(r) for r in counts.drop("part").collect()} == {tuple(r) for r in text.word_count_by_file(lines).collect()}
    found = {tuple(r) for r in text.top_k_words_by_file(counts, 2).collect()}
    assert found == {("large", 1, "w0", 50), ("large", 2, "w1", 49)} | {
        (f"small{i}", rank, word, cnt) for i in range(5) for rank, word, cnt in [(1, "b", 2), (2, "a", 1)]}
