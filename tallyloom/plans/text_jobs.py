"""Text jobs over the ``text_lines`` table.

Every job counts each ``(file_path, line_no)`` line once, however often it was
delivered, and splits tokens on space, tab, LF, CR and form feed only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import passages, sequence, spelling, text
from tallyloom.operators.ranking import top_k
from tallyloom.session import fresh_path, saved
from tallyloom.sources import tables
from tallyloom.sources.text import read_lines, render_lines, saved_counts, write_counts, write_lines


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines of the corpus: file_path, line_no, line."""
    return text.distinct_lines(tables.text_lines(spark, data_dir))


def lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Numbered lines of plain text files (file_path, line_no, line), the same shape as
    the ``text_lines`` table, so every text operator also runs on raw files."""
    return read_lines(spark, path)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token with its place: file_path, line_no, pos, word."""
    return text.tokenize(corpus_lines(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus word counts (word, cnt) without writing anything."""
    return text.word_count(corpus_lines(spark, data_dir))


def word_count_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Count every distinct token and save the counts as sorted ``word TAB cnt`` files.

    Refuses to overwrite an existing ``out_path``. Returns the counts read back from
    the saved files: word, cnt.
    """
    out_path = out_path or fresh_path(spark, "word-counts")
    write_counts(word_count(spark, data_dir), out_path)
    return saved_counts(spark, out_path)


def count_file_lines(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The corpus word counts as raw ``word TAB cnt`` lines, saved sorted by word.

    Returns one ``line`` per distinct token, as written.
    """
    out_path = out_path or fresh_path(spark, "count-file")
    write_counts(word_count(spark, data_dir), out_path)
    return render_lines(saved_counts(spark, out_path), ["word", "cnt"]).select(F.col("value").alias("line"))


def word_count_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per UTC hour of ingestion, each distinct line once: window_start, word, cnt.

    The batch counterpart of the hourly streaming count; summed by word it is the
    corpus word count.
    """
    lines = tables.text_lines(spark, data_dir).select("file_path", "line_no", "line", "ingested_at")
    return text.word_count_by_hour(lines.distinct())


def line_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token within each line: file_path, line_no, word, cnt."""
    return text.line_term_counts(corpus_lines(spark, data_dir))


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token within each file: file_path, word, cnt."""
    lines = raw_lines(spark, data_dir)
    return text.word_count_by_file(lines, text.shuffle_tasks(lines))


def top_k_words_by_file(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each file's k most frequent tokens, ties by word: file_path, rank, word, cnt."""
    lines = raw_lines(spark, data_dir)
    return text.top_k_words_by_file(text.word_count_by_file_part(lines, text.shuffle_tasks(lines)), k)


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrences per length in code points: word_len, cnt."""
    return text.word_length_histogram(corpus_lines(spark, data_dir))


def tokens_per_line_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per number of tokens, blank lines as 0: n_tokens, n_lines."""
    return text.tokens_per_line_histogram(corpus_lines(spark, data_dir))


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus totals: files, lines, tokens, distinct_words."""
    return text.vocabulary_size(corpus_lines(spark, data_dir))


def assemble_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file rebuilt as one text from its lines: file_path, n_lines, text."""
    return text.assemble_files(corpus_lines(spark, data_dir))


def max_word_job(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """The most frequent token via a saved count table that is read back.

    Writes the full counts, reads them back, ranks them and writes one line
    ``- TAB word TAB cnt``. Returns word, cnt (no row for an empty corpus).
    """
    work_path = work_path or fresh_path(spark, "max-word")
    word_count(spark, data_dir).write.parquet(f"{work_path}/counts")
    best = text.max_word(spark.read.parquet(f"{work_path}/counts"))
    write_lines(best, f"{work_path}/max", fields=[F.lit("-"), "word", "cnt"])
    return best


def top_k_words_job(spark: SparkSession, data_dir: str, k: int = 10,
                    work_path: str | None = None) -> DataFrame:
    """The k most frequent tokens via a saved count table: rank, word, cnt.

    Writes the full counts, reads them back, ranks them and writes lines
    ``k TAB word TAB cnt`` (the leading field is the parameter k, as a routing key).
    """
    work_path = work_path or fresh_path(spark, "top-k-words")
    word_count(spark, data_dir).write.parquet(f"{work_path}/counts")
    ranked = text.top_k_words(spark.read.parquet(f"{work_path}/counts"), k)
    write_lines(ranked, f"{work_path}/top", sort_by=["rank"], fields=[F.lit(str(k)), "word", "cnt"])
    return ranked


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines as delivered, copies included: file_path, line_no, line."""
    return tables.text_lines(spark, data_dir).select("file_path", "line_no", "line")


def ngrams(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Every n-gram occurrence of every file: file_path, pos, ngram."""
    return sequence.ngrams(raw_lines(spark, data_dir), n)


def ngram_count(spark: SparkSession, data_dir: str, n: int = 2, drop_last: bool = False) -> DataFrame:
    """Occurrences of each n-gram across line breaks within files, without writing files: ngram, cnt."""
    return sequence.ngram_count(raw_lines(spark, data_dir), n, drop_last)


def ngram_count_job(spark: SparkSession, data_dir: str, n: int = 2, drop_last: bool = False,
                    out_path: str | None = None) -> DataFrame:
    """Count n-grams across line breaks within each file and save sorted ``ngram TAB cnt``.

    Returns ngram, cnt read back from the written files.
    """
    out_path = out_path or fresh_path(spark, "ngram-counts")
    write_counts(ngram_count(spark, data_dir, n, drop_last), out_path, key="ngram")
    return saved_counts(spark, out_path)


def ngram_count_drop_last(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """N-gram counts without the last n-gram of each file (the legacy off-by-one count)."""
    return ngram_count(spark, data_dir, n, drop_last=True)


def trigram_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every three-token sequence across line breaks within files: ngram, cnt."""
    return ngram_count(spark, data_dir, 3)


def ngram_top_k(spark: SparkSession, data_dir: str, n: int = 2, k: int = 10) -> DataFrame:
    """The k most frequent n-grams: rank, ngram, cnt."""
    counts = ngram_count(spark, data_dir, n)
    return top_k(counts, k, [F.desc("cnt"), F.asc("ngram")])


def file_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k tokens that best set each file apart: file_path, rank, word, cnt, n_files, score."""
    lines = raw_lines(spark, data_dir)
    return text.file_keywords(lines, k, text.shuffle_tasks(lines))


def word_collocations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k word pairs that stand together most beyond chance: rank, ngram, cnt, score."""
    return text.collocations(saved(ngram_count(spark, data_dir), "word-pairs"), k)


def next_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each word is to follow another: context, word, cnt, base, backoff, prob."""
    return text.next_word_model(saved(ngram_count(spark, data_dir), "word-pairs"))


def word_count_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts with rare misspellings added to frequent words: word, cnt, form, total."""
    return spelling.corrected_counts(word_count(spark, data_dir))


def copied_passages(spark: SparkSession, data_dir: str, min_tokens: int = 3) -> DataFrame:
    """Passages that stood earlier in the corpus, and where: file_path, pos, n_tokens,
    first_file, first_pos. Shows copied text, and what to drop so that one copy stays."""
    return passages.copied_passages(tables.text_lines(spark, data_dir), min_tokens)


def inverted_index(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Save in which files and lines each word stands, and read the index back.

    Columns word, file_path, cnt, line_nos. Filtering the result by ``word`` reads a small part of it.
    """
    out_path = out_path or fresh_path(spark, "word-index")
    lines = raw_lines(spark, data_dir)
    tasks = text.shuffle_tasks(lines)
    text.write_index(text.inverted_index(lines, tasks), out_path, tasks)
    return spark.read.parquet(out_path)


# DuckDB SQL stating the results for the text jobs, over a view ``text_lines``.
_DISTINCT_LINES_SQL = r"""
lines AS (SELECT DISTINCT ON (file_path, line_no) file_path, line_no, line FROM text_lines),
toks AS (SELECT file_path, line_no, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM lines),
occ AS (SELECT file_path, line_no, unnest(t) AS word, unnest(range(1, len(t) + 1)) AS pos FROM toks)
"""

WORD_COUNT_SQL = "WITH" + _DISTINCT_LINES_SQL + "SELECT word, count(*) AS cnt FROM occ GROUP BY word"

TOKENIZE_SQL = "WITH" + _DISTINCT_LINES_SQL + "SELECT file_path, line_no, CAST(pos AS INT) AS pos, word FROM occ"

LINE_TERM_COUNTS_SQL = "WITH" + _DISTINCT_LINES_SQL + (
    "SELECT file_path, line_no, word, count(*) AS cnt FROM occ GROUP BY file_path, line_no, word"
)

WORD_COUNT_BY_FILE_SQL = "WITH" + _DISTINCT_LINES_SQL + (
    "SELECT file_path, word, count(*) AS cnt FROM occ GROUP BY file_path, word"
)

TOP_K_WORDS_BY_FILE_SQL = "WITH" + _DISTINCT_LINES_SQL + """,
c AS (SELECT file_path, word, count(*) AS cnt FROM occ GROUP BY file_path, word),
r AS (SELECT file_path, CAST(row_number() OVER (PARTITION BY file_path ORDER BY cnt DESC, word) AS INT) AS rank,
             word, cnt FROM c)
SELECT * FROM r WHERE rank <= 3"""

WORD_LENGTH_HISTOGRAM_SQL = "WITH" + _DISTINCT_LINES_SQL + (
    "SELECT CAST(length(word) AS INT) AS word_len, count(*) AS cnt FROM occ GROUP BY 1"
)

TOKENS_PER_LINE_HISTOGRAM_SQL = "WITH" + _DISTINCT_LINES_SQL + (
    "SELECT CAST(len(t) AS BIGINT) AS n_tokens, count(*) AS n_lines FROM toks GROUP BY 1"
)

VOCABULARY_SIZE_SQL = "WITH" + _DISTINCT_LINES_SQL + """
SELECT (SELECT count(DISTINCT file_path) FROM lines) AS files,
       (SELECT count(*) FROM lines) AS lines,
       (SELECT count(*) FROM occ) AS tokens,
       (SELECT count(DISTINCT word) FROM occ) AS distinct_words"""

ASSEMBLE_FILES_SQL = "WITH" + _DISTINCT_LINES_SQL + """
SELECT file_path, count(*) AS n_lines, string_agg(line, chr(10) ORDER BY line_no) AS text
FROM lines GROUP BY file_path"""

TOP_K_WORDS_SQL = "WITH" + _DISTINCT_LINES_SQL + """,
c AS (SELECT word, count(*) AS cnt FROM occ GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INT) AS rank, word, cnt
FROM c ORDER BY cnt DESC, word LIMIT 10"""

MAX_WORD_SQL = "WITH" + _DISTINCT_LINES_SQL + """,
c AS (SELECT word, count(*) AS cnt FROM occ GROUP BY word)
SELECT word, cnt FROM c ORDER BY cnt DESC, word LIMIT 1"""

COUNT_FILE_LINES_SQL = "WITH" + _DISTINCT_LINES_SQL + """
SELECT word || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM occ GROUP BY word"""

# Bigrams by a window over each file's whole token sequence (a different formulation
# from the Spark job, which never orders a whole file).
_BIGRAMS_SQL = "WITH" + _DISTINCT_LINES_SQL + """,
seq AS (SELECT file_path, word,
               row_number() OVER (PARTITION BY file_path ORDER BY line_no, pos) AS pos,
               count(*) OVER (PARTITION BY file_path) AS file_tokens
        FROM occ),
grams AS (SELECT file_path, pos, file_tokens,
                 word || ' ' || lead(word) OVER (PARTITION BY file_path ORDER BY pos) AS ngram
          FROM seq)
"""

NGRAMS_SQL = _BIGRAMS_SQL + "SELECT file_path, pos, ngram FROM grams WHERE ngram IS NOT NULL"

NGRAM_COUNT_SQL = _BIGRAMS_SQL + "SELECT ngram, count(*) AS cnt FROM grams WHERE ngram IS NOT NULL GROUP BY ngram"

NGRAM_COUNT_DROP_LAST_SQL = _BIGRAMS_SQL + (
    "SELECT ngram, count(*) AS cnt FROM grams WHERE ngram IS NOT NULL AND pos < file_tokens - 1 GROUP BY ngram"
)

NGRAM_TOP_K_SQL = _BIGRAMS_SQL + """,
c AS (SELECT ngram, count(*) AS cnt FROM grams WHERE ngram IS NOT NULL GROUP BY ngram)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, ngram) AS INT) AS rank, ngram, cnt
FROM c ORDER BY cnt DESC, ngram LIMIT 10"""

TRIGRAM_COUNT_SQL = "WITH" + _DISTINCT_LINES_SQL + """,
seq AS (SELECT file_path, word,
               row_number() OVER (PARTITION BY file_path ORDER BY line_no, pos) AS pos FROM occ),
grams AS (SELECT word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w AS ngram
          FROM seq WINDOW w AS (PARTITION BY file_path ORDER BY pos))
SELECT ngram, count(*) AS cnt FROM grams WHERE ngram IS NOT NULL GROUP BY ngram"""

COPIED_PASSAGES_SQL = "WITH" + _DISTINCT_LINES_SQL + """,
seq AS (SELECT file_path, word,
               row_number() OVER (PARTITION BY file_path ORDER BY line_no, pos) AS pos FROM occ),
spans AS (SELECT file_path, pos, list(word) OVER (PARTITION BY file_path ORDER BY pos
                                                  ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS words FROM seq),
traced AS (SELECT file_path, pos, first_value(file_path) OVER w AS first_file, first_value(pos) OVER w AS first_pos
           FROM spans WHERE len(words) = 3 WINDOW w AS (PARTITION BY words ORDER BY file_path, pos)),
runs AS (SELECT *, pos - row_number() OVER (PARTITION BY file_path, first_file, pos - first_pos ORDER BY pos) AS run
         FROM traced WHERE file_path != first_file OR pos != first_pos)
SELECT file_path, min(pos) AS pos, count(*) + 2 AS n_tokens, first_file, min(first_pos) AS first_pos
FROM runs GROUP BY file_path, first_file, pos - first_pos, run"""

WORD_COUNT_BY_HOUR_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (file_path, line_no) file_path, line_no, line, ingested_at FROM text_lines),
occ AS (SELECT ingested_at, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM lines)
SELECT CAST(date_trunc('hour', ingested_at) AS TIMESTAMP) AS window_start, word, count(*) AS cnt
FROM occ GROUP BY 1, 2"""


FILE_KEYWORDS_SQL = "WITH" + _DISTINCT_LINES_SQL + """,
c AS (SELECT file_path, word, count(*) AS cnt FROM occ GROUP BY file_path, word),
s AS (SELECT *, count(*) OVER (PARTITION BY word) AS n_files FROM c),
t AS (SELECT *, cnt * ln((SELECT count(DISTINCT file_path) FROM lines) / n_files) AS score FROM s),
r AS (SELECT file_path, CAST(row_number() OVER (PARTITION BY file_path ORDER BY round(score, 6) DESC, word) AS INT) AS rank,
             word, cnt, n_files, score FROM t)
SELECT * FROM r WHERE rank <= 10"""

WORD_COLLOCATIONS_SQL = _BIGRAMS_SQL + """,
c AS (SELECT ngram, count(*)::DOUBLE AS o FROM grams WHERE ngram IS NOT NULL GROUP BY ngram),
m AS (SELECT ngram, o, sum(o) OVER (PARTITION BY split_part(ngram, ' ', 1)) AS a,
             sum(o) OVER (PARTITION BY split_part(ngram, ' ', 2)) AS b, sum(o) OVER () AS n FROM c),
s AS (SELECT ngram, o::BIGINT AS cnt, 2 * (o * ln(o * n / (a * b))
        + CASE WHEN a > o THEN (a - o) * ln((a - o) * n / (a * (n - b))) ELSE 0 END
        + CASE WHEN b > o THEN (b - o) * ln((b - o) * n / ((n - a) * b)) ELSE 0 END
        + CASE WHEN n - a - b + o > 0 THEN (n - a - b + o) * ln((n - a - b + o) * n / ((n - a) * (n - b))) ELSE 0 END) AS score
      FROM m WHERE o * n > a * b)
SELECT CAST(row_number() OVER (ORDER BY round(score, 4) DESC, ngram) AS INT) AS rank, ngram, cnt, score
FROM s ORDER BY rank LIMIT 10"""


NEXT_WORD_MODEL_SQL = _BIGRAMS_SQL + """,
c AS (SELECT split_part(ngram, ' ', 1) AS context, split_part(ngram, ' ', 2) AS word, count(*) AS cnt
      FROM grams WHERE ngram IS NOT NULL GROUP BY ngram),
d AS (SELECT coalesce(count(*) FILTER (cnt = 1) / nullif(count(*) FILTER (cnt = 1) + 2.0 * count(*) FILTER (cnt = 2), 0), 0)::DOUBLE AS d,
             count(*)::DOUBLE AS n FROM c),
m AS (SELECT c.*, d, count(*) OVER (PARTITION BY word) / n AS base, sum(cnt) OVER (PARTITION BY context)::DOUBLE AS total,
             d * count(*) OVER (PARTITION BY context) / sum(cnt) OVER (PARTITION BY context)::DOUBLE AS backoff FROM c, d)
SELECT context, word, cnt, base, backoff, (cnt - d) / total + backoff * base AS prob FROM m"""

INVERTED_INDEX_SQL = "WITH" + _DISTINCT_LINES_SQL + """
SELECT word, file_path, count(*) AS cnt, list(DISTINCT line_no ORDER BY line_no) AS line_nos FROM occ GROUP BY word, file_path"""
