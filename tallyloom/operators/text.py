"""Text statistics over a table of lines.

Input is a line table with ``file_path``, ``line_no`` and ``line``; several input rows
with the same ``(file_path, line_no)`` are copies of one line delivered more than
once, so every job starts from :func:`distinct_lines`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import tokens
from tallyloom.operators.ranking import top_k, top_k_per_group
from tallyloom.operators.sequence import CHUNK_LINES
from tallyloom.session import saved

LINE_KEY = ["file_path", "line_no"]
# Bytes of text whose tokens one task counts.
TASK_BYTES = 4 << 20
# Bytes of text in a part of a large file. Small parts even out over the tasks.
PART_BYTES = 1 << 20


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_path, line_no)``: file_path, line_no, line.

    Rows with the same key are copies of one line, so a hash de-duplication over
    the three columns is exact and needs no sort. The rows are hash-partitioned on
    the line key alone, so jobs that group by line (per-line token counts) find
    their input already clustered and shuffle nothing more.
    """
    return lines.select("file_path", "line_no", "line").repartition("file_path", "line_no").distinct()


def shuffle_tasks(table: DataFrame) -> int:
    """Tasks for shuffles of the tokens of a stored table of lines.

    Eight for each task that reads it, and one for every ``TASK_BYTES`` of text at least: a
    larger table may be read by no more tasks, and the tokens that one task holds must not grow.
    """
    size = table.agg(F.sum(F.octet_length("line"))).first()[0] or 0
    return max(8 * table.rdd.getNumPartitions(), math.ceil(size / TASK_BYTES))


def _spread(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def _chunk_words(lines: DataFrame, tasks: int | None) -> DataFrame:
    """Every token of the distinct lines: file_path, _chunk, line_no, word.

    Neighbouring lines of a file are in one task, where their equal words can be combined.
    """
    chunk = F.floor(F.col("line_no") / F.lit(CHUNK_LINES)).alias("_chunk")
    held = _spread(lines.select("file_path", chunk, "line_no", "line"), tasks, "file_path", "_chunk").distinct()
    return held.select("file_path", "_chunk", "line_no", F.explode(tokens("line")).alias("word"))


def tokenize(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: file_path, line_no, pos (1-based), word."""
    return lines.select(
        "file_path", "line_no", F.posexplode(tokens("line")).alias("pos0", "word")
    ).select("file_path", "line_no", (F.col("pos0") + 1).cast("int").alias("pos"), "word")


def words(lines: DataFrame) -> DataFrame:
    """The bare token stream: one ``word`` row per occurrence."""
    return lines.select(F.explode(tokens("line")).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each distinct token: word, cnt.

    Partial counts are formed in each task before the shuffle, so a very frequent
    token costs one row per task, not one per occurrence.
    """
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def line_term_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each token within each line: file_path, line_no, word, cnt.

    ``lines`` has one row per line. Summed over lines by word this is :func:`word_count`.
    Equal tokens are neighbours once a line's tokens are sorted, so each line is counted
    by itself and no task holds the tokens of many lines.
    """
    words = F.col("words")
    starts = F.filter(
        F.sequence(F.lit(0), F.size(words) - 1), lambda i: (i == 0) | (F.get(words, i) != F.get(words, i - 1))
    )

    def counted(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get("starts", k + 1), F.size(words))
        return F.struct(F.get(words, start).alias("word"), (end - start).cast("bigint").alias("cnt"))

    return (
        lines.select("file_path", "line_no", F.sort_array(tokens("line")).alias("words"))
        .where(F.size(words) > 0)
        .select("file_path", "line_no", "words", starts.alias("starts"))
        .select("file_path", "line_no", F.inline(F.transform("starts", counted)))
    )


def word_count_by_hour(lines: DataFrame) -> DataFrame:
    """Occurrences of each token per UTC hour of ingestion: window_start, word, cnt.

    ``lines`` needs ``ingested_at``; each line counts in the hour that holds it.
    """
    return (
        lines.select(F.window("ingested_at", "1 hour").start.alias("window_start"),
                     F.explode(tokens("line")).alias("word"))
        .groupBy("window_start", "word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def _chunk_counts(lines: DataFrame, tasks: int | None) -> DataFrame:
    """Occurrences of each token within neighbouring lines of a file: file_path, word, cnt."""
    words = _chunk_words(lines, tasks)
    return words.groupBy("file_path", "_chunk", "word").agg(F.count(F.lit(1)).alias("cnt")).drop("_chunk")


def word_count_by_file(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Occurrences of each token within each file: file_path, word, cnt.

    Copies of a line count once. ``tasks``: see :func:`shuffle_tasks`.
    """
    counts = _spread(_chunk_counts(lines, tasks), tasks, "file_path", "word")
    return counts.groupBy("file_path", "word").agg(F.sum("cnt").alias("cnt"))


def word_count_by_file_part(lines: DataFrame, tasks: int | None = None, part_bytes: int = PART_BYTES) -> DataFrame:
    """:func:`word_count_by_file` with the tokens of a part in one task: part, file_path, word, cnt.

    A file is one part, unless it has more than ``part_bytes`` of text: the distinct tokens
    of such a file are dealt over as many parts as its size asks for. ``part`` is a hash of
    the file and the part's number, as numbers sort faster than paths with equal starts.
    """
    sizes = lines.groupBy("file_path").agg(F.ceil(F.sum(F.octet_length("line")) / part_bytes).alias("parts"))
    # One row at most for every part_bytes of the table.
    large = F.broadcast(sizes.where("parts > 1"))
    number = F.coalesce(F.pmod(F.xxhash64("word"), "parts"), F.lit(0))
    part = F.xxhash64("file_path", number).alias("part")
    counts = _chunk_counts(lines, tasks).join(large, "file_path", "left").select(part, "file_path", "word", "cnt")
    return _spread(counts, tasks, "part").groupBy("part", "file_path", "word").agg(F.sum("cnt").alias("cnt"))


def top_k_words(counts: DataFrame, k: int) -> DataFrame:
    """The k most frequent words: rank, word, cnt; ties go to the smaller word."""
    return top_k(counts.select("word", "cnt"), k, [F.desc("cnt"), F.asc("word")])


def max_word(counts: DataFrame) -> DataFrame:
    """The single most frequent word: word, cnt. No row for empty input."""
    return top_k_words(counts, 1).select("word", "cnt")


def top_k_words_by_file(file_counts: DataFrame, k: int) -> DataFrame:
    """Each file's k most frequent tokens: file_path, rank, word, cnt.

    Counts by part (:func:`word_count_by_file_part`) are ranked within the parts first, so
    that only k tokens of each part are sent on.
    """
    order = [F.desc("cnt"), F.asc("word")]
    if "part" in file_counts.columns:
        file_counts = top_k_per_group(file_counts, ["part", "file_path"], k, order)
    return top_k_per_group(file_counts.select("file_path", "word", "cnt"), ["file_path"], k, order)


def word_length_histogram(lines: DataFrame) -> DataFrame:
    """Token occurrences per token length in code points: word_len, cnt."""
    return (
        words(lines)
        .groupBy(F.length("word").cast("int").alias("word_len"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def tokens_per_line_histogram(lines: DataFrame) -> DataFrame:
    """Lines per number of tokens held: n_tokens, n_lines (0 for blank lines)."""
    return (
        lines.groupBy(F.size(tokens("line")).cast("bigint").alias("n_tokens"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def vocabulary_size(lines: DataFrame) -> DataFrame:
    """Corpus totals in one row: files, lines, tokens, distinct_words."""
    exploded = lines.select(
        "file_path", F.posexplode_outer(tokens("line")).alias("pos", "word")
    )
    return exploded.agg(
        F.count_distinct("file_path").alias("files"),
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("lines"),
        F.count("word").alias("tokens"),
        F.count_distinct("word").alias("distinct_words"),
    )


def assemble_files(lines: DataFrame, chunk_lines: int = 1 << 12) -> DataFrame:
    """Each file as one text value: file_path, n_lines, text.

    Lines are joined by a single LF in ascending ``line_no``, byte for byte, without
    a trailing LF. Lines are first joined within chunks of ``chunk_lines`` line
    numbers, so no task sorts more than one chunk's lines; only the final
    concatenation of a file's chunk texts sees the whole file, which the result
    row has to hold anyway (a row is limited to about 2 GB).
    """
    chunked = lines.withColumn("_chunk", F.floor(F.col("line_no") / F.lit(chunk_lines)))
    chunks = chunked.groupBy("file_path", "_chunk").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]),
            "\n",
        ).alias("part"),
    )
    return chunks.groupBy("file_path").agg(
        F.sum("n").cast("bigint").alias("n_lines"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_chunk", "part"))), lambda x: x["part"]),
            "\n",
        ).alias("text"),
    )


def file_keywords(lines: DataFrame, k: int, tasks: int | None = None) -> DataFrame:
    """Tokens that set each file apart: file_path, rank, word, cnt, n_files, score.

    A token's score is its count in the file times the logarithm of all files over those
    that contain it. Scores equal to 6 decimals go to the smaller word. Copies of a line
    count once. ``tasks``: see :func:`shuffle_tasks`.
    """
    files = lines.agg(F.count_distinct("file_path")).first()[0]
    counts = saved(word_count_by_file(lines, tasks), "file-words")
    spread = saved(counts.groupBy("word").agg(F.count("*").alias("n_files")), "word-files")
    score = F.col("cnt") * F.log(F.lit(float(files)) / F.col("n_files"))
    scored = counts.join(spread, "word").select("file_path", "word", "cnt", "n_files", score.alias("score"))
    return top_k_per_group(scored, ["file_path"], k, [F.round("score", 6).desc(), F.asc("word")])


def collocations(pairs: DataFrame, k: int) -> DataFrame:
    """Word pairs more frequent than chance explains: rank, ngram, cnt, score.

    ``pairs`` has counted 2-grams (ngram, cnt). The score is the log-likelihood ratio of
    the pair's words standing together against each standing anywhere. Scores equal to 4
    decimals go to the smaller pair.
    """
    total = float(pairs.agg(F.sum("cnt")).first()[0] or 0)
    words = F.split("ngram", " ")
    pairs = pairs.select("cnt", words[0].alias("first"), words[1].alias("second"))
    as_first = pairs.groupBy("first").agg(F.sum("cnt").cast("double").alias("a"))
    as_second = pairs.groupBy("second").agg(F.sum("cnt").cast("double").alias("b"))
    both = pairs.join(saved(as_first, "first-words"), "first").join(saved(as_second, "second-words"), "second").where(F.col("cnt") * total > F.col("a") * F.col("b"))
    cnt, a, b = F.col("cnt"), F.col("a"), F.col("b")
    cells = [(cnt, a * b), (a - cnt, a * (total - b)), (b - cnt, (total - a) * b), (total - a - b + cnt, (total - a) * (total - b))]
    terms = [F.when(seen > 0, seen * F.log(seen * total / expected)).otherwise(0.0) for seen, expected in cells]
    scored = both.select(F.concat_ws(" ", "first", "second").alias("ngram"), "cnt", (2 * sum(terms, F.lit(0.0))).alias("score"))
    return top_k(scored, k, [F.round("score", 4).desc(), F.asc("ngram")])


def next_word_model(pairs: DataFrame) -> DataFrame:
    """How likely each word is to follow another: context, word, cnt, base, backoff, prob.

    ``pairs`` has counted 2-grams (ngram, cnt); read it from a saved table, as it is used
    several times. Every count gives up a discount (interpolated Kneser-Ney smoothing),
    which a context's ``backoff`` hands to all words by their ``base``, the share of
    distinct pairs that they end. An unseen pair has the probability backoff * base.
    """
    words = F.split("ngram", " ")
    pairs = pairs.select(words[0].alias("context"), words[1].alias("word"), "cnt")
    once, twice, distinct = pairs.agg(F.count_if(F.col("cnt") == 1), F.count_if(F.col("cnt") == 2), F.count("*")).first()
    discount = once / (once + 2 * twice) if once else 0.0
    contexts = pairs.groupBy("context").agg(F.sum("cnt").alias("total"), F.count("*").alias("followers"))
    contexts = contexts.select("context", "total", (discount * F.col("followers") / F.col("total")).alias("backoff"))
    bases = pairs.groupBy("word").agg((F.count("*") / F.lit(float(distinct or 1))).alias("base"))
    prob = (F.col("cnt") - discount) / F.col("total") + F.col("backoff") * F.col("base")
    both = pairs.join(saved(contexts, "contexts"), "context").join(saved(bases, "bases"), "word")
    return both.select("context", "word", "cnt", "base", "backoff", prob.alias("prob"))


def inverted_index(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Where each word stands: word, file_path, cnt, and line_nos, each line once, ascending.

    Copies of a line count once. Lists are made for neighbouring lines first. A list is as
    long as the word has lines in the file, which one row has to hold. ``tasks``: see
    :func:`shuffle_tasks`.
    """
    parts = _chunk_words(lines, tasks).groupBy("file_path", "_chunk", "word").agg(
        F.count(F.lit(1)).alias("cnt"), F.array_sort(F.collect_set("line_no")).alias("line_nos"))
    ordered = F.array_sort(F.collect_list(F.struct("_chunk", "line_nos")))
    return _spread(parts, tasks, "word", "file_path").groupBy("word", "file_path").agg(
        F.sum("cnt").alias("cnt"), F.flatten(ordered["line_nos"]).alias("line_nos"))


def write_index(index: DataFrame, path: str, tasks: int | None = None) -> None:
    """Save an index in order of its words, so that a filter on ``word`` skips all but a few blocks."""
    keys = ["word", "file_path"]
    ranges = index.repartitionByRange(tasks, *keys) if tasks else index.repartitionByRange(*keys)
    ranges.sortWithinPartitions(*keys).write.parquet(path)
