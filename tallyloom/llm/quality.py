"""Quality rules: one table of thresholds, compiled into one projection.

Each rule names a measure of a text and the range it must lie in. Measures and
verdicts are plain SQL expressions, so documents are judged where they are read.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.sources.tables import read_table

SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# Very frequent words of English, German, French and Spanish prose.
STOP_WORDS = (
    "the of and to in is that for was with on as at by from this be are it "
    "der die das und den von zu mit ist auf ein eine des dem im für als sich nicht auch "
    "le la les de des et en un une du est que dans pour qui sur pas par au ce "
    "el los las y del se con una por su para al lo no como más o"
).split()


class Rule(NamedTuple):
    """A measure and the smallest and largest value of texts to keep; None is open."""

    measure: str
    least: float | None
    most: float | None


RULES = (
    Rule("mean_word_length", 2, 14),  # code points per word
    Rule("symbol_ratio", None, 0.25),  # symbols per word
    Rule("stop_word_ratio", 0.02, None),  # lower-case stop words per word
    Rule("dup_line_ratio", None, 0.5),  # repeated lines per line with words
    Rule("shouted_ratio", None, 0.5),  # words ending in "!!" or "??"
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also inside array functions."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeat_words(words: Column, window: int) -> Column:
    """Words covered by windows of ``window`` words that occur twice or more."""

    def covered(keys: Column) -> Column:
        # Sorted by key, equal windows are neighbours; their places then count at most
        # a whole window each, less where the next one overlaps.
        pairs = F.sort_array(F.transform(keys, lambda key, i: F.struct(key.alias("k"), i.alias("i"))))
        places = _let(
            pairs,
            lambda s: F.filter(
                s,
                lambda x, i: (F.get(s, i + 1)["k"].eqNullSafe(x["k"])) | (F.get(s, i - 1)["k"].eqNullSafe(x["k"])),
            ),
        )
        places = F.sort_array(F.transform(places, lambda x: x["i"]))
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            places,
            start,
            lambda acc, i: F.struct(
                (acc["n"] + i + window - F.greatest(acc["end"], i)).alias("n"), (i + window).alias("end")
            ),
            lambda acc: acc["n"],
        )

    def count(words: Column) -> Column:
        keys = F.transform(
            F.sequence(F.lit(1), F.size(words) - window + 1), lambda i: F.xxhash64(F.slice(words, i, window))
        )
        return _let(
            keys,
            lambda k: F.when(F.size(F.array_distinct(k)) < F.size(k), covered(k)).otherwise(F.lit(0).cast("long")),
        )

    return F.when(F.size(words) >= window, _let(words, count)).otherwise(F.lit(0).cast("long"))


def measures(text_col: str = "text") -> Column:
    """A struct of the counts that rules build on.

    Null texts count as empty. Equality of word windows is that of 64-bit hashes.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            _repeat_words(words, REPEAT_WINDOW).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.size(F.filter(words, lambda w: w.endswith("!!") | w.endswith("??"))).cast("long").alias("n_shouted"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))

    def line_counts(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )

    # Splitting at runs of white space leaves empty strings at the ends only.
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    return F.struct(
        _let(words, counts).alias("words"),
        _let(lines, line_counts).alias("lines"),
        F.length(F.regexp_replace(text, f"[{SPACE}]+", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, f"[{SYMBOLS}]+", ""))).cast("long").alias("n_symbols"),
    )


def _ratios(q: Column) -> dict[str, Column]:
    words, lines = q["words"], q["lines"]
    per_word = lambda n: n / F.greatest(words["n_words"], F.lit(1))
    return {
        "mean_word_length": per_word(q["word_chars"]),
        "symbol_ratio": per_word(q["n_symbols"]),
        "stop_word_ratio": per_word(words["n_stop_words"]),
        "shouted_ratio": per_word(words["n_shouted"]),
        "dup_line_ratio": lines["n_dup_lines"] / F.greatest(lines["n_lines"], F.lit(1)),
    }


def base_failed(q: Column) -> Column:
    """Too short, or more than 30 % of the words in repeated passages."""
    words = q["words"]
    return (words["n_words"] < 20) | (100 * words["n_repeat_words"] > 30 * words["n_words"])


def broken_rules(q: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the measures that lie outside their range, as an array."""
    ratios = _ratios(q)
    broken = []
    for rule in rules:
        value, bad = ratios[rule.measure], F.lit(False)
        if rule.least is not None:
            bad = bad | (value < rule.least)
        if rule.most is not None:
            bad = bad | (value > rule.most)
        broken.append(F.when(bad, F.lit(rule.measure)))
    return F.array_compact(F.array(*broken))


def judge(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``quality`` (counts), ``base_failed``, ``broken`` and ``kept``.

    Columns of ``docs`` with these names are replaced. Every row is judged alone:
    null and empty texts fail, repeated rows get the same verdict.
    """

    def verdict(q: Column) -> Column:
        failed, broken = base_failed(q), broken_rules(q, rules)
        kept = ~failed & (F.size(broken) == 0)
        parts = [q[c].alias(c) for c in ("words", "lines", "word_chars", "n_symbols")]
        return F.struct(*parts, failed.alias("base_failed"), broken.alias("broken"), kept.alias("kept"))

    # One expression holds counts and verdict, so a filter on ``kept`` counts only once.
    judged = docs.withColumn("quality", _let(measures(text_col), verdict))
    return judged.withColumns({c: F.col(f"quality.{c}") for c in ("base_failed", "broken", "kept")})


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = judge(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id",
        "quality.words.n_words",
        "quality.word_chars",
        "quality.n_symbols",
        "quality.lines.n_dup_lines",
        "quality.words.n_repeat_words",
        "base_failed",
        "kept",
        "broken",
    )
