"""Fill-in-the-middle training texts: documents whose middle part moves to the end.

A text is a row of units (characters, unless told otherwise). One match of the pattern
``(unit)*`` against the whole text keeps every repetition of its group, so the ends of
that group give the number of units and the places of both cuts at once.
"""

from __future__ import annotations

import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.llm.common import with_columns
from tallyloom.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CHARACTER = r"(?s:.)"
MOVED, SUFFIX_FIRST = 90, 20  # per cent of texts that are rearranged, and of these with the suffix first
FOUND = [
    T.StructField("n_units", T.LongType()),
    T.StructField("form", T.StringType()),
    T.StructField("prefix_chars", T.LongType()),
    T.StructField("middle_chars", T.LongType()),
    T.StructField("output", T.StringType()),
]


def rearranged(text: str, units: regex.Pattern, draws: tuple[int, int, int, int]) -> tuple:
    """One text as ``FOUND`` describes it. ``draws`` are four random numbers."""
    match = units.fullmatch(text)
    if match is None:
        raise ValueError("the unit pattern does not cover the whole text")
    ends = [0, *match.ends(1)]
    n = len(ends) - 1
    marked = any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or draws[2] % 100 >= MOVED:
        return n, "plain", None, None, text
    first, last = sorted((ends[draws[0] % (n + 1)], ends[draws[1] % (n + 1)]))
    before, middle, after = text[:first], text[first:last], text[last:]
    if draws[3] % 100 < SUFFIX_FIRST:
        return n, "spm", first, last - first, f"{SUFFIX}{after}{PREFIX}{before}{MIDDLE}{middle}"
    return n, "psm", first, last - first, f"{PREFIX}{before}{SUFFIX}{after}{MIDDLE}{middle}"


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = CHARACTER, seed: str = "1:"
) -> DataFrame:
    """``docs`` with ``n_units, form, prefix_chars, middle_chars`` and ``output`` in place of the text.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``, for
    texts left alone: empty and null ones, those with a mark in them, and a tenth of the
    others. Cuts and forms follow from ``seed`` and the id, so a rerun repeats them;
    repeated rows get equal results, and null ids count as an empty one. ``unit`` is a
    pattern without capturing groups. Columns named like new ones are replaced.
    """
    units = regex.compile(f"({unit})*")
    digest = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))), 256)
    drawn = "_drawn"
    while drawn in docs.columns:
        drawn += "_"

    def compute(texts, digests):
        numbers = [tuple(int(d[i : i + 8], 16) for i in (0, 8, 16, 24)) for d in digests]
        return [rearranged((text or b"").decode(), units, four) for text, four in zip(texts, numbers)]

    return with_columns(docs.withColumn(drawn, digest), [text_col, drawn], FOUND, compute, consume=True)


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text, from a rearranged one and its form."""
    parts = F.split(F.col(output), f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(F.col(output))
    )


def fill_in_middle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's rearranged text, and of the text restored from it."""
    made = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(), 256).alias("restored_sha256"),
    )
