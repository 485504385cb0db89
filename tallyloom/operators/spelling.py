"""Rare misspellings and the frequent words they most likely stand for.

Two words at most two edits apart have a common form after at most two characters are
deleted from each. So words are joined on the hashes of their shortened forms, and only
words that share one are compared. Long words have too many shortened forms; of the
three parts of a long word, two edits leave one intact, at most two places away, and
such words are joined on their parts.

A word has up to some 200 shortened forms, which the planner does not foresee. So joins
with tables that are unfolded here shuffle both sides; broadcast, such a table would
have to fit the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import salted_join
from tallyloom.session import saved

EDITS = 2
LEAST_LENGTH = 6  # code points of a word that may be a misspelling
TIMES = 10  # how much more often its correction occurs
LONG = 20  # code points of a correction that is found by its parts


def _shortened(word: Column) -> Column:
    """Hashes of a word and its forms with one or two characters deleted, not shorter than any match."""

    def without(text: Column, i: Column) -> Column:
        return F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))

    size = F.length(word)
    one = F.transform(F.sequence(F.lit(1), size), lambda i: without(word, i))
    two = F.flatten(F.transform(F.sequence(F.lit(1), size - 1), lambda i: F.transform(
        F.sequence(i, size - 1), lambda j: without(without(word, i), j))))
    forms = F.filter(F.concat(F.array(word), one, two), lambda f: F.length(f) >= LEAST_LENGTH - EDITS)
    return F.array_distinct(F.transform(forms, lambda f: F.xxhash64(f)))


def _parts(word: Column, size: Column, moves: range) -> Column:
    """Hashes of the three parts that a word of ``size`` has, read from ``word`` with each shift in ``moves``."""
    found = []
    for k in range(3):
        start, end = F.floor(size * k / 3), F.floor(size * (k + 1) / 3)
        for shift in moves:
            part = F.substring(word, (start + 1 + shift).cast("int"), (end - start).cast("int"))
            found.append(F.xxhash64(size, F.lit(k), part))
    return F.array(*found)


def corrections(counts: DataFrame) -> DataFrame:
    """The nearest much more frequent word of each word that has one: word, correction.

    ``counts`` has one row per word: word, cnt. Words under six code points have none. Of
    equally near words the more frequent is taken, then the smaller one.
    """
    word, size = F.col("word"), F.length("word")
    known = counts.where((F.col("cnt") >= TIMES) & (size >= LEAST_LENGTH - EDITS))
    asking = counts.where(size >= LEAST_LENGTH)
    by_form = known.where(size <= LONG).select(F.explode(_shortened(word)).alias("key"), "word", "cnt")
    by_part = known.where(size > LONG).select(F.explode(_parts(word, size, range(1))).alias("key"), "word", "cnt")
    ask_form = asking.where(size <= LONG + EDITS).select(F.explode(_shortened(word)).alias("key"), "word", "cnt")
    lengths = F.filter(F.transform(F.sequence(F.lit(-EDITS), F.lit(EDITS)), lambda d: size + d), lambda n: n > LONG)
    near = asking.where(size + EDITS > LONG).select("word", "cnt", F.explode(lengths).alias("size"))
    ask_part = near.select(F.explode(_parts(word, F.col("size"), range(-EDITS, EDITS + 1))).alias("key"), "word", "cnt")

    def matched(asked: DataFrame, listed: DataFrame) -> DataFrame:
        listed = listed.select("key", F.col("word").alias("to"), F.col("cnt").alias("often")).hint("merge")
        pairs = asked.join(listed, "key").where(F.col("often") >= TIMES * F.col("cnt"))
        return pairs.select("word", "to", "often", F.levenshtein("word", "to", EDITS).alias("edits")).where("edits >= 0")

    pairs = matched(ask_form, by_form).unionByName(matched(ask_part, by_part))
    best = F.min(F.struct("edits", (-F.col("often")).alias("seldom"), "to"))
    return pairs.groupBy("word").agg(best.alias("best")).select("word", F.col("best.to").alias("correction"))


def corrected_counts(counts: DataFrame) -> DataFrame:
    """Word counts with misspellings added to what they stand for: word, cnt, form, total.

    ``form`` is the last of the corrections that lead on from a word, or the word itself;
    ``total`` sums the counts of all words with that form.
    """
    counts = saved(counts.select("word", "cnt"), "word-counts")
    forms = saved(corrections(counts).withColumnRenamed("correction", "form"), "corrections")
    while True:  # each round doubles the corrections followed; every correction is ten times as frequent
        onward = forms.select(F.col("word").alias("form"), F.col("form").alias("next")).hint("merge")
        followed = saved(salted_join(forms, onward, ["form"], "left"), "corrections")
        forms = followed.select("word", F.coalesce("next", "form").alias("form"))
        if followed.where("next is not null").isEmpty():
            break
    named = counts.join(forms.hint("merge"), "word", "left").select("word", "cnt", F.coalesce("form", "word").alias("form"))
    totals = named.groupBy("form").agg(F.sum("cnt").alias("total")).hint("merge")
    return salted_join(named, totals, ["form"]).select("word", "cnt", "form", "total")
