"""Expressions for saved ``key TAB count`` lines.

A line is valid when it holds a tab, the text before its last tab (the key) is not
empty, and the text after the last tab is one or more ASCII digits whose value fits
a signed 64-bit integer. Signs, spaces, carriage returns, decimal points, letters and
non-ASCII digits all make a line invalid. The key is kept exactly, inner tabs included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression of a well-formed line: a non-empty key, a tab, ASCII digits to the end.
WELL_FORMED_COUNT_LINE = "(?s)^.+\\t[0-9]+\\z"


def count_text(line: Column) -> Column:
    """The text after the last tab."""
    return F.substring_index(line, "\t", -1)


def count_key(line: Column) -> Column:
    """The text before the last tab."""
    return F.substring(line, F.lit(1), F.length(line) - F.length(count_text(line)) - 1)


def count_value(line: Column) -> Column:
    """The count as a bigint, or null when the digits overflow 64 bits."""
    return count_text(line).try_cast("bigint")


def is_valid_count_line(line: Column) -> Column:
    """True for a well-formed line whose count fits a bigint; false otherwise."""
    return F.coalesce(line.rlike(WELL_FORMED_COUNT_LINE) & count_value(line).isNotNull(), F.lit(False))
