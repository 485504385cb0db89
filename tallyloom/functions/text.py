"""Tokenizing expressions.

A token is a maximal run of characters other than the five separators below, the
default delimiter set of a classic whitespace string tokenizer. Vertical tab,
no-break space and every other character belong to tokens. Nothing is lower-cased,
trimmed or normalised, and an empty or separator-only text has no tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, line feed, carriage return, form feed.
SEPARATORS = " \t\n\r\f"
# Java regular expression for one token: a run of non-separator characters.
TOKEN_PATTERN = "[^ \\t\\n\\r\\f]+"
# Java regular expression for a run of separators.
SEPARATOR_RUN_PATTERN = "[ \\t\\n\\r\\f]+"


def tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text`` in order; null text gives null."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)


def join_tokens(arr: Column) -> Column:
    """Tokens joined by one space, the text form of an n-gram."""
    return F.array_join(arr, " ")
