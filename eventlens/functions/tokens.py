"""Splitting text into tokens on single spaces.

The rule is that of Java's ``String.split(" ")``, which the word counts are
defined by: only U+0020 separates; empty tokens from a leading space or from
adjacent spaces are kept; empty tokens at the end are dropped; an empty text
gives one empty token and a text of only spaces gives none.  Tabs and U+3000
are part of tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text`` (null text gives null)."""
    c = _col(text)
    stripped = F.rtrim(c)
    only_spaces = (F.length(c) > 0) & (F.length(stripped) == 0)
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(stripped, " ", -1))


def token_count(text: Column | str) -> Column:
    """Number of tokens of ``text``; 0 for null."""
    return F.coalesce(F.size(space_tokens(text)), F.lit(0)).cast("bigint")
