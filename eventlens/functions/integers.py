"""Strict integer text checks and casts.

``try_cast(' 1' AS INT)`` succeeds because Spark trims white space, so a
strict check needs a pattern as well: an optional sign and ASCII digits only,
then a range check through the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(text: Column | str) -> Column:
    """The 32-bit integer written in ``text``, or null."""
    c = _col(text)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("int"))


def strict_bigint(text: Column | str) -> Column:
    """The 64-bit integer written in ``text``, or null."""
    c = _col(text)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("bigint"))


def is_int32(text: Column | str) -> Column:
    """True when ``text`` is a sign-and-digits 32-bit integer (false for null)."""
    return F.coalesce(strict_int(text).isNotNull(), F.lit(False))
