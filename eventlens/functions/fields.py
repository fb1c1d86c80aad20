"""Splitting delimited log lines into positional fields.

Logs arrive as raw lines with a one-character separator, no header and no
quoting.  The separator is literal: ``|`` or ``.`` never act as regex symbols.
Trailing empty fields are kept, so ``a|b|`` has three fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Characters with a meaning in Java regular expressions.
REGEX_META = ".$|()[]{}^?*+\\"


def _quoted(sep: str) -> str:
    """The separator as a literal pattern.

    One character, bare or escaped with one backslash, takes the JVM's fast
    split path that needs no compiled pattern per row; longer separators are
    quoted.
    """
    if len(sep) == 1:
        return "\\" + sep if sep in REGEX_META else sep
    return "\\Q" + sep + "\\E"


def split_fields(line: Column | str, sep: str) -> Column:
    """Array of the fields of ``line`` split on the literal ``sep``."""
    col = F.col(line) if isinstance(line, str) else line
    return F.split(col, _quoted(sep), -1)


def field(parts: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, null when absent."""
    return F.get(parts, index)


def pick_fields(line: Column | str, sep: str, positions: dict[str, int]) -> list[Column]:
    """Named columns for the fields at ``positions`` of a delimited line."""
    parts = split_fields(line, sep)
    return [field(parts, idx).alias(name) for name, idx in positions.items()]


def parse_split(df: DataFrame, line: str, sep: str, build, keep: list[str]) -> DataFrame:
    """``keep`` plus the columns of the struct ``build(parts)``, splitting once.

    The first projection splits each line into an array column; the second
    derives every field from that column.  Spark keeps the two projections
    apart because merging them would repeat the split, so each line is split
    a single time and all derived expressions stay in generated code.
    """
    parts = df.select(*keep, split_fields(line, sep).alias("_parts"))
    return (parts.select(*keep, build(F.col("_parts")).alias("_r"))
            .select(*keep, "_r.*"))


def rows_where(df: DataFrame, flag: str) -> DataFrame:
    """Rows of ``df`` whose boolean column ``flag`` is true, without ``flag``.

    A plain filter on a derived flag is pushed below the projections that
    derive it, so the split, pattern checks and time parsing would run once
    for the filter and again for the output.  Exploding a one-row array (or
    nothing when the flag is false) keeps rows without a filter node, so
    every derived column is computed a single time.
    """
    cols = [c for c in df.columns if c != flag]
    keep = F.when(F.col(flag), F.array(F.struct(*[F.col(c) for c in cols])))
    return df.select(F.explode(keep).alias("_row")).select("_row.*")
