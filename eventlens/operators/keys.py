"""Composite keys: pack several columns into one key column and back.

A struct key keeps every part's type and survives parts that contain the
separator; a joined text key (``a_b``) suits stores that only take strings,
such as key/value stores, and is unpacked by splitting on the separator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.fields import split_fields


def with_struct_key(df: DataFrame, columns: Sequence[str], key: str = "key") -> DataFrame:
    """Adds ``key`` = struct of ``columns``."""
    return df.withColumn(key, F.struct(*columns))


def unpack_struct_key(df: DataFrame, key: str = "key") -> DataFrame:
    """Replaces a struct ``key`` by its parts as columns."""
    return df.select(*[c for c in df.columns if c != key], f"{key}.*")


def with_text_key(df: DataFrame, columns: Sequence[str], key: str = "key",
                  sep: str = "_") -> DataFrame:
    """Adds ``key`` = the parts as text joined by ``sep`` (null parts as empty)."""
    return df.withColumn(key, F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                                                  for c in columns]))


def unpack_text_key(df: DataFrame, columns: Sequence[str], key: str = "key",
                    sep: str = "_") -> DataFrame:
    """Splits a joined text ``key`` back into string ``columns``.

    The last column takes the rest of the text, so only the leading parts
    must be free of ``sep``.
    """
    parts = split_fields(key, sep)
    n = len(columns)
    head = [F.get(parts, i).alias(c) for i, c in enumerate(columns[:-1])]
    tail = F.array_join(F.slice(parts, n, F.greatest(F.size(parts) - n + 1, F.lit(1))), sep)
    return df.select(*[c for c in df.columns if c != key], *head, tail.alias(columns[-1]))
