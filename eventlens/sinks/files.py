"""File sinks.

``write_quarantined`` writes the accepted and the rejected rows of a parse in
one pass over the input: both go to one table partitioned by ``status``, so
the raw log is read once however large it is, and each side is read back with
partition pruning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ACCEPTED = "accepted"
REJECTED = "rejected"


def with_status(df: DataFrame, valid: Column, typed: list[str], raw: list[str]) -> DataFrame:
    """Valid rows' ``typed`` columns, invalid rows' ``raw`` columns and a status.

    ``typed`` and ``raw`` may share columns (such as the line id).  Columns of
    the other side are null, which Parquet stores almost for free.
    """
    status = F.when(valid, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
    cols = list(dict.fromkeys(typed + raw))
    return df.select(
        *[(F.col(c) if c in typed and c in raw
           else F.when(valid, F.col(c)) if c in typed
           else F.when(~valid, F.col(c))).alias(c) for c in cols],
        status.alias("status"))


def write_quarantined(df: DataFrame, valid: Column, typed: list[str], raw: list[str],
                      path: str) -> StructType:
    """Write accepted and rejected rows in one pass, partitioned by status.

    Returns the stored table's schema, with which an empty one can be read.
    """
    rows = with_status(df, valid, typed, raw)
    rows.write.mode("errorifexists").partitionBy("status").parquet(path)
    return rows.schema


def read_accepted(spark: SparkSession, path: str, typed: list[str], schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).where(F.col("status") == ACCEPTED).select(*typed)


def read_rejected(spark: SparkSession, path: str, raw: list[str]) -> DataFrame:
    return spark.read.parquet(path).where(F.col("status") == REJECTED).select(*raw)


def tuple_lines(df: DataFrame, columns: list[str]) -> DataFrame:
    """One text line per row in tuple form, such as ``(word,3)``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in columns]
    return df.select(F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")")).alias("value"))


def write_text_lines(df: DataFrame, columns: list[str], path: str,
                     order: list[Column] | None = None) -> None:
    """Write ``columns`` as tuple-form text lines, globally ordered if asked.

    A global order is a range-partitioned sort: each output file holds one
    contiguous slice, and the files' names give their order.
    """
    lines = df
    if order is not None:
        lines = lines.orderBy(*order)
    tuple_lines(lines, columns).write.mode("errorifexists").text(path)


def write_json(df: DataFrame, columns: list[str], path: str) -> None:
    """Write ``columns`` as JSON lines (UTF-8, non-ASCII kept as is)."""
    df.select(*columns).write.mode("errorifexists").json(path)


def write_parquet(df: DataFrame, columns: list[str], path: str) -> None:
    df.select(*columns).write.mode("errorifexists").parquet(path)


def save_durably(df: DataFrame, path: str) -> DataFrame:
    """Save ``df`` to ``path`` and return the saved copy.

    Later jobs, even in another application, read the saved table instead of
    recomputing the lineage; within this job the returned frame also starts
    from the saved files.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
