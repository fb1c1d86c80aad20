"""Small literal tables: allow-lists, code tables and test rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def literal_rows(spark: SparkSession, rows: Sequence[tuple], schema: str,
                 partitions: int | None = None) -> DataFrame:
    """A DataFrame of ``rows`` under ``schema``, spread over ``partitions``.

    Meant for lists a person writes down (hosts to report on, code labels);
    such tables are small by construction and safe to broadcast.
    """
    df = spark.createDataFrame(list(rows), schema)
    return df.repartition(partitions) if partitions else df
