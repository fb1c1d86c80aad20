"""Raw text logs: lines of a file or of every file in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.fields import pick_fields


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line, file): every line of ``path`` (a file or a folder of files).

    Lines end at ``\\n``; the file column is the source file's name, so a
    folder of collected log files keeps where each line came from.
    """
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("file")))


def read_delimited(spark: SparkSession, path: str, sep: str,
                   positions: dict[str, int]) -> DataFrame:
    """Named fields picked by position from the lines of a delimited log."""
    return read_lines(spark, path).select(*pick_fields("line", sep, positions), "file")
