"""Reading the stored input tables.

Every input is a Parquet table named after its content (``game_log``,
``web_access`` ...) inside one data folder.  Reading through
``spark.read.parquet`` keeps filter pushdown and column pruning.

The logs record UTC wall-clock times, and calendar days in the reports are
UTC days, so loading a table pins the session time zone to UTC; parsing,
``to_date`` and window boundaries then follow UTC whatever the cluster's
default zone is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def use_utc(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load table ``name`` from ``data_dir``."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of its own file system (local, HDFS, S3...)."""
    fs, hpath = _hadoop_path(spark, path)
    return fs.exists(hpath)


def finished_outputs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` whose writing was completed."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    found = [status.getPath() for status in fs.listStatus(hpath)]
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return [folder.getName() for folder in found if fs.exists(done(folder, "_SUCCESS"))]


def files_digest(table: DataFrame) -> str:
    """A digest of the files behind ``table``, which changes when one is added, removed or rewritten."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    found = files.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("*")).alias("digest")).first()
    return f"{found.n}-{(found.digest or 0) % 2**64:016x}"


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of its own file system."""
    fs, hpath = _hadoop_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
