"""Streaming sources: message topics, stored tables replayed, spool folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources.tables import is_directory, table_path, use_utc


def topic_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                 starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                 fail_on_data_loss: bool = True) -> DataFrame:
    """Records of Kafka ``topics`` in the connector's row schema.

    ``starting_offsets`` applies only to a query's first run; afterwards the
    query resumes from the offsets in its checkpoint.  ``fail_on_data_loss``
    set to false skips offsets that expired before they were read, which
    loses data; it is therefore opt-in.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines read from a socket (``value``), for demonstrations only.

    The socket source keeps no offsets, so it cannot replay after a failure;
    production feeds go through a topic or a spool folder instead.
    """
    return (spark.readStream.format("socket").option("host", host)
            .option("port", str(port)).load())


def offsets_per_trigger(records_per_partition_per_s: int, partitions: int,
                        trigger_seconds: float) -> int:
    """A per-partition rate cap expressed as Kafka's total per trigger."""
    return int(records_per_partition_per_s * partitions * trigger_seconds)


def replay_files(spark: SparkSession, folder: str, pattern: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``pattern``.

    Stored topic or chat captures have the live source's columns, so a
    replay drives the same transforms as the live stream.  Each file is
    read once; files added later are picked up by the next trigger.
    """
    use_utc(spark)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def replay_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``data_dir``.

    A table stored as a folder of Parquet parts is streamed part by part; a
    table stored as a single file is picked out of the data folder by name.
    """
    use_utc(spark)
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    if is_directory(spark, path):
        return replay_files(spark, path, "*.parquet", schema, max_files_per_trigger)
    return replay_files(spark, data_dir, f"{name}.parquet", schema, max_files_per_trigger)


def subscribed(records: DataFrame, topics: list[str]) -> DataFrame:
    """Records of the subscribed ``topics`` only."""
    return records.where(F.col("topic").isin(topics))


def decode_records(records: DataFrame) -> DataFrame:
    """topic, partition, offset, key and value as UTF-8 text (null key kept)."""
    return records.select("topic", "partition", "offset",
                          F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"))


def spool_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                 archive: str | None = None) -> DataFrame:
    """Lines of text files dropped into ``folder``: value and source file name.

    Each new file is read once; lines end at ``\\n`` only, so other control
    characters stay inside a line, and empty lines are kept.

    With ``archive``, a folder outside ``folder`` on the same file system,
    files move there once their lines are stored, so the watched folder holds
    only what is still to be read.  Files are known by their path: a name must
    not be used again.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    return reader.text(folder).select("value", F.col("_metadata.file_name").alias("file"))
