"""Exactly-once stream outputs and how to read them back."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlens.sources.tables import finished_outputs, path_exists

BATCH_COLUMN = "batch_id"
# The state store for operators that keep several state variables or timers.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Batches after which an update-mode table is gathered into its latest rows.
COMPACT_EVERY = 100


class BatchFolders:
    """``foreachBatch`` target storing each micro-batch under its batch id.

    A batch that is replayed after a failure overwrites its own folder, so
    the stored content is the same however often the query was stopped.
    ``transform`` may reshape each batch before it is stored.

    With ``keys`` the table is meant for ``read_latest``: after every
    ``compact_every`` batches the latest row of each key is stored beside the
    batches, and later reads start from there.
    """

    def __init__(self, path: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                 partition_by: Sequence[str] = (), keys: Sequence[str] = (),
                 compact_every: int = COMPACT_EVERY):
        self.path = path.rstrip("/")
        self.transform = transform
        self.partition_by = list(partition_by)
        self.keys = list(keys)
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = self.transform(batch) if self.transform else batch
        writer = out.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")
        if self.keys and (batch_id + 1) % self.compact_every == 0:
            latest = read_latest(batch.sparkSession, self.path, self.keys, columns_of(out), batch_id)
            latest.write.mode("overwrite").parquet(f"{_compacted(self.path)}/{batch_id}")


def columns_of(df: DataFrame) -> str:
    """The schema of ``df`` as text."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def _compacted(path: str) -> str:
    return f"{path.rstrip('/')}_latest"


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All stored batches as one table, with their ``batch_id``.

    A stream that has not stored any batch yet reads as an empty table when
    its ``schema`` is given.
    """
    full = f"{schema}, {BATCH_COLUMN} bigint" if schema else None
    if full and not path_exists(spark, path):
        return spark.createDataFrame([], full)
    reader = spark.read
    if full:
        reader = reader.schema(full)
    return reader.parquet(path)


def read_latest(spark: SparkSession, path: str, keys: Sequence[str],
                schema: str | None = None, before: int | None = None,
                once_per_batch: bool = False) -> DataFrame:
    """The last stored row of every key, as an update-mode result table.

    Reading starts from the last completed compaction, if there is one, and
    adds the batches after it.  ``before`` passes over compactions made at that
    batch or later, so that a replayed batch can replace its own.

    One aggregate per key keeps the row of the greatest batch id; it is
    partial before the shuffle, so a key updated by many batches moves once
    per task rather than once per batch.  With ``once_per_batch``, for batches
    that hold each key once, the rows of a single batch are returned as they
    are stored, without a shuffle.
    """
    rows = read_batches(spark, path, schema)
    done = [int(name) for name in finished_outputs(spark, _compacted(path))]
    last = max((n for n in done if before is None or n < before), default=None)
    if last is not None:
        gathered = spark.read.parquet(f"{_compacted(path)}/{last}").withColumn(BATCH_COLUMN, F.lit(last))
        rows = rows.where(F.col(BATCH_COLUMN) > last).unionByName(gathered)
    columns = [c for c in rows.columns if c != BATCH_COLUMN]
    if once_per_batch and len({file.rpartition("/")[0] for file in rows.inputFiles()}) == 1:
        return rows.select(*columns)
    values = [c for c in columns if c not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_last"))
    return latest.select(*[F.col(c) if c in keys else F.col("_last")[c].alias(c)
                           for c in columns])


def sum_partials(spark: SparkSession, path: str, keys: Sequence[str], value: str,
                 schema: str | None = None) -> DataFrame:
    """Per-key sum of partial counts stored by several batches."""
    rows = read_batches(spark, path, schema)
    return rows.groupBy(*keys).agg(F.sum(value).alias(value))


def start_stream(writer: DataStreamWriter, checkpoint: str, path: str | None = None,
                 processing_time: str = "5 seconds", state_partitions: int | None = None,
                 state_store: str | None = None) -> StreamingQuery:
    """Start ``writer`` on ``checkpoint`` and return the running query.

    It goes on until it is stopped; a later start with the same checkpoint
    resumes there.  ``state_partitions`` sets the number of state partitions
    and ``state_store`` the provider class of a query's first run; a checkpoint
    keeps both for good.
    """
    return _start(writer.trigger(processingTime=processing_time), checkpoint, path, state_partitions,
                  state_store)


def _start(writer: DataStreamWriter, checkpoint: str, path: str | None, state_partitions: int | None,
           state_store: str | None) -> StreamingQuery:
    # A query copies the session's settings when it starts, so they are changed for that moment only.
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    wanted = {"spark.sql.shuffle.partitions": state_partitions,
              "spark.sql.streaming.stateStore.providerClass": state_store}
    previous = {key: spark.conf.get(key) for key, value in wanted.items() if value}
    try:
        for key in previous:
            spark.conf.set(key, str(wanted[key]))
        return writer.option("checkpointLocation", checkpoint).start(path)
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def run_available(writer: DataStreamWriter, checkpoint: str, path: str | None = None,
                  processing_time: str | None = None, state_partitions: int | None = None,
                  state_store: str | None = None) -> StreamingQuery:
    """Process all data available now and end; see ``start_stream``.

    With ``processing_time`` the query runs on that trigger and is stopped
    once everything available has been processed.
    """
    if processing_time:
        query = start_stream(writer, checkpoint, path, processing_time, state_partitions, state_store)
        query.processAllAvailable()
        query.stop()
    else:
        query = _start(writer.trigger(availableNow=True), checkpoint, path, state_partitions, state_store)
        query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query
