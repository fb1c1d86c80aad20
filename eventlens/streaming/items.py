"""Item-use topic streams: exactly-once ingest, decoding and burst alerts.

Redelivered records share (topic, partition, offset) and their append time.
By default every record counts however late or out of order it comes, so the
deduplication state keeps all keys; run such streams with the RocksDB state
store.  A ``horizon`` bounds that state to the newest appends and, as any
watermark does, drops records that are older than it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators import items
from eventlens.sinks.files import ACCEPTED, REJECTED, with_status
from eventlens.sinks.keyvalue import KeyValueTable, write_with_client
from eventlens.streaming.sinks import (BatchFolders, columns_of, read_batches, read_latest,
                                       run_available)
from eventlens.streaming.sources import decode_records, subscribed

ALERT_SCHEMA = ("window_start timestamp, window_end timestamp, account string, n bigint, "
                "gap_ms double")


def deduplicated(records: DataFrame, horizon: str | None = None,
                 append_time: str = "timestamp") -> DataFrame:
    """Each (topic, partition, offset) once.

    With a ``horizon`` records appended that much before the newest are dropped.
    """
    if horizon is None:
        return records.dropDuplicates(items.RECORD_KEY)
    return (records.withWatermark(append_time, horizon)
            .dropDuplicates(items.RECORD_KEY + [append_time]))


def watched_uses(records: DataFrame, code: str, item: str, horizon: str | None = None,
                 event_lateness: str | None = None) -> DataFrame:
    """Valid records of one code and item, each (topic, partition, offset) once.

    The code and item are checked before deduplication, so its state holds
    only the watched item's records.  Nothing is dropped as late unless a
    ``horizon`` on append time or an ``event_lateness`` is given.
    """
    uses = items.uses_of(items.valid_records(records, dedupe=False), code, item)
    if event_lateness:
        return (uses.withWatermark("event_time", event_lateness)
                .dropDuplicates(items.RECORD_KEY + ["event_time"]))
    return deduplicated(uses, horizon, "append_time")


def ingest(records: DataFrame, out: str, checkpoint: str,
           horizon: str | None = None, state_partitions: int | None = None) -> DataFrame:
    """Store valid records typed and invalid ones quarantined, exactly once.

    Each micro-batch writes both sides into its own folder, replaced if the
    batch is replayed; a stopped query resumes from its checkpoint.  Returns
    the typed table.
    """
    parsed, valid = items.parse_columns(deduplicated(records, horizon))
    store = BatchFolders(out, partition_by=["status"])
    rows = with_status(parsed, valid, items.ITEM_COLUMNS, items.REJECT_COLUMNS)
    run_available(rows.writeStream.foreachBatch(store), checkpoint,
                  state_partitions=state_partitions)
    return ingested(records.sparkSession, out, columns_of(rows))


def ingested(spark, out: str, schema: str | None = None) -> DataFrame:
    return (read_batches(spark, out, schema).where(F.col("status") == ACCEPTED)
            .select(*items.ITEM_COLUMNS))


def quarantined(spark, out: str) -> DataFrame:
    return (read_batches(spark, out).where(F.col("status") == REJECTED)
            .select(*items.REJECT_COLUMNS))


def decode(records: DataFrame, out: str, checkpoint: str, topics: list[str]) -> DataFrame:
    """Every record of ``topics`` with key and value as text, redeliveries kept."""
    rows = decode_records(subscribed(records, topics))
    run_available(rows.writeStream.format("parquet").outputMode("append"), checkpoint, out)
    return records.sparkSession.read.parquet(out)


def burst_alerts(records: DataFrame, out: str, checkpoint: str, code: str, item: str,
                 window_col: str = "event_time", size_s: int = 15, slide_s: int = 10,
                 min_events: int = 3, max_gap_ms: float = 20_000_000,
                 horizon: str | None = None, state_partitions: int | None = None,
                 event_lateness: str | None = None,
                 client_factory: Callable[[], object] | None = None) -> DataFrame:
    """Suspicious bursts per sliding window and player, also kept as key/values.

    Window aggregates are emitted in update mode; each batch stores every
    changed (window, account) aggregate and writes the qualifying ones to the
    key/value table under ``account_<window end ms>``, from which it removes
    those that no longer qualify.  The result is the latest aggregate of each
    key that passes both thresholds.  ``client_factory`` sends the same
    changes to an outside store as well.

    ``event_lateness`` (for example ``"2 hours"``) bounds the state of
    event-time windows: records whose event time lags the newest seen by
    more than that are dropped, and older windows are forgotten.  Leave it
    unset to count records of any lateness.
    """
    uses = watched_uses(records, code, item, horizon,
                        event_lateness if window_col == "event_time" else None)
    grouped = (uses.groupBy(items.sliding(window_col, size_s, slide_s).alias("w"), "account")
               .agg(F.count("*").alias("n"), F.min("event_time").alias("_first"),
                    F.max("event_time").alias("_last")))
    updates = grouped.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "account",
        "n", items.gap_columns(F.col("n"), F.col("_first"), F.col("_last")).alias("gap_ms"))
    aggregates = BatchFolders(f"{out}/aggregates", keys=["window_start", "account"])
    store = KeyValueTable(f"{out}/alerts_kv")

    enough, close = F.col("n") >= min_events, F.col("gap_ms") < max_gap_ms

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        aggregates(batch, batch_id)
        # Uses only ever join a window, so an alert is withdrawn by its gap.
        changes = items.alert_key_values(batch.where(enough), close)
        store(changes, batch_id)
        if client_factory:
            write_with_client(changes, client_factory)
        batch.unpersist()

    run_available(updates.writeStream.outputMode("update").foreachBatch(write), checkpoint,
                  state_partitions=state_partitions)
    latest = read_latest(records.sparkSession, f"{out}/aggregates",
                         ["window_start", "account"], ALERT_SCHEMA)
    return latest.where(enough & close)


def window_use_times(records: DataFrame, out: str, checkpoint: str, code: str, item: str,
                     size_s: int = 15, slide_s: int = 10, min_events: int = 3,
                     horizon: str | None = None, window_col: str = "event_time",
                     state_partitions: int | None = None) -> DataFrame:
    """Each player's use times of ``item`` per sliding window, from the stream.

    Every batch stores its own new times only, one list for each window and
    player that it touches, so a busy player's earlier times are never written
    again and no list is held as state.  Reading joins a window's lists; groups
    under ``min_events`` are then left out.
    """
    uses = watched_uses(records, code, item, horizon).select(
        items.sliding(window_col, size_s, slide_s).alias("w"), "account", "event_time")
    keys = ["window_start", "window_end", "account"]
    store = BatchFolders(out, lambda batch: batch.groupBy(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "account").agg(
        F.collect_list("event_time").alias("times")))
    run_available(uses.writeStream.foreachBatch(store), checkpoint, state_partitions=state_partitions)
    lists = read_batches(records.sparkSession, out, "window_start timestamp, window_end timestamp, "
                         "account string, times array<timestamp>")
    gathered = lists.groupBy(*keys).agg(F.sort_array(F.flatten(F.collect_list("times"))).alias("times"))
    return gathered.where(F.size("times") >= min_events)


def alert_store(spark, out: str) -> DataFrame:
    """The key/value pairs written by ``burst_alerts`` at ``out``."""
    return KeyValueTable(f"{out}/alerts_kv").read(spark)
