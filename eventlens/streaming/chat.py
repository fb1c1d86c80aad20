"""Chat streams: per-batch, running and sliding word counts, sender state, ingest."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventlens.functions.tokens import space_tokens, token_count
from eventlens.operators.items import sliding
from eventlens.streaming.sinks import ROCKSDB, BatchFolders, read_latest, run_available, sum_partials

BATCH_COUNT_SCHEMA = "batch_start timestamp, word string, n bigint"
RUNNING_COUNT_SCHEMA = "word string, n bigint"
SLIDING_COUNT_SCHEMA = "window_start timestamp, window_end timestamp, word string, n bigint"
TOTALS_SCHEMA = "since bigint, messages bigint, tokens bigint, first_us bigint, last_us bigint"
SENDER_SCHEMA = f"sender string, {TOTALS_SCHEMA}"


def batch_word_counts(messages: DataFrame, out: str, checkpoint: str, batch_s: int = 5,
                      processing_time: str | None = None) -> DataFrame:
    """(batch_start, word, n) per arrival interval of ``batch_s`` seconds.

    Each message belongs to the interval of its ``received_at``.  The stream
    keeps no state: every micro-batch stores its partial counts per
    (interval, word), and the result sums the partials of intervals that
    straddled two micro-batches.  Counts never mix intervals.
    """
    words = messages.select(
        F.window("received_at", f"{batch_s} seconds").start.alias("batch_start"),
        F.explode(space_tokens("text")).alias("word"))
    store = BatchFolders(out, lambda b: b.groupBy("batch_start", "word").agg(
        F.count("*").alias("n")))
    run_available(words.writeStream.foreachBatch(store), checkpoint,
                  processing_time=processing_time)
    return sum_partials(messages.sparkSession, out, ["batch_start", "word"], "n",
                        BATCH_COUNT_SCHEMA)


def running_word_counts(messages: DataFrame, out: str, checkpoint: str,
                        state_partitions: int | None = None) -> DataFrame:
    """(word, n) over everything seen so far; state lives in the checkpoint.

    Update mode emits only the words a batch changed; the stored table keeps
    the latest total of every word, so keys never expire.
    """
    counts = (messages.select(F.explode(space_tokens("text")).alias("word"))
              .groupBy("word").agg(F.count("*").alias("n")))
    run_available(counts.writeStream.outputMode("update").foreachBatch(
        BatchFolders(out, keys=["word"])), checkpoint, state_partitions=state_partitions)
    return read_latest(messages.sparkSession, out, ["word"], RUNNING_COUNT_SCHEMA)


def sliding_word_counts(messages: DataFrame, out: str, checkpoint: str, size_s: int = 15,
                        slide_s: int = 10, max_delay: str = "10 minutes",
                        state_partitions: int | None = None,
                        forget_after: str | None = None) -> DataFrame:
    """(window_start, window_end, word, n) on message time.

    Messages that arrived more than ``max_delay`` after they were sent are
    left out; every other message counts however out of order it is read.
    State is kept for every window, unless ``forget_after`` gives a time after
    which windows are closed and messages for them dropped.
    """
    admitted = messages.where(
        F.col("received_at") <= F.col("sent_at") + F.expr(f"INTERVAL {max_delay}"))
    if forget_after:
        admitted = admitted.withWatermark("sent_at", forget_after)
    counts = (admitted
              .select(sliding("sent_at", size_s, slide_s).alias("w"),
                      F.explode(space_tokens("text")).alias("word"))
              .groupBy("w", "word").agg(F.count("*").alias("n"))
              .select(F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "word", "n"))
    run_available(counts.writeStream.outputMode("update").foreachBatch(
        BatchFolders(out, keys=["window_start", "word"])), checkpoint, state_partitions=state_partitions)
    return read_latest(messages.sparkSession, out, ["window_start", "word"],
                       SLIDING_COUNT_SCHEMA, once_per_batch=True)


def window_shares(counts: DataFrame) -> DataFrame:
    """Adds each window's token ``total`` and every word's ``share`` of it.

    An aggregate per window joined back; a window's total is one row, so
    the join moves no more than the counts themselves.
    """
    totals = counts.groupBy("window_start", "window_end").agg(F.sum("n").alias("total"))
    return (counts.join(totals, ["window_start", "window_end"])
            .withColumn("share", F.col("n") / F.col("total")))


def closed_window_shares(messages: DataFrame, out: str, checkpoint: str, size_s: int = 15,
                         slide_s: int = 10, max_delay: str = "10 minutes",
                         state_partitions: int | None = None) -> DataFrame:
    """Each window's word shares, written once, when the window closes.

    Columns and exclusions are those of ``sliding_word_counts`` and
    ``window_shares``, for streams that must report while they run.  A window
    closes when a message was sent more than ``max_delay`` after its end; no
    admitted message can then belong to it, if messages are read in order of
    arrival.  Words are counted by one aggregation and gathered by a second
    one for each window, whose state is as large as the window's vocabulary.
    """
    admitted = messages.where(
        F.col("received_at") <= F.col("sent_at") + F.expr(f"INTERVAL {max_delay}"))
    counts = (admitted.withWatermark("sent_at", max_delay)
              .select(sliding("sent_at", size_s, slide_s).alias("w"),
                      F.explode(space_tokens("text")).alias("word"))
              .groupBy("w", "word").agg(F.count("*").alias("n")))
    windows = counts.groupBy("w").agg(F.sum("n").alias("total"),
                                      F.collect_list(F.struct("word", "n")).alias("words"))
    shares = (windows.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                             "total", F.inline("words"))
              .select("window_start", "window_end", "word", "n", "total",
                      (F.col("n") / F.col("total")).alias("share")))
    run_available(shares.writeStream.format("parquet").outputMode("append"), checkpoint, out,
                  state_partitions=state_partitions)
    return messages.sparkSession.read.schema(f"{SLIDING_COUNT_SCHEMA}, total bigint, share double").parquet(out)


def combined_senders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each sender of a task: messages, tokens, first and last time."""

    def grouped(table: pa.Table) -> pa.Table:
        return table.group_by("sender").aggregate(
            [("messages", "sum"), ("tokens", "sum"), ("first_us", "min"), ("last_us", "max")]).rename_columns(
            ["sender", "messages", "tokens", "first_us", "last_us"])

    parts = [grouped(pa.Table.from_batches([batch])) for batch in batches]
    if parts:
        yield from grouped(pa.concat_tables(parts)).to_batches()


class SenderTotals(StatefulProcessor):
    """Adds each sender's new rows to its totals; forgets senders that stay silent, if asked to.

    A sender that comes back starts new totals, told apart by ``since``.
    """

    def __init__(self, forget_ms: int | None):
        self.forget_ms = forget_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.totals = handle.getValueState("totals", TOTALS_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        rows = list(rows)
        if self.totals.exists():
            since, messages, tokens, first_us, last_us = self.totals.get()
        else:
            since, messages, tokens = max(r.last_us for r in rows), 0, 0
            first_us = last_us = rows[0].last_us
        messages += sum(r.messages for r in rows)
        tokens += sum(r.tokens for r in rows)
        first_us = min(first_us, *(r.first_us for r in rows))
        last_us = max(last_us, *(r.last_us for r in rows))
        self.totals.update((since, messages, tokens, first_us, last_us))
        if self.forget_ms is not None:
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
            self.handle.registerTimer(last_us // 1000 + self.forget_ms)
        yield Row(sender=key[0], since=since, messages=messages, tokens=tokens, first_us=first_us,
                  last_us=last_us)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.totals.clear()
        return iter(())


def sender_state(messages: DataFrame, out: str, checkpoint: str, state_partitions: int | None = None,
                 forget_after_s: int | None = None) -> DataFrame:
    """(sender, messages, tokens, first_sent, last_sent) kept as custom state.

    Token counts and times are computed in Spark.  Each task then combines its
    messages into one row for each sender, so however busy a sender is, its
    state function gets as many rows as there were tasks.  State never expires,
    unless ``forget_after_s`` is given: then the state of senders who have been
    silent for that long, by the newest message, is dropped, and messages that
    come later than that are left out.  What a forgotten sender had sent stays
    in the result.
    """
    sent_us = F.unix_micros("sent_at")
    rows = messages.select("sender", F.lit(1).cast("bigint").alias("messages"),
                           token_count("text").cast("bigint").alias("tokens"),
                           sent_us.alias("first_us"), sent_us.alias("last_us"))
    combined = rows.mapInArrow(combined_senders, rows.schema)
    if forget_after_s is not None:
        combined = (combined.withColumn("last_sent", F.timestamp_micros("last_us"))
                    .withWatermark("last_sent", f"{forget_after_s} seconds"))
    updates = combined.groupBy("sender").transformWithState(
        SenderTotals(None if forget_after_s is None else forget_after_s * 1000), SENDER_SCHEMA, "update",
        "None" if forget_after_s is None else "EventTime")
    run_available(updates.writeStream.outputMode("update").foreachBatch(
        BatchFolders(out, keys=["sender", "since"])), checkpoint, state_partitions=state_partitions,
        state_store=ROCKSDB)
    latest = read_latest(messages.sparkSession, out, ["sender", "since"], SENDER_SCHEMA)
    return latest.groupBy("sender").agg(
        F.sum("messages").alias("messages"), F.sum("tokens").alias("tokens"),
        F.timestamp_micros(F.min("first_us")).alias("first_sent"),
        F.timestamp_micros(F.max("last_us")).alias("last_sent"))


def ingest_lines(messages: DataFrame, out: str, checkpoint: str,
                 processing_time: str = "5 seconds") -> DataFrame:
    """Append msg_id, received_at and text to a Parquet table, exactly once."""
    rows = messages.select("msg_id", "received_at", "text")
    run_available(rows.writeStream.format("parquet").outputMode("append"), checkpoint, out,
                  processing_time=processing_time)
    return messages.sparkSession.read.parquet(out)


def read_spooled(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Store spooled lines (value, file) exactly once and return the table."""
    run_available(lines.writeStream.format("parquet").outputMode("append"), checkpoint, out)
    return spark.read.parquet(out)
