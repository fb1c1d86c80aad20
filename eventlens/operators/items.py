"""Item-use records from the message topic, and abuse (burst) detection.

Each record's value holds 13 tab-separated fields: record id, server, ip,
event code (``10`` reward claimed, ``12`` item bought, ``6`` recycle), level,
map, guild, account, item, quantity, gold, note and event time
(``yyyy-MM-dd HH:mm:ss``).  A record is valid when it has exactly 13 fields,
a real event time and integer quantity and gold.  A topic may deliver a
record twice; copies share (topic, partition, offset) and count once.

Burst detection: a player who uses one item many times with a short mean
gap is suspicious.  The mean gap is ``(last - first) / n`` (n, not n - 1),
measured in milliseconds, per player over the whole log or per sliding window.
Aggregates are partial before the shuffle, so the hot bot account that owns a
large share of the records is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.fields import field, parse_split, rows_where
from eventlens.functions.integers import strict_bigint, strict_int
from eventlens.functions.times import epoch_millis, parse_iso_time

RECORD_KEY = ["topic", "partition", "offset"]
ITEM_COLUMNS = ["topic", "partition", "offset", "account", "code", "item", "quantity", "gold",
                "event_time", "append_time"]
REJECT_COLUMNS = ["topic", "partition", "offset", "value"]
FIELD_COUNT = 13


def _typed(parts: Column) -> Column:
    quantity = strict_int(field(parts, 9))
    gold = strict_bigint(field(parts, 10))
    ts = parse_iso_time(field(parts, 12))
    valid = ((F.size(parts) == FIELD_COUNT) & ts.isNotNull() & quantity.isNotNull()
             & gold.isNotNull())
    return F.struct(field(parts, 7).alias("account"), field(parts, 3).alias("code"),
                    field(parts, 8).alias("item"), quantity.alias("quantity"),
                    gold.alias("gold"), ts.alias("event_time"), valid.alias("_valid"))


def parse_columns(records: DataFrame) -> tuple[DataFrame, Column]:
    """Typed columns of every record plus the validity predicate."""
    rows = records.select("topic", "partition", "offset",
                          F.col("value").cast("string").alias("value"),
                          F.col("timestamp").alias("append_time"))
    parsed = parse_split(rows, "value", "\t", _typed,
                         ["topic", "partition", "offset", "value", "append_time"])
    return parsed, F.col("_valid")


def valid_records(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid item records, each (topic, partition, offset) once."""
    parsed, _ = parse_columns(records)
    rows = rows_where(parsed.select(*ITEM_COLUMNS, "_valid"), "_valid")
    return rows.dropDuplicates(RECORD_KEY) if dedupe else rows


def rejected_records(records: DataFrame) -> DataFrame:
    """Invalid records with their topic, partition and offset."""
    parsed, valid = parse_columns(records)
    return rows_where(parsed.select(*REJECT_COLUMNS, (~valid).alias("_rejected")), "_rejected")


def uses_of(items: DataFrame, code: str, item: str) -> DataFrame:
    """Records of event ``code`` that involve ``item`` (exact text)."""
    return items.where((F.col("code") == F.lit(code)) & (F.col("item") == F.lit(item)))


def gap_columns(n: Column, first: Column, last: Column) -> Column:
    """Mean gap in milliseconds between ``first`` and ``last`` over ``n`` uses."""
    return (epoch_millis(last) - epoch_millis(first)).cast("double") / n


def mean_gap(uses: DataFrame, min_events: int = 3, max_gap_ms: float = 20_000_000) -> DataFrame:
    """(account, n, first_time, last_time, gap_ms) for frequent, fast users."""
    per_user = (uses.groupBy("account")
                .agg(F.count("*").alias("n"), F.min("event_time").alias("first_time"),
                     F.max("event_time").alias("last_time")))
    return (per_user
            .withColumn("gap_ms", gap_columns(F.col("n"), F.col("first_time"), F.col("last_time")))
            .where((F.col("n") >= min_events) & (F.col("gap_ms") < max_gap_ms)))


def sliding(ts: str, size_s: int, slide_s: int) -> Column:
    """Sliding windows ``[end - size, end)`` with ends on multiples of ``slide``."""
    start_offset = (-size_s) % slide_s
    return F.window(ts, f"{size_s} seconds", f"{slide_s} seconds", f"{start_offset} seconds")


def window_use_times(uses: DataFrame, size_s: int = 15, slide_s: int = 10,
                     min_events: int = 3) -> DataFrame:
    """(window_start, window_end, account, times) for groups of ``min_events`` or more.

    A window spans ``size_s`` seconds, so each list is bounded by one
    player's uses within that span.
    """
    grouped = (uses.groupBy(sliding("event_time", size_s, slide_s).alias("w"), "account")
               .agg(F.count("*").alias("n"),
                    F.sort_array(F.collect_list("event_time")).alias("times")))
    return grouped.where(F.col("n") >= min_events).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "account", "times")


def window_bursts(uses: DataFrame, window_col: str = "event_time", size_s: int = 15,
                  slide_s: int = 10, min_events: int = 3, max_gap_ms: float = 20_000_000,
                  measure_col: str = "event_time") -> DataFrame:
    """(window_start, window_end, account, n, gap_ms) of suspicious bursts.

    Windows follow ``window_col``; the gap is measured on ``measure_col``.
    Windowing on the append time while measuring event time reproduces how
    older arrival-time jobs behaved.  Works on batch and streaming frames.
    """
    grouped = (uses.groupBy(sliding(window_col, size_s, slide_s).alias("w"), "account")
               .agg(F.count("*").alias("n"), F.min(measure_col).alias("_first"),
                    F.max(measure_col).alias("_last")))
    return (grouped
            .withColumn("gap_ms", gap_columns(F.col("n"), F.col("_first"), F.col("_last")))
            .where((F.col("n") >= min_events) & (F.col("gap_ms") < max_gap_ms))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "account", "n", "gap_ms"))


def flagged_accounts_daily(alerts: DataFrame) -> DataFrame:
    """(day, account, alerts, min_gap_ms): flagged windows per player and day.

    The review queue of the abuse team: each day's flagged players, how many
    windows flagged them and the shortest mean gap among those windows.
    """
    return (alerts.groupBy(F.to_date("window_start").alias("day"), "account")
            .agg(F.count("*").alias("alerts"), F.min("gap_ms").alias("min_gap_ms")))


def totals(items: DataFrame) -> DataFrame:
    """(account, item, uses, quantity, gold) over all codes."""
    return (items.groupBy("account", "item")
            .agg(F.count("*").alias("uses"), F.sum("quantity").alias("quantity"),
                 F.sum("gold").alias("gold")))


def economy_daily(records: DataFrame, bought: str = "12", recycled: str = "6") -> DataFrame:
    """(day, item, bought, gold_spent, recycled, gold_recycled) from item records.

    ``day`` is the UTC date of the event, however late its record came.
    """
    total = lambda column, code: F.coalesce(F.sum(F.when(F.col("code") == code, F.col(column).cast("bigint"))),
                                            F.lit(0))
    return (records.where(F.col("code").isin(bought, recycled))
            .groupBy(F.to_date("event_time").alias("day"), "item")
            .agg(total("quantity", bought).alias("bought"), total("gold", bought).alias("gold_spent"),
                 total("quantity", recycled).alias("recycled"),
                 total("gold", recycled).alias("gold_recycled")))


def alert_key_values(alerts: DataFrame, stands: Column) -> DataFrame:
    """(key, value) for a key/value store: ``account_<window end ms>`` and gap in s.

    The value is null, which removes the key, where an alert no longer ``stands``.
    Keying on the window end makes a replayed batch overwrite its own keys.
    """
    return alerts.select(
        F.concat_ws("_", F.col("account"), epoch_millis("window_end").cast("string")).alias("key"),
        F.when(stands, (F.col("gap_ms") / 1000).cast("string")).alias("value"))
