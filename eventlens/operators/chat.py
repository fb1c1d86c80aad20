"""In-game chat: tokens, word counts and per-channel daily activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.times import report_day
from eventlens.functions.tokens import space_tokens


def tokens(messages: DataFrame, text: str = "text") -> DataFrame:
    """(msg_id, pos, word): one row per token, split on single spaces."""
    return messages.select("msg_id", F.posexplode(space_tokens(text)).alias("pos", "word"))


def word_count(messages: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): occurrences of each exact token; the empty token counts.

    Counting is partial per task before the shuffle, so frequent words and
    repeated spam texts are combined early.
    """
    words = messages.select(F.explode(space_tokens(text)).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def word_order() -> list:
    return [F.col("n").desc(), F.col("word").asc()]


def channel_day_grid(messages: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """(channel, day, messages) for every channel on every day, zeros included.

    The grid is built by listing each channel's days with ``sequence``, not
    by a cross join; the message counts are aggregated first and joined on
    (channel, day).
    """
    counts = (messages.groupBy("channel", report_day("sent_at").alias("day"))
              .agg(F.count("*").alias("messages")))
    grid = (messages.select("channel").distinct()
            .select("channel", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
                    .alias("day")))
    return (grid.join(counts, ["channel", "day"], "left")
            .select("channel", "day", F.coalesce("messages", F.lit(0)).alias("messages")))


def repeated_texts(messages: DataFrame, min_senders: int = 2, bucket: str = "hour") -> DataFrame:
    """(hour, text, senders, messages): identical texts sent by several players.

    Texts are compared verbatim within each UTC ``bucket`` of ``sent_at``;
    blank texts are left out.  Distinct senders are counted after a partial
    aggregate on (bucket, text, sender), so a text pasted by thousands of
    players is combined before the shuffle.
    """
    rows = (messages.where(F.length(F.trim("text")) > 0)
            .select(F.date_trunc(bucket, "sent_at").alias("hour"), "text", "sender"))
    per_sender = rows.groupBy("hour", "text", "sender").agg(F.count("*").alias("n"))
    return (per_sender.groupBy("hour", "text")
            .agg(F.count("*").alias("senders"), F.sum("n").alias("messages"))
            .where(F.col("senders") >= min_senders))
