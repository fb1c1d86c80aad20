"""Batch jobs over in-game chat."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import chat
from eventlens.session import new_work_dir
from eventlens.sinks.files import save_durably, write_text_lines
from eventlens.sources.tables import read_table

GRID_FIRST_DAY = dt.date(2016, 3, 1)
GRID_LAST_DAY = dt.date(2016, 3, 30)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_stream")


def chat_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return chat.tokens(messages(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts, stored as a table and as ``(word,n)`` lines sorted by count."""
    path = new_work_dir(spark, "word_count")
    counts = save_durably(chat.word_count(messages(spark, data_dir)), f"{path}/table")
    write_text_lines(counts, ["word", "n"], f"{path}/text", order=chat.word_order())
    return counts


def chat_channel_day_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return chat.channel_day_grid(messages(spark, data_dir), GRID_FIRST_DAY, GRID_LAST_DAY)


def chat_spam_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts repeated verbatim by two or more senders within one hour."""
    return chat.repeated_texts(messages(spark, data_dir))


# DuckDB statements over the raw tables, used to test the jobs above.
# Tokens follow Java's split on " ": trailing empty tokens dropped, an empty
# text gives one empty token, a text of spaces gives none.

CHAT_TOKENS_SQL = """
WITH m AS (SELECT msg_id, text, rtrim(text, ' ') AS s FROM chat_stream),
a AS (SELECT msg_id, CASE WHEN text <> '' AND s = '' THEN []::VARCHAR[]
                          ELSE string_split(s, ' ') END AS toks FROM m WHERE text IS NOT NULL)
SELECT msg_id, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS word
FROM a, generate_series(1, len(toks)) AS g(i)
"""

WORD_COUNT_SQL = f"SELECT word, COUNT(*) AS n FROM ({CHAT_TOKENS_SQL}) GROUP BY word"

CHAT_CHANNEL_DAY_GRID_SQL = """
WITH ch AS (SELECT DISTINCT channel FROM chat_stream),
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2016-03-01', DATE '2016-03-30',
                                                            INTERVAL 1 DAY) AS g(d)),
c AS (SELECT channel, CAST(timezone('UTC', sent_at) AS DATE) AS day, COUNT(*) AS n
      FROM chat_stream GROUP BY 1, 2)
SELECT ch.channel, days.day, COALESCE(c.n, 0) AS messages
FROM ch CROSS JOIN days LEFT JOIN c ON c.channel = ch.channel AND c.day = days.day
"""

CHAT_SPAM_TEXTS_SQL = """
SELECT date_trunc('hour', timezone('UTC', sent_at)) AS hour, text,
       COUNT(DISTINCT sender) AS senders, COUNT(*) AS messages
FROM chat_stream WHERE length(trim(text, ' ')) > 0
GROUP BY 1, 2 HAVING COUNT(DISTINCT sender) >= 2
"""
