"""Stream jobs over stored captures of the item topic and the chat feed.

Each job replays the stored capture through the same streaming transforms a
live source would feed, runs until everything available is processed, and
returns the durable result table.  Output and checkpoint live in a fresh
folder under the session's shared folder; running a job again on that
folder with more input resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.games import GAME_EVENTS_SQL
from eventlens.plans.items import BURST_CODE, BURST_ITEM, MAX_GAP_MS, MIN_EVENTS, SLIDE_S, WINDOW_S
from eventlens.session import new_work_dir
from eventlens.streaming import chat as chat_streams
from eventlens.streaming import items as item_streams
from eventlens.streaming import players
from eventlens.streaming.sinks import run_available
from eventlens.streaming.sources import replay_table

TOPICS = ["gamelog"]
COMEBACK_WAIT = dt.timedelta(hours=24)


def _work(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_work_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def _state_partitions(spark: SparkSession) -> int:
    """One state partition per core the application has."""
    return spark.sparkContext.defaultParallelism


def item_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _work(spark, "item_topic_ingest")
    return item_streams.ingest(replay_table(spark, data_dir, "item_topic"), out, ckpt,
                               state_partitions=_state_partitions(spark))


def topic_records_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _work(spark, "topic_records_decode")
    return item_streams.decode(replay_table(spark, data_dir, "item_topic"), out, ckpt, TOPICS)


def item_burst_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _work(spark, "item_burst_alerts")
    return item_streams.burst_alerts(
        replay_table(spark, data_dir, "item_topic"), out, ckpt, BURST_CODE, BURST_ITEM,
        "event_time", WINDOW_S, SLIDE_S, MIN_EVENTS, MAX_GAP_MS,
        state_partitions=_state_partitions(spark))


def item_burst_alerts_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _work(spark, "item_burst_alerts_arrival")
    return item_streams.burst_alerts(
        replay_table(spark, data_dir, "item_topic"), out, ckpt, BURST_CODE, BURST_ITEM,
        "append_time", WINDOW_S, SLIDE_S, MIN_EVENTS, MAX_GAP_MS,
        state_partitions=_state_partitions(spark))


def item_use_times_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's use times of the watched item per window of arrival."""
    out, ckpt = _work(spark, "item_use_times")
    return item_streams.window_use_times(
        replay_table(spark, data_dir, "item_topic"), out, ckpt, BURST_CODE, BURST_ITEM, WINDOW_S,
        SLIDE_S, MIN_EVENTS, window_col="append_time", state_partitions=_state_partitions(spark))


def send_item_burst_alerts(spark: SparkSession, data_dir: str,
                           client_factory: Callable[[], object]) -> DataFrame:
    """Keep a live key/value store equal to the current alerts on windows of arrival; return these."""
    out, ckpt = _work(spark, "item_burst_alert_store")
    return item_streams.burst_alerts(
        replay_table(spark, data_dir, "item_topic"), out, ckpt, BURST_CODE, BURST_ITEM,
        "append_time", WINDOW_S, SLIDE_S, MIN_EVENTS, MAX_GAP_MS,
        state_partitions=_state_partitions(spark), client_factory=client_factory)


def online_players_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The players who are online after the last line of the game log."""
    out, ckpt = _work(spark, "online_players")
    run_available(players.presence(replay_table(spark, data_dir, "game_log"), out), ckpt,
                  state_partitions=_state_partitions(spark))
    return players.online_players(spark, out)


def comeback_reminders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """New players to remind, as none of them logged in again within a day."""
    out, ckpt = _work(spark, "comeback_reminders")
    run_available(players.player_days(replay_table(spark, data_dir, "game_log"), out), ckpt,
                  state_partitions=_state_partitions(spark))
    return players.comeback_reminders(spark, out, COMEBACK_WAIT)


def stream_batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _work(spark, "stream_batch_word_count")
    return chat_streams.batch_word_counts(replay_table(spark, data_dir, "chat_stream"), out, ckpt)


def stream_running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _work(spark, "stream_running_word_count")
    return chat_streams.running_word_counts(replay_table(spark, data_dir, "chat_stream"), out,
                                            ckpt, state_partitions=_state_partitions(spark))


def stream_sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _work(spark, "stream_sliding_word_count")
    return chat_streams.sliding_word_counts(replay_table(spark, data_dir, "chat_stream"), out,
                                            ckpt, state_partitions=_state_partitions(spark))


def stream_window_word_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return chat_streams.window_shares(stream_sliding_word_count(spark, data_dir))


def closed_window_word_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word shares of the windows that the chat has left behind, as a running stream reports them."""
    out, ckpt = _work(spark, "closed_window_word_share")
    return chat_streams.closed_window_shares(replay_table(spark, data_dir, "chat_stream"), out, ckpt,
                                             state_partitions=_state_partitions(spark))


def stream_sender_state(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _work(spark, "stream_sender_state")
    return chat_streams.sender_state(replay_table(spark, data_dir, "chat_stream"), out, ckpt,
                                     state_partitions=_state_partitions(spark))


def chat_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _work(spark, "chat_line_ingest")
    return chat_streams.ingest_lines(replay_table(spark, data_dir, "chat_stream"), out, ckpt)


# DuckDB statements over the raw tables, used to test the jobs above.

_CHAT_TOKENS_SQL = """
WITH m AS (SELECT *, rtrim(text, ' ') AS s FROM chat_stream),
tk AS (SELECT *, CASE WHEN text <> '' AND s = '' THEN []::VARCHAR[]
                      ELSE string_split(s, ' ') END AS toks FROM m),
words AS (SELECT tk.*, toks[i] AS word FROM tk, generate_series(1, len(toks)) AS g(i))
"""

STREAM_BATCH_WORD_COUNT_SQL = _CHAT_TOKENS_SQL + """
SELECT make_timestamp(CAST(floor(epoch_us(received_at) / 5000000) AS BIGINT) * 5000000)
         AS batch_start, word, COUNT(*) AS n
FROM words GROUP BY 1, 2
"""

STREAM_RUNNING_WORD_COUNT_SQL = _CHAT_TOKENS_SQL + "SELECT word, COUNT(*) AS n FROM words GROUP BY 1"

STREAM_SLIDING_WORD_COUNT_SQL = _CHAT_TOKENS_SQL + """
, ends AS (
  SELECT w.word, e FROM words w,
    unnest([CAST(floor(epoch_us(w.sent_at) / 10000000) AS BIGINT) * 10000000 + 10000000,
            CAST(floor(epoch_us(w.sent_at) / 10000000) AS BIGINT) * 10000000 + 20000000]) AS t(e)
  WHERE epoch_us(w.sent_at) >= e - 15000000 AND epoch_us(w.sent_at) < e
    AND w.received_at <= w.sent_at + INTERVAL 10 MINUTE)
SELECT make_timestamp(e - 15000000) AS window_start, make_timestamp(e) AS window_end, word,
       COUNT(*) AS n
FROM ends GROUP BY e, word
"""

STREAM_WINDOW_WORD_SHARE_SQL = f"""
WITH c AS ({STREAM_SLIDING_WORD_COUNT_SQL})
SELECT c.*, SUM(n) OVER (PARTITION BY window_start, window_end) AS total,
       n / SUM(n) OVER (PARTITION BY window_start, window_end) AS share
FROM c
"""

CLOSED_WINDOW_WORD_SHARE_SQL = f"""
SELECT * FROM ({STREAM_WINDOW_WORD_SHARE_SQL})
WHERE window_end <= (SELECT timezone('UTC', MAX(sent_at)) - INTERVAL 10 MINUTE FROM chat_stream
                     WHERE received_at <= sent_at + INTERVAL 10 MINUTE)
"""

STREAM_SENDER_STATE_SQL = _CHAT_TOKENS_SQL + """
SELECT sender, COUNT(*) AS messages, SUM(len(toks)) AS tokens,
       timezone('UTC', MIN(sent_at)) AS first_sent, timezone('UTC', MAX(sent_at)) AS last_sent
FROM tk GROUP BY sender
"""

CHAT_LINE_INGEST_SQL = "SELECT msg_id, timezone('UTC', received_at) AS received_at, text FROM chat_stream"

TOPIC_RECORDS_DECODE_SQL = """
SELECT topic, "partition", "offset", "key", value FROM item_topic WHERE topic = 'gamelog'
"""

ONLINE_PLAYERS_SQL = GAME_EVENTS_SQL + """
SELECT account, event_time AS last_login FROM (
  SELECT *, row_number() OVER (PARTITION BY account ORDER BY event_time DESC, code = '3' DESC) AS r
  FROM ev WHERE code IN ('1', '2', '3')) WHERE r = 1 AND code <> '3'
"""

COMEBACK_REMINDERS_SQL = GAME_EVENTS_SQL + """
, r AS (SELECT account, MIN(event_time) AS t FROM ev WHERE code = '1' GROUP BY 1)
SELECT account, t AS registered_at, t + INTERVAL 24 HOUR AS due_at FROM r
WHERE t + INTERVAL 24 HOUR <= (SELECT MAX(event_time) FROM ev)
  AND NOT EXISTS (SELECT 1 FROM ev WHERE ev.code = '2' AND ev.account = r.account AND ev.event_time > r.t
                    AND ev.event_time < r.t + INTERVAL 24 HOUR)
"""
