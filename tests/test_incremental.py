"""Stores that grow: rows by day, database loads, archived files and closed windows."""

from __future__ import annotations

import datetime as dt
import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F
from eventlens.plans import streams
from eventlens.streaming import chat as chat_streams
from eventlens.streaming.sources import replay_files, spool_folder
from tests.compare import assert_same_rows, duck
from tests.test_streams import _split, _waves


def _active(events, first, last):
    """Exact number of players with a registration or login from day ``first`` to ``last``."""
    return events.where(F.col("code").isin("1", "2") & F.to_date("event_time").between(
        F.lit(first), F.lit(last))).select("account").distinct().count()


def _rows(spark, n):
    # Made-up players, one without a name.
    return spark.range(n).select(F.col("id"), F.when(F.col("id") != 3, F.concat(F.lit("玩家"), "id")).alias("name"))


def test_stored_files_move_to_the_archive(spark, tmp_path):
    watched, archive = tmp_path / "watched", tmp_path / "archive"
    watched.mkdir()
    for wave in range(4):  # stopped and started again between waves
        for k in range(2):
            (watched / f"chat-{wave}{k}.txt").write_text(f"line {wave}{k}\n\nend\n", encoding="utf-8")
        lines = spool_folder(spark, str(watched), max_files_per_trigger=1, archive=str(archive))
        stored = chat_streams.read_spooled(spark, lines, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert sorted(map(tuple, stored.collect())) == sorted(
        (text, f"chat-{w}{k}.txt") for w in range(4) for k in range(2) for text in (f"line {w}{k}", "", "end"))
    moved = {os.path.basename(f) for f in glob.glob(f"{archive}/**/*.txt", recursive=True)}
    left = set(os.listdir(watched))
    assert moved | left == {f"chat-{w}{k}.txt" for w in range(4) for k in range(2)} and not moved & left
    assert len(left) <= 1 and len(moved) >= 7


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_closed_windows_are_reported(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(streams.closed_window_word_share(spark, data_dir), duck(data_dir),
                     streams.CLOSED_WINDOW_WORD_SHARE_SQL)


def test_windows_are_reported_once_as_they_close(spark, sf001, tmp_path):
    staged, schema = _split(spark, sf001, "chat_stream", 6, ["received_at", "msg_id"])
    watched = tmp_path / "watched"
    watched.mkdir()
    seen = []
    for _ in _waves(staged, str(watched), "chat_stream", 3):
        source = replay_files(spark, str(watched), "chat_stream-*.parquet", schema, max_files_per_trigger=1)
        shares = chat_streams.closed_window_shares(source, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        seen.append(shares.count())
    assert 0 < seen[0] < seen[1] < seen[2]
    assert_same_rows(shares, duck(sf001), streams.CLOSED_WINDOW_WORD_SHARE_SQL)


def test_silent_senders_are_forgotten_but_stay_in_the_result(spark, tmp_path):
    # Made-up messages, one file a trigger: "ann" falls silent, comes back and sends once more.
    files = [[("ann", 0), ("ann", 5), ("bob", 5)], [("bob", 500)], [("bob", 1000)], [("ann", 1010)], [("ann", 1020)]]
    schema = "msg_id long, sender string, sent_at timestamp, text string"
    for k, rows in enumerate(files):
        made = [(10 * k + i, s, dt.datetime.fromtimestamp(1_457_000_000 + t, dt.timezone.utc), "a b")
                for i, (s, t) in enumerate(rows)]
        (part,) = glob.glob(f"{_written(spark, made, schema, tmp_path / str(k))}/part-*.parquet")
        (tmp_path / "watched").mkdir(exist_ok=True)
        os.rename(part, tmp_path / "watched" / f"chat-{k}.parquet")
        source = replay_files(spark, f"{tmp_path}/watched", "chat-*.parquet", schema, max_files_per_trigger=1)
        totals = chat_streams.sender_state(source, f"{tmp_path}/out", f"{tmp_path}/checkpoint", 2, forget_after_s=60)
    got = {r.sender: (r.messages, r.tokens, r.last_sent - r.first_sent) for r in totals.collect()}
    assert got == {"ann": (4, 8, dt.timedelta(seconds=1020)), "bob": (3, 6, dt.timedelta(seconds=995))}
    stored = spark.read.parquet(f"{tmp_path}/out").where("sender = 'ann'")
    assert stored.select("since").distinct().count() == 2


def _written(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder))
    return folder
