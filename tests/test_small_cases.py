"""Small hand-built cases with known answers, including odd spacing and ties."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from eventlens.streaming import chat as chat_streams
from eventlens.streaming.sources import replay_files

# Players, scores and chat lines below are made up for the tests.


def _roster(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")


def _write_batch(folder, name, rows):
    import pandas as pd

    pd.DataFrame(rows, columns=["msg_id", "channel", "sender", "sent_at", "received_at", "text"]) \
        .to_parquet(os.path.join(folder, name), index=False, coerce_timestamps="us",
                    allow_truncated_timestamps=True)


def test_line_stream_counts_per_batch_and_running(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t0 = dt.datetime(2016, 3, 1, 0, 0, 0)
    t1 = t0 + dt.timedelta(seconds=7)
    first = [(1, "world", "s", t0, t0, "heal boss heal tank"),
             (2, "world", "s", t0, t0, "  heal  "),     # leading, doubled, trailing spaces
             (3, "world", "s", t0, t0, ""),              # one empty token
             (4, "world", "s", t0, t0, "   ")]           # no token
    second = [(5, "world", "s", t1, t1, "heal mage")]
    _write_batch(folder, "chat-0.parquet", first)
    schema = spark.read.parquet(os.path.join(folder, "chat-0.parquet")).schema
    _write_batch(folder, "chat-1.parquet", second)

    src = replay_files(spark, folder, "chat-*.parquet", schema, max_files_per_trigger=1)
    per_batch = chat_streams.batch_word_counts(src, f"{work}/b", f"{work}/bc")
    got = {(r.batch_start, r.word): r.n for r in per_batch.collect()}
    assert got == {(t0, "heal"): 3, (t0, "boss"): 1, (t0, "tank"): 1, (t0, ""): 3,
                   (t1 - dt.timedelta(seconds=2), "heal"): 1,
                   (t1 - dt.timedelta(seconds=2), "mage"): 1}

    src = replay_files(spark, folder, "chat-*.parquet", schema, max_files_per_trigger=1)
    running = chat_streams.running_word_counts(src, f"{work}/r", f"{work}/rc")
    assert {r.word: r.n for r in running.collect()} == {
        "heal": 4, "boss": 1, "tank": 1, "mage": 1, "": 3}


def _java_space_split(text: str) -> list[str]:
    """Java's String.split(" "): trailing empty tokens dropped, "" gives [""]."""
    if text == "":
        return [""]
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=[" ", "a", "B", "\t", "\n", "\r", "　", "é"], max_size=12),
                min_size=1, max_size=40))
def test_tokens_follow_java_split(spark, texts):
    from eventlens.operators.chat import tokens

    msgs = spark.createDataFrame(list(enumerate(texts)), "msg_id long, text string")
    got = {}
    for r in tokens(msgs).collect():
        got.setdefault(r.msg_id, []).append((r.pos, r.word))
    for i, text in enumerate(texts):
        assert [w for _, w in sorted(got.get(i, []))] == _java_space_split(text)


def test_integers_end_where_the_text_ends(spark):
    from eventlens.functions.integers import is_int32

    texts = ["12", "12\n", "12\r", "12\r\n", " 12", "+7", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.ok for r in df.select(is_int32("t").alias("ok")).collect()] == [
        True, False, False, False, False, True, False]
