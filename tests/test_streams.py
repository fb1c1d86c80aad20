"""Stream jobs against DuckDB statements, and restarts over split input."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlens.operators import chat, items
from eventlens.plans import streams
from eventlens.streaming import chat as chat_streams
from eventlens.streaming import items as item_streams
from eventlens.streaming import players
from eventlens.streaming.sinks import BatchFolders, read_latest, run_available, start_stream
from eventlens.streaming.sources import replay_files, replay_table
from tests.compare import assert_same_rows, duck, rows_of_spark


def _split(spark, data_dir, name, parts, order):
    """Write table ``name`` as ``parts`` files, dealt by ``order``, into a new folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    bucket = F.ntile(parts).over(Window.orderBy(*order))
    pdf = df.withColumn("_b", bucket).toPandas()
    for b in sorted(pdf["_b"].unique()):
        pdf[pdf["_b"] == b].drop(columns="_b").to_parquet(
            os.path.join(folder, f"{name}-{int(b):03d}.parquet"), index=False,
            coerce_timestamps="us", allow_truncated_timestamps=True)
    return folder, df.schema


def _waves(staged, watched, name, waves):
    """Copy staged files into the watched folder in ``waves`` groups, one group per yield."""
    files = sorted(f for f in os.listdir(staged) if f.startswith(name))
    step = -(-len(files) // waves)
    for i in range(0, len(files), step):
        for f in files[i:i + step]:
            shutil.copy(os.path.join(staged, f), os.path.join(watched, f))
        yield


def test_running_count_survives_restarts(spark, sf001):
    staged, schema = _split(spark, sf001, "chat_stream", 6, ["received_at", "msg_id"])
    watched = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for _ in _waves(staged, watched, "chat_stream", 3):  # stop and restart between waves
        src = replay_files(spark, watched, "chat_stream-*.parquet", schema,
                           max_files_per_trigger=1)
        result = chat_streams.running_word_counts(src, f"{work}/out", f"{work}/ck")
    want = chat.word_count(spark.read.parquet(f"{sf001}/chat_stream.parquet"))
    assert rows_of_spark(result) == rows_of_spark(want)


def test_ingest_is_exactly_once_across_restarts(spark, sf001):
    staged, schema = _split(spark, sf001, "item_topic", 4, ["timestamp", "offset"])
    watched = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for _ in _waves(staged, watched, "item_topic", 2):
        src = replay_files(spark, watched, "item_topic-*.parquet", schema, max_files_per_trigger=1)
        result = item_streams.ingest(src, f"{work}/out", f"{work}/ck")
    want = items.valid_records(spark.read.parquet(f"{sf001}/item_topic.parquet"))
    assert result.count() == want.count()
    assert rows_of_spark(result) == rows_of_spark(want)
    rejected = item_streams.quarantined(spark, f"{work}/out")
    assert rejected.count() == items.rejected_records(
        spark.read.parquet(f"{sf001}/item_topic.parquet")).dropDuplicates(items.RECORD_KEY).count()


ORDERS = {
    "hashed": lambda time, key: [F.xxhash64(*key)],
    "reversed": lambda time, key: [F.col(time).desc(), *key],
}


def _online_players(src, out, checkpoint):
    run_available(players.presence(src, out), checkpoint)
    return players.online_players(src.sparkSession, out)


def _in_waves(spark, data_dir, name, order, job):
    """Run ``job`` one file per trigger, stopped and started again halfway."""
    staged, schema = _split(spark, data_dir, name, 4, order)
    watched = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for _ in _waves(staged, watched, name, 2):
        src = replay_files(spark, watched, f"{name}-*.parquet", schema, max_files_per_trigger=1)
        result = job(src, f"{work}/out", f"{work}/ck")
    return result, f"{work}/out"


@pytest.mark.parametrize("order", ORDERS)
def test_sliding_counts_lose_nothing_out_of_order(spark, sf001, order):
    result, _ = _in_waves(spark, sf001, "chat_stream", ORDERS[order]("received_at", ["msg_id"]),
                          chat_streams.sliding_word_counts)
    assert_same_rows(result, duck(sf001), streams.STREAM_SLIDING_WORD_COUNT_SQL)


def test_a_started_stream_takes_up_new_files(spark, sf001):
    staged, schema = _split(spark, sf001, "chat_stream", 2, ["msg_id"])
    watched = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = replay_files(spark, watched, "chat_stream-*.parquet", schema)
    query = start_stream(src.writeStream.format("parquet"), f"{work}/ck", f"{work}/out", "1 second")
    seen = []
    for _ in _waves(staged, watched, "chat_stream", 2):
        query.processAllAvailable()
        assert query.isActive
        seen.append(spark.read.parquet(f"{work}/out").count())
    query.stop()
    total = spark.read.parquet(f"{sf001}/chat_stream.parquet").count()
    assert 0 < seen[0] < seen[1] == total


def test_alerts_are_stored_as_key_values(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    alerts = item_streams.burst_alerts(replay_table(spark, sf001, "item_topic"), f"{work}/out",
                                       f"{work}/ck", "10", "赤霄古剑")
    kv = {r.key: r.value for r in item_streams.alert_store(spark, f"{work}/out").collect()}
    assert len(kv) == alerts.count() > 0
    for a in alerts.collect():
        key = f"{a.account}_{int(a.window_end.timestamp() * 1000)}"
        assert float(kv[key]) == pytest.approx(a.gap_ms / 1000)


def test_sender_state_survives_restarts(spark, sf001):
    from eventlens.functions.tokens import token_count

    staged, schema = _split(spark, sf001, "chat_stream", 4, ["received_at", "msg_id"])
    watched = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for _ in _waves(staged, watched, "chat_stream", 2):
        src = replay_files(spark, watched, "chat_stream-*.parquet", schema,
                           max_files_per_trigger=1)
        result = chat_streams.sender_state(src, f"{work}/out", f"{work}/ck")
    chat_rows = spark.read.parquet(f"{sf001}/chat_stream.parquet")
    want = chat_rows.groupBy("sender").agg(
        F.count("*").alias("messages"), F.sum(token_count("text")).alias("tokens"),
        F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent"))
    assert rows_of_spark(result) == rows_of_spark(want)


def test_replay_reads_a_table_stored_as_a_folder(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{sf001}/chat_stream.parquet").repartition(3).write.parquet(
        f"{folder}/chat_stream.parquet")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    result = chat_streams.ingest_lines(replay_table(spark, folder, "chat_stream"),
                                       f"{work}/out", f"{work}/ck")
    want = spark.read.parquet(f"{sf001}/chat_stream.parquet").select("msg_id", "received_at",
                                                                      "text")
    assert rows_of_spark(result) == rows_of_spark(want)


def test_empty_capture_gives_empty_results(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = spark.read.parquet(f"{sf001}/chat_stream.parquet").schema
    src = replay_files(spark, folder, "chat_stream-*.parquet", schema)
    assert chat_streams.running_word_counts(src, f"{work}/out", f"{work}/ck").count() == 0


def test_bounded_lateness_keeps_results_when_nothing_is_late(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bounded = item_streams.burst_alerts(replay_table(spark, sf001, "item_topic"), f"{work}/out",
                                        f"{work}/ck", "10", "赤霄古剑",
                                        event_lateness="3650 days")
    want = streams.item_burst_alerts_stream(spark, sf001)
    assert rows_of_spark(bounded) == rows_of_spark(want)


@pytest.mark.parametrize("order", ORDERS)
def test_online_players_lose_nothing_out_of_order(spark, sf001, order):
    result, _ = _in_waves(spark, sf001, "game_log", ORDERS[order]("line_id", ["line"]), _online_players)
    assert_same_rows(result, duck(sf001), streams.ONLINE_PLAYERS_SQL)


def _comeback_reminders(src, out, checkpoint):
    run_available(players.player_days(src, out), checkpoint)
    return players.comeback_reminders(src.sparkSession, out, dt.timedelta(days=1))


@pytest.mark.parametrize("order", ORDERS)
def test_comeback_reminders_lose_nothing_out_of_order(spark, sf001, order):
    result, _ = _in_waves(spark, sf001, "game_log", ORDERS[order]("line_id", ["line"]), _comeback_reminders)
    assert_same_rows(result, duck(sf001), streams.COMEBACK_REMINDERS_SQL)


def test_players_fall_due_through_the_lines_of_others(spark):
    # Made-up game log lines, one wave after another.
    watched = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    line = lambda code, day, time, account: (0, f"{code}|2016年03月{day:02d}日,x,{time}|ip|{account}")
    waves = [
        ([line(1, 5, "10:00:00", "a"), line(2, 5, "10:00:00", "a"), line(1, 5, "09:00:00", "b")], []),
        ([line(9, 6, "09:59:59", "c")], ["b"]),
        ([line(9, 6, "10:00:00", "c"), line(2, 6, "10:00:00", "a")], ["a", "b"]),  # a's login came too late
        ([line(2, 6, "08:59:59", "b")], ["a"]),                                      # a late line of b's login
        ([line(1, 5, "08:00:00", "b")], ["a", "b"]),                                 # b had registered earlier
    ]
    for n, (rows, want) in enumerate(waves):
        df = spark.createDataFrame(rows, "line_id long, line string")
        df.toPandas().to_parquet(f"{watched}/log-{n}.parquet", index=False)
        src = replay_files(spark, watched, "log-*.parquet", df.schema)
        got = _comeback_reminders(src, f"{work}/out", f"{work}/ck")
        assert sorted(r.account for r in got.collect()) == want, n


def test_compaction_keeps_the_latest_rows(spark, scratch):
    out = f"{scratch}/compacted"
    store = BatchFolders(out, keys=["k"], compact_every=2)
    plain = BatchFolders(f"{out}-plain")
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", None)], [("c", 5)]]
    for n in [0, 1, 1, 2, 3, 3, 4]:  # batches 1 and 3 are replayed
        rows = spark.createDataFrame(batches[n], "k string, v int")
        store(rows, n)
        plain(rows, n)
    want = [("a", 2), ("b", None), ("c", 5)]
    assert rows_of_spark(read_latest(spark, f"{out}-plain", ["k"])) == want
    latest = read_latest(spark, out, ["k"], "k string, v int")
    assert rows_of_spark(latest) == want
    read = {f.split("/")[-2] for f in latest.inputFiles() if "_latest" in f}
    assert read == {"3"}


def test_the_latest_rows_of_a_single_batch_are_read_without_a_shuffle(spark, scratch):
    out = f"{scratch}/single"
    store = BatchFolders(out, keys=["k"])
    read = lambda: read_latest(spark, out, ["k"], "k string, v int", once_per_batch=True)
    shuffles = lambda df: "Exchange" in df._jdf.queryExecution().toString()
    assert read().count() == 0
    store(spark.createDataFrame([("a", 1), (None, 2), ("c", None)], "k string, v int"), 0)
    assert {tuple(r) for r in read().collect()} == {("a", 1), (None, 2), ("c", None)} and not shuffles(read())
    store(spark.createDataFrame([("a", 3), ("c", 4)], "k string, v int"), 1)
    assert {tuple(r) for r in read().collect()} == {("a", 3), (None, 2), ("c", 4)} and shuffles(read())
