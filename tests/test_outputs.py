"""Stored outputs: sorted text lines, quarantine tables, one folder per host."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventlens.plans import chat as chat_jobs
from eventlens.plans import games
from eventlens.plans import web as web_jobs
from eventlens.sinks.files import read_rejected
from tests.compare import duck


def _shared(spark) -> str:
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    return root[len("file:"):] if root.startswith("file:") else root


def _latest(spark, name: str) -> str:
    runs = glob.glob(os.path.join(_shared(spark), "eventlens", name, "*"))
    return max(runs, key=os.path.getmtime)


def test_word_count_lines_are_sorted(spark, sf001):
    counts = {r.word: r.n for r in chat_jobs.word_count(spark, sf001).collect()}
    files = sorted(glob.glob(os.path.join(_latest(spark, "word_count"), "text", "part-*")))
    lines = [ln for f in files for ln in open(f, encoding="utf-8").read().split("\n")[:-1]]
    assert len(lines) == len(counts)
    parsed = []
    for ln in lines:
        assert ln.startswith("(") and ln.endswith(")")
        word, n = ln[1:-1].rsplit(",", 1)
        parsed.append((word, int(n)))
    assert dict(parsed) == counts
    keys = [(-n, w.encode("utf-8")) for w, n in parsed]
    assert keys == sorted(keys)


def test_game_log_rejects_hold_every_invalid_line(spark, sf001):
    events = games.parse_game_log(spark, sf001)
    rejects = read_rejected(spark, _latest(spark, "game_log_parse"), ["line_id", "line"])
    total = spark.read.parquet(f"{sf001}/game_log.parquet").count()
    assert events.count() + rejects.count() == total
    invalid = duck(sf001).execute(games.GAME_EVENTS_SQL + """
        SELECT COUNT(*) FROM game_log WHERE line_id NOT IN (SELECT line_id FROM ev)""").fetchall()
    assert rejects.count() == invalid[0][0]
    raw = spark.read.parquet(f"{sf001}/game_log.parquet").select("line_id", "line")
    assert rejects.join(raw, ["line_id", "line"], "left_anti").count() == 0


def test_each_host_folder_holds_only_its_host(spark, sf001):
    web_jobs.top_urls_host_folders(spark, sf001)
    root = _latest(spark, "top_urls_host_folders")
    folders = [d for d in os.listdir(root) if d.startswith("folder=")]
    assert len(folders) > 3
    for d in folders:
        rows = spark.read.parquet(os.path.join(root, d))
        hosts = {r.host for r in rows.select("host").distinct().collect()}
        assert len(hosts) == 1
        assert rows.count() <= 2 and rows.where(F.col("rank") > 2).count() == 0
