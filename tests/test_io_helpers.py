"""Composite keys, key/value clients and per-partition actions."""

from __future__ import annotations

import glob
import json
import os
import tempfile

from eventlens.operators import keys
from eventlens.operators.partitions import for_each_partition
from eventlens.sinks.keyvalue import write_with_client


def test_struct_and_text_keys_round_trip(spark):
    df = spark.createDataFrame([("u_1", "st1", 3), ("u2", "st_2", 4)],
                               "user string, station string, n int")
    packed = keys.with_struct_key(df, ["user", "station"]).drop("user", "station")
    back = keys.unpack_struct_key(packed)
    assert sorted(back.collect()) == sorted(df.select("n", "user", "station").collect())
    text = keys.with_text_key(df, ["station", "user"]).drop("user", "station")
    assert sorted(r.key for r in text.collect()) == ["st1_u_1", "st_2_u2"]
    # The last part may hold the separator; earlier parts may not.
    unpacked = keys.unpack_text_key(text.where("n = 3"), ["station", "user"])
    assert [(r.station, r.user) for r in unpacked.collect()] == [("st1", "u_1")]


class FileClient:
    """A key/value client for the test that appends each set() to its own file."""

    def __init__(self, folder):
        fd, self.path = tempfile.mkstemp(dir=folder, suffix=".jsonl")
        self.out = os.fdopen(fd, "w", encoding="utf-8")

    def set(self, key, value):
        self.out.write(json.dumps([key, value], ensure_ascii=False) + "\n")

    def close(self):
        self.out.close()


def test_key_values_go_through_one_client_per_partition(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pairs = spark.createDataFrame([(f"acc{i}_1457000000000", str(i / 10)) for i in range(50)],
                                  "key string, value string").repartition(4)
    write_with_client(pairs, lambda: FileClient(folder))
    files = glob.glob(os.path.join(folder, "*.jsonl"))
    assert len(files) == 4
    got = dict(json.loads(ln) for f in files for ln in open(f, encoding="utf-8"))
    assert got == {f"acc{i}_1457000000000": str(i / 10) for i in range(50)}


def test_for_each_partition_sees_every_row_once(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def consume(client, rows):
        for r in rows:
            client.set(str(r.n), "")

    df = spark.range(1, 10).withColumnRenamed("id", "n").repartition(3)
    for_each_partition(df, lambda: FileClient(folder), consume, batch_rows=2)
    seen = [json.loads(ln)[0] for f in glob.glob(os.path.join(folder, "*.jsonl"))
            for ln in open(f, encoding="utf-8")]
    assert sorted(int(s) for s in seen) == list(range(1, 10))


def test_literal_rows_are_spread_and_typed(spark):
    from eventlens.sources.literal import literal_rows

    # Host names made up for the test.
    hosts = literal_rows(spark, [("www.a.example",), ("bbs.a.example",), ("pay.a.example",)],
                         "host string", partitions=2)
    assert hosts.rdd.getNumPartitions() == 2
    assert sorted(r.host for r in hosts.collect()) == ["bbs.a.example", "pay.a.example",
                                                       "www.a.example"]
