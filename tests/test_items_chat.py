"""Item topic, chat and cross-source jobs against DuckDB statements and small cases."""

from __future__ import annotations

import datetime as dt

import pytest

from eventlens.operators import chat, items


def test_tokens_follow_single_space_rule(spark):
    texts = [(1, "a b  c "), (2, ""), (3, "   "), (4, " x"), (5, "Hello\tHELLO　hi"),
             (6, "  two  ")]
    msgs = spark.createDataFrame(texts, "msg_id long, text string")
    got = {}
    for r in chat.tokens(msgs).collect():
        got.setdefault(r.msg_id, []).append((r.pos, r.word))
    assert [w for _, w in sorted(got[1])] == ["a", "b", "", "c"]
    assert got[2] == [(0, "")] and 3 not in got
    assert [w for _, w in sorted(got[4])] == ["", "x"]
    assert [w for _, w in sorted(got[5])] == ["Hello\tHELLO　hi"]
    assert [w for _, w in sorted(got[6])] == ["", "", "two"]


# Item-use records and chat texts below are made up for the tests.


def _record(rid, account, code, item, when, qty="1", gold="5", sep="\t"):
    fields = [str(rid), "s01", "1.2.3.4", code, "10", "m01", "", account, item, qty, gold, "",
              when]
    return sep.join(fields)


def test_mean_gap_divides_by_n_and_dedupes(spark):
    base = dt.datetime(2016, 3, 1, 0, 0, 0)
    rows = []
    for i, secs in enumerate([0, 3, 9]):
        t = (base + dt.timedelta(seconds=secs)).strftime("%Y-%m-%d %H:%M:%S")
        rows.append(("u", _record(i, "u", "10", "剑", t), "gamelog", 0, i, base))
    rows.append(rows[-1])                                            # redelivered copy
    rows.append(("v", _record(9, "v", "10", "剑", "2016-03-01 00:00:01"), "gamelog", 0, 9, base))
    rows.append(("v", _record(10, "v", "10", "剑", "2016-03-01T00:00:02"), "gamelog", 0, 10, base))
    rows.append(("v", _record(11, "v", "10", "剑", "2016-03-01 00:00:03", qty="x"), "gamelog", 0,
                 11, base))
    df = spark.createDataFrame(rows, "key string, value string, topic string, partition int, "
                                     "offset long, timestamp timestamp")
    uses = items.uses_of(items.valid_records(df), "10", "剑")
    got = [(r.account, r.n, r.gap_ms) for r in items.mean_gap(uses).collect()]
    assert got == [("u", 3, 3000.0)]
    assert sorted(r.offset for r in items.rejected_records(df).collect()) == [10, 11]
    windows = items.window_use_times(uses).collect()
    assert [(w.window_end, len(w.times)) for w in windows] == [(dt.datetime(2016, 3, 1, 0, 0, 10), 3)]
