"""Suspicious accounts: against DuckDB statements, and small made-up logs."""

from __future__ import annotations

import datetime as dt

import pytest

from eventlens.operators import abuse
from eventlens.plans import abuse as jobs
from tests.compare import assert_same_rows, duck, rows_of_spark

CASES = [
    (jobs.account_takeover_alerts, jobs.ACCOUNT_TAKEOVER_ALERTS_SQL),
    (jobs.offline_item_uses, jobs.OFFLINE_ITEM_USES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


# Accounts, addresses and times below are made up for the tests.


def _at(hour, minute=0, second=0):
    return dt.datetime(2016, 3, 5, hour, minute, second)


def test_takeover_pairs(spark):
    rules = spark.createDataFrame([(16777216, 16777471, "North"), (33554432, 33554687, "South")],
                                  "lo long, hi long, province string")
    north, south = "1.0.0.7", "2.0.0.7"
    events = spark.createDataFrame([
        ("a", "2", _at(9, 59), north), ("a", "2", _at(9, 59), north),   # resent line
        ("a", "2", _at(10, 20), "9.9.9.9"),                              # no province, passed over
        ("a", "2", _at(10, 59), south),                                  # exactly one hour later
        ("a", "2", _at(11, 59, 1), north),                               # one second too late
        ("b", "2", _at(8), south), ("b", "2", _at(8), north),            # same second
        ("c", "2", _at(8), south), ("c", "1", _at(8, 1), north),         # registering is no login
        ("c", "2", _at(8, 2), south),
    ], "account string, code string, event_time timestamp, ip string")
    assert rows_of_spark(abuse.takeover_alerts(abuse.placed_logins(events, rules), dt.timedelta(hours=1))) == [
        ("a", _at(9, 59), "North", _at(10, 59), "South"), ("b", _at(8), "North", _at(8), "South")]


def test_offline_uses(spark):
    events = spark.createDataFrame([
        ("a", "2", _at(6)), ("a", "3", _at(8)), ("a", "2", _at(12, 30)), ("a", "3", _at(12, 30)),
        ("b", "2", _at(6)),
    ], "account string, code string, event_time timestamp")
    uses = spark.createDataFrame([
        ("a", _at(5)),                     # before the first known move
        ("a", _at(7, 59, 59)), ("a", _at(8)), ("a", _at(8)),
        ("a", _at(11)),                    # hours after leaving
        ("a", _at(12, 30)),                # a logout of the same second is the later move
        ("b", _at(23)), ("c", _at(9)),     # never left; never seen
    ], "account string, event_time timestamp")
    got = rows_of_spark(abuse.offline_uses(abuse.player_moments(events, uses)))
    assert got == [(dt.date(2016, 3, 5), "a", 6, 4)]
