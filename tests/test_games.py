"""Game log jobs against DuckDB statements, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from eventlens.operators import churn, gamelog, sessions
from eventlens.plans import games, overview
from tests.compare import assert_same_rows, duck

CASES = [
    (games.parse_game_log, games.GAME_LOG_PARSE_SQL),
    (games.daily_new_users, games.DAILY_NEW_USERS_SQL),
    (games.daily_active_users, games.DAILY_ACTIVE_USERS_SQL),
    (games.next_day_retention, games.NEXT_DAY_RETENTION_SQL),
    (games.returning_registrations, games.RETURNING_REGISTRATIONS_SQL),
    (games.game_kpi_report, games.GAME_KPI_REPORT_SQL),
    (games.weekly_kpi_report, games.WEEKLY_KPI_REPORT_SQL),
    (games.distinct_player_days, games.DISTINCT_PLAYER_DAYS_SQL),
    (games.events_in_time_range, games.EVENTS_IN_TIME_RANGE_SQL),
    (games.events_of_type, games.EVENTS_OF_TYPE_SQL),
    (games.events_of_types, games.EVENTS_OF_TYPES_SQL),
    (games.events_of_type_in_range, games.EVENTS_OF_TYPE_IN_RANGE_SQL),
    (games.event_report_days, games.EVENT_REPORT_DAYS_SQL),
    (games.event_code_labels, games.EVENT_CODE_LABELS_SQL),
    (games.event_code_counts_sql, games.EVENT_CODE_COUNTS_SQL),
    (games.player_sessions, games.PLAYER_SESSIONS_SQL),
    (games.seven_day_retention, games.SEVEN_DAY_RETENTION_SQL),
    (games.peak_online_players, games.PEAK_ONLINE_PLAYERS_SQL),
    (overview.purchase_conversion, overview.PURCHASE_CONVERSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


# Log lines, accounts and addresses below are made up for the tests.


def _lines(spark, rows):
    return spark.createDataFrame(rows, "line_id long, line string")


def test_parse_rules(spark):
    lines = _lines(spark, [
        (1, "1|2016年03月01日,星期二,00:00:00|1.2.3.4|acc|s01|1"),
        (2, "2|2016年03月305日,星期二,00:00:00|1.2.3.4|acc|s01|1"),   # impossible day
        (3, "2|2016年03月01日,星期二,00:00:0"),                          # truncated
        (4, ""),
        (5, "2| 2016年03月01日,星期二,00:00:00|1.2.3.4|acc"),          # padded time
        (6, "99|2016年02月29日,Mon,23:59:59|x|Bob \r|"),
    ])
    got = {r.line_id: r for r in gamelog.parse_game_log(lines).collect()}
    assert sorted(got) == [1, 6]
    assert got[6].account == "Bob \r" and got[6].code == "99"
    assert got[1].event_time == dt.datetime(2016, 3, 1)
    rejected = sorted(r.line_id for r in gamelog.rejected_lines(lines).collect())
    assert rejected == [2, 3, 4, 5]


def test_empty_code_list_keeps_nothing(spark):
    lines = _lines(spark, [(1, "1|2016年03月01日,星期二,00:00:00|ip|a")])
    assert gamelog.of_types(gamelog.parse_game_log(lines), []).count() == 0


def test_approx_dau_within_five_percent(spark, sf001):
    exact = {r.day: r.dau for r in games.daily_active_users(spark, sf001).collect()}
    approx = {r.day: r.dau_estimate for r in games.daily_active_users_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= max(1, 0.05 * n)


def test_sessions_cross_bucket_boundaries(spark):
    t = "2016年03月{:02d}日,x,{}"
    lines = _lines(spark, [
        (1, f"2|{t.format(1, '10:59:00')}|ip|a"),   # closed in the next hour
        (2, f"3|{t.format(1, '11:01:00')}|ip|a"),
        (3, f"2|{t.format(1, '12:00:00')}|ip|a"),   # followed by another login
        (4, f"2|{t.format(1, '23:59:59')}|ip|a"),   # closed on the next day
        (5, f"3|{t.format(2, '00:00:09')}|ip|a"),
        (6, f"2|{t.format(3, '08:00:00')}|ip|a"),   # never closed
        (7, f"3|{t.format(1, '09:00:00')}|ip|b"),   # logout without login
    ])
    for bucket in ["minute", "hour", "day"]:
        got = {r.line_id: r.seconds for r in
               sessions.player_sessions(gamelog.parse_game_log(lines), bucket).collect()}
        assert got == {1: 120, 3: None, 4: 10, 6: None}


def test_peak_online_over_midnight(spark):
    t = "2016年03月{:02d}日,x,{}"
    lines = _lines(spark, [
        (1, f"2|{t.format(1, '22:00:00')}|ip|a"),   # online over midnight and the whole next day
        (2, f"3|{t.format(3, '06:00:00')}|ip|a"),
        (3, f"1|{t.format(1, '23:00:00')}|ip|b"),
        (4, f"3|{t.format(2, '00:00:00')}|ip|b"),   # gone at midnight
        (5, f"3|{t.format(1, '23:00:00')}|ip|c"),   # comes and goes in one second
        (6, f"2|{t.format(1, '23:00:00')}|ip|c"),
        (7, f"2|{t.format(3, '06:00:00')}|ip|d"),   # comes as a leaves
        (8, f"3|{t.format(3, '12:00:00')}|ip|d"),
        (9, f"3|{t.format(3, '12:00:00')}|ip|d"),   # resent
    ])
    spans = sessions.online_spans(gamelog.parse_game_log(lines))
    got = {r.day.day: (r.peak, r.peak_at, r.average * 24) for r in sessions.peak_online(spans).collect()}
    assert got == {1: (2, dt.datetime(2016, 3, 1, 23), pytest.approx(3)),
                   2: (1, dt.datetime(2016, 3, 2), pytest.approx(24)),
                   3: (1, dt.datetime(2016, 3, 3), pytest.approx(12))}


def test_churn_scores_rank_players_and_ignore_later_lines(spark, sf001, scratch):
    events = games.game_events(spark, sf001)
    score = lambda rows: {r.account: r for r in churn.churn_scores(
        churn.login_history(rows, games.CHURN_CUTOFF, games.CHURN_DAYS)).collect()}
    full, cut = score(events), score(events.where(events.event_time < games.CHURN_CUTOFF))
    assert full.keys() == cut.keys()
    assert max(abs(full[a].score - cut[a].score) for a in full) < 0.001
    gone = [r.score for r in full.values() if r.churned]
    back = [r.score for r in full.values() if not r.churned]
    wins = sum((g > b) + (g == b) / 2 for g in gone for b in back)
    assert wins >= 0.8 * len(gone) * len(back)
    share = len(gone) / len(full)
    assert sum((r.score - r.churned) ** 2 for r in full.values()) / len(full) < share * (1 - share)


def test_churn_without_lessons_or_players(spark):
    lines = _lines(spark, [(1, "2|2016年03月23日,x,10:00:00|ip|a")])
    history = lambda rows: churn.login_history(gamelog.parse_game_log(rows), games.CHURN_CUTOFF, 7)
    assert [tuple(r) for r in churn.churn_scores(history(lines)).collect()] == [("a", True, 0.5)]
    assert churn.churn_scores(history(lines.limit(0))).count() == 0
