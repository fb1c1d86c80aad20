"""Jobs over the game server log: parsing, filters, labels and KPIs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import churn, gamelog, kpi, sessions
from eventlens.session import new_work_dir
from eventlens.sinks import days
from eventlens.sinks.files import read_accepted, read_rejected, save_durably, write_quarantined
from eventlens.sources.tables import read_table

# Parameters of the standard reports.
REPORT_START = dt.date(2016, 3, 1)
REPORT_END = dt.date(2016, 3, 31)
WEEK_START = dt.date(2016, 3, 7)
WEEK_END = dt.date(2016, 3, 14)
RANGE_START = dt.datetime(2016, 3, 10)
RANGE_END = dt.datetime(2016, 3, 12)
TYPE_RANGE_CODE = "1"
TYPE_RANGE_START = dt.datetime(2016, 3, 5)
TYPE_RANGE_END = dt.datetime(2016, 3, 6)
EVENT_COLUMNS = ["line_id", "code", "event_time", "account"]
CHURN_CUTOFF = dt.datetime(2016, 3, 24)
CHURN_DAYS = 7


def game_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid game log lines as typed events."""
    return gamelog.parse_game_log(read_table(spark, data_dir, "game_log"))


def parse_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the game log, storing typed events and quarantined lines.

    One pass over the raw log writes both sides; the returned frame reads the
    typed events back.  The rejects sit beside them (see ``game_log_rejects``).
    """
    path = new_work_dir(spark, "game_log_parse")
    parsed, valid = gamelog.parse_columns(read_table(spark, data_dir, "game_log"))
    schema = write_quarantined(parsed, valid, gamelog.EVENT_COLUMNS, gamelog.REJECT_COLUMNS, path)
    return read_accepted(spark, path, gamelog.EVENT_COLUMNS, schema)


def game_log_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Quarantined lines of a stored parse at ``path``."""
    return read_rejected(spark, path, gamelog.REJECT_COLUMNS)


def game_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily DNU, DAU and next-day retention for March 2016, stored as a table."""
    report = kpi.daily_kpi_report(game_events(spark, data_dir), REPORT_START, REPORT_END)
    return save_durably(report, new_work_dir(spark, "game_kpi_report"))


def weekly_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI report of one week, from events stored by day, of which only the week's are read."""
    path = new_work_dir(spark, "events_by_day")
    days.add_rows(game_events(spark, data_dir), path, "line_id")
    return kpi.daily_kpi_report(days.read_range(spark, path, WEEK_START, WEEK_END), WEEK_START, WEEK_END)


def daily_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.daily_new_users(game_events(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.daily_active_users(game_events(spark, data_dir))


def daily_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.daily_active_users_approx(game_events(spark, data_dir))


def active_players_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active players, from sketches stored by day."""
    path = new_work_dir(spark, "player_sketches")
    days.add_summaries(kpi.player_sketches(game_events(spark, data_dir)), path, kpi.merged_sketches)
    return kpi.rolling_active_players(spark.read.parquet(path))


def next_day_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.next_day_retention(game_events(spark, data_dir))


def seven_day_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's registrations whose player logs in seven days later."""
    return kpi.retention_after(game_events(spark, data_dir), 7)


def returning_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.returning_registrations(game_events(spark, data_dir))


def distinct_player_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.distinct_player_days(game_events(spark, data_dir))


def events_in_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return gamelog.in_time_range(game_events(spark, data_dir), RANGE_START,
                                 RANGE_END).select(*EVENT_COLUMNS)


def events_of_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return gamelog.of_type(game_events(spark, data_dir), gamelog.LOGIN).select(*EVENT_COLUMNS)


def events_of_types(spark: SparkSession, data_dir: str) -> DataFrame:
    codes = [gamelog.REGISTER, gamelog.LOGIN]
    return gamelog.of_types(game_events(spark, data_dir), codes).select(*EVENT_COLUMNS)


def events_of_type_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return gamelog.of_type_in_range(game_events(spark, data_dir), TYPE_RANGE_CODE,
                                    TYPE_RANGE_START, TYPE_RANGE_END).select(*EVENT_COLUMNS)


def event_report_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return gamelog.with_report_days(game_events(spark, data_dir), 1).select(
        "line_id", "day", "offset_day")


def event_code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    codes = read_table(spark, data_dir, "event_codes")
    return gamelog.label_codes(game_events(spark, data_dir), codes).select(
        "line_id", "code", "name", "label")


def player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each LOGIN line with the LOGOUT that directly follows it, if any."""
    return sessions.player_sessions(game_events(spark, data_dir))


def peak_online_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak and average number of players online at once, per day."""
    return sessions.peak_online(sessions.online_spans(game_events(spark, data_dir)))


def player_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each player is to stay away for the week after the cutoff."""
    history = churn.login_history(game_events(spark, data_dir), CHURN_CUTOFF, CHURN_DAYS)
    return churn.churn_scores(save_durably(history, new_work_dir(spark, "login_history")))


# Per-code counts first, then the join, so only one row per code meets the
# code table.
EVENT_CODE_COUNTS_SPARK_SQL = """
SELECT c.code, c.name, e.events
FROM (SELECT code, COUNT(*) AS events FROM game_events GROUP BY code) e
JOIN event_codes c ON e.code = c.code
"""


def event_code_counts_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per documented code, written as SQL over two temporary views."""
    game_events(spark, data_dir).createOrReplaceTempView("game_events")
    read_table(spark, data_dir, "event_codes").createOrReplaceTempView("event_codes")
    return spark.sql(EVENT_CODE_COUNTS_SPARK_SQL)


# DuckDB statements over the raw tables, used to test the jobs above.

GAME_EVENTS_SQL = """
WITH parts AS (
  SELECT line_id, string_split(line, '|') AS f FROM game_log
), game_events AS (
  SELECT line_id, f[1] AS code, f[3] AS ip, f[4] AS account,
         CASE WHEN regexp_matches(f[2],
                '^[0-9]{4}年[0-9]{2}月[0-9]{2}日,[^,]*,[0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(regexp_replace(f[2], ',[^,]*,', ' '),
                                '%Y年%m月%d日 %H:%M:%S') END AS event_time
  FROM parts WHERE len(f) >= 4
), ev AS (
  SELECT * FROM game_events WHERE event_time IS NOT NULL
)
"""

GAME_LOG_PARSE_SQL = GAME_EVENTS_SQL + "SELECT line_id, code, event_time, ip, account FROM ev"

DAILY_NEW_USERS_SQL = GAME_EVENTS_SQL + """
SELECT CAST(event_time AS DATE) AS day, COUNT(*) AS dnu FROM ev WHERE code = '1' GROUP BY 1
"""

DAILY_ACTIVE_USERS_SQL = GAME_EVENTS_SQL + """
SELECT CAST(event_time AS DATE) AS day, COUNT(DISTINCT account) AS dau
FROM ev WHERE code IN ('1', '2') GROUP BY 1
"""

NEXT_DAY_RETENTION_SQL = GAME_EVENTS_SQL + """
, reg AS (SELECT account, CAST(event_time AS DATE) AS d FROM ev WHERE code = '1'),
back AS (SELECT DISTINCT account, CAST(event_time AS DATE) AS d FROM ev WHERE code = '2')
SELECT reg.d AS cohort_day, COUNT(*) AS registered, COUNT(back.account) AS retained,
       CAST(COUNT(back.account) AS DOUBLE) / COUNT(*) AS retention
FROM reg LEFT JOIN back ON back.account = reg.account AND back.d = reg.d + 1
GROUP BY reg.d
"""

RETURNING_REGISTRATIONS_SQL = GAME_EVENTS_SQL + """
SELECT line_id, account, CAST(event_time AS DATE) AS day FROM ev r
WHERE code = '1' AND EXISTS (
  SELECT 1 FROM ev l WHERE l.code = '2' AND l.account = r.account
    AND CAST(l.event_time AS DATE) = CAST(r.event_time AS DATE) + 1)
"""

GAME_KPI_REPORT_SQL = GAME_EVENTS_SQL + """
, sl AS (SELECT *, CAST(event_time AS DATE) AS d FROM ev
         WHERE event_time >= TIMESTAMP '2016-03-01' AND event_time < TIMESTAMP '2016-03-31'),
back AS (SELECT DISTINCT account, d FROM sl WHERE code = '2'),
reg AS (SELECT sl.d, (back.account IS NOT NULL) AS kept FROM sl
        LEFT JOIN back ON back.account = sl.account AND back.d = sl.d + 1
        WHERE sl.code = '1')
SELECT days.d AS day,
       (SELECT COUNT(*) FROM sl x WHERE x.d = days.d AND x.code = '1') AS dnu,
       (SELECT COUNT(DISTINCT account) FROM sl x
         WHERE x.d = days.d AND x.code IN ('1', '2')) AS dau,
       (SELECT CASE WHEN COUNT(*) = 0 THEN NULL
                    ELSE CAST(SUM(CASE WHEN kept THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) END
          FROM reg WHERE reg.d = days.d) AS retention
FROM (SELECT DISTINCT d FROM sl) days
"""

WEEKLY_KPI_REPORT_SQL = (GAME_KPI_REPORT_SQL.replace("2016-03-01", "2016-03-07")
                         .replace("2016-03-31", "2016-03-14"))

DISTINCT_PLAYER_DAYS_SQL = GAME_EVENTS_SQL + """
SELECT DISTINCT account, CAST(event_time AS DATE) AS day FROM ev WHERE code = '2'
"""

EVENTS_IN_TIME_RANGE_SQL = GAME_EVENTS_SQL + """
SELECT line_id, code, event_time, account FROM ev
WHERE event_time >= TIMESTAMP '2016-03-10 00:00:00' AND event_time < TIMESTAMP '2016-03-12 00:00:00'
"""

EVENTS_OF_TYPE_SQL = GAME_EVENTS_SQL + """
SELECT line_id, code, event_time, account FROM ev WHERE code = '2'
"""

EVENTS_OF_TYPES_SQL = GAME_EVENTS_SQL + """
SELECT line_id, code, event_time, account FROM ev WHERE code IN ('1', '2')
"""

EVENTS_OF_TYPE_IN_RANGE_SQL = GAME_EVENTS_SQL + """
SELECT line_id, code, event_time, account FROM ev WHERE code = '1'
  AND event_time >= TIMESTAMP '2016-03-05 00:00:00' AND event_time < TIMESTAMP '2016-03-06 00:00:00'
"""

EVENT_REPORT_DAYS_SQL = GAME_EVENTS_SQL + """
SELECT line_id, CAST(event_time AS DATE) AS day,
       CAST(CAST(event_time AS DATE) + INTERVAL 1 DAY AS DATE) AS offset_day FROM ev
"""

EVENT_CODE_LABELS_SQL = GAME_EVENTS_SQL + """
SELECT line_id, ev.code, c.name, c.label FROM ev LEFT JOIN event_codes c ON c.code = ev.code
"""

EVENT_CODE_COUNTS_SQL = GAME_EVENTS_SQL + """
SELECT ev.code, c.name, COUNT(*) AS events FROM ev JOIN event_codes c ON c.code = ev.code
GROUP BY ev.code, c.name
"""

PLAYER_SESSIONS_SQL = GAME_EVENTS_SQL + """
, o AS (
  SELECT line_id, account, code, event_time,
         lead(code) OVER (PARTITION BY account ORDER BY event_time, line_id) AS next_code,
         lead(event_time) OVER (PARTITION BY account ORDER BY event_time, line_id) AS next_time
  FROM ev WHERE code IN ('2', '3'))
SELECT line_id, account, event_time AS login_time,
       CASE WHEN next_code = '3' THEN next_time END AS logout_time,
       CAST(epoch(CASE WHEN next_code = '3' THEN next_time END) - epoch(event_time) AS BIGINT)
         AS seconds
FROM o WHERE code = '2'
"""

SEVEN_DAY_RETENTION_SQL = GAME_EVENTS_SQL + """
, reg AS (SELECT account, CAST(event_time AS DATE) AS d FROM ev WHERE code = '1'),
back AS (SELECT DISTINCT account, CAST(event_time AS DATE) AS d FROM ev WHERE code = '2')
SELECT reg.d AS cohort_day, COUNT(*) AS registered, COUNT(back.account) AS retained,
       CAST(COUNT(back.account) AS DOUBLE) / COUNT(*) AS retention
FROM reg LEFT JOIN back ON back.account = reg.account AND back.d = reg.d + 7
GROUP BY reg.d
"""

PEAK_ONLINE_PLAYERS_SQL = GAME_EVENTS_SQL + """
, o AS (SELECT account, code, event_time AS s,
               lead(code) OVER w AS next_code, lead(event_time) OVER w AS e
        FROM ev WHERE code IN ('1', '2', '3')
        WINDOW w AS (PARTITION BY account ORDER BY event_time, code = '3')),
spans AS (SELECT s, e FROM o WHERE code <> '3' AND next_code = '3' AND s < e),
cut AS (SELECT CAST(d AS DATE) AS day, greatest(s, d) AS s, least(e, d + INTERVAL 1 DAY) AS e
        FROM (SELECT *, unnest(generate_series(date_trunc('day', s), date_trunc('day', e - INTERVAL 1 SECOND),
                                               INTERVAL 1 DAY)) AS d FROM spans)),
online AS (SELECT m.day, m.s AS moment, COUNT(*) AS n FROM (SELECT DISTINCT day, s FROM cut) m
           JOIN cut c ON c.day = m.day AND c.s <= m.s AND m.s < c.e GROUP BY 1, 2)
SELECT day, MAX(n) AS peak, arg_min(moment, row(-n, moment)) AS peak_at,
       (SELECT SUM(epoch(e) - epoch(s)) / 86400 FROM cut c WHERE c.day = online.day) AS average
FROM online GROUP BY day
"""
