"""Jobs that point support and the abuse team to suspicious accounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import abuse
from eventlens.plans.games import GAME_EVENTS_SQL, game_events
from eventlens.plans.geo import ip_rules
from eventlens.plans.items import ITEM_RECORDS_SQL, item_records
from eventlens.session import new_work_dir
from eventlens.sinks.files import save_durably

TAKEOVER_GAP = dt.timedelta(hours=1)


def account_takeover_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that log in from two provinces within an hour."""
    logins = abuse.placed_logins(game_events(spark, data_dir), ip_rules(spark, data_dir))
    return abuse.takeover_alerts(save_durably(logins, new_work_dir(spark, "placed_logins")), TAKEOVER_GAP)


def offline_item_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players whose items are used while they are not logged in, by day."""
    moments = abuse.player_moments(game_events(spark, data_dir), item_records(spark, data_dir))
    return abuse.offline_uses(save_durably(moments, new_work_dir(spark, "player_moments")))


# DuckDB statements over the raw tables, used to test the jobs above.

ACCOUNT_TAKEOVER_ALERTS_SQL = GAME_EVENTS_SQL + r"""
, a AS (SELECT DISTINCT account, event_time, ip, string_split(ip, '.') AS o FROM ev
        WHERE code = '2' AND regexp_matches(ip, '^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$')),
n AS (SELECT account, event_time, CAST(o[1] AS BIGINT) * 16777216 + CAST(o[2] AS BIGINT) * 65536
                                  + CAST(o[3] AS BIGINT) * 256 + CAST(o[4] AS BIGINT) AS ip_num
      FROM a WHERE list_max([CAST(x AS BIGINT) FOR x IN o]) <= 255),
placed AS (SELECT ip_num, arg_min(province, row(-lo, hi, province)) AS province
           FROM (SELECT DISTINCT ip_num FROM n) JOIN ip_rules ON ip_num BETWEEN lo AND hi GROUP BY 1),
l AS (SELECT DISTINCT account, event_time, province FROM n JOIN placed USING (ip_num)),
pairs AS (SELECT account, event_time AS from_time, province AS from_province,
                 lead(event_time) OVER w AS to_time, lead(province) OVER w AS to_province
          FROM l WINDOW w AS (PARTITION BY account ORDER BY event_time, province))
SELECT * FROM pairs WHERE from_province <> to_province AND to_time <= from_time + INTERVAL 1 HOUR
"""

OFFLINE_ITEM_USES_SQL = GAME_EVENTS_SQL + "," + ITEM_RECORDS_SQL.strip().removeprefix("WITH") + """
, moves AS (SELECT account, event_time AS moved, bool_or(code = '3') AS gone FROM ev
            WHERE code IN ('1', '2', '3') GROUP BY 1, 2)
SELECT CAST(i.event_time AS DATE) AS day, i.account, COUNT(*) AS uses, COUNT(*) FILTER (gone) AS offline_uses
FROM items i ASOF LEFT JOIN moves m ON i.account = m.account AND i.event_time >= m.moved
GROUP BY 1, 2 HAVING COUNT(*) FILTER (gone) > 0
"""
