"""Jobs that combine several sources: intake counts and per-player days."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.fields import field, parse_split, rows_where
from eventlens.functions.times import parse_iso_time, report_day
from eventlens.operators import gamelog, items, kpi
from eventlens.operators.items import FIELD_COUNT, RECORD_KEY
from eventlens.plans.games import GAME_EVENTS_SQL, game_events
from eventlens.plans.items import topic_records
from eventlens.sources.tables import read_table

LOG_TABLES = ["game_log", "item_topic", "web_access", "station_log", "chat_stream"]
BOUGHT = "12"
CONVERSION_DAYS = 7


def raw_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(source, rows): every received row of each log table, invalid ones too."""
    counts = [read_table(spark, data_dir, name).agg(F.count("*").alias("rows"))
              .select(F.lit(name).alias("source"), "rows") for name in LOG_TABLES]
    return reduce(DataFrame.unionByName, counts)


def player_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(account, day, logins, item_uses, messages) per player and UTC day.

    Each source is reduced to counts per (account, day) first; the three
    small results are stacked and summed, which needs no outer joins.
    """
    logins = (gamelog.of_type(gamelog.parse_game_log(read_table(spark, data_dir, "game_log")),
                              gamelog.LOGIN)
              .groupBy("account", report_day("event_time").alias("day"))
              .agg(F.count("*").alias("logins")))

    records = read_table(spark, data_dir, "item_topic")
    fields = parse_split(records, "value", "\t", lambda p: F.struct(
        field(p, 7).alias("account"), parse_iso_time(field(p, 12)).alias("event_time"),
        F.size(p).alias("_nf")), RECORD_KEY)
    dated = fields.select(*RECORD_KEY, "account", "event_time", (
        (F.col("_nf") == FIELD_COUNT) & F.col("event_time").isNotNull()).alias("_dated"))
    uses = (rows_where(dated, "_dated")
            .dropDuplicates(RECORD_KEY)
            .groupBy("account", report_day("event_time").alias("day"))
            .agg(F.count("*").alias("item_uses")))

    chats = (read_table(spark, data_dir, "chat_stream")
             .groupBy(F.col("sender").alias("account"), report_day("sent_at").alias("day"))
             .agg(F.count("*").alias("messages")))

    zero = F.lit(0).cast("bigint")
    stacked = (logins.select("account", "day", "logins", zero.alias("item_uses"),
                             zero.alias("messages"))
               .unionByName(uses.select("account", "day", zero.alias("logins"), "item_uses",
                                        zero.alias("messages")))
               .unionByName(chats.select("account", "day", zero.alias("logins"),
                                         zero.alias("item_uses"), "messages")))
    return stacked.groupBy("account", "day").agg(
        F.sum("logins").alias("logins"), F.sum("item_uses").alias("item_uses"),
        F.sum("messages").alias("messages"))


def purchase_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's new players who buy an item within seven days."""
    records = items.valid_records(topic_records(spark, data_dir), dedupe=False)
    return kpi.purchase_conversion(game_events(spark, data_dir), records.where(F.col("code") == BOUGHT),
                                   CONVERSION_DAYS)


# DuckDB statements over the raw tables, used to test the jobs above.

RAW_LINE_COUNTS_SQL = """
SELECT 'game_log' AS source, COUNT(*) AS "rows" FROM game_log
UNION ALL SELECT 'item_topic', COUNT(*) FROM item_topic
UNION ALL SELECT 'web_access', COUNT(*) FROM web_access
UNION ALL SELECT 'station_log', COUNT(*) FROM station_log
UNION ALL SELECT 'chat_stream', COUNT(*) FROM chat_stream
"""

PLAYER_DAILY_SUMMARY_SQL = r"""
WITH gp AS (SELECT string_split(line, '|') AS f FROM game_log),
g AS (SELECT f[1] AS code, f[4] AS account,
        CASE WHEN regexp_matches(f[2],
               '^[0-9]{4}年[0-9]{2}月[0-9]{2}日,[^,]*,[0-9]{2}:[0-9]{2}:[0-9]{2}$')
             THEN try_strptime(regexp_replace(f[2], ',[^,]*,', ' '), '%Y年%m月%d日 %H:%M:%S') END AS t
      FROM gp WHERE len(f) >= 4),
l AS (SELECT account, CAST(t AS DATE) AS day, COUNT(*) AS n FROM g
      WHERE t IS NOT NULL AND code = '2' GROUP BY 1, 2),
ip AS (SELECT DISTINCT ON (topic, "partition", "offset") string_split(value, chr(9)) AS f
       FROM item_topic),
it AS (SELECT f[8] AS account,
         CASE WHEN regexp_matches(f[13], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(f[13], '%Y-%m-%d %H:%M:%S') END AS t
       FROM ip WHERE len(f) = 13),
u AS (SELECT account, CAST(t AS DATE) AS day, COUNT(*) AS n FROM it WHERE t IS NOT NULL GROUP BY 1, 2),
c AS (SELECT sender AS account, CAST(timezone('UTC', sent_at) AS DATE) AS day, COUNT(*) AS n
      FROM chat_stream GROUP BY 1, 2),
k AS (SELECT account, day FROM l UNION SELECT account, day FROM u UNION SELECT account, day FROM c)
SELECT k.account, k.day, COALESCE(l.n, 0) AS logins, COALESCE(u.n, 0) AS item_uses,
       COALESCE(c.n, 0) AS messages
FROM k LEFT JOIN l USING (account, day) LEFT JOIN u USING (account, day)
LEFT JOIN c USING (account, day)
"""

PURCHASE_CONVERSION_SQL = GAME_EVENTS_SQL + """
, cohort AS (SELECT account, MIN(event_time) AS t FROM ev WHERE code = '1' GROUP BY 1),
fields AS (SELECT string_split(value, chr(9)) AS f FROM item_topic),
bought AS (SELECT f[8] AS account, try_strptime(f[13], '%Y-%m-%d %H:%M:%S') AS t FROM fields
           WHERE len(f) = 13 AND f[4] = '12' AND regexp_matches(f[10], '^[+-]?[0-9]+$')
             AND TRY_CAST(f[10] AS INTEGER) IS NOT NULL AND regexp_matches(f[11], '^[+-]?[0-9]+$')
             AND TRY_CAST(f[11] AS BIGINT) IS NOT NULL
             AND regexp_matches(f[13], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')),
marked AS (SELECT *, EXISTS (SELECT 1 FROM bought b WHERE b.account = c.account AND b.t >= c.t
                               AND b.t < c.t + INTERVAL 7 DAY) AS buys FROM cohort c)
SELECT CAST(t AS DATE) AS cohort_day, COUNT(*) AS players, COUNT(*) FILTER (buys) AS buyers,
       COUNT(*) FILTER (buys) / COUNT(*) AS conversion
FROM marked GROUP BY 1
"""
