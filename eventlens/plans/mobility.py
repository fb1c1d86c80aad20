"""Jobs over the base-station presence log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import mobility
from eventlens.session import new_work_dir
from eventlens.sinks.files import (read_accepted, save_durably, write_quarantined,
                                   write_text_lines)
from eventlens.sources.tables import read_table

TOP_K = 2


def station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every collected log file (the table keeps the file name)."""
    return read_table(spark, data_dir, "station_log").select("line_id", "file", "line")


def stations(spark: SparkSession, data_dir: str, keep_time_text: bool = False) -> DataFrame:
    return mobility.parse_station_log(station_lines(spark, data_dir), keep_time_text)


def base_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "base_stations")


def station_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log, storing typed rows and quarantined lines in one pass."""
    path = new_work_dir(spark, "station_log_parse")
    parsed, valid = mobility.parse_columns(station_lines(spark, data_dir))
    schema = write_quarantined(parsed, valid, mobility.STATION_COLUMNS, mobility.REJECT_COLUMNS, path)
    return read_accepted(spark, path, mobility.STATION_COLUMNS, schema)


def station_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.dwell(stations(spark, data_dir))


def station_dwell_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.dwell_packed(stations(spark, data_dir, keep_time_text=True))


def dwell_with_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.dwell_with_coords(station_dwell(spark, data_dir),
                                      base_stations(spark, data_dir))


def station_hourly_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct phones present at each base station per clock hour."""
    return mobility.hourly_presence(mobility.visits(stations(spark, data_dir)))


def station_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves of phones between each two base stations, by direction."""
    return mobility.station_flows(stations(spark, data_dir))


def _store_with_text(spark: SparkSession, df: DataFrame, name: str,
                     columns: list[str]) -> DataFrame:
    """Save ``df`` as a table and as tuple-form text lines beside it."""
    path = new_work_dir(spark, name)
    saved = save_durably(df, f"{path}/table")
    write_text_lines(saved, columns, f"{path}/text")
    return saved


def user_top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each phone's two longest-dwell stations, stored as a table and text."""
    top = mobility.top_stations(station_dwell(spark, data_dir), TOP_K).select(
        "phone", "station_id", "dwell_s", "rank")
    return _store_with_text(spark, top, "user_top_stations", top.columns)


def user_top_stations_with_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same ranking over known stations only, with coordinates."""
    top = mobility.top_stations(dwell_with_coords(spark, data_dir), TOP_K).select(
        "phone", "station_id", "dwell_s", "lon", "lat", "rank")
    return _store_with_text(spark, top, "user_top_stations_with_coords", top.columns)


# DuckDB statements over the raw tables, used to test the jobs above.

STATION_LOG_PARSE_SQL = """
WITH p AS (SELECT line_id, string_split(line, ',') AS f FROM station_log),
s AS (SELECT line_id, f[1] AS phone,
             CASE WHEN regexp_matches(f[2], '^[0-9]{14}$')
                  THEN try_strptime(f[2], '%Y%m%d%H%M%S') END AS event_time,
             f[2] AS time_text, f[3] AS station_id, f[4] AS flag
      FROM p WHERE len(f) = 4),
v AS (SELECT * FROM s WHERE event_time IS NOT NULL)
"""

STATION_ROWS_SQL = STATION_LOG_PARSE_SQL + """
SELECT line_id, phone, event_time, station_id, flag FROM v
"""

_DWELL_SQL = STATION_LOG_PARSE_SQL + """
, d AS (SELECT phone, station_id,
             SUM(CASE WHEN flag = '1' THEN -epoch(event_time) ELSE epoch(event_time) END)
               ::BIGINT AS dwell_s,
             SUM(CASE WHEN flag = '1' THEN -CAST(time_text AS BIGINT)
                      ELSE CAST(time_text AS BIGINT) END)::BIGINT AS dwell_packed,
             COUNT(*) FILTER (WHERE flag = '1') = COUNT(*) FILTER (WHERE flag <> '1')
               AS balanced
      FROM v GROUP BY phone, station_id)
"""

STATION_DWELL_SQL = _DWELL_SQL + "SELECT phone, station_id, dwell_s, balanced FROM d"

STATION_DWELL_PACKED_SQL = _DWELL_SQL + "SELECT phone, station_id, dwell_packed, balanced FROM d"

USER_TOP_STATIONS_SQL = _DWELL_SQL + """
SELECT phone, station_id, dwell_s, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY phone ORDER BY dwell_s DESC, station_id)
                 AS INTEGER) AS rank
  FROM d WHERE balanced) WHERE rank <= 2
"""

DWELL_WITH_COORDS_SQL = _DWELL_SQL + """
SELECT d.phone, d.station_id, d.dwell_s, d.balanced, b.lon, b.lat
FROM d JOIN base_stations b ON b.station_id = d.station_id
"""

USER_TOP_STATIONS_WITH_COORDS_SQL = _DWELL_SQL + """
SELECT phone, station_id, dwell_s, lon, lat, rank FROM (
  SELECT d.*, b.lon, b.lat,
         CAST(row_number() OVER (PARTITION BY phone ORDER BY dwell_s DESC, d.station_id)
              AS INTEGER) AS rank
  FROM d JOIN base_stations b ON b.station_id = d.station_id WHERE balanced) WHERE rank <= 2
"""

STATION_HOURLY_PRESENCE_SQL = STATION_LOG_PARSE_SQL + """
, o AS (
  SELECT phone, station_id, flag, event_time,
         lead(flag) OVER (PARTITION BY phone, station_id ORDER BY event_time, line_id) AS next_flag,
         lead(event_time) OVER (PARTITION BY phone, station_id ORDER BY event_time, line_id)
           AS next_time
  FROM v),
vis AS (SELECT phone, station_id, event_time AS enter_time, next_time AS leave_time FROM o
        WHERE flag = '1' AND next_flag IS NOT NULL AND next_flag <> '1'),
h AS (SELECT DISTINCT station_id, phone,
             unnest(generate_series(date_trunc('hour', enter_time), date_trunc('hour', leave_time),
                                    INTERVAL 1 HOUR)) AS hour
      FROM vis)
SELECT station_id, hour, COUNT(*) AS phones FROM h GROUP BY 1, 2
"""

STATION_FLOW_MATRIX_SQL = STATION_LOG_PARSE_SQL + """
SELECT station_id AS from_station, next_station AS to_station, COUNT(*) AS moves,
       COUNT(DISTINCT phone) AS phones
FROM (SELECT phone, station_id,
             lead(station_id) OVER (PARTITION BY phone ORDER BY event_time, station_id) AS next_station
      FROM v WHERE flag = '1')
WHERE station_id <> next_station GROUP BY 1, 2
"""
