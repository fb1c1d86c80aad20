"""Base-station presence logs: parsing, dwell time and each phone's top stations.

A line is ``phone,time,station_id,flag`` with the time written
``yyyyMMddHHmmss``; flag ``1`` is an enter and any other flag a leave.  A
visit's dwell is leave time minus enter time, so summing every line's time
with the enter lines negated gives a phone's total stay at a station.  When
enters and leaves do not pair up the sum is meaningless, and the group is
flagged as unbalanced and kept out of rankings.

Dwell is summed per (phone, station) with a partial aggregate before the
shuffle, so a hot station or phone is combined map-side.  Coordinates are
joined after the sum, on one row per (phone, station).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.fields import field, parse_split, rows_where
from eventlens.functions.times import packed_digits, parse_compact_time
from eventlens.operators.following import with_following
from eventlens.operators.ranking import top_k_per_group

ENTER = "1"
STATION_COLUMNS = ["line_id", "phone", "event_time", "station_id", "flag"]
REJECT_COLUMNS = ["line_id", "line"]


def _typed(parts: Column) -> Column:
    time_text = field(parts, 1)
    ts = parse_compact_time(time_text)
    return F.struct(field(parts, 0).alias("phone"), ts.alias("event_time"),
                    time_text.alias("time_text"), field(parts, 2).alias("station_id"),
                    field(parts, 3).alias("flag"),
                    ((F.size(parts) == 4) & ts.isNotNull()).alias("_valid"))


def parse_columns(lines: DataFrame) -> tuple[DataFrame, Column]:
    """Typed columns of every line plus the validity predicate."""
    parsed = parse_split(lines, "line", ",", _typed, ["line_id", "line"])
    return parsed, F.col("_valid")


def parse_station_log(lines: DataFrame, keep_time_text: bool = False) -> DataFrame:
    """Valid lines: line_id, phone, event_time, station_id, flag."""
    parsed, _ = parse_columns(lines)
    cols = STATION_COLUMNS + (["time_text"] if keep_time_text else [])
    return rows_where(parsed.select(*cols, "_valid"), "_valid")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Invalid lines, unchanged, with their line id."""
    parsed, valid = parse_columns(lines)
    return rows_where(parsed.select(*REJECT_COLUMNS, (~valid).alias("_rejected")), "_rejected")


def _signed_sum(value: Column, name: str) -> list[Column]:
    enter = F.col("flag") == ENTER
    return [F.sum(F.when(enter, -value).otherwise(value)).alias(name),
            (F.count_if(enter) == F.count_if(~enter)).alias("balanced")]


def dwell(stations: DataFrame) -> DataFrame:
    """(phone, station_id, dwell_s, balanced) with times in epoch seconds."""
    return (stations.groupBy("phone", "station_id")
            .agg(*_signed_sum(F.unix_seconds("event_time"), "dwell_s")))


def dwell_packed(stations: DataFrame) -> DataFrame:
    """(phone, station_id, dwell_packed, balanced) on the 14-digit time values.

    Subtracting digit strings as integers is not a duration (08:24 to 17:00
    gives 87600), but it reproduces figures recorded by older reports.
    Needs ``parse_station_log(..., keep_time_text=True)``.
    """
    return (stations.groupBy("phone", "station_id")
            .agg(*_signed_sum(packed_digits("time_text"), "dwell_packed")))


def dwell_with_coords(dwell_rows: DataFrame, base_stations: DataFrame) -> DataFrame:
    """Dwell rows of known stations with their lon and lat (nulls kept)."""
    coords = base_stations.select("station_id", "lon", "lat")
    return dwell_rows.join(coords, "station_id", "inner").select(
        "phone", "station_id", "dwell_s", "balanced", "lon", "lat")


def top_stations(dwell_rows: DataFrame, k: int = 2) -> DataFrame:
    """Each phone's k balanced stations with the longest dwell, ranked 1..k."""
    balanced = dwell_rows.where(F.col("balanced"))
    order = [F.col("dwell_s").desc(), F.col("station_id").asc()]
    return top_k_per_group(balanced, ["phone"], order, k)


def visits(stations: DataFrame, bucket: str = "day") -> DataFrame:
    """(phone, station_id, enter_time, leave_time): enters closed by the next line.

    For each (phone, station) the lines are ordered by time (then line id);
    an enter whose next line is a leave is a visit.
    """
    keys = ["phone", "station_id"]
    lines = stations.select(*keys, "line_id", "event_time", (F.col("flag") == ENTER).alias("enter"))
    return (with_following(lines, keys, ["line_id"], ["enter", "event_time"], bucket)
            .where(F.col("enter") & ~F.col("following.enter"))
            .select(*keys, F.col("event_time").alias("enter_time"),
                    F.col("following.event_time").alias("leave_time")))


def station_flows(stations: DataFrame, bucket: str = "day") -> DataFrame:
    """(from_station, to_station, moves, phones): phones going between stations.

    A move is two successive enters of one phone at different stations,
    however much time lies between; enters at the same time are ordered by
    station.  Moves are summed per phone first, so a busy pair of stations is
    spread over its phones.
    """
    enters = stations.where(F.col("flag") == ENTER).select("phone", "event_time", "station_id")
    moves = with_following(enters, ["phone"], ["station_id"], ["station_id"], bucket).select(
        "phone", F.col("station_id").alias("from_station"), F.col("following.station_id").alias("to_station"))
    return (moves.where("from_station <> to_station")
            .groupBy("from_station", "to_station", "phone").agg(F.count("*").alias("n"))
            .groupBy("from_station", "to_station")
            .agg(F.sum("n").alias("moves"), F.count("*").alias("phones")))


def hourly_presence(visit_rows: DataFrame) -> DataFrame:
    """(station_id, hour, phones): distinct phones present in each clock hour.

    Each visit is listed under every hour it touches; a visit's hours are
    bounded by its own length, and the distinct count is partial per task.
    """
    hours = visit_rows.select(
        "station_id", "phone",
        F.explode(F.sequence(F.date_trunc("hour", "enter_time"),
                             F.date_trunc("hour", "leave_time"),
                             F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return (hours.distinct().groupBy("station_id", "hour")
            .agg(F.count("*").alias("phones")))
