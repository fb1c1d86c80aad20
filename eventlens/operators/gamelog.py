"""Game server log: parsing, validation and event filters.

A game log line is ``code|time|ip|account|server|level[|note]`` with the time
written ``yyyy年MM月dd日,星期X,HH:mm:ss``.  A line is valid when it has at least
four fields and its time field is a real date-time in exactly that layout; no
white space is trimmed.  Codes and accounts are kept verbatim and compared as
exact text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.fields import field, parse_split, rows_where
from eventlens.functions.times import offset_day, parse_game_time, report_day

# Event codes with named meaning in the KPI reports.
REGISTER = "1"
LOGIN = "2"
LOGOUT = "3"

EVENT_COLUMNS = ["line_id", "code", "event_time", "ip", "account"]
REJECT_COLUMNS = ["line_id", "line"]


def _typed(parts: Column) -> Column:
    ts = parse_game_time(field(parts, 1))
    return F.struct(field(parts, 0).alias("code"), ts.alias("event_time"),
                    field(parts, 2).alias("ip"), field(parts, 3).alias("account"),
                    ((F.size(parts) >= 4) & ts.isNotNull()).alias("_valid"))


def parse_columns(lines: DataFrame, line: str = "line") -> tuple[DataFrame, Column]:
    """Typed columns of every line plus the validity predicate."""
    parsed = parse_split(lines.select("line_id", F.col(line).alias("line")), "line", "|", _typed,
                         ["line_id", "line"])
    return parsed, F.col("_valid")


def parse_game_log(lines: DataFrame) -> DataFrame:
    """Valid lines as typed events: line_id, code, event_time, ip, account."""
    parsed, _ = parse_columns(lines)
    return rows_where(parsed.select(*EVENT_COLUMNS, "_valid"), "_valid")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Invalid lines, unchanged, with their line id."""
    parsed, valid = parse_columns(lines)
    return rows_where(parsed.select(*REJECT_COLUMNS, (~valid).alias("_rejected")), "_rejected")


def in_time_range(events: DataFrame, start, end, ts: str = "event_time") -> DataFrame:
    """Events with ``start <= ts < end``."""
    return events.where((F.col(ts) >= F.lit(start).cast("timestamp"))
                        & (F.col(ts) < F.lit(end).cast("timestamp")))


def of_type(events: DataFrame, code: str) -> DataFrame:
    """Events whose code equals ``code`` as exact text."""
    return events.where(F.col("code") == F.lit(code))


def of_types(events: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Events whose code is one of ``codes``; an empty list keeps nothing."""
    if not codes:
        return events.where(F.lit(False))
    return events.where(F.col("code").isin(list(codes)))


def of_type_in_range(events: DataFrame, code: str, start, end) -> DataFrame:
    return in_time_range(of_type(events, code), start, end)


def with_report_days(events: DataFrame, offset: int = 1) -> DataFrame:
    """Adds ``day`` (UTC date of the event) and ``offset_day``."""
    return (events.withColumn("day", report_day("event_time"))
            .withColumn("offset_day", offset_day("day", offset)))


def label_codes(events: DataFrame, codes: DataFrame) -> DataFrame:
    """Attach ``name`` and ``label`` of each event code; unknown codes keep nulls.

    The code table is a small dimension keyed by code; Spark broadcasts it
    when its size is under the broadcast threshold.
    """
    dim = codes.select("code", "name", "label")
    return events.join(dim, "code", "left")
