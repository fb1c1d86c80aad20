"""Time parsing for the log formats, with strict validation.

Each parser first checks the exact layout with a regular expression, then
parses with ``try_to_timestamp`` so impossible dates (day 305, 30 February)
give null instead of failing the job.  Times are read in the session time
zone, which the package sets to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Game server log: 2016年03月05日,星期六,13:04:05 (the weekday text is ignored).
GAME_TIME_LAYOUT = r"^[0-9]{4}年[0-9]{2}月[0-9]{2}日,[^,]*,[0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Web and station logs: 20160305130405.
COMPACT_TIME_LAYOUT = r"^[0-9]{14}$"
# Item-use records: 2016-03-05 13:04:05.
ISO_TIME_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_game_time(text: Column | str) -> Column:
    """Timestamp of a ``yyyy年MM月dd日,W,HH:mm:ss`` field, else null."""
    c = _col(text)
    joined = F.regexp_replace(c, ",[^,]*,", " ")
    parsed = F.try_to_timestamp(joined, F.lit("yyyy年MM月dd日 HH:mm:ss"))
    return F.when(c.rlike(GAME_TIME_LAYOUT), parsed)


def parse_compact_time(text: Column | str) -> Column:
    """Timestamp of a ``yyyyMMddHHmmss`` field, else null."""
    c = _col(text)
    parsed = F.try_to_timestamp(c, F.lit("yyyyMMddHHmmss"))
    return F.when(c.rlike(COMPACT_TIME_LAYOUT), parsed)


def parse_iso_time(text: Column | str) -> Column:
    """Timestamp of a ``yyyy-MM-dd HH:mm:ss`` field, else null."""
    c = _col(text)
    parsed = F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(c.rlike(ISO_TIME_LAYOUT), parsed)


def packed_digits(text: Column | str) -> Column:
    """The 14 digits of a ``yyyyMMddHHmmss`` time read as one integer."""
    return _col(text).cast("bigint")


def report_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp in the session time zone."""
    return F.to_date(_col(ts))


def offset_day(day: Column | str, days: int) -> Column:
    """The day ``days`` after ``day``; month and year ends roll over."""
    return F.date_add(_col(day), days)


def epoch_millis(ts: Column | str) -> Column:
    """Milliseconds since the epoch of a timestamp."""
    return F.unix_millis(_col(ts))
