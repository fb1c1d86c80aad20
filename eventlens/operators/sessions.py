"""Play sessions, and how many players are online at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.following import with_following
from eventlens.operators.gamelog import LOGIN, LOGOUT, REGISTER

DAY_SECONDS = 86_400


def player_sessions(events: DataFrame, bucket: str = "hour") -> DataFrame:
    """(line_id, account, login_time, logout_time, seconds), one row per LOGIN line.

    An account's LOGIN and LOGOUT lines are ordered by event time, then line
    id.  A LOGIN directly followed by a LOGOUT is a session; any other LOGIN
    keeps its row with no logout.
    """
    lines = (events.where(F.col("code").isin(LOGIN, LOGOUT))
             .select("line_id", "account", "code", "event_time"))
    logins = with_following(lines, ["account"], ["line_id"], ["code", "event_time"],
                            bucket).where(F.col("code") == LOGIN)
    logout = F.when(F.col("following.code") == LOGOUT, F.col("following.event_time"))
    return logins.select(
        "line_id", "account", F.col("event_time").alias("login_time"), logout.alias("logout_time"),
        (F.unix_seconds(logout) - F.unix_seconds("event_time")).alias("seconds"))


def online_spans(events: DataFrame, bucket: str = "hour") -> DataFrame:
    """(account, start, end) in epoch seconds: when players were online.

    A player comes online with a REGISTER or LOGIN line whose next line is a
    LOGOUT, and is online up to, not including, the LOGOUT's time.  Of lines at
    the same time a LOGOUT comes last, so repeated lines change nothing.
    """
    lines = events.where(F.col("code").isin(REGISTER, LOGIN, LOGOUT)).select(
        "account", "event_time", (F.col("code") == LOGOUT).alias("leaves"))
    closed = with_following(lines, ["account"], ["leaves"], ["leaves", "event_time"], bucket)
    return (closed.where(~F.col("leaves") & F.col("following.leaves"))
            .select("account", F.unix_seconds("event_time").alias("start"),
                    F.unix_seconds("following.event_time").alias("end")).where("start < end"))


def peak_online(spans: DataFrame) -> DataFrame:
    """(day, peak, peak_at, average) of players online at once per UTC day.

    Spans are cut at midnight, so each day is counted on its own.  Comings and
    goings are first summed per second, which leaves at most 86,400 rows a day
    to run over.
    """
    days = F.sequence(F.floor(F.col("start") / DAY_SECONDS), F.floor((F.col("end") - 1) / DAY_SECONDS))
    cut = (spans.select("start", "end", F.explode(days).alias("day"))
           .select("day", F.greatest("start", F.col("day") * DAY_SECONDS).alias("start"),
                   F.least("end", (F.col("day") + 1) * DAY_SECONDS).alias("end")))
    change = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("by"))
    changes = (cut.select("day", F.inline(F.array(change("start", 1), change("end", -1))))
               .groupBy("day", "at").agg(F.sum("by").alias("by")))
    running = changes.select("day", "at", "by", F.sum("by").over(
        Window.partitionBy("day").orderBy("at")).alias("online"))
    # Every second online adds one: ends minus starts.
    return running.groupBy("day").agg(
        F.max("online").alias("peak"), F.max_by("at", F.struct("online", -F.col("at"))).alias("at"),
        (-F.sum(F.col("by") * (F.col("at") - F.col("day") * DAY_SECONDS)) / DAY_SECONDS).alias("average")
    ).select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "peak",
             F.timestamp_seconds("at").alias("peak_at"), "average")
