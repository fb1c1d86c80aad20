"""Who is online now and who did not come back, kept from the game log as it arrives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventlens.functions.times import report_day
from eventlens.operators.gamelog import LOGIN, LOGOUT, REGISTER, parse_game_log
from eventlens.streaming.sinks import BatchFolders, read_latest

SCHEMA = "account string, last struct<event_time:timestamp,left:boolean>"
DAYS_SCHEMA = ("account string, day date, registered_at timestamp, first_login timestamp, last_login timestamp, "
               "latest timestamp")


def presence(lines: DataFrame, out: str) -> DataStreamWriter:
    """A writer that keeps each player's latest coming or going at ``out``.

    Start it with ``start_stream`` to go on until stopped, or with
    ``run_available`` to end with the lines at hand.  The latest line is that
    of the greatest event time, a LOGOUT at equal times, so late, repeated and
    disordered lines change nothing.  State is one row per player.
    """
    moves = parse_game_log(lines).where(F.col("code").isin(REGISTER, LOGIN, LOGOUT))
    latest = moves.groupBy("account").agg(F.max(F.struct(
        "event_time", (F.col("code") == LOGOUT).alias("left"))).alias("last"))
    return latest.writeStream.outputMode("update").foreachBatch(BatchFolders(out, keys=["account"]))


def online_players(spark: SparkSession, out: str) -> DataFrame:
    """(account, last_login) of the players online, also while the stream runs."""
    return (read_latest(spark, out, ["account"], SCHEMA).where("not last.left")
            .select("account", F.col("last.event_time").alias("last_login")))


def player_days(lines: DataFrame, out: str) -> DataStreamWriter:
    """A writer that keeps, at ``out``, what ``comeback_reminders`` needs of each player's days.

    Start it like ``presence``.  State is one row for each player and day, made of
    least and greatest times, so late, repeated and disordered lines change nothing.
    """
    at = lambda code: F.when(F.col("code") == code, F.col("event_time"))
    days = parse_game_log(lines).groupBy("account", report_day("event_time").alias("day")).agg(
        F.min(at(REGISTER)).alias("registered_at"), F.min(at(LOGIN)).alias("first_login"),
        F.max(at(LOGIN)).alias("last_login"), F.max("event_time").alias("latest"))
    return days.writeStream.outputMode("update").foreachBatch(BatchFolders(out, keys=["account", "day"]))


def comeback_reminders(spark: SparkSession, out: str, wait: dt.timedelta) -> DataFrame:
    """(account, registered_at, due_at) of new players who did not log in again within ``wait``.

    Can be read while the stream runs: a player falls due when any player's line
    has a time of ``due_at`` or later.  ``wait`` is a day or more, so registration
    and ``due_at`` lie on different days, and a day's first and last login tell
    whether any of its logins lies between them.
    """
    if wait < dt.timedelta(days=1):
        raise ValueError("wait must be a day or more")
    days = read_latest(spark, out, ["account", "day"], DAYS_SCHEMA)
    newest = days.agg(F.max("latest").alias("t")).select(F.unix_micros("t")).first()[0]
    due = (days.groupBy("account").agg(F.min("registered_at").alias("registered_at"))
           .withColumn("due_at", F.col("registered_at") + F.lit(wait))
           .where(F.col("due_at") <= F.timestamp_micros(F.lit(newest).cast("bigint"))))
    logins = days.select(F.col("account").alias("_account"), "first_login", "last_login")
    return due.join(logins, (F.col("account") == F.col("_account")) & (F.col("last_login") > F.col("registered_at"))
                    & (F.col("first_login") < F.col("due_at")), "left_anti")
