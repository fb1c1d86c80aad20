"""Signs of stolen accounts and of tools that bypass the game client."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.ipv4 import ipv4_number
from eventlens.functions.times import report_day
from eventlens.operators.following import with_following
from eventlens.operators.gamelog import LOGIN, LOGOUT, REGISTER
from eventlens.operators.geo import lookup_ranges


def placed_logins(events: DataFrame, rules: DataFrame) -> DataFrame:
    """(account, event_time, province) of the logins from addresses with a province, each once."""
    logins = events.where(F.col("code") == LOGIN).select("account", "event_time", ipv4_number("ip").alias("ip_num"))
    return (lookup_ranges(logins, rules).where("province is not null")
            .select("account", "event_time", "province").distinct())


def takeover_alerts(logins: DataFrame, max_gap: dt.timedelta) -> DataFrame:
    """Successive ``placed_logins`` of an account from two provinces, at most ``max_gap`` apart.

    (account, from_time, from_province, to_time, to_province).  Logins of equal
    time are ordered by province.
    """
    pairs = with_following(logins, ["account"], ["province"], ["event_time", "province"], "hour")
    return (pairs.where((F.col("province") != F.col("following.province"))
                        & (F.col("following.event_time") - F.col("event_time") <= F.lit(max_gap)))
            .select("account", F.col("event_time").alias("from_time"), F.col("province").alias("from_province"),
                    F.col("following.event_time").alias("to_time"),
                    F.col("following.province").alias("to_province")))


def player_moments(events: DataFrame, records: DataFrame) -> DataFrame:
    """(account, event_time, uses, gone): each player's item uses and moves by second.

    ``gone`` tells whether the player left (true) or came online (false) at that
    time, and is null where there was neither.  Of moves at the same time a
    LOGOUT is the later one.
    """
    moves = events.where(F.col("code").isin(REGISTER, LOGIN, LOGOUT)).select(
        "account", "event_time", F.lit(0).alias("uses"), (F.col("code") == LOGOUT).alias("gone"))
    uses = records.select("account", "event_time", F.lit(1).alias("uses"), F.lit(None).cast("boolean").alias("gone"))
    return moves.unionByName(uses).groupBy("account", "event_time").agg(
        F.sum("uses").alias("uses"), F.max("gone").alias("gone"))


def offline_uses(moments: DataFrame) -> DataFrame:
    """(day, account, uses, offline_uses) of days on which a player's items were used offline.

    A use is offline if the player's latest move up to then was to leave; before
    the first known move it is not.  Moments are put in order within an hour, and
    each hour learns from one row for each earlier hour how it began, so no task
    gets the whole of a busy player.
    """
    cut = moments.withColumn("hour", F.date_trunc("hour", "event_time"))
    ends = cut.groupBy("account", "hour").agg(
        F.max_by("gone", F.when(F.col("gone").isNotNull(), F.col("event_time"))).alias("at_end"))
    earlier = Window.partitionBy("account").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    begins = ends.select("account", "hour", F.last("at_end", ignorenulls=True).over(earlier).alias("at_begin"))
    so_far = Window.partitionBy("account", "hour").orderBy("event_time").rowsBetween(Window.unboundedPreceding, 0)
    state = cut.withColumn("now", F.last("gone", ignorenulls=True).over(so_far)).join(begins, ["account", "hour"])
    offline = F.when(F.coalesce("now", "at_begin"), F.col("uses")).otherwise(0)
    return (state.groupBy(report_day("event_time").alias("day"), "account")
            .agg(F.sum("uses").alias("uses"), F.sum(offline).alias("offline_uses")).where("offline_uses > 0"))
