"""How likely each player is to stop playing, learned from earlier weeks.

A player has churned at a moment if no LOGIN line follows within a horizon.
The model learns from moments whose horizon has already passed and scores the
players as they stand at the cutoff, so no later line shapes a score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.gamelog import LOGIN

FEATURES = ["idle", "age", "logins", "recent", "latest"]
# Earlier moments from which the model learns, and the days between them.
LESSONS, LESSON_DAYS = 8, 1


def login_history(events: DataFrame, cutoff: dt.datetime, horizon_days: int) -> DataFrame:
    """(account, moment, churned, features) of players with a LOGIN before each moment.

    The first moment is the cutoff; the others lie a horizon and more before it.
    One grouped pass over the log, combined per task before the shuffle.
    """
    day = 86_400
    last = int(cutoff.replace(tzinfo=dt.timezone.utc).timestamp())
    moments = [last] + [last - (horizon_days + LESSON_DAYS * k) * day for k in range(LESSONS)]
    logins = (events.where(F.col("code") == LOGIN)
              .select("account", F.unix_seconds("event_time").alias("at"),
                      F.explode(F.array(*map(F.lit, moments))).alias("moment"))
              .where(F.col("at") < F.col("moment") + horizon_days * day))
    ago = (F.col("moment") - F.col("at")) / day
    within = lambda days: F.log1p(F.count_if((ago > 0) & (ago <= days)))
    return (logins.groupBy("account", "moment").agg(
        (F.count_if(ago <= 0) == 0).alias("churned"),
        F.log1p(F.min(F.when(ago > 0, ago))).alias("idle"),
        F.log1p(F.max(F.when(ago > 0, ago))).alias("age"),
        F.log1p(F.count_if(ago > 0)).alias("logins"),
        within(horizon_days).alias("recent"), within(2).alias("latest"))
        .where("idle is not null")
        .withColumn("moment", F.when(F.col("moment") < last, F.col("moment"))))


def churn_scores(history: DataFrame) -> DataFrame:
    """(account, churned, score) at the cutoff, from a stored ``login_history``.

    Without any earlier player to learn from every score is one half.
    """
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        history.withColumn("label", F.col("churned").cast("double")))
    lessons, now = rows.where("moment is not null"), rows.where("moment is null")
    if lessons.isEmpty():
        return now.select("account", "churned", F.lit(0.5).alias("score"))
    model = LogisticRegression(regParam=0.001).fit(lessons)
    return model.transform(now).select(
        "account", "churned", vector_to_array("probability")[1].alias("score"))
