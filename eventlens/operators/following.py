"""The next row of the same key, in time order.

One window per key would put a busy key, which may own a large share of the
log, into a single task.  Rows are therefore ordered within (key, time bucket);
only a bucket's last row needs the next bucket, and that comes from a small
table with one row per (key, bucket) that holds the bucket's first row.  The
result is the same as one ordered pass per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_following(rows: DataFrame, keys: Sequence[str], ties: Sequence[str], take: Sequence[str],
                   bucket: str = "day") -> DataFrame:
    """``rows`` with a struct ``following``: the columns ``take`` of the next row.

    Rows of equal ``keys``, which are never null, are ordered by ``event_time``
    and then by ``ties``.  ``following`` is null for a key's last row.
    """
    parts, order = [*keys, "_bucket"], ["event_time", *ties]
    cut = rows.withColumn("_bucket", F.date_trunc(bucket, "event_time"))
    taken = F.struct(*take)
    firsts = cut.groupBy(*parts).agg(F.min_by(taken, F.struct(*order)).alias("_first"))
    later = firsts.select(*parts, F.lead("_first").over(
        Window.partitionBy(*keys).orderBy("_bucket")).alias("_later"))
    inside = F.lead(taken).over(Window.partitionBy(*parts).orderBy(*order))
    return (cut.withColumn("_inside", inside).join(later, parts, "left")
            .select(*rows.columns, F.coalesce("_inside", "_later").alias("following")))
