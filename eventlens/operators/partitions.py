"""Caller logic over whole partitions, with one setup per partition.

Some work needs an expensive setup (a compiled pattern set, a model, a
client connection) that should happen once per partition, not once per row.
``map_partitions`` runs ``setup()`` once per partition and then
``process(context, batch)`` on each Arrow batch as a pandas frame; it is a
lazy transform.  ``for_each_partition`` is the action form for side effects.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


def map_partitions(df: DataFrame, setup: Callable[[], object],
                   process: Callable[[object, pd.DataFrame], pd.DataFrame],
                   schema: str) -> DataFrame:
    """Apply ``process`` to every batch of a partition after one ``setup``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = setup()
        for batch in batches:
            out = process(context, batch)
            if len(out):
                yield out

    return df.mapInPandas(run, schema)


def for_each_partition(df: DataFrame, setup: Callable[[], object],
                       consume: Callable[[object, list], None], batch_rows: int = 1000) -> None:
    """Call ``consume(context, rows)`` on lists of up to ``batch_rows`` rows."""

    def run(rows) -> None:
        context = setup()
        chunk = []
        for row in rows:
            chunk.append(row)
            if len(chunk) >= batch_rows:
                consume(context, chunk)
                chunk = []
        if chunk:
            consume(context, chunk)
        close = getattr(context, "close", None)
        if close:
            close()

    df.foreachPartition(run)
