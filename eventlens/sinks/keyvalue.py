"""Key/value outputs.

``write_with_client`` sends (key, value) rows to an external store with one
client per partition, created on the executor by ``client_factory``; the
client needs ``set(key, value)`` and ``delete(key)`` and may have ``close()``.  A null
value removes its key.  Both overwrite, so a replayed batch leaves the store as
it was.

``KeyValueTable`` keeps the same semantics in files: each batch's pairs are
stored under the batch id and the store's content is the latest value of
every key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventlens.streaming.sinks import BatchFolders, read_latest


def write_with_client(pairs: DataFrame, client_factory: Callable[[], object]) -> None:
    """Write ``pairs`` (key, value) through a client made once per partition."""

    def send(rows):
        client = client_factory()
        try:
            for row in rows:
                if row["value"] is None:
                    client.delete(row["key"])
                else:
                    client.set(row["key"], row["value"])
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    pairs.select("key", "value").foreachPartition(send)


def redis_client_factory(host: str = "localhost", port: int = 6379, db: int = 0):
    """Factory of Redis clients, for stores reachable from the executors."""

    def make():
        import redis
        return redis.Redis(host=host, port=port, db=db)

    return make


class KeyValueTable(BatchFolders):
    """A key/value store kept as files: latest value per key wins, null removes."""

    def __init__(self, path: str):
        super().__init__(path, keys=["key"])

    def read(self, spark: SparkSession) -> DataFrame:
        latest = read_latest(spark, self.path, ["key"], "key string, value string")
        return latest.where("value is not null")
