"""Upsert the latest value per key into a key-value hash (for example a Redis hash).

Delivery: effectively once. Within a batch only the latest value per key
(largest order column) is written, and a field set twice to the same value is
unchanged, so a replayed batch leaves the same final hash. The client comes
from a factory called once per task; it must offer ``hset(name, mapping)``.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_FIELDS = 1_000


def latest_per_key(df: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """One row per key: the value of the row with the largest ``order``, as text."""
    return df.groupBy(key).agg(F.max_by(F.col(value).cast("string"), order).alias(value))


def upsert_hash(df: DataFrame, key: str, value: str, order: str, hash_name: str,
                client_factory: Callable[[], Any]) -> None:
    """Write each key's latest value into field ``key`` of hash ``hash_name``."""
    latest = latest_per_key(df, key, value, order)

    def write_partition(rows):
        client = client_factory()
        chunk: dict[str, str] = {}
        for row in rows:
            chunk[row[key]] = row[value]
            if len(chunk) >= BATCH_FIELDS:
                client.hset(hash_name, mapping=chunk)
                chunk = {}
        if chunk:
            client.hset(hash_name, mapping=chunk)
        close = getattr(client, "close", None)
        if close:
            close()

    latest.foreachPartition(write_partition)


class RedisHashClient:
    """A client factory for a Redis server at ``host:port`` (the ``redis`` package is needed).

    Picklable, so it can be shipped to tasks; each task connects once.
    """

    def __init__(self, host: str, port: int = 6379, db: int = 0, password: str | None = None):
        self.host, self.port, self.db, self.password = host, port, db, password

    def __call__(self):
        try:
            import redis
        except ImportError as exc:
            raise ImportError("writing to Redis needs the 'redis' package") from exc
        return redis.Redis(host=self.host, port=self.port, db=self.db, password=self.password)


def hash_batch_writer(key: str, value: str, hash_name: str, client_factory: Callable[[], Any]):
    """A foreachBatch writer setting each updated key of a stream's aggregate in a hash.

    In ``update`` mode every micro-batch carries the new value of the keys it
    changed, so writing them (replays included) leaves the hash equal to the
    aggregate.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col(key).cast("string").alias(key),
                            F.col(value).cast("string").alias(value))

        def write_partition(part):
            client = client_factory()
            chunk: dict[str, str] = {}
            for row in part:
                chunk[row[key]] = row[value]
                if len(chunk) >= BATCH_FIELDS:
                    client.hset(hash_name, mapping=chunk)
                    chunk = {}
            if chunk:
                client.hset(hash_name, mapping=chunk)
            close = getattr(client, "close", None)
            if close:
                close()

        rows.foreachPartition(write_partition)

    return write
