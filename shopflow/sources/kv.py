"""Publish result rows to a key-value store (Redis-style ``SET``/``HSET``).

Rows ``(store_key, field, value)`` are written by the executors, one client
per partition, with absolute values only: a retried task or batch writes the
same values again, so retries are harmless. A failed write raises, which
fails the task and, after Spark's retries, the batch.

``client_factory`` is called on the executor and must return an object with
``set(key, value)``, ``hset(key, field, value)`` and optionally
``pipeline()`` (returning an object with the same methods and
``execute()``) and ``close()`` -- the shape of a ``redis.Redis`` client.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame


def _write_partition(rows: Iterable[Any], client_factory: Callable[[], Any],
                     batch_size: int) -> None:
    client = client_factory()
    try:
        pipe = client.pipeline() if hasattr(client, "pipeline") else client
        pending = 0
        for row in rows:
            if row["field"] is None:
                pipe.set(row["store_key"], row["value"])
            else:
                pipe.hset(row["store_key"], row["field"], row["value"])
            pending += 1
            if pipe is not client and pending >= batch_size:
                pipe.execute()
                pending = 0
        if pipe is not client and pending:
            pipe.execute()
    finally:
        if hasattr(client, "close"):
            client.close()


def publish_kv(rows: DataFrame, client_factory: Callable[[], Any], batch_size: int = 500) -> None:
    """Write ``(store_key, field, value)`` rows: ``SET`` for scalars (null
    field), ``HSET`` for hash entries; one client per partition."""
    factory, size = client_factory, batch_size
    rows.select("store_key", "field", "value").foreachPartition(
        lambda it: _write_partition(it, factory, size))
