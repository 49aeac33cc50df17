"""The dashboard's key-value store, kept current by batches that each count once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.clock import slot_label
from ..functions.money import STORED_NUMBER
from ..operators import metrics
from ..operators import store as kv
from . import state
from .log import KeyedLog
from .windows import UNITS_AMOUNT, EventTimeWindows

STORE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("store_key", "field", "value")])
# Rows that name the last batch of each source that the store holds, under the source's name.
_APPLIED = "applied_batch"


class ResultStore:
    """The store in folder ``root``: rows of ``store_key``, ``field`` (null for a scalar) and ``value``.

    A batch's changes and its number become visible together, so a reader at any moment finds
    whole batches, and a batch that is retried, or arrives after a later one of the same source,
    changes nothing. ``start`` holds the rows of a store that has none yet.
    """

    def __init__(self, spark: SparkSession, root: str, start: DataFrame | None = None, compact_every: int = 16):
        self.spark = spark
        self.root = root
        self.start = start
        self.log = KeyedLog(root, ["store_key", "field"], compact_every)

    def exists(self) -> bool:
        return self.log.last(self.spark) >= 0

    def _rows(self) -> DataFrame:
        fresh = self.start is not None and not self.exists()
        return self.start.select(*STORE_SCHEMA.names) if fresh else self.log.read(self.spark, STORE_SCHEMA)

    def read(self) -> DataFrame:
        """The store's rows as of the last batch."""
        return self._rows().where(F.col("store_key") != _APPLIED)

    def applied(self, source: str) -> int:
        """The last batch of ``source`` that the store holds; -1 if there is none."""
        row = self._rows().where((F.col("store_key") == _APPLIED) & (F.col("field") == source)).first() if self.exists() else None
        return int(row["value"]) if row else -1

    def apply(self, source: str, batch_id: int, changes: Callable[[DataFrame], DataFrame], whole: bool = False) -> bool:
        """Write what ``changes`` makes of the store's rows: new absolute values of the keys that change.

        With ``whole`` they are the store's new rows, and all others go. Returns False, and does
        nothing, if the store already holds this batch of ``source`` or a later one.
        """
        if batch_id <= self.applied(source):
            return False
        fresh = None if self.start is None or self.exists() or whole else self.start.select(*STORE_SCHEMA.names)
        rows = changes(self.read()).select(*STORE_SCHEMA.names)
        marks = [(_APPLIED, source, str(batch_id))]
        if whole and self.exists():
            marks += [tuple(r) for r in self._rows().where((F.col("store_key") == _APPLIED) & (F.col("field") != source)).collect()]
        self.log.write(rows.unionByName(self.spark.createDataFrame(marks, STORE_SCHEMA)), self.log.last(self.spark) + 1, before=fresh, whole=whole)
        return True


def dimension_rows(kept: DataFrame) -> DataFrame:
    """One row per dashboard dimension of each kept order, for the windowed
    totals; the user dimension keeps high-value orders only, with no units."""
    rows = metrics.project_dimensions(kept, keep=("event_ms", "num", "amount", "high_value"))
    rows = rows.where((F.col("dimension") != "user") | F.col("high_value"))
    return rows.withColumn("num", F.when(F.col("dimension") != "user", F.col("num")))


def window_changes(store: DataFrame, minutes: DataFrame, slots: DataFrame) -> DataFrame:
    """Store rows that change when closed windows are added.

    ``minutes`` has one-minute windows (dimension, key, _start, units, amount), ``slots``
    five-minute windows (gender, _start, units). Null keys are skipped.
    """
    key, dimension = F.col("key"), F.col("dimension")
    end = F.col("_start") + 60_000

    def entries(name: str, field: Column) -> list[Column]:
        return [F.struct(F.lit(f"{name}_{m}").alias("store_key"), field.cast("string").alias("field"), F.col(m).cast(STORED_NUMBER).alias("number"))
                for m in ("units", "amount")]

    series = F.struct(F.lit(kv.MINUTES_KEY).alias("store_key"), end.cast("string").alias("field"), F.col("units").cast(STORED_NUMBER).alias("number"))
    rows = (F.when(dimension == "default", F.array(*entries("total", F.lit(None)), series)).when(dimension == "gender", F.array(*entries("gender", key)))
            .when(dimension == "goods_type", F.array(*entries("category", key))).when(dimension == "brand", F.array(*entries("brand", key)))
            .when(dimension == "user", F.array(entries("user_high_value", key)[1])))
    delta = minutes.where(key.isNotNull()).select(F.inline(rows)).groupBy("store_key", "field").agg(F.sum("number").cast(STORED_NUMBER).alias("number"))
    latest = minutes.where(dimension == "default").agg(F.max(F.struct(end.alias("time_ms"), "units")).alias("m")).where("m is not null").select("m.*")
    slot_units = slots.groupBy(slot_label("_start").alias("slot"), "gender").agg(F.sum("units").cast("bigint").alias("units"))
    return (kv.add_numbers(store, delta).unionByName(kv.replace_minute(store, latest))
            .unionByName(kv.add_slot_units(store, slot_units)))


class StoreFeed:
    """``foreachBatch`` handler that adds each closed window of an order stream to a store once.

    Totals, hashes and the minute series come from one-minute windows (3 s allowance), slot
    maps from five-minute windows (5 s). Both see the same batches, and a batch is published when
    both have finished it. The store is in ``<root>/result_store``, where the store's read
    queries find it; the windows' state is beside it.
    """

    def __init__(self, spark: SparkSession, root: str, order: list[str], position: Callable[[], Column], **kw):
        self.root = root
        self.store = ResultStore(spark, f"{root}/result_store")
        self.closed: dict[str, DataFrame] = {}
        self.jobs = [
            EventTimeWindows(f"{root}/minutes", ["dimension", "key"], "1 minute", "3 seconds", order, position, UNITS_AMOUNT,
                             self._keep("minutes"), explode=dimension_rows, **kw),
            EventTimeWindows(f"{root}/slots", ["gender"], "5 minutes", "5 seconds", order, position, {"units": "num"},
                             self._keep("slots"), explode=lambda kept: kept.select("gender", "event_ms", "num"), **kw)]

    def _keep(self, name: str) -> Callable:
        def emit(closed: DataFrame, batch_id, prev_id) -> None:
            self.closed[name] = closed
        return emit

    def _changes(self, store: DataFrame) -> DataFrame:
        return window_changes(store, self.closed["minutes"], self.closed["slots"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for job in self.jobs:
                job.process(batch, batch_id)
            self.store.apply("orders", batch_id, self._changes)
        finally:
            batch.unpersist()

    def ended(self, spark: SparkSession) -> ResultStore:
        """The store as the end of the input leaves it, with every window closed, in ``<root>/store``.

        The live store stays as it is, since a later batch finds these windows open again.
        """
        self.closed = {}
        for job in self.jobs:
            job.finish(spark)
        now, last = self.store.read(), state.last_batch(spark, self.jobs[0].root, "progress")
        rows = kv.replace_latest(now, self._changes(now), ["store_key", "field"]) if self.closed else now
        closed = ResultStore(spark, f"{self.root}/store/result_store")
        closed.log.write(rows, max(last, 0), whole=True)
        return closed
