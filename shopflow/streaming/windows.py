"""Exact event-time tumbling windows on Structured Streaming.

Spark's own watermark is advanced between micro-batches, so a late row in
the batch right after the watermark moved is still counted. The dashboard's
rule is per row: an order is dropped when its window ends at or before the
largest event time of *earlier* orders minus the allowed delay.
:class:`EventTimeWindows` applies that rule exactly inside ``foreachBatch``:

* within a batch, the largest earlier event time comes from the distributed
  prefix scan in arrival order, seeded with the largest event time of all
  earlier batches;
* windows still open are kept as a per-batch table, merged with the next
  batch's sums (union then aggregate), and emitted once when closed;
* every table a batch writes is named after its batch id and overwritten on
  a retry, so a replayed batch neither loses nor doubles anything, and a
  restart resumes from the last batch's tables.

Emitters receive the closed windows of each batch and keep their own
per-batch output (an append-only window table, cumulative totals, slot
units).
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import clock
from ..functions.money import MONEY_SUM
from ..operators import sequence
from . import state
from .log import KeyedLog

Emitter = Callable[[DataFrame, "int | str", "int | None"], None]

PROGRESS_SCHEMA = T.StructType([T.StructField("seen_ms", T.LongType())])


class EventTimeWindows:
    """``foreachBatch`` handler for tumbling event-time windows with exact lateness.

    ``explode`` turns kept (non-late) rows into rows carrying ``keys``,
    ``event_col`` and the summed ``measures`` columns (for example one row
    per dashboard dimension). ``order`` and ``position`` give arrival order
    (see :func:`shopflow.operators.sequence.prefix_scan`); with
    ``strict_ties`` rows arriving at the same instant do not see each other.
    Where only copies share an instant, ``tiebreak`` orders them with less shuffling.
    ``prepare`` runs first on each batch (for example to number lines).
    """

    def __init__(self, root: str, keys: list[str], size: str | int, delay: str | int,
                 order: list[str], position: Callable[[], Column],
                 measures: dict[str, str], emit: Emitter,
                 explode: Callable[[DataFrame], DataFrame] | None = None,
                 event_col: str = "event_ms", strict_ties: bool = False,
                 tiebreak: Callable[[], Column] | None = None,
                 rows_per_bucket: int = sequence.DEFAULT_ROWS_PER_BUCKET,
                 prepare: Callable[[DataFrame], DataFrame] | None = None,
                 keep_state_batches: int | None = 2):
        self.root = root
        self.keys = keys
        self.size_ms = clock.duration_ms(size)
        self.delay_ms = clock.duration_ms(delay)
        self.order = order
        self.position = position
        self.measures = measures
        self.emit = emit
        self.explode = explode
        self.event_col = event_col
        self.strict_ties = strict_ties
        self.tiebreak = tiebreak
        self.rows_per_bucket = rows_per_bucket
        self.prepare = prepare
        self.retention = state.Retention(keep_state_batches)
        self.last_batch_id: int = -1
        self._schema: T.StructType | None = None

    # -- state -------------------------------------------------------------------------
    def _seen(self, spark: SparkSession, batch_id: int) -> Column | None:
        """Largest event time up to batch ``batch_id``, as a scalar subquery
        over its one-row progress table (evaluated inside the jobs that use
        it, with no round trip to the driver); null when nothing was seen."""
        if batch_id < 0:
            return None
        progress = state.read_batch(spark, self.root, "progress", batch_id, PROGRESS_SCHEMA)
        return progress.select(F.max("seen_ms")).scalar()

    def _open(self, spark: SparkSession, batch_id: int, schema: T.StructType) -> DataFrame:
        if batch_id < 0:
            return spark.createDataFrame([], schema)
        merged = state.read_batch(spark, self.root, "merged", batch_id, schema)
        end = F.col("_start") + F.lit(self.size_ms)
        still_open = end > self._seen(spark, batch_id) - F.lit(self.delay_ms)
        return merged.where(F.coalesce(still_open, F.lit(True)))

    # -- one micro-batch ---------------------------------------------------------------
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The batch feeds the lateness scan, the window sums and the
        # watermark; keep it once rather than re-reading and re-decoding it.
        batch = (self.prepare(batch) if self.prepare is not None else batch) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.process(batch, batch_id)
        finally:
            batch.unpersist()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """One batch whose rows the caller keeps in memory."""
        spark = batch.sparkSession
        prev = batch_id - 1
        prior = self._seen(spark, prev)
        end = clock.window_end_ms(self.event_col, self.size_ms)
        flagged = sequence.late_flags(batch, self.order, self.position(), end, self.delay_ms,
                                      strict_ties=self.strict_ties, event_col=self.event_col,
                                      tiebreak=self.tiebreak() if self.tiebreak else None,
                                      prior_seen_ms=prior, rows_per_bucket=self.rows_per_bucket)
        kept = flagged.where(~F.col("is_late"))
        rows = self.explode(kept) if self.explode else kept
        sums = [F.sum(col).alias(out) for out, col in self.measures.items()]
        new = rows.groupBy(*self.keys, clock.floor_to(self.event_col, self.size_ms).alias("_start")) \
            .agg(*sums)
        kinds = {f.name: _state_type(f.dataType) for f in new.schema.fields if f.name in self.measures}
        new = new.withColumns({m: F.col(m).cast(t) for m, t in kinds.items()})
        schema = new.schema
        merged = new.unionByName(self._open(spark, prev, schema)) \
            .groupBy(*self.keys, "_start").agg(*[F.sum(o).cast(kinds[o]).alias(o)
                                                   for o in self.measures])
        self.retention.record(batch_id, state.write_batch(merged, self.root, "merged", batch_id))
        # Watermark after this batch: the largest event time seen so far.
        carried = prior if prior is not None else F.lit(None).cast("long")
        progress = batch.agg(F.max(self.event_col).cast("long").alias("_m")) \
            .select(F.greatest(F.col("_m"), carried).alias("seen_ms"))
        self.retention.record(batch_id, state.write_batch(progress, self.root, "progress",
                                                          batch_id))
        written = state.read_batch(spark, self.root, "merged", batch_id, merged.schema)
        cutoff = self._seen(spark, batch_id) - F.lit(self.delay_ms)
        closed = written.where(F.col("_start") + F.lit(self.size_ms) <= cutoff)
        self.emit(closed, batch_id, prev if prev >= 0 else None)
        self.last_batch_id = batch_id
        self._schema = merged.schema
        self.retention.done(spark, batch_id)

    def finish(self, spark: SparkSession) -> None:
        """End of input: close every window still open (as a final event would).

        After a restart without new input these are the windows that the last batch of
        the earlier run left open.
        """
        last, schema = self.last_batch_id, self._schema
        if last < 0:
            last = state.last_batch(spark, self.root, "progress")
        if last < 0:
            return
        if schema is None:
            schema = spark.read.parquet(state.batch_path(self.root, "merged", last)).schema
        self.emit(self._open(spark, last, schema), "final", last)


def _state_type(dtype: T.DataType) -> str:
    """Fixed type of a summed measure in state, so every batch reads and
    writes the same schema: decimals keep their scale at precision 38."""
    if isinstance(dtype, T.DecimalType):
        return f"decimal(38,{dtype.scale})"
    return "bigint"


# -- emitters ------------------------------------------------------------------------------

def window_columns(size_ms: int) -> list[Column]:
    return [clock.to_timestamp_ms("_start").alias("window_start"),
            clock.to_timestamp_ms(F.col("_start") + F.lit(size_ms)).alias("window_end")]


class AppendWindows:
    """Emitter: append each batch's closed windows to ``<root>/closed/<batch>``.

    Windows closed by the end of the input go to ``<root>/final/<last batch>``. They count
    only until a later batch arrives, which finds the same windows open.
    """

    def __init__(self, root: str, keys: list[str] | None = None,
                 measures: dict[str, str] | None = None):
        self.root = root
        self.keys = keys or []
        self.measures = measures or {}
        self.final: int | None = None

    def __call__(self, closed: DataFrame, batch_id, prev_id) -> None:
        self.final = prev_id if batch_id == "final" else None
        if self.final is None:
            state.write_batch(closed, self.root, "closed", batch_id)
        else:
            state.write_batch(closed, self.root, "final", self.final)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every emitted window; empty (string keys) when no batch has run."""
        if state.last_batch(spark, self.root, "closed") < 0:
            schema = T.StructType(
                [T.StructField(k, T.StringType()) for k in self.keys]
                + [T.StructField("_start", T.LongType())]
                + [T.StructField(m, T.DataType.fromDDL(t)) for m, t in self.measures.items()])
            return spark.createDataFrame([], schema)
        ended = [] if self.final is None else [state.batch_path(self.root, "final", self.final)]
        return spark.read.parquet(f"{self.root}/closed/*", *ended)


class AccumulatedTotals:
    """Emitter: add closed windows into a cumulative table per ``keys``.

    A batch writes the new totals of the keys whose windows it closed, as a version of a
    :class:`~shopflow.streaming.log.KeyedLog` under ``root``. ``group`` may derive the keys
    from the window rows (for example a slot label from the window start). Totals with the
    windows that the end of the input closed are a table of their own, ``<root>/ended/<last
    batch>``, since a later batch finds these windows open again.
    """

    def __init__(self, root: str, keys: list[str], measures: list[str],
                 group: Callable[[DataFrame], DataFrame] | None = None,
                 casts: dict[str, str] | None = None, compact_every: int = 16):
        self.root = root
        self.keys = keys
        self.measures = measures
        self.group = group
        self.casts = casts or {}
        self.log = KeyedLog(root, keys, compact_every)
        self.ended: int | None = None
        self._schema: T.StructType | None = None

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(*self.keys, *[F.col(m).cast(self.casts.get(m, "decimal(38,2)")).alias(m)
                                       for m in self.measures])

    def __call__(self, closed: DataFrame, batch_id, prev_id) -> None:
        rows = self.group(closed) if self.group else closed
        delta = self._typed(rows.groupBy(*self.keys).agg(*[F.sum(m).alias(m) for m in self.measures]))
        spark, self._schema = closed.sparkSession, delta.schema
        before = self.log.read(spark, delta.schema, -1 if prev_id is None else prev_id)
        both = delta.withColumn("_new", F.lit(True)).unionByName(before.withColumn("_new", F.lit(False)))
        sums = both.groupBy(*self.keys).agg(*[F.sum(m).alias(m) for m in self.measures], F.max("_new").alias("_new"))
        if batch_id == "final":
            self.ended = prev_id
            state.write_batch(self._typed(sums), self.root, "ended", prev_id)
        else:
            self.ended = None
            self.log.write(self._typed(sums.where("_new")), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The newest totals; empty (string keys) when no batch has run."""
        schema = self._schema or T.StructType(
            [T.StructField(k, T.StringType()) for k in self.keys]
            + [T.StructField(m, T.DataType.fromDDL(self.casts.get(m, "decimal(38,2)")))
               for m in self.measures])
        if self.ended is not None:
            return state.read_batch(spark, self.root, "ended", self.ended, schema)
        return self.log.read(spark, schema)


def run_available(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  processing_time: str | None = None, most_batches: int | None = None) -> None:
    """Run a ``foreachBatch`` stream over all currently available input and wait.

    With ``processing_time`` the trigger fires on that interval (the live
    job's checkpoint cadence); otherwise ``availableNow`` processes what is
    there and stops. ``most_batches`` stops the query after so many batches, with
    whatever input is left; a later run with the same checkpoint goes on from there.
    """
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if most_batches is not None:
        # One batch for each start: progress is reported once the batch is committed, and no other
        # is due before the stop, which would throw away what it had done.
        for _ in range(most_batches):
            q = writer.trigger(processingTime="36500 days").start()
            try:
                while q.isActive and q.lastProgress is None:
                    time.sleep(0.1)
            finally:
                q.stop()
            if q.exception():
                raise q.exception()
    elif processing_time:
        q = writer.trigger(processingTime=processing_time).start()
        q.processAllAvailable()
        q.stop()
    else:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()


UNITS_AMOUNT = {"units": "num", "amount": "amount"}
TOTAL_CASTS = {"units": "bigint", "amount": MONEY_SUM}
