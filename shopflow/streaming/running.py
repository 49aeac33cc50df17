"""Running values on a stream, one updated value per order.

Each micro-batch computes its running sums per key with the distributed
prefix scan, which goes on from each key's totals of all earlier batches (a
small per-key state table). The state after batch
``n`` is the state after ``n - 1`` plus batch ``n``'s totals, written under
the batch id, so a retried batch reproduces the same rows and state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import sequence
from . import state


class RunningValues:
    """``foreachBatch`` handler: running sums per ``key`` for every order.

    ``measures`` maps output names to summed columns; ``count_as`` adds a
    running row count. Output rows go to ``<root>/rows/<batch>``.
    """

    def __init__(self, root: str, key: str | None, measures: dict[str, str],
                 order: list[str], position: Callable[[], Column], count_as: str | None = None,
                 tiebreak: Callable[[], Column] | None = None, keep_state_batches: int | None = 2,
                 **scan_kw):
        self.root = root
        self.keys = [key] if key else []
        self.measures = dict(measures)
        self.count_as = count_as
        self.order = order
        self.position = position
        self.tiebreak = tiebreak
        self.scan_kw = scan_kw
        self.retention = state.Retention(keep_state_batches)

    def _outputs(self) -> list[str]:
        return list(self.measures) + ([self.count_as] if self.count_as else [])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        spark: SparkSession = batch.sparkSession
        outs = self._outputs()
        totals = batch.groupBy(*self.keys).agg(
            *[F.sum(c).alias(o) for o, c in self.measures.items()],
            *([F.count(F.lit(1)).alias(self.count_as)] if self.count_as else []))
        schema = T.StructType([*(batch.schema[k] for k in self.keys),
                               *(T.StructField(o, T.DecimalType(38, 2) if isinstance(
                                   totals.schema[o].dataType, T.DecimalType) else T.LongType())
                                 for o in outs)])
        totals = totals.select(*self.keys, *[F.col(o).cast(schema[o].dataType) for o in outs])
        prev = state.read_batch(spark, self.root, "totals", batch_id - 1, schema)
        rows = sequence.running_sums(
            batch, self.keys, self.measures, self.order, self.position(), count_as=self.count_as,
            tiebreak=self.tiebreak() if self.tiebreak else None, carried=prev, **self.scan_kw)
        state.write_batch(rows, self.root, "rows", batch_id)
        new_totals = totals.unionByName(prev).groupBy(*self.keys).agg(
            *[F.sum(o).cast(schema[o].dataType).alias(o) for o in outs])
        self.retention.record(batch_id, state.write_batch(new_totals, self.root, "totals", batch_id))
        self.retention.done(spark, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/rows/*")
