"""Count windows on a stream: blocks of N consecutive orders per key.

Each micro-batch numbers its rows per key in arrival order with the
distributed prefix scan, which goes on from the number of rows each key had
before the batch. Rows fold into ``(key, block_no)`` aggregates; full blocks are
emitted, and the one unfinished block per key is carried to the next batch
as a single aggregate row (never as rows), so state stays tiny however large
the batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from ..functions.money import MONEY_SUM
from ..operators import sequence
from . import state


class CountBlocks:
    """``foreachBatch`` handler: tumbling windows of ``size`` rows per ``key``."""

    def __init__(self, root: str, key: str, size: int, order: list[str],
                 position: Callable[[], Column], arrival_col: str = "arrival_ts",
                 rows_per_bucket: int = sequence.DEFAULT_ROWS_PER_BUCKET,
                 keep_state_batches: int | None = 2,
                 tiebreak: Callable[[], Column] | None = None):
        self.tiebreak = tiebreak
        self.retention = state.Retention(keep_state_batches)
        self.root = root
        self.key = key
        self.size = size
        self.order = order
        self.position = position
        self.arrival_col = arrival_col
        self.rows_per_bucket = rows_per_bucket

    def _schemas(self, key_type: T.DataType) -> tuple[T.StructType, T.StructType]:
        counts = T.StructType([T.StructField(self.key, key_type),
                               T.StructField("seen", T.LongType())])
        partial = T.StructType([
            T.StructField(self.key, key_type), T.StructField("block_no", T.LongType()),
            T.StructField("n", T.LongType()), T.StructField("first_arrival", T.TimestampType()),
            T.StructField("last_arrival", T.TimestampType()), T.StructField("units", T.LongType()),
            T.StructField("amount", T.DecimalType(28, 2))])
        return counts, partial

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        spark: SparkSession = batch.sparkSession
        counts_schema, partial_schema = self._schemas(batch.schema[self.key].dataType)
        prev_counts = state.read_batch(spark, self.root, "counts", batch_id - 1, counts_schema)
        prev_partial = self._partial(spark, batch_id - 1, partial_schema)
        blocks = sequence.count_blocks(batch, self.key, self.order, self.position(), self.size,
                                       rows_per_bucket=self.rows_per_bucket,
                                       tiebreak=self.tiebreak() if self.tiebreak else None,
                                       carried=prev_counts)
        new = blocks.groupBy(self.key, "block_no").agg(
            F.count(F.lit(1)).alias("n"), F.min(self.arrival_col).alias("first_arrival"),
            F.max(self.arrival_col).alias("last_arrival"),
            F.sum("num").cast("bigint").alias("units"),
            F.sum("amount").cast(MONEY_SUM).alias("amount"))
        merged = new.unionByName(prev_partial).groupBy(self.key, "block_no").agg(
            F.sum("n").alias("n"), F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
            F.sum("units").cast("bigint").alias("units"),
            F.sum("amount").cast(MONEY_SUM).alias("amount"))
        # One write holds both outputs: complete blocks (_full=true, kept as
        # the result) and the one unfinished block per key (_full=false, the
        # state the next batch reads).
        merged.withColumn("_full", F.col("n") == F.lit(self.size)).write.mode("overwrite") \
            .partitionBy("_full").parquet(state.batch_path(self.root, "blocks", batch_id))
        batch_counts = batch.groupBy(self.key).agg(F.count(F.lit(1)).alias("seen"))
        counts = batch_counts.unionByName(prev_counts).groupBy(self.key) \
            .agg(F.sum("seen").cast("long").alias("seen"))
        self.retention.record(batch_id, state.write_batch(counts, self.root, "counts", batch_id))
        self.retention.done(spark, batch_id)

    def _partial(self, spark: SparkSession, batch_id: int,
                 schema: T.StructType) -> DataFrame:
        """The unfinished blocks batch ``batch_id`` left (none for batch -1)."""
        if batch_id < 0:
            return spark.createDataFrame([], schema)
        with_flag = T.StructType(list(schema.fields) + [T.StructField("_full", T.BooleanType())])
        blocks = spark.read.schema(with_flag).parquet(state.batch_path(self.root, "blocks", batch_id))
        return blocks.where(~F.col("_full")).drop("_full")

    def read(self, spark: SparkSession) -> DataFrame:
        """Every complete block; empty when none has been completed."""
        try:
            return spark.read.parquet(f"{self.root}/blocks/*/_full=true").drop("n")
        except AnalysisException:
            return spark.createDataFrame([], self._schemas(T.StringType())[1]).drop("n")
