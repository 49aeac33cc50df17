"""Exact top matches by inner product: tiled matrix products and a merge tree.

Components become integers, so that scores are exact and ties are real. Queries are
packed into blocks and candidates into shards. Every block meets every shard in one
tile, a single matrix product, of which each query keeps its best ``k``. The lists
are then merged up a tree, ``FAN_IN`` at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopflow.session import new_work_dir

FAN_IN = 8
_PACKED = "block long, width int, rows binary, ids binary, data binary"
_BEST = "query_row long, query_id long, vec_id long, score long"


def _pack(size: int):
    """Turns rows (row, id, vec) into blocks of up to ``size`` rows, each a row of bytes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                row, ids = (part.column(c).to_numpy(zero_copy_only=False) for c in ("row", "id"))
                lengths = part.column("vec").value_lengths().to_numpy(zero_copy_only=False)
                flat = part.column("vec").flatten().to_numpy(zero_copy_only=False)
                width = int(lengths.max())
                data = np.zeros((len(ids), width), dtype=np.int64)
                data[np.arange(width) < lengths[:, None]] = flat
                order = np.argsort(ids, kind="stable")
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([int(row[0])]), "width": pa.array([width], pa.int32()),
                    "rows": pa.array([row[order].tobytes()]), "ids": pa.array([ids[order].tobytes()]),
                    "data": pa.array([data[order].tobytes()])})
    return pack


def _scores(queries: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point where every sum fits, else in integers."""
    width = min(queries.shape[1], shard.shape[1])
    queries, shard = queries[:, :width], shard[:, :width]
    most = width * float(np.abs(queries).max(initial=0)) * float(np.abs(shard).max(initial=0))
    if most < 2**53:
        return (queries.astype(np.float64) @ shard.T.astype(np.float64)).astype(np.int64)
    if most < 2**62:
        return queries @ shard.T
    raise OverflowError("an inner product does not fit 64 bits")


def _tiles(k: int):
    """Best ``k`` of each tile's shard for each query of its block."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def array(batch, column, i, shape=-1):
            return np.frombuffer(batch.column(column)[i].as_buffer(), dtype=np.int64).reshape(shape)

        for batch in batches:
            for i in range(batch.num_rows):
                rows, ids, own, names = (array(batch, c, i) for c in ("q_rows", "q_ids", "rows", "ids"))
                scores = _scores(array(batch, "q_data", i, (len(rows), -1)), array(batch, "data", i, (len(own), -1)))
                lowest = np.iinfo(np.int64).min
                _, mine, there = np.intersect1d(rows, own, return_indices=True)
                scores[mine, there] = lowest
                picked = []
                for row in scores:
                    least = np.partition(row, len(row) - k)[len(row) - k] if len(row) > k else lowest
                    near = np.flatnonzero((row >= least) & (row > lowest))
                    # Ids rise within a shard, so a stable sort gives ties to the smaller.
                    picked.append(near[np.argsort(-row[near], kind="stable")[:k]])
                query = np.repeat(np.arange(len(rows)), [len(p) for p in picked])
                found = np.concatenate(picked)
                yield pa.RecordBatch.from_pydict({
                    "query_row": rows[query], "query_id": ids[query],
                    "vec_id": names[found], "score": scores[query, found]})
    return best


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0,
                block: int = 1024, shard: int = 4096, columns: int | None = None) -> DataFrame:
    """The ``k`` best-scoring other rows of every query row, ranked from 1.

    ``vectors`` has ``vec_id`` and ``embedding``. A component ``x`` counts as
    ``floor(scale * x)``; scores are inner products, ties go to the smaller id. Rows
    without an id, and vectors that are null or hold a null or non-finite component,
    take no part. Rows of other widths are compared over the components that both
    have. A repeated row is a candidate of its own, and as a query has its own list.
    Shards are dealt over ``columns`` columns and each block of queries is sent to
    every column once, so a task holds one tile at a time. By default the columns grow
    with the table: 16 shards in each, and at least 32 columns.
    """
    spark = vectors.sparkSession
    x = F.col("embedding")
    unfit = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    path = new_work_dir(spark, "vectors")
    (vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & ~unfit)
     .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("id"),
             F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("vec"),
             F.coalesce(is_query, F.lit(False)).alias("is_query"))
     .write.parquet(path))
    rows = spark.read.parquet(path)
    columns = columns or max(32, -(-rows.count() // (16 * shard)))
    shards = (rows.select("row", "id", "vec").mapInArrow(_pack(shard), _PACKED)
              .withColumn("column", F.pmod(F.xxhash64("block"), F.lit(columns))))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(columns - 1).cast("long")))
    queries = (rows.where("is_query").select("row", "id", "vec").mapInArrow(_pack(block), _PACKED)
               .select(every.alias("column"), F.col("rows").alias("q_rows"), F.col("ids").alias("q_ids"), F.col("data").alias("q_data")))
    best = (queries.join(shards, "column").select("q_rows", "q_ids", "q_data", "rows", "ids", "data")
            .mapInArrow(_tiles(k), _BEST))
    merged = best.withColumn("node", F.pmod(F.xxhash64("vec_id"), F.lit(columns)))
    order = [F.desc("score"), F.asc("vec_id")]
    while columns > 1:
        columns = -(-columns // FAN_IN)
        merged = merged.withColumn("node", F.floor(F.col("node") / FAN_IN))
        rank = F.row_number().over(Window.partitionBy("query_row", "node").orderBy(*order))
        merged = merged.withColumn("rank", rank).where(F.col("rank") <= k)
    return merged.select("query_id", "rank", "vec_id", "score")
