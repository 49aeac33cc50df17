"""Exact k-means: bounds and a shrinking search ball spare most distances.

Each vector remembers its nearest and second-nearest centroid, an upper bound on the
distance to the first and a lower bound on that to all others. Only where the bounds
overlap after the centroids have moved is a vector looked at again: the search starts at
the closer of the two remembered centroids, takes its neighbours in order of distance and
ends where none can come closer than the second-best so far. Distances are compared in
integers, so results do not depend on rounding or on how the data are dealt.

Vectors are packed into blocks, in a table bucketed by block. The bounds are a narrow
table with the same buckets that every round writes anew, so a round joins the two without
a shuffle or a sort, and never writes the vectors again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.session import new_work_dir

# Vectors of a block, blocks of a bucket (which one task reads), and Spark's limit on buckets.
BLOCK, BLOCKS_PER_BUCKET, MOST_BUCKETS = 2048, 128, 100_000
# Bounds are widened by this share, which is far more than floating point loses on them.
_SLACK = 1e-9
_PACKED = "block long, ids array<long>, data binary"
_STATE = "block long, near binary, second binary, upper binary, lower binary, sums array<long>"
_FOUND = "vec_id long, cluster int, distance long"


def quantised(values: np.ndarray, width: int, scale: float) -> np.ndarray:
    """``floor(scale * x)`` of every component as a matrix of 32-bit integers."""
    data = np.floor(scale * values.astype(np.float64)).reshape(-1, width)
    if np.abs(data).max(initial=0) > min(2**31 - 1, np.sqrt(2**60 / width)):
        raise OverflowError("a squared distance between these vectors may not fit 64 bits")
    return data.astype(np.int32)


def _pack(width: int, scale: float):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                data = quantised(part.column("vec").flatten().to_numpy(zero_copy_only=False), width, scale)
                ids = pa.ListArray.from_arrays([0, part.num_rows], part.column("id"))
                yield pa.RecordBatch.from_pydict({"block": part.column("row").slice(0, 1), "ids": ids, "data": pa.array([data.tobytes()])})
    return pack


class Centroids:
    """Centroids of one round, with each one's neighbours in order of distance."""

    def __init__(self, centres: np.ndarray, before: np.ndarray | None = None):
        self.centres = centres
        gaps = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(axis=2).astype(np.float64))
        np.fill_diagonal(gaps, -1.0)
        self.order = np.argsort(gaps, axis=1, kind="stable")[:, 1:]
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)
        self.half = self.gaps.min(axis=1, initial=np.inf) / 2
        self.moved = np.zeros(len(centres)) if before is None else np.sqrt(((centres - before) ** 2).sum(axis=1).astype(np.float64))

    def distances(self, data: np.ndarray, to: np.ndarray) -> np.ndarray:
        """Exact squared distances of rows to one centroid each."""
        return ((data - self.centres[to]) ** 2).sum(axis=1)

    def assign(self, data: np.ndarray, near: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> int:
        """Bring the four columns of bounds up to these centroids, in place.

        Returns how many distances were computed. Equal distances go to the smaller number.
        """
        if len(self.centres) == 1:
            return 0
        upper += self.moved[near]
        upper *= 1 + _SLACK
        lower -= self.moved.max()
        lower *= 1 - _SLACK
        rows = np.flatnonzero(upper >= np.maximum(lower, self.half[near] * (1 - _SLACK)))
        done = len(rows)
        first = self.distances(data[rows], near[rows])
        upper[rows] = np.sqrt(first) * (1 + _SLACK)
        open_ = upper[rows] >= np.maximum(lower[rows], self.half[near[rows]] * (1 - _SLACK))
        rows, best = rows[open_], first[open_]
        a, b = near[rows], second[rows]
        next_ = self.distances(data[rows], b)
        done += len(rows)

        def swap(here: np.ndarray) -> None:
            a[here], b[here] = b[here], a[here]
            best[here], next_[here] = next_[here], best[here]

        swap((next_ < best) | ((next_ == best) & (b < a)))
        start, reach = a.copy(), np.sqrt(best)
        searched = np.arange(len(rows))
        for turn in range(self.order.shape[1]):
            # The ball around the start shrinks whenever a closer second is found.
            ball = (reach[searched] + np.sqrt(next_[searched])) * (1 + _SLACK)
            searched = searched[self.gaps[start[searched], turn] <= ball]
            if not len(searched):
                break
            other = self.order[start[searched], turn]
            new = (other != a[searched]) & (other != b[searched])
            at, other = searched[new], other[new]
            found = self.distances(data[rows[at]], other)
            done += len(at)
            closer = (found < next_[at]) | ((found == next_[at]) & (other < b[at]))
            at, other, found = at[closer], other[closer], found[closer]
            b[at], next_[at] = other, found
            swap(at[(found < best[at]) | ((found == best[at]) & (other < a[at]))])
        near[rows], second[rows] = a, b
        upper[rows], lower[rows] = np.sqrt(best) * (1 + _SLACK), np.sqrt(next_) * (1 - _SLACK)
        return done


def _columns(batch: pa.RecordBatch, i: int, width: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The vectors of a block, and its bounds: those of the round before, or none that spare a distance."""
    data = np.frombuffer(batch.column("data")[i].as_buffer(), dtype=np.int32).reshape(-1, width).astype(np.int64)
    kinds = {"near": (np.int32, 0), "second": (np.int32, 1), "upper": (np.float64, np.inf), "lower": (np.float64, 0.0)}
    if "near" not in batch.schema.names:
        return data, [np.full(len(data), start, dtype=kind) for kind, start in kinds.values()]
    return data, [np.frombuffer(batch.column(c)[i].as_buffer(), dtype=kind).copy() for c, (kind, _) in kinds.items()]


def _round(centroids: Centroids, width: int):
    """New bounds of every block, and its sums of components and vectors for each centroid."""
    k = len(centroids.centres)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data, bounds = _columns(batch, i, width)
                centroids.assign(data, *bounds)
                sums = np.zeros((k, width + 1), dtype=np.int64)
                for c in np.unique(bounds[0]):
                    own = bounds[0] == c
                    sums[c] = [*data[own].sum(axis=0), own.sum()]
                yield pa.RecordBatch.from_pydict(
                    {"block": batch.column("block").slice(i, 1)} | {c: pa.array([x.tobytes()]) for c, x in zip(("near", "second", "upper", "lower"), bounds, strict=True)}
                    | {"sums": pa.array([sums.ravel()], pa.list_(pa.int64()))})
    return run


def _last(centroids: Centroids, width: int):
    """Each vector's id, centroid and exact distance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data, bounds = _columns(batch, i, width)
                centroids.assign(data, *bounds)
                yield pa.RecordBatch.from_pydict({"vec_id": batch.column("ids")[i].values, "cluster": pa.array(bounds[0]),
                                                  "distance": pa.array(centroids.distances(data, bounds[0]))})
    return run


class _Buckets:
    """Tables of one run that are bucketed by block in the same way, in a folder of their own."""

    def __init__(self, spark: SparkSession, buckets: int):
        self.spark, self.buckets, self.path = spark, buckets, new_work_dir(spark, "clusters")
        self.run, self.names = f"clusters_{uuid.uuid4().hex}", []

    def store(self, df: DataFrame, name: str) -> DataFrame:
        table = f"{self.run}_{name}"
        df.write.bucketBy(self.buckets, "block").option("path", f"{self.path}/{name}").saveAsTable(table)
        self.names.append(table)
        return self.spark.table(table)

    def forget(self) -> None:
        """Take the tables' names out of the catalog; their files stay in the shared folder."""
        for table in self.names:
            self.spark.sql(f"DROP TABLE {table}")


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, width: int = 64, scale: float = 1024.0,
                    seed: str = "3") -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector, and the ``k`` centroids.

    ``vectors`` has ``vec_id`` and ``embedding``. A component ``x`` counts as
    ``floor(scale * x)``. Vectors that are null, have not ``width`` components, or hold a null
    or non-finite one take no part. The first centroids are the vectors whose
    ``<seed>:<vec_id>`` has the smallest SHA-256 (of equal ids, the smaller vector; null ids
    last); fewer than ``k`` vectors give fewer centroids, and none give an empty table. Each
    round assigns every vector to its nearest centroid (of equally near ones, the smaller
    number), then moves each centroid to the floor of its vectors' mean; one without vectors
    stays. Repeated rows and null ids are assigned like others. The table of distances between centroids is
    made in one piece, so ``k`` should stay within some thousands.
    """
    spark, x = vectors.sparkSession, F.col("embedding")
    unfit = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.where((F.size(x) == width) & ~unfit).select(F.col("vec_id").cast("long").alias("id"), x.cast("array<double>").alias("vec"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(draw.asc_nulls_last(), "vec").limit(k).collect()
    centres = quantised(np.array([r["vec"] for r in first], dtype=np.float64), width, scale).astype(np.int64)
    if not len(centres):
        return spark.createDataFrame([], _FOUND), centres

    buckets = -(-rows.count() // (BLOCK * BLOCKS_PER_BUCKET))
    tables = _Buckets(spark, min(MOST_BUCKETS, max(buckets, spark.sparkContext.defaultParallelism)))
    packed = rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(_pack(width, scale), _PACKED)
    packed = tables.store(packed.repartition(tables.buckets, "block"), "vectors")
    state, before = packed, None
    for turn in range(rounds):
        centroids = Centroids(centres, before)
        narrow = tables.store(state.select(*[c for c in state.columns if c not in ("ids", "sums")])
                              .mapInArrow(_round(centroids, width), _STATE), f"round_{turn}")
        place = narrow.select(F.posexplode("sums").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x"))
        sums = np.zeros(len(centres) * (width + 1), dtype=np.int64)
        for r in place.collect():
            sums[r["at"]] = r["x"]
        sums = sums.reshape(len(centres), width + 1)
        before, count = centres, sums[:, -1:]
        centres = np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), centres)
        # The bounds are a twentieth of the vectors: each bucket of them is hashed and the vectors pass by.
        state = packed.join(narrow.hint("shuffle_hash"), "block")
    found = state.select(*[c for c in state.columns if c != "sums"]).mapInArrow(_last(Centroids(centres, before), width), _FOUND)
    found.write.parquet(f"{tables.path}/found")
    tables.forget()
    return spark.read.parquet(f"{tables.path}/found"), centres


def with_inertia(found: DataFrame, centres: np.ndarray) -> DataFrame:
    """``found`` with the summed distances of each cluster and of all, and a digest of each centroid."""
    spark = found.sparkSession
    sums = {r["cluster"]: r["s"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    rows = [(c, s, sum(sums.values()), sha256(",".join(map(str, centres[c].tolist())).encode()).hexdigest()) for c, s in sums.items()]
    named = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each centroid.
    return found.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
