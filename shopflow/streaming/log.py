"""A table with one row per key that grows by what changes.

Each version is a folder of changed rows with their new values, written in one Spark job
and visible once that job has ended. Readers take the newest row of every key, so a version
costs what it changes, not what the table holds. Every few versions the whole table is
written once, and older versions are no longer needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import state

_CHANGES, _WHOLE = "changes", "whole"


class KeyedLog:
    """The table under ``root``, with one row for each value of ``keys``. One job at a time may write.

    Versions are numbered; writing one again, as a retried batch does, replaces it. Once the table
    has been written whole, versions before the whole table before that are removed, if this
    object wrote them: a reader that has just begun still finds its files.
    """

    def __init__(self, root: str, keys: list[str], compact_every: int = 16):
        self.root = root
        self.keys = keys
        self.compact_every = compact_every
        self._written: set[tuple[str, int]] = set()

    def _versions(self, spark: SparkSession) -> tuple[list[int], list[int]]:
        return state.batches(spark, self.root, _WHOLE), state.batches(spark, self.root, _CHANGES)

    def last(self, spark: SparkSession) -> int:
        """The newest version; -1 if there is none."""
        return max([-1, *(v for versions in self._versions(spark) for v in versions)])

    def read(self, spark: SparkSession, schema: T.StructType, version: int | None = None) -> DataFrame:
        """The table as of ``version`` (by default the newest); empty before the first."""
        whole, changes = self._versions(spark)
        return self._newest(spark, schema, whole, changes, max([-1, *whole, *changes]) if version is None else version)

    def _newest(self, spark: SparkSession, schema: T.StructType, whole: list[int], changes: list[int], last: int) -> DataFrame:
        base = max((v for v in whole if v <= last), default=-1)
        paths = [state.batch_path(self.root, _WHOLE, base)] if base >= 0 else []
        paths += [state.batch_path(self.root, _CHANGES, v) for v in changes if base < v <= last]
        if not paths:
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("_version", T.LongType())])).parquet(*paths)
        values = F.struct(*[c for c in schema.names if c not in self.keys])
        newest = rows.groupBy(*self.keys).agg(F.max_by(values, "_version").alias("_v"))
        return newest.select(*self.keys, "_v.*").select(*schema.names)

    def write(self, rows: DataFrame, version: int, before: DataFrame | None = None, whole: bool = False) -> None:
        """Store ``rows`` as what ``version`` changes, or as the whole table.

        ``before`` adds rows that hold where ``rows`` has no newer one of the same key.
        """
        spark, schema = rows.sparkSession, rows.schema
        stamped = rows.withColumn("_version", F.lit(version).cast("long"))
        if before is not None:
            stamped = stamped.unionByName(before.withColumn("_version", F.lit(-1).cast("long")))
        self._put(stamped, _WHOLE if whole else _CHANGES, version)
        found, changes = self._versions(spark)
        bases = [v for v in found if v < version]
        base = max(bases, default=-1)
        # A retried version is written whole again if it was before.
        if not whole and (version in found or sum(base < v <= version for v in changes) >= self.compact_every):
            self._put(self._newest(spark, schema, bases, changes, version).withColumn("_version", F.lit(version).cast("long")), _WHOLE, version)
            self._forget(spark, base)

    def _put(self, rows: DataFrame, name: str, version: int) -> None:
        state.write_batch(rows, self.root, name, version)
        self._written.add((name, version))

    def _forget(self, spark: SparkSession, base: int) -> None:
        for name, version in sorted(self._written):
            if version < base or (version == base and name == _CHANGES):
                state.remove(spark, state.batch_path(self.root, name, version))
                self._written.discard((name, version))
