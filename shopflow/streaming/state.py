"""Per-batch tables in a shared folder: the state and output of stream jobs.

Each micro-batch ``n`` writes its tables to ``<root>/<name>/<n>`` with
overwrite, so a retried batch replaces its own output and never doubles
it. A batch reads what batch ``n - 1`` wrote, which also cuts the lineage:
nothing is recomputed from earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def batch_path(root: str, name: str, batch_id: int | str) -> str:
    tag = f"{batch_id:012d}" if isinstance(batch_id, int) else str(batch_id)
    return f"{root.rstrip('/')}/{name}/{tag}"


def write_batch(df: DataFrame, root: str, name: str, batch_id: int | str) -> str:
    path = batch_path(root, name, batch_id)
    df.write.mode("overwrite").parquet(path)
    return path


def read_batch(spark: SparkSession, root: str, name: str, batch_id: int | str,
               schema: StructType) -> DataFrame:
    """The table batch ``batch_id`` wrote; empty for a negative id."""
    if isinstance(batch_id, int) and batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(root, name, batch_id))


def batches(spark: SparkSession, root: str, name: str) -> list[int]:
    """Numbers of the batches whose table ``name`` was written whole, in order."""
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}")
    fs = folder.getFileSystem(sc._jsc.hadoopConfiguration())
    found = fs.globStatus(sc._jvm.org.apache.hadoop.fs.Path(folder, "*/_SUCCESS")) or []
    tags = [f.getPath().getParent().getName() for f in found]
    return sorted(int(t) for t in tags if t.isdigit())


def last_batch(spark: SparkSession, root: str, name: str) -> int:
    """Number of the last batch whose table ``name`` was written whole; -1 if there is none."""
    return max(batches(spark, root, name), default=-1)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder through Hadoop's file system (any storage Spark reads)."""
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(sc._jsc.hadoopConfiguration()).delete(p, True)


class Retention:
    """Forget per-batch state that no retry can need any more.

    Only folders recorded here -- written by this job in this process --
    are ever removed. After batch ``n`` completes, state of batches before
    ``n - keep + 1`` goes; with ``keep=2`` batch ``n - 1`` stays for a retry of
    ``n``. ``keep=None`` keeps everything.
    """

    def __init__(self, keep: int | None = 2):
        self.keep = keep
        self._paths: dict[int, list[str]] = {}

    def record(self, batch_id: int | str, path: str) -> None:
        if isinstance(batch_id, int):
            self._paths.setdefault(batch_id, []).append(path)

    def done(self, spark: SparkSession, batch_id: int) -> None:
        if self.keep is None:
            return
        for old in [b for b in self._paths if b <= batch_id - self.keep]:
            for path in self._paths.pop(old):
                remove(spark, path)


def read_all(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """Every batch's rows of table ``name`` (for append-only outputs)."""
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}/*")
