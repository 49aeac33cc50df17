"""Session settings and the shared working folder.

Jobs that keep state between micro-batches or cut long lineages write their
tables under the folder named by ``spark.checkpoint.dir``. On a cluster that
setting points at shared storage that every executor can reach, and jobs stop
without it. Only a local session gets a temporary folder instead.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC session time, ANSI SQL, adaptive
# execution (runtime re-planning, partition coalescing and skew-join splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Keyed streaming state (running totals per buyer can reach millions of
    # keys) lives in RocksDB, off the JVM heap, and checkpoints incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "shopflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for state and lineage cuts (``spark.checkpoint.dir``).

    On a cluster it raises ``RuntimeError`` when the session names none,
    because state in a machine-local folder would not survive the loss of an
    executor. A ``local[...]`` session runs every executor in one process on
    one machine, so there an unset folder is replaced by a fresh temporary
    one, which is then set as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopflow-"))
        found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running "
            "stateful jobs")
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under :func:`shared_dir` for one run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Shuffle files go as soon as the query that wrote them ends, not when the driver next collects garbage.

    For jobs that write a table after every step, and so read no shuffle twice.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
