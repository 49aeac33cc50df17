"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import new_work_dir


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (a node of the same component) of every node with an edge.

    ``edges`` has columns ``a`` and ``b`` (long); direction, loops and repeats do not
    matter. In each round every node points to its smallest neighbour, pointers are
    followed once more, and the edges move up to what their ends point to. Edges inside a
    group vanish, so the graph shrinks until none is left. Each round is written to the
    shared folder, which keeps plans short and survives lost executors.
    """
    spark, path = edges.sparkSession, new_work_dir(edges.sparkSession, "components")
    apart = F.col("a") != F.col("b")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    left = stored(edges.select("a", "b").where(apart).distinct(), "edges-0")
    pointers: list[DataFrame] = []
    while not left.isEmpty():
        turn = len(pointers) + 1
        ends = left.union(left.select("b", "a"))
        near = ends.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to"))
        near = stored(near, f"near-{turn}")
        further = near.select(F.col("a").alias("to"), F.col("to").alias("then"))
        up = stored(near.join(further, "to").select(F.col("a").alias("node"), F.col("then").alias("component")),
                    f"up-{turn}")
        pointers.append(up)
        left = stored(left.join(up.toDF("a", "x"), "a").join(up.toDF("b", "y"), "b")
                      .select(F.col("x").alias("a"), F.col("y").alias("b")).where(apart).distinct(), f"edges-{turn}")
    if not pointers:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = pointers[0]
    for up in pointers[1:]:
        found = (found.join(up.toDF("component", "higher"), "component", "left")
                 .select("node", F.coalesce("higher", "component").alias("component")))
    return found
