"""Documents to shards down a weighted hash tree.

Shards are the leaves of a tree of regions and racks. Each key descends it: at
every level each child draws ``-ln(u) / weight``, with ``u`` uniform from a hash
of the key and the child's name, and the smallest draw wins. A child is chosen in
proportion to its weight, and a key moves only when the child that it had loses
to one whose weight rose. Changes therefore stay inside the subtrees whose
weights change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopflow.session import new_work_dir


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0


def layout(shards: int, regions: int = 2, racks: int = 2, per_rack: int = 2) -> list[Shard]:
    """A tree of ``regions`` x ``racks`` x ``per_rack`` equal shards, cut or grown to ``shards``.

    Every shard beyond the full tree stands in a region of its own. All other
    weights then stay as they were, so the new shard takes keys only into itself.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    full = regions * racks * per_rack
    return [Shard(n, f"r{n // (racks * per_rack)}" if n < full else f"own{n}",
                  f"k{n // per_rack}" if n < full else f"own{n}") for n in range(shards)]


def _draw(key: Column, name: str, weight: float) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(uniform) / F.lit(weight)


def _descend(key: Column, shards: list[Shard], levels: tuple[str, ...] = ("region", "rack")) -> Column:
    if not levels:
        children = [(f"shard {s.number}", s.weight, F.lit(s.number)) for s in shards]
    else:
        groups: dict[str, list[Shard]] = {}
        for s in shards:
            groups.setdefault(getattr(s, levels[0]), []).append(s)
        children = [(f"{levels[0]} {name}", sum(s.weight for s in part), _descend(key, part, levels[1:]))
                    for name, part in groups.items()]
    if len(children) == 1:
        return children[0][2]
    draws = [_draw(key, name, weight) for name, weight, _ in children]
    least = F.least(*draws)
    chosen = F.when(draws[0] == least, children[0][2])
    for draw, (_, _, below) in zip(draws[1:-1], children[1:-1], strict=True):
        chosen = chosen.when(draw == least, below)
    return chosen.otherwise(children[-1][2])


def shard_of(key: Column, shards: list[Shard]) -> Column:
    """The shard number (int) of a key. Equal keys share a shard; a null key is a key like any other."""
    live = [s for s in shards if s.weight > 0]
    if not live:
        raise ValueError("no shard has a weight above 0")
    return _descend(F.coalesce(key.cast("string"), F.lit("\0")), live).cast("int")


def number_slots(placed: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``placed`` with a gapless number from 0 within each shard, in column ``slot``.

    The rows are written once to the shared folder together with the input
    partition that they came from. Rows are then counted within (shard, partition)
    and moved up by the count of the partitions before, so that no task sees more
    rows than one input partition holds, however large a shard or a group of equal
    rows is. An existing column named ``slot`` is replaced.
    """
    spark, path = placed.sparkSession, new_work_dir(placed.sparkSession, "slots")
    kept = [c for c in placed.columns if c != slot]
    (placed.select(F.struct(*kept).alias("row"), F.col(shard).alias("shard"),
                   F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
     .write.parquet(path))
    rows = spark.read.parquet(path)
    before = (Window.partitionBy("shard").orderBy("part")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
              .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("at")) - 1
    return (rows.withColumn("within", within).join(starts, ["shard", "part"])
            .select("row.*", (F.col("start") + F.col("within")).cast("long").alias(slot)))


def assign_shards(docs: DataFrame, shards: int = 8, key: str = "doc_id") -> DataFrame:
    """Place every row of ``docs`` by its ``key`` and number the rows of each shard.

    Adds ``size`` (UTF-8 bytes of ``text`` plus 1; a null text counts as none),
    ``text_crc32`` (unsigned; null for a null text), ``shard``, ``slot`` and
    ``grown_shard``, the place with one more shard. The text is not carried along.
    Repeated rows stay and get slots of their own; rows with a null key share a shard.
    """
    return number_slots(docs.select(
        key,
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
        shard_of(F.col(key), layout(shards)).alias("shard"),
        shard_of(F.col(key), layout(shards + 1)).alias("grown_shard")))
