"""Joins of large rows, such as whole texts, with narrow tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Narrow rows of which every task can hold a copy: some tens of megabytes.
BROADCAST_ROWS = 500_000
# Bits for each key in the bitmap of ``likely_in``, and their greatest number (64 MB).
KEY_BITS, MOST_BITS = 16, 2**29


def likely_in(wide: DataFrame, narrow: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``wide`` whose keys stand in ``narrow``, a stored table, and a few others.

    Every task gets a bitmap of the keys' hashes, so ``wide`` stays where it is read however
    many keys there are. The keys have the same types on both sides. Null keys count as equal.
    """
    slot = F.pmod(F.xxhash64(*on), F.lit(min(max(1, narrow.count()) * KEY_BITS, MOST_BITS)))
    keys = narrow.select(F.bitmap_bucket_number(slot).alias("_bucket"), F.bitmap_bit_position(slot).alias("_bit")).repartition("_bucket")
    bitmaps = keys.groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    bit = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return wide.join(F.broadcast(bitmaps), (F.bitmap_bucket_number(slot) == F.col("_bucket")) & (F.getbit(byte, (bit % 8).cast("int")) == 1), "left_semi")


def join_narrow(wide: DataFrame, narrow: DataFrame, on: list[str], how: str = "inner",
                parts: str | None = None) -> DataFrame:
    """``wide`` joined with ``narrow``, a stored table of a few short columns.

    It is counted first. Up to ``BROADCAST_ROWS`` rows go to every task, and ``wide`` stays
    where it is read; more are joined by a shuffle, of those rows that ``likely_in`` leaves. The
    result is the same. Where ``narrow`` has an array of short parts, ``parts`` names it, and
    these are counted in place of rows.
    """
    size = narrow.agg(F.sum(F.size(parts))).first()[0] or 0 if parts else narrow.count()
    if size <= BROADCAST_ROWS:
        return wide.join(F.broadcast(narrow), on, how)
    alike = all(wide.schema[key].dataType == narrow.schema[key].dataType for key in on)
    return (likely_in(wide, narrow, on) if alike and how in ("inner", "left_semi") else wide).join(narrow, on, how)
