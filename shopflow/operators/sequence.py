"""Ordered scans: running values, count windows and per-row lateness.

A running value per gender (or over the whole stream) is a prefix scan in
arrival order. A plain ``Window.partitionBy("gender").orderBy(...)`` would
put each gender -- a third or half of all orders -- on one task, and an
overall running total on a single task. :func:`prefix_scan` instead works in
two levels:

1. Rows are dealt into ranges of the ordering column (``bucket``) that hold
   about as many rows each, however unevenly orders arrive: the cuts between
   them come from a small sample. Within each ``(key, bucket)`` an ordinary
   window computes the local running value.
2. Each ``(key, bucket)`` is summarised to one row. A window over that
   small table gives every bucket the total of all earlier buckets, which is
   joined back on the rows' own partitioning and combined with the local value.

Values carried over from earlier data, such as the batches before on a stream,
enter the second level as one more bucket before the first.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 2_000_000
# Sampled positions for each bucket: its rows then rarely exceed twice the target.
SAMPLE_PER_BUCKET = 32


@dataclass(frozen=True)
class Scan:
    """One running aggregate: ``kind`` is ``"sum"``, ``"count"`` or ``"max"``."""
    out: str
    kind: str
    col: str | None = None


# Largest factor positions are widened by to make room for tie-breaking bits.
MAX_TIE_SPREAD = 1 << 22
_LONG_MAX = (1 << 63) - 1


def _widened(df: DataFrame, tiebreak: Column, lo: int, hi: int) -> DataFrame:
    """Positions times a power of two that keeps them inside a long, with a hashed tie-breaker in the low bits."""
    spread = 1
    while spread < MAX_TIE_SPREAD and (hi - lo + 1) * spread * 2 < _LONG_MAX // 2:
        spread *= 2
    return df.withColumn("_pos", (F.col("_pos") - F.lit(lo)) * F.lit(spread) + F.pmod(F.xxhash64(tiebreak), F.lit(spread)))


def sampled_cuts(df: DataFrame, count: int, rows_per_bucket: int) -> list[int]:
    """Positions at which buckets of about ``rows_per_bucket`` of the ``count`` rows begin, but for the first.

    There is at least one bucket for each task slot. The sample grows with the number of
    buckets, not of rows, and only places the cuts.
    """
    buckets = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(count / rows_per_bucket))
    drawn = df.select("_pos").where("_pos is not null").sample(min(1.0, SAMPLE_PER_BUCKET * buckets / max(count, 1)), seed=1)
    found = sorted(drawn.toPandas()["_pos"].tolist())
    return sorted({int(found[i * len(found) // buckets]) for i in range(1, buckets)}) if found else []


def bucket_of(position: Column, cuts: list[int]) -> Column:
    """How many of the sorted ``cuts`` lie at or below ``position``, by binary search."""
    if not cuts:
        return F.lit(0).cast("long")
    table = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) <= position, at + step).otherwise(at)).cast("long")


def prefix_scan(df: DataFrame, keys: list[str], order: list[Column | str], position: Column,
                scans: list[Scan], inclusive: bool = True, strict_ties: bool = False,
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                tiebreak: Column | None = None, carried: DataFrame | None = None) -> DataFrame:
    """Running aggregates per ``keys`` in ``order``, distributed in two levels.

    ``position`` is a long that never decreases along ``order`` (such as the
    arrival time in microseconds); rows with equal position share a bucket.
    ``inclusive`` includes the current row; otherwise only earlier rows
    count. With ``strict_ties`` (and ``inclusive=False``) rows with the same
    position as the current one do not count either, which needs ``order``
    to be the position alone. Sums and counts of no rows are 0, a max of no
    rows is null. ``carried`` has one row per key with the value of every scan
    over earlier data, from which the scans go on.

    Rows are partitioned by ``(key struct, bucket)``: a struct of the keys
    compares null fields as equal, so null keys form their own group and the
    join back to the offsets is a plain equi-join on the same columns, for
    which the rows are not shuffled a second time. Without keys the offsets
    are one row for each bucket and are sent to every task.

    ``tiebreak`` declares that rows sharing a position are interchangeable
    (exact copies): a hash of it fills the low bits of a widened position, so
    a huge group of copies spreads over many buckets instead of landing on one
    task, and rows are then ordered by that widened position. It cannot be
    combined with ``strict_ties``.
    """
    if tiebreak is not None and strict_ties:
        raise ValueError("tiebreak and strict_ties exclude each other")
    b = df.withColumn("_pos", position.cast("long"))
    there = b.agg(F.min("_pos").alias("lo"), F.max("_pos").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if tiebreak is not None:
        b, order = _widened(b, tiebreak, there["lo"] or 0, there["hi"] or 0), ["_pos"]
    b = b.withColumns({"_bucket": bucket_of(F.col("_pos"), sampled_cuts(b, there["n"], rows_per_bucket)),
                       "_k": F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)})
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    part = ["_k", "_bucket"]
    local = Window.partitionBy(*part).orderBy(*order_cols)
    if inclusive:
        local = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    elif strict_ties:
        local = Window.partitionBy(*part).orderBy("_pos").rangeBetween(Window.unboundedPreceding, -1)
    else:
        local = local.rowsBetween(Window.unboundedPreceding, -1)

    def local_expr(s: Scan) -> Column:
        if s.kind == "sum":
            return F.sum(s.col).over(local)
        if s.kind == "count":
            return F.count(F.lit(1)).over(local)
        if s.kind == "max":
            return F.max(s.col).over(local)
        raise ValueError(f"unknown scan kind {s.kind!r}")

    rows = b.withColumns({f"_l_{s.out}": local_expr(s) for s in scans})

    def bucket_expr(s: Scan) -> Column:
        if s.kind == "sum":
            return F.sum(s.col)
        if s.kind == "count":
            return F.count(F.lit(1))
        return F.max(s.col)

    summary = b.groupBy(*part).agg(*[bucket_expr(s).alias(f"_t_{s.out}") for s in scans])
    if carried is not None:
        own = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
        summary = summary.union(carried.select(own, F.lit(-1).cast("long"), *[s.out for s in scans]))
    before = Window.partitionBy("_k").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)

    def offset_expr(s: Scan) -> Column:
        if s.kind == "max":
            return F.max(f"_t_{s.out}").over(before)
        return F.sum(f"_t_{s.out}").over(before)

    offsets = summary.select(*part, *[offset_expr(s).alias(f"_o_{s.out}") for s in scans])
    if not keys:
        offsets = F.broadcast(offsets)  # one row for each bucket
    joined = rows.join(offsets, part, "left")

    def combine(s: Scan) -> Column:
        lo, off = F.col(f"_l_{s.out}"), F.col(f"_o_{s.out}")
        if s.kind == "max":
            return F.greatest(off, lo)
        return F.coalesce(off, F.lit(0)) + F.coalesce(lo, F.lit(0))

    out = joined.withColumns({s.out: combine(s) for s in scans})
    drop = ["_pos", "_bucket", "_k"] + [f"_l_{s.out}" for s in scans] + [f"_o_{s.out}" for s in scans]
    return out.drop(*drop)


def copies_tiebreak() -> Column:
    """Tie-breaker for rows that share an arrival instant because they are
    exact copies: the row's place in its input split. Taken directly on a
    file scan it is the same on every recomputation, and copies are
    identical, so their relative order cannot change any result."""
    return F.monotonically_increasing_id()


def arrival_position(col: str = "arrival_ts") -> Column:
    """Arrival time in microseconds, the scan position of landed orders."""
    return F.unix_micros(F.col(col))


def running_sums(df: DataFrame, keys: list[str], measures: dict[str, str],
                 order: list[Column | str], position: Column, count_as: str | None = None,
                 **kw) -> DataFrame:
    """Running sums (and optionally a running row count) per key, one per row."""
    scans = [Scan(out, "sum", col) for out, col in measures.items()]
    if count_as:
        scans.append(Scan(count_as, "count"))
    return prefix_scan(df, keys, order, position, scans, **kw)


def count_blocks(df: DataFrame, key: str, order: list[Column | str], position: Column,
                 size: int = 100, carried: DataFrame | None = None, **kw) -> DataFrame:
    """Number rows per ``key`` in ``order`` and add ``block_no`` (from 1).

    Rows ``1..size`` of a key form block 1, the next ``size`` block 2, and so
    on. Callers aggregate per ``(key, block_no)`` and keep full blocks.
    ``carried`` (key, ``seen``) tells how many rows each key had before.
    """
    before = None if carried is None else carried.withColumnRenamed("seen", "_rn")
    numbered = prefix_scan(df, [key], order, position, [Scan("_rn", "count")], carried=before, **kw)
    return numbered.withColumn(
        "block_no", ((F.col("_rn") - F.lit(1) - F.pmod(F.col("_rn") - F.lit(1), F.lit(size)))
                     / F.lit(size)).cast("long") + F.lit(1)).drop("_rn")


def late_flags(df: DataFrame, order: list[Column | str], position: Column,
               window_end_ms: Column, delay_ms: int, strict_ties: bool = False,
               event_col: str = "event_ms", prior_seen_ms: int | Column | None = None,
               **kw) -> DataFrame:
    """Flag rows a tumbling event-time window with ``delay_ms`` of allowed
    disorder would discard: ``is_late`` when the row's window ends at or
    before the largest event time of earlier rows minus the delay.

    The first row is never late unless ``prior_seen_ms`` (the largest event
    time of rows before ``df``, as carried between micro-batches) says so.
    This is the per-row watermark rule of a record-at-a-time stream
    processor, evaluated exactly.

    With ``strict_ties``, "earlier" means a strictly smaller position. Rows
    are then first collapsed to one row per position (a partial aggregate,
    so even a position shared by a third of all rows costs little), the
    scan runs over distinct positions, and the result is joined back on the
    position.
    """
    if strict_ties:
        per_pos = df.groupBy(position.cast("long").alias("_p")).agg(
            F.max(event_col).alias("_p_max"))
        seen = prefix_scan(per_pos, [], ["_p"], F.col("_p"), [Scan("_seen_max", "max", "_p_max")],
                           inclusive=False, **kw).select("_p", "_seen_max")
        scanned = df.join(seen, position.cast("long") == seen["_p"], "left").drop("_p")
    else:
        scanned = prefix_scan(df, [], order, position, [Scan("_seen_max", "max", event_col)],
                              inclusive=False, **kw)
    if prior_seen_ms is not None:
        prior = prior_seen_ms if isinstance(prior_seen_ms, Column) else F.lit(prior_seen_ms)
        scanned = scanned.withColumn("_seen_max", F.greatest(F.col("_seen_max"),
                                                             prior.cast("long")))
    return scanned.withColumn(
        "is_late", F.coalesce(window_end_ms <= F.col("_seen_max") - F.lit(delay_ms), F.lit(False))
    ).drop("_seen_max")
