"""Ordered jobs over landed orders: running values, count blocks, lateness.

All of them scan orders in arrival order with the two-level prefix scan of
:mod:`shopflow.operators.sequence`, so no gender (and not the whole stream)
is ever sorted on a single task. Exact copies share ``arrival_ts`` and are
identical, so the set of output rows does not depend on how ties fall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import clock
from ..functions.money import MONEY_SUM, money
from ..operators import sequence
from ..operators.metrics import counted
from ..sources import tables
from .files import slot_units_by_count

ARRIVAL = ["arrival_ts"]


def _position():
    return sequence.arrival_position("arrival_ts")


def running_gender_sums(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Running units and revenue per gender, one updated pair per order."""
    o = counted(tables.shop_orders(spark, data_dir))
    r = sequence.running_sums(o, ["gender"], {"running_units": "num", "running_amount": "amount"},
                              ARRIVAL, _position(), tiebreak=sequence.copies_tiebreak(), **kw)
    return r.select("arrival_ts", "gender", F.col("running_units").cast("bigint"),
                    F.col("running_amount").cast(MONEY_SUM))


RUNNING_GENDER_SUMS_SQL = """
SELECT arrival_ts, gender,
  CAST(SUM(num) OVER w AS BIGINT) AS running_units,
  CAST(SUM(CAST(CAST(total_price AS VARCHAR) AS DECIMAL(18,2))) OVER w AS DECIMAL(28,2)) AS running_amount
FROM shop_orders WHERE order_time_series IS NOT NULL AND num IS NOT NULL AND total_price IS NOT NULL
WINDOW w AS (PARTITION BY gender ORDER BY arrival_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_gender_order_count(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Running count of orders per gender, one updated value per order."""
    o = counted(tables.shop_orders(spark, data_dir))
    r = sequence.running_sums(o, ["gender"], {}, ARRIVAL, _position(), count_as="running_count",
                              tiebreak=sequence.copies_tiebreak(), **kw)
    return r.select("arrival_ts", "gender", F.col("running_count").cast("bigint"))


RUNNING_GENDER_ORDER_COUNT_SQL = """
SELECT arrival_ts, gender, COUNT(*) OVER (PARTITION BY gender ORDER BY arrival_ts
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM shop_orders WHERE order_time_series IS NOT NULL AND num IS NOT NULL AND total_price IS NOT NULL
"""


def running_grand_totals(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Running units and revenue over the whole stream, one pair per order."""
    o = counted(tables.shop_orders(spark, data_dir))
    r = sequence.running_sums(o, [], {"running_units": "num", "running_amount": "amount"},
                              ARRIVAL, _position(), tiebreak=sequence.copies_tiebreak(), **kw)
    return r.select("arrival_ts", F.col("running_units").cast("bigint"),
                    F.col("running_amount").cast(MONEY_SUM))


RUNNING_GRAND_TOTALS_SQL = """
SELECT arrival_ts,
  CAST(SUM(num) OVER w AS BIGINT) AS running_units,
  CAST(SUM(CAST(CAST(total_price AS VARCHAR) AS DECIMAL(18,2))) OVER w AS DECIMAL(28,2)) AS running_amount
FROM shop_orders WHERE order_time_series IS NOT NULL AND num IS NOT NULL AND total_price IS NOT NULL
WINDOW w AS (ORDER BY arrival_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def count_windows(orders: DataFrame, size: int = 100, **kw) -> DataFrame:
    """Complete blocks of ``size`` consecutive orders per gender, in arrival order."""
    blocks = sequence.count_blocks(orders, "gender", ARRIVAL, _position(), size,
                                   tiebreak=sequence.copies_tiebreak(), **kw)
    agg = blocks.groupBy("gender", "block_no").agg(
        F.count(F.lit(1)).alias("_n"), F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"), F.sum("num").cast("bigint").alias("units"),
        F.sum(money("total_price")).cast(MONEY_SUM).alias("amount"))
    return agg.where(F.col("_n") == size).drop("_n")


def count_windows_per_gender(spark: SparkSession, data_dir: str, size: int = 100,
                             **kw) -> DataFrame:
    """Tumbling windows of 100 consecutive orders per gender, full ones only."""
    o = tables.shop_orders(spark, data_dir).where(F.col("num").isNotNull())
    return count_windows(o, size, **kw).select(
        "gender", "block_no", "first_arrival", "last_arrival", "units", "amount")


COUNT_WINDOWS_PER_GENDER_SQL = """
WITH n AS (SELECT *, (row_number() OVER (PARTITION BY gender ORDER BY arrival_ts) - 1) // 100 + 1 AS block_no
           FROM shop_orders WHERE num IS NOT NULL)
SELECT gender, block_no, MIN(arrival_ts) AS first_arrival, MAX(arrival_ts) AS last_arrival,
       CAST(SUM(num) AS BIGINT) AS units,
       CAST(SUM(CAST(CAST(total_price AS VARCHAR) AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS amount
FROM n GROUP BY gender, block_no HAVING COUNT(*) = 100
"""


def slot_units_by_count_blocks(spark: SparkSession, data_dir: str, size: int = 100,
                               **kw) -> DataFrame:
    """Slot units from order-time text, over complete 100-order blocks per gender."""
    o = tables.shop_orders(spark, data_dir).where(F.col("num").isNotNull()) \
        .withColumn("_arrival_pos", _position())
    return slot_units_by_count(o, "_arrival_pos", ARRIVAL, size,
                               tiebreak=sequence.copies_tiebreak(), **kw)


SLOT_UNITS_BY_COUNT_BLOCKS_SQL = r"""
WITH n AS (SELECT *, (row_number() OVER (PARTITION BY gender ORDER BY arrival_ts) - 1) // 100 AS blk
           FROM shop_orders WHERE num IS NOT NULL),
full_blocks AS (SELECT gender, blk FROM n GROUP BY gender, blk HAVING COUNT(*) = 100),
p AS (SELECT n.*, try_strptime(order_time, '%Y-%m-%d %H:%M:%S') AS t FROM n
      JOIN full_blocks f ON n.gender IS NOT DISTINCT FROM f.gender AND n.blk = f.blk
      WHERE regexp_full_match(order_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'))
SELECT format('{}.{}h', hour(t), minute(t) // 10 + 1) AS slot, gender, CAST(SUM(num) AS BIGINT) AS units
FROM p WHERE t IS NOT NULL GROUP BY 1, 2
"""


def late_row_flags(spark: SparkSession, data_dir: str, size: str = "1 minute",
                   delay: str = "3 seconds", **kw) -> DataFrame:
    """Flag orders a one-minute window with 3 s of allowed disorder would drop.

    Only exact copies share an arrival time, and a row cannot make its copy late, so
    copies get the same flag.
    """
    o = counted(tables.shop_orders(spark, data_dir))
    end = clock.window_end_ms("event_ms", size)
    flagged = sequence.late_flags(o, ARRIVAL, _position(), end, clock.duration_ms(delay),
                                  tiebreak=sequence.copies_tiebreak(), **kw)
    return flagged.select("arrival_ts", "event_ms", end.alias("window_end_ms"), "is_late")


LATE_ROW_FLAGS_SQL = """
WITH c AS (SELECT arrival_ts, order_time_series AS event_ms,
                  order_time_series // 60000 * 60000 + 60000 AS window_end_ms
           FROM shop_orders WHERE order_time_series IS NOT NULL AND num IS NOT NULL
             AND total_price IS NOT NULL),
m AS (SELECT *, MAX(event_ms) OVER (ORDER BY arrival_ts RANGE BETWEEN UNBOUNDED PRECEDING
                                     AND CURRENT ROW EXCLUDE GROUP) AS seen FROM c)
SELECT arrival_ts, event_ms, window_end_ms,
       COALESCE(window_end_ms <= seen - 3000 AND seen IS DISTINCT FROM NULL, false) AS is_late FROM m
"""
