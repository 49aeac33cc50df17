"""Orders prepared for analysis: a clean history, a daily sales cube, and hourly best sellers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import clock
from ..functions.money import MONEY_SUM, money
from ..operators.metrics import counted
from ..session import new_work_dir
from ..sources import tables
from .orders import CONTENT_COLUMNS

_COUNTED = ("FROM shop_orders WHERE order_time_series IS NOT NULL AND num IS NOT NULL "
            "AND total_price IS NOT NULL")
_AMOUNT = "CAST(CAST(total_price AS VARCHAR) AS DECIMAL(18,2))"


def _loose(brand: Column | str) -> Column:
    """A brand without case and surrounding white space."""
    return F.lower(F.regexp_replace(brand, r"^\s+|\s+$", ""))


def with_catalog_brand(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """``orders`` with ``brand`` spelled as in the catalog and a null ``goods_type`` filled from it.

    An exactly equal catalog brand goes first, then the only one that is equal without case
    and surrounding white space. Other brands stay as they are.
    """
    exact = catalog.select(F.col("brand").alias("_brand"), F.col("goods_type").alias("_type"))
    loose = (catalog.groupBy(_loose("brand").alias("_key"))
             .agg(F.count("*").alias("_n"), F.first("brand").alias("_near"), F.first("goods_type").alias("_near_type"))
             .where("_n = 1"))
    joined = (orders.join(exact, F.col("brand") == F.col("_brand"), "left")
              .join(loose, _loose("brand") == F.col("_key"), "left"))
    entry_type = F.when(F.col("_brand").isNotNull(), F.col("_type")).otherwise(F.col("_near_type"))
    return (joined.withColumns({"brand": F.coalesce("_brand", "_near", "brand"),
                                "goods_type": F.coalesce(F.col("goods_type"), entry_type)})
            .select(*orders.columns))


def clean_order_history(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Each order once, with its first arrival and the number of its deliveries.

    Rows that differ only in arrival time are one order. Orders and those without event time,
    quantity or total go to one table, apart by ``outcome`` (``clean`` or ``quarantine``);
    the clean ones are returned. Loading rows again gives the same table.
    """
    out = out_path or new_work_dir(spark, "order-history")
    once = tables.shop_orders(spark, data_dir).groupBy(*CONTENT_COLUMNS).agg(
        F.min("arrival_ts").alias("first_arrival"), F.count_distinct("arrival_ts").alias("deliveries"))
    usable = F.col("order_time_series").isNotNull() & F.col("num").isNotNull() & F.col("total_price").isNotNull()
    rows = (with_catalog_brand(once, tables.brand_catalog(spark, data_dir))
            .select("first_arrival", "deliveries", "order_id", "user_name", "gender", "goods", "goods_type", "brand",
                    clock.to_timestamp_ms("order_time_series").alias("event_time"), money("price").alias("price"), "num",
                    money("total_price").alias("total_price"), "status", "address", "phone",
                    F.when(usable, "clean").otherwise("quarantine").alias("outcome")))
    rows.write.mode("overwrite").partitionBy("outcome").parquet(out)
    return spark.read.schema(rows.schema).parquet(out).where("outcome = 'clean'").drop("outcome")


CLEAN_ORDER_HISTORY_SQL = r"""
WITH o AS (SELECT * EXCLUDE (arrival_ts), MIN(arrival_ts) AS first_arrival, COUNT(DISTINCT arrival_ts) AS deliveries
           FROM shop_orders GROUP BY ALL),
c AS (SELECT brand, goods_type, lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS k,
             COUNT(*) OVER (PARTITION BY lower(regexp_replace(brand, '^\s+|\s+$', '', 'g'))) AS n FROM brand_catalog)
SELECT first_arrival, deliveries, order_id, user_name, gender, goods,
       COALESCE(o.goods_type, CASE WHEN e.brand IS NOT NULL THEN e.goods_type ELSE l.goods_type END) AS goods_type,
       COALESCE(e.brand, l.brand, o.brand) AS brand, epoch_ms(order_time_series) AS event_time,
       CAST(CAST(price AS VARCHAR) AS DECIMAL(18,2)) AS price, num,
       CAST(CAST(total_price AS VARCHAR) AS DECIMAL(18,2)) AS total_price, status, address, phone
FROM o LEFT JOIN c e ON o.brand = e.brand
LEFT JOIN c l ON l.n = 1 AND lower(regexp_replace(o.brand, '^\s+|\s+$', '', 'g')) = l.k
WHERE order_time_series IS NOT NULL AND num IS NOT NULL AND total_price IS NOT NULL
"""


def daily_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units, revenue and distinct buyers by day, delivery region and category.

    ``level`` tells subtotals (``all``, ``day``, ``region``) from the finest groups
    (``category``). Orders are first summed per buyer, so that distinct buyers are counted on
    fewer rows.
    """
    keys = ["day", "address", "goods_type"]
    per_buyer = (counted(tables.shop_orders(spark, data_dir))
                 .withColumn("day", F.to_date(clock.to_timestamp_ms("event_ms")))
                 .groupBy(*keys, "user_name")
                 .agg(F.count("*").alias("n"), F.sum("num").alias("num"), F.sum("amount").alias("amount")))
    cube = per_buyer.rollup(*keys).agg(
        F.grouping_id().alias("level"), F.sum("n").alias("order_count"), F.sum("num").cast("bigint").alias("units"),
        F.sum("amount").cast(MONEY_SUM).alias("amount"), F.count_distinct("user_name").alias("buyers"))
    # Each column that a level leaves out sets a bit, the last column the lowest.
    level = F.when(F.col("level") == 7, "all").when(F.col("level") == 3, "day") \
        .when(F.col("level") == 1, "region").otherwise("category")
    return cube.select(level.alias("level"), *keys, "order_count", "units", "amount", "buyers")


DAILY_SALES_CUBE_SQL = f"""
WITH o AS (SELECT CAST(epoch_ms(order_time_series) AS DATE) AS day, address, goods_type, num, user_name,
                  {_AMOUNT} AS amount {_COUNTED})
SELECT CASE GROUPING(day, address, goods_type) WHEN 7 THEN 'all' WHEN 3 THEN 'day' WHEN 1 THEN 'region'
       ELSE 'category' END AS level, day, address, goods_type, COUNT(*) AS order_count,
       CAST(SUM(num) AS BIGINT) AS units, CAST(SUM(amount) AS DECIMAL(28,2)) AS amount,
       COUNT(DISTINCT user_name) AS buyers
FROM o GROUP BY ROLLUP (day, address, goods_type)
"""


def hot_goods_last_hour(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling goods of every hour, with a new hour every five minutes.

    Orders are summed once per five minutes and goods. A sum counts in the twelve hours that hold
    it, so it enters the goods' hourly totals at one start and leaves them at a later one. Between
    two such changes the totals are the same for every start: one row stands for that span. Of the
    goods with the same span only the best ``k`` can be among the best of an hour, and only those
    are written out hour by hour.
    """
    step, size = clock.duration_ms("5 minutes"), clock.duration_ms("1 hour")
    parts = (counted(tables.shop_orders(spark, data_dir)).groupBy(clock.floor_to("event_ms", step).alias("at"), "goods")
             .agg(F.sum("num").alias("units"), F.sum("amount").alias("amount")))
    # "held" tells hours without the goods from hours with 0 units; "priced", a missing amount from 0.
    change = {"held": F.lit(1), "priced": F.col("amount").isNotNull().cast("int"), "units": F.col("units"), "amount": F.col("amount")}
    enters = F.struct((F.col("at") - (size - step)).alias("since"), *[c.alias(name) for name, c in change.items()])
    leaves = F.struct((F.col("at") + step).alias("since"), *[(-c).alias(name) for name, c in change.items()])
    so_far = Window.partitionBy("goods").orderBy("since")
    spans = (parts.repartition("goods").select("goods", F.inline(F.array(enters, leaves)))
             .select("goods", "since", F.lead("since").over(so_far).alias("until"), *[F.sum(name).over(so_far).alias(name) for name in change])
             .where("held > 0 and until > since"))
    best_of_span = Window.partitionBy("since", "until").orderBy(F.desc("units"), "goods")
    hours = (spans.withColumn("rank", F.row_number().over(best_of_span)).where(F.col("rank") <= k)
             .select(F.explode(F.sequence("since", F.col("until") - step, F.lit(step))).alias("start"), "goods", "units",
                     F.when(F.col("priced") > 0, F.col("amount")).cast(MONEY_SUM).alias("amount")))
    best = Window.partitionBy("start").orderBy(F.desc("units"), "goods")
    return (hours.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(clock.to_timestamp_ms("start").alias("window_start"),
                    clock.to_timestamp_ms(F.col("start") + size).alias("window_end"), "rank", "goods", "units", "amount"))


HOT_GOODS_LAST_HOUR_SQL = f"""
WITH o AS (SELECT order_time_series // 300000 * 300000 AS five, goods, num, {_AMOUNT} AS amount {_COUNTED}),
h AS (SELECT five - i * 300000 AS start, goods, CAST(SUM(num) AS BIGINT) AS units,
             CAST(SUM(amount) AS DECIMAL(28,2)) AS amount FROM o, range(12) AS r(i) GROUP BY 1, 2)
SELECT epoch_ms(start) AS window_start, epoch_ms(start + 3600000) AS window_end,
       CAST(row_number() OVER (PARTITION BY start ORDER BY units DESC, goods) AS INTEGER) AS rank, goods, units, amount
FROM h QUALIFY rank <= 10
"""
