"""Refresh every dashboard panel from one scan of the orders.

A single ``GROUPING SETS`` aggregate computes, in one pass with partial
aggregation, the grain of every panel: the grand total, per gender, per
category, per brand, per minute window, per (slot, gender) and high-value
spend per user. That aggregate is small (bounded by keys, not orders), so it
is checkpointed once to the shared folder and each panel is a cheap slice of
it: counters, the last 100 minutes, brand sales, gender shares, the slot
chart, the category ranking and the top ten users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import clock
from ..functions.money import MONEY_SUM, in_ten_thousands
from ..operators import metrics, reports
from ..operators.metrics import FEMALE, MALE, counted
from ..session import shared_dir
from ..sources import tables

PANEL_COLUMNS = ["panel", "position", "item", "units", "amount", "amount_10k", "share_pct",
                 "male", "female"]


def panel_grains(orders: DataFrame) -> DataFrame:
    """One aggregate over every panel's grouping, tagged by ``grain``."""
    o = orders.withColumns({
        "minute_end": clock.window_end_ms("event_ms", "1 minute"),
        "slot": clock.slot_label("event_ms"),
        "hv_user": F.when(F.col("high_value"), F.col("user_name")),
        "hv_amount": F.when(F.col("high_value"), F.col("amount")),
    })
    sets = [[], ["gender"], ["goods_type"], ["brand"], ["minute_end"], ["slot", "gender"],
            ["hv_user"]]
    cols = ["gender", "goods_type", "brand", "minute_end", "slot", "hv_user"]
    agg = o.groupingSets(sets, *cols).agg(
        F.sum("num").cast("bigint").alias("units"),
        F.sum("amount").cast(MONEY_SUM).alias("amount"),
        F.sum("hv_amount").cast(MONEY_SUM).alias("hv_amount"),
        F.grouping_id().alias("_gid"))
    gid_of = {}
    for s in sets:
        gid = 0
        for i, c in enumerate(cols):
            if c not in s:
                gid |= 1 << (len(cols) - 1 - i)
        gid_of[gid] = "+".join(s) or "all"
    grain = None
    for gid, name in gid_of.items():
        grain = (F.when(F.col("_gid") == gid, F.lit(name)) if grain is None
                 else grain.when(F.col("_gid") == gid, F.lit(name)))
    return agg.withColumn("grain", grain).drop("_gid")


def _panel(df: DataFrame, name: str, **cols: Column) -> DataFrame:
    out = [F.lit(name).alias("panel")]
    types = {"position": "int", "item": "string", "units": "bigint", "amount": MONEY_SUM,
             "amount_10k": MONEY_SUM, "share_pct": "decimal(5,2)", "male": "bigint",
             "female": "bigint"}
    for c in PANEL_COLUMNS[1:]:
        out.append((cols[c] if c in cols else F.lit(None)).cast(types[c]).alias(c))
    return df.select(*out)


def all_panels(grains: DataFrame) -> DataFrame:
    """Every panel as rows of one table (see :data:`PANEL_COLUMNS`)."""
    g = F.col("grain")
    total = grains.where(g == "all")
    counters = _panel(total, "counters", item=F.lit("total"), units=F.col("units"),
                      amount=F.col("amount"))
    minutes = grains.where(g == "minute_end").select(
        clock.to_timestamp_ms("minute_end").alias("window_end"), "units")
    recent = reports.recent_windows(minutes, 100)
    minute_panel = _panel(recent, "minute", position=F.col("position"),
                          item=F.col("window_end_ms").cast("string"), units=F.col("units"))
    brands = grains.where(g == "brand").select("brand", "units", "amount")
    brand_panel = _panel(brands, "brand", item=F.col("brand"), units=F.col("units"),
                         amount=F.col("amount"), amount_10k=in_ten_thousands("amount"))
    genders = reports.share_of_total(grains.where(g == "gender").select("gender", "units"))
    gender_panel = _panel(genders, "gender", item=F.col("gender"), units=F.col("units"),
                          share_pct=F.col("share_pct"))
    slots = metrics.pivot_slots(grains.where(g == "slot+gender").select("slot", "gender", "units"),
                                MALE, FEMALE)
    slot_panel = _panel(slots, "slot", position=F.col("hour") * 10 + F.col("slot_no"),
                        item=F.col("slot"), male=F.col("male"), female=F.col("female"))
    cats = reports.category_ranking(grains.where(g == "goods_type").select("goods_type", "units",
                                                                            "amount"))
    cat_panel = _panel(cats, "category", position=F.col("rank"), item=F.col("goods_type"),
                       units=F.col("units"), amount=F.col("amount"))
    users = grains.where((g == "hv_user") & F.col("hv_amount").isNotNull()) \
        .select(F.col("hv_user").alias("user_name"), F.col("hv_amount").alias("amount"))
    top = reports.top_users(users, 10)
    user_panel = _panel(top, "user", position=F.col("rank"), item=F.col("user_name"),
                        amount=F.col("amount"))
    out = counters
    for p in (minute_panel, brand_panel, gender_panel, slot_panel, cat_panel, user_panel):
        out = out.unionByName(p)
    return out


def dashboard_all_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard panel refreshed from one read of the orders."""
    shared_dir(spark)
    grains = panel_grains(counted(tables.shop_orders(spark, data_dir))).checkpoint()
    return all_panels(grains)
