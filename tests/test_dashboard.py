"""The one-pass dashboard agrees with the individual panel jobs."""

from __future__ import annotations

from shopflow.plans import dashboard, orders


def test_panels_agree_with_single_jobs(spark, small_dir):
    p = dashboard.dashboard_all_panels(spark, small_dir).cache()
    got = {}
    for r in p.collect():
        got.setdefault(r.panel, []).append(r)
    g = orders.grand_totals(spark, small_dir).first()
    assert [(r.units, r.amount) for r in got["counters"]] == [(g.units, g.amount)]
    brand = {r.brand: (r.units, r.amount, r.amount_10k)
             for r in orders.brand_sales_report(spark, small_dir).collect()}
    assert {r.item: (r.units, r.amount, r.amount_10k) for r in got["brand"]} == brand
    share = {r.gender: (r.units, r.share_pct) for r in orders.gender_unit_share(spark, small_dir).collect()}
    assert {r.item: (r.units, r.share_pct) for r in got["gender"]} == share
    slots = {r.slot: (r.male, r.female) for r in orders.slot_gender_pivot(spark, small_dir).collect()}
    assert {r.item: (r.male, r.female) for r in got["slot"]} == slots
    cats = [(r.rank, r.goods_type, r.units) for r in orders.category_ranking(spark, small_dir).collect()]
    assert sorted((r.position, r.item, r.units) for r in got["category"]) == sorted(cats)
    users = [(r.rank, r.user_name, r.amount) for r in orders.top_high_value_users(spark, small_dir).collect()]
    assert sorted((r.position, r.item, r.amount) for r in got["user"]) == sorted(users)
    minutes = [(r.position, r.window_end_ms, r.units)
               for r in orders.recent_minute_series(spark, small_dir).collect()]
    assert sorted((r.position, int(r.item), r.units) for r in got["minute"]) == sorted(minutes)
