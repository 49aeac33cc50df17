"""Batch order metrics agree with independent DuckDB SQL."""

from __future__ import annotations

import pytest

from shopflow.plans import orders

from .oracle import assert_same

CASES = [
    (orders.brand_window_metrics, orders.BRAND_WINDOW_METRICS_SQL),
    (orders.grand_totals, orders.GRAND_TOTALS_SQL),
    (orders.gender_totals, orders.GENDER_TOTALS_SQL),
    (orders.category_totals, orders.CATEGORY_TOTALS_SQL),
    (orders.brand_totals, orders.BRAND_TOTALS_SQL),
    (orders.high_value_user_spend, orders.HIGH_VALUE_USER_SPEND_SQL),
    (orders.user_spend, orders.USER_SPEND_SQL),
    (orders.gender_order_counts, orders.GENDER_ORDER_COUNTS_SQL),
    (orders.slot_units_by_gender, orders.SLOT_UNITS_BY_GENDER_SQL),
    (orders.slot_units_local_time, orders.SLOT_UNITS_LOCAL_TIME_SQL),
    (orders.slot_gender_pivot, orders.SLOT_GENDER_PIVOT_SQL),
    (orders.all_dimension_window_metrics, orders.ALL_DIMENSION_WINDOW_METRICS_SQL),
    (orders.high_value_orders, orders.HIGH_VALUE_ORDERS_SQL),
    (orders.metric_feed_rows, orders.METRIC_FEED_ROWS_SQL),
    (orders.project_dimension_rows, orders.PROJECT_DIMENSION_ROWS_SQL),
    (orders.slot_documents, orders.SLOT_DOCUMENTS_SQL),
    (orders.sql_order_projection, orders.SQL_ORDER_PROJECTION_SQL),
    (orders.brand_sales_report, orders.BRAND_SALES_REPORT_SQL),
    (orders.gender_unit_share, orders.GENDER_UNIT_SHARE_SQL),
    (orders.category_ranking, orders.CATEGORY_RANKING_SQL),
    (orders.top_high_value_users, orders.TOP_HIGH_VALUE_USERS_SQL),
    (orders.top_users_truncated_ranking, orders.TOP_USERS_TRUNCATED_RANKING_SQL),
    (orders.latest_closed_minute, orders.LATEST_CLOSED_MINUTE_SQL),
    (orders.recent_minute_series, orders.RECENT_MINUTE_SERIES_SQL),
    (orders.slot_labels, orders.SLOT_LABELS_SQL),
    (orders.format_event_millis, orders.FORMAT_EVENT_MILLIS_SQL),
    (orders.parse_order_times, orders.PARSE_ORDER_TIMES_SQL),
    (orders.money_rounding, orders.MONEY_ROUNDING_SQL),
    (orders.amount_in_ten_thousands, orders.AMOUNT_IN_TEN_THOUSANDS_SQL),
    (orders.recomputed_line_totals, orders.RECOMPUTED_LINE_TOTALS_SQL),
    (orders.pack_metric_values, orders.PACK_METRIC_VALUES_SQL),
    (orders.brand_category_conformance, orders.BRAND_CATEGORY_CONFORMANCE_SQL),
    (orders.arrival_window_sums, orders.ARRIVAL_WINDOW_SUMS_SQL),
    (orders.arrival_window_totals, orders.ARRIVAL_WINDOW_TOTALS_SQL),
    (orders.redelivery_overcount_audit, orders.REDELIVERY_OVERCOUNT_AUDIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    assert assert_same(query(spark, data_dir), sql, data_dir) > 0
