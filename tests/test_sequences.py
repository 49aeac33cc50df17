"""Ordered scans agree with single-window SQL, with one bucket and with many."""

from __future__ import annotations

import pytest

from shopflow.plans import sequences

from .oracle import assert_same

CASES = [
    (sequences.running_gender_sums, sequences.RUNNING_GENDER_SUMS_SQL),
    (sequences.running_gender_order_count, sequences.RUNNING_GENDER_ORDER_COUNT_SQL),
    (sequences.running_grand_totals, sequences.RUNNING_GRAND_TOTALS_SQL),
    (sequences.count_windows_per_gender, sequences.COUNT_WINDOWS_PER_GENDER_SQL),
    (sequences.slot_units_by_count_blocks, sequences.SLOT_UNITS_BY_COUNT_BLOCKS_SQL),
    (sequences.late_row_flags, sequences.LATE_ROW_FLAGS_SQL),
]


@pytest.mark.parametrize("rows_per_bucket", [37, 10_000_000], ids=["many", "few"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_root, folder, query, sql, rows_per_bucket):
    data_dir = f"{data_root}/{folder}"
    assert assert_same(query(spark, data_dir, rows_per_bucket=rows_per_bucket), sql, data_dir) > 0


def test_order_times_are_parsed_once(spark, small_dir):
    plan = sequences.slot_units_by_count_blocks(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert len([line for line in plan.splitlines() if "RLIKE" in line]) == 1
