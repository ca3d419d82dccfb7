"""Tests that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from reconkit.plans import screening
from tests.support import query, collect_rows

pytestmark = [
    pytest.mark.concurrent,
    pytest.mark.parametrize("tables", ["medium", "awkward", "empty"]),
]

BOTH_SYSTEMS = """
    (SELECT 'oracle' AS system_name, * FROM oracle_trades
     UNION ALL SELECT 'sqlserver', * FROM sqlserver_trades)
"""


def test_approx_distinct_counts_are_within_five_percent(spark, data_dirs, tables):
    exact_counts_sql = f"""
        SELECT
            coalesce(strftime(trade_date, '%Y-%m'), 'ALL'),
            count(DISTINCT trade_id) FILTER (system_name = 'oracle'),
            count(DISTINCT trade_id) FILTER (system_name = 'sqlserver'),
            count(DISTINCT trade_id)
        FROM {BOTH_SYSTEMS}
        WHERE trade_id IS NOT NULL AND trade_date IS NOT NULL
        GROUP BY ROLLUP (strftime(trade_date, '%Y-%m'))
    """
    exact_rows = sorted(collect_rows(query(data_dirs[tables], exact_counts_sql)))
    approx_rows = sorted(
        collect_rows(screening.approx_distinct_validation(spark, data_dirs[tables]))
    )
    assert [row[0] for row in approx_rows] == [row[0] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        for estimate, exact_count in zip(approx_row[1:], exact_row[1:]):
            assert abs(estimate - exact_count) <= (
                max(0.05 * exact_count, 2) if exact_count else 0
            )


def test_approx_percentiles_are_input_values_within_half_percent_rank_error(
    spark, data_dirs, tables
):
    sorted_amounts_sql = f"""
        SELECT system_name, commodity_code, list(amount ORDER BY amount)
        FROM {BOTH_SYSTEMS} WHERE amount IS NOT NULL GROUP BY ALL
    """
    amounts_by_group = {
        row[:2]: row[2]
        for row in collect_rows(query(data_dirs[tables], sorted_amounts_sql))
    }
    quantiles_by_group = defaultdict(list)
    for row in collect_rows(
        screening.approx_amount_quantiles(spark, data_dirs[tables])
    ):
        quantiles_by_group[row[:2]].append(row[2:])
    assert quantiles_by_group.keys() == amounts_by_group.keys()
    for group, amounts in amounts_by_group.items():
        percentiles, counts, estimates = zip(*sorted(quantiles_by_group[group]))
        assert percentiles == (1, 25, 50, 75, 99) and set(counts) == {len(amounts)}
        assert list(estimates) == sorted(estimates)
        for percentile, estimate in zip(percentiles, estimates):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 1 + len(amounts) / 200
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= len(amounts) * percentile / 100
                <= max_rank + tolerance
            )


def test_heavy_hitters_include_all_frequent_keys_and_no_rare_keys(
    spark, data_dirs, tables
):
    heavy_hitters = collect_rows(screening.approx_heavy_keys(spark, data_dirs[tables]))
    for column, table in screening.SKEW_PRONE_COLUMNS.items():
        counts_sql = f"SELECT {column}::TEXT, count(*) FROM {table} WHERE {column} NOTNULL GROUP BY 1"
        exact_counts = dict(collect_rows(query(data_dirs[tables], counts_sql)))
        estimates = {
            value: count for name, value, count in heavy_hitters if name == column
        }
        one_percent = sum(exact_counts.values()) / 100
        assert {
            value for value, count in exact_counts.items() if count >= one_percent
        } <= estimates.keys()
        for value, estimate in estimates.items():
            assert (
                exact_counts[value]
                >= one_percent / 2
                >= abs(estimate - exact_counts[value])
            )
