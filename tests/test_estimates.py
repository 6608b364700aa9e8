"""Tests that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tallyhall.operators.sketches import KEY_FIELDS, QUANTILES
from tallyhall.queries import estimates
from tallyhall.queries._statements import HISTORY_CTES
from tallyhall.sources.warehouse import Warehouse
from tests.comparing import run_sql, collect_sorted_rows


@pytest.fixture(params=["awkward", "large_sample"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(query, data_dir):
    return [
        tuple(row.values())
        for row in run_sql(f"WITH {HISTORY_CTES} {query}", data_dir).to_pylist()
    ]


def test_approx_distinct_customers_within_five_percent(spark, data_dir):
    query = """
        SELECT grain, date_trunc(grain, day)::DATE, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['DAY', 'WEEK', 'MONTH']) AS grain FROM valid WHERE day IS NOT NULL)
        GROUP BY ALL ORDER BY ALL"""
    actual = collect_sorted_rows(estimates.approx_active_customers(spark, data_dir))
    for estimated, exact in zip(actual, run_exact_query(query, data_dir), strict=True):
        assert estimated[:3] == exact[:3]
        assert estimated[3] == pytest.approx(exact[3], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_amounts_within_rank_error_bound(spark, data_dir):
    query = """
        SELECT date_trunc('month', day)::DATE, transaction_type, list(amount ORDER BY amount)
        FROM valid WHERE amount IS NOT NULL GROUP BY ALL"""
    groups = {
        (month, txn_type): amounts
        for month, txn_type, amounts in run_exact_query(query, data_dir)
    }
    actual = collect_sorted_rows(estimates.approx_amount_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(amounts) for key, amounts in groups.items()
    }
    for month, txn_type, count, *values in actual:
        for value, quantile in zip(values, QUANTILES.values(), strict=True):
            min_rank = bisect_left(groups[month, txn_type], value) + 1
            max_rank = bisect_right(groups[month, txn_type], value)
            assert min_rank <= max_rank
            assert (
                max(min_rank - quantile * count, quantile * count - max_rank)
                <= 0.001 * count + 1
            )


def test_approx_heavy_keys_includes_all_heavy_hitters_and_excludes_rare_keys(
    spark, data_dir
):
    rows = run_exact_query(f"SELECT {', '.join(KEY_FIELDS)} FROM flagged", data_dir)
    exact_counts = Counter(
        key for row in rows for key in zip(KEY_FIELDS, row) if key[1] is not None
    )
    approx_counts = {
        (field, value): count
        for field, value, count in collect_sorted_rows(
            estimates.approx_heavy_keys(spark, data_dir)
        )
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * len(rows)
    } <= set(approx_counts)
    for key, count in approx_counts.items():
        assert exact_counts[key] >= 0.001 * len(rows) >= abs(count - exact_counts[key])


def test_seen_id_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, tmp_path
):
    query = "SELECT id, transaction_id, loaded_at < '2024-03-01' FROM flagged WHERE transaction_id IS NOT NULL"
    rows = run_exact_query(query, data_dir)
    seen_ids = {transaction_id for _, transaction_id, is_old in rows if is_old}
    actual = collect_sorted_rows(
        estimates.approx_seen_id_screen(spark, data_dir, warehouse_dir=str(tmp_path))
    )
    assert [row[:2] for row in actual] == sorted(row[:2] for row in rows if not row[2])
    assert all(
        maybe_seen
        for _, transaction_id, maybe_seen in actual
        if transaction_id in seen_ids
    )
    unseen_id_flags = {
        transaction_id: maybe_seen
        for _, transaction_id, maybe_seen in actual
        if transaction_id not in seen_ids
    }
    assert sum(unseen_id_flags.values()) <= 0.02 * len(unseen_id_flags) + 5
    assert (
        Warehouse(spark, str(tmp_path)).read("seen_id_filter").count()
        < len(seen_ids) / 3
    )
