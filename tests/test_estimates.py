"""Test that approximate aggregates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tellerlake.estimates import queries, sketches
from tellerlake.model.feeds import TRANSACTIONS
from tellerlake.sources.archive import Archive
from tests.support import june, rows_of, sample_archive_path, fetch_sql_rows


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, archives):
    """Return an archive path. Only the large archive exceeds the cardinality that the sketches can track exactly."""
    return {**archives, "large": sample_archive_path("sf0.1")}[request.param]


def is_close(estimate: int, exact: int, rel_tol: float, abs_tol: int) -> bool:
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def test_approx_counterparties_within_tolerance(spark, data_dir):
    statement = "SELECT account_id, count(*), count(DISTINCT counterparty) FROM account_sides GROUP BY ALL"
    exact = sorted(fetch_sql_rows(data_dir, "account_sides", statement))
    actual = sorted(rows_of(queries.approx_counterparties(spark, data_dir)))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for (*_, estimate), (*_, count) in zip(actual, exact):
        assert is_close(estimate, count, 0.05, 2 if count else 0)


def test_approx_quantiles_within_rank_error_bound(spark, data_dir):
    statement = (
        "SELECT transaction_type, channel, list(amount ORDER BY amount) FROM current_transactions "
        "WHERE amount IS NOT NULL GROUP BY ALL"
    )
    exact = {
        row[:2]: row[2]
        for row in fetch_sql_rows(data_dir, "current_transactions", statement)
    }
    actual = rows_of(queries.approx_amount_quantiles(spark, data_dir))
    assert Counter(row[:3] for row in actual) == Counter(
        (*group, len(amounts)) for group, amounts in exact.items()
    )
    for transaction_type, channel, count, *values in actual:
        assert values == sorted(values)
        for value, quantile in zip(values, sketches.PERCENTILES.values()):
            lower_rank = bisect_left(exact[transaction_type, channel], value)
            upper_rank = bisect_right(exact[transaction_type, channel], value)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.001) * count + 1
                and upper_rank >= (quantile - 0.001) * count - 1
            )


def test_heavy_hitter_accounts_within_tolerance(spark, data_dir):
    actual = rows_of(queries.approx_heavy_accounts(spark, data_dir))
    for side in ("from", "to"):
        statement = f"SELECT account_{side} AS id, count(*) FROM transaction_rows WHERE id IS NOT NULL GROUP BY id"
        exact = dict(fetch_sql_rows(data_dir, "transaction_rows", statement))
        estimates = {
            account: count for row_side, account, count in actual if row_side == side
        }
        error_bound = sum(exact.values()) / 1000
        assert {
            account for account, count in exact.items() if count >= 2 * error_bound
        } <= estimates.keys()
        for account, count in estimates.items():
            assert exact[account] >= error_bound >= abs(count - exact[account])


def test_finds_heavy_hitters_across_many_partitions_with_long_tail(spark):
    account_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 480 = 1 THEN 'warm' ELSE string(id) END"
    transactions_df = spark.range(0, 480_000, numPartitions=16).selectExpr(
        f"{account_expr} account_from", "string(NULL) account_to"
    )
    actual = {
        row[:2]: row[2]
        for row in rows_of(sketches.find_heavy_hitter_accounts(transactions_df))
    }
    assert actual == pytest.approx(
        {("from", "hot"): 160_000, ("from", "warm"): 1000}, abs=480
    )


def test_rolling_active_accounts_within_tolerance(spark, data_dir):
    statement = """
        WITH sent AS (
            SELECT transaction_date AS day, account_from, count(*) AS n FROM current_transactions
            WHERE account_from IS NOT NULL GROUP BY ALL
        )
        SELECT d.day, sum(n) FILTER (s.day = d.day)::BIGINT, count(*) FILTER (s.day = d.day),
            count(DISTINCT account_from)
        FROM (SELECT DISTINCT day FROM sent) d JOIN sent s ON s.day BETWEEN d.day - 30 AND d.day
        GROUP BY d.day"""
    exact = sorted(fetch_sql_rows(data_dir, "current_transactions", statement))
    actual = sorted(rows_of(queries.approx_rolling_active_accounts(spark, data_dir)))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for estimates, counts in zip(actual, exact):
        assert all(
            is_close(estimate, count, 0.05, 3)
            for estimate, count in zip(estimates[2:], counts[2:])
        )


def test_daily_sketches_merge_over_date_range(spark, data_dir):
    statement = (
        "SELECT count(DISTINCT account_from) FROM current_transactions "
        "WHERE transaction_date BETWEEN '2026-06-10' AND '2026-06-17'"
    )
    [(exact,)] = fetch_sql_rows(data_dir, "current_transactions", statement)
    daily_sketches_df = sketches.build_daily_sender_sketches(
        Archive(spark, data_dir).current(TRANSACTIONS)
    )
    assert is_close(
        sketches.estimate_active_accounts(daily_sketches_df, june(10), june(17)),
        exact,
        0.05,
        0,
    )
