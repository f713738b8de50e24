"""Test the gold tables against hand-calculated results for a small set of synthetic transactions."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import count, dayofmonth

from tellerlake.errors import DuplicateKeyError, RunFailedError
from tellerlake.marts import queries
from tellerlake.marts.gold_tables import transaction_alerts
from tellerlake.marts.totals import POSTINGS_FEED, AccountTotals
from tellerlake.model import gold
from tellerlake.model.feeds import ACCOUNTS
from tellerlake.model.rules import Rules
from tellerlake.operators.joins import union_all
from tellerlake.plans.gold import backfill_daily_summaries, refresh_gold
from tellerlake.sources.archive import REVIEWS_SCHEMA, Archive
from tellerlake.sources.warehouse import Warehouse
from tests.archives import write_archive
from tests.support import assert_same_rows, create_df, june, get_logged_steps, rows_of

TODAY = june(19)
TRANSACTIONS = [
    ("on the threshold", "20260618", "risky", "calm", 50_000.0),
    ("a cent above", "2026-06-18", "risky", "calm", 50_000.01),
    ("without amount", "20260618", "risky", None, None),
    ("to itself", "20260520", "calm", "calm", 100_000.0),
    ("too old", "20260519", "calm", "risky", 99_999.99),
    ("unknown sender", "20260618", "stranger", None, 1.0),
]
LINKS = [
    ("risky", "Ann", "Authorized"),
    ("risky", "Bob", "Primary Owner"),
    ("calm", "Ann", None),
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    def build_raw_records(columns: str, rows: list[tuple]) -> list[dict]:
        return [dict(zip(columns.split(), row), drop_date=june(18)) for row in rows]

    tables = {
        "raw_transactions": build_raw_records(
            "transaction_id transaction_date account_from account_to amount",
            TRANSACTIONS,
        ),
        "raw_accounts": build_raw_records(
            "account_id account_type", [("risky", "Loan"), ("calm", "Savings")]
        ),
        "raw_customers": build_raw_records(
            "customer_id risk_score", [("Ann", 40), ("Bob", 80), ("Idle", 90)]
        ),
        "raw_account_customer": build_raw_records(
            "account_id customer_id relationship_type", LINKS
        ),
    }
    return Archive(spark, write_archive(tmp_path_factory.mktemp("gold"), tables))


@pytest.fixture(scope="module")
def refreshed(spark, source):
    warehouse = Warehouse.temporary(spark)
    refresh_gold(warehouse, "run", TODAY, source=source)
    return warehouse


def read_gold_columns(warehouse, table: gold.GoldTable, columns: str):
    return warehouse.gold(table).read().select(*columns.split())


def test_daily_summary_includes_null_amounts_in_count_but_not_average(refreshed):
    total_amount, avg_amount, max_amount = map(
        Decimal, ("100000.01", "50000.01", "50000.01")
    )
    summary_df = refreshed.gold(gold.DAILY_ACCOUNT_SUMMARY).read().drop("loaded_at")
    assert_same_rows(
        summary_df,
        [("risky", june(18), "Loan", 3, total_amount, avg_amount, max_amount, 1, 1, 1)],
    )


def test_risk_profile_covers_senders_from_last_30_days(refreshed):
    columns = "customer_id total_txn_count high_risk_txn_ratio risk_category"
    expected = [
        ("Ann", 1, Decimal(100), "Medium"),
        ("Bob", 3, Decimal("33.33"), "Very High"),
    ]
    assert_same_rows(
        read_gold_columns(refreshed, gold.CUSTOMER_RISK_PROFILE, columns), expected
    )


def test_monthly_metrics_high_value_threshold_is_inclusive(refreshed):
    columns = "customer_id year_month high_value_transactions txn_frequency"
    expected = [("Ann", "2026-05", 2, Decimal(1)), ("Bob", "2026-06", 2, Decimal(3))]
    assert_same_rows(
        read_gold_columns(refreshed, gold.MONTHLY_CUSTOMER_METRICS, columns), expected
    )


def test_high_risk_accounts_count_both_directions_and_self_transfers_once(refreshed):
    assert_same_rows(
        read_gold_columns(
            refreshed,
            gold.HIGH_RISK_ENTITIES,
            "entity_id total_volume_30d risk_category is_active notes",
        ),
        [
            ("Ann", Decimal("100000.00"), "High", True, None),
            ("Bob", Decimal("100000.01"), "High", True, None),
            ("calm", Decimal("200000.01"), "High", True, None),
            ("risky", Decimal("100000.01"), "High", True, None),
        ],
    )


def test_each_triggered_rule_raises_a_new_alert(refreshed):
    assert_same_rows(
        read_gold_columns(
            refreshed,
            gold.TRANSACTION_ALERTS,
            "transaction_id alert_type severity status",
        ),
        [
            ("a cent above", "HIGH_VALUE", "Medium", "New"),
            ("a cent above", "HIGH_RISK_SENDER", "High", "New"),
            ("to itself", "HIGH_VALUE", "Medium", "New"),
            ("to itself", "VERY_HIGH_VALUE", "Critical", "New"),
            ("too old", "HIGH_VALUE", "Medium", "New"),
        ],
    )


def test_all_tables_in_a_run_share_one_load_timestamp(refreshed):
    load_times_df = union_all(
        [read_gold_columns(refreshed, table, "loaded_at") for table in gold.GOLD_TABLES]
    ).distinct()
    assert rows_of(load_times_df.agg(count("*"), count("loaded_at"))) == [(1, 1)]


def test_thresholds_are_configurable(spark, source):
    rules = Rules(high_value=0, very_high_value=10**6, high_risk_score=41)
    flagged_df = queries.transaction_monitoring(spark, source.root, rules).filter(
        "is_suspicious"
    )
    assert_same_rows(
        flagged_df.select("transaction_id"), [("on the threshold",), ("a cent above",)]
    )


def test_monthly_metrics_are_sorted_by_customer_then_month_descending(spark, archives):
    keys = rows_of(
        queries.monthly_customer_metrics(spark, archives["sample"]).select(
            "customer_id", "year_month"
        )
    )
    assert keys == sorted(sorted(keys, reverse=True), key=lambda key: key[0])


def test_table_with_duplicate_keys_keeps_previous_rows_while_others_refresh(
    spark, warehouse, source
):
    class DuplicateAccountsArchive(Archive):
        def current(self, feed, *date_range):
            df = super().current(feed, *date_range)
            return df.union(df) if feed == ACCOUNTS else df

    summary, profile = tables = gold.DAILY_ACCOUNT_SUMMARY, gold.CUSTOMER_RISK_PROFILE
    refresh_gold(
        warehouse, "old", TODAY.replace(month=5, day=20), tables, source=source
    )
    with pytest.raises(RunFailedError) as exc_info:
        refresh_gold(
            warehouse,
            "new",
            TODAY,
            tables,
            source=DuplicateAccountsArchive(spark, source.root),
        )

    assert isinstance(exc_info.value.failures[summary.name], DuplicateKeyError)
    assert get_logged_steps(warehouse, "new")[:2] == [
        (profile.name, 2, 0, "success"),
        (summary.name, -1, 0, "failed"),
    ]
    assert_same_rows(read_gold_columns(warehouse, summary, "account_id"), [("calm",)])
    assert_same_rows(
        read_gold_columns(warehouse, profile, "customer_id total_txn_count"),
        [("Ann", 1), ("Bob", 3)],
    )


def test_backfill_rerun_overwrites_only_requested_dates(warehouse, source):
    backfill_daily_summaries(warehouse, "all", source=source)
    backfill_daily_summaries(
        warehouse,
        "june",
        june(1),
        june(30),
        source=source,
        rules=Rules(high_value=10**6),
    )
    summaries_df = (
        warehouse.daily_summaries()
        .read()
        .select(dayofmonth("transaction_date"), "high_value_count")
    )
    assert_same_rows(summaries_df, [(19, 1), (20, 1), (18, 0)])


def test_account_totals_apply_corrections_idempotently(spark, tmp_path):
    totals = AccountTotals(spark, str(tmp_path))
    correction_df = create_df(
        spark, POSTINGS_FEED.drops_schema, [("t", "20260602", "b", 7.0, june(3))]
    )
    totals.apply(
        create_df(
            spark, POSTINGS_FEED.drops_schema, [("t", "20260601", "a", 5.0, june(1))]
        ),
        batch_id=0,
    )
    totals.apply(correction_df, batch_id=1)
    assert_same_rows(
        totals.last_changes().select("account_id", "action"),
        [("a", "delete"), ("b", "insert")],
    )

    totals.apply(correction_df, batch_id=2)
    assert totals.last_changes().isEmpty()
    assert_same_rows(totals.read(), [("b", june(2), 1, Decimal(7), 0)])
