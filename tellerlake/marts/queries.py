"""Query entry points for the gold tables and reports. Materialized results are written to a temporary warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tellerlake.marts import gold_tables, parties, reports
from tellerlake.marts.totals import AccountTotals
from tellerlake.model import gold
from tellerlake.model.dates import (
    FIRST_DROP_DATE,
    ONE_DAY,
    RUN_DATE,
    TODAY,
    month_before,
)
from tellerlake.model.feeds import (
    ACCOUNT_CUSTOMER,
    ACCOUNTS,
    CUSTOMER_CUSTOMER,
    CUSTOMERS,
    TRANSACTIONS,
)
from tellerlake.model.rules import DEFAULT_RULES, Rules
from tellerlake.plans.gold import (
    GoldInputs,
    backfill_daily_summaries,
    enriched_transactions,
    publish_gold,
    refresh_gold,
    store_enriched,
)
from tellerlake.scratch import scratch_folder
from tellerlake.sources.archive import Archive
from tellerlake.sources.feed_source import open_source
from tellerlake.sources.warehouse import Warehouse


def owner_of_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one owner for each linked account."""
    return parties.resolve_account_owners(
        open_source(spark, data_dir).current(ACCOUNT_CUSTOMER)
    )


def customer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current customer relationships in both directions."""
    return parties.customer_links(
        open_source(spark, data_dir).current(CUSTOMER_CUSTOMER),
        keep=["relationship_type"],
    )


def enrich_transactions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Enrich current transactions with both customers, the sender's risk score and the suspicious flag."""
    enriched_table = store_enriched(
        Warehouse.temporary(spark), open_source(spark, data_dir), rules
    )
    return enriched_table.read().drop("transaction_type")


def _build_gold_table(
    spark: SparkSession, data_dir: str, table: gold.GoldTable, today: date, rules: Rules
) -> DataFrame:
    """Build, validate and publish one gold table, then read it back without ``loaded_at``."""
    warehouse = Warehouse.temporary(spark)
    refresh_gold(
        warehouse,
        "refresh",
        today,
        [table],
        source=open_source(spark, data_dir),
        rules=rules,
    )
    return warehouse.gold(table).read().select(*table.columns)


def daily_account_summary(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return yesterday's outgoing totals per account."""
    return _build_gold_table(spark, data_dir, gold.DAILY_ACCOUNT_SUMMARY, today, rules)


def customer_risk_profile(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each customer's outgoing totals for the last 30 days, with a risk category."""
    return _build_gold_table(spark, data_dir, gold.CUSTOMER_RISK_PROFILE, today, rules)


def monthly_customer_metrics(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each customer's monthly outgoing metrics, ordered by customer and then by month descending."""
    metrics = _build_gold_table(
        spark, data_dir, gold.MONTHLY_CUSTOMER_METRICS, today, rules
    )
    return metrics.orderBy("customer_id", desc("year_month"))


def high_risk_entities(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return customers and accounts with suspicious or high-volume activity in the last 30 days."""
    return _build_gold_table(spark, data_dir, gold.HIGH_RISK_ENTITIES, today, rules)


def transaction_monitoring(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every transaction with both customers and the rules it triggers."""
    return _build_gold_table(spark, data_dir, gold.TRANSACTION_MONITORING, TODAY, rules)


def transaction_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one new alert per transaction and triggered rule."""
    return _build_gold_table(spark, data_dir, gold.TRANSACTION_ALERTS, TODAY, rules)


def daily_summary_backfill(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date.min,
    end_date: date = date.max,
) -> DataFrame:
    """Backfill and return the daily account summary for a date range (all dates by default)."""
    warehouse = Warehouse.temporary(spark)
    backfill_daily_summaries(
        warehouse, "backfill", start_date, end_date, source=open_source(spark, data_dir)
    )
    return (
        warehouse.daily_summaries().read().select(*gold.DAILY_ACCOUNT_SUMMARY.columns)
    )


def gold_incremental_upsert(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build daily account totals from earlier drops, upsert the ``run_date`` drop and return the changes."""
    archive = Archive(spark, data_dir)
    totals = AccountTotals(spark, scratch_folder(spark, "account-totals"))
    totals.apply(archive.before(run_date).drops(TRANSACTIONS), batch_id=0)
    totals.apply(archive.drops(TRANSACTIONS, run_date, run_date), batch_id=1)
    return totals.last_changes()


def account_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's postings with a running net total."""
    return reports.account_ledger(open_source(spark, data_dir).current(TRANSACTIONS))


def customer_overview(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Summarize each customer's accounts, balances, relationships, and 30-day inflows and outflows."""
    source = open_source(spark, data_dir)
    return reports.customer_overview(
        customers=source.current(CUSTOMERS),
        accounts=source.current(ACCOUNTS),
        links=source.current(ACCOUNT_CUSTOMER),
        relations=source.drops(CUSTOMER_CUSTOMER),
        transactions=source.current(
            TRANSACTIONS, gold_tables.recent_window_start(today)
        ),
        today=today,
    )


def risk_category_migration(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Count customers by risk category transition over the past month, using point-in-time profiles."""

    def build_profile(as_of_date: date) -> DataFrame:
        snapshot = Archive(spark, data_dir).before(as_of_date)
        recent_txns = enriched_transactions(
            snapshot, first=gold_tables.recent_window_start(as_of_date)
        )
        return gold_tables.customer_risk_profile(
            recent_txns, snapshot.current(CUSTOMERS), as_of_date
        )

    return reports.count_category_migrations(
        build_profile(month_before(today)), build_profile(today)
    )


def daily_balance_totals(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DROP_DATE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return daily account counts and balances by type and currency."""
    history = open_source(spark, data_dir).history(
        ACCOUNTS.tracking("account_type", "currency", "status", "balance")
    )
    return reports.daily_balance_totals(history, start_date, run_date)


def rolling_account_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling 30-day count, volume and counterparties per account and day with outgoing activity."""
    return reports.rolling_account_volume(
        open_source(spark, data_dir).current(TRANSACTIONS)
    )


def top_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top five destination accounts by volume."""
    source = open_source(spark, data_dir)
    return reports.top_counterparties(
        source.current(TRANSACTIONS), source.current(ACCOUNT_CUSTOMER)
    )


def volume_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction volume by month, type and channel, with all subtotals."""
    return reports.volume_cube(open_source(spark, data_dir).current(TRANSACTIONS))
