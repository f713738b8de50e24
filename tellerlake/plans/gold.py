"""Silver to gold: build the reporting tables, validate their keys and publish them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tellerlake.concurrency import run_concurrently
from tellerlake.marts import gold_tables
from tellerlake.marts.enrichment import enrich_transactions
from tellerlake.model import gold
from tellerlake.model.dates import ONE_DAY
from tellerlake.model.feeds import ACCOUNT_CUSTOMER, ACCOUNTS, CUSTOMERS, TRANSACTIONS
from tellerlake.model.gold import GOLD_TABLES, GoldTable
from tellerlake.model.rules import DEFAULT_RULES, Rules
from tellerlake.operators.constraints import with_defaults
from tellerlake.operators.joins import union_all
from tellerlake.operators.placement import split_for_aggregation
from tellerlake.plans.enrichment import enriched_table, update_enriched
from tellerlake.scratch import materialize
from tellerlake.sources import buckets
from tellerlake.sources.archive import Archive
from tellerlake.sources.feed_source import FeedSource
from tellerlake.sources.layout import days
from tellerlake.sources.logs import GOLD, RunStep
from tellerlake.sources.tables import Table
from tellerlake.sources.warehouse import Warehouse


def enriched_transactions(
    source: FeedSource,
    rules: Rules = DEFAULT_RULES,
    first: date = date.min,
    last: date = date.max,
) -> DataFrame:
    """Enrich current transactions, optionally within a date range, with their customers, sender risk and flag."""
    transactions = source.current(TRANSACTIONS, first, last)
    return enrich_transactions(
        transactions, source.current(ACCOUNT_CUSTOMER), source.current(CUSTOMERS), rules
    )


def store_enriched(
    warehouse: Warehouse, source: FeedSource, rules: Rules = DEFAULT_RULES
) -> Table:
    """Write ``enriched_transactions`` to a table so that the gold jobs do not repeat its joins.

    If the source is the warehouse itself, only transactions whose parties may have changed are re-enriched.
    """
    if source is warehouse:
        return update_enriched(warehouse, rules)
    enriched = enriched_transactions(
        replace(source, sifted=True) if isinstance(source, Archive) else source, rules
    )
    table = enriched_table(warehouse, enriched.schema)
    table.replace(enriched)
    return table


@dataclass(frozen=True)
class GoldInputs:
    """Inputs for building the gold tables, reusable for any as-of date.

    ``enriched`` returns all transactions or, given a start and an end date, at least those in that range.
    For materialized inputs, ``by_sender`` holds the transactions from ``since`` onward, split by sending customer.
    """

    enriched: Callable[..., DataFrame]
    accounts: DataFrame
    customers: DataFrame
    rules: Rules
    by_sender: Sequence[DataFrame] = ()
    since: date = date.max

    @classmethod
    def unstored(cls, source: FeedSource, rules: Rules = DEFAULT_RULES) -> "GoldInputs":
        """Build lazy inputs for a single table, enriching only the date range that it needs."""
        read_enriched = partial(enriched_transactions, source, rules)
        return cls(
            read_enriched, source.current(ACCOUNTS), source.current(CUSTOMERS), rules
        )

    @classmethod
    def stored(
        cls,
        warehouse: Warehouse,
        source: FeedSource,
        rules: Rules = DEFAULT_RULES,
        since: date = date.min,
    ) -> "GoldInputs":
        """Materialize the inputs for reuse across several tables.

        Transactions from ``since`` onward are partitioned by sender once here, not by each customer-level table.
        """
        accounts = source.current(ACCOUNTS)
        customers = source.current(CUSTOMERS)
        steps = {
            "enriched": partial(store_enriched, warehouse, source, rules),
            "accounts": partial(
                materialize, accounts.select("account_id", "account_type")
            ),
            "customers": partial(
                materialize, customers.select("customer_id", "full_name", "risk_score")
            ),
        }
        table, accounts, customers = run_concurrently(warehouse.spark, steps).values()

        def read_enriched(*date_range: date) -> DataFrame:
            return table.read(days(*date_range)) if date_range else table.read()

        outgoing = (
            read_enriched(since, date.max)
            .select(*gold_tables.OUTGOING_COLUMNS)
            .dropna(subset=["customer_from"])
        )
        by_sender = split_for_aggregation(
            outgoing, ["customer_from"], buckets.materialized
        )
        return cls(read_enriched, accounts, customers, rules, by_sender, since)

    def _gathered(self, first: date) -> Sequence[DataFrame]:
        return self.by_sender if self.since <= first else ()

    def _sent(self, first: date) -> Sequence[DataFrame]:
        return self._gathered(first) or [self.enriched(first, date.max)]

    def rows_of(self, table: GoldTable, today: date) -> DataFrame:
        """Build the table's rows as of ``today``, without applying column defaults."""
        match table:
            case gold.DAILY_ACCOUNT_SUMMARY:
                yesterday_df = self.enriched(today - ONE_DAY, today - ONE_DAY)
                return gold_tables.daily_account_summary(
                    yesterday_df, self.accounts, today, self.rules
                )
            case gold.CUSTOMER_RISK_PROFILE:
                splits = self._sent(gold_tables.recent_window_start(today))
                return union_all(
                    [
                        gold_tables.customer_risk_profile(df, self.customers, today)
                        for df in splits
                    ]
                )
            case gold.MONTHLY_CUSTOMER_METRICS:
                splits = self._sent(gold_tables.monthly_window_start(today))
                return union_all(
                    [
                        gold_tables.monthly_customer_metrics(
                            df, self.customers, today, self.rules
                        )
                        for df in splits
                    ]
                )
            case gold.HIGH_RISK_ENTITIES:
                first = gold_tables.recent_window_start(today)
                recent, splits = self.enriched(first, date.max), self._gathered(first)
                return gold_tables.high_risk_entities(
                    recent, self.customers, self.accounts, today, self.rules, splits
                )
            case gold.TRANSACTION_MONITORING:
                return gold_tables.transaction_monitoring(self.enriched(), self.rules)
            case gold.TRANSACTION_ALERTS:
                return gold_tables.transaction_alerts(self.enriched(), self.rules)
        raise ValueError(f"The gold table {table.name} has no definition")


def refresh_gold(
    warehouse: Warehouse,
    run_id: str,
    today: date,
    tables: Sequence[GoldTable] = GOLD_TABLES,
    *,
    source: FeedSource | None = None,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Run ``publish_gold`` on the current rows of ``source``, which defaults to the active versions in silver."""
    source = source or warehouse
    if len(tables) > 1:
        inputs = GoldInputs.stored(
            warehouse, source, rules, since=gold_tables.monthly_window_start(today)
        )
    else:
        inputs = GoldInputs.unstored(source, rules)
    publish_gold(warehouse, inputs, run_id, today, tables)


def publish_gold(
    warehouse: Warehouse,
    inputs: GoldInputs,
    run_id: str,
    today: date,
    tables: Sequence[GoldTable] = GOLD_TABLES,
) -> None:
    """Overwrite the gold tables concurrently with their rows as of ``today``, all with the same ``loaded_at``.

    Raises:
        RunFailed: Some tables failed to build or violated their key constraint. Those tables are left unchanged.
    """
    loaded_at = datetime.now(timezone.utc)

    def publish_table(table: GoldTable) -> None:
        with warehouse.run_log.logged(
            RunStep(run_id, GOLD, table.name, today)
        ) as outcome:
            outcome.inserted = warehouse.gold(table).replace(
                _with_gold_defaults(inputs.rows_of(table, today), table, loaded_at)
            )

    run_concurrently(
        warehouse.spark, {table.name: partial(publish_table, table) for table in tables}
    )


def backfill_daily_summaries(
    warehouse: Warehouse,
    run_id: str,
    first: date = date.min,
    last: date = date.max,
    *,
    source: FeedSource | None = None,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Rebuild the daily account summary for ``first`` through ``last`` in one job, leaving other dates unchanged."""
    source = source or warehouse
    with warehouse.run_log.logged(
        RunStep(run_id, GOLD, "daily_account_summaries")
    ) as outcome:
        enriched = enriched_transactions(source, rules, first, last)
        summaries = gold_tables.aggregate_daily_account_totals(
            enriched, source.current(ACCOUNTS), first, last, rules
        )
        df = _with_gold_defaults(
            summaries, gold.DAILY_ACCOUNT_SUMMARY, datetime.now(timezone.utc)
        )
        rebalanced = df.hint("rebalance", "transaction_date")
        outcome.inserted = warehouse.daily_summaries().replace(
            rebalanced, days(first, last)
        )


def _with_gold_defaults(
    df: DataFrame, table: GoldTable, loaded_at: datetime
) -> DataFrame:
    defaults = {**table.defaults, "loaded_at": loaded_at}
    return with_defaults(df, {name: lit(value) for name, value in defaults.items()})
