"""Query entry points for the data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.model.dates import RUN_DATE
from tellerlake.model.feeds import ACCOUNTS, FEEDS, TRANSACTIONS
from tellerlake.operators.constraints import require_unique
from tellerlake.operators.joins import union_all
from tellerlake.quality import keys, transactions
from tellerlake.sources.feed_source import open_source
from tellerlake.sources.tables import overwrite_table
from tellerlake.sources.warehouse import output_warehouse


def assert_unique(spark: SparkSession, data_dir: str, fail: bool = False) -> DataFrame:
    """Return all keys duplicated within a drop. If ``fail`` is set, any duplicate raises ``DuplicateKeyError``.

    ``merge_feeds(unique_keys=True)`` applies the same check to a daily load before anything is published.
    """
    source = open_source(spark, data_dir)
    if fail:
        for feed in FEEDS:
            require_unique(source.drops(feed), [*feed.key, "drop_date"], feed.name)
    return union_all(
        [keys.find_duplicate_keys(feed, source.drops(feed)) for feed in FEEDS]
    )


def referential_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account and customer IDs whose master record is missing or arrived after they were referenced."""
    return keys.find_orphan_keys(open_source(spark, data_dir))


def typed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each delivered transaction's date, timestamp and amount, and list the casts that failed."""
    typed = transactions.with_failed_casts(
        open_source(spark, data_dir).drops(TRANSACTIONS)
    )
    return typed.select(
        *transactions.DELIVERY_KEY,
        "transaction_date",
        "transaction_timestamp",
        "amount",
        "failed_casts"
    )


def transaction_quarantine(
    spark: SparkSession, data_dir: str, store_in: str | None = None
) -> DataFrame:
    """Write valid and invalid transactions separately, and return the invalid ones with all rejection reasons."""
    drops = open_source(spark, data_dir).drops(TRANSACTIONS)
    _, rejected = transactions.validate_and_quarantine(
        output_warehouse(spark, store_in), drops, "screening"
    )
    return rejected.select(*transactions.DELIVERY_KEY, "reasons")


def canonical_account_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw account ID in the transactions to its canonical prefixed, zero-padded form."""
    source = open_source(spark, data_dir)
    return transactions.canonical_account_ids(
        source.drops(TRANSACTIONS), source.drops(ACCOUNTS)
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile transaction row counts and amounts from bronze to gold."""
    source = open_source(spark, data_dir)
    return transactions.reconcile_drops(
        source.drops(TRANSACTIONS), source.drops(ACCOUNTS)
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and the last delivery per transaction date, to size the gold refresh lookback window."""
    return transactions.compute_arrival_delays(
        open_source(spark, data_dir).drops(TRANSACTIONS)
    )
