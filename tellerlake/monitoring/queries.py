"""Query entry points for the monitoring reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tellerlake.marts.gold_tables import transaction_alerts
from tellerlake.model.dates import ONE_DAY, TODAY
from tellerlake.model.feeds import (
    ACCOUNT_CUSTOMER,
    ACCOUNTS,
    CUSTOMER_CUSTOMER,
    CUSTOMERS,
    GATEWAY_PAYMENTS,
    TRANSACTIONS,
)
from tellerlake.monitoring import circuits, context, duplicates, patterns
from tellerlake.plans.gold import enriched_transactions
from tellerlake.sources.archive import Archive
from tellerlake.sources.feed_source import open_source
from tellerlake.sources.warehouse import Warehouse, output_warehouse

CANDIDATE_AMOUNT_THRESHOLDS = (25_000, 50_000, 100_000)
CANDIDATE_RISK_THRESHOLDS = (0, 40, 60, 80)


def point_in_time_monitoring(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Evaluate high-value transactions against both the point-in-time and the current owner and risk score."""
    source = open_source(spark, data_dir)
    return context.compare_as_of_and_current_verdicts(
        enriched_transactions(source),
        source.history(ACCOUNT_CUSTOMER.tracking("relationship_type")),
        source.history(CUSTOMERS.tracking("risk_score")),
        today,
    )


def inactive_account_activity(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Summarize transactions on accounts that were dormant or closed at the time."""
    source = open_source(spark, data_dir)
    status_history = source.history(ACCOUNTS.tracking("status"))
    return context.inactive_account_activity(
        source.current(TRANSACTIONS), status_history, today
    )


def related_party_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transfers between a customer's own accounts or to anyone ever reported as a related party."""
    source = open_source(spark, data_dir)
    return context.related_party_transfers(
        source.current(TRANSACTIONS),
        source.current(ACCOUNT_CUSTOMER),
        source.drops(CUSTOMER_CUSTOMER),
    )


def split_payment_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that stay under the high-value threshold by splitting a large sum over three days."""
    return patterns.detect_split_payments(
        open_source(spark, data_dir).current(TRANSACTIONS)
    )


def pass_through_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-value receipts that are transferred out of the receiving account within a day."""
    return patterns.detect_pass_throughs(
        open_source(spark, data_dir).current(TRANSACTIONS)
    )


def round_trip_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-value transfers whose funds return to the sender through two other accounts within a week."""
    return circuits.detect_round_trips(
        open_source(spark, data_dir).current(TRANSACTIONS)
    )


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that duplicate an earlier one under a different ID, across the core banking system and gateway."""
    source = open_source(spark, data_dir)
    gateway_payments = source.current(GATEWAY_PAYMENTS).withColumnRenamed(
        "payment_id", "transaction_id"
    )
    return duplicates.find_duplicate_payments(
        {"core": source.current(TRANSACTIONS), "gateway": gateway_payments}
    )
