"""Query entry points for approximate aggregations."""

from pyspark.sql import DataFrame, SparkSession

from tellerlake.estimates import sketches
from tellerlake.model.feeds import TRANSACTIONS
from tellerlake.sources.feed_source import open_source
from tellerlake.sources.tables import overwrite_table
from tellerlake.sources.warehouse import output_warehouse


def approx_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct counterparties per account."""
    return sketches.estimate_counterparties(
        open_source(spark, data_dir).current(TRANSACTIONS)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per transaction type and channel for threshold calibration."""
    return sketches.estimate_amount_percentiles(
        open_source(spark, data_dir).current(TRANSACTIONS)
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter sender and receiver accounts in the raw transaction rows."""
    return sketches.find_heavy_hitter_accounts(
        open_source(spark, data_dir).drops(TRANSACTIONS)
    )


def approx_rolling_active_accounts(
    spark: SparkSession, data_dir: str, store_in: str | None = None
) -> DataFrame:
    """Write daily sender sketches and use them to estimate daily and 30-day active accounts."""
    daily_sketches = sketches.build_daily_sender_sketches(
        open_source(spark, data_dir).current(TRANSACTIONS)
    )
    stored_sketches = overwrite_table(
        daily_sketches, output_warehouse(spark, store_in).path("gold", "daily_senders")
    )
    return sketches.estimate_rolling_active_accounts(stored_sketches)
