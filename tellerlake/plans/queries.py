"""Run the layer jobs on archived drops in a temporary warehouse. Each query returns what its job wrote."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, to_date

from tellerlake.concurrency import run_concurrently
from tellerlake.functions.measures import zero_if_null
from tellerlake.functions.names import extract_table_name
from tellerlake.functions.parsing import format_compact_date, utc_date
from tellerlake.marts.gold_tables import transaction_alerts
from tellerlake.model.dates import ONE_DAY, RUN_DATE, TODAY
from tellerlake.model.feeds import (
    ACCOUNT_CUSTOMER,
    ACCOUNTS,
    CUSTOMER_CUSTOMER,
    CUSTOMERS,
    FEEDS,
    GATEWAY_PAYMENTS,
    LINEAGE_COLUMNS,
    TRANSACTIONS,
    Feed,
)
from tellerlake.model.types import DATE, INT, TEXT, schema_of
from tellerlake.operations.logs import build_run_log
from tellerlake.operators import scd2
from tellerlake.operators.joins import union_all
from tellerlake.plans import gold, silver
from tellerlake.sources.archive import Archive
from tellerlake.sources.frames import create_small_df
from tellerlake.sources.logs import BRONZE, SILVER
from tellerlake.sources.warehouse import Warehouse


def create_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables for the archive's feeds twice, to exercise idempotency, and list their columns."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    feeds = [replace(feed, columns=archive.delivered_columns(feed)) for feed in FEEDS]
    warehouse.create(feeds)
    warehouse.create(feeds)
    layers = {
        "bronze": warehouse.bronze,
        "staging": warehouse.staging,
        "silver": warehouse.silver,
    }
    schema = schema_of(
        layer=TEXT, feed=TEXT, column_name=TEXT, ordinal=INT, data_type=TEXT
    )
    columns = [
        dict(
            zip(
                schema.names,
                (layer, feed.name, field.name, ordinal, field.dataType.simpleString()),
            )
        )
        for layer, get_table in layers.items()
        for feed in feeds
        for ordinal, field in enumerate(get_table(feed).stored_schema(), start=1)
        if field.name not in LINEAGE_COLUMNS
    ]
    return create_small_df(spark, columns, schema)


def stage_full_reload(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Reload the accounts staging table from all drops, adding hash and validity columns."""
    return silver.stage_feed(
        Warehouse.temporary(spark),
        ACCOUNTS,
        Archive(spark, data_dir).drops(ACCOUNTS),
        run_date,
    )


def _load_silver_history(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Build the silver history from all drops but the latest, merge that one as a daily run would, and return it."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    if run_date := archive.last_drop_date(feed):
        silver.rebuild_history(
            warehouse, feed, archive.drops(feed), "import", through=run_date - ONE_DAY
        )
        silver.merge_drop(
            warehouse, feed, archive.drops(feed, run_date, run_date), "merge", run_date
        )
    return warehouse.history(feed)


def silver_customers_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the SCD2 history of customers."""
    return _load_silver_history(spark, data_dir, CUSTOMERS)


def silver_accounts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the SCD2 history of accounts."""
    return _load_silver_history(spark, data_dir, ACCOUNTS)


def silver_account_customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the SCD2 history of account ownership."""
    return _load_silver_history(spark, data_dir, ACCOUNT_CUSTOMER)


def silver_customer_customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the SCD2 history of relationships between customers."""
    return _load_silver_history(spark, data_dir, CUSTOMER_CUSTOMER)


def silver_transactions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the SCD2 history of transactions, including late arrivals and corrections."""
    return _load_silver_history(spark, data_dir, TRANSACTIONS)


def silver_incremental_catch_up(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Merge account-customer links day by day from the archived watermark and return the counts after each run."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    feed = ACCOUNT_CUSTOMER
    warehouse.control.import_watermarks(archive.layer_control())
    if watermark := warehouse.control.watermark(SILVER):
        silver.rebuild_history(
            warehouse, feed, archive.drops(feed), "import", through=watermark - ONE_DAY
        )

    runs = []
    while merged_date := silver.merge_next_day(
        warehouse, "catch-up", run_date, [feed], source=archive
    ):
        runs.append(
            {
                "run_date": merged_date,
                "next_run_date": warehouse.control.watermark(SILVER),
            }
        )

    run_dates = [run["run_date"] for run in runs]
    batch_key_counts = (
        archive.drops(feed)
        .filter(col("drop_date").isin(run_dates))
        .groupBy(col("drop_date").alias("run_date"))
        .agg(count_distinct(*feed.key).alias("batch_keys"))
    )
    row_counts = scd2.count_rows_as_of(
        warehouse.history(feed), run_dates
    ).withColumnRenamed("day", "run_date")
    run_log = build_run_log(warehouse.run_log.events()).withColumn(
        "run_date", to_date("end_date")
    )
    count_columns = (
        "batch_keys",
        "inserted_records",
        "updated_records",
        "active_rows",
        "total_rows",
    )
    return (
        create_small_df(spark, runs, schema_of(run_date=DATE, next_run_date=DATE))
        .join(run_log, "run_date")
        .join(batch_key_counts, "run_date", "left")
        .join(row_counts, "run_date", "left")
        .select(
            "run_date",
            *[zero_if_null(name).alias(name) for name in count_columns],
            "next_run_date",
        )
    )
