"""Queries for the SCD2 history jobs and reports."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tellerlake.history import changes, integrity, point_in_time
from tellerlake.model.dates import FULL_SNAPSHOT_DATES, ONE_DAY, RUN_DATE, TODAY
from tellerlake.model.feeds import (
    ACCOUNT_CUSTOMER,
    ACCOUNTS,
    CUSTOMERS,
    FEEDS,
    TRANSACTIONS,
    Feed,
)
from tellerlake.operators import scd2
from tellerlake.operators.joins import union_all
from tellerlake.plans import silver
from tellerlake.sources.archive import Archive
from tellerlake.sources.feed_source import open_source
from tellerlake.sources.tables import overwrite_table
from tellerlake.sources.warehouse import Warehouse, output_warehouse

# Customer feed that ignores the extract date, which would otherwise create a new version with every batch.
CUSTOMER_DETAILS = replace(
    CUSTOMERS, ignored=("record_date",), comparison=scd2.ChangeDetection.VALUES
)

LATE_BATCH_DATE = date(2026, 4, 1)
REPORTING_DATES = (date(2026, 1, 31), date(2026, 4, 1), TODAY)


def _version_columns(feed: Feed) -> list[str]:
    return [*feed.versioning.tracked, "rec_start", "rec_end", "is_active"]


def scd2_backfill(
    spark: SparkSession, data_dir: str, feed: Feed = CUSTOMER_DETAILS
) -> DataFrame:
    """Rebuild and write the full customer history in one pass, and return it with version numbers."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    if last_batch_date := archive.last_drop_date(feed):
        silver.rebuild_history(
            warehouse, feed, archive.drops(feed), "backfill", last_batch_date
        )
    versions = scd2.with_version_numbers(warehouse.history(feed), feed.key)
    return versions.select(*feed.key, "version_no", *_version_columns(feed))


def scd2_late_drop(
    spark: SparkSession, data_dir: str, late_date: date = LATE_BATCH_DATE
) -> DataFrame:
    """Build the account history without one batch, merge that batch late, and report its effect on each version."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    feed = ACCOUNTS.tracking("account_type", "status", "balance")
    on_time_batches = archive.drops(feed).filter(col("drop_date") != late_date)
    silver.rebuild_history(
        warehouse,
        feed,
        on_time_batches,
        "import",
        through=archive.last_drop_date(feed) or late_date,
    )
    previous_history = warehouse.history(feed)
    silver.merge_feeds(
        warehouse, "late-drop", late_date, [feed], source=archive, backfill=True
    )
    merged_history = silver.with_change_effects(
        warehouse.history(feed), previous_history, feed.key
    )
    return merged_history.select(*feed.key, *_version_columns(feed), "effect")


def scd2_close_missing(
    spark: SparkSession,
    data_dir: str,
    snapshot_dates: Sequence[date] = FULL_SNAPSHOT_DATES,
) -> DataFrame:
    """Build the account link history with end reasons, expiring links that are missing from a full snapshot."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    feed = replace(
        ACCOUNT_CUSTOMER.tracking("relationship_type"),
        close_missing_on=tuple(snapshot_dates),
    )
    if run_date := archive.last_drop_date(feed):
        silver.rebuild_history(
            warehouse, feed, archive.drops(feed), "import", through=run_date - ONE_DAY
        )
        silver.merge_drop(
            warehouse, feed, archive.drops(feed, run_date, run_date), "merge", run_date
        )
    versions = scd2.with_end_reasons(warehouse.history(feed), feed.key)
    return versions.select(*feed.key, *_version_columns(feed), "end_reason")


def scd2_change_feed(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the account links that merging the run date's batch would expire and insert. Nothing is written."""
    archive = Archive(spark, data_dir)
    feed = ACCOUNT_CUSTOMER
    updates = feed.deliveries(archive.drops(feed, run_date, run_date))
    pending_changes = scd2.compute_merge_changes(
        archive.before(run_date).history(feed), updates, feed.versioning
    )
    return pending_changes.select(
        *feed.key, "action", "relationship_type", "hash_diff", "rec_start", "rec_end"
    )


def scd2_as_of(
    spark: SparkSession, data_dir: str, as_of_dates: Sequence[date] = REPORTING_DATES
) -> DataFrame:
    """Return customer names, nationalities and risk scores as of each given date."""
    feed = CUSTOMERS.tracking("full_name", "nationality", "risk_score")
    versions = feed.history(open_source(spark, data_dir).drops(feed))
    return scd2.as_of(versions, as_of_dates).select(
        "as_of", *feed.key, *_version_columns(feed)
    )


def scd2_point_in_time_join(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Join each transaction to its sending account's type, status and balance as of the transaction date."""
    source = open_source(spark, data_dir)
    accounts = source.history(ACCOUNTS.tracking(*point_in_time.ACCOUNT_STATE_COLUMNS))
    return point_in_time.with_account_state(
        source.current(TRANSACTIONS), accounts, today
    )


def account_ownership_history(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each account's periods of continuous ownership by the same customer."""
    links = open_source(spark, data_dir).history(
        ACCOUNT_CUSTOMER.tracking("relationship_type")
    )
    return point_in_time.build_ownership_history(links, today)


def change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, changed, unchanged and missing keys per feed and batch."""
    source = open_source(spark, data_dir)
    return union_all(
        [changes.count_changes(feed, source.drops(feed)) for feed in FEEDS]
    )


def row_hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer changes the comma-joined hash misses. A merge with ``ChangeDetection.STRICT_HASH`` detects them."""
    return changes.find_hash_collisions(
        CUSTOMERS, open_source(spark, data_dir).drops(CUSTOMERS)
    )


def attribute_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer attribute change with its date, old value and new value."""
    return changes.get_attribute_changes(
        CUSTOMER_DETAILS, open_source(spark, data_dir).drops(CUSTOMERS)
    )


def scd2_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report integrity violations in each customer's legacy history."""
    return integrity.audit_history(
        Archive(spark, data_dir).legacy_customer_history(), CUSTOMERS.key
    )


def scd2_history_repair(
    spark: SparkSession, data_dir: str, store_in: str | None = None
) -> DataFrame:
    """Repair the legacy customer history, write it to silver and quarantine the discarded rows."""
    legacy_history = Archive(spark, data_dir).legacy_customer_history()
    warehouse = output_warehouse(spark, store_in)
    repaired = integrity.repair_history(
        legacy_history,
        CUSTOMERS.key,
        attributes=["risk_score", "nationality", "occupation"],
    )
    overwrite_table(
        repaired.discarded, warehouse.path("quarantine", "legacy_customer_history")
    )
    return overwrite_table(
        repaired.history, warehouse.path("silver", "legacy_customer_history")
    )
