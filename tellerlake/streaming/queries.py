"""Replay an archive through the streaming jobs: the backlog before ``cut`` first, then the rest after a restart."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from tellerlake.functions.measures import sum_money
from tellerlake.functions.parsing import parse_money
from tellerlake.marts.parties import senders
from tellerlake.marts.totals import POSTINGS_FEED, AccountTotals
from tellerlake.model.dates import FIRST_RUN_DATE
from tellerlake.model.feeds import (
    ACCOUNT_CUSTOMER,
    ACCOUNTS,
    CUSTOMERS,
    TRANSACTIONS,
    Feed,
)
from tellerlake.scratch import materialize, scratch_folder
from tellerlake.sources.archive import Archive
from tellerlake.sources.warehouse import Warehouse
from tellerlake.streaming.layers import ingest_landing, keep_history
from tellerlake.streaming.load_attempts import LoadAttemptTracker
from tellerlake.streaming.runner import replay
from tellerlake.streaming.transactions import AlertStream, VelocityMonitor, keep_totals


def _split_drops_at(
    archive: Archive, feed: Feed, cut: date
) -> tuple[DataFrame, DataFrame]:
    return archive.before(cut).drops(feed), archive.drops(feed, first=cut)


def stream_scd2_accounts(
    spark: SparkSession, data_dir: str, cut: date = FIRST_RUN_DATE
) -> DataFrame:
    """Build the SCD Type 2 history of account type, currency and status from a stream of account drops."""
    warehouse = Warehouse.temporary(spark)
    feed = ACCOUNTS.tracking("account_type", "currency", "status")
    replay(
        _split_drops_at(Archive(spark, data_dir), feed, cut),
        partial(keep_history, warehouse, feed),
    )
    return warehouse.history(feed).select(
        *feed.key, *feed.versioning.tracked, "rec_start", "rec_end", "is_active"
    )


def stream_transaction_alerts(
    spark: SparkSession, data_dir: str, cut: date = FIRST_RUN_DATE
) -> DataFrame:
    """Generate alerts from the transaction stream, deduplicated by transaction and rule across redeliveries."""
    archive = Archive(spark, data_dir)
    senders_df = materialize(
        senders(archive.current(ACCOUNT_CUSTOMER), archive.current(CUSTOMERS))
    )
    stream = AlertStream(spark, scratch_folder(spark, "streamed-alerts"), senders_df)
    replay(
        _split_drops_at(archive, TRANSACTIONS.tracking("account_from", "amount"), cut),
        stream.run,
    )
    return stream.alerts.read()


def stream_daily_account_totals(
    spark: SparkSession, data_dir: str, cut: date = FIRST_RUN_DATE
) -> DataFrame:
    """Compute daily totals per account from the transaction stream, retracting amounts superseded by corrections."""
    totals = AccountTotals(spark, scratch_folder(spark, "account-totals"))
    replay(
        _split_drops_at(Archive(spark, data_dir), POSTINGS_FEED, cut),
        partial(keep_totals, totals),
    )
    return totals.read()


def stream_velocity_windows(
    spark: SparkSession, data_dir: str, cut: date = FIRST_RUN_DATE
) -> DataFrame:
    """Find the one-hour windows of the transaction stream in which an account sent five or more payments."""
    monitor = VelocityMonitor(spark, scratch_folder(spark, "velocity"))
    feed = TRANSACTIONS.tracking("transaction_timestamp", "account_from", "amount")
    replay(_split_drops_at(Archive(spark, data_dir), feed, cut), monitor.run)
    return monitor.bursts()


def stream_load_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each load attempt's state and duration from the file status events, replayed in two batches."""
    events_df = Archive(spark, data_dir).file_events()
    tracker = LoadAttemptTracker(spark, scratch_folder(spark, "load-attempts"))
    in_first_batch = col("event_id") <= lit(events_df.agg(avg("event_id")).first()[0])
    replay(
        [events_df.filter(in_first_batch), events_df.filter(~in_first_batch)],
        tracker.run,
    )
    return tracker.attempts()
