"""Streaming results are unaffected by micro-batch boundaries or by restarts after a failure."""

from collections.abc import Callable, Sequence
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, rand
from pyspark.sql.streaming import DataStreamWriter

from tellerlake.marts.parties import senders
from tellerlake.marts.totals import AccountTotals
from tellerlake.model.feeds import ACCOUNT_CUSTOMER, ACCOUNTS, CUSTOMERS, TRANSACTIONS
from tellerlake.plans.silver import rebuild_silver
from tellerlake.sources.archive import Archive
from tellerlake.sources.tables import Table
from tellerlake.sql_twins import get_equivalent_sql
from tellerlake.streaming import queries
from tellerlake.streaming.layers import keep_history
from tellerlake.streaming.load_attempts import LoadAttemptTracker
from tellerlake.streaming.runner import replay
from tellerlake.streaming.transactions import AlertStream, VelocityMonitor, keep_totals
from tests.support import assert_same_rows, crashing_before_publishing, run_sql


@pytest.fixture
def archive(spark, archives):
    return Archive(spark, archives["awkward"])


def expected(archive: Archive, query: Callable):
    return run_sql(archive.root, get_equivalent_sql(query))


def split_into_batches(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split into similarly sized batches in row order, so boundaries fall within drops and between duplicates."""
    arrow_table = df.toArrow()
    batch_size = arrow_table.num_rows // num_batches + 1
    offsets = range(0, arrow_table.num_rows, batch_size)
    return [
        df.sparkSession.createDataFrame(
            arrow_table.slice(offset, batch_size), df.schema
        )
        for offset in offsets
    ]


def sort_by_drop_date(drops_df: DataFrame) -> DataFrame:
    return drops_df.orderBy("drop_date", rand(0))


def inject_publish_failures(
    job: Callable[[DataFrame], None], tables: Sequence[Table]
) -> Callable[[DataFrame], None]:
    """Wrap ``job`` so that, on every batch, it fails just before publishing each table and is then restarted."""

    def run_with_failures(stream_df: DataFrame) -> None:
        for table in tables:
            with pytest.raises(
                StreamingQueryException, match="Crash"
            ), crashing_before_publishing(table):
                job(stream_df)
        job(stream_df)

    return run_with_failures


@pytest.fixture(autouse=True)
def every_batch_comes_twice(monkeypatch):
    """Process each micro-batch twice to simulate a crash between the sink's last write and Spark's batch commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_twice(writer, write_batch):
        return original_foreach_batch(
            writer,
            lambda batch_df, batch_id: [
                write_batch(batch_df, batch_id) for _ in range(2)
            ],
        )

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_twice)


def test_scd2_history_is_independent_of_batch_boundaries(archive, warehouse):
    feed = ACCOUNTS.tracking("account_type", "currency", "status")
    job = inject_publish_failures(
        partial(keep_history, warehouse, feed), [warehouse.silver(feed)]
    )
    replay(split_into_batches(sort_by_drop_date(archive.drops(feed)), 4), job)
    history_df = warehouse.history(feed).drop("hash_pk", "hash_diff")
    assert_same_rows(history_df, expected(archive, queries.stream_scd2_accounts))


def test_alerts_are_emitted_exactly_once(spark, archive, tmp_path):
    stream = AlertStream(
        spark,
        str(tmp_path),
        senders(archive.current(ACCOUNT_CUSTOMER), archive.current(CUSTOMERS)),
    )
    replay(
        split_into_batches(sort_by_drop_date(archive.drops(TRANSACTIONS)), 3),
        inject_publish_failures(stream.run, [stream.alerts]),
    )
    assert_same_rows(
        stream.alerts.read(), expected(archive, queries.stream_transaction_alerts)
    )


def test_totals_handle_out_of_order_records(spark, archive, tmp_path):
    totals = AccountTotals(spark, str(tmp_path))
    job = inject_publish_failures(
        partial(keep_totals, totals), [totals.totals, totals.postings]
    )
    replay(split_into_batches(archive.drops(TRANSACTIONS).orderBy(rand(0)), 3), job)
    assert_same_rows(
        totals.read(), expected(archive, queries.stream_daily_account_totals)
    )


def test_late_payments_are_counted_in_event_time_windows(spark, archive, tmp_path):
    monitor = VelocityMonitor(spark, str(tmp_path))
    replay(
        split_into_batches(sort_by_drop_date(archive.drops(TRANSACTIONS)), 3),
        inject_publish_failures(monitor.run, [monitor.windows, monitor.counted]),
    )
    assert_same_rows(
        monitor.bursts(), expected(archive, queries.stream_velocity_windows)
    )


def test_update_event_arriving_before_insert_is_matched(spark, archive, tmp_path):
    tracker = LoadAttemptTracker(spark, str(tmp_path))
    replay(
        split_into_batches(archive.file_events().orderBy(desc("event_id")), 2),
        inject_publish_failures(tracker.run, [tracker.calls]),
    )
    assert_same_rows(
        tracker.attempts(), expected(archive, queries.stream_load_durations)
    )
    assert not (tmp_path / "_checkpoint" / "state").exists()
