"""Larger inputs must produce more tasks, not larger ones, even when the session has a low partition count."""

from datetime import date

import pytest
from pyspark.sql.functions import col, date_add, expr, lit, pmod, when, xxhash64

from tellerlake.catalog import get_all_queries
from tellerlake.model.feeds import ACCOUNTS, FEEDS, TRANSACTIONS
from tellerlake.plans import silver
from tellerlake.sources import buckets
from tellerlake.sources.archive import Archive
from tellerlake.sources.warehouse import Warehouse
from tellerlake.sql_twins import get_equivalent_sql
from tellerlake.streaming.transactions import VelocityMonitor
from tests.support import (
    assert_same_rows,
    assert_same_table,
    create_df,
    june,
    measuring,
    run_sql,
)

ROW_COUNT = 24_000
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MIN_FILE_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
SINGLE_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "24k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.tellerlake.buckets": "8",
}
SINGLE_TASK_CONF = {
    INITIAL_PARTITIONS_KEY: "1",
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.minPartitionNum": "1",
    "spark.tellerlake.buckets": "",
}
QUERIES = [
    "silver_transactions_load",
    "daily_summary_backfill",
    "scd2_late_drop",
    "transaction_quarantine",
    "stream_velocity_windows",
]
FULL_FEED_SHUFFLE_QUERIES = [
    "silver_transactions_load",
    "scd2_late_drop",
    "transaction_quarantine",
    "stream_velocity_windows",
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Write an archive with ``ROW_COUNT`` synthetic keys per feed across three drops and return its path."""
    archive_dir = tmp_path_factory.mktemp("numbered")
    key_col = col("id").cast("string")
    drop_date = lit([date(2026, 4, 1), june(17), june(18)])[(col("id") % 3).cast("int")]
    columns = {
        "drop_date": drop_date,
        "account_from": key_col,
        "transaction_timestamp": lit("2026-04-01 10:00:00"),
    }
    for feed in FEEDS:
        df = spark.range(0, ROW_COUNT, numPartitions=8).withColumns(
            columns | dict.fromkeys(feed.key, key_col)
        )
        df.to(feed.drops_schema).write.parquet(f"{archive_dir}/raw_{feed.name}.parquet")
    return str(archive_dir)


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session with one shuffle partition and target partition sizes scaled down for test data."""
    monkeypatch.setattr("tellerlake.session.BYTES_PER_PARTITION", 8000, raising=False)
    session = spark.newSession()
    for key, value in SINGLE_PARTITION_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture
def coarse(spark, monkeypatch):
    """Return a session configured for one task per scan and shuffle, with no fixed bucket count."""
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 1000)
    monkeypatch.setattr("tellerlake.operators.placement.ROWS_PER_GROUPING", 3000)
    session = spark.newSession()
    for key, value in SINGLE_TASK_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.mark.parametrize("name", QUERIES)
def test_query_has_bounded_task_size(session, archive, name):
    with measuring(session) as metrics:
        get_all_queries()[name](session, archive).toArrow()
    assert 0 < metrics["most_fetched"] < ROW_COUNT / 4


def test_preserves_user_configured_initial_partitions(session, archive):
    session.conf.set(INITIAL_PARTITIONS_KEY, "3")
    Archive(session, archive).drops(TRANSACTIONS)
    assert session.conf.get(INITIAL_PARTITIONS_KEY) == "3"


def test_preserves_user_configured_min_file_partitions(session, archive, monkeypatch):
    monkeypatch.setattr("tellerlake.session.BYTES_PER_SPLIT", 8000, raising=False)
    session.conf.set(MIN_FILE_PARTITIONS_KEY, "3")
    Archive(session, archive).drops(TRANSACTIONS)
    assert session.conf.get(MIN_FILE_PARTITIONS_KEY) == "3"


@pytest.mark.parametrize("known", [0, 50])
def test_merge_increases_bucket_count_as_history_grows(coarse, archive, known):
    warehouse = Warehouse.temporary(coarse)
    drops_df = Archive(coarse, archive).drops(TRANSACTIONS)
    initial_df = drops_df.filter(col("transaction_id").cast("int") < known).withColumn(
        "drop_date", lit(june(17))
    )
    corrected_channel = when(col("transaction_id").endswith("7"), "Branch")
    incoming_df = drops_df.withColumns(
        {"drop_date": lit(june(18)), "channel": corrected_channel}
    )
    table = warehouse.silver(TRANSACTIONS)
    silver.rebuild_history(warehouse, TRANSACTIONS, initial_df, "import", june(17))
    base_version = table.version()
    merge = table.write_merge(TRANSACTIONS.deliveries(incoming_df), june(18))
    assert table.version() == base_version
    table.publish(merge.version)
    assert ROW_COUNT / table.version().buckets <= 2 * buckets.ROWS_PER_BUCKET
    assert_same_rows(table.read(), TRANSACTIONS.history(initial_df.union(incoming_df)))


def test_late_drop_backfill_and_diff_have_bounded_task_size(coarse, tmp_path):
    day_offset = expr("int(id div 1000)")
    columns = {
        "account_id": (col("id") % 1000).cast("string"),
        "balance": pmod(xxhash64("id"), lit(3)).cast("double"),
        "drop_date": date_add(lit(date(2026, 3, 20)), day_offset),
    }
    coarse.range(ROW_COUNT).withColumns(columns).to(
        ACCOUNTS.drops_schema
    ).write.parquet(f"{tmp_path}/raw_accounts.parquet")
    query = get_all_queries()["scd2_late_drop"]
    with measuring(coarse) as metrics:
        actual = query(coarse, str(tmp_path)).toArrow()
    assert_same_table(actual, run_sql(str(tmp_path), get_equivalent_sql(query)))
    assert metrics["most_fetched"] < ROW_COUNT / 4


def test_change_effects_handle_null_keys(coarse):
    schema = "key string, rec_start date, rec_end date"
    unchanged_row = (None, june(1), june(2))
    adjusted_row = (None, june(3), june(4))
    added_row = (None, june(5), june(9))
    previous_df = create_df(
        coarse,
        schema,
        [unchanged_row, (None, june(3), june(9)), ("gone", june(5), june(9))],
    )
    result_df = silver.with_change_effects(
        create_df(coarse, schema, [unchanged_row, adjusted_row, added_row]),
        previous_df,
        ["key"],
    )
    assert_same_rows(
        result_df,
        [(*unchanged_row, "kept"), (*adjusted_row, "adjusted"), (*added_row, "added")],
    )


@pytest.mark.parametrize("name", ["transaction_quarantine", "typed_transactions"])
def test_deduplication_has_bounded_task_size_with_skewed_key(coarse, tmp_path, name):
    skewed_key = when(col("id") < ROW_COUNT, col("id") % (ROW_COUNT - 100)).otherwise(7)
    columns = dict.fromkeys(
        ["transaction_id", "account_from"], skewed_key.cast("string")
    ) | {
        "account_to": when(skewed_key % 2 == 0, "shop"),
        "transaction_date": lit("20260617"),
        "amount": lit(1.0),
        "drop_date": lit(june(17)),
    }
    df = coarse.range(2 * ROW_COUNT).withColumns(columns).to(TRANSACTIONS.drops_schema)
    df.write.parquet(f"{tmp_path}/raw_transactions.parquet")
    query = get_all_queries()[name]
    with measuring(coarse) as metrics:
        actual = query(coarse, str(tmp_path)).toArrow()
    assert_same_table(actual, run_sql(str(tmp_path), get_equivalent_sql(query)))
    assert (
        metrics["most_fetched"] < ROW_COUNT / 4
        and metrics["shuffled"] < 1.1 * ROW_COUNT
    )


def test_large_batch_after_small_batch_has_bounded_task_size(coarse, tmp_path):
    payments_df = coarse.range(0, ROW_COUNT, numPartitions=1).selectExpr(
        "string(id) transaction_id",
        "date '2026-06-17' drop_date",
        "if(id % 2 = 0, 'busy', string(id % 1000)) account_from",
        "'2026-06-17 10:00:00' transaction_timestamp",
        "double(1) amount",
    )
    monitor = VelocityMonitor(coarse, str(tmp_path))
    monitor.apply(payments_df.filter("int(transaction_id) < 50"), 0)
    with measuring(coarse) as metrics:
        monitor.apply(payments_df, 1)
    totals_df = monitor.bursts().select("txn_count", "total_amount")
    assert_same_rows(
        totals_df, [(ROW_COUNT // 2,) * 2] * 2 + [(ROW_COUNT // 1000,) * 2] * 1000
    )
    assert metrics["most_fetched"] < ROW_COUNT / 4
    assert (
        monitor.counted.read().count()
        == ROW_COUNT
        <= 2 * buckets.ROWS_PER_BUCKET * monitor.counted.version().buckets
    )


def test_window_writes_have_bounded_task_size_with_skewed_date(
    coarse, archive, tmp_path
):
    drops_df = Archive(coarse, archive).drops(TRANSACTIONS)
    monitor = VelocityMonitor(coarse, str(tmp_path))
    in_first_batch = col("transaction_id").cast("int") >= 50
    with measuring(coarse) as metrics:
        monitor.apply(drops_df.filter(in_first_batch), 0)
        monitor.apply(drops_df.filter(~in_first_batch), 1)
    assert_same_rows(
        monitor.windows.read().groupBy("txn_count").count(), [(1, 2 * ROW_COUNT)]
    )
    assert metrics["most_fetched"] < ROW_COUNT / 4
