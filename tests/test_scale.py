"""Test scalability under large-cluster conditions: tables too large to broadcast and skewed keys."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    count,
    date_sub,
    explode,
    lit,
    md5,
    spark_partition_id,
    when,
    xxhash64,
)

from tellerlake.catalog import get_all_queries
from tellerlake.errors import JobError
from tellerlake.marts.enrichment import enrich_transactions
from tellerlake.marts.totals import AccountTotals
from tellerlake.model.feeds import ACCOUNT_CUSTOMER, CUSTOMERS, TRANSACTIONS
from tellerlake.model.gold import (
    CUSTOMER_RISK_PROFILE,
    DAILY_ACCOUNT_SUMMARY,
    HIGH_RISK_ENTITIES,
    MONTHLY_CUSTOMER_METRICS,
)
from tellerlake.operations.logs import build_file_status
from tellerlake.operators import graph, placement, scd2
from tellerlake.operators.joins import lookup_join, point_in_time_join
from tellerlake.operators.series import running_total
from tellerlake.plans import silver
from tellerlake.plans.gold import GoldInputs, store_enriched
from tellerlake.session import TUNING_SETTINGS
from tellerlake.sources import buckets
from tellerlake.sources.archive import Archive
from tellerlake.sources.warehouse import Warehouse
from tellerlake.streaming.runner import replay
from tellerlake.streaming.transactions import VelocityMonitor
from tests.support import (
    assert_same_rows,
    configured,
    june,
    measuring,
    physical_plan,
)

ROW_COUNT = 120_000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Spark's partition split thresholds, scaled down from hundreds of megabytes to fit the test data.
SMALL_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|collect_list"
)

WAREHOUSE_REPORTS = (
    "account_ledger account_ownership_history canonical_account_ids customer_groups customer_overview "
    "daily_balance_totals dq_checks gold_refresh inactive_account_activity layer_reconciliation "
    "pass_through_detection point_in_time_monitoring referential_orphans related_party_transfers risk_proximity "
    "round_trip_transfers scd2_as_of scd2_point_in_time_join top_counterparties"
).split()


@pytest.fixture(scope="module", autouse=True)
def without_broadcasts(spark):
    with configured(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a unique ``id`` and a skewed ``key``, where one value covers a third of the rows."""
    key = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 5000).cast("string"))
    with configured(spark, SMALL_PARTITIONS_CONF):
        yield spark.range(0, ROW_COUNT, numPartitions=16).withColumn("key", key)


def get_max_task_row_fraction(df: DataFrame) -> float:
    """Return the largest fraction of rows produced by a single task in the final stage."""
    row_counts = (
        df.withColumn("task", spark_partition_id())
        .toArrow()["task"]
        .value_counts()
        .field("counts")
        .to_pylist()
    )
    return max(row_counts) / sum(row_counts)


def transactions(spark, ids: range, drop_day: int, channel: str = "ATM") -> DataFrame:
    """Build a drop of synthetic transactions whose booking date moves back one day every 1,000 IDs."""
    booking_date = date_sub(lit(june(18)), (col("id") / 1000).cast("int")).cast(
        "string"
    )
    column_exprs = dict.fromkeys(TRANSACTIONS.columns, col("id").cast("string")) | {
        "transaction_date": booking_date,
        "transaction_timestamp": concat(booking_date, lit(" 10:00:00")),
        "amount": lit(1.0),
        "channel": lit(channel),
        "drop_date": lit(june(drop_day)),
    }
    return spark.range(ids.start, ids.stop).withColumns(column_exprs).drop("id")


def test_archive_date_range_read_shuffles_only_matching_rows(spark, tmp_path):
    transactions(spark, range(ROW_COUNT), 17).write.parquet(
        f"{tmp_path}/raw_transactions.parquet"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}), measuring(
        spark
    ) as metrics:
        assert (
            Archive(spark, str(tmp_path))
            .current(TRANSACTIONS, june(18), june(18))
            .count()
            == 1000
        )
    assert metrics["shuffled"] < 1100


def test_merge_shuffles_only_incoming_rows_and_rewrites_only_affected_months(
    spark, warehouse
):
    with measuring(spark) as metrics:
        silver.rebuild_history(
            warehouse,
            TRANSACTIONS,
            transactions(spark, range(ROW_COUNT), 17),
            "import",
            june(17),
        )
    assert metrics["shuffled"] <= 2 * ROW_COUNT
    drop_df = transactions(spark, range(-100, 100), 18, "Branch")
    with measuring(spark) as metrics:
        silver.merge_drop(warehouse, TRANSACTIONS, drop_df, "merge", june(18))
    assert metrics["shuffled"] < 900 and metrics["written"] < 20_000
    assert "Exchange" not in physical_plan(warehouse.current(TRANSACTIONS))
    with measuring(spark) as metrics:
        assert warehouse.current(TRANSACTIONS, june(18), june(18)).count() == 1100
    assert (
        metrics["read"] < 20_000
        and warehouse.history(TRANSACTIONS).count() == ROW_COUNT + 200
    )


@pytest.mark.parametrize("mishap", ["redone day", "late drop"])
def test_history_repair_shuffles_only_affected_keys(spark, warehouse, mishap):
    initial_df = transactions(spark, range(ROW_COUNT), 16)
    latest_df = transactions(spark, range(-100, 100), 18, "Branch")
    silver.rebuild_history(
        warehouse, TRANSACTIONS, initial_df.union(latest_df), "import", june(18)
    )
    with measuring(spark) as metrics:
        if mishap == "redone day":
            corrected_df = transactions(spark, range(-50, 50), 18, "Online")
            drops_df = initial_df.union(corrected_df)
            silver.merge_drop(warehouse, TRANSACTIONS, corrected_df, "again", june(18))
        else:
            drops_df = initial_df.union(latest_df).union(
                transactions(spark, range(-150, 50), 17, "Branch")
            )
            silver.backfill_late_drop(
                warehouse, TRANSACTIONS, drops_df, "late", june(17)
            )
    assert metrics["shuffled"] < 5000 and metrics["written"] < 40_000
    assert_same_rows(warehouse.history(TRANSACTIONS), TRANSACTIONS.history(drops_df))


def test_incremental_enrichment_shuffles_only_new_rows_and_rows_with_changed_owners(
    spark, warehouse
):
    def merge_account_links(num_accounts: int, customer_id: str, drop_day: int) -> None:
        links_df = spark.range(num_accounts).selectExpr(
            "string(id) account_id",
            f"'{customer_id}' customer_id",
            "'Joint Owner' relationship_type",
        )
        silver.merge_drop(
            warehouse,
            ACCOUNT_CUSTOMER,
            links_df.to(ACCOUNT_CUSTOMER.landing_schema),
            "link",
            june(drop_day),
        )

    silver.rebuild_history(
        warehouse,
        TRANSACTIONS,
        transactions(spark, range(ROW_COUNT), 17),
        "import",
        june(17),
    )
    merge_account_links(500, "Bob", 17)
    store_enriched(warehouse, warehouse)
    silver.merge_drop(
        warehouse,
        TRANSACTIONS,
        transactions(spark, range(-100, 100), 18, "Branch"),
        "merge",
        june(18),
    )
    merge_account_links(50, "Ann", 18)
    with measuring(spark) as metrics:
        table = store_enriched(warehouse, warehouse)
    assert metrics["shuffled"] < 5000
    counts_by_sender = dict(table.read().groupBy("customer_from").count().collect())
    assert counts_by_sender == {"Ann": 50, "Bob": 450, None: ROW_COUNT - 400}


def test_small_batch_does_not_shuffle_or_rewrite_stored_totals_and_windows(
    spark, tmp_path
):
    totals = AccountTotals(spark, f"{tmp_path}/totals")
    monitor = VelocityMonitor(spark, f"{tmp_path}/velocity")
    batch_metrics = []
    batches = [
        transactions(spark, range(40_000), 17),
        transactions(spark, range(-10, 10), 18),
    ]

    def process_batch(stream_df: DataFrame) -> None:
        with measuring(spark) as metrics:
            totals.apply(batches[len(batch_metrics)], len(batch_metrics))
            monitor.run(stream_df)
        batch_metrics.append(metrics)

    replay(batches, process_batch)
    assert batch_metrics[1]["shuffled"] < 8000 and batch_metrics[1]["written"] < 4000


def test_later_graph_search_iterations_read_only_remaining_edges(spark):
    hub_edges_df = spark.range(ROW_COUNT // 4).selectExpr(
        "0L src", "id + 100 dst", "1L time"
    )
    edges_df = hub_edges_df.union(spark.range(10).selectExpr("id", "id + 1", "id + 1"))
    memberships_df = edges_df.selectExpr("dst circle", "explode(array(src, dst)) node")
    with measuring(spark) as metrics:
        arrivals_df = graph.find_earliest_arrivals(
            edges_df, spark.sql("SELECT 0L node, 0L arrival")
        )
        nearest_df = graph.find_nearest_sources(
            memberships_df, spark.sql("SELECT 0L node")
        )
    assert metrics["written"] < ROW_COUNT and metrics["read"] < 2 * ROW_COUNT
    assert arrivals_df.count() == nearest_df.count() == ROW_COUNT // 4 + 11


def test_session_without_adaptive_execution_is_rejected(spark):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}), pytest.raises(
        JobError, match="adaptive"
    ):
        Warehouse.temporary(spark)


def test_duplicates_are_removed_before_first_shuffle(spark, archives):
    archive = Archive(spark, archives["sample"])
    assert (
        "WindowGroupLimit"
        in physical_plan(archive.current(TRANSACTIONS)).rpartition("Exchange")[2]
    )
    assert (
        "HashAggregate"
        in physical_plan(archive.history(TRANSACTIONS)).rpartition("Exchange")[2]
    )


def test_tuning_an_external_session_preserves_explicit_settings(spark):
    session = spark.newSession()
    overridden_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    session.conf.set(overridden_key, "7")
    Warehouse.temporary(session)
    assert {
        name: session.conf.get(name) for name in TUNING_SETTINGS
    } == TUNING_SETTINGS | {overridden_key: "7"}


def test_lookup_join_splits_hot_key_between_aggregations_on_join_key(skewed):
    counts_df = skewed.groupBy("key").count()
    totals_df = (
        lookup_join(skewed, counts_df, ["key"])
        .groupBy("key")
        .agg(F.sum(col("id") * col("count")))
    )
    totals_df.collect()
    assert "skew=true" in physical_plan(totals_df)


def test_enrichment_distributes_hot_receiver_across_tasks(skewed):
    transactions_df = skewed.selectExpr(
        "md5(string(id)) transaction_id",
        "key account_from",
        "key account_to",
        "id amount",
    ).withColumns(dict.fromkeys(["transaction_date", "transaction_type"], lit("")))
    links_df = skewed.selectExpr(
        "key account_id", "key customer_id", "'Joint Owner' relationship_type"
    ).distinct()
    assert (
        get_max_task_row_fraction(
            enrich_transactions(
                transactions_df,
                links_df,
                links_df.selectExpr("customer_id", "50 risk_score"),
            )
        )
        < 0.1
    )


def test_point_in_time_join_distributes_single_day_hot_key_across_tasks(skewed):
    versions_df = skewed.select("key").distinct()
    versions_df = versions_df.withColumns(
        {"rec_start": lit(june(1)), "rec_end": lit(scd2.OPEN_END_DATE)}
    )
    facts_df = skewed.select(
        "key", md5(col("id").cast("string")).alias("detail"), lit(june(2)).alias("day")
    )
    assert (
        get_max_task_row_fraction(
            point_in_time_join(facts_df, versions_df, ["key"], "day", june(19))
        )
        < 0.1
    )


def test_file_status_distributes_events_of_heavily_retried_load_across_tasks(skewed):
    events_df = skewed.selectExpr(
        "xxhash64(id) event_id",
        "if(id % 7 = 0, 'update', 'insert') event_type",
        "key run_id",
        "key filename",
        "'' event_time",
        "'failed' status",
    )
    assert get_max_task_row_fraction(build_file_status(events_df)) < 0.1


def test_running_total_distributes_hot_key_across_tasks(skewed):
    assert (
        get_max_task_row_fraction(running_total(skewed, "key", ["id"], "id", "total"))
        < 0.15
    )


@pytest.mark.parametrize("copies", [0, 10_000])
def test_history_rebuild_shuffles_each_distinct_row_once(spark, warehouse, copies):
    duplicates_df = transactions(spark, range(1), 17).withColumn(
        "copy", explode(array_repeat(lit(0), copies))
    )
    drops_df = (
        transactions(spark, range(20_000), 17)
        .union(duplicates_df.drop("copy"))
        .coalesce(2)
    )
    with measuring(spark) as metrics:
        silver.rebuild_history(warehouse, TRANSACTIONS, drops_df, "import", june(17))
    assert metrics["shuffled"] < 23_000
    assert_same_rows(warehouse.history(TRANSACTIONS), TRANSACTIONS.history(drops_df))


def test_bucket_count_scales_with_history_size(spark, warehouse, monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 100, raising=False)
    num_cores = spark.sparkContext.defaultParallelism
    with configured(spark, {buckets.BUCKETS_SETTING: ""}):
        silver.rebuild_history(
            warehouse,
            TRANSACTIONS,
            transactions(spark, range(300 * num_cores), 17),
            "import",
            june(17),
        )
    assert warehouse.silver(TRANSACTIONS).version().buckets == 3 * num_cores
    assert warehouse.history(TRANSACTIONS).count() == 300 * num_cores


def test_enrichment_does_not_shuffle_key_hashes(spark, warehouse, monkeypatch):
    silver.rebuild_history(
        warehouse, TRANSACTIONS, transactions(spark, range(100), 17), "import", june(17)
    )
    plans, original_write = [], buckets.write

    def capture_plan_and_write(df: DataFrame, *args: object) -> int:
        plans.append(physical_plan(df))
        return original_write(df, *args)

    monkeypatch.setattr(buckets, "write", capture_plan_and_write)
    enriched_df = store_enriched(warehouse, warehouse).read()
    key_columns = ["transaction_id", "hash_pk"]
    [plan] = plans
    assert "Exchange" in plan and "hash_pk" not in plan.partition("Exchange")[2]
    assert_same_rows(
        enriched_df.select(key_columns),
        warehouse.history(TRANSACTIONS).select(key_columns),
    )


def test_partition_size_is_bounded_regardless_of_core_count(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    Warehouse.temporary(session)
    noise_columns = [xxhash64("id", lit(i)).alias(f"noise_{i}") for i in range(10)]
    session.range(0, 500_000, numPartitions=4).select(noise_columns).write.parquet(
        f"{tmp_path}/forty_megabytes"
    )
    df = session.read.parquet(f"{tmp_path}/forty_megabytes")
    assert (
        get_max_task_row_fraction(df) < 0.5
        and get_max_task_row_fraction(df.repartition("noise_0")) < 0.5
    )


def test_volume_cube_explodes_aggregated_cells_instead_of_per_sender_totals(
    spark, archives
):
    plan = physical_plan(get_all_queries()["volume_cube"](spark, archives["sample"]))
    [generate_node] = [line for line in plan.splitlines() if "Generate" in line]
    assert "account_from" not in generate_node


def test_initial_enrichment_shuffles_only_id_columns(spark, warehouse, monkeypatch):
    links_df = spark.range(50).selectExpr(
        "string(id) account_id", "string(id % 7) customer_id"
    )
    silver.merge_drop(
        warehouse,
        ACCOUNT_CUSTOMER,
        links_df.to(ACCOUNT_CUSTOMER.landing_schema),
        "link",
        june(17),
    )
    silver.rebuild_history(
        warehouse, TRANSACTIONS, transactions(spark, range(100), 17), "import", june(17)
    )
    plans, original_write = [], buckets.write

    def capture_plan_and_write(df: DataFrame, *args: object) -> int:
        plans.append(physical_plan(df))
        return original_write(df, *args)

    monkeypatch.setattr(buckets, "write", capture_plan_and_write)
    enriched_df = store_enriched(warehouse, warehouse).read()
    [plan] = plans
    shuffle_subplan = plan.partition("Exchange")[2]
    assert "account_to" in shuffle_subplan and not re.findall(
        "amount|transaction_type|transaction_date", shuffle_subplan
    )
    assert_same_rows(
        enriched_df.drop("hash_pk"), GoldInputs.unstored(warehouse).enriched()
    )


def test_reprocessing_a_day_rewrites_affected_months_once(spark, warehouse):
    initial_df = transactions(spark, range(5000), 17)
    faulty_df = transactions(spark, range(-100, 100), 18, "Branch")
    silver.rebuild_history(
        warehouse, TRANSACTIONS, initial_df.union(faulty_df), "import", june(18)
    )
    corrected_df = transactions(spark, range(-50, 50), 18, "Online")
    with measuring(spark) as metrics:
        silver.merge_drop(warehouse, TRANSACTIONS, corrected_df, "again", june(18))
    assert metrics["written"] < 6000
    assert_same_rows(
        warehouse.history(TRANSACTIONS),
        TRANSACTIONS.history(initial_df.union(corrected_df)),
    )


@pytest.mark.parametrize(
    ("table", "most_shuffled"),
    [
        (CUSTOMER_RISK_PROFILE, 90_000),
        (MONTHLY_CUSTOMER_METRICS, 90_000),
        (HIGH_RISK_ENTITIES, 150_000),
    ],
)
def test_gold_aggregation_shuffles_stored_transactions_once(
    spark, warehouse, table, most_shuffled
):
    ids_df = spark.range(30_000).select(col("id").cast("string").alias("number"))
    receiver = concat(lit("to "), "account_to")
    drops_by_feed = {
        "transactions": transactions(spark, range(30_000), 17).withColumn(
            "account_to", receiver
        ),
        "account_customer": ids_df.selectExpr(
            "number account_id", "number customer_id"
        ),
        "customers": ids_df.selectExpr("number customer_id"),
    }
    for feed in (TRANSACTIONS, ACCOUNT_CUSTOMER, CUSTOMERS):
        drops_df = drops_by_feed[feed.name].withColumns(
            {"drop_date": lit(june(17)), "amount": lit(2e5)}
        )
        silver.rebuild_history(
            warehouse, feed, drops_df.to(feed.drops_schema), "import", june(17)
        )
    inputs = GoldInputs.stored(warehouse, warehouse)
    with measuring(spark) as metrics:
        actual = inputs.rows_of(table, june(19)).toArrow()
    assert actual.num_rows == 30_000 and metrics["shuffled"] < most_shuffled, metrics
    assert_same_rows(actual, GoldInputs.unstored(warehouse).rows_of(table, june(19)))


def test_split_for_aggregation_does_not_shuffle_hot_key(skewed):
    regular_df, hot_df = placement.split_for_aggregation(skewed, ["key"])
    assert (
        "Exchange" not in physical_plan(hot_df)
        and hot_df.where("key = 'hot'").count() == ROW_COUNT // 3
    )
    assert_same_rows(
        regular_df.groupBy("key").count().union(hot_df.groupBy("key").count()),
        skewed.groupBy("key").count(),
    )


def test_merge_computes_key_hashes_after_shuffling_changes(
    spark, warehouse, monkeypatch
):
    initial_df = transactions(spark, range(100), 17)
    drop_df = transactions(spark, range(-10, 10), 18, "Branch")
    silver.rebuild_history(warehouse, TRANSACTIONS, initial_df, "import", june(17))
    plans, original_write = [], buckets.write

    def capture_plan_and_write(df: DataFrame, *args: object) -> int:
        plans.append(physical_plan(df))
        return original_write(df, *args)

    monkeypatch.setattr(buckets, "write", capture_plan_and_write)
    silver.merge_drop(warehouse, TRANSACTIONS, drop_df, "merge", june(18))
    [plan] = plans
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["md5", "md5"]
    assert_same_rows(
        warehouse.history(TRANSACTIONS), TRANSACTIONS.history(initial_df.union(drop_df))
    )


def test_merge_preserves_key_hash_when_silver_casts_a_key_column(spark, warehouse):
    feed = replace(TRANSACTIONS, key=("transaction_id", "transaction_date"))
    drops_df = transactions(spark, range(10), 17).union(
        transactions(spark, range(5, 15), 18, "Branch")
    )
    drops_df = drops_df.withColumn("transaction_date", lit("20260601"))
    silver.rebuild_history(warehouse, feed, drops_df, "import", june(17))
    silver.merge_drop(
        warehouse, feed, drops_df.where(col("drop_date") == june(18)), "merge", june(18)
    )
    assert_same_rows(warehouse.history(feed), feed.history(drops_df))


def test_lookup_join_splits_hot_key_with_highly_compressible_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    Warehouse.temporary(session)
    payments_df = session.range(0, 3_000_000, numPartitions=16).selectExpr(
        "if(id % 100 = 0, id, 1) key", "id amount"
    )
    scored_df = lookup_join(
        payments_df, session.range(100).selectExpr("id key", "id score"), ["key"]
    )
    with measuring(session) as metrics:
        assert (
            scored_df.agg(count("*"), F.sum("amount"), F.sum("score")).first()[0]
            == 3_000_000
        )
    assert metrics["most_fetched"] < 2_000_000


@pytest.mark.parametrize(
    "table", [CUSTOMER_RISK_PROFILE, MONTHLY_CUSTOMER_METRICS, HIGH_RISK_ENTITIES]
)
def test_gold_tables_reuse_transactions_partitioned_by_sender(spark, warehouse, table):
    ids_df = spark.range(500).selectExpr(
        "string(id) account_id", "string(id) customer_id"
    )
    sender = (col("transaction_id").cast("int") % 500).cast("string")
    transactions_df = transactions(spark, range(10_000), 17).withColumns(
        {"account_from": sender, "account_to": sender}
    )
    for feed, df in (
        (TRANSACTIONS, transactions_df),
        (ACCOUNT_CUSTOMER, ids_df),
        (CUSTOMERS, ids_df),
    ):
        drops_df = df.withColumns({"drop_date": lit(june(17)), "amount": lit(2e5)})
        silver.rebuild_history(
            warehouse, feed, drops_df.to(feed.drops_schema), "import", june(17)
        )
    inputs = GoldInputs.stored(warehouse, warehouse)
    with measuring(spark) as metrics:
        actual = inputs.rows_of(table, june(19)).toArrow()
    num_postings = 10_000 if table is HIGH_RISK_ENTITIES else 0
    assert actual.num_rows == 500 and metrics["shuffled"] < num_postings + 2000
    assert_same_rows(actual, GoldInputs.unstored(warehouse).rows_of(table, june(19)))


def test_gold_tables_are_complete_when_lookback_exceeds_prepartitioned_range(
    spark, archives, warehouse
):
    archive = Archive(spark, archives["sample"])
    stored_inputs = GoldInputs.stored(warehouse, archive, since=june(1))
    unstored_inputs = GoldInputs.unstored(archive)
    for table in (CUSTOMER_RISK_PROFILE, MONTHLY_CUSTOMER_METRICS, HIGH_RISK_ENTITIES):
        assert_same_rows(
            stored_inputs.rows_of(table, june(19)),
            unstored_inputs.rows_of(table, june(19)),
        )


def test_prefiltered_archive_shuffles_only_redelivered_transactions(spark, tmp_path):
    drops_df = transactions(spark, range(20_000), 17).union(
        transactions(spark, range(100), 18, "Branch")
    )
    drops_df.write.parquet(f"{tmp_path}/raw_transactions.parquet")
    current_df = Archive(spark, str(tmp_path), sifted=True).current(TRANSACTIONS)
    with measuring(spark) as metrics:
        actual = current_df.toArrow()
    assert metrics["shuffled"] < 250
    assert_same_rows(actual, Archive(spark, str(tmp_path)).current(TRANSACTIONS))
