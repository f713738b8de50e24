"""Approximate distinct counts, percentiles and heavy hitters using bounded-size sketches built before the shuffle."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tellerlake.marts.gold_tables import RECENT_DAYS
from tellerlake.marts.parties import explode_by_account

# 2^14 HyperLogLog registers give a standard error of 0.8%. Low-cardinality sketches are compact and nearly exact.
HLL_LG_CONFIG_K = 14

# A percentile's rank error is at most the group's row count divided by this value.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Per-partition frequent-items sketches are first merged into this many groups, so no single task receives them all.
SKETCH_MERGE_PARTITIONS = 256


def _build_hll_sketch(col_name: str) -> Column:
    """Aggregate non-null values into an HLL sketch. Values are hashed first because the sketch skips empty strings."""
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), HLL_LG_CONFIG_K
    )


def estimate_counterparties(transactions: DataFrame) -> DataFrame:
    """Return the exact transaction count and approximate distinct counterparties per sending or receiving account."""
    estimate = hll_sketch_estimate(_build_hll_sketch("counterparty")).alias(
        "approx_counterparties"
    )
    return (
        explode_by_account(transactions)
        .groupBy("account_id")
        .agg(count("*").alias("txn_count"), estimate)
    )


def estimate_amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of the amount per transaction type and channel."""
    percentiles = percentile_approx(
        "amount", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        transactions.filter(col("amount").isNotNull())
        .groupBy("transaction_type", "channel")
        .agg(
            count("*").alias("amount_count"),
            *[percentiles[i].alias(name) for i, name in enumerate(PERCENTILES)],
        )
    )


def find_heavy_hitter_accounts(
    transactions: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter accounts, separately for senders and receivers.

    Includes every account that appears in at least ``min_share`` of the rows, and none below half that share.
    Uses a single-pass frequent-items sketch sized to keep the count error under ``min_share / 4`` of the rows,
    so filtering the estimates at ``0.75 * min_share`` satisfies both guarantees.
    """
    max_items_tracked = lit(int(20 / min_share))
    top_k = lit(int(2 / min_share))
    sides = [
        struct(lit(side).alias("side"), col(f"account_{side}").alias("account"))
        for side in ("from", "to")
    ]
    return (
        transactions.select(
            inline(array(*sides)),
            pmod(spark_partition_id(), SKETCH_MERGE_PARTITIONS).alias("merger"),
        )
        .dropna()
        .groupBy("side", "merger")
        .agg(
            call_function(
                "approx_top_k_accumulate", "account", max_items_tracked
            ).alias("sketch"),
            count("*").alias("n"),
        )
        .groupBy("side")
        .agg(
            call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
                "sketch"
            ),
            F.sum("n").alias("n"),
        )
        .select(
            "side", "n", inline(call_function("approx_top_k_estimate", "sketch", top_k))
        )
        .filter(col("count") >= col("n") * min_share * 0.75)
        .select(
            "side", col("item").alias("account_id"), col("count").alias("approx_rows")
        )
    )


def build_daily_sender_sketches(transactions: DataFrame) -> DataFrame:
    """Return one row per date with ``txn_count`` and a mergeable HLL sketch of ``senders``."""
    return (
        transactions.dropna(subset=["transaction_date", "account_from"])
        .groupBy("transaction_date")
        .agg(
            count("*").alias("txn_count"),
            _build_hll_sketch("account_from").alias("senders"),
        )
    )


def estimate_active_accounts(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the number of distinct senders in an inclusive date range using only the daily sketches."""
    period_sketches = sketches.filter(
        col("transaction_date").between(start_date, end_date)
    )
    return period_sketches.agg(hll_sketch_estimate(hll_union_agg("senders"))).first()[0]


def estimate_rolling_active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate active accounts for each date with a sketch, and for a rolling window of that date plus the prior 30 days."""
    is_same_day = col("days_ago") == 0
    return (
        sketches.withColumn("days_ago", explode(sequence(lit(0), lit(RECENT_DAYS))))
        .groupBy(date_add("transaction_date", "days_ago").alias("transaction_date"))
        .agg(
            F.max(when(is_same_day, col("txn_count"))).alias("txn_count"),
            F.max(when(is_same_day, hll_sketch_estimate("senders"))).alias("active_1d"),
            hll_sketch_estimate(hll_union_agg("senders")).alias("active_30d"),
        )
        .filter(col("txn_count").isNotNull())
    )
