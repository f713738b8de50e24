"""Money laundering patterns that span multiple transactions: split payments (structuring) and pass-throughs.

A self-join on transactions would be quadratic for high-volume accounts, so they are aggregated per second and
evaluated with cumulative sums. Time is bucketed into periods of the pattern's duration, each of which also includes
the next period's rows, so a window partition covers a bounded number of seconds regardless of account volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, timestamp_seconds

from tellerlake.functions.measures import MONEY_TOTAL_TYPE
from tellerlake.functions.parsing import SECONDS_PER_HOUR
from tellerlake.marts.parties import build_transfer_edges
from tellerlake.model.rules import DEFAULT_RULES, Rules
from tellerlake.operators.joins import lookup_join
from tellerlake.operators.series import (
    period_index,
    explode_start_periods,
    sum_following,
    trailing_totals,
)
from tellerlake.scratch import materialize


def detect_split_payments(
    transactions: DataFrame,
    rules: Rules = DEFAULT_RULES,
    days: int = 3,
    min_payments: int = 3,
) -> DataFrame:
    """Find rolling windows of ``days`` in which an account sent a very high total in sub-threshold payments.

    A payment counts if it is more than half the high-value threshold but does not exceed the threshold.
    """
    is_near_threshold = (col("amount") * 2 > rules.high_value) & ~rules.is_high_value()
    candidates = transactions.filter(is_near_threshold).dropna(
        subset=["account_from", "transaction_date"]
    )
    return (
        trailing_totals(
            candidates, "account_from", "transaction_date", "amount", "account_to", days
        )
        .toDF(
            "account_id", "window_end", "piece_count", "total_amount", "receiver_count"
        )
        .filter(
            (col("piece_count") >= min_payments)
            & (col("total_amount") >= rules.very_high_value)
        )
    )


def detect_pass_throughs(
    transactions: DataFrame,
    rules: Rules = DEFAULT_RULES,
    hours: int = 24,
    min_outflow_percent: int = 90,
) -> DataFrame:
    """Find high-value receipts where the account sent at least ``min_outflow_percent`` of the amount within ``hours``."""
    window_seconds = hours * SECONDS_PER_HOUR
    transfers = materialize(build_transfer_edges(transactions))
    receipts = materialize(
        transfers.filter(rules.is_high_value()).select(
            "transaction_id",
            col("dst").alias("account_id"),
            period_index(window_seconds).alias("period"),
            "time",
            "amount",
        )
    )
    join_keys = ["account_id", "period", "time"]
    payments = transfers.select(
        col("src").alias("account_id"),
        explode_start_periods(window_seconds).alias("period"),
        "time",
        "amount",
    )
    account_window = Window.partitionBy("account_id", "period").orderBy("time")
    outflows = (
        lookup_join(
            payments,
            receipts.select("account_id", "period").distinct(),
            ["account_id", "period"],
            "left_semi",
        )
        .unionByName(receipts.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(
            count("amount").alias("payments"),
            F.sum("amount").alias("paid"),
            bool_or(col("amount").isNull()).alias("has_receipt"),
        )
        .withColumns(
            {
                "out_count": sum_following("payments", account_window, window_seconds),
                "out_amount": sum_following(
                    "paid", account_window, window_seconds
                ).cast(MONEY_TOTAL_TYPE),
            }
        )
        .filter("has_receipt")
    )
    return (
        lookup_join(
            receipts,
            outflows,
            join_keys,
            "inner",
            where=col("out_amount") * 100 >= col("amount") * min_outflow_percent,
        )
        .withColumn("received_at", timestamp_seconds("time"))
        .select(
            "transaction_id",
            "account_id",
            "received_at",
            "amount",
            "out_count",
            "out_amount",
        )
    )
