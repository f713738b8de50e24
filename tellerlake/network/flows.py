"""Account graph analysis, with current transactions as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, timestamp_seconds

from tellerlake.functions.measures import sum_money
from tellerlake.marts.parties import build_transfer_edges, filter_transfers
from tellerlake.model.rules import DEFAULT_RULES, Rules
from tellerlake.monitoring.casework import labels
from tellerlake.operators.graph import find_earliest_arrivals, page_rank
from tellerlake.operators.joins import lookup_join
from tellerlake.scratch import materialize


def trace_funds(
    transactions: DataFrame, reviews: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each account that received tainted funds, with the first transfer's time and ID and the total received.

    A high-value transfer is tainted if investigators confirmed it as suspicious or its sender previously received
    a tainted transfer. Tracking each account's earliest tainted receipt is enough, so paths are never enumerated.
    """
    high_value_transfers = build_transfer_edges(transactions).filter(
        rules.is_high_value()
    )
    edges = materialize(
        high_value_transfers.join(labels(reviews), "transaction_id", "left")
    )
    is_confirmed = col("label") == 1
    arrivals = find_earliest_arrivals(
        edges, edges.filter(is_confirmed).select("dst", "time").toDF("node", "arrival")
    )
    first_transfer = F.min(struct("time", "transaction_id"))
    return (
        lookup_join(edges, arrivals.withColumnRenamed("node", "src"), ["src"])
        .filter(is_confirmed | (col("time") > col("arrival")))
        .groupBy(col("dst").alias("account_id"))
        .agg(
            timestamp_seconds(first_transfer["time"]).alias("reached_at"),
            first_transfer["transaction_id"].alias("via_transaction"),
            count("*").alias("tainted_count"),
            sum_money("amount").alias("tainted_amount"),
        )
    )


def flow_rank(
    transactions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank, weighting edges by the total amount transferred."""
    edges = (
        filter_transfers(transactions)
        .groupBy("account_from", "account_to")
        .agg(F.sum("amount"))
    )
    return page_rank(edges.toDF("src", "dst", "weight"), iterations, damping).toDF(
        "account_id", "flow_rank"
    )
