"""Contextual transaction checks based on account ownership and account status."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tellerlake.functions.measures import first_matching_label, sum_money
from tellerlake.history.point_in_time import build_ownership_history
from tellerlake.marts.parties import explode_by_account, customer_links, with_owner
from tellerlake.model.codes import CLOSED, DORMANT
from tellerlake.model.rules import DEFAULT_RULES, Rules
from tellerlake.operators.joins import point_in_time_join


def compare_as_of_and_current_verdicts(
    enriched: DataFrame,
    link_history: DataFrame,
    customer_history: DataFrame,
    today: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the point-in-time and current sender, risk score and verdict for each dated high-value transaction."""
    current_verdicts = enriched.filter(
        rules.is_high_value() & col("transaction_date").isNotNull()
    ).withColumnsRenamed(
        {
            "customer_from": "customer_now",
            "risk_score": "risk_now",
            "is_suspicious": "suspicious_now",
        }
    )
    validity_cols = ("rec_start", "rec_end")
    owner_history = build_ownership_history(link_history, today).select(
        col("account_id").alias("account_from"),
        col("customer_id").alias("customer_then"),
        *validity_cols
    )
    risk_history = customer_history.select(
        col("customer_id").alias("customer_then"),
        col("risk_score").alias("risk_then"),
        *validity_cols
    )
    with_sender = point_in_time_join(
        current_verdicts, owner_history, ["account_from"], "transaction_date", today
    )
    return point_in_time_join(
        with_sender, risk_history, ["customer_then"], "transaction_date", today
    ).select(
        "transaction_id",
        "transaction_date",
        "amount",
        "customer_then",
        "risk_then",
        rules.is_suspicious("risk_then").alias("suspicious_then"),
        "customer_now",
        "risk_now",
        "suspicious_now",
    )


def inactive_account_activity(
    transactions: DataFrame, account_history: DataFrame, today: date
) -> DataFrame:
    """Aggregate transactions made while an account was dormant or closed, by account and status."""
    inactive_versions = account_history.filter(col("status").isin(DORMANT, CLOSED))
    inactive_periods = inactive_versions.select(
        "account_id", "status", "rec_start", "rec_end"
    )
    return (
        point_in_time_join(
            explode_by_account(transactions),
            inactive_periods,
            ["account_id"],
            "transaction_date",
            today,
            "inner",
        )
        .groupBy("account_id", "status")
        .agg(
            count("*").alias("txn_count"),
            count_if(col("direction") != "in").alias("sent_count"),
            sum_money("amount").alias("total_amount"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )


def related_party_transfers(
    transactions: DataFrame,
    links: DataFrame,
    relationships: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate customers' transfers to their own accounts ('same') and to related customers' accounts ('related')."""
    with_sender = with_owner(
        transactions, links, "account_from", "customer_from", "inner"
    )
    related_pairs = (
        customer_links(relationships)
        .toDF("customer_from", "customer_to")
        .withColumn("is_related", lit(True))
    )
    relation_label = first_matching_label(
        {
            "same": col("customer_from") == col("customer_to"),
            "related": col("is_related"),
        }
    )
    return (
        with_owner(with_sender, links, "account_to", "customer_to", "inner")
        .groupBy("customer_from", "customer_to")
        .agg(
            count("*").alias("txn_count"),
            sum_money("amount").alias("total_amount"),
            count_if(rules.is_high_value()).alias("high_value_count"),
        )
        .join(related_pairs, ["customer_from", "customer_to"], "left")
        .withColumn("relation", relation_label)
        .filter(col("relation").isNotNull())
        .select(
            "customer_from",
            "customer_to",
            "relation",
            "txn_count",
            "total_amount",
            "high_value_count",
        )
    )
