"""Anomaly detection for daily outgoing account activity that triggers no monitoring rule.

Each log-transformed feature is assumed to vary around an account-level mean. The mean and variance are estimated
from the account's other days and shrunk towards the peer group average with a few pseudo-observations, so the peer
prior dominates for accounts with little history and fades as history grows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    expm1,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    when,
)

from tellerlake.functions.measures import MONEY_TOTAL_TYPE, sum_money
from tellerlake.model.rules import DEFAULT_RULES, Rules
from tellerlake.operators.joins import lookup_join

FEATURE_COLUMNS = ("total_amount", "txn_count", "counterparty_count")

# Weight of the peer group prior, in days of the account's own history.
PEER_PRIOR_DAYS = 5

# Floor on the log-scale standard deviation. Without it, a single extra payment could look anomalous.
MIN_STDDEV = 0.3

ANOMALY_THRESHOLD = 3.5


def get_unflagged_account_days(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate positive-amount transactions by sending account and day, excluding days where any triggered a rule."""
    return (
        transactions.filter(col("amount") > 0)
        .dropna(subset=["account_from", "transaction_date"])
        .groupBy(col("account_from").alias("account_id"), "transaction_date")
        .agg(
            sum_money("amount").alias("total_amount"),
            count("*").alias("txn_count"),
            count_distinct("account_to").alias("counterparty_count"),
            bool_or(rules.triggers_any()).alias("is_alerted"),
        )
        .filter(~col("is_alerted"))
        .drop("is_alerted")
    )


def _log_moment_columns() -> dict[str, Column]:
    return {
        f"{feature}_{power}": log1p(feature) ** power
        for feature in FEATURE_COLUMNS
        for power in (1, 2)
    }


def fit_baselines(account_days: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each account's number of ``days``, its summed log moments and the mean moments of its ``peer_group``.

    Peer groups are defined by account type. Accounts are weighted equally within a group, regardless of activity.
    """
    moments = _log_moment_columns()
    account_stats = (
        account_days.groupBy("account_id")
        .agg(
            count("*").alias("days"),
            *[F.sum(moment).alias(f"own_{name}") for name, moment in moments.items()],
        )
        .join(
            accounts.select("account_id", col("account_type").alias("peer_group")),
            "account_id",
            "left",
        )
        .fillna({"peer_group": "Unknown"})
    )
    peer_means = [
        avg(col(f"own_{name}") / col("days")).alias(f"peer_{name}") for name in moments
    ]
    return lookup_join(
        account_stats,
        account_stats.groupBy("peer_group").agg(*peer_means),
        ["peer_group"],
        "inner",
    )


def score_account_days(account_days: DataFrame, baselines: DataFrame) -> DataFrame:
    """Score the account days used to fit ``baselines``, each against a leave-one-out baseline.

    ``anomaly_score`` is the L2 norm of the features' z-scores, which are clipped at zero so that below-average
    activity does not contribute. ``main_signal`` names the feature with the highest z-score.
    """
    total_weight = col("days") - 1 + PEER_PRIOR_DAYS
    expected_moments = {
        name: (col(f"own_{name}") - moment + col(f"peer_{name}") * PEER_PRIOR_DAYS)
        / total_weight
        for name, moment in _log_moment_columns().items()
    }

    def compute_clipped_z_score(feature: str) -> Column:
        mean = col(f"{feature}_1")
        variance = greatest(col(f"{feature}_2") - mean**2, lit(MIN_STDDEV**2))
        z_score = greatest((log1p(feature) - mean) / sqrt(variance), lit(0.0))
        return struct(F.round(z_score, 6).alias("size"), lit(feature).alias("signal"))

    z_scores = col("excesses")
    score = F.round(
        sqrt(sum(z_scores[i]["size"] ** 2 for i in range(len(FEATURE_COLUMNS)))), 3
    )
    return (
        account_days.join(baselines, "account_id")
        .withColumns(expected_moments)
        .withColumn("excesses", array(*map(compute_clipped_z_score, FEATURE_COLUMNS)))
        .select(
            "account_id",
            "transaction_date",
            "peer_group",
            *FEATURE_COLUMNS,
            expm1("total_amount_1").try_cast(MONEY_TOTAL_TYPE).alias("usual_amount"),
            score.alias("anomaly_score"),
            when(score > 0, array_max(z_scores)["signal"]).alias("main_signal"),
            (score >= ANOMALY_THRESHOLD).alias("is_anomalous"),
        )
    )
