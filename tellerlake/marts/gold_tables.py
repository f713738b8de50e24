"""Build the six gold tables from enriched transactions and current accounts and customers.

Transactions are aggregated before joining names and types, so those joins process one row per entity.
Lookback windows have no upper bound, so future-dated transactions are included.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    explode,
    inline,
    lit,
    md5,
    struct,
    trunc,
    when,
)

from tellerlake.functions.measures import (
    first_matching_label,
    avg_money,
    percentage,
    quotient,
    translate,
)
from tellerlake.functions.parsing import MONEY_TYPE, year_month
from tellerlake.marts.parties import explode_by_account
from tellerlake.model import gold
from tellerlake.model.dates import ONE_DAY
from tellerlake.model.rules import DEFAULT_RULES, SEVERITIES, Rules
from tellerlake.operators.joins import union_all
from tellerlake.operators.placement import split_for_aggregation

RECENT_DAYS = 30
MONTHS_BACK = 6

# The only transaction columns required by the customer-level tables.
OUTGOING_COLUMNS = (
    "customer_from",
    "account_to",
    "transaction_date",
    "amount",
    "is_suspicious",
)

# Category -> (min risk score, min suspicious transactions). The first category with either threshold met applies.
CUSTOMER_CATEGORIES = {"Very High": (80, 5), "High": (60, 3), "Medium": (40, None)}

# Category -> (min volume, min suspicious transactions). The first category with either threshold met applies.
ENTITY_CATEGORIES = {
    "Critical": (1_000_000, 5),
    "Very High": (500_000, 3),
    "High": (200_000, 1),
    "Medium": (100_000, None),
}


def recent_window_start(today: date) -> date:
    return today - timedelta(days=RECENT_DAYS)


def monthly_window_start(today: date) -> date:
    """Return the first day of the month six months before ``today``."""
    year, month = divmod(12 * today.year + today.month - 1 - MONTHS_BACK, 12)
    return date(year, month + 1, 1)


def filter_recent(transactions: DataFrame, today: date) -> DataFrame:
    """Return transactions dated 30 days before ``today`` or later."""
    return transactions.filter(col("transaction_date") >= recent_window_start(today))


def _risk_category(
    metric_col: str,
    thresholds: dict[str, tuple[int, int | None]],
    otherwise: str | None = None,
) -> Column:
    conditions = {
        category: (col(metric_col) >= min_value)
        | (col("suspicious_txn_count") >= lit(min_suspicious_count))
        for category, (min_value, min_suspicious_count) in thresholds.items()
    }
    return first_matching_label(conditions, otherwise)


def aggregate_daily_account_totals(
    enriched: DataFrame,
    accounts: DataFrame,
    start_date: date,
    end_date: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate outgoing transactions per known account and day, from ``start_date`` to ``end_date`` inclusive."""
    return (
        enriched.filter(
            col("transaction_date").between(
                start_date.isoformat(), end_date.isoformat()
            )
        )
        .groupBy(col("account_from").alias("account_id"), "transaction_date")
        .agg(
            count("*").alias("total_transactions"),
            F.sum("amount").try_cast(MONEY_TYPE).alias("total_amount"),
            avg_money("amount").alias("avg_amount"),
            F.max("amount").alias("max_amount"),
            count_if("is_suspicious").alias("suspicious_count"),
            count_if(rules.is_high_value()).alias("high_value_count"),
            count_distinct("account_to").alias("distinct_counterparties"),
        )
        .join(accounts.select("account_id", "account_type"), "account_id")
        .select(*gold.DAILY_ACCOUNT_SUMMARY.columns)
    )


def daily_account_summary(
    enriched: DataFrame, accounts: DataFrame, today: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate yesterday's outgoing transactions per known account."""
    return aggregate_daily_account_totals(
        enriched, accounts, today - ONE_DAY, today - ONE_DAY, rules
    )


def customer_risk_profile(
    enriched: DataFrame, customers: DataFrame, today: date
) -> DataFrame:
    """Return recent outgoing totals and a risk category per known customer, omitting those with no such activity."""
    return (
        filter_recent(enriched, today)
        .groupBy(col("customer_from").alias("customer_id"))
        .agg(
            count("*").alias("total_txn_count"),
            F.sum("amount").try_cast(gold.VOLUME).alias("total_volume"),
            avg_money("amount").alias("avg_txn_amount"),
            count_if("is_suspicious").alias("suspicious_txn_count"),
            percentage(count_if("is_suspicious"), count("*")).alias(
                "high_risk_txn_ratio"
            ),
            count_distinct("account_to").alias("distinct_counterparties"),
            F.max("amount").alias("max_single_txn"),
            F.max("transaction_date").alias("last_transaction_date"),
        )
        .join(customers.select("customer_id", "full_name", "risk_score"), "customer_id")
        .withColumn(
            "risk_category",
            _risk_category("risk_score", CUSTOMER_CATEGORIES, otherwise="Low"),
        )
        .select(*gold.CUSTOMER_RISK_PROFILE.columns)
    )


def monthly_customer_metrics(
    enriched: DataFrame, customers: DataFrame, today: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate outgoing transactions per known customer and calendar month, starting six months back.

    Unlike in the daily summary, the high-value threshold is inclusive here.
    """
    txn_date = col("transaction_date")
    # Count active days with a day-of-month bitmask. A second distinct count would shuffle every row three times.
    active_days = bit_count(
        bit_or(call_function("shiftleft", lit(1).cast("bigint"), dayofmonth(txn_date)))
    )
    return (
        enriched.filter(txn_date >= monthly_window_start(today))
        .groupBy(
            col("customer_from").alias("customer_id"),
            trunc(txn_date, "month").alias("month"),
        )
        .agg(
            count("*").alias("total_transactions"),
            F.sum("amount").try_cast(gold.VOLUME).alias("total_volume"),
            avg_money("amount").alias("avg_transaction_amount"),
            F.max("amount").alias("max_transaction_amount"),
            count_distinct("account_to").alias("distinct_counterparties"),
            count_if("is_suspicious").alias("suspicious_transactions"),
            count_if(col("amount") >= rules.high_value).alias(
                "high_value_transactions"
            ),
            quotient(count("*"), active_days)
            .try_cast(gold.FREQUENCY)
            .alias("txn_frequency"),
        )
        .join(customers.select("customer_id", "risk_score"), "customer_id")
        .withColumn("year_month", year_month(col("month")))
        .withColumn("risk_score_avg", col("risk_score").try_cast(gold.SCORE))
        .select(*gold.MONTHLY_CUSTOMER_METRICS.columns)
    )


def high_risk_entities(
    enriched: DataFrame,
    customers: DataFrame,
    accounts: DataFrame,
    today: date,
    rules: Rules = DEFAULT_RULES,
    sender_splits: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return known customers and accounts whose recent activity meets a risk threshold.

    Customers are assessed on outgoing transactions, and accounts on both directions. ``sender_splits`` optionally
    provides the stored transactions split into disjoint sets of customers. Customers are then aggregated within
    their existing partitions, and accounts are counted first to save a shuffle.
    """

    def build_entity_key(entity_type: str, entity_id: Column) -> tuple[Column, Column]:
        return lit(entity_type).alias("entity_type"), entity_id.alias("entity_id")

    account_key = build_entity_key("Account", col("account_id"))
    sender_key = build_entity_key(
        "Customer", when(col("direction") != "in", col("customer_from"))
    )
    account_names = accounts.select(
        *account_key, col("account_type").alias("entity_name")
    )
    customer_name = col("full_name").alias("entity_name")
    customer_names = customers.select(
        *build_entity_key("Customer", col("customer_id")), customer_name
    )
    postings = explode_by_account(filter_recent(enriched, today))
    if sender_splits:
        customer_cols = *build_entity_key("Customer", col("customer_from")), col(
            "account_to"
        ).alias("counterparty")
        splits = [
            (df.select("*", *account_key), account_names)
            for df in split_for_aggregation(postings, ["account_id"])
        ]
        splits += [
            (filter_recent(df, today).select("*", *customer_cols), customer_names)
            for df in sender_splits
        ]
        # Join on entity_id alone to avoid reshuffling the aggregates.
        return union_all(
            [
                _aggregate_high_risk_entities(df, rules).join(
                    names.drop("entity_type"), "entity_id"
                )
                for df, names in splits
            ]
        )
    entities = postings.select(
        "*", inline(array(struct(*account_key), struct(*sender_key)))
    )
    flagged_entities = _aggregate_high_risk_entities(
        entities.filter(col("entity_id").isNotNull()), rules
    )
    return flagged_entities.join(
        account_names.union(customer_names), ["entity_id", "entity_type"]
    )


def _aggregate_high_risk_entities(postings: DataFrame, rules: Rules) -> DataFrame:
    return (
        postings.groupBy("entity_type", "entity_id")
        .agg(
            F.sum("amount").alias("volume"),
            count_if("is_suspicious").alias("suspicious_txn_count"),
            count_if(rules.is_very_high_value()).alias("high_value_txn_count"),
            count_distinct("counterparty").alias("distinct_counterparties"),
            F.min("transaction_date").alias("first_flagged_date"),
            F.max("transaction_date").alias("last_flagged_date"),
        )
        .withColumn("risk_category", _risk_category("volume", ENTITY_CATEGORIES))
        .filter(col("risk_category").isNotNull())
        .withColumn("total_volume_30d", col("volume").try_cast(gold.VOLUME))
        .drop("volume")
    )


def transaction_monitoring(
    enriched: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every transaction with the rules it triggers."""
    rule_cols = {
        "rule_triggered": rules.triggered(),
        "alert_generated": coalesce(rules.triggers_any(), lit(False)),
    }
    return enriched.withColumns(rule_cols).select(*gold.TRANSACTION_MONITORING.columns)


def explode_rule_hits(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Emit a row per triggered rule with ``alert_type`` and ``severity``. Requires ``amount`` and ``risk_score``."""
    return (
        df.filter(rules.triggers_any())
        .withColumn("alert_type", explode(rules.triggered()))
        .withColumn("severity", translate(col("alert_type"), SEVERITIES))
    )


def transaction_alerts(enriched: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one alert per transaction and triggered rule. The ID is a hash of both, so it is stable across reruns."""
    explanation = translate(col("alert_type"), rules.explanations())
    return explode_rule_hits(enriched, rules).select(
        md5(concat_ws("#", "transaction_id", "alert_type")).alias("alert_id"),
        "transaction_id",
        col("customer_from").alias("customer_id"),
        col("account_from").alias("account_id"),
        "alert_type",
        "severity",
        col("transaction_date").alias("alert_date"),
        concat_ws(" ", lit("Amount"), col("amount").cast("string"), explanation).alias(
            "description"
        ),
    )
