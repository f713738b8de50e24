"""Account and customer reports. Inputs must be typed and deduplicated by key unless noted otherwise."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    trunc,
    when,
)

from tellerlake.functions.measures import (
    MONEY_TOTAL_TYPE,
    sum_money,
    zero_if_null,
    percentage,
)
from tellerlake.functions.parsing import MONEY_TYPE, year_month
from tellerlake.marts.gold_tables import RECENT_DAYS, filter_recent
from tellerlake.marts.parties import (
    resolve_account_owners,
    explode_by_account,
    customer_links,
    with_owner,
)
from tellerlake.model.codes import CLOSED
from tellerlake.model.rules import DEFAULT_RULES, Rules
from tellerlake.operators.ranking import top_n_per_key
from tellerlake.operators.series import running_total, trailing_totals


def account_ledger(transactions: DataFrame) -> DataFrame:
    """Post each transaction with a date and amount to both its accounts, adding a running net total per account."""
    amount = col("amount")
    direction = col("direction")
    signed_amount = (
        when(direction == "out", -amount)
        .when(direction == "in", amount)
        .otherwise(0)
        .cast(MONEY_TYPE)
    )
    postings = explode_by_account(
        transactions.dropna(subset=["transaction_date", "amount"])
    ).select(
        "account_id",
        "transaction_id",
        "transaction_date",
        "direction",
        "counterparty",
        signed_amount.alias("signed_amount"),
    )
    order_cols = ["transaction_date", "transaction_id"]
    return running_total(
        postings, "account_id", order_cols, "signed_amount", name="running_net"
    )


def rolling_account_volume(transactions: DataFrame) -> DataFrame:
    """For each account and day with outgoing activity, total that activity over the day and the preceding 30 days."""
    outgoing_txns = transactions.dropna(subset=["account_from", "transaction_date"])
    totals = trailing_totals(
        outgoing_txns,
        "account_from",
        "transaction_date",
        "amount",
        "account_to",
        days=RECENT_DAYS + 1,
    )
    return totals.toDF(
        "account_id",
        "transaction_date",
        "txn_count_30d",
        "volume_30d",
        "counterparties_30d",
    )


def top_counterparties(
    transactions: DataFrame, links: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each customer's ``top_n`` destination accounts by volume, with their share of the customer's outflow."""
    payments = transactions.filter((col("amount") > 0) & col("account_to").isNotNull())
    volumes = (
        with_owner(payments, links, "account_from", "customer_id", "inner")
        .groupBy("customer_id", "account_to")
        .agg(count("*").alias("txn_count"), F.sum("amount").alias("volume"))
    )
    totals = volumes.groupBy("customer_id").agg(sum_money("volume").alias("total"))
    return (
        top_n_per_key(
            volumes,
            ["customer_id"],
            [desc("volume"), "account_to"],
            top_n,
            rank="counterparty_rank",
        )
        .join(totals, "customer_id")
        .withColumn("share_pct", percentage(col("volume"), col("total")))
        .select(
            "customer_id",
            "counterparty_rank",
            "account_to",
            "txn_count",
            "volume",
            "share_pct",
        )
    )


def _with_first_occurrence_flags(
    cells: DataFrame, bits: dict[str, int], owner: str
) -> DataFrame:
    """Add ``first_<level>`` flags marking the first row per ``owner`` value in each group of a rollup level.

    Every subset of three dimensions is a prefix of one of their three rotations, so three sorts cover all levels.
    """
    dimensions = list(bits)
    for offset in range(len(dimensions)):
        order_cols = dimensions[offset:] + dimensions[:offset]
        window = Window.partitionBy(owner).orderBy(*order_cols)
        level = sum(bits.values())
        is_first = row_number().over(window) == 1
        flags = {f"first_{level}": is_first}
        for name in order_cols:
            level = level - bits[name]
            is_first = is_first | ~lag(name).over(window).eqNullSafe(col(name))
            flags[f"first_{level}"] = is_first
        cells = cells.withColumns(flags)
    return cells


def volume_cube(transactions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate volume by month, type and channel, with all subtotals.

    ``rollup_level`` is a bitmask of the rolled-up dimensions.

    Counting distinct senders with ``cube`` would expand the input eightfold. Instead, each sender is counted only
    in its first cell within each subtotal. These counts are additive, so only aggregated cells are expanded.
    """
    bits = {"month": 4, "transaction_type": 2, "channel": 1}
    rollup_level = col("rollup_level")
    levels = range(sum(bits.values()) + 1)
    dimensions = [
        when(rollup_level.bitwiseAND(bit) == 0, col(name)).alias(name)
        for name, bit in bits.items()
    ]
    has_sender = col("account_from").isNotNull()
    sender_counts = array(
        *[count_if(has_sender & col(f"first_{level}")) for level in levels]
    )
    return (
        transactions.withColumn("month", trunc("transaction_date", "month"))
        .groupBy(*bits, "account_from")
        .agg(
            count("*").alias("n"),
            F.sum("amount").alias("amount"),
            count_if(rules.is_high_value()).alias("high"),
        )
        .transform(_with_first_occurrence_flags, bits, "account_from")
        .groupBy(*bits)
        .agg(
            *[F.sum(name).alias(name) for name in ("n", "amount", "high")],
            sender_counts.alias("senders"),
        )
        .select("*", posexplode("senders").alias("rollup_level", "new_senders"))
        .groupBy(rollup_level, *dimensions)
        .agg(
            F.sum("n").alias("txn_count"),
            sum_money("amount").alias("total_amount"),
            F.sum("high").alias("high_value_count"),
            F.sum("new_senders").alias("sender_count"),
        )
        .select(
            "rollup_level",
            year_month(col("month")).alias("year_month"),
            "transaction_type",
            "channel",
            "txn_count",
            "total_amount",
            "high_value_count",
            "sender_count",
        )
    )


def customer_overview(
    customers: DataFrame,
    accounts: DataFrame,
    links: DataFrame,
    relations: DataFrame,
    transactions: DataFrame,
    today: date,
) -> DataFrame:
    """Return one row per customer with accounts, balances, relationships, and recent inflows and outflows.

    Every input is reduced to one row per account or customer before joining. ``relations`` may contain duplicates.
    """
    amount = col("amount")
    direction = col("direction")
    account_flows = (
        explode_by_account(filter_recent(transactions, today))
        .groupBy("account_id")
        .agg(
            F.sum(when(direction != "in", amount)).alias("sent"),
            F.sum(when(direction != "out", amount)).alias("received"),
        )
    )
    owned_account_totals = (
        resolve_account_owners(links)
        .join(accounts.select("account_id", "balance"), "account_id", "left")
        .join(account_flows, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("owned"),
            *[F.sum(name).alias(name) for name in ("balance", "sent", "received")],
        )
    )
    linked_account_counts = links.groupBy("customer_id").agg(count("*").alias("linked"))
    related_customer_counts = (
        customer_links(relations)
        .groupBy("customer_id")
        .agg(count("*").alias("related"))
    )
    return (
        customers.join(linked_account_counts, "customer_id", "left")
        .join(owned_account_totals, "customer_id", "left")
        .join(related_customer_counts, "customer_id", "left")
        .select(
            "customer_id",
            "full_name",
            "risk_score",
            zero_if_null("linked").alias("linked_accounts"),
            zero_if_null("owned").alias("owned_accounts"),
            zero_if_null("balance").cast(MONEY_TOTAL_TYPE).alias("owned_balance"),
            zero_if_null("related").alias("related_customers"),
            zero_if_null("sent").cast(MONEY_TOTAL_TYPE).alias("sent_30d"),
            zero_if_null("received").cast(MONEY_TOTAL_TYPE).alias("received_30d"),
        )
    )


def count_category_migrations(
    old_profile: DataFrame, new_profile: DataFrame
) -> DataFrame:
    """Count customers by old and new risk category, using 'Absent' for customers missing from a profile."""
    old_categories = old_profile.select(
        "customer_id", col("risk_category").alias("old_category")
    )
    new_categories = new_profile.select(
        "customer_id", col("risk_category").alias("new_category")
    )
    return (
        old_categories.join(new_categories, "customer_id", "full")
        .fillna("Absent")
        .groupBy("old_category", "new_category")
        .agg(count("*").alias("customer_count"))
    )


def daily_balance_totals(
    account_history: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the count and total balance of non-closed accounts by type and currency for each day in a range.

    Each version emits a positive delta on its first day and a negative delta after its last. Only the running
    totals are expanded to daily rows, so cost scales with the number of versions rather than accounts times days.
    """
    group_cols = ("account_type", "currency")
    eligible_versions = account_history.filter(
        ~col("status").eqNullSafe(CLOSED)
        & (col("rec_start") <= end_date)
        & (col("rec_end") >= start_date)
    )

    def build_delta(day: Column, count_delta: int, balance_delta: Column) -> Column:
        return struct(
            day.alias("day"),
            lit(count_delta).alias("accounts"),
            balance_delta.alias("balance"),
        )

    start_delta = build_delta(greatest("rec_start", lit(start_date)), 1, col("balance"))
    end_delta = build_delta(
        date_add(least("rec_end", lit(end_date)), 1), -1, -col("balance")
    )
    window = Window.partitionBy(*group_cols).orderBy("day")
    running_totals = (
        eligible_versions.select(*group_cols, inline(array(start_delta, end_delta)))
        .groupBy(*group_cols, "day")
        .agg(F.sum("accounts").alias("accounts"), sum_money("balance").alias("balance"))
        .select(
            *group_cols,
            "day",
            date_sub(lead("day").over(window), 1).alias("until"),
            F.sum("accounts").over(window).alias("account_count"),
            F.sum("balance").over(window).cast(MONEY_TOTAL_TYPE).alias("total_balance"),
        )
    )
    balance_date = explode(sequence("day", "until")).alias("balance_date")
    return running_totals.filter(col("account_count") > 0).select(
        balance_date, *group_cols, "account_count", "total_balance"
    )
