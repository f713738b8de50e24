"""Resolve account owners, transaction parties and customer relationships."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    unix_seconds,
    when,
)

from tellerlake.model.codes import ACCOUNT_ROLES
from tellerlake.operators.joins import lookup_join


def ownership_priority() -> Column:
    """Return the ascending sort key for choosing an account's owner: role priority, then ``customer_id``."""
    ranks = [
        when(col("relationship_type") == role, rank)
        for rank, role in enumerate(ACCOUNT_ROLES)
    ]
    return struct(
        coalesce(*ranks, lit(len(ranks))).alias("rank"),
        "customer_id",
        "relationship_type",
    )


def resolve_account_owners(links: DataFrame) -> DataFrame:
    """Select exactly one owner per linked account, so downstream joins cannot fan out and inflate sums."""
    return (
        links.groupBy("account_id")
        .agg(F.min(ownership_priority()).alias("owner"), count("*").alias("link_count"))
        .select(
            "account_id", "owner.customer_id", "owner.relationship_type", "link_count"
        )
    )


def with_owner(
    df: DataFrame, links: DataFrame, account_col: str, owner_col: str, how: str = "left"
) -> DataFrame:
    """Add ``owner_col`` with the ID of the customer who owns the account in ``account_col``."""
    return lookup_join(
        df,
        resolve_account_owners(links)
        .select("account_id", "customer_id")
        .toDF(account_col, owner_col),
        [account_col],
        how,
    )


def senders(links: DataFrame, customers: DataFrame) -> DataFrame:
    """For each linked ``account_from``: its owner ``customer_from`` and, if known, their ``risk_score``."""
    scored_owners = lookup_join(
        resolve_account_owners(links),
        customers.select("customer_id", "risk_score"),
        ["customer_id"],
    )
    return scored_owners.select("account_id", "customer_id", "risk_score").toDF(
        "account_from", "customer_from", "risk_score"
    )


def customer_links(relations: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return distinct ``(customer_id, related_id, *keep)`` rows in both directions, excluding self-links."""
    left_id = col("customer_id1")
    right_id = col("customer_id2")
    bidirectional_links = array(
        struct(left_id.alias("customer_id"), right_id.alias("related_id")),
        struct(right_id.alias("customer_id"), left_id.alias("related_id")),
    )
    return (
        relations.filter(left_id != right_id)
        .select(inline(bidirectional_links), *keep)
        .distinct()
    )


def explode_by_account(transactions: DataFrame) -> DataFrame:
    """Explode each transaction into one row per account, adding ``account_id``, ``counterparty`` and ``direction``.

    The direction is 'out', 'in' or 'self' (same sending and receiving account). This allows an equi-join on
    ``account_id`` instead of a join on "sender or receiver", which Spark could only run as a nested loop join.
    """
    sender = col("account_from")
    receiver = col("account_to")
    is_self_transfer = sender.eqNullSafe(receiver)

    def build_leg(account: Column, counterparty: Column, direction: Column) -> Column:
        return struct(
            account.alias("account_id"),
            counterparty.alias("counterparty"),
            direction.alias("direction"),
        )

    outgoing_leg = build_leg(
        sender, receiver, when(is_self_transfer, "self").otherwise("out")
    )
    incoming_leg = build_leg(when(~is_self_transfer, receiver), sender, lit("in"))
    return transactions.select("*", inline(array(outgoing_leg, incoming_leg))).filter(
        col("account_id").isNotNull()
    )


def filter_transfers(transactions: DataFrame) -> DataFrame:
    """Return transactions with a positive amount between two different accounts."""
    return transactions.filter(
        (col("amount") > 0) & (col("account_from") != col("account_to"))
    )


def build_transfer_edges(transactions: DataFrame) -> DataFrame:
    """Convert transfers with a valid timestamp to edges from ``src`` to ``dst``, with ``time`` in epoch seconds."""
    return (
        filter_transfers(transactions)
        .select(
            "transaction_id",
            col("account_from").alias("src"),
            col("account_to").alias("dst"),
            unix_seconds("transaction_timestamp").alias("time"),
            "amount",
        )
        .filter(col("time").isNotNull())
    )
