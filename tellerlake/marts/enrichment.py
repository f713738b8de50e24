"""Build the enriched transactions that all gold tables use as input."""

from pyspark.sql import DataFrame

from tellerlake.marts.parties import senders, with_owner
from tellerlake.model.rules import DEFAULT_RULES, Rules
from tellerlake.operators.joins import lookup_join

TRANSACTION_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "account_from",
    "account_to",
    "amount",
    "transaction_type",
)
PARTY_COLUMNS = ("customer_from", "customer_to", "risk_score")


def enrich_transactions(
    transactions: DataFrame,
    links: DataFrame,
    customers: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Enrich each transaction with the owners of both accounts, the sender's risk score and the suspicious flag.

    Inputs must have one row per key, like the active records in silver. No transaction is dropped or duplicated.
    """
    # The sender lookup adds more columns than the receiver lookup, so join it last to reduce shuffle size.
    with_receiver = with_owner(transactions, links, "account_to", "customer_to")
    return flag_suspicious(
        lookup_join(with_receiver, senders(links, customers), ["account_from"]), rules
    )


def flag_suspicious(
    with_parties: DataFrame, rules: Rules, *extra_columns: str
) -> DataFrame:
    """Select the transaction and party columns used by gold tables, plus ``is_suspicious`` and ``extra_columns``."""
    return with_parties.select(
        *TRANSACTION_COLUMNS,
        *PARTY_COLUMNS,
        rules.is_suspicious().alias("is_suspicious"),
        *extra_columns
    )
