"""Point-in-time joins between facts and the dimension versions in effect on each fact's date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, explode, lit, when

from tellerlake.marts.parties import ownership_priority
from tellerlake.operators import scd2
from tellerlake.operators.joins import point_in_time_join

ACCOUNT_STATE_COLUMNS = ("account_type", "status", "balance")


def with_account_state(
    transactions: DataFrame, account_history: DataFrame, today: date
) -> DataFrame:
    """Enrich each transaction with the sender's account state as of the transaction date and a ``matched`` flag."""
    account_states = account_history.select(
        col("account_id").alias("account_from"),
        *ACCOUNT_STATE_COLUMNS,
        lit(True).alias("matched"),
        "rec_start",
        "rec_end"
    )
    facts = transactions.select(
        "transaction_id", "transaction_date", "account_from", "amount"
    )
    return point_in_time_join(
        facts, account_states, ["account_from"], "transaction_date", today
    ).fillna({"matched": False})


def build_ownership_history(link_history: DataFrame, today: date) -> DataFrame:
    """Build an SCD Type 2 history of account ownership, tracking ``customer_id`` per ``account_id``.

    Ownership can only change on a link version's start date or the day after its end date. Links with the same
    interval are pre-aggregated to the highest-priority owner, keeping the join small for accounts with many links.
    """
    owner_candidates = link_history.groupBy("account_id", "rec_start", "rec_end").agg(
        F.min(ownership_priority()).alias("claim")
    )
    day_after_end = when(col("rec_end") < scd2.OPEN_END_DATE, date_add("rec_end", 1))
    boundary_dates = owner_candidates.select(
        "account_id", explode(array("rec_start", day_after_end)).alias("day")
    ).dropna()
    owners = (
        point_in_time_join(
            boundary_dates.distinct(), owner_candidates, ["account_id"], "day", today
        )
        .groupBy("account_id", col("day").alias("rec_start"))
        .agg(F.min("claim")["customer_id"].alias("customer_id"))
    )
    scd2_spec = scd2.Scd2Spec(
        ("account_id",), ("customer_id",), scd2.ChangeDetection.VALUES
    )
    ownership_history = scd2.build_version_chain(owners, scd2_spec).filter(
        col("customer_id").isNotNull()
    )
    return ownership_history.select(
        "account_id", "customer_id", "rec_start", "rec_end", "is_active"
    )
