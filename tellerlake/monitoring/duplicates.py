"""Detection of duplicate payments booked under different IDs, within or across source systems."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, unix_seconds

from tellerlake.operators.joins import lookup_join, union_all

DUPLICATE_MATCH_COLUMNS = ("account_from", "account_to", "transaction_date", "amount")


def find_duplicate_payments(payments_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Return each payment with the same accounts, date and amount as an earlier one, along with the original.

    ``payments_by_source`` maps each source system to its current rows. The original is the earliest by timestamp,
    nulls last; ties are broken by source order, then by ID as a string. Groups are aggregated and joined back,
    so a payment with millions of duplicates needs neither a pairwise self-join nor a single partition.
    """
    epoch_seconds = unix_seconds("transaction_timestamp")

    def with_sort_key(priority: int, source: str) -> DataFrame:
        sort_fields = {
            "untimed": epoch_seconds.isNull(),
            "time": epoch_seconds,
            "rank": lit(priority),
            "source": lit(source),
        }
        df = payments_by_source[source].withColumns(
            {**sort_fields, "id": col("transaction_id").cast("string")}
        )
        return df.select(
            *DUPLICATE_MATCH_COLUMNS, struct(*sort_fields, "id").alias("booking")
        )

    payments = union_all(
        [
            with_sort_key(priority, source)
            for priority, source in enumerate(payments_by_source)
        ]
    ).dropna(subset=DUPLICATE_MATCH_COLUMNS)
    groups = payments.groupBy(*DUPLICATE_MATCH_COLUMNS).agg(
        F.min("booking").alias("original"), count("*").alias("group_size")
    )
    return (
        lookup_join(
            payments,
            groups.filter(col("group_size") > 1),
            DUPLICATE_MATCH_COLUMNS,
            "inner",
        )
        .filter(col("booking") != col("original"))
        .select(
            "booking.source",
            col("booking.id").alias("transaction_id"),
            *DUPLICATE_MATCH_COLUMNS,
            col("original.source").alias("original_source"),
            col("original.id").alias("original_id"),
            "group_size",
            (col("booking.time") - col("original.time")).alias("seconds_after"),
        )
    )
