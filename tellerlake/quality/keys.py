"""Detect duplicate keys within a drop and orphaned foreign keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tellerlake.model.feeds import (
    ACCOUNT_CUSTOMER,
    ACCOUNTS,
    CUSTOMER_CUSTOMER,
    CUSTOMERS,
    TRANSACTIONS,
    Feed,
)
from tellerlake.operators.joins import union_all
from tellerlake.sources.feed_source import FeedSource

# Each master feed, with the feeds and columns that reference its key.
FOREIGN_KEYS = (
    (
        ACCOUNTS,
        (
            (TRANSACTIONS, ("account_from", "account_to")),
            (ACCOUNT_CUSTOMER, ("account_id",)),
        ),
    ),
    (
        CUSTOMERS,
        (
            (ACCOUNT_CUSTOMER, ("customer_id",)),
            (CUSTOMER_CUSTOMER, ("customer_id1", "customer_id2")),
        ),
    ),
)


def find_duplicate_keys(feed: Feed, drops: DataFrame) -> DataFrame:
    """Return the keys duplicated within a drop. A ``variant_count`` above 1 means that the rows conflict."""
    key1, key2 = [*map(col, feed.key), lit("")][:2]
    return (
        drops.groupBy(*feed.columns, "drop_date")
        .count()
        .groupBy(
            lit(feed.name).alias("feed"),
            "drop_date",
            key1.alias("key1"),
            key2.alias("key2"),
        )
        .agg(F.sum("count").alias("row_count"), count("*").alias("variant_count"))
        .filter(col("row_count") > 1)
    )


def _extract_foreign_keys(
    feed: Feed, drops: DataFrame, columns: Sequence[str]
) -> DataFrame:
    key_structs = [
        struct(lit(name).alias("column_name"), col(name).alias("missing_id"))
        for name in columns
    ]
    return drops.select(
        lit(feed.name).alias("feed"), inline(array(*key_structs)), "drop_date"
    ).dropna()


def find_orphan_keys(source: FeedSource) -> DataFrame:
    """Return the foreign keys whose master record is missing or arrived after the referencing row."""
    reports = []
    for master_feed, child_feeds in FOREIGN_KEYS:
        first_master_dates = (
            source.drops(master_feed)
            .groupBy(col(master_feed.key[0]).alias("missing_id"))
            .agg(F.min("drop_date").alias("first_master_date"))
        )
        references = union_all(
            [
                _extract_foreign_keys(feed, source.drops(feed), cols)
                for feed, cols in child_feeds
            ]
        )
        # Pre-aggregate by date so that a hot account contributes only one row per drop to the join.
        counts_per_drop = references.groupBy(*references.columns).count()
        reports.append(counts_per_drop.join(first_master_dates, "missing_id", "left"))
    return (
        union_all(reports)
        .filter(
            col("first_master_date").isNull()
            | (col("first_master_date") > col("drop_date"))
        )
        .groupBy("feed", "column_name", "missing_id")
        .agg(
            F.sum("count").alias("orphan_rows"),
            F.min("drop_date").alias("first_seen"),
            F.max("drop_date").alias("last_seen"),
            F.min("first_master_date").alias("first_master_date"),
        )
    )
