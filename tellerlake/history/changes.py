"""Change detection between consecutive records for each key. All functions take a feed's raw batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lag, lit, struct

from tellerlake.functions.hashing import strict_row_hash
from tellerlake.model.feeds import Feed
from tellerlake.operators import scd2


def count_changes(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Count the new, changed, unchanged and missing (previously seen but absent) keys in each batch.

    The missing count is the cumulative key count minus the batch's key count, which avoids comparing each batch
    against the full history.
    """
    previous_hash = lag("hash_diff").over(
        Window.partitionBy(*feed.key).orderBy("drop_date")
    )
    cumulative_key_count = F.sum("new_keys").over(
        Window.partitionBy("feed").orderBy("drop_date")
    )
    return (
        feed.staged(raw_df, col("drop_date"))
        .groupBy(*feed.key, "drop_date")
        .agg(F.max("hash_diff").alias("hash_diff"))
        .withColumn("is_changed", col("hash_diff") != previous_hash)
        .groupBy(lit(feed.name).alias("feed"), "drop_date")
        .agg(
            count_if(col("is_changed").isNull()).alias("new_keys"),
            count_if("is_changed").alias("changed_keys"),
            count_if(~col("is_changed")).alias("unchanged_keys"),
            count("*").alias("delivered_keys"),
        )
        .withColumn("missing_keys", cumulative_key_count - col("delivered_keys"))
        .drop("delivered_keys")
    )


def _get_changed_records(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return records whose tracked columns differ from the key's prior record, which is attached as ``previous``."""
    tracked_cols = feed.versioning.tracked
    previous_record = lag(struct("drop_date", "hash_diff", *tracked_cols)).over(
        scd2.version_window(feed.key)
    )
    is_changed = struct(*tracked_cols) != struct(*_previous_columns(tracked_cols))
    deduplicated_df = scd2.deduplicate_per_drop(
        feed.staged(feed.gathered(raw_df), col("drop_date")), feed.versioning
    )
    return deduplicated_df.withColumn("previous", previous_record).filter(
        col("previous").isNotNull() & is_changed
    )


def _previous_columns(columns: Sequence[str]) -> list[str]:
    return [f"previous.{name}" for name in columns]


def find_hash_collisions(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Find changed records with the same hash as the prior record, and add the strict hashes that distinguish them."""
    tracked_cols = feed.versioning.tracked
    return (
        _get_changed_records(feed, raw_df)
        .filter(col("hash_diff") == col("previous.hash_diff"))
        .select(
            *feed.key,
            "drop_date",
            col("previous.drop_date").alias("previous_drop_date"),
            "hash_diff",
            strict_row_hash(tracked_cols).alias("strict_hash"),
            strict_row_hash(_previous_columns(tracked_cols)).alias(
                "previous_strict_hash"
            ),
        )
    )


def get_attribute_changes(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return one row per key, date and changed tracked column, with the old and new values as strings."""
    tracked_cols = feed.versioning.tracked
    comparisons = [
        struct(
            lit(name).alias("column_name"),
            col(f"previous.{name}").cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in tracked_cols
    ]
    return (
        _get_changed_records(feed, raw_df)
        .select(
            *feed.key, col("drop_date").alias("changed_on"), inline(array(*comparisons))
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )
