"""Bronze to staging to silver: maintain each feed's SCD2 history.

``feeds`` defaults to all warehouse feeds, and ``source`` defaults to the bronze drops that have not been blocked by a
data quality check.
"""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tellerlake.concurrency import run_concurrently
from tellerlake.functions.hashing import row_hash
from tellerlake.model.dates import ONE_DAY
from tellerlake.model.feeds import Feed
from tellerlake.operators.bitmap import KeyBitmap
from tellerlake.operators.constraints import require_unique
from tellerlake.operators.placement import repartition_by_key
from tellerlake.plans.checks import AcceptedDrops
from tellerlake.scratch import materialize
from tellerlake.sources import buckets
from tellerlake.sources.feed_source import DropSource
from tellerlake.sources.logs import BRONZE, SILVER, RunStep
from tellerlake.sources.warehouse import Warehouse


def stage_feed(
    warehouse: Warehouse, feed: Feed, df: DataFrame, run_date: date
) -> DataFrame:
    """Overwrite the feed's staging table with ``df``, hashed and valid from ``run_date``, and read it back.

    The daily merge stages one drop. Pass all bronze drops for a full reload.
    """
    staging = warehouse.staging(feed)
    staging.replace(feed.staged(df, valid_from=lit(run_date)))
    return staging.read()


def merge_drop(
    warehouse: Warehouse,
    feed: Feed,
    drop_df: DataFrame,
    run_id: str,
    run_date: date,
    unique_keys: bool = False,
) -> None:
    """Stage a daily drop and merge it into the feed's history.

    Rerunning the latest date rolls back its previous merge first, so merging the same drop is idempotent and a
    corrected drop fully replaces the faulty one.

    Raises:
        LateDrop: A later date has already been merged.
        DuplicateKeyError: ``unique_keys`` is set and the drop contains duplicate keys.
    """
    with warehouse.run_log.logged(
        RunStep(run_id, SILVER, feed.name, run_date)
    ) as outcome:
        if unique_keys:
            require_unique(drop_df, feed.key, f"the {run_date} drop of {feed.name}")
        staged = stage_feed(warehouse, feed, drop_df, run_date)
        merge_result = warehouse.silver(feed).merge(feed.for_silver(staged), run_date)
        outcome.inserted, outcome.updated = merge_result.inserted, merge_result.expired


def rebuild_history(
    warehouse: Warehouse, feed: Feed, drops: DataFrame, run_id: str, through: date
) -> None:
    """Rebuild the feed's history in a single pass over all ``drops`` dated on or before ``through``."""
    with warehouse.run_log.logged(
        RunStep(run_id, SILVER, feed.name, through)
    ) as outcome:
        outcome.inserted = _rebuild(
            warehouse, feed, drops.filter(col("drop_date") <= through), through
        )


def _rebuild(warehouse: Warehouse, feed: Feed, drops: DataFrame, through: date) -> int:
    num_buckets = buckets.initial_bucket_count(drops)
    return warehouse.silver(feed).rebuild(
        feed.history(drops, num_buckets), through, num_buckets
    )


def rebuild_silver(
    warehouse: Warehouse,
    run_id: str,
    through: date,
    feeds: Sequence[Feed] = (),
    source: DropSource | None = None,
) -> None:
    """Run ``rebuild_history`` for all feeds concurrently."""
    feeds, get_drops = (
        feeds or warehouse.feeds(),
        (source or AcceptedDrops(warehouse)).drops,
    )
    steps = {
        feed.name: partial(
            rebuild_history, warehouse, feed, get_drops(feed), run_id, through
        )
        for feed in feeds
    }
    run_concurrently(warehouse.spark, steps)


def backfill_late_drop(
    warehouse: Warehouse, feed: Feed, drops: DataFrame, run_id: str, *late_dates: date
) -> None:
    """Backfill new or corrected drops for ``late_dates`` into a history that is already merged past those dates.

    The history does not retain unchanged records, but a late drop can turn them into changes. The affected keys are
    therefore replayed from all their ``drops``, while all other keys stay in their buckets. Each date gets a run log
    entry, and the combined counts are recorded on the last one.
    """
    silver = warehouse.silver(feed)
    with ExitStack() as stack:
        for late_date in late_dates:
            outcome = stack.enter_context(
                warehouse.run_log.logged(RunStep(run_id, SILVER, feed.name, late_date))
            )
        existing = silver.read()
        through = max(silver.merged_through(), *late_dates)
        drops = drops.filter(col("drop_date") <= through)
        if feed.close_missing_on:
            # A full snapshot also affects the keys missing from it, so rebuild the whole history.
            _rebuild(warehouse, feed, drops, through)
            replayed, replaced = silver.read(), existing
        else:
            key_hash = row_hash(feed.key)
            delivered_keys = drops.filter(col("drop_date").isin(*late_dates)).select(
                key_hash.alias("hash_pk")
            )
            merged_keys = existing.filter(col("rec_start").isin(*late_dates)).select(
                "hash_pk"
            )
            affected_keys = materialize(delivered_keys.union(merged_keys).distinct())
            candidates = feed.history(
                KeyBitmap(affected_keys).candidates(drops, key_hash),
                buckets.initial_bucket_count(drops),
            )
            # An inner join reuses the replay's bucketing. For a semi-join, Spark would add a shuffle before the replay.
            replayed = materialize(
                candidates.join(affected_keys.hint("merge"), "hash_pk")
            )
            replaced = silver.replace_keys(affected_keys, replayed, through)
        effect_counts = dict(
            with_change_effects(replayed, replaced, feed.key)
            .groupBy("effect")
            .count()
            .collect()
        )
        outcome.inserted, outcome.updated = effect_counts.get(
            "added", 0
        ), effect_counts.get("adjusted", 0)


def merge_late_drops(
    warehouse: Warehouse, run_id: str, late_dates: Mapping[str, Sequence[date]]
) -> None:
    """Concurrently merge the given feeds' late drops, dated on or before each feed's last merged date."""
    source = AcceptedDrops(warehouse)

    def merge_feed(feed: Feed) -> None:
        last_merged = warehouse.silver(feed).merged_through()
        if list(late_dates[feed.name]) == [last_merged]:
            merge_drop(
                warehouse,
                feed,
                source.drops(feed, last_merged, last_merged),
                run_id,
                last_merged,
            )
        else:
            backfill_late_drop(
                warehouse, feed, source.drops(feed), run_id, *late_dates[feed.name]
            )

    run_concurrently(
        warehouse.spark,
        {
            feed.name: partial(merge_feed, feed)
            for feed in warehouse.feeds()
            if feed.name in late_dates
        },
    )


def with_change_effects(
    history: DataFrame, previous: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add an ``effect`` column comparing each version to ``previous``: 'added', 'adjusted' (new end date) or 'kept'."""
    previous_end = col("_earlier_end")
    effect = when(previous_end.isNull(), "added").when(
        previous_end != col("rec_end"), "adjusted"
    )
    end_dates = previous.select(*key, "rec_start", col("rec_end").alias("_earlier_end"))
    combined = history.withColumn("_is_later", lit(True)).unionByName(
        end_dates, allowMissingColumns=True
    )
    version_window = Window.partitionBy(*key, "rec_start")
    compared = repartition_by_key(combined, key, combined.count()).withColumn(
        "_earlier_end", F.max(previous_end).over(version_window)
    )
    return (
        compared.filter("_is_later")
        .withColumn("effect", effect.otherwise("kept"))
        .drop("_is_later", "_earlier_end")
    )


def merge_feeds(
    warehouse: Warehouse,
    run_id: str,
    run_date: date,
    feeds: Sequence[Feed] = (),
    *,
    source: DropSource | None = None,
    backfill: bool = False,
    unique_keys: bool = False,
) -> None:
    """Merge each feed's drop for ``run_date`` concurrently, without advancing the watermark.

    Args:
        backfill: Whether to backfill a run date before a table's last merged date instead of rejecting it.
        unique_keys: Whether to fail on duplicate keys in a drop instead of deduplicating them.

    Raises:
        RunFailed: Some tables failed. The others were merged.
    """
    feeds, source = feeds or warehouse.feeds(), source or AcceptedDrops(warehouse)

    def merge_feed(feed: Feed) -> None:
        if backfill and run_date < warehouse.silver(feed).merged_through():
            backfill_late_drop(warehouse, feed, source.drops(feed), run_id, run_date)
        else:
            merge_drop(
                warehouse,
                feed,
                source.drops(feed, run_date, run_date),
                run_id,
                run_date,
                unique_keys,
            )

    run_concurrently(
        warehouse.spark, {feed.name: partial(merge_feed, feed) for feed in feeds}
    )


def run_silver(
    warehouse: Warehouse,
    run_id: str,
    run_date: date,
    feeds: Sequence[Feed] = (),
    source: DropSource | None = None,
) -> None:
    """Merge the feeds still pending for ``run_date``, then advance the silver watermark.

    A feed is skipped if the run log marks it as merged and its history has not since been rebuilt to an earlier date.

    Raises:
        RunFailed: Some tables failed. The others were merged, and the watermark was not advanced.
    """
    feeds = feeds or warehouse.feeds()
    merged = warehouse.run_log.merged_tables(run_date, [feed.name for feed in feeds])
    pending = [
        feed
        for feed in feeds
        if feed.name not in merged or warehouse.silver(feed).merged_through() < run_date
    ]
    if pending:
        merge_feeds(warehouse, run_id, run_date, pending, source=source)
    warehouse.control.advance(SILVER, run_date)


def merge_next_day(
    warehouse: Warehouse,
    run_id: str,
    through: date,
    feeds: Sequence[Feed] = (),
    source: DropSource | None = None,
) -> date | None:
    """Merge the date at the silver watermark and return it, or return None if nothing is pending up to ``through``."""
    run_date = warehouse.control.watermark(SILVER)
    if run_date is None or run_date > through:
        return None
    run_silver(warehouse, run_id, run_date, feeds, source)
    return run_date


def catch_up(
    warehouse: Warehouse, run_id: str, feeds: Sequence[Feed] = ()
) -> list[date]:
    """Sequentially merge all dates completed in bronze but not in silver, and return those dates."""
    bronze_watermark = warehouse.control.watermark(BRONZE)
    merged_dates = []
    while bronze_watermark and (
        run_date := merge_next_day(warehouse, run_id, bronze_watermark - ONE_DAY, feeds)
    ):
        merged_dates.append(run_date)
    return merged_dates
