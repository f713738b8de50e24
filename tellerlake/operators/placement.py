"""Partitioning helpers that measure data distribution on a few columns and shuffle full rows only when needed."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tellerlake.session import INITIAL_PARTITIONS_SETTING

# Rows are counted per hash slot, which caps the data collected to the driver regardless of key cardinality.
NUM_HASH_SLOTS = 1024
# A slot with this many rows cannot overload a task, however small the other slots are.
SKEW_ROW_THRESHOLD = 100
# Approximate number of full rows that one task can comfortably sort.
ROWS_PER_TASK = 1_500_000
# Number of rows that one task can comfortably aggregate, allowing for the four hash tables of a distinct count.
ROWS_PER_GROUPING = 250_000


def _measure_skew(df: DataFrame, key: Sequence[str]) -> tuple[int, Column | None]:
    """Return the row count and a predicate for skewed slots (over twice the mean size), or None if there are none."""
    slot = pmod(xxhash64(*key), lit(NUM_HASH_SLOTS))
    slot_sizes = dict(df.groupBy(slot).count().collect())
    row_count = sum(slot_sizes.values())
    skewed_slots = [
        slot_id
        for slot_id, size in slot_sizes.items()
        if size > 2 * row_count / NUM_HASH_SLOTS + SKEW_ROW_THRESHOLD
    ]
    return row_count, slot.isin(skewed_slots) if skewed_slots else None


def repartition_by_key(df: DataFrame, key: Sequence[str], row_count: int) -> DataFrame:
    """Hash-partition by ``key`` into enough partitions to sort up to ``row_count`` total rows efficiently.

    AQE preserves an explicit partition count, whereas it otherwise coalesces partitions by compressed size.
    """
    return df.repartition(_estimate_partition_count(df, row_count), *key)


def repartition_by_range(
    df: DataFrame, order: Sequence[str], row_count: int
) -> DataFrame:
    """Range-partition by ``order`` into enough partitions to sort up to ``row_count`` total rows efficiently."""
    return df.repartitionByRange(_estimate_partition_count(df, row_count), *order)


def _estimate_partition_count(df: DataFrame, row_count: int) -> int:
    spark = df.sparkSession
    min_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(INITIAL_PARTITIONS_SETTING, None) or 1),
    )
    return max(min_partitions, math.ceil(row_count / ROWS_PER_GROUPING))


def deduplicate_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Remove exact duplicate rows for hot keys. Duplicates of other keys may remain.

    Only rows whose ``key`` hashes to a slot with over twice the mean row count are shuffled.
    """
    return _deduplicate_skewed_rows(df, _measure_skew(df, key)[1])


def deduplicate_hot_keys_and_repartition(
    df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Combine ``deduplicate_hot_keys`` and ``repartition_by_key``.

    Without the repartition, picking a key's first row makes Spark sort each file split, however large, pre-shuffle.
    """
    row_count, is_skewed = _measure_skew(df, key)
    return repartition_by_key(_deduplicate_skewed_rows(df, is_skewed), key, row_count)


def _deduplicate_skewed_rows(df: DataFrame, is_skewed: Column | None) -> DataFrame:
    return (
        df
        if is_skewed is None
        else df.filter(~is_skewed).union(df.filter(is_skewed).distinct())
    )


def split_for_aggregation(
    df: DataFrame,
    key: Sequence[str],
    repartition_fn: Callable[..., DataFrame] = DataFrame.repartition,
) -> list[DataFrame]:
    """Split ``df`` into DataFrames with disjoint keys, each to be grouped by ``key`` or a superset of it.

    A distinct count shuffles all partial aggregates twice, which costs more than shuffling the rows unless a key
    has many. Non-skewed keys are therefore repartitioned first and shuffled once, while hot keys stay distributed
    in a separate DataFrame. ``repartition_fn`` receives the non-skewed rows, a partition count and the key columns.
    """
    row_count, is_skewed = _measure_skew(df, key)
    num_partitions = _estimate_partition_count(df, row_count)
    if is_skewed is None:
        return [repartition_fn(df, num_partitions, *key)]
    return [
        repartition_fn(df.filter(~is_skewed), num_partitions, *key),
        df.filter(is_skewed),
    ]


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance ``df`` so that a write partitioned by ``partition_col`` runs in parallel and produces few files.

    Each task sorts its rows and writes one file per partition value it holds. The shuffle is skipped if the
    data is already well distributed.
    """
    file_row_counts = (
        df.withColumn("_task", spark_partition_id())
        .groupBy("_task", partition_col)
        .count()
    )
    with_task_totals = file_row_counts.withColumn(
        "_held", F.sum("count").over(Window.partitionBy("_task"))
    )
    agg_exprs = (
        count("*"),
        count_distinct(partition_col),
        count_distinct("_task"),
        F.max("_held"),
    )
    num_files, num_values, num_tasks, max_task_rows = with_task_totals.agg(
        *agg_exprs
    ).first()
    is_balanced = (
        num_tasks > 1
        and max_task_rows <= ROWS_PER_TASK
        and num_files <= 2 * (num_values + num_tasks)
    )
    return df if is_balanced else df.hint("rebalance", partition_col)
