"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    struct,
    substring,
    to_json,
    transform,
    unhex,
)

from tellerlake.operators.joins import lookup_join
from tellerlake.operators.ranking import top_n_per_key
from tellerlake.scratch import materialize, materialize_with_metrics

# Keys are at most a few dozen bytes each, so this limits a broadcast to tens of megabytes in memory.
MAX_BROADCAST_KEYS = 500_000


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a temporary column name that is not equal to, or a substring of, any column name in ``rows``."""
    while any(candidate in name.lower() for name in rows.columns):
        candidate += "_"
    return candidate


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once per row even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def digest(text: Column | str) -> Column:
    """Return a 16-byte hash of ``text`` for use as a join key. Null is treated as an empty string."""
    return unhex(substring(sha2(coalesce(text, lit("")), 256), 1, 32))


def identity() -> Column:
    """Return a 16-byte hash of the row's ``doc_id`` and ``text``."""
    return digest(
        concat_ws(":", coalesce(col("doc_id").cast("string"), lit("")), "text")
    )


def numbered(rows: DataFrame) -> DataFrame:
    """Materialize the rows with a unique ``row`` id to distinguish rows with duplicate or null ids."""
    return materialize(rows.withColumn("row", monotonically_increasing_id()))


def filter_by_keys(
    documents: DataFrame, key: Column, keys: DataFrame, keep: bool
) -> DataFrame:
    """Semi-join (if ``keep``) or anti-join the documents on ``key`` against the single narrow column of ``keys``.

    Up to ``MAX_BROADCAST_KEYS`` distinct keys are broadcast to avoid shuffling text; larger sets use a shuffle join.
    """
    key_col = unique_column_name(documents, "_key")
    distinct_keys, metrics = materialize_with_metrics(keys.toDF(key_col).distinct())
    lookup = (
        broadcast(distinct_keys)
        if metrics["rows"] <= MAX_BROADCAST_KEYS
        else distinct_keys
    )
    return lookup_join(
        documents.withColumn(key_col, key),
        lookup,
        [key_col],
        "left_semi" if keep else "left_anti",
    ).drop(key_col)


def deduplicate_and_exclude(
    documents: DataFrame, duplicate_keys: DataFrame, unwanted: DataFrame | None = None
) -> DataFrame:
    """Deduplicate documents whose identity hash is in ``duplicate_keys``, and drop those in ``unwanted``.

    Only duplicate rows are compared. If they differ in other columns, the row whose JSON sorts first is kept.
    """
    excluded_keys = (
        duplicate_keys if unwanted is None else duplicate_keys.union(unwanted)
    )
    passthrough = filter_by_keys(documents, identity(), excluded_keys, keep=False)
    key_col = unique_column_name(documents, "_identity")
    rank_col = unique_column_name(documents, "_rank")
    duplicates = filter_by_keys(
        documents, identity(), duplicate_keys, keep=True
    ).withColumn(key_col, identity())
    return passthrough.union(
        top_n_per_key(duplicates, [key_col], [to_json(struct("*"))], 1, rank_col).drop(
            key_col, rank_col
        )
    )


def with_exclusive_prefix_sum(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the sum of the integer ``value`` over the preceding rows in each group.

    ``order_by`` must have no ties. Rows are range-partitioned, so even a very large group is spread across tasks.
    Null is treated as a regular group key, and an empty ``group_by`` puts all rows in one group.
    """
    # Materialize because range bounds are sampled: recomputation could move rows between partitions.
    partitioned = materialize(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    preceding_partitions = (
        Window.partitionBy(*group_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_offsets = (
        partitioned.groupBy(*group_by, "_range")
        .agg(F.sum(value).alias("_subtotal"))
        .select(
            *group_by,
            "_range",
            F.sum("_subtotal").over(preceding_partitions).alias("_carried"),
        )
        .filter(col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(*group_by, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = partitioned.withColumn(
        "_within", F.sum(value).over(running_window) - value
    )
    # Only a partition's first group can appear in earlier partitions, so at most one offset each is broadcast.
    joined = lookup_join(
        local_sums,
        broadcast(partition_offsets),
        [*group_by, "_range"],
        nulls_match=True,
    )
    return joined.select(
        *rows.columns, (col("_within") + coalesce("_carried", lit(0))).alias(name)
    )
