"""Running totals, trailing windows and percentiles that avoid shuffling all of a key's raw rows to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    inline,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tellerlake.functions.measures import MONEY_TOTAL_TYPE, sum_money, zero_if_null
from tellerlake.scratch import materialize


def cumulative_sum(value: Column | str, window: WindowSpec, offset: int = 0) -> Column:
    """Sum ``value`` up to the current row's numeric ordering value plus ``offset``, returning 0 for an empty frame."""
    return zero_if_null(
        F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, offset))
    )


def sum_following(value: Column | str, window: WindowSpec, length: int) -> Column:
    """Sum ``value`` over rows whose ordering value is strictly greater than the current row's, by at most ``length``.

    Subtracts two cumulative sums, as Spark updates a growing frame incrementally but recomputes a sliding one per row.
    """
    return cumulative_sum(value, window, length) - cumulative_sum(value, window)


def period_index(length: int) -> Column:
    """Return the index of the period of size ``length`` that contains the row's ``time``."""
    return floor(col("time") / length)


def explode_start_periods(length: int) -> Column:
    """Explode a row into its current and previous period, where a pattern of ``length`` containing it could start."""
    return explode(array(period_index(length), period_index(length) - 1))


def running_total(
    df: DataFrame, key: str, order: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add the column ``name`` with the running total of ``value_col`` per non-null ``key``, sorted by ``order``.

    Rows are range-partitioned by key and order into evenly sized blocks, so a hot key spans many blocks. Each
    block is summed independently, then offset by the key's total from preceding blocks.
    """
    # Materialize the blocks: range bounds are sampled, so recomputing them could move rows between blocks.
    blocks = materialize(
        df.repartitionByRange(key, *order).withColumn("_block", spark_partition_id())
    )
    preceding_blocks = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        blocks.groupBy(key, "_block")
        .agg(F.sum(value_col).alias("_subtotal"))
        .select(
            key,
            "_block",
            F.sum("_subtotal")
            .over(preceding_blocks)
            .cast(MONEY_TOTAL_TYPE)
            .alias("_carried"),
        )
        .filter(col("_carried").isNotNull())
    )
    block_window = (
        Window.partitionBy(key, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Safe to broadcast: only a block's first key can have preceding blocks, so each partition has at most one offset.
    return (
        blocks.join(broadcast(block_offsets), [key, "_block"], "left")
        .withColumn(
            name,
            (
                zero_if_null("_carried")
                + zero_if_null(F.sum(value_col).over(block_window))
            ).cast(MONEY_TOTAL_TYPE),
        )
        .select(*df.columns, name)
    )


def trailing_totals(
    df: DataFrame, key: str, date_col: str, amount_col: str, partner_col: str, days: int
) -> DataFrame:
    """Return ``row_count``, ``total`` and distinct ``partners`` over the last ``days`` for each key and date in ``df``.

    Instead of being replicated into every window that contains it, each row emits a positive delta on its date and
    a negative delta ``days`` later. A running sum of the deltas per key gives the totals. The distinct count is
    exact: a partner is added only if not already in the window, and removed only if it does not recur within it.
    """
    row_date = col(date_col)
    daily_totals = df.groupBy(key, partner_col, date_col).agg(
        count("*").alias("n"), sum_money(amount_col).alias("total")
    )
    partner_window = Window.partitionBy(key, partner_col).orderBy(date_col)

    def boundary_flag(gap_days: Column) -> Column:
        return (
            col(partner_col).isNotNull() & (coalesce(gap_days, lit(days)) >= days)
        ).cast("int")

    daily_totals = daily_totals.withColumns(
        {
            "enters": boundary_flag(
                datediff(row_date, lag(row_date).over(partner_window))
            ),
            "leaves": boundary_flag(
                datediff(lead(row_date).over(partner_window), row_date)
            ),
        }
    )

    def build_delta(effective_date: Column, sign: int, flag_col: str) -> Column:
        return struct(
            effective_date.alias(date_col),
            lit(sign > 0).alias("has_rows"),
            (col("n") * sign).alias("row_count"),
            (col("total") * sign).cast(MONEY_TOTAL_TYPE).alias("total"),
            (col(flag_col) * sign).alias("partners"),
        )

    deltas = array(
        build_delta(row_date, 1, "enters"),
        build_delta(date_add(row_date, days), -1, "leaves"),
    )
    measures = ("row_count", "total", "partners")
    cumulative_window = Window.partitionBy(key).orderBy(date_col)
    return (
        daily_totals.select(key, inline(deltas))
        .groupBy(key, date_col)
        .agg(
            bool_or("has_rows").alias("has_rows"),
            *[F.sum(name).alias(name) for name in measures]
        )
        .withColumns({name: F.sum(name).over(cumulative_window) for name in measures})
        .filter("has_rows")
        .select(
            key, date_col, "row_count", col("total").cast(MONEY_TOTAL_TYPE), "partners"
        )
    )


def reaches_percentile(
    group_cols: Sequence[str], value_col: str, frequency_col: str, percent: int
) -> Column:
    """Return whether a histogram row's cumulative frequency reaches ``percent`` of its group's non-null values.

    The smallest value that satisfies this is the group's exact percentile. The window processes one row per
    distinct value, regardless of the group's original row count.
    """
    non_null_count = F.sum(when(col(value_col).isNotNull(), col(frequency_col)))
    group_window = Window.partitionBy(*group_cols)
    return (
        non_null_count.over(group_window.orderBy(value_col)) * 100
        >= non_null_count.over(group_window) * percent
    )
