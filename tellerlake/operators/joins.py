"""Equi-joins that stay balanced when the join key is skewed."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    unix_date,
    xxhash64,
)

TIME_BUCKET_DAYS = 32


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on the shared ``key`` columns and an optional condition.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. Aggregating by the join key just before or after the
    join silently disables that optimization. Adding the key's hash to the condition gives the join its own
    partitioning, so skew handling always stays available. Spark still broadcasts tables that it has measured
    to be small.
    """
    key_aliases = {name: f"_lookup_{name}" for name in key}
    conditions = [xxhash64(*key_aliases) == xxhash64(*key_aliases.values())]
    for name, alias in key_aliases.items():
        conditions.append(
            col(name).eqNullSafe(col(alias)) if nulls_match else col(name) == col(alias)
        )
    if where is not None:
        conditions.append(where)
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def point_in_time_join(
    df: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    date_col: str,
    horizon: date,
    how: str = "left",
) -> DataFrame:
    """Join each row to the versions of its key where ``date_col`` is between ``rec_start`` and ``rec_end``.

    A time bucket is added to the join key, so each row is compared only with the versions in its bucket rather
    than its key's full history. All dates from ``horizon`` on share the last bucket; the choice of horizon
    affects performance, never the result.
    """

    def time_bucket(column: str) -> Column:
        return floor(unix_date(least(column, lit(horizon))) / TIME_BUCKET_DAYS)

    bucketed = versions.withColumn(
        "_span", explode(sequence(time_bucket("rec_start"), time_bucket("rec_end")))
    )
    is_valid = col(date_col).between(col("rec_start"), col("rec_end"))
    joined = lookup_join(
        df.withColumn("_span", time_bucket(date_col)),
        bucketed,
        [*key, "_span"],
        how,
        where=is_valid,
    )
    return joined.drop("_span", "rec_start", "rec_end")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
