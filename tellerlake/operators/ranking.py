"""Select the top-ranked rows for each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tellerlake.operators.bitmap import KeyBitmap


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1 in the column named by ``rank``.

    Spark also applies the row number limit before the shuffle, so each task emits at most ``n`` rows
    per key, even for hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(col(rank) <= n)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key according to ``order``."""
    return top_n_per_key(rows, key, order, 1, "_rank").drop("_rank")


def sifted_first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the same rows as ``first_per_key``, optimized for materialized input with few duplicate keys.

    Keys are counted eagerly using only the key columns. Full rows are then shuffled only for possible duplicates.
    """
    key_hash = xxhash64(*key)
    duplicate_keys = KeyBitmap(
        rows.groupBy(*key).count().filter(col("count") > 1).select(key_hash)
    )
    return duplicate_keys.strangers(rows, key_hash).union(
        first_per_key(duplicate_keys.candidates(rows, key_hash), key, order)
    )
