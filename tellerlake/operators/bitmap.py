"""A fixed-size key bitmap for prefiltering a large table without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tellerlake.scratch import materialize

# Number of 64-bit words. Caps the number of broadcast rows regardless of key cardinality.
BITMAP_WORDS = 1 << 20


class KeyBitmap:
    """A single-hash Bloom filter over a one-column DataFrame. False positives are possible; false negatives are not."""

    def __init__(self, keys: DataFrame, words: int = BITMAP_WORDS):
        self._size = words
        word_index, bit_mask = self._place(col("key"))
        bitmap = (
            keys.toDF("key")
            .groupBy(word_index.alias("_word"))
            .agg(bit_or(bit_mask).alias("_bits"))
        )
        self._words = broadcast(materialize(bitmap))

    def candidates(self, df: DataFrame, key: Column) -> DataFrame:
        """Return all rows whose ``key`` is in the set, plus any false positives."""
        return df.join(self._words, self._is_marked(key), "left_semi")

    def strangers(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the complement of ``candidates``: rows whose ``key`` is definitely not in the set."""
        return df.join(self._words, self._is_marked(key), "left_anti")

    def _is_marked(self, key: Column) -> Column:
        word_index, bit_mask = self._place(key)
        return (col("_word") == word_index) & (col("_bits").bitwiseAND(bit_mask) != 0)

    def _place(self, key: Column) -> tuple[Column, Column]:
        key_hash = xxhash64(key)
        bit_mask = call_function(
            "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
        )
        return pmod(shiftright(key_hash, 6), lit(self._size)), bit_mask
