"""Bloom filter for excluding rows with no matching key from a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from starloom.runtime.scratch import materialize

# Default filter size in words. Each word is stored as a 16-byte row, so this bounds the broadcast size.
FILTER_WORDS = 2**20

# Target keys per word and maximum size for ``KeyFilter.fitted``. The false positive rate is about 3%.
KEYS_PER_WORD = 8
MAX_SIZED_FILTER_WORDS = 2**21


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


class KeyFilter:
    """A bounded-size Bloom filter built from a single-column DataFrame and applied with a broadcast join.

    It only reduces shuffle volume, so an exact join must follow. Above roughly 30 keys per word, the filter
    saturates and most rows pass. ``size`` is the number of 64-bit words and must be a power of two.
    """

    def __init__(self, keys_df: DataFrame, size: int = FILTER_WORDS):
        self._size = size
        word_index, mask = self._place(col(keys_df.columns[0]))
        words = keys_df.groupBy(word_index.alias("word")).agg(
            bit_or(mask).alias("bits")
        )
        self._words = materialize(
            words.coalesce(keys_df.sparkSession.sparkContext.defaultParallelism)
        )

    @classmethod
    def fitted(cls, keys_df: DataFrame) -> "KeyFilter":
        """Build a filter sized for ``keys_df``, which must be stored or materialized."""
        return cls(
            keys_df,
            min(
                2 ** (keys_df.count() // KEYS_PER_WORD).bit_length(),
                MAX_SIZED_FILTER_WORDS,
            ),
        )

    def _place(self, key: Column) -> tuple[Column, Column]:
        key_hash = xxhash64(key)
        bit_indices = [
            shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (40, 46, 52)
        ]
        bits = [
            call_function("shiftleft", lit(1).cast("long"), bit_index)
            for bit_index in bit_indices
        ]
        return key_hash.bitwiseAND(self._size - 1), reduce(
            lambda mask, bit: mask.bitwiseOR(bit), bits
        )

    def _join(self, df: DataFrame, key: Column, how: str) -> DataFrame:
        word_index, mask = self._place(key)
        aliases = [unique_column_name(df, name) for name in ("word", "bits")]
        might_contain = (col(aliases[0]) == word_index) & (
            col(aliases[1]).bitwiseAND(mask) == mask
        )
        return df.join(broadcast(self._words.toDF(*aliases)), might_contain, how)

    def maybe_in(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return self._join(df, key, "left_semi")

    def surely_out(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key is definitely not in the filter, the complement of ``maybe_in``."""
        return self._join(df, key, "left_anti")
