"""Encode adjacent keys as bitmaps so that each bucket of keys is shuffled as a single row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    floor,
    length,
    lit,
    shiftright,
    substring,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, IntegralType, StringType


def is_bitmap_encodable(data_type: DataType) -> bool:
    """Return whether the type supports bitmap encoding: integers and strings with binary collation."""
    return isinstance(data_type, IntegralType) or data_type == StringType()


def bitmap_bucket_and_bit(df: DataFrame, key_col: str) -> tuple[Column, Column]:
    """Return the bitmap bucket and bit mask for a non-null key. The pair uniquely identifies the key.

    A bucket covers 64 integers, or 50 strings that differ only in their last two digits. Any other string gets
    its own bucket.
    """
    key = col(key_col)
    if isinstance(df.select(key).schema[0].dataType, IntegralType):
        bucket = shiftright(key.cast("long"), 6)
        bit_index = key.cast("long").bitwiseAND(63)
    else:
        key_bytes = key.cast("binary")
        prefix = substring(key_bytes, 1, length(key_bytes) - 2)
        suffix = substring(key_bytes, -2, 2).cast("string")
        suffix_num = when(suffix.rlike("[0-9]{2}"), suffix.cast("int"))
        prefix_bucket = concat(
            prefix, floor(suffix_num / 50).cast("string").cast("binary")
        )
        bucket = coalesce(prefix_bucket, concat(key_bytes, lit(b"-")))
        bit_index = zeroifnull(suffix_num % 50)
    return bucket, call_function(
        "shiftleft", lit(1).cast("long"), bit_index.cast("int")
    )
