"""Strict numeric parsing, exact decimal means and the warehouse's two rounding modes.

Spark's casts accept whitespace, exponents and literals such as ``Infinity``, so each parser validates the
format first. None of them depends on ``spark.sql.ansi.enabled``.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    count,
    raise_error,
    substring_index,
    when,
)


def matches_fully(text: Column, pattern: str) -> Column:
    """Return true where the entire string, including any trailing newline, matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_count(text: Column) -> Column:
    """Return true for one to nine digits, optionally followed by the ``.0`` suffix that spreadsheets add."""
    return matches_fully(text, r"[0-9]{1,9}(?:\.0)?")


def cast_count(text: Column) -> Column:
    """Cast a string to int, assuming it satisfies ``is_count``."""
    return substring_index(text, ".", 1).try_cast("int")


def parse_count(text: Column) -> Column:
    """Parse a string as an int if it satisfies ``is_count``; otherwise return null."""
    return when(is_count(text), cast_count(text))


def is_count_among(text: Column, values: Iterable[int]) -> Column:
    """Check whether ``parse_count`` would return one of ``values``, without casting the string."""
    return matches_fully(
        text, rf"(?![0-9]{{10}})0*(?:{'|'.join(map(str, values))})(?:\.0)?"
    )


def parse_int(text: Column) -> Column:
    """Parse an optional minus sign and one to nine digits as an int; otherwise return null."""
    return when(matches_fully(text, "-?[0-9]{1,9}"), text.try_cast("int"))


def parse_bigint(text: Column) -> Column:
    """Parse an optional minus sign and one to eighteen digits as a bigint; otherwise return null."""
    return when(matches_fully(text, "-?[0-9]{1,18}"), text.try_cast("bigint"))


def parse_double(text: Column, whole_digits: int | None = None) -> Column:
    """Parse an optional minus sign, up to ``whole_digits`` digits and an optional fraction as a double, else null."""
    return when(
        matches_fully(text, rf"-?[0-9]{{1,{whole_digits or ''}}}(?:\.[0-9]+)?"),
        text.try_cast("double"),
    )


def require_not_null(value: Column, message: str) -> Column:
    """Return the value unchanged, or fail the query with ``message`` if it is null."""
    return coalesce(value, raise_error(message))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null so they do not propagate into means and maximums."""
    return when(F.abs(number) < float("inf"), number)


def exact_mean(number: Column) -> Column:
    """Aggregate doubles into a mean using decimal arithmetic.

    Decimal sums are independent of row order, so 0.1, 0.2 and -0.3 average to exactly 0 and a
    mean of exactly 2.5 rounds deterministically. Groups with a value that overflows the decimal
    type fall back to a floating-point mean, scaled down during summation to avoid overflow.
    """
    decimal_value = number.try_cast("decimal(28,18)")
    float_mean = avg(number / 2.0**64) * 2.0**64
    return when(
        count(decimal_value) == count(number), avg(decimal_value).cast("double")
    ).otherwise(float_mean)


def exact_difference(left: Column, right: Column) -> Column:
    """Subtract two doubles using decimal arithmetic, so 16.1 - 6.1 is exactly 10."""
    decimal_diff = left.try_cast("decimal(28,18)") - right.try_cast("decimal(28,18)")
    return coalesce(decimal_diff.cast("double"), left - right)


def exact_weighted_mean(
    left: Column, left_weight: Column, right: Column, right_weight: Column
) -> Column:
    """Compute the weighted mean of two doubles using decimal arithmetic. The weights must be decimals."""
    weighted_sum = (
        left.try_cast("decimal(18,12)") * left_weight
        + right.try_cast("decimal(18,12)") * right_weight
    )
    total_weight = (left_weight + right_weight).cast("double")
    return coalesce(
        weighted_sum.cast("double") / total_weight,
        left * (left_weight / total_weight) + right * (right_weight / total_weight),
    )


def round_half_even(number: Column) -> Column:
    """Round to the nearest int with ties to even (banker's rounding): 2.5 becomes 2 and -3.5 becomes -4."""
    return bround(number).try_cast("int")


def truncate_to_int(number: Column) -> Column:
    """Truncate toward zero to an int: -6.7 becomes -6."""
    return number.try_cast("int")
