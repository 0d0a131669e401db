"""Missing-value handling and exact-match replacement for string columns."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    from_json,
    lit,
    lower,
    try_element_at,
    when,
)

# The exact strings that represent missing values in the source exports.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "null")


def is_missing(text: Column) -> Column:
    """Return true for nulls and missing-value markers. The result is never null."""
    return text.isNull() | text.isin(*MISSING_MARKERS)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return when(~text.isin(*MISSING_MARKERS), text)


def lower_present(text: Column) -> Column:
    """Lowercase a string without trimming it. Missing-value markers become null."""
    return lower(null_if_missing(text))


def replace_exact(text: Column, old: str, new: str) -> Column:
    """Replace values equal to ``old`` with ``new``. Substring matches are left unchanged."""
    return when(text == old, new).otherwise(text)


def typed_literal(value: list | dict, ddl_type: str) -> Column:
    """Convert a list or dict to a single literal of ``ddl_type``. ``lit`` would build one expression per element."""
    return from_json(lit(json.dumps(value)), ddl_type)


def map_values(text: Column, mapping: dict[str, object], value_type: str) -> Column:
    """Map strings to values of ``value_type`` by exact match. Unmapped strings become null."""
    return try_element_at(typed_literal(mapping, f"map<string, {value_type}>"), text)


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    return array_compact(
        array(*[when(conditions[name], name) for name in sorted(conditions)])
    )


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the first name, in mapping order, whose condition is true, or null if none match."""
    return coalesce(*[when(condition, name) for name, condition in conditions.items()])
