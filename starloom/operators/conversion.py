"""Convert string columns to their declared types, treating missing or unparseable values as failures."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    format_string,
    lit,
    struct,
    when,
)

# Struct with the ``column`` and ``value`` of a row's first conversion failure, or null if there is none.
FAILURE_COLUMN = "failure"


@dataclass(frozen=True)
class ColumnSpec:
    """Mapping from the string column ``source`` to the typed column ``name``.

    ``parse`` returns the typed value, or null for invalid input.
    """

    name: str
    source: str
    parse: Callable[[Column], Column]


def convert(
    df: DataFrame,
    specs: Sequence[ColumnSpec],
    passthrough_cols: Sequence[str],
    *,
    strict: bool = False,
) -> DataFrame:
    """Return ``passthrough_cols``, the columns converted by ``specs`` and ``FAILURE_COLUMN`` for every row.

    If ``strict``, a conversion failure fails the job instead, even if the job reads none of the converted columns.
    """
    parsed_by_spec = {spec: spec.parse(col(spec.source)) for spec in specs}
    failures = [
        when(
            value.isNull(),
            struct(lit(spec.source).alias("column"), col(spec.source).alias("value")),
        )
        for spec, value in parsed_by_spec.items()
    ]
    typed_cols = [value.alias(spec.name) for spec, value in parsed_by_spec.items()]
    typed_df = df.select(
        *passthrough_cols, *typed_cols, coalesce(*failures).alias(FAILURE_COLUMN)
    )
    message = format_string(
        "%s does not convert: %s", f"{FAILURE_COLUMN}.column", f"{FAILURE_COLUMN}.value"
    )
    return (
        typed_df.filter(assert_true(col(FAILURE_COLUMN).isNull(), message).isNull())
        if strict
        else typed_df
    )
