"""Validate primary and foreign keys by aggregation, since file-based tables do not enforce constraints."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from starloom.operators.frames import stack
from starloom.operators.joins import is_large_scan, join_lookup
from starloom.operators.key_runs import is_bitmap_encodable, bitmap_bucket_and_bit
from starloom.runtime.scratch import materialize


@dataclass(frozen=True)
class PrimaryKey:
    """Constraint that ``columns`` are non-null and uniquely identify each row of ``table``."""

    table: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class ForeignKey:
    """Constraint that ``columns`` in ``table`` reference the same-named columns in ``parent``.

    Keys containing a null are exempt.
    """

    table: str
    columns: tuple[str, ...]
    parent: str


Constraint = PrimaryKey | ForeignKey


def has_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true where any of the columns is null."""
    return reduce(or_, [col(name).isNull() for name in columns])


def primary_key_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with their ``row_count`` and ``reason``."""
    reason = when(has_null(columns), "null_key").when(col("row_count") > 1, "duplicate")
    key_counts = df.groupBy(*columns).agg(count("*").alias("row_count"))
    return key_counts.withColumn("reason", reason).dropna(subset="reason")


def find_orphan_rows(
    child_df: DataFrame, parent_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the child rows whose key contains no nulls and has no match in ``parent_df``."""
    parent_keys = materialize(parent_df.select(*columns).distinct())
    return join_lookup(
        child_df.filter(~has_null(columns)), parent_keys, columns, "left_anti"
    )


def check_constraints(
    read: Callable[[str], DataFrame], constraints: Iterable[Constraint]
) -> DataFrame:
    """Return one row per constraint with its ``checked_rows`` and ``violations``. ``read`` loads a table by name.

    A primary key and all foreign keys that reference it are validated from the same per-key counts, which
    takes one pre-aggregated shuffle of the key columns. For large tables, integer and string keys are
    prefiltered with bitmaps, and only keys in buckets that may contain violations are counted individually.
    """
    constraints_by_key: dict[PrimaryKey, list[Constraint]] = defaultdict(list)
    for constraint in constraints:
        parent_table = (
            constraint.parent
            if isinstance(constraint, ForeignKey)
            else constraint.table
        )
        constraints_by_key[PrimaryKey(parent_table, constraint.columns)].append(
            constraint
        )
    read = cache(read)
    return stack(
        _check_key_constraints(read, key, group)
        for key, group in constraints_by_key.items()
    )


def _check_key_constraints(
    read: Callable[[str], DataFrame], key: PrimaryKey, constraints: list[Constraint]
) -> DataFrame:
    tables = list(
        dict.fromkeys([key.table, *(constraint.table for constraint in constraints)])
    )
    keys_df = stack(
        read(table).select(*key.columns, lit(i).alias("_table"))
        for i, table in enumerate(tables)
    )
    table_counts = {}
    if prefilter_col := _choose_prefilter_column(
        read(key.table), key.columns, has_children=len(tables) > 1
    ):
        table_counts = {
            table: lit(read(table).count()).cast("long") for table in tables
        }
        keys_df = _find_candidate_violations(keys_df, key.columns, prefilter_col)
    key_counts = keys_df.groupBy(*key.columns).agg(
        *[count_if(col("_table") == i).alias(f"_rows_{i}") for i in range(len(tables))]
    )

    def build_result(constraint: Constraint) -> Column:
        row_count = col(f"_rows_{tables.index(constraint.table)}")
        if isinstance(constraint, ForeignKey):
            kind = "foreign"
            parent = constraint.parent
            is_violation = ~has_null(key.columns) & (col("_rows_0") == 0)
        else:
            kind = "primary"
            parent = ""
            is_violation = has_null(key.columns) | (row_count > 1)
        return struct(
            lit(kind).alias("kind"),
            lit(constraint.table).alias("table_name"),
            lit(parent).alias("parent_table"),
            table_counts.get(
                constraint.table, coalesce(F.sum(row_count), lit(0))
            ).alias("checked_rows"),
            coalesce(F.sum(when(is_violation, row_count)), lit(0)).alias("violations"),
        )

    return key_counts.agg(
        array(*map(build_result, constraints)).alias("verdicts")
    ).select(inline("verdicts"))


def _choose_prefilter_column(
    parent_df: DataFrame, columns: Sequence[str], *, has_children: bool
) -> str | None:
    """Return the bitmap-encodable key column with the highest cardinality, or None to skip prefiltering.

    Only large scans are prefiltered. Composite keys referenced by a foreign key are skipped, because a partial
    key match does not prove that the parent row exists.
    """
    encodable_cols = [
        field.name
        for field in parent_df.select(*columns).schema
        if is_bitmap_encodable(field.dataType)
    ]
    if (
        not encodable_cols
        or (has_children and len(columns) > 1)
        or not is_large_scan(parent_df)
    ):
        return None
    if len(encodable_cols) == 1:
        return encodable_cols[0]
    return max(
        zip(
            parent_df.agg(*map(approx_count_distinct, encodable_cols)).first(),
            encodable_cols,
        )
    )[1]


def _find_candidate_violations(
    df: DataFrame, columns: Sequence[str], prefilter_col: str
) -> DataFrame:
    """Return a superset of the rows that violate the key, shuffling one bitmap per ``prefilter_col`` bucket.

    A bucket is valid if the parent table has no duplicates in it and no child table has values missing from the parent.
    """
    bucket, bit = bitmap_bucket_and_bit(df, prefilter_col)
    is_parent = col("_table") == 0
    bucketed_df = df.filter(~has_null(columns)).withColumn("_run", bucket)
    parent_bitmap = bit_or(when(is_parent, bit).otherwise(0))
    is_valid = (bit_count(parent_bitmap) == count_if(is_parent)) & (
        parent_bitmap == bit_or(bit)
    )
    candidates = materialize(
        bucketed_df.groupBy("_run")
        .agg(is_valid.alias("sound"))
        .filter(~col("sound"))
        .select("_run")
    )
    return stack(
        [
            df.filter(has_null(columns)),
            join_lookup(bucketed_df, candidates, ["_run"], "left_semi").drop("_run"),
        ]
    )
