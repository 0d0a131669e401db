"""Declare a star schema and build it from one denormalized table.

Surrogate keys are stored in separate lookup tables. The fact table references a lookup, which references its
dimension by natural key. Duplicate natural keys in a dimension therefore never fan out fact rows.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from starloom.errors import DataQualityError
from starloom.operators.dedup import keep_first, split_unique_keys
from starloom.operators.integrity import (
    Constraint,
    ForeignKey,
    PrimaryKey,
    check_constraints,
    has_null,
)
from starloom.operators.joins import (
    compute_group_counts,
    coalesce_if_small,
    join_long_lookup,
    join_lookup,
    filter_by_keys,
)
from starloom.operators.keys import assign_surrogate_keys
from starloom.runtime.concurrency import run_concurrently
from starloom.runtime.scratch import materialize
from starloom.sources.store import Draft, Snapshot, TableStore

CONSTRAINT_REPORT = "constraint_report"


@dataclass(frozen=True)
class Dimension:
    """A star schema dimension: its members, surrogate key assignment and tables.

    Attributes:
        name: the dimension's name in requests and reports.
        natural_key: the columns that identify a member.
        key_types: the data types of the natural key columns in the lookup table.
        surrogate_key: the name of the generated key column.
        lookup_table: the table that maps each natural key to one surrogate key.
        dimension_table: optional table with the members' distinct ``columns``.
        source_table: optional table with those ``columns`` for every input row.
        columns: the natural key and attribute columns, in stored order.
        requires: columns that must be non-null for a row to map to a member.
        first_seen_by: assigns surrogate keys in order of this column's minimum per member instead of by natural key.
        settle_by: resolves attribute conflicts by keeping each member's first row, ordered by this column.
        convert: a transformation applied to the distinct rows before they are stored.
        index_column: an extra leading column in the dimension table, equal to the surrogate key minus 1.
        fact_sized: whether cardinality is close to the fact's row count, so there are no hot keys.
        cascades: whether deleting a member cascades to its fact rows; otherwise they block the deletion.
    """

    name: str
    natural_key: tuple[str, ...]
    key_types: tuple[str, ...]
    surrogate_key: str
    lookup_table: str
    dimension_table: str | None = None
    source_table: str | None = None
    columns: tuple[str, ...] = ()
    requires: tuple[str, ...] = ()
    first_seen_by: str | None = None
    settle_by: str | None = None
    convert: Callable[[DataFrame], DataFrame] | None = None
    index_column: str | None = None
    fact_sized: bool = False
    cascades: bool = False

    @property
    def tables(self) -> list[str]:
        """The names of this dimension's tables."""
        return [
            name
            for name in (self.source_table, self.dimension_table, self.lookup_table)
            if name
        ]

    @property
    def lookup_columns(self) -> str:
        """The lookup table's schema as a DDL string."""
        fields = zip(
            (self.surrogate_key, *self.natural_key),
            ("bigint", *self.key_types),
            strict=True,
        )
        return ", ".join(map(" ".join, fields))

    @property
    def source_order(self) -> tuple[str, ...]:
        """The source table's sort columns, which cluster each member's rows so that updating it rewrites few files."""
        return () if self.fact_sized else self.natural_key

    @property
    def constraints(self) -> list[Constraint]:
        """The primary keys of the lookup and dimension tables, and the foreign key between them."""
        constraints: list[Constraint] = [
            PrimaryKey(self.lookup_table, (self.surrogate_key,))
        ]
        if self.dimension_table:
            constraints.append(PrimaryKey(self.dimension_table, self.natural_key))
            constraints.append(
                ForeignKey(self.lookup_table, self.natural_key, self.dimension_table)
            )
        return constraints

    def foreign_key_from(self, table: str) -> ForeignKey:
        """Return the foreign key from ``table`` to this dimension's lookup on the surrogate key."""
        return ForeignKey(table, (self.surrogate_key,), self.lookup_table)

    def lookup_only(self) -> "Dimension":
        """Return a copy with the same members and keys that stores only the lookup table."""
        return replace(self, dimension_table=None, source_table=None)

    def eligible(self, df: DataFrame) -> DataFrame:
        """Return the rows with no nulls in the natural key or required columns."""
        return df.filter(~has_null(self.natural_key + self.requires))

    def descriptions(self, df: DataFrame) -> DataFrame:
        """Pre-aggregate to one row per member and attribute combination, yielding the same members and keys as ``df``."""
        min_order_exprs = [
            F.min(column).alias(column)
            for column in {self.first_seen_by, self.settle_by} - {None}
        ]
        group_cols = (
            self.columns if self.dimension_table else self.natural_key + self.requires
        )
        return (
            self.eligible(df)
            .groupBy(*group_cols)
            .agg(count("*").alias("rows"), *min_order_exprs)
        )

    def members(self, df: DataFrame) -> DataFrame:
        """Return the distinct dimension rows. Without ``settle_by``, conflicting attributes yield duplicate natural keys."""
        eligible_df = self.eligible(df)
        if self.settle_by:
            distinct_df = keep_first(
                eligible_df, self.natural_key, [self.settle_by]
            ).select(*self.columns)
        elif self.fact_sized:
            unique_df, duplicate_candidates_df = split_unique_keys(
                eligible_df.select(*self.columns), self.natural_key, rare_repeats=True
            )
            distinct_df = unique_df.unionByName(duplicate_candidates_df.distinct())
        else:
            distinct_df = eligible_df.select(*self.columns).distinct()
        return self.convert(distinct_df) if self.convert else distinct_df

    def new_keys(self, df: DataFrame, start: int = 1) -> DataFrame:
        """Return lookup rows for the members in ``df``, assigning surrogate keys from ``start``."""
        return assign_surrogate_keys(
            self.eligible(df),
            self.natural_key,
            self.surrogate_key,
            first_seen_by=self.first_seen_by,
            start=start,
            rare_repeats=self.fact_sized,
        )

    def indexed(self, members_df: DataFrame, snapshot: Snapshot) -> DataFrame:
        """Prepend ``index_column``, if the dimension has one, to match the stored schema."""
        if not self.index_column:
            return members_df
        keyed_df = members_df.join(
            snapshot.read(self.lookup_table), list(self.natural_key)
        )
        return keyed_df.select(
            (col(self.surrogate_key) - 1).alias(self.index_column), *members_df.columns
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        join_keys: Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Join ``df`` to a table with one row per member, choosing the join strategy by dimension size."""
        return (join_long_lookup if self.fact_sized else join_lookup)(
            df, lookup_df, join_keys, how
        )


@dataclass(frozen=True)
class Star:
    """A star schema: a fact table with one row per input row, and its dimensions.

    Attributes:
        fact_table: the name of the fact table.
        dimensions: the dimensions, each referenced by one surrogate key in the fact table.
        measures: input columns retained in the fact table.
        count_column: the column with the row count per ``count_by`` member, repeated on each of its rows.
        count_by: the name of the dimension to count by.
        row_key: input columns that identify a row; if empty, the surrogate keys form a composite primary key.
        shared_measures: measures functionally dependent on the ``count_by`` member; null for rows without one.
    """

    fact_table: str
    dimensions: tuple[Dimension, ...]
    measures: tuple[str, ...]
    count_column: str
    count_by: str
    row_key: tuple[str, ...] = ()
    shared_measures: tuple[str, ...] = ()

    @property
    def surrogate_keys(self) -> tuple[str, ...]:
        """The fact table's surrogate key columns."""
        return tuple(dimension.surrogate_key for dimension in self.dimensions)

    @property
    def fact_columns(self) -> tuple[str, ...]:
        """The fact table's columns in stored order."""
        return (*self.row_key, *self.surrogate_keys, self.count_column, *self.measures)

    @property
    def counted(self) -> Dimension:
        """The dimension named by ``count_by``."""
        return next(
            dimension
            for dimension in self.dimensions
            if dimension.name == self.count_by
        )

    @property
    def fact_order(self) -> tuple[str, ...]:
        """The fact table's sort columns. Files are clustered by the ``count_by`` key, as updates recount whole members."""
        return (self.counted.surrogate_key,)

    @property
    def tables(self) -> list[str]:
        """The names of all tables in the star schema."""
        return [
            *(name for dimension in self.dimensions for name in dimension.tables),
            self.fact_table,
        ]

    @property
    def constraints(self) -> list[Constraint]:
        """All primary and foreign key constraints in the star schema."""
        constraints: list[Constraint] = [
            PrimaryKey(self.fact_table, self.row_key or self.surrogate_keys)
        ]
        for dimension in self.dimensions:
            constraints += [
                *dimension.constraints,
                dimension.foreign_key_from(self.fact_table),
            ]
        return constraints

    def with_dimensions(self, transform: Callable[[Dimension], Dimension]) -> "Star":
        """Return a copy with ``transform`` applied to each dimension."""
        return replace(self, dimensions=tuple(map(transform, self.dimensions)))


def write_dimensions(
    draft: Draft, df: DataFrame, dimensions: Iterable[Dimension]
) -> None:
    """Write the dimensions' tables concurrently. ``df`` is scanned once for each, so it should be materialized."""

    def write_members(dimension: Dimension, attributes_df: DataFrame) -> None:
        if dimension.dimension_table:
            draft.replace(
                dimension.dimension_table,
                dimension.indexed(dimension.members(attributes_df), draft),
            )

    def write_lookup(dimension: Dimension, attributes_df: DataFrame) -> None:
        draft.declare(dimension.lookup_table, dimension.lookup_columns)
        draft.append(dimension.lookup_table, dimension.new_keys(attributes_df))

    def write_from_one_scan(dimension: Dimension) -> None:
        attributes_df = coalesce_if_small(materialize(dimension.descriptions(df)))
        write_lookup(dimension, attributes_df)
        write_members(dimension, attributes_df)

    write_tasks = []
    for dimension in dimensions:
        if dimension.fact_sized and not dimension.index_column:
            write_tasks += [
                partial(write_lookup, dimension, df),
                partial(write_members, dimension, df),
            ]
        else:
            write_tasks.append(partial(write_from_one_scan, dimension))
        if dimension.source_table:
            source_df = df.select(*dimension.columns)
            write_tasks.append(
                partial(
                    draft.replace,
                    dimension.source_table,
                    source_df,
                    dimension.source_order,
                )
            )
    run_concurrently(draft.spark, write_tasks)


def _sort_largest_first(dimensions: Iterable[Dimension]) -> list[Dimension]:
    """Put fact-sized dimensions first. Only their joins shuffle, which is cheapest before other joins widen the rows."""
    return sorted(dimensions, key=lambda dimension: not dimension.fact_sized)


def attach_surrogate_keys(
    df: DataFrame, snapshot: Snapshot, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Add each dimension's surrogate key from its stored lookup. The key is null for rows with no matching member."""
    keyed_df = df
    for dimension in _sort_largest_first(dimensions):
        keyed_df = dimension.join(
            keyed_df, snapshot.read(dimension.lookup_table), dimension.natural_key
        )
        if dimension.requires:
            surrogate_key = when(
                ~has_null(dimension.requires), col(dimension.surrogate_key)
            )
            keyed_df = keyed_df.withColumn(dimension.surrogate_key, surrogate_key)
    return keyed_df.select(
        *df.columns, *[dimension.surrogate_key for dimension in dimensions]
    )


def attach_natural_keys(
    df: DataFrame, snapshot: Snapshot, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Add each dimension's natural key by joining ``df`` to its stored lookup on the surrogate key."""
    resolved_df = df
    for dimension in _sort_largest_first(dimensions):
        resolved_df = dimension.join(
            resolved_df,
            snapshot.read(dimension.lookup_table),
            [dimension.surrogate_key],
        )
    return resolved_df.select(
        *df.columns,
        *[column for dimension in dimensions for column in dimension.natural_key],
    )


def build_fact_rows(df: DataFrame, snapshot: Snapshot, star: Star) -> DataFrame:
    """Build fact rows from ``df``, using surrogate keys from the stored lookups.

    Counts and shared measures are added after the shuffle for the fact-sized lookup joins.
    """
    group_cols = star.counted.natural_key
    shared_measures = star.shared_measures
    fact_sized_dimensions = [
        dimension for dimension in star.dimensions if dimension.fact_sized
    ]
    early_join_dimensions = [
        dimension
        for dimension in fact_sized_dimensions
        if set(shared_measures).isdisjoint(dimension.natural_key + dimension.requires)
    ]
    narrow_df = attach_surrogate_keys(
        df.drop(*shared_measures), snapshot, early_join_dimensions
    )
    with_counts_df = join_lookup(
        narrow_df,
        compute_group_counts(df, group_cols, star.count_column, shared_measures),
        group_cols,
    )
    keyed_df = attach_surrogate_keys(
        with_counts_df,
        snapshot,
        [
            dimension
            for dimension in star.dimensions
            if dimension not in early_join_dimensions
        ],
    )
    return keyed_df.select(*star.fact_columns)


def write_star(draft: Draft, df: DataFrame, star: Star) -> None:
    """Write a star schema's dimensions, then its fact table."""
    write_dimensions(draft, df, star.dimensions)
    draft.replace(star.fact_table, build_fact_rows(df, draft, star), star.fact_order)


def create_star_tables(draft: Draft, df: DataFrame, star: Star) -> None:
    """Create empty tables for a star schema, deriving column types from ``df``."""
    df = df.limit(0)
    generated_columns = {
        name: lit(0).cast("bigint")
        for name in (*star.surrogate_keys, star.count_column)
    }
    template_df = df.withColumns(generated_columns)
    for dimension in star.dimensions:
        draft.declare(dimension.lookup_table, dimension.lookup_columns)
        if dimension.dimension_table:
            draft.declare(
                dimension.dimension_table,
                dimension.indexed(dimension.members(df), draft).schema,
            )
        if dimension.source_table:
            draft.declare(
                dimension.source_table,
                df.select(*dimension.columns).schema,
                dimension.source_order,
            )
    draft.declare(
        star.fact_table, template_df.select(*star.fact_columns).schema, star.fact_order
    )


def audit_constraints(
    draft: Draft, constraints: Iterable[Constraint], *, strict: bool = False
) -> None:
    """Validate the written tables and store ``constraint_report``. If ``strict``, fail on any violation."""
    draft.replace(CONSTRAINT_REPORT, check_constraints(draft.read, constraints))
    if strict:
        fail_on_violations(draft.read(CONSTRAINT_REPORT))


def enforce_constraints(snapshot: Snapshot, constraints: Iterable[Constraint]) -> None:
    """Raise ``DataQualityError`` if any constraint is violated."""
    fail_on_violations(check_constraints(snapshot.read, constraints))


def check_member_constraints(
    snapshot: Snapshot,
    star: Star,
    members_df: DataFrame,
    constraints: Iterable[Constraint],
) -> DataFrame:
    """Check constraints on a subset of a star schema, so validation cost scales with the size of an update.

    ``members_df`` holds materialized natural keys of the ``count_by`` dimension. The subset covers their fact rows
    and the lookup and dimension rows those reference. Only fact-sized tables are filtered, and none if the subset
    covers all fact rows. If it covers most, dimensions used only as foreign key parents are cheaper to read in full.
    """
    count_dimension, constraints, full_fact_df = (
        star.counted,
        list(constraints),
        snapshot.read(star.fact_table),
    )
    keys_df = materialize(
        filter_by_keys(snapshot.read(count_dimension.lookup_table), members_df).select(
            count_dimension.surrogate_key
        )
    )
    fact_subset_df = filter_by_keys(full_fact_df, keys_df).select(
        *star.row_key, *star.surrogate_keys
    )
    subset_count = fact_subset_df.count()
    total_count = full_fact_df.count()
    if subset_count == total_count:
        return check_constraints(snapshot.read, constraints)
    fact_subset_df = materialize(fact_subset_df)
    subsets = {star.fact_table: fact_subset_df}
    checked_tables = {constraint.table for constraint in constraints}
    for dimension in (
        dimension for dimension in star.dimensions if dimension.fact_sized
    ):
        if 2 * subset_count > total_count and checked_tables.isdisjoint(
            dimension.tables
        ):
            continue
        lookup_df = materialize(
            filter_by_keys(
                snapshot.read(dimension.lookup_table),
                fact_subset_df.select(dimension.surrogate_key),
            )
        )
        subsets[dimension.lookup_table] = lookup_df
        if dimension.dimension_table in snapshot:
            dimension_df = filter_by_keys(
                snapshot.read(dimension.dimension_table),
                lookup_df.select(*dimension.natural_key),
            )
            subsets[dimension.dimension_table] = dimension_df
    return check_constraints(
        lambda name: subsets[name] if name in subsets else snapshot.read(name),
        constraints,
    )


def fail_on_violations(report_df: DataFrame) -> None:
    """Raise ``DataQualityError`` listing every violated constraint in the report, if there are any."""
    violations = report_df.filter(col("violations") > 0).collect()
    if violations:
        messages = [
            f"{row.violations} rows break a {row.kind} key of {row.table_name}"
            for row in violations
        ]
        raise DataQualityError("; ".join(messages))


def build_star(
    store: TableStore, df: DataFrame, star: Star, *, strict: bool = False
) -> None:
    """Build, validate and publish a star schema from a DataFrame that contains the columns it declares."""
    with store.edit() as draft:
        write_star(draft, materialize(df), star)
        audit_constraints(draft, star.constraints, strict=strict)
