"""Test generic operators against brute-force implementations, mostly on the code paths for large data."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from starloom.errors import SchemaError
from starloom.operators import frames
from starloom.operators.dedup import keep_first, diff_first_rows
from starloom.operators.graph import find_connected_groups
from starloom.operators.integrity import (
    ForeignKey,
    PrimaryKey,
    check_constraints,
    find_orphan_rows,
    primary_key_violations,
)
from starloom.operators.joins import can_broadcast, join_lookup
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.ordering import with_row_number
from starloom.operators.series import (
    fill_nearest,
    compute_median_bounds,
    with_previous_and_next,
)
from starloom.runtime.scratch import materialize
from tests.samples import table
from tests.support import rows_of


def test_column_renames_and_drops_are_validated(spark):
    df = table(spark, "a int, b int", [(1, 2)]).toDF("A", "B.c")
    assert frames.lowercase_names(df).columns == ["a", "b.c"]
    assert frames.rename_by_position(df, {1: "x"}).columns == ["A", "x"]
    assert frames.drop_columns(df, ["B.c"]).columns == ["A"]
    with pytest.raises(SchemaError, match="unknown"):
        frames.drop_columns(df, ["A", "unknown"])
    with pytest.raises(SchemaError):
        frames.rename_by_position(df, {2: "x"})


@pytest.mark.parametrize("partitions", [1, 7])
def test_keep_first_respects_ordering_and_treats_null_keys_as_equal(spark, partitions):
    df = table(
        spark,
        "key string, position int",
        [("a", 3), (None, 9), ("a", -1), ("A", 5), (None, 4)],
    )
    assert rows_of(keep_first(df.repartition(partitions), ["key"], ["position"])) == [
        (None, 4),
        ("A", 5),
        ("a", -1),
    ]


def test_diff_first_rows_reports_only_changed_rows(spark):
    schema = "key string, position int"
    existing = table(
        spark, schema, [("beaten", 5), ("stays", 1), ("repeated", 2), ("untouched", 9)]
    )
    incoming = table(
        spark,
        schema,
        [("beaten", 4), ("beaten", 3), ("stays", 7), ("repeated", 2), ("new", 8)],
    )
    changes = diff_first_rows(existing, incoming, ["key"], ["position"])
    assert rows_of(changes) == [("beaten", 3, 1), ("beaten", 5, -1), ("new", 8, 1)]


@pytest.mark.parametrize("size", [0, 3, 2000])
def test_row_numbers_are_consecutive_across_partitions(large, size):
    values = random.Random(size).sample(range(10**6), size)
    numbered = with_row_number(
        table(large, "value int", [(value,) for value in values]),
        [desc("value")],
        "n",
        2**40,
    )
    assert rows_of(numbered) == list(enumerate(sorted(values, reverse=True), 2**40))


def test_surrogate_keys_follow_value_or_first_seen_order_and_skip_nulls(large):
    df = table(
        large,
        "name string, seen int",
        [("z", 1), ("m", 2), (None, 3), ("a", 4), ("z", 5)],
    )
    assert rows_of(assign_surrogate_keys(df, ["name"], "key", start=2)) == [
        (2, "a"),
        (3, "m"),
        (4, "z"),
    ]
    assert rows_of(
        assign_surrogate_keys(df, ["name"], "key", first_seen_by="seen")
    ) == [(1, "z"), (2, "m"), (3, "a")]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(large, how):
    keys = [0] * 300 + [None] * 150 + [99] * 150 + list(range(300))
    df = table(large, "id int, key int", list(enumerate(keys)))
    lookup = table(
        large,
        "key bigint, label string",
        [(0, "again"), *((key, f"k{key}") for key in range(0, 300, 2))],
    )
    joined = join_lookup(df, lookup, ["key"], how)
    assert rows_of(joined) == rows_of(df.join(lookup, "key", how), *joined.columns)


@pytest.mark.parametrize(
    "columns", [("id", "key"), ("key",)], ids=["distinct rows", "equal rows"]
)
def test_salted_lookup_join_spreads_skewed_key_across_partitions(large, columns):
    df = large.range(9000).withColumn(
        "key", when(col("id") < 6000, 0).otherwise(col("id"))
    )
    lookup = large.range(9000).selectExpr("id AS key", "-id AS value")
    joined = join_lookup(df.coalesce(1).select(*columns), lookup, ["key"])
    partition_sizes = joined.filter("value <= 0").groupBy(spark_partition_id()).count()
    assert max(size for _, size in partition_sizes.collect()) < 4500


def test_small_files_that_are_huge_in_memory_are_not_broadcast(spark):
    headers = spark.range(600_000).withColumn(
        "header", lit([f"column {i}" for i in range(28)])
    )
    materialized = materialize(headers)
    assert not can_broadcast(materialized)
    assert can_broadcast(materialized.select("id", F.size("header")))


def fill_labels_iteratively(labels: str, passes: int) -> str:
    """Fill each '?' from the previous label, falling back to the next. Each pass updates all positions at once."""
    for _ in range(passes):
        windows = zip(labels, "?" + labels, labels[1:] + "?")
        labels = "".join(
            next((label for label in candidates if label != "?"), "?")
            for candidates in windows
        )
    return labels


def run_label_fill(spark, series: list[str], max_distance: int | None) -> list[str]:
    rows = [
        (n, pos, None if label == "?" else label)
        for n, labels in enumerate(series)
        for pos, label in enumerate(labels)
    ]
    result = fill_nearest(
        table(spark, "series int, at int, label string", rows),
        "label",
        ["series"],
        ["at"],
        max_distance,
    )
    filled_rows = rows_of(result)
    return [
        "".join(label or "?" for n, _, label, _ in filled_rows if n == series_id)
        for series_id in range(len(series))
    ]


def test_fills_gaps_from_nearest_label_within_max_distance(spark):
    cases = {
        "A?B": "AAB",
        "A??B": "AABB",
        "A???B": "AAABB",
        "??A": "AAA",
        "A??": "AAA",
        "A" + "?" * 17 + "B": "A" * 9 + "?" + "B" * 9,
        "?" * 10 + "A": "??" + "A" * 9,
        "???": "???",
        "?": "?",
    }
    assert run_label_fill(spark, list(cases), 8) == list(cases.values())


@pytest.mark.parametrize("reach", [8, None])
def test_fill_nearest_matches_iterative_fill_when_gaps_span_partitions(large, reach):
    rng = random.Random(3)
    series = [
        "A" + "?" * 400 + "B",
        "?" * 90,
        *("".join(rng.choices("??????????ABC", k=60)) for _ in range(3)),
    ]
    assert run_label_fill(large, series, reach) == [
        fill_labels_iteratively(labels, reach or len(labels)) for labels in series
    ]


def test_lag_lead_and_position_span_partitions_but_not_series(large):
    lengths = {None: 200, "long": 300, "single": 1}
    df = table(
        large,
        "series string, at int",
        [(name, pos) for name in lengths for pos in range(lengths[name])],
    )
    assert rows_of(
        with_previous_and_next(df, ["series"], ["at"], col("at"), position="n")
    ) == [
        (
            name,
            pos,
            pos - 1 if pos else None,
            pos + 1 if pos + 1 < length else None,
            pos + 1,
        )
        for name, length in lengths.items()
        for pos in range(length)
    ]


def test_average_of_median_bounds_equals_median(large):
    rng = random.Random(5)
    groups = {
        size: [rng.randrange(size) for _ in range(size)]
        for size in (1, 2, 3, 4, 10, 501, 600)
    }
    counts = [
        (size, value, count)
        for size in groups
        for value, count in Counter(groups[size]).items()
    ]
    bounds = compute_median_bounds(
        table(large, "size int, value int, count bigint", counts),
        ["size"],
        "value",
        "count",
    )
    assert rows_of(bounds.groupBy("size").avg("value")) == [
        (size, statistics.median(groups[size])) for size in groups
    ]


def test_constraints_count_null_duplicate_and_orphaned_keys(spark):
    key = ("a", "b")
    tables = {
        "parent": table(
            spark, "a int, b string", [(1, "x"), (1, "x"), (2, "x"), (3, None)]
        ),
        "child": table(
            spark,
            "a int, b string",
            [(1, "x"), (9, "x"), (9, "x"), (9, None), (2, "X")],
        ),
        "empty": table(spark, "a int, b string", []),
    }
    constraints = [
        PrimaryKey("parent", key),
        ForeignKey("child", key, "parent"),
        PrimaryKey("empty", key),
    ]
    assert rows_of(check_constraints(tables.get, constraints)) == [
        ("foreign", "child", "parent", 5, 3),
        ("primary", "empty", "", 0, 0),
        ("primary", "parent", "", 4, 3),
    ]
    violations = primary_key_violations(tables["parent"], key)
    assert rows_of(violations) == [(1, "x", 2, "duplicate"), (3, None, 1, "null_key")]
    assert rows_of(find_orphan_rows(tables["child"], tables["parent"], key)) == [
        (2, "X"),
        (9, "x"),
        (9, "x"),
    ]


def test_connected_components_handle_long_chains_and_high_degree_values(spark):
    chain = random.Random(7).sample(range(100, 160), 60)
    chain_edges = [
        (member, f"link {pos + offset}")
        for pos, member in enumerate(chain)
        for offset in (0, 1)
    ]
    hub_edges = [(member, "crowd") for member in range(500, 700)]
    memberships = table(
        spark,
        "member int, shared string",
        [*chain_edges, *hub_edges, (1, None), (2, None), (3, "alone")],
    )
    expected = {
        1: 1,
        2: 2,
        3: 3,
        **dict.fromkeys(chain, 100),
        **dict.fromkeys(range(500, 700), 500),
    }
    assert rows_of(
        find_connected_groups(materialize(memberships), "member", "shared")
    ) == sorted(expected.items())
