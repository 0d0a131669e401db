"""Tests that prefiltering integer and string keys of large tables by key range matches a per-key count."""

from starloom.operators.integrity import ForeignKey, PrimaryKey, check_constraints
from starloom.runtime.scratch import materialize
from tests.support import rows_of, count_shuffled_rows

VALID_ROW_COUNT = 6400


def test_shuffles_only_keys_in_ranges_with_possible_violations(large):
    def make_table(*extra_rows):
        valid_df = large.range(-VALID_ROW_COUNT // 2, VALID_ROW_COUNT // 2).selectExpr(
            "int(abs(id) % 3) AS kind", "id"
        )
        return materialize(
            valid_df.union(large.createDataFrame(extra_rows, "kind int, id long"))
        )

    tables = {
        "parent": make_table((1, -1), (0, None), (0, 2**63 - 1)),
        "child": make_table(
            (0, 63),
            (2, 64),
            (None, 700),
            (0, None),
            (0, 2**63 - 2),
            (0, -(2**63)),
            (1, -(2**63)),
        ),
    }
    constraints = [
        PrimaryKey("parent", ("id",)),
        ForeignKey("child", ("id",), "parent"),
        PrimaryKey("child", ("kind", "id")),
    ]
    report_df = check_constraints(tables.get, constraints)
    assert rows_of(report_df) == [
        ("foreign", "child", "parent", VALID_ROW_COUNT + 7, 3),
        ("primary", "child", "", VALID_ROW_COUNT + 7, 4),
        ("primary", "parent", "", VALID_ROW_COUNT + 3, 3),
    ]
    assert count_shuffled_rows(report_df) < VALID_ROW_COUNT // 10


def test_string_keys_are_prefiltered_by_range_without_suffix_collisions(large):
    def make_table(*extra_keys):
        valid_df = large.range(VALID_ROW_COUNT).selectExpr("concat('ev-', id) AS id")
        return materialize(
            valid_df.union(
                large.createDataFrame([(key,) for key in extra_keys], "id string")
            )
        )

    edge_cases = [
        "",
        "7",
        "07",
        "0",
        "-",
        "x",
        "x0",
        "x00",
        "x50",
        "x 1",
        "x+1",
        "x01",
        "x01\n",
        "é",
        "é٠١",
    ]
    tables = {
        "parent": make_table(*edge_cases, "ev-4321", None),
        "child": make_table(*edge_cases, None, "ev-04321", "x-", "x51", "x51"),
    }
    report_df = check_constraints(
        tables.get,
        [PrimaryKey("parent", ("id",)), ForeignKey("child", ("id",), "parent")],
    )
    assert rows_of(report_df) == [
        ("foreign", "child", "parent", VALID_ROW_COUNT + 20, 4),
        ("primary", "parent", "", VALID_ROW_COUNT + 17, 3),
    ]
    assert count_shuffled_rows(report_df) < VALID_ROW_COUNT // 10
