"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pytest

from starloom.llm import line_dedup
from starloom.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from starloom.runtime.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows_of


def brute_force_line_dedup(texts: list, threshold_pct: int) -> list[tuple]:
    seen_sets, results = [], []
    for doc_id, text in enumerate(texts):
        lines, removed = (text or "").split("\n"), []
        for line_no, line in enumerate(lines):
            words = set(split_words(line.lower()))
            if words and any(
                100 * len(words & other) >= threshold_pct * len(words | other)
                for other in seen_sets
            ):
                removed.append(line_no)
            seen_sets.append(words)
        results.append(
            (
                doc_id,
                text
                and "\n".join(line for i, line in enumerate(lines) if i not in removed),
                removed,
            )
        )
    return results


@pytest.mark.parametrize(
    ("session", "percent", "lane_rows"), [("spark", 90, 1024), ("large", 60, 4)]
)
def test_line_dedup_matches_brute_force(request, session, percent, lane_rows):
    rng = random.Random(5)
    originals = [generate_words(rng, size) for size in (7, 9, 10, 19, 20, 40, 40, 300)]
    lines = [
        apply_random_edits(rng, original, rng.randrange(6))
        for original in originals
        for _ in range(25)
    ]
    lines += [generate_words(rng, rng.randrange(6)) for _ in range(150)]
    unique_words = [f"W{i}" for i in range(20)]
    lines += [
        unique_words,
        unique_words[:18],
        unique_words[3:],
        ["\t", *map(str.lower, reversed(unique_words)), "\r"],
    ]
    rng.shuffle(lines)
    texts = (
        ["\n".join(map(" ".join, lines[start::40])) for start in range(40)]
        + 2 * EDGE_CASE_TEXTS
        + ["a\n" * 3000]
    )
    docs_df = documents(request.getfixturevalue(session), enumerate(texts))
    assert rows_of(
        remove_repeated_lines(docs_df, percent, lane_rows)
    ) == brute_force_line_dedup(texts, percent)


def test_null_ids_sort_first_and_duplicate_rows_get_same_result(spark):
    many_lines = "\n".join(map(str, range(100_000)))
    rows = [
        (None, "a b"),
        (1, "b A\nc"),
        (1, "b A\nc"),
        (2, "c\n"),
        (3, None),
        (4, " "),
        (5, f"c\n{many_lines}"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert rows_of(deduped_df, "doc_id", "text") == [
        (None, "a b"),
        (1, "c"),
        (1, "c"),
        (3, None),
        (4, " "),
        (5, many_lines),
    ]


def test_plans_avoid_python_udfs_and_per_row_word_count_copies(spark, monkeypatch):
    plans = []

    def spy_materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(line_dedup, "materialize", spy_materialize)
    assert remove_repeated_lines(materialize(documents(spark, []))).count() == 0
    assert not [
        node
        for plan in plans
        for node in ("Python", "Arrow", "Cartesian", "] AS levels")
        if node in plan
    ]
