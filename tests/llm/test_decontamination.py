"""Test benchmark decontamination against a dynamic programming edit distance reference."""

import random

from starloom.llm.decontamination import (
    drop_contaminated,
    edit_distances,
    find_contamination,
    add_long_line_items,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)
from tests.support import rows_of


def reference_edit_distances(pattern, text) -> list[int]:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[1:]


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def test_bit_parallel_edit_distances_match_reference():
    rng = random.Random(9)
    for _ in range(200):
        pattern, text = (rng.choices("abc", k=rng.randint(1, 90)) for _ in range(2))
        assert list(edit_distances(pattern, text)) == reference_edit_distances(
            pattern, text
        )


def test_finds_all_matches_within_max_edit_distance_regardless_of_block_size(spark):
    rng = random.Random(10)
    items = [generate_words(rng, size) for size in (2, 4, 5, 9, 10, 14, 25, 70)] + [
        ["ka"] * 10
    ]
    texts = [
        generate_words(rng, rng.randrange(9))
        + apply_random_edits(rng, item, rng.randrange(len(item) // 3 + 1))
        + suffix
        for item in items
        for suffix in [[], generate_words(rng, 20)] * 6
    ]
    expected = [
        (doc_id, item_id, distance, len(item) // 5)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := min(reference_edit_distances(item, text))) <= len(item) // 5
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    for block_bytes in (10**6, 300):
        assert (
            rows_of(
                find_contamination(docs_df, benchmark_df, block_bytes=block_bytes).drop(
                    "start", "end"
                )
            )
            == expected
        )


def test_ignores_case_and_punctuation_and_handles_edge_cases(spark):
    benchmark_df = benchmark(
        spark,
        [
            (7, "Élan mi, ne su ta."),
            (7, "Élan mi, ne su ta."),
            (8, None),
            (9, "?!"),
            (None, "zu"),
        ],
    )
    leaked_text = "😀 " * 20_000 + "ÉLAN  mi\nother su-ta ri"
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *enumerate(EDGE_CASE_TEXTS),
                (1, leaked_text),
                (1, leaked_text),
                (None, "zu"),
            ],
        )
    )
    assert rows_of(find_contamination(docs_df, benchmark_df)) == [
        (None, None, 0, 0, 0, 2),
        *[(1, 7, 1, 1, 40_000, 40_020)] * 2,
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and rows_of(
        clean_df, "doc_id", "text"
    ) == list(enumerate(EDGE_CASE_TEXTS))
    assert (
        find_contamination(docs_df, benchmark_df.limit(0)).count()
        == find_contamination(docs_df.limit(0), benchmark_df).count()
        == 0
    )


def test_long_benchmark_lines_can_be_matched_individually(spark):
    long_line = "a b c d e f g h i é"
    short_line = "k l m n o p q r s"
    benchmark_df = benchmark(spark, [(7, f"{long_line}\n{short_line}")])
    docs_df = documents(spark, enumerate([long_line, short_line]))
    assert find_contamination(docs_df, benchmark_df).count() == 0
    assert rows_of(
        find_contamination(docs_df, add_long_line_items(benchmark_df)),
        "doc_id",
        "item_id",
    ) == [(0, 7)]


def test_treats_invalid_utf8_as_replacement_characters(spark):
    docs_df = spark.sql("SELECT 1L AS doc_id, string(unhex('FF207A75')) AS text")
    assert rows_of(find_contamination(docs_df, benchmark(spark, [(7, "zu")]))) == [
        (1, 7, 0, 0, 2, 4)
    ]
