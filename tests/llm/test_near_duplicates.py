"""Test SuperMinHash, connected components and near-duplicate clustering against reference implementations."""

import random
from itertools import combinations

import numpy as np
import pytest

from starloom.llm.arrays import sizes_to_offsets, combine_hashes
from starloom.llm.components import LINKS_SCHEMA, connected_components
from starloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from starloom.llm.superminhash import compute_signatures
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows_of


def reference_connected_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        roots = {
            node: min_root if root == max_root else root for node, root in roots.items()
        }
    return roots


def brute_force_near_duplicates(texts: list) -> list[tuple]:
    word_lists = [split_words(text, lower=True) for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in word_lists
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingles), 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    return [
        (i, len(shingles[i]), root, i == root)
        for i, root in reference_connected_components(
            range(len(shingles)), edges
        ).items()
    ]


def test_early_stopping_signatures_match_full_permutations():
    num_slots, sizes = 16, [1, 0, 3, 40, 400]
    elements = np.random.default_rng(1).integers(
        2**63, size=sum(sizes), dtype=np.uint64
    )
    for signature, set_elements in zip(
        compute_signatures(elements, sizes_to_offsets(sizes), num_slots),
        np.split(elements, np.cumsum(sizes)),
    ):
        min_hashes = [2**63 - 1] * num_slots
        for element in set_elements:
            permutation = list(range(num_slots))
            for rank, hash_value in enumerate(
                combine_hashes(
                    np.full(num_slots, element), np.arange(num_slots)
                ).tolist()
            ):
                swap_index = rank + ((hash_value >> 32) * (num_slots - rank) >> 32)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                min_hashes[permutation[rank]] = min(
                    min_hashes[permutation[rank]], rank << 32 | hash_value & 0xFFFFFFFF
                )
        assert signature.tolist() == min_hashes


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(2).integers(2**63, size=(1500, 40), dtype=np.uint64)
    left, right = (
        compute_signatures(subsets.ravel(), np.arange(1501) * 35, 240)
        for subsets in (unions[:, :35], unions[:, 5:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.003)
    assert estimates.var() < 0.7 * 0.75 * 0.25 / 240


def test_connected_components_of_chain_star_and_random_graphs(large):
    rng = random.Random(3)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 300))]
    edges += [rng.sample(range(300, 500), 2) for _ in range(120)]
    roots_df = connected_components(
        large.createDataFrame([(max(edge), min(edge)) for edge in edges], LINKS_SCHEMA)
    )
    assert rows_of(roots_df) == [
        item
        for item in reference_connected_components(range(1000), edges).items()
        if item[0] != item[1]
    ]


@pytest.mark.parametrize(("session", "block_seats"), [("spark", 1024), ("large", 3)])
def test_near_duplicate_clusters_match_brute_force(request, session, block_seats):
    rng = random.Random(4)
    shared_prefix = generate_words(rng, 60)
    unique_words = [f"w{i}" for i in range(44)]
    originals = [generate_words(rng, rng.randint(30, 200)) for _ in range(12)]
    rows = [
        apply_random_edits(rng, original, rng.randrange(6))
        for original in originals
        for _ in range(8)
    ]
    rows += [shared_prefix + generate_words(rng, rng.randint(2, 40)) for _ in range(40)]
    rows += [
        unique_words,
        unique_words[:34],
        unique_words[11:],
        ["Two", "Words"],
        ["two", "\n", "words"],
        ["É"],
        ["é"],
    ]
    texts = [*map(" ".join, rows), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    docs_df = documents(request.getfixturevalue(session), enumerate(texts))
    assert rows_of(
        find_near_duplicates(docs_df, block_seats=block_seats)
    ) == brute_force_near_duplicates(texts)


def test_null_ids_are_not_clustered_and_duplicate_ids_merge_clusters(spark):
    rows = [(None, "a"), (1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, None)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows_of(deduped_df, "doc_id", "kept") == [
        (None, "own"),
        (1, "own"),
        (1, "own"),
        (4, "own"),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
