"""Test the maximum-entropy language model against its definition, reference counts and held-out text."""

import math
import random
import tracemalloc
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD

from starloom.llm import language_model
from starloom.llm.language_model import (
    TrainingConfig,
    fit_language_model,
    score_documents,
)
from starloom.llm.maxent import MaxEnt
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows_of

SMALL_TRAINING_CONFIG = TrainingConfig(
    width=8, slots=2**12, head_tokens=40, steps=3, task_tokens=3000
)


@pytest.fixture
def model() -> MaxEnt:
    rng = np.random.default_rng(11)
    return replace(
        MaxEnt.untrained(rng.random(16), 4, 32), weights=rng.normal(size=(32, 4))
    )


def test_conditional_probabilities_sum_to_one(model):
    sequences = np.array([[3, 9, symbol] for symbol in range(16)])
    assert np.exp(
        model.log_probabilities(sequences.ravel(), np.arange(17) * 3)[2::3]
    ).sum() == pytest.approx(1)


def test_large_vocabulary_probabilities_start_at_priors_and_stay_normalized():
    masses = np.array([90_000, 700, 3, 2, 1])
    repeats = np.array([1, 2, 300, 4696, 1])
    untrained = MaxEnt.untrained(masses, 4, 32, repeats)
    trained = replace(untrained, weights=np.random.default_rng(16).normal(size=(32, 4)))
    inputs = (
        np.array([[4321, symbol] for symbol in range(5000)]).ravel(),
        np.arange(5001) * 2,
    )
    initial_probs, trained_probs = (
        np.exp(model.log_probabilities(*inputs)[1::2]) for model in (untrained, trained)
    )
    assert initial_probs == pytest.approx(
        np.repeat(masses, repeats) / (masses @ repeats), rel=1e-5
    )
    assert trained_probs.sum() == pytest.approx(1) and len(set(trained_probs)) == 5000


def test_gradient_matches_finite_differences(model):
    rng = np.random.default_rng(12)
    counts = np.zeros((2, 32, 4))
    symbols = rng.integers(16, size=5000)
    offsets = np.array([0, 1, 5000])
    direction = rng.normal(size=(32, 4))
    model.tally(symbols, offsets, counts)
    perturbed_models = [
        replace(model, weights=model.weights + eps * direction) for eps in (1e-6, -1e-6)
    ]
    loglik_plus, loglik_minus = (
        perturbed.log_probabilities(symbols, offsets).sum()
        for perturbed in perturbed_models
    )
    assert (loglik_plus - loglik_minus) / 2e-6 == pytest.approx(
        ((counts[0] - counts[1]) * direction).sum(), rel=1e-5
    )


def test_gradient_matches_finite_differences_for_classes_much_smaller_than_width():
    rng = np.random.default_rng(19)
    counts = np.zeros((2, 50, 32))
    untrained = MaxEnt.untrained(5000 // np.arange(1, 3001), 32, 50)
    trained = replace(untrained, weights=rng.normal(size=(50, 32)))
    direction = rng.normal(size=(50, 32))
    symbols = rng.zipf(1.1, 6000) % 3000
    offsets = np.array([0, 2, 6000])
    trained.tally(symbols, offsets, counts)
    perturbed_models = [
        replace(trained, weights=trained.weights + eps * direction)
        for eps in (1e-6, -1e-6)
    ]
    loglik_plus, loglik_minus = (
        perturbed.log_probabilities(symbols, offsets).sum()
        for perturbed in perturbed_models
    )
    assert (loglik_plus - loglik_minus) / 2e-6 == pytest.approx(
        ((counts[0] - counts[1]) * direction).sum(), rel=1e-5
    )


def test_counts_are_exact_for_high_frequency_outcome():
    counts = np.zeros((2, 10_000, 2))
    MaxEnt.untrained(np.array([1, 1]), 2, 10_000).tally(
        np.ones(200_000, int), np.array([0, 200_000]), counts
    )
    assert counts[0].sum(axis=0).tolist() == [0, 800_000] and np.array_equal(
        counts[0, :, 1], 2 * counts[1, :, 1]
    )


def test_exp_evaluations_are_bounded_by_weight_count(model, monkeypatch):
    sizes, original_exp = [], np.exp
    monkeypatch.setattr(
        np, "exp", lambda x, **kwargs: sizes.append(x.size) or original_exp(x, **kwargs)
    )
    model.log_probabilities(np.arange(5000) % 16, np.array([0, 5000]))
    assert sum(sizes) <= model.weights.size


def test_compute_bound_training_step_is_split_across_tasks(spark, monkeypatch):
    rng = random.Random(20)
    partition_counts = []
    original_sum_in_parts = language_model.sum_in_parts

    def spy_sum_in_parts(batch_df, *functions):
        partition_counts.append(batch_df.rdd.getNumPartitions())
        return original_sum_in_parts(batch_df, *functions)

    monkeypatch.setattr(language_model, "sum_in_parts", spy_sum_in_parts)
    docs_df = documents(
        spark, enumerate(" ".join(generate_words(rng, 200)) for _ in range(20))
    )
    fit_language_model(docs_df, TrainingConfig(width=8, slots=2**9, steps=1))
    assert partition_counts == [2]


def test_rare_and_unknown_word_scores_are_independent_of_chunk_size(spark, monkeypatch):
    rng = random.Random(21)
    texts = [" ".join(generate_words(rng, 30)) for _ in range(40)]
    fitted = fit_language_model(
        documents(spark, enumerate(texts[:30])), replace(SMALL_TRAINING_CONFIG, steps=1)
    )
    docs_df = documents(
        spark,
        [
            *enumerate(texts),
            (None, texts[0]),
            (1, texts[1]),
            (40, None),
            (41, "new " * 500),
        ],
    )
    baseline_scores = np.array(rows_of(score_documents(docs_df, fitted)), float)
    monkeypatch.setattr(language_model, "_CHUNK_BYTES", 500)
    chunked_scores = np.array(rows_of(score_documents(docs_df, fitted)), float)
    assert len(chunked_scores) == 44 and chunked_scores == pytest.approx(
        baseline_scores, nan_ok=True
    )


def test_base_scores_match_unigram_reference_including_tail_tokens(large):
    rng = random.Random(13)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, 50)).title() for _ in range(40)),
    ]
    tokenized_docs = [[*split_words(text, lower=True), None] for text in texts]
    counts = Counter(token for tokens in tokenized_docs[:30] for token in tokens)
    smoothed_total = counts.total() + len(counts) + 1
    docs_df = with_conflicting_columns(documents(large, enumerate(texts)))
    fitted = fit_language_model(docs_df.filter("doc_id < 30"), SMALL_TRAINING_CONFIG)
    assert (
        fitted.train_tokens == counts.total()
        and len(fitted.vocabulary.tokens) <= SMALL_TRAINING_CONFIG.head_tokens
    )
    for row, tokens in zip(
        rows_of(score_documents(docs_df, fitted)), tokenized_docs, strict=True
    ):
        base_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        assert row[1:4] == (
            len(tokens),
            sum(token in counts for token in tokens),
            pytest.approx(base_score, rel=1e-10),
        )
        assert -math.inf < row[4] < 0


def test_learns_word_order_regardless_of_partitioning(spark):
    rng = random.Random(14)
    phrases = [generate_words(rng, 4) for _ in range(6)]
    rows = [
        [word for phrase in rng.choices(phrases, k=30) for word in phrase]
        for _ in range(201)
    ]
    held_out_df = documents(
        spark, [(0, " ".join(rows[-1])), (1, " ".join(rng.sample(rows[-1], 120)))]
    )
    train_dfs = [
        documents(spark, enumerate(map(" ".join, rows[:-1])), num_partitions)
        for num_partitions in (1, 3)
    ]
    (ordered, shuffled), repartitioned = (
        rows_of(
            score_documents(held_out_df, fit_language_model(df, SMALL_TRAINING_CONFIG))
        )
        for df in train_dfs
    )
    assert ordered[4] > ordered[3] / 2 > ordered[3] > shuffled[4]
    assert repartitioned[0] == pytest.approx(ordered, rel=1e-4)


def test_head_and_tail_words_with_shared_prefix_predict_distinct_next_words(spark):
    pairs = [f"asked{i} answered{i}" for i in range(100)]
    mismatched_pairs = [f"asked{i} answered{(i + 1) % 100}" for i in range(100)]
    train_df = documents(
        spark,
        enumerate(
            f"{'so ' * repeats}{pair}" for pair in pairs for repeats in range(12)
        ),
    )
    docs_df = documents(
        spark,
        enumerate([*pairs, *mismatched_pairs, "new asked7 so newer answered7 newest"]),
    )
    configs = [SMALL_TRAINING_CONFIG, replace(SMALL_TRAINING_CONFIG, head_tokens=1000)]
    join_scores, broadcast_scores = (
        rows_of(score_documents(docs_df, fit_language_model(train_df, config)))
        for config in configs
    )
    assert all(
        matched[4] > mismatched[4]
        for matched, mismatched in zip(join_scores[:100], join_scores[100:200])
    )
    assert np.array(join_scores) == pytest.approx(np.array(broadcast_scores), rel=1e-4)


def test_training_does_not_hold_full_count_arrays_in_driver_memory(spark):
    rng = random.Random(17)
    docs_df = documents(
        spark, enumerate(" ".join(generate_words(rng, 200)) for _ in range(40))
    )
    tracemalloc.start()
    try:
        fitted = fit_language_model(docs_df, TrainingConfig(width=128, steps=2))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        fitted.symbols.weights.any()
        and peak_bytes < 2.5 * fitted.symbols.weights.nbytes
    )


def test_training_step_collects_one_value_per_weight_in_equal_partitions(
    spark, monkeypatch
):
    rng = random.Random(18)
    partition_bytes = []
    original_to_local_iterator = RDD.toLocalIterator

    def spy_to_local_iterator(rdd):
        partition_bytes.extend(
            sum(len(payload) for _, payload in partition)
            for partition in rdd.glom().collect()
        )
        return original_to_local_iterator(rdd)

    monkeypatch.setattr(RDD, "toLocalIterator", spy_to_local_iterator)
    docs_df = documents(
        spark, enumerate(" ".join(generate_words(rng, 200)) for _ in range(10))
    )
    weights = fit_language_model(
        docs_df, TrainingConfig(width=8, steps=1)
    ).symbols.weights
    assert sum(partition_bytes) == weights.nbytes and min(partition_bytes) == max(
        partition_bytes
    )


def test_model_fitted_on_empty_corpus_scores_every_row(spark):
    docs_df = documents(spark, [(None, "a b"), (1, None), (1, None)])
    fitted = fit_language_model(docs_df.limit(0), SMALL_TRAINING_CONFIG)
    assert [row[:4] for row in rows_of(score_documents(docs_df, fitted))] == [
        (None, 3, 0, 0),
        (1, 1, 0, 0),
        (1, 1, 0, 0),
    ]
    assert score_documents(docs_df.limit(0), fitted).count() == 0
