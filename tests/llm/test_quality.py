"""Tests for document statistics, gradient-boosted trees and the n-gram classifier. Low-quality texts are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from starloom.llm.boosting import GradientBoosting
from starloom.llm.quality_classifier import Ftrl, fit_quality_classifier, score_quality
from starloom.llm.quality_rules import (
    apply_quality_rules,
    drop_low_quality,
    fit_quality_rules,
)
from starloom.llm.selection import labelled_sample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.samples import table
from tests.support import rows_of

LABELS_SCHEMA = "doc_id bigint, label int"


def counted(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def rated(spark):
    """Return 400 documents, every fourth one low quality, and labels for the first 300."""
    rng = random.Random(6)
    noise_templates = ["{0}###", "{0} |", "{0} {0}", "{0}!!"]
    templates = [
        "{0}" if doc_id % 4 else rng.choice(noise_templates) for doc_id in range(400)
    ]
    texts = [
        " ".join(map(template.format, generate_words(rng, rng.randint(25, 120))))
        for template in templates
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)] + [
        (None, 0),
        (1, None),
        (1, 1),
    ]
    return documents(spark, enumerate(texts)), table(spark, LABELS_SCHEMA, labels)


def test_statistics_match_reference_and_only_base_rules_apply_without_labels(spark):
    rng = random.Random(7)
    fragments = [
        "a",
        "A",
        "é😀",
        "#<",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "a b c d e f g h ",
        "a long line of text\n",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    texts += [
        " ".join(map(str, [*range(9), *range(9), *range(100, 100 + n_unique)]))
        for n_unique in (41, 42)
    ]
    docs = documents(spark, enumerate(texts))
    result_df = apply_quality_rules(
        docs, fit_quality_rules(docs, table(spark, LABELS_SCHEMA, []))
    )
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert rows_of(result_df, *columns) == [
        (doc_id, *counted(text)) for doc_id, text in enumerate(texts)
    ]
    assert result_df.filter("kept = base_failed OR score != 0.5").count() == 0


def test_boosting_enforces_monotonic_constraints():
    rng = np.random.default_rng(8)
    features = rng.random((3000, 3))
    signal = (
        features[:, 0]
        + np.sin(15 * features[:, 0]) / 3
        - features[:, 1]
        + 2 * abs(features[:, 2] - 0.5)
        - 0.5
    )
    labels = (signal + rng.normal(0, 0.1, 3000) > 0).astype(int)
    constrained, unconstrained = (
        GradientBoosting().fit(features, labels, np.array(signs))
        for signs in ([1, -1, 0], [0, 0, 0])
    )

    def prediction_deltas(model, column: int) -> np.ndarray:
        sweep = [
            np.where(np.arange(3) == column, value, features[:100])
            for value in np.linspace(0, 1, 80)
        ]
        return np.diff([model.predict(rows) for rows in sweep], axis=0)

    assert (
        prediction_deltas(constrained, 0).min() >= -1e-12
        and prediction_deltas(constrained, 1).max() <= 1e-12
    )
    assert prediction_deltas(unconstrained, 0).min() < -0.05
    assert ((constrained.predict(features) > 0.5) == labels).mean() > 0.85


def test_rules_drop_only_low_quality_held_out_documents(rated):
    docs, labels = rated
    model = fit_quality_rules(docs, labels)
    held_out_df = with_conflicting_columns(docs.filter("doc_id >= 300"))
    filtered_df = drop_low_quality(held_out_df.union(held_out_df), model)
    assert filtered_df.dtypes == held_out_df.dtypes
    assert rows_of(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in range(300, 400) if doc_id % 4 for _ in range(2)
    ]
    assert drop_low_quality(held_out_df.limit(0), model).count() == 0


def test_labelled_sample_is_bounded_and_resolves_conflicts_to_negative_label(
    spark, rated
):
    docs, labels = rated
    assert rows_of(labelled_sample(docs, labels, 50)) == rows_of(
        labelled_sample(docs.repartition(5), labels, 50)
    )
    assert labelled_sample(docs, labels, 50).count() == 50
    assert rows_of(
        labelled_sample(docs, table(spark, LABELS_SCHEMA, [(1, 1), (1, 0), (2, 7)]), 9),
        "label",
    ) == [(0,)]


def test_ftrl_update_matches_published_recurrence():
    optimizer = Ftrl(dimension=2, alpha=0.5, beta=1.0, l1=0.1, l2=0.2)
    state = np.zeros((2, 2))
    z = grad_sq_sum = weight = 0.0
    for value, label in [(1.0, 1), (2.0, 1), (0.5, 0), (1.0, 1)]:
        optimizer.update(state, np.array([1]), np.array([value]), label)
        gradient = (1 / (1 + math.exp(-weight * value)) - label) * value
        z += (
            gradient
            - (math.sqrt(grad_sq_sum + gradient**2) - math.sqrt(grad_sq_sum))
            / 0.5
            * weight
        )
        grad_sq_sum += gradient**2
        weight = (
            -(z - math.copysign(0.1, z))
            / ((1 + math.sqrt(grad_sq_sum)) / 0.5 + 0.2)
            * (abs(z) > 0.1)
        )
        assert optimizer.weights(state) == pytest.approx([0, weight])


def test_classifier_predicts_held_out_labels_regardless_of_partitioning(rated):
    docs, labels = rated
    weights = fit_quality_classifier(docs, labels, shard_examples=100)
    assert np.allclose(
        weights,
        fit_quality_classifier(docs.union(docs), labels, shard_examples=100),
        atol=1e-5,
    )
    scores = rows_of(
        score_quality(with_conflicting_columns(docs), weights).filter("doc_id >= 300"),
        "doc_id",
        "score",
    )
    assert [score >= 0.7 for _, score in scores] == [
        doc_id % 4 > 0 for doc_id in range(300, 400)
    ]


def test_classifier_fits_and_scores_edge_case_texts(spark):
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "no id")])
    weights = fit_quality_classifier(
        docs, table(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(9)]), epochs=1
    )
    scores = [
        score for _, score in rows_of(score_quality(docs, weights), "doc_id", "score")
    ]
    assert (
        all(0 <= score <= 1 for score in scores) and scores[1] == scores[2] == scores[3]
    )
    untrained_weights = fit_quality_classifier(
        docs.limit(0), table(spark, LABELS_SCHEMA, [])
    )
    assert set(
        rows_of(score_quality(docs.filter("doc_id < 2"), untrained_weights), "score")
    ) == {(0.5,)}
    assert score_quality(docs.limit(0), weights).count() == 0
