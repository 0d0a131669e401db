"""Filter documents on text statistics: two fixed rules, then gradient-boosted trees that learn the other thresholds."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from starloom.llm.boosting import GradientBoosting, Forest
from starloom.llm.selection import labelled_sample
from starloom.llm.text_statistics import (
    COUNT_NAMES,
    FEATURES,
    compute_text_counts,
    counts_to_features,
)
from starloom.llm.texts import with_text_columns
from starloom.operators.key_filter import unique_column_name

# Increasing any of these features must never raise the score, regardless of what the labels suggest.
MONOTONE_CONSTRAINTS = dict.fromkeys(
    ("symbol_share", "capital_share", "dup_line_share", "repeat_share", "echo_share"),
    -1,
)

_COUNTS_SCHEMA = ", ".join(f"{name} long" for name in COUNT_NAMES)


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    monotone_constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    boosting: GradientBoosting = GradientBoosting(),
) -> Forest:
    """Fit a quality model on text statistics, using ``labels`` (``doc_id``, ``label``: 1 good, 0 bad).

    Spark computes the statistics of at most ``max_examples`` labelled documents, and the trees are fitted on those
    rows. ``monotone_constraints`` names the features in which the score must be non-decreasing (1) or non-increasing
    (-1). Null labels and ids are ignored, and rows are deduplicated. With no examples, every document scores 0.5.
    """
    constraint_signs = np.zeros(len(FEATURES), int)
    constraint_signs[[FEATURES.index(name) for name in monotone_constraints]] = list(
        monotone_constraints.values()
    )
    sample_df = labelled_sample(docs, labels, max_examples)
    counts_df = with_text_columns(
        sample_df, lambda texts: compute_text_counts(texts).values(), _COUNTS_SCHEMA
    ).drop("text")
    examples = (
        counts_df.distinct().orderBy(counts_df.columns).limit(max_examples).toArrow()
    )
    features = counts_to_features(
        {name: examples[name].to_numpy() for name in COUNT_NAMES}
    )
    return boosting.fit(features, examples["label"].to_numpy(), constraint_signs)


def apply_quality_rules(
    docs: DataFrame,
    forest: Forest,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_score: float = 0.5,
) -> DataFrame:
    """Add each text's counts, the forest's ``score``, ``base_failed`` and ``kept``, without a shuffle.

    A document fails the base rules if it is too short or too repetitive, and is kept if it passes them and reaches
    ``min_score``. A null text is treated as empty, so it fails. Each row is evaluated independently, on its full text.
    """

    def evaluate_chunk(texts: pa.Array) -> list:
        counts = compute_text_counts(texts)
        score = forest.predict(counts_to_features(counts))
        word_counts = counts["n_words"]
        base_failed = (word_counts < min_words) | (
            100 * counts["n_repeat_words"] > max_repeat_percent * word_counts
        )
        return [
            *counts.values(),
            score,
            base_failed,
            ~base_failed & (score >= min_score),
        ]

    return with_text_columns(
        docs,
        evaluate_chunk,
        f"{_COUNTS_SCHEMA}, score double, base_failed boolean, kept boolean",
    )


def drop_low_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, with only their original columns."""
    struct_col = unique_column_name(docs, "row")
    return (
        apply_quality_rules(docs.select(struct("*").alias(struct_col), "text"), forest)
        .filter("kept")
        .select(f"{struct_col}.*")
    )
