"""Score documents by logistic regression on hashed word n-grams, trained with FTRL-Proximal (McMahan et al., 2013)."""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from starloom.llm.arrays import combine_hashes, row_sums
from starloom.llm.boosting import sigmoid
from starloom.llm.gradients import sum_over_partitions
from starloom.llm.selection import labelled_sample
from starloom.llm.texts import (
    TextBuffer,
    iter_text_chunks,
    text_or_empty,
    with_text_columns,
)
from starloom.runtime.scratch import materialize, scratch_scope

# A word's shape is the set of character classes it contains. All other ASCII characters form one extra class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
)
_BIAS_INDEX = 0


def _class_bit(code: int) -> int:
    character = chr(code) if code < 128 else "a"
    class_index = next(
        (i for i, char_class in enumerate(_CHAR_CLASSES) if character in char_class),
        len(_CHAR_CLASSES),
    )
    return 0 if character in string.whitespace else 1 << class_index


_CLASS_BITS = bytes(map(_class_bit, range(256)))


def hashed_ngrams(column: pa.Array, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Return four feature indices per word and the word offsets of each text. Index 0 is reserved for the bias.

    The features are the unigram and bigram starting at each word, both verbatim and as word shapes. A shape also
    encodes whether the next word is identical. Shapes let the model generalise to words not seen in training.
    """
    buffer = TextBuffer(column)
    words = buffer.words()
    has_next = words.remaining > 1
    equals_next = has_next & (words.hashes == np.roll(words.hashes, -1))
    shapes = combine_hashes(
        np.bitwise_or.reduceat(buffer.translate(_CLASS_BITS, np.uint8), words.starts),
        equals_next,
    )
    ngram_hashes = np.column_stack(
        [
            words.hashes,
            words.ngrams(2),
            shapes,
            combine_hashes(shapes, np.roll(shapes, -1) * has_next),
        ]
    )
    return ((ngram_hashes >> 32) * (dimension - 1) >> 32).view(
        np.int64
    ) + 1, words.bounds


@dataclass(frozen=True)
class Ftrl:
    """FTRL hyperparameters. The state has two rows: per-feature sums of adjusted gradients (z) and squared gradients (n)."""

    dimension: int = 2**20
    alpha: float = 2.0
    beta: float = 0.02
    l1: float = 0.002
    l2: float = 0.001

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far. L1 sets weakly supported weights to exactly 0."""
        z, n = state
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self,
        state: np.ndarray,
        feature_indices: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update ``state`` in place from one example, given as distinct feature indices and their values."""
        z, n = feature_state = state[:, feature_indices]
        weights = self.weights(feature_state)
        gradient = (sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        state[:, feature_indices] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    epochs: int = 3,
    shard_examples: int = 2_500,
    learner: Ftrl = Ftrl(),
) -> np.ndarray:
    """Fit feature weights on at most ``max_examples`` documents with ``labels`` (``doc_id``, ``label`` 0 or 1).

    The examples are materialized once, in shards of about ``shard_examples`` rows and in deterministic hash order.
    Each epoch trains on the shards in parallel and averages their states. Null labels and ids are ignored, and
    duplicate ids are resolved by keeping the maximum text. With no examples, all weights are 0.
    """
    state = np.zeros((2, learner.dimension), np.float32)
    with scratch_scope(docs.sparkSession):
        sample_df = labelled_sample(docs, labels, max_examples)
        num_examples = sample_df.select("doc_id").distinct().count()
        shard_id = pmod(
            F.hash("doc_id"), lit(math.ceil(num_examples / shard_examples) or 1)
        )
        sharded_df = sample_df.withColumn("shard", shard_id).repartition("shard")
        examples_df = sharded_df.groupBy("shard", "doc_id", "label").agg(
            F.max(text_or_empty()).alias("text")
        )
        examples_df = materialize(
            examples_df.sortWithinPartitions("shard", xxhash64("doc_id")),
            partitionBy="shard",
        )
        for _ in range(epochs if num_examples else 0):
            state = (
                state
                + sum_over_partitions(
                    examples_df, partial(_train_shards, learner, state), state.shape
                )
                / num_examples
            )
    return learner.weights(state)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``, the probability of label 1, without a shuffle.

    Feature values are counts normalised by the word count of the full text. A null or blank text is scored on the
    bias alone. Each row is scored independently, using only its text.
    """

    def score_chunk(texts: pa.Array) -> list:
        feature_indices, offsets = hashed_ngrams(texts, len(weights))
        weight_sums = row_sums(
            weights[feature_indices.ravel()],
            offsets * feature_indices.shape[1],
            np.float64,
        )
        return [
            sigmoid(
                weights[_BIAS_INDEX] + weight_sums / np.maximum(np.diff(offsets), 1)
            )
        ]

    return with_text_columns(docs, score_chunk, "score double")


def _train_shards(
    learner: Ftrl, start: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Train on each shard from the ``start`` state and return the sum of the state deltas, weighted by shard size."""
    examples = (
        example
        for batch in batches
        for example in zip(
            batch["shard"].to_pylist(),
            batch["label"].to_pylist(),
            _feature_vectors(batch["text"], learner),
        )
    )
    delta_sum = np.zeros_like(start)
    for _, shard in groupby(examples, itemgetter(0)):
        state, num_examples = start.copy(), 0
        for _, label, (feature_indices, values) in shard:
            learner.update(state, feature_indices, values, label)
            num_examples += 1
        delta_sum += num_examples * (state - start)
    return delta_sum


def _feature_vectors(
    column: pa.Array, learner: Ftrl
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for texts in iter_text_chunks(column):
        ngrams, offsets = hashed_ngrams(texts, learner.dimension)
        for doc_ngrams in np.split(ngrams, offsets[1:-1]):
            feature_indices, counts = np.unique(doc_ngrams, return_counts=True)
            yield np.append(feature_indices, _BIAS_INDEX), np.append(
                counts / max(len(doc_ngrams), 1), 1.0
            )
