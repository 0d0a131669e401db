"""Score texts with a maximum-entropy language model trained on every token of a corpus.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Every distinct training token gets
its own symbol (token id), used as both context and target: its rank by descending frequency. One extra symbol
represents out-of-vocabulary tokens. Before training, the model predicts from add-one smoothed unigram counts.

The full vocabulary stays in a table. Only a bounded head of frequent tokens is sent to the tasks; the rest are joined.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
)
from pyspark.sql.types import StructType

from starloom.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    row_sums,
    to_binary,
    to_lists,
)
from starloom.llm.gradients import sum_in_parts
from starloom.llm.maxent import (
    MaxEnt,
    PredictorPickleProxy,
    GradientAccumulator,
    weight_changes,
)
from starloom.llm.texts import (
    TextBuffer,
    iter_chunks,
    iter_text_chunks,
    text_or_empty,
    with_text_columns,
)
from starloom.operators.joins import join_long_lookup
from starloom.operators.ordering import with_row_number
from starloom.runtime.scratch import materialize, materialize_result, scratch_scope
from starloom.runtime.shipping import ship_library

SymbolTransform = Callable[[np.ndarray, np.ndarray], Sequence]

_END = 0

# Tokens in a chunk of this size share one traversal of the class hierarchy and one rare-symbol lookup.
_CHUNK_BYTES = 1536 * 1024

_LEAST_SLOTS = 2**16
_TOKENS_PER_SLOT = 6

# Shuffling and summing one gradient slot takes about as long as accumulating gradients for this many tokens.
_SLOT_COST_IN_TOKENS = 2


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Documents are hash-partitioned into ``steps`` batches, and each batch makes one synchronous update. A task
    processes about ``task_tokens`` tokens. ``width`` is the branching factor of the hierarchical softmax. All features
    are hashed into weight rows, whose number grows with the corpus up to ``slots``; with too few, hash collisions
    degrade the features of rare words. ``head_tokens`` affects only the query plan.
    """

    width: int = 32
    slots: int = 2**19
    head_tokens: int = 2**19
    steps: int = 6
    rate: float = 0.5
    damping: float = 4.0
    task_tokens: int = 4_000_000


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent ``tokens``, ordered by symbol, and a (``token``, ``symbol``) table for the ``rare`` ones."""

    tokens: np.ndarray
    rare: DataFrame
    unknown: int

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that fits every symbol; ``unknown`` is the largest symbol."""
        return np.min_scalar_type(self.unknown)

    def with_symbol_columns(
        self, docs: DataFrame, transform: SymbolTransform, schema: str
    ) -> DataFrame:
        """Replace ``text`` with the ``schema`` columns that ``transform`` computes from a chunk's symbols and bounds.

        Each chunk of texts lists its distinct non-head tokens in its first row. Their indices in that list serve as
        placeholders until the join resolves their symbols, so each token is looked up at most once per chunk.
        """
        head = pd.Index(self.tokens)
        head_size = len(self.tokens)
        unknown = self.unknown
        dtype = self.dtype
        base_schema = docs.drop("text").schema
        added_schema = StructType.fromDDL(schema)

        def encode_and_transform(texts: pa.Array) -> Sequence:
            tokens, bounds = _hash_tokens(texts)
            ranks = head.get_indexer(tokens)
            return transform(np.where(ranks < 0, unknown, ranks).astype(dtype), bounds)

        def encode_with_placeholders(texts: pa.Array) -> list:
            tokens, bounds = _hash_tokens(texts)
            codes = head.get_indexer(tokens)
            rare_positions = np.flatnonzero(codes < 0)
            rare_codes, rare_tokens = pd.factorize(tokens[rare_positions])
            codes[rare_positions] = head_size + rare_codes
            rare_lists = to_lists(
                rare_tokens, np.append(0, np.full(len(texts), len(rare_tokens)))
            )
            return [
                to_binary(codes.astype(np.uint32), bounds),
                rare_lists,
                np.arange(len(texts)),
            ]

        def resolve_and_transform(chunk: pa.Table, matches: pa.Table) -> pa.Table:
            codes, bounds = from_binary(chunk["codes"].combine_chunks(), np.uint32)
            symbols = codes.astype(dtype)
            rare_positions = np.flatnonzero(codes >= head_size)
            rare_symbols = np.full(len(rare_positions), unknown, dtype)
            rare_symbols[matches["place"].to_numpy()] = matches["symbol"].to_numpy()
            symbols[rare_positions] = rare_symbols[codes[rare_positions] - head_size]
            return pa.table(
                [*chunk.select(base_schema.names).columns, *transform(symbols, bounds)],
                base_schema.names + added_schema.names,
            )

        if head_size == unknown:
            return with_text_columns(
                docs, encode_and_transform, schema, _CHUNK_BYTES
            ).drop("text")
        encoded = with_text_columns(
            docs,
            encode_with_placeholders,
            "codes binary, rare array<long>, rows_before long",
            _CHUNK_BYTES,
        )
        chunk_id = monotonically_increasing_id() - col("rows_before")
        encoded = materialize(
            encoded.select(*base_schema.names, "codes", "rare", chunk_id.alias("chunk"))
        )
        lookup_keys = encoded.select(
            col("chunk").alias("asker"), posexplode("rare").alias("place", "token")
        )
        matches = join_long_lookup(lookup_keys, self.rare, ["token"], "inner").drop(
            "token"
        )
        cogrouped = (
            encoded.drop("rare").groupBy("chunk").cogroup(matches.groupBy("asker"))
        )
        return cogrouped.applyInArrow(
            resolve_and_transform, StructType([*base_schema, *added_schema])
        )


@dataclass(frozen=True)
class LanguageModel:
    """A ``vocabulary`` that encodes tokens, and a model over its ``symbols`` with an add-one unigram prior."""

    vocabulary: Vocabulary
    symbols: MaxEnt
    train_tokens: int
    distinct_tokens: int


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row, including duplicates. Null texts are treated as empty.

    If the input is empty, every token is unknown. The result does not depend on partitioning, up to rounding error.
    """
    if config.width not in range(2, 257, 2):
        raise ValueError("width must be an even number from 2 to 256")
    ship_library(docs.sparkSession)
    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token long, count long")
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )

    # Safe to collect: a corpus of n tokens has fewer than sqrt(2n) distinct frequencies.
    histogram = (
        counts.groupBy("count")
        .agg(count("*").alias("size"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    frequencies = histogram["count"].to_numpy()
    bin_sizes = histogram["size"].to_numpy()
    vocab_size = int(bin_sizes.sum())
    num_tokens = int(frequencies @ bin_sizes)
    in_head = col("count") > int(
        frequencies[np.cumsum(bin_sizes) > config.head_tokens].max(initial=0)
    )
    head = (
        counts.where(in_head)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )
    tail = counts.where(~in_head).select("token", (-col("count")).alias("rarity"))
    rare_lookup = materialize_result(
        docs.sparkSession,
        lambda: with_row_number(tail, ["rarity", "token"], "symbol", len(head)).drop(
            "rarity"
        ),
    )
    vocabulary = Vocabulary(head["token"].to_numpy(), rare_lookup, vocab_size)

    slots = min(max(num_tokens // _TOKENS_PER_SLOT, _LEAST_SLOTS), config.slots)
    untrained = MaxEnt.untrained(
        np.append(frequencies + 1, 1), config.width, slots, np.append(bin_sizes, 1)
    )
    model = (
        _train(texts, vocabulary, untrained, config, num_tokens)
        if num_tokens
        else untrained
    )
    return LanguageModel(vocabulary, model, num_tokens, vocab_size)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for every row.

    ``score`` is the log10 probability of the full text, and ``base_score`` is the same under an add-one unigram model.
    ``n_known`` counts in-vocabulary tokens. A null or blank text is a single end token. Each row is scored
    independently, even if its id is null or duplicated.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        PredictorPickleProxy(model.symbols)
    )
    unknown = model.vocabulary.unknown

    def score_chunk(symbols: np.ndarray, bounds: np.ndarray) -> list:
        predictor = broadcast_model.value
        log_counts = row_sums(predictor.log_masses(symbols), bounds, np.float64)
        log_probs = row_sums(
            predictor.log_probabilities(symbols, bounds), bounds, np.float64
        ) / math.log(10)
        return [
            np.diff(bounds),
            row_sums(symbols != unknown, bounds),
            log_counts,
            log_probs,
        ]

    schema = "n_tokens long, n_known long, log_counts double, score double"
    scored = model.vocabulary.with_symbol_columns(
        docs.select("doc_id", "text"), score_chunk, schema
    )
    log_total = math.log10(model.train_tokens + model.distinct_tokens + 1)
    scores = scored.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
        "score",
    )
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def _hash_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return the flattened token hashes with per-text offsets."""
    chunk_words = [
        TextBuffer(pc.ascii_lower(texts)).words() for texts in iter_chunks(column)
    ]
    tokens = np.concatenate(
        [
            np.insert(words.hashes.view(np.int64), words.bounds[1:], _END)
            for words in chunk_words
        ]
    )
    return tokens, sizes_to_offsets(
        np.concatenate([words.counts for words in chunk_words]) + 1
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_chunks(batch["text"], 32 * 1024**2):
            tokens = np.concatenate(
                [_hash_tokens(chunk)[0] for chunk in iter_text_chunks(texts)]
            )
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), names=["token", "count"]
            )


def _pack_symbols(symbols: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    return [to_binary(symbols, bounds).cast(pa.binary())]


def _tasks_per_step(num_tokens: int, slots: int, config: TrainingConfig) -> int:
    """Balance parallelism against per-task gradient shuffles. Total cost is lowest at sqrt(compute / shuffle) tasks."""
    tokens_per_step = num_tokens / config.steps
    optimal_tasks = round(math.sqrt(tokens_per_step / (slots * _SLOT_COST_IN_TOKENS)))
    return max(math.ceil(tokens_per_step / config.task_tokens), optimal_tasks)


def _train(
    texts: DataFrame,
    vocabulary: Vocabulary,
    model: MaxEnt,
    config: TrainingConfig,
    num_tokens: int,
) -> MaxEnt:
    """Train ``model`` in place, block by block. Gradient statistics, twice the model's size, stay on the executors."""
    spark = texts.sparkSession
    num_tasks = _tasks_per_step(num_tokens, len(model.weights), config)
    batched = texts.withColumn("step", pmod(F.hash("text"), lit(config.steps)))
    encode = partial(
        vocabulary.with_symbol_columns, batched, _pack_symbols, "symbols binary"
    )
    with scratch_scope(spark):
        encoded = materialize_result(spark, encode, partitionBy="step")
        for step in range(config.steps):
            batch = (
                encoded.where(col("step") == step).select("symbols").coalesce(num_tasks)
            )
            broadcast_model = spark.sparkContext.broadcast(PredictorPickleProxy(model))
            compute_gradients = partial(
                _compute_gradient_counts, broadcast_model, vocabulary.dtype
            )
            compute_updates = partial(
                weight_changes,
                rate=config.rate / math.sqrt(step + 1),
                damping=config.damping,
            )
            for block_id, updates in sum_in_parts(
                batch, compute_gradients, compute_updates
            ):
                model.move(block_id, updates)
            broadcast_model.destroy()
    return model


def _compute_gradient_counts(
    shared: Broadcast, dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    accumulator = GradientAccumulator(shared.value)
    for batch in batches:
        for chunk in iter_chunks(batch["symbols"], _CHUNK_BYTES):
            accumulator.add(*from_binary(chunk, dtype))
    return accumulator.blocks()
