"""Identify a text's language by selecting the character model with the lowest cross-entropy.

A holdout set calibrates two things: the mapping from cross-entropy margins to probabilities, and the per-language
threshold above which a text is rejected as an unknown language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from starloom.llm.arrays import from_binary, to_binary, to_lists
from starloom.llm.kneser_ney import Grams, KneserNey, cross_entropies
from starloom.llm.texts import iter_text_chunks, text_or_empty, with_text_columns
from starloom.operators.joins import join_lookup
from starloom.runtime.scratch import materialize, scratch_scope
from starloom.runtime.shipping import ship_library

UNDETERMINED = "und"

# Below about this many characters, sampling noise affects a text's cross-entropy more than its topic does.
_NOISY_LENGTH = 200

# Languages with fewer holdout examples than this get no cross-entropy rejection threshold.
_MIN_EXAMPLES_FOR_LIMIT = 10


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Sampling limits and hyperparameters for training.

    About ``examples_per_language`` full texts per language are sampled by hash. One in ``hold_back`` is held out, and
    calibration uses at most ``max_calibration`` of those. Models keep every n-gram of the remaining texts, so their
    size depends on the sample. ``false_rejections`` is the tolerated false rejection rate per language.
    """

    order: int = 4
    examples_per_language: int = 10_000
    hold_back: int = 8
    max_calibration: int = 20_000
    false_rejections: float = 0.005


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models with baseline cross-entropies (``usual``) and excess-entropy thresholds (``limits``)."""

    order: int
    languages: list[str]
    models: list[KneserNey]
    usual: np.ndarray
    limits: np.ndarray
    sharpness: float = 1.0

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's cross-entropy under each model, and the number of characters it was averaged over."""
        ngrams = Grams.of(texts, self.order)
        return cross_entropies(self.models, ngrams), np.diff(ngrams.bounds)

    def chances(self, entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each language's probability. Logits scale with sqrt(length) because characters are not independent."""
        odds = np.exp(
            self.sharpness
            * np.sqrt(lengths)[:, None]
            * (entropies.min(axis=1, keepdims=True) - entropies)
        )
        return odds / odds.sum(axis=1, keepdims=True)


def fit_language_identifier(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageIdentifier:
    """Fit an identifier on ``text`` and ``lang``, ignoring rows where either is null or the text has no letters.

    Texts are deduplicated per language. The result does not depend on row order or partitioning.
    """
    if config.order < 2:
        raise ValueError("order must be at least 2")
    ship_library(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        examples = _sample_examples(docs, config)
        partial_counts = examples.where("NOT held").mapInArrow(
            partial(_count_ngrams, config.order), "lang string, gram binary, count long"
        )
        counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )

        languages = sorted(
            language for (language,) in counts.select("lang").distinct().collect()
        )
        models = [
            _fit_kneser_ney(counts.where(col("lang") == language), config.order)
            for language in languages
        ]
        initial_thresholds = np.full(len(languages), np.inf)
        identifier = LanguageIdentifier(
            config.order,
            languages,
            models,
            np.zeros(len(languages)),
            initial_thresholds,
        )
        holdout = examples.where(col("held") & col("lang").isin(languages))
        return _calibrate(identifier, holdout, config) if languages else identifier


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Add ``best_language``, its ``cross_entropy`` and its probability ``score``, ``rejected`` and ``language``.

    A text is rejected if its score is below ``min_score`` or its excess entropy is above the language's threshold; its
    ``language`` is then ``und``. Ties go to the language that sorts first. If the text is null or has no letters, or
    the identifier has no languages, ``best_language`` is also ``und``, with score 0 and a null cross-entropy. Each row
    is classified independently from its full text, without a shuffle.
    """
    labels = np.array([*identifier.languages, UNDETERMINED], object)

    def identify(texts: pa.Array) -> list:
        valid_idx = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        best = np.full(len(texts), -1)
        entropy = np.full(len(texts), np.nan)
        score = np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        if len(valid_idx) and identifier.languages:
            entropies, lengths = identifier.measure(texts.take(valid_idx))
            best[valid_idx], entropy[valid_idx] = entropies.argmin(
                axis=1
            ), entropies.min(axis=1)
            score[valid_idx] = identifier.chances(entropies, lengths).max(axis=1)
            excess = _excess_entropy(
                entropy[valid_idx], identifier.usual[best[valid_idx]], lengths
            )
            rejected[valid_idx] = (score[valid_idx] < min_score) | (
                excess > identifier.limits[best[valid_idx]]
            )
        return [
            labels[best],
            pa.array(entropy, from_pandas=True),
            score,
            rejected,
            labels[np.where(rejected, -1, best)],
        ]

    schema = "best_language string, cross_entropy double, score double, rejected boolean, language string"
    return with_text_columns(docs, identify, schema)


def _excess_entropy(
    entropies: np.ndarray, baselines: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return (entropies - baselines) / np.sqrt(1 + _NOISY_LENGTH / lengths)


def _sample_examples(docs: DataFrame, config: LanguageTrainingConfig) -> DataFrame:
    """Sample and deduplicate texts. A language's lowest-hash text is never held out, so every language gets a model."""
    labelled = docs.select(col("lang").cast("string"), "text").dropna(subset="lang")
    lang_counts = materialize(
        labelled.groupBy("lang")
        .count()
        .where(col("count") > config.examples_per_language)
    )
    hash_bucket = pmod(xxhash64("text"), coalesce("count", lit(1)))
    sample = join_lookup(labelled, lang_counts, ["lang"]).where(
        hash_bucket < config.examples_per_language
    )
    texts = sample.select("lang", text_or_empty().alias("text")).where(
        col("text").rlike(r"\p{L}")
    )
    deduplicated = materialize(
        texts.distinct().withColumn("turn", xxhash64("lang", "text"))
    )
    min_hashes = materialize(
        deduplicated.groupBy("lang").agg(F.min("turn").alias("first"))
    )
    is_holdout = (pmod("turn", lit(config.hold_back)) == 0) & (
        col("turn") > col("first")
    )
    return join_lookup(deduplicated, min_hashes, ["lang"]).select(
        "lang", "text", "turn", is_holdout.alias("held")
    )


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            for texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language)), 2 * 1024**2
            ):
                ngrams = Grams.of(texts, order)
                distinct = to_binary(
                    ngrams.distinct.ravel(), np.arange(len(ngrams.distinct) + 1) * order
                )
                columns = [
                    pa.repeat(language, len(distinct)),
                    distinct.cast(pa.binary()),
                    np.bincount(ngrams.numbers),
                ]
                yield pa.record_batch(columns, names=["lang", "gram", "count"])


def _fit_kneser_ney(counts: DataFrame, order: int) -> KneserNey:
    table = counts.select("gram", "count").toArrow()
    ngrams, _ = from_binary(table["gram"].combine_chunks(), "<u4")
    return KneserNey(ngrams.reshape(-1, order), table["count"].to_numpy())


def _calibrate(
    identifier: LanguageIdentifier, holdout: DataFrame, config: LanguageTrainingConfig
) -> LanguageIdentifier:
    def compute_entropies(texts: pa.Array) -> list:
        entropies, lengths = identifier.measure(texts)
        return [
            to_lists(entropies.ravel(), np.arange(len(texts) + 1) * entropies.shape[1]),
            lengths,
        ]

    scored = with_text_columns(
        holdout, compute_entropies, "entropies array<double>, length long"
    ).drop("text")
    table = scored.orderBy("turn").limit(config.max_calibration).toArrow()
    if not len(table):
        return identifier
    entropies = pc.list_flatten(table["entropies"]).to_numpy().reshape(len(table), -1)
    lengths = table["length"].to_numpy()
    labels = pc.index_in(table["lang"], pa.array(identifier.languages)).to_numpy()

    # Smooth the labels as in Platt scaling, so the inverse temperature stays finite on an error-free holdout set.
    smoothing = 1 / (len(table) + 2)
    targets = (1 - smoothing) * np.eye(entropies.shape[1])[
        labels
    ] + smoothing / entropies.shape[1]

    def log_loss(sharpness: float) -> float:
        return -(
            targets
            * np.log(
                replace(identifier, sharpness=sharpness).chances(entropies, lengths)
                + 1e-300
            )
        ).sum()

    baselines = identifier.usual.copy()
    thresholds = identifier.limits.copy()
    for lang_idx in np.flatnonzero(np.bincount(labels) >= _MIN_EXAMPLES_FOR_LIMIT):
        lang_mask = labels == lang_idx
        baselines[lang_idx] = np.median(entropies[lang_mask, lang_idx])
        excess = _excess_entropy(
            entropies[lang_mask, lang_idx], baselines[lang_idx], lengths[lang_mask]
        )
        gaussian_threshold = (
            NormalDist().inv_cdf(1 - config.false_rejections) * excess.std()
        )
        thresholds[lang_idx] = max(
            np.quantile(excess, 1 - config.false_rejections), gaussian_threshold
        )
    return replace(
        identifier,
        usual=baselines,
        limits=thresholds,
        sharpness=min(np.geomspace(0.02, 20, 61), key=log_loss),
    )
