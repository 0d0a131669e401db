"""Test character n-gram models against a recursive reference, and language ID on held-out synthetic text."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.kneser_ney import Grams, KneserNey, probabilities
from starloom.llm.language_id import (
    LanguageTrainingConfig,
    fit_language_identifier,
    identify_languages,
)
from tests.llm.corpus import documents, generate_words, with_conflicting_columns
from tests.samples import table
from tests.support import rows_of

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri",
    "bb": "ka lo sch ein ung ta",
    "cc": "да ми но ру ка",
}
LABELLED_SCHEMA = "lang string, text string"


def reference_ngram_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 2.0**-16
    backoff_prob = reference_ngram_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    if not context_counts:
        return backoff_prob
    return (
        max(counts[ngram] - discount, 0) + discount * len(context_counts) * backoff_prob
    ) / sum(context_counts)


def test_probabilities_match_interpolated_kneser_ney_reference():
    rng = random.Random(20)
    text = " ".join(generate_words(rng, 80))
    ngrams = Grams.of(pa.array([text.upper().replace(" ", " | 12\n")]), 3)
    model = KneserNey(ngrams.distinct, np.bincount(ngrams.numbers))
    counts = Counter(f"  {text}  "[start : start + 3] for start in range(len(text) + 2))
    query_ngrams = [
        *counts,
        *("".join(rng.choices("kalomé z", k=3)) for _ in range(100)),
    ]
    (actual,) = probabilities(
        [model], np.array([list(map(ord, ngram)) for ngram in query_ngrams])
    )
    assert actual == pytest.approx(
        [reference_ngram_probability(counts, ngram) for ngram in query_ngrams], rel=1e-5
    )


def test_classifies_held_out_texts_and_rejects_unknown_languages(spark):
    rng = random.Random(21)
    rows = [
        (lang, " ".join(generate_words(rng, rng.randint(15, 90), SYLLABLES[lang])))
        for lang in [*SYLLABLES] * 330
    ]
    train_df = table(
        spark, LABELLED_SCHEMA, [*rows[90:], (None, "ka"), ("dd", None), ("ee", "123")]
    )
    identifier = fit_language_identifier(
        train_df, LanguageTrainingConfig(examples_per_language=200)
    )
    assert identifier.languages == list(SYLLABLES)
    unknown_text = " ".join(generate_words(rng, 50, "xy qw zz ka ph"))
    texts = [
        *(text for _, text in rows[:90]),
        unknown_text,
        "ka",
        rows[0][1] * 400,
        None,
        "",
        "12 😀 ?",
    ]
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    predictions = rows_of(
        identify_languages(docs_df, identifier),
        "doc_id",
        "best_language",
        "language",
        "score",
    )
    assert [row[1] for row in predictions[:90]] == [lang for lang, _ in rows[:90]]
    assert sum(row[2] == "und" for row in predictions[:90]) <= 5
    assert predictions[90][1] in SYLLABLES and predictions[90][2] == "und"
    assert 0 < predictions[91][3] < 0.9 < predictions[92][3] <= 1
    assert [row[1:] for row in predictions[93:]] == [("und", "und", 0.0)] * 3


def test_fits_over_a_million_ngrams_without_truncation(spark):
    # Random characters simulate a language with a large alphabet.
    text = "".join(
        map(chr, random.Random(22).choices(range(0x4E00, 0x5000), k=1_050_000))
    )
    identifier = fit_language_identifier(
        table(spark, LABELLED_SCHEMA, [("aa", "ka lo mi"), ("zz", text)])
    )
    ngrams = Grams.of(pa.array([text]), identifier.order)
    reference_model = KneserNey(ngrams.distinct, np.bincount(ngrams.numbers))
    assert identifier.languages == ["aa", "zz"] and len(ngrams.distinct) > 1_000_000
    assert np.array_equal(
        *probabilities([identifier.models[1], reference_model], ngrams.distinct[::100])
    )


@pytest.mark.parametrize(
    ("examples", "best"),
    [([], "und"), ([("bb", "ka"), ("aa", "ka"), ("aa", "ka")], "aa")],
)
def test_returns_und_without_training_data_and_breaks_ties_alphabetically(
    spark, examples, best
):
    identifier = fit_language_identifier(table(spark, LABELLED_SCHEMA, examples))
    docs_df = documents(spark, [(None, "ka"), (None, "ka")])
    assert (
        rows_of(identify_languages(docs_df, identifier), "best_language")
        == [(best,)] * 2
    )
    assert identify_languages(docs_df.limit(0), identifier).count() == 0
