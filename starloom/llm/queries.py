"""Predefined queries that run the corpus operators on a data folder. Every public function takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from starloom.llm.corpus_folder import CorpusFolder, load_word_tokenization
from starloom.llm.credentials import CREDENTIAL_PATTERNS, find_credentials
from starloom.llm.decontamination import find_contamination
from starloom.llm.language_id import fit_language_identifier, identify_languages
from starloom.llm.language_model import fit_language_model, score_documents
from starloom.llm.line_dedup import remove_repeated_lines
from starloom.llm.near_duplicates import find_near_duplicates
from starloom.llm.packing import tokenize_and_split, pack_pieces
from starloom.llm.quality_classifier import fit_quality_classifier, score_quality
from starloom.llm.quality_rules import apply_quality_rules, fit_quality_rules
from starloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    mine_token_rules,
)

SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)

MIN_QUALITY_SCORE = 0.7


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a document to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credential spans, with counts and a digest of the strong ones.

    A strong span covers the full match, so for an assignment it starts at the name. A weak span covers only the value.
    """

    def format_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            kind = when(span["strong"], span["kind"]).otherwise(
                concat(lit("weak_"), span["kind"])
            )
            start = when(span["strong"], span["match_start"]).otherwise(span["start"])
            pattern_position = array_position(
                lit([pattern.name for pattern in CREDENTIAL_PATTERNS]), span["kind"]
            )
            return struct(
                start,
                pattern_position,
                concat_ws(":", kind, start, span["end"]).alias("text"),
            )

        return array_join(sort_array(transform(spans, to_sortable_entry))["text"], ",")

    def count_strong_spans(kind: str) -> Column:
        return (
            size(F.filter(strong_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    strong_spans = F.filter("spans", lambda span: span["strong"])
    return find_credentials(CorpusFolder(spark, data_dir).documents()).select(
        "doc_id",
        *[
            count_strong_spans(pattern.name)
            for pattern in CREDENTIAL_PATTERNS
            if pattern.strong_from is not None
        ],
        sha2(format_spans(strong_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(F.filter("spans", lambda span: size(span["partners"]) > 0))
        .cast("long")
        .alias("n_linked"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the smallest id in its near-duplicate group."""
    return find_near_duplicates(CorpusFolder(spark, data_dir).documents())


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line, and report which were removed from each text."""
    deduplicated_df = remove_repeated_lines(
        CorpusFolder(spark, data_dir).documents().select("doc_id", "text")
    )
    removed_lines = col("removed_lines")
    return deduplicated_df.select(
        "doc_id",
        "text",
        size(removed_lines).cast("long").alias("n_removed"),
        array_join(removed_lines.cast("array<string>"), ",").alias("removed_lines"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as kept or rejected based on its text statistics."""
    folder = CorpusFolder(spark, data_dir)
    scored_df = apply_quality_rules(
        folder.documents(),
        fit_quality_rules(folder.documents(), folder.quality_labels()),
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a word n-gram classifier trained on three quarters of the labels."""
    folder = CorpusFolder(spark, data_dir)
    held_out = _in_fold(4, 2)
    weights = fit_quality_classifier(
        folder.documents(), folder.quality_labels().filter(~held_out)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(folder.documents(), weights).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain a benchmark item, with the item and the matching passage."""
    folder = CorpusFolder(spark, data_dir)
    return find_contamination(folder.documents(), folder.benchmark())


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on six sevenths of the corpus."""
    docs = CorpusFolder(spark, data_dir).documents()
    held_out = _in_fold(7, 2)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, using the site rules and rules mined from the labelled pages."""
    folder = CorpusFolder(spark, data_dir)
    classified_df = classify_urls(
        folder.pages(), SITE_RULES, mine_token_rules(folder.labelled_urls())
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "token_rule"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, with a checksum of each piece's token ids."""
    pieces_df = tokenize_and_split(
        CorpusFolder(spark, data_dir).documents(), load_word_tokenization()
    )
    return pack_pieces(
        pieces_df.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four fifths of the corpus."""
    docs = CorpusFolder(spark, data_dir).documents()
    held_out = _in_fold(5, 0)
    predictions_df = identify_languages(
        docs, fit_language_identifier(docs.filter(~held_out))
    )
    predicted_language = col("best_language").alias("lang_pred")
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        predicted_language,
        "score",
        "rejected",
        "cross_entropy",
    )
