"""Training data pipeline: filter, deduplicate, decontaminate and pack raw documents.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. See the operators' docstrings for the handling of nulls, empty and long texts, ties and
duplicate rows. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from starloom.llm.corpus_folder import CorpusFolder, load_word_tokenization
from starloom.llm.decontamination import drop_contaminated, add_long_line_items
from starloom.llm.line_dedup import drop_repeated_lines
from starloom.llm.near_duplicates import drop_near_duplicates
from starloom.llm.packing import tokenize_and_split, pack_pieces
from starloom.llm.quality_rules import drop_low_quality, fit_quality_rules
from starloom.runtime.scratch import materialize_result


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the fixed rules or the trained decision trees, including null and empty texts."""
    return drop_low_quality(
        docs, fit_quality_rules(docs, CorpusFolder(spark, sf_dir).quality_labels())
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, drop documents that lose all their words, and recompute ``n_chars``."""
    deduplicated = drop_repeated_lines(docs)
    return (
        deduplicated.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduplicated
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, plus those with no words or no id."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, or a long line of an item whose other lines were removed upstream."""
    return drop_contaminated(
        docs, add_long_line_items(CorpusFolder(spark, sf_dir).benchmark())
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents as chunks of token ids, each with its checksum and its position in a training sequence."""
    return pack_pieces(tokenize_and_split(docs, load_word_tokenization())).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to the shared directory."""
    docs = CorpusFolder(spark, sf_dir).documents()
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
