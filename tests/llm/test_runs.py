"""Tests for the built-in queries on sample data and the corpus pipeline on synthetic cases."""

import random
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm import queries
from starloom.llm.corpus_folder import load_word_tokenization
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)
from tests.samples import table
from tests.support import rows_of


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


def join_with_input(result_df, data_dir: str, table_name: str) -> pd.DataFrame:
    return result_df.toPandas().merge(
        pd.read_parquet(f"{data_dir}/{table_name}.parquet"), on="doc_id"
    )


def held_out(pdf: pd.DataFrame, num_folds: int, fold: int) -> pd.DataFrame:
    assert list(pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % num_folds == fold for doc_id in pdf.doc_id
    ]
    return pdf[pdf.held_out]


def test_quality_verdicts_match_labels(spark, sample):
    pdf = join_with_input(
        queries.quality_verdicts(spark, sample), sample, "labels"
    ).query("not base_failed")
    assert (pdf.kept == pdf.quality).mean() > 0.99


def test_quality_predictions_match_held_out_labels(spark, sample):
    pdf = held_out(
        join_with_input(queries.quality_scores(spark, sample), sample, "labels"), 4, 2
    )
    assert (pdf.predicted == pdf.quality).mean() > 0.97


def test_language_predictions_match_held_out_labels(spark, sample):
    pdf = held_out(
        join_with_input(
            queries.language_predictions(spark, sample), sample, "documents"
        ),
        5,
        0,
    )
    assert (pdf.lang_pred == pdf.lang).mean() > 0.99 and pdf.rejected.mean() < 0.06


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, sample):
    pdf = held_out(queries.language_model_scores(spark, sample).toPandas(), 7, 2)
    assert (pdf.score > pdf.base_score).mean() > 0.9


def test_detects_all_verbatim_benchmark_leaks(spark, sample):
    docs, items = (
        pd.read_parquet(f"{sample}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    verbatim = {
        (d.doc_id, i.item_id)
        for d in docs.itertuples()
        for i in items.itertuples()
        if i.text in d.text
    }
    detected = set(rows_of(queries.benchmark_leaks(spark, sample), "doc_id", "item_id"))
    assert verbatim and verbatim <= detected and len(detected) < 1.2 * len(verbatim)


def test_every_page_gets_a_verdict(spark, sample):
    pdf = queries.url_verdicts(spark, sample).toPandas()
    assert len(pdf) == len(pd.read_parquet(f"{sample}/pages.parquet")) and set(
        pdf.verdict
    ) == {"allow", "block"}


def write_corpus(spark, data_dir, texts: list, labels: list, items: list) -> str:
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)).withColumn("n_chars", lit(0).cast("long"))
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, "item_id bigint, text string", enumerate(items)).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_filters_injected_cases_and_packs_clean_documents(spark, tmp_path):
    rng = random.Random(22)
    clean = [" ".join(generate_words(rng, 100)) for _ in range(30)]
    benchmark_item, unique_line = (" ".join(generate_words(rng, 30)) for _ in range(2))
    low_quality = [" ### ".join(generate_words(rng, 50)) for _ in range(10)]
    injected = [
        f"{clean[0]}\n{unique_line}",
        clean[1],
        "\n".join(
            " ".join(part)
            for part in np.array_split(apply_random_edits(rng, clean[2].split(), 1), 3)
        ),
        " ".join([*generate_words(rng, 40), benchmark_item]),
    ]
    texts = [*clean, *injected, *low_quality, *EDGE_CASE_TEXTS]
    labels = [
        (doc_id, int(text not in low_quality)) for doc_id, text in enumerate(texts[:42])
    ]
    packed_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, texts, labels, [benchmark_item])
    )
    encodings = Tokenizer.from_file(load_word_tokenization().path).encode_batch(
        [*clean, unique_line], add_special_tokens=False
    )
    ids = [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]
    assert rows_of(packed_df, "doc_id", "ids", "ids_crc32") == [
        (n, row, zlib.crc32(row)) for n, row in enumerate(ids)
    ]


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).count()
        == 0
    )
