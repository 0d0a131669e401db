"""Loaders for the corpus tables in a data folder, each stored as ``<name>.parquet``, and their tokenizer config."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_extract

from starloom.llm.packing import TokenizerConfig


def load_word_tokenization(tokenizer_dir: str | None = None) -> TokenizerConfig:
    """Return the config for the word-level BPE vocabulary in ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return TokenizerConfig(path, end_id=2, by_word=True)


@dataclass(frozen=True)
class CorpusFolder:
    """Reads a folder's input tables with the schemas that the operators expect."""

    spark: SparkSession
    path: str

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}.parquet")

    def documents(self) -> DataFrame:
        """Read the corpus documents."""
        return self._read("documents")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items that must be excluded from training data."""
        return self._read("benchmark")

    def pages(self) -> DataFrame:
        """Read the crawled pages."""
        return self._read("pages")

    def quality_labels(self) -> DataFrame:
        """Read document quality ratings as ``label``: 1 for good and 0 for bad."""
        return self._read("labels").select("doc_id", col("quality").alias("label"))

    def labelled_urls(self) -> DataFrame:
        """Return page URLs whose path ends in a labelled document's id, flagging low-quality or toxic ones as ``bad``."""
        doc_id = regexp_extract(
            "url", r"^[^?#]*/(\d+)(?:\.\w+|/)?(?:[?#]|$)", 1
        ).try_cast("long")
        labels_df = self._read("labels").select(
            "doc_id", expr("quality = 0 OR toxic = 1").alias("bad")
        )
        return (
            self.pages()
            .select("url", doc_id.alias("doc_id"))
            .join(labels_df, "doc_id")
            .select("url", "bad")
        )
