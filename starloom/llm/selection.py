"""Select documents using small lookup tables, without shuffling the text of the rest of the corpus."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, xxhash64

from starloom.operators.key_filter import KeyFilter, unique_column_name
from starloom.runtime.scratch import materialize


def task_count(df: DataFrame, rows_per_task: int) -> int:
    """Return the number of tasks to use for a materialized table. The session setting is sized for the full texts."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / rows_per_task),
    )


def document_key() -> Column:
    """Return a composite key that identifies a document even if its id is null or duplicated. Sorts by id, nulls first."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def attach_sparse(
    docs: DataFrame, key: Column, values_df: DataFrame, output_col: str
) -> DataFrame:
    """Left-join ``value`` as ``output_col`` from a materialized table with one row per ``key``. Unmatched rows get null."""
    key_filter = KeyFilter(values_df.select("key"))
    join_key_col = unique_column_name(docs, f"{output_col}_key")
    lookup_df = values_df.select(
        col("key").alias(join_key_col), col("value").alias(output_col)
    ).hint("shuffle_hash")
    joined_df = (
        key_filter.maybe_in(docs, key)
        .join(lookup_df, key.eqNullSafe(col(join_key_col)), "left")
        .drop(join_key_col)
    )
    return (
        key_filter.surely_out(docs, key)
        .withColumn(output_col, lit(None))
        .union(joined_df)
    )


def drop_listed(docs: DataFrame, key: Column, excluded_keys_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``key`` against a materialized single-column table."""
    flag_col = unique_column_name(docs, "listed")
    flags_df = excluded_keys_df.toDF("key").distinct().withColumn("value", lit(True))
    return (
        attach_sparse(docs, key, flags_df, flag_col)
        .filter(col(flag_col).isNull())
        .drop(flag_col)
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_examples`` document ids, sampled by hash.

    ``labels`` has ``doc_id`` and ``label``. Only 0 and 1 are valid labels, and 0 takes precedence if a document has both.
    """
    valid_labels_df = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
    )
    matched_labels_df = valid_labels_df.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels_df = materialize(
        matched_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    return docs.select("doc_id", "text").join(broadcast(sampled_labels_df), "doc_id")
