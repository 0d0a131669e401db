"""A decision table classifier, trained in one counting pass and stored as a regular table.

Features are categorical and ordered from most to least informative. Each prefix of a row's features is
a context, and a context's rule predicts its most frequent label. Prediction uses the longest context that has
a rule, so unseen and rare values back off to a shorter context. Feature and label cardinality is unbounded,
because nothing is indexed or collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    min_by,
    size,
    sqrt,
)

from starloom.operators.dedup import top_n_per_key
from starloom.operators.joins import join_lookup

# A context with more than one feature gets a rule only if its top label leads by this many standard errors.
DECISIVE_MARGIN = 1.7


def _to_category_array(features: Sequence[Column]) -> Column:
    return array(*[feature.cast("string") for feature in features])


def learn_rules(
    examples: DataFrame, features: Sequence[Column], label_column: str
) -> DataFrame:
    """Return one rule per ``context``, with its ``label`` and ``support`` (the number of examples matching both)."""
    labelled = examples.filter(col(label_column).isNotNull())
    counts = labelled.groupBy(
        _to_category_array(features).alias("categories"),
        col(label_column).alias("label"),
    ).count()
    prefixes = array(
        *[F.slice("categories", 1, depth) for depth in range(len(features) + 1)]
    )
    label_counts = (
        counts.withColumn("context", explode(prefixes))
        .groupBy("context", "label")
        .agg(F.sum("count").alias("n"))
    )
    candidate_rules = (
        top_n_per_key(label_counts, ["context"], [desc("n"), "label"], 2, "place")
        .groupBy("context")
        .agg(
            min_by("label", "place").alias("label"),
            F.max("n").alias("support"),
            F.sum("n").alias("top_two"),
        )
    )
    is_significant = 2 * col("support") - col("top_two") >= DECISIVE_MARGIN * sqrt(
        "top_two"
    )
    return candidate_rules.filter((size("context") <= 1) | is_significant).drop(
        "top_two"
    )


def apply_rules(
    df: DataFrame, features: Sequence[Column], rules: DataFrame, prediction_column: str
) -> DataFrame:
    """Add ``prediction_column`` using the stored ``rules``. It is null only if there was no labelled training data."""
    depths = range(len(features), -1, -1)
    matched = df.withColumn("_categories", _to_category_array(features))
    for depth in depths:
        rules_at_depth = rules.filter(size("context") == depth).select(
            "context", col("label").alias(f"_label_{depth}")
        )
        matched = join_lookup(
            matched.withColumn("context", F.slice("_categories", 1, depth)),
            rules_at_depth,
            ["context"],
        )
    return matched.select(
        *df.columns,
        coalesce(*[f"_label_{depth}" for depth in depths]).alias(prediction_column),
    )
