"""Find incidents that were probably reported more than once under different or mistyped ids.

Matching avoids pairwise comparisons. Each type of evidence defines a signature that duplicates share, and a row
is linked only to the earliest row with the same signature.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    overlay,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)

from starloom.functions.dates import DATE_COLUMNS
from starloom.operators.dedup import keep_first, split_unique_keys
from starloom.operators.frames import stack
from starloom.operators.joins import join_lookup, join_null_safe
from starloom.plans.incidents import NO_AREA_ID
from starloom.runtime.scratch import materialize

# Priors for the reporting process: the fraction of incidents that are re-entered under another id,
# and the fraction of those whose new id differs from the original by a single typo.
DUPLICATE_RATE = 0.002
MISTYPED_SHARE = 0.5

# Target rows per task when comparing ids, so that their variants can be sorted in memory.
ROWS_PER_TASK = 50_000

_KIND = ("hood_id", "location_type", "crime_type")
_DETAILS = (*DATE_COLUMNS, *_KIND)


def find_probable_duplicates(
    incidents: DataFrame, min_probability: float = 0.5
) -> DataFrame:
    """Return one row per suspected duplicate, with its original incident, the ``evidence`` and a ``probability``.

    'same_id': the ids match, ignoring case, whitespace and punctuation.
    'mistyped_id': day, neighbourhood, location type and crime type match, and the ids differ by one typo.
    'same_details': those details match and are rare enough in the neighbourhood to make a coincidence unlikely.
    """
    normalized_id = regexp_replace("event_id", r"[^\p{L}\p{N}]", "")
    rows = materialize(
        incidents.select(
            "line_no",
            "event_id",
            when(normalized_id != "", normalized_id)
            .otherwise(col("event_id"))
            .alias("bare_id"),
            *DATE_COLUMNS,
            "hood_id",
            *[
                coalesce(trim(name), lit("")).alias(name)
                for name in ("location_type", "crime_type")
            ],
        )
    )
    scored = _with_expected_matches(rows)
    unique_rows, remaining_rows = split_unique_keys(scored, ["bare_id"])
    same_id_matches = _match_by_signature(remaining_rows, ["bare_id"]).withColumns(
        {"evidence": lit("same_id"), "probability": lit(1.0)}
    )
    deduplicated = unique_rows.unionByName(
        materialize(keep_first(remaining_rows, ["bare_id", *_DETAILS], ["line_no"]))
    )
    candidates = stack(
        [
            same_id_matches,
            _match_mistyped_ids(deduplicated),
            _match_by_details(scored, min_probability),
        ]
    )
    candidates = candidates.filter(col("probability") >= min_probability)
    return keep_first(
        candidates, ["line_no"], [desc("probability"), "original", "evidence"]
    ).select(
        "line_no",
        "event_id",
        col("original.line_no").alias("original_line_no"),
        col("original.event_id").alias("original_event_id"),
        "evidence",
        "probability",
    )


def _match_by_signature(rows: DataFrame, signature: Sequence[str]) -> DataFrame:
    """Return rows that share a signature with an earlier row, with the earliest such row as ``original``."""
    duplicate_groups = (
        rows.groupBy(*signature)
        .agg(_earliest_record().alias("original"), count("*").alias("rows"))
        .filter("rows > 1")
    )
    return join_lookup(
        rows, materialize(duplicate_groups.drop("rows")), signature, "inner"
    ).filter(_is_duplicate())


def _earliest_record() -> Column:
    return F.min(struct("line_no", "event_id"))


def _is_duplicate() -> Column:
    return col("line_no") > col("original.line_no")


def _match_by_details(scored: DataFrame, min_probability: float) -> DataFrame:
    """Match rows on their details and score them against chance agreement, following Fellegi and Sunter (1969).

    Unknown details never match. Matching rows have the same probability, so rows below ``min_probability`` can be
    filtered out before grouping.
    """
    complete_rows = scored.filter(
        (col("hood_id") != NO_AREA_ID)
        & expr("location_type != '' AND crime_type != ''")
    )
    probability = _duplicate_probability(1 - MISTYPED_SHARE, lit(1.0))
    duplicates = _match_by_signature(
        complete_rows.filter(probability >= min_probability), _DETAILS
    )
    return duplicates.withColumns(
        {"evidence": lit("same_details"), "probability": probability}
    )


def _match_mistyped_ids(rows: DataFrame) -> DataFrame:
    """Find mistyped ids by comparing the id of each materialized row with the others from the same day.

    Ids are sequential, so unrelated incidents on the same day often have ids one typo apart. This false match rate
    is estimated per character position from incidents whose details differ, which cannot be duplicates. A typo in
    the last digit is therefore weak evidence, and one in a leading digit is strong. Identical ids must already be
    deduplicated, which bounds the rows sharing a variant by the id length times the alphabet size.

    Variants are never shuffled. Each task outputs only its duplicates and one sum per character position.
    """
    detail_counts = rows.groupBy(*_DETAILS).count()
    pair_count = F.sum("count") ** 2 - F.sum(col("count") ** 2)
    days = materialize(
        detail_counts.groupBy(*DATE_COLUMNS).agg(
            F.sum("count").alias("size"), pair_count.alias("pairs")
        )
    )
    unrelated_pairs = days.agg(F.sum("pairs")).first()[0] or 0.0

    variant_window = Window.partitionBy("form", *DATE_COLUMNS, "lane")
    details_window = Window.partitionBy("form", *DATE_COLUMNS, "lane", "kind")
    collisions = (
        _explode_id_variants(rows, days)
        .withColumn("near", count("*").over(variant_window))
        .filter("near > 1")
    )
    unrelated_count = col("near") - count("*").over(details_window)
    collisions = collisions.withColumns(
        {
            "unrelated": unrelated_count,
            "original": _earliest_record().over(details_window),
        }
    )
    typo_match = when(
        _is_duplicate(), struct("line_no", "event_id", "chance", "original")
    ).alias("slip")
    match_stats = materialize(
        collisions.groupBy("from_end", typo_match).agg(
            F.sum("unrelated").alias("unrelated")
        )
    )
    false_match_rate = ((F.sum("unrelated") + 0.5) / (unrelated_pairs + 1)).alias(
        "by_accident"
    )
    rates = materialize(match_stats.groupBy("from_end").agg(false_match_rate))
    matches = join_lookup(
        match_stats.filter(col("slip").isNotNull()).select("from_end", "slip.*"),
        rates,
        ["from_end"],
    )
    matches = keep_first(matches, ["line_no", "original"], [desc("by_accident")])
    probability = _duplicate_probability(MISTYPED_SHARE, col("by_accident"))
    return matches.withColumns(
        {"evidence": lit("mistyped_id"), "probability": probability}
    )


def _explode_id_variants(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Explode each id into its deletion variants, partitioned by day and ``lane``. The shuffle precedes the explode.

    If a day is too large for one task, its variants are hashed into buckets (``lane``), and each row is replicated
    to every bucket that contains one of its variants.
    """
    num_tasks = math.ceil((days.agg(F.sum("size")).first()[0] or 0) / ROWS_PER_TASK)
    skewed_days = days.select(
        *DATE_COLUMNS, ceil(col("size") / ROWS_PER_TASK).alias("lanes")
    ).filter("lanes > 1")
    positions = sequence(length("bare_id") + 1, lit(1))
    buckets = array_distinct(
        array_compact(
            transform(
                positions, lambda position: pmod(_deletion_variant(position), "lanes")
            )
        )
    )
    partitioned = (
        join_null_safe(rows, broadcast(skewed_days), DATE_COLUMNS, "left")
        .fillna({"lanes": 1})
        .select(
            "line_no",
            "event_id",
            "bare_id",
            "chance",
            *DATE_COLUMNS,
            xxhash64(*_KIND).alias("kind"),
            "lanes",
        )
        .withColumn(
            "lane", explode(when(col("lanes") > 1, buckets).otherwise(array(lit(0))))
        )
        .repartition(
            max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism),
            *DATE_COLUMNS,
            "lane",
        )
    )
    variants = partitioned.select(
        "*", posexplode(positions).alias("from_end", "place")
    ).withColumn("form", _deletion_variant(col("place")))
    return variants.filter(pmod("form", "lanes") == col("lane")).drop(
        "bare_id", "place", "lanes"
    )


def _duplicate_probability(
    duplicate_likelihood: float, unrelated_likelihood: Column
) -> Column:
    """Apply Bayes' rule using the row's ``chance`` and the likelihood of its id evidence under each hypothesis."""
    joint_probability = DUPLICATE_RATE * duplicate_likelihood
    return joint_probability / (
        joint_probability + col("chance") * unrelated_likelihood
    )


def _with_expected_matches(rows: DataFrame) -> DataFrame:
    """Add ``chance``, the expected number of coincidental matches.

    This is the number of other incidents in the neighbourhood that day, times the fraction of the neighbourhood's
    incidents with the same location type and crime type.
    """
    with_counts = rows
    for name, keys in {
        "that_day": (*DATE_COLUMNS, "hood_id"),
        "of_kind": _KIND,
        "in_hood": ("hood_id",),
    }.items():
        with_counts = join_lookup(
            with_counts,
            materialize(rows.groupBy(*keys).agg(count("*").alias(name))),
            keys,
            "inner",
        )
    expected_matches = (col("that_day") - 1) * (col("of_kind") / col("in_hood"))
    return materialize(
        with_counts.select(*rows.columns, expected_matches.alias("chance"))
    )


def _deletion_variant(position: Column) -> Column:
    """Hash the id with the character at ``position`` deleted.

    Ids that differ by one substitution, insertion or adjacent transposition share a variant. The position past the
    end yields the full id. In a run of repeated characters every deletion gives the same variant, so all but the
    last return null.
    """
    normalized_id = col("bare_id")
    is_run_end = (position > length(normalized_id)) | (
        substring(normalized_id, position, 1)
        != substring(normalized_id, position + 1, 1)
    )
    return when(is_run_end, xxhash64(overlay(normalized_id, lit(""), position, 1)))
