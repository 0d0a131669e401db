"""Test that transformations on large materialized tables minimize shuffling and match the unoptimized results."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from starloom.analytics import quality, restatements
from starloom.models import duplicates
from starloom.operators import dedup, joins
from starloom.plans import incidents, model
from starloom.runtime.scratch import materialize
from starloom.sources.layouts import INCIDENT_REPORTS
from tests.samples import make_incident, add_row_numbers, make_raw_df
from tests.support import rows_of, count_shuffled_rows

SINGLETON_COUNT = 2000
SHUFFLED_ROW_LIMIT = SINGLETON_COUNT // 4


@pytest.fixture(scope="module")
def unstored(large):
    """Build synthetic reports: mostly unique IDs, plus duplicate, case-variant and missing IDs and corrupted rows."""
    rows = [
        make_incident(
            f"EV-{1000 + n}", f"2018-01-0{1 + n // 1500}", hood_id=str(n % 97)
        )
        for n in range(SINGLETON_COUNT)
    ]
    edge_case_ids = ("EV-1000", "EV-1000", "ev-1001", None, None, "NA", "")
    rows += [
        make_incident(event_id, "2018-01-01", hood_id="99")
        for event_id in edge_case_ids
    ]
    rows += [
        make_incident("late", hood_id="?"),
        make_incident("late"),
        make_incident("alone", hood_id="?"),
    ]
    return make_raw_df(large, INCIDENT_REPORTS, add_row_numbers("line_no", rows))


@pytest.fixture(scope="module")
def reports(unstored):
    return materialize(unstored)


@pytest.fixture(scope="module")
def clean(unstored):
    return materialize(incidents.clean_incidents(unstored))


def test_split_unique_keys_keeps_duplicate_and_null_keys_in_remainder(reports):
    unique_df, remainder_df = dedup.split_unique_keys(reports, ["event_id"])
    assert rows_of(unique_df.union(remainder_df)) == rows_of(reports)
    assert (
        unique_df.filter(
            "event_id IS NULL OR event_id IN ('EV-1000', 'late')"
        ).isEmpty()
        and remainder_df.count() < SHUFFLED_ROW_LIMIT
    )


@pytest.mark.parametrize("step", [incidents.clean_incidents, incidents.judged_reports])
def test_cleaning_does_not_shuffle_unique_reports(reports, unstored, step):
    cleaned_df = step(reports)
    assert count_shuffled_rows(cleaned_df) < SHUFFLED_ROW_LIMIT
    assert rows_of(cleaned_df) == rows_of(step(unstored))


def test_sparse_lookup_join_shuffles_only_candidate_matches(large):
    df = materialize(
        large.range(SINGLETON_COUNT).selectExpr(
            "id", "int(nullif(id % 1000, 3)) AS key"
        )
    )
    lookup_df = materialize(
        large.range(40).selectExpr("nullif(id % 30, 5) AS key", "-id AS value")
    )
    for how in ("inner", "left", "left_semi", "left_anti"):
        joined_df = joins.join_lookup(df, lookup_df, ["key"], how)
        assert count_shuffled_rows(joined_df) < SHUFFLED_ROW_LIMIT
        assert rows_of(joined_df) == rows_of(
            df.join(lookup_df, "key", how), *joined_df.columns
        )


def test_duplicate_detection_avoids_shuffling_id_variants_and_splits_skewed_days_losslessly(
    clean, monkeypatch
):
    shuffled_row_counts = []

    def materialize_spy(df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return materialize(df)

    with monkeypatch.context() as patch:
        patch.setattr(duplicates, "materialize", materialize_spy)
        unsplit_rows = rows_of(duplicates.find_probable_duplicates(clean, 0))
    assert max(shuffled_row_counts) < 2 * SINGLETON_COUNT and any(
        row[4] == "mistyped_id" for row in unsplit_rows
    )
    monkeypatch.setattr(duplicates, "ROWS_PER_TASK", 600)
    assert rows_of(duplicates.find_probable_duplicates(clean, 0)) == unsplit_rows


def test_enforcing_unique_ids_does_not_shuffle_unique_reports(reports, clean):
    validated_df = incidents.judged_reports(reports, unique_ids=True)
    assert (
        count_shuffled_rows(validated_df) < SHUFFLED_ROW_LIMIT
        and validated_df.filter("rejected IS NOT NULL").count() == 6
    )
    expected_df = dedup.keep_first(clean, ["event_id"], ["line_no"])
    assert rows_of(validated_df.filter("rejected IS NULL").drop("rejected")) == rows_of(
        expected_df
    )


def test_deduplication_does_not_shuffle_unique_incidents(clean):
    deduplicated_df = incidents.deduplicate_incidents(clean)
    assert count_shuffled_rows(deduplicated_df) < SHUFFLED_ROW_LIMIT
    assert rows_of(deduplicated_df) == rows_of(
        dedup.keep_first(clean, ["event_id"], ["line_no"])
    )


def test_event_dimension_does_not_shuffle_unique_events(clean):
    df = clean.union(clean.filter("line_no = 9"))
    members_df = model.EVENT.members(df)
    assert count_shuffled_rows(members_df) < SHUFFLED_ROW_LIMIT
    assert rows_of(members_df) == rows_of(df.select(*model.EVENT.columns).distinct())


def test_load_diff_does_not_shuffle_unrevised_incidents(clean):
    revised_df = clean.filter("line_no <= 2").withColumns(
        {"revision_no": col("line_no"), "hood_id": lit(1)}
    )
    diff_df = restatements.load_diff(clean, revised_df.drop("line_no"))
    assert count_shuffled_rows(diff_df) < SHUFFLED_ROW_LIMIT
    assert rows_of(diff_df) == [("ev-1000", "updated", ["hood_id"], 1)]


def test_conflict_detection_does_not_shuffle_unique_reports(reports):
    conflicts_df = quality.conflicting_reports(reports)
    assert count_shuffled_rows(conflicts_df) < SHUFFLED_ROW_LIMIT
    assert rows_of(conflicts_df) == [
        ("EV-1000", 1, 3, 2, ["hood_id"]),
        ("late", SINGLETON_COUNT + 8, 2, 1, ["hood_id"]),
    ]


def test_count_values_scales_partitions_with_table_size(spark):
    df = spark.range(30_000).selectExpr(
        "string(id) AS unique", "nullif(string(id % 2), '0') AS flag"
    )
    counts_df = quality.count_values(df, cells_per_task=6000)
    assert (
        max(
            size
            for _, size in counts_df.groupBy(spark_partition_id()).count().collect()
        )
        < 6000
    )
    assert rows_of(counts_df.filter("count > 1")) == [
        ("flag", None, 15_000),
        ("flag", "1", 15_000),
    ]
