"""Shuffle and storage costs of loads and deletes when only the event lookup is too large to broadcast."""

import pytest
from starloom.operators import joins
from starloom.operators.keys import assign_surrogate_keys
from starloom.plans import incidents, model, star
from starloom.plans.weather import DAILY_WEATHER_SCHEMA
from starloom.runtime.filesystem import get_folder_size
from starloom.runtime.scratch import materialize
from starloom.sources.store import TableStore
from tests import support
from tests.support import rows_of

EVENT_COUNT = 20_000


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Synthetic incidents over four days (three with weather) and their lookups. The last row duplicates the first ID."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    incidents_df = session.range(EVENT_COUNT + 1).selectExpr(
        f"concat('ev-', 100000 + id % {EVENT_COUNT}) AS event_id",
        "'street' AS location_type",
        "2018 AS year",
        "1 AS month",
        "int(1 + id % 4) AS day",
        "int(1 + id % 4) AS day_of_year",
        "'monday' AS day_of_week",
        "'theft' AS crime_type",
        "int(id % 7) AS hood_id",
        "id AS line_no",
    )
    weather_rows = [(2018, 1, day, float(day), 0.0, 9.0, "fog") for day in (1, 2, 3)]
    store = TableStore(session, str(tmp_path_factory.mktemp("costs")))
    with store.edit() as draft:
        draft.replace(model.INCIDENTS, incidents_df)
        draft.replace(
            model.WEATHER, session.createDataFrame(weather_rows, DAILY_WEATHER_SCHEMA)
        )
        star.write_dimensions(
            draft, model.read_staged_incidents(draft), model.FACT_AND_LOOKUPS.dimensions
        )
    return store.snapshot()


def test_staging_key_join_uses_enough_partitions_without_sorting_or_shuffling_weather(
    tables, monkeypatch
):
    monkeypatch.setattr(joins, "KEYS_PER_TASK", EVENT_COUNT // 10)
    keyed = model.read_staged_incidents(tables, keyed_by=[model.DATE, model.EVENT])
    assert support.get_shuffled_columns(keyed) == {
        *tables.schema(model.INCIDENTS).names,
        "event_surrogate_key",
    }
    assert (
        not support.get_executed_plan_nodes(keyed, "Sort")
        and keyed.rdd.getNumPartitions() == 10
    )
    expected = [
        (n, 1 + n % 4, 1 + n % EVENT_COUNT, "fog" if n % 4 < 3 else None)
        for n in range(EVENT_COUNT + 1)
    ]
    assert (
        rows_of(
            keyed, "line_no", "date_surrogate_key", "event_surrogate_key", "weather"
        )
        == expected
    )


def test_stored_lookup_is_under_half_the_size_of_default_parquet(tables, tmp_path):
    tables.read(model.EVENT.lookup_table).write.parquet(
        baseline_path := str(tmp_path / "plain")
    )
    (stored_path,) = tables.paths(model.EVENT.lookup_table)
    assert 2 * get_folder_size(tables.spark, stored_path) < get_folder_size(
        tables.spark, baseline_path
    )


def test_flags_duplicate_ids_without_full_shuffle(tables):
    with support.shuffled_for_writes() as shuffle_counts:
        flagged = incidents.flag_duplicate_ids(model.read_staged_incidents(tables))
    assert sum(shuffle_counts) < EVENT_COUNT // 10
    assert rows_of(flagged, "line_no", "repeated") == [
        (n, n == EVENT_COUNT) for n in range(EVENT_COUNT + 1)
    ]


@pytest.fixture
def stale_fact(tables, tmp_path) -> TableStore:
    """A store whose fact table omits both rows of the first event ID, though the daily counts still include them."""
    store = TableStore(tables.spark, str(tmp_path))
    star_schema = model.FACT_AND_LOOKUPS
    with store.edit() as draft:
        df = star.build_fact_rows(
            model.read_staged_incidents(tables), tables, star_schema
        ).filter("event_surrogate_key > 1")
        draft.replace(model.FACT, df, star_schema.fact_order)
        draft.replace(model.DATE.lookup_table, tables.read(model.DATE.lookup_table))
    return store


def test_deleting_facts_does_not_shuffle_remaining_rows(stale_fact):
    before = rows_of(stale_fact.read(model.FACT))
    keys = materialize(stale_fact.spark.range(2, 10).toDF("event_surrogate_key"))
    with support.shuffled_for_writes() as shuffle_counts, stale_fact.edit() as draft:
        draft.merge(model.FACT, remove=[keys])
    assert sum(shuffle_counts) < EVENT_COUNT // 10
    assert rows_of(stale_fact.read(model.FACT)) == [
        row for row in before if row[1] >= 10
    ]


def test_fractional_keys_with_few_duplicates_get_ordered_surrogate_keys(large):
    df = materialize(large.range(40).selectExpr("id % 32 / 2 AS size"))
    assert rows_of(assign_surrogate_keys(df, ["size"], "key", rare_repeats=True)) == [
        (n + 1, n / 2) for n in range(32)
    ]


def test_surrogate_key_assignment_shuffles_event_ids_once(tables):
    with support.shuffled_for_writes() as shuffle_counts:
        lookup = model.EVENT.new_keys(tables.read(model.INCIDENTS), start=5)
    assert sum(shuffle_counts) <= EVENT_COUNT + 1
    assert rows_of(lookup) == [(5 + n, f"ev-{100000 + n}") for n in range(EVENT_COUNT)]


def test_builds_event_dimension_without_full_shuffle(tables):
    incidents_df = tables.read(model.INCIDENTS)
    with support.shuffled_for_writes() as shuffle_counts:
        members = materialize(model.EVENT.members(incidents_df))
    assert sum(shuffle_counts) < EVENT_COUNT // 10
    assert rows_of(members) == rows_of(
        incidents_df.filter(f"line_no < {EVENT_COUNT}"), *model.EVENT.columns
    )


def test_fact_build_shuffles_only_key_columns(tables):
    def make_expected_row(n: int) -> tuple:
        day = 1 + n % 4
        climate_key, *temperatures = (
            (day, float(day), 0.0, 9.0) if day < 4 else [None] * 4
        )
        return (
            day,
            1 + n % EVENT_COUNT,
            climate_key,
            1 + n % 7,
            EVENT_COUNT // 4 + (day == 1),
            *temperatures,
        )

    fact = star.build_fact_rows(
        model.read_staged_incidents(tables), tables, model.FACT_AND_LOOKUPS
    )
    assert support.get_shuffled_columns(fact) == {
        *model.NATURAL_KEYS,
        "event_surrogate_key",
    }
    assert rows_of(fact) == sorted(map(make_expected_row, range(EVENT_COUNT + 1)))
