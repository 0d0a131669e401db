"""Edge-case tests for station time series and reports, with manually calculated expected results."""

from datetime import date, datetime

import pytest

from starloom.queries import maintenance, quality, reports, stations, steps
from tests.samples import (
    make_incident,
    add_row_numbers,
    make_reading,
    write_data_folder,
)
from tests.support import rows_of


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on incidents, given as (date, fields) pairs, readings and revisions."""

    def run_query(query, incidents=(), readings=(), revisions=()):
        rows = [
            make_incident(f"e{index}", day) | fields
            for index, (day, fields) in enumerate(incidents)
        ]
        inputs = {
            "incident_reports": add_row_numbers("line_no", rows),
            "hourly_readings": add_row_numbers("reading_no", readings),
        }
        inputs["incident_revisions"] = add_row_numbers("revision_no", revisions)
        return query(spark, write_data_folder(tmp_path, inputs))

    return run_query


def make_hourly_readings(
    station: str, temperatures: dict[int, float | None], weather: str | None = None
) -> list[dict]:
    return [
        make_reading(f"2018-06-01 {hour:02d}:00", value, weather, station)
        for hour, value in temperatures.items()
    ]


def timestamp_at_hour(hour: int) -> datetime:
    return datetime(2018, 6, 1, hour)


def test_spike_differs_by_over_ten_degrees_from_adjacent_readings_within_six_hours(run):
    readings = [
        *make_hourly_readings("exactly ten", {0: 6.1, 1: 16.1, 2: 6.1}),
        *make_hourly_readings("above", {0: 6.1, 6: 16.2, 7: None, 12: 6.1}),
        *make_hourly_readings("too far", {0: 0.0, 7: -30.0, 8: 0.0}),
        *make_hourly_readings("a step", {0: 0.0, 1: 20.0, 2: 40.0}),
    ]
    assert rows_of(run(stations.temperature_spikes, readings=readings)) == [
        ("above", timestamp_at_hour(6), 16.2, 6.1, 6.1)
    ]


def test_interpolates_only_gaps_up_to_eight_hours(run):
    interpolated_df = run(
        stations.interpolate_temperatures,
        readings=make_hourly_readings("A", {0: 0.0, 3: None, 8: 4.0, 17: 9.0}),
    )
    assert rows_of(interpolated_df) == [
        *[("A", timestamp_at_hour(h), h / 2, 0 < h < 8) for h in range(9)],
        ("A", timestamp_at_hour(17), 9.0, False),
    ]


def test_outage_detection_uses_shorter_interval_when_modes_tie(run):
    readings = make_hourly_readings(
        "A", dict.fromkeys([0, 1, 4, 5, 8])
    ) + make_hourly_readings("B", dict.fromkeys([0, 20]))
    assert rows_of(run(stations.station_outages, readings=readings)) == [
        ("A", timestamp_at_hour(h), timestamp_at_hour(h + 3), 3, 1) for h in (1, 5)
    ]


def test_network_weather_uses_hourly_medians_and_breaks_mode_ties_by_max_label(run):
    readings = (
        make_hourly_readings("A", {0: 1.0, 1: 9.0}, "Fog")
        + make_hourly_readings("B", {0: 2.0, 1: 5.0}, "Rain")
        + make_hourly_readings("C", {1: 99.0})
    )
    assert rows_of(run(stations.network_daily_weather, readings=readings)) == [
        (timestamp_at_hour(0).date(), 3, 5.25, 1.5, 9, "rain")
    ]


def test_rolling_baseline_starts_on_day_29_and_spike_requires_three_incidents(run):
    incidents = (
        [("2017-01-28", "1")] * 7
        + [("2017-01-29", "1")] * 3
        + [("2017-01-29", "2")] * 2
    )
    counts_df = run(
        reports.rolling_neighbourhood_counts,
        [(day, {"hood_id": hood_id}) for day, hood_id in incidents],
    )
    assert rows_of(counts_df.filter("incidents > 0")) == [
        (1, date(2017, 1, 28), 7, 7, None, False),
        (1, date(2017, 1, 29), 3, 10, 0.25, True),
        (2, date(2017, 1, 29), 2, 2, 0.0, False),
    ]


def test_percentile_ranks_are_rounded_up(run):
    days = [f"2018-01-{day:02d}" for day in range(1, 12)]
    incidents = [
        (day, {"crime_type": str(count)})
        for count in (1, 10, 11)
        for day in days[:count]
    ]
    readings = [
        make_reading(f"{day} 00:00", float(temperature))
        for temperature, day in enumerate(days, 1)
    ]
    assert rows_of(
        run(reports.temperature_percentiles_by_crime, incidents, readings)
    ) == [
        (2018, "1", 1, 1, 1, 1),
        (2018, "10", 10, 1, 5, 9),
        (2018, "11", 11, 2, 6, 10),
    ]


def test_repeat_incidents_use_inclusive_seven_day_lookback(run):
    repeats_df = run(
        reports.repeat_incidents, [(f"2018-01-{day:02d}", {}) for day in (1, 8, 8, 16)]
    )
    assert [row[2:] for row in rows_of(repeats_df)] == [
        (0, 0, None),
        (1, 1, 7),
        (1, 1, 7),
        (0, 0, 8),
    ]


def test_top_neighbourhoods_breaks_ties_by_id_and_excludes_unspecified_area(run):
    ranking_df = run(
        reports.top_neighbourhoods,
        [("2018-01-01", {"hood_id": hood_id}) for hood_id in [*"77654321", "NSA"]],
    )
    assert rows_of(ranking_df, "position", "hood_id", "share") == [
        (1, 7, 0.25),
        *[(n + 1, n, 0.125) for n in range(1, 5)],
    ]


def test_crime_rates_include_days_and_groups_with_zero_incidents(run):
    weather = [(1, -0.1, "Snow"), (2, -5.0, "Snow"), (3, 5.0, "Rain")]
    readings = [
        make_reading(f"2018-01-0{day} 00:00", *values) for day, *values in weather
    ]
    incidents = [("2018-01-01", {"crime_type": None})] * 3 + [("2018-01-09", {})]
    expected_by_weather = [("rain", None, 1, 0, 0, 0), ("snow", None, 2, 3, 1.5, 1.5)]
    assert (
        rows_of(run(reports.crime_rate_by_weather, incidents, readings))
        == expected_by_weather
    )
    assert rows_of(run(reports.crime_rate_by_temperature, incidents, readings)) == [
        (-5, 7, 2, 3, 1.5),
        (5, 7, 1, 0, 0),
    ]


def test_day_without_readings_ends_weather_streak(run):
    readings = [
        make_reading(f"{day} 00:00", 1.0, "Fog")
        for day in ("2020-02-28", "2020-02-29", "2020-03-02")
    ]
    assert rows_of(run(reports.weather_spells, [("2020-02-29", {})], readings)) == [
        (date(2020, 2, 28), date(2020, 2, 29), 2, "fog", 1),
        (date(2020, 3, 2), date(2020, 3, 2), 1, "fog", 0),
    ]


def test_lift_includes_single_offence_events_and_ignores_duplicates(run):
    offences = [
        ("A", "Arson"),
        ("a", "Fraud"),
        ("a", "FRAUD"),
        ("b", "Arson"),
        ("c", "Theft"),
        ("d", "NA"),
    ]
    pairs_df = run(
        reports.co_reported_crimes,
        [("2010-01-01", {"event_id": e, "crime_type": c}) for e, c in offences],
    )
    assert rows_of(pairs_df) == [("arson", "fraud", 1, 1.5)]


def test_year_over_year_growth_is_null_when_prior_count_is_zero(run):
    monthly_df = run(
        reports.year_over_year,
        [(day, {}) for day in ["2018-01-05", *["2018-03-01"] * 2, "2019-03-31"]],
    )
    assert [row[3:] for row in rows_of(monthly_df.filter("month = 3"))] == [
        (0, 0, None, None),
        (2, 3, 0, None),
        (1, 1, 2, -0.5),
        (0, 0, 1, -1),
    ]


def test_sort_rows_orders_by_id_and_name_with_nulls_last(run):
    neighbourhoods = [("10", "b"), ("9", None), ("10", "a"), ("9", "z")]
    sorted_df = run(
        steps.sort_rows,
        [
            ("2018-01-01", {"hood_id": h, "neighbourhood_name": name})
            for h, name in neighbourhoods
        ],
    )
    assert list(map(tuple, sorted_df.collect())) == [
        (9, "z"),
        (9, None),
        (10, "a"),
        (10, "b"),
    ]


def test_deduplication_keeps_first_reading_per_station_and_timestamp_even_if_null(run):
    readings = make_hourly_readings("A", {0: float("nan")}) + make_hourly_readings(
        "A", {0: 5.0, 1: 0.1, 2: 0.2, 3: -0.3}, "Fog"
    )
    readings += make_hourly_readings("NA", {0: 1.0})
    assert rows_of(
        run(stations.station_readings, readings=readings), "temperature", "reading_no"
    )[0] == (None, 1)
    daily_df = run(stations.station_daily_weather, readings=readings)
    assert rows_of(daily_df) == [
        ("A", timestamp_at_hour(0).date(), 4, 0.0, -0.3, 0.2, "normal")
    ]


def test_weather_condition_is_counted_once_per_reading(run):
    readings = make_hourly_readings(
        "A", {0: 1.0}, "Rain, rain,,Freezing Rain"
    ) + make_hourly_readings("A", {1: 1.0}, "RAIN")
    counts_df = run(stations.weather_condition_counts, readings=readings)
    assert rows_of(counts_df) == [
        ("A", 2018, 6, "freezing rain", 1, 1),
        ("A", 2018, 6, "rain", 2, 1),
    ]


def test_reconciliation_assigns_first_matching_outcome_to_each_raw_row(run):
    incidents = [
        ("2010-01-01", {"event_id": event_id, "hood_id": "?"})
        for event_id in ("NA", "a")
    ]
    incidents += [
        ("2018-01-01", {"event_id": "a"}),
        ("2018-01-01", {"hood_id": "?"}),
        ("2018-01-01", {}),
    ]
    readings = (
        make_hourly_readings("A", {0: None}) + make_hourly_readings("B", {0: 1.0}) * 2
    )
    assert rows_of(run(quality.load_reconciliation, incidents, readings)) == [
        *[
            ("hourly_readings", *outcome_count)
            for outcome_count in (
                ("kept", 1),
                ("missing_date", 0),
                ("repeated_hour", 2),
            )
        ],
        *[
            ("incident_reports", outcome, 1)
            for outcome in (
                "kept",
                "missing_id",
                "other_year",
                "repeated_id",
                "unconvertible",
            )
        ],
    ]


def test_conflict_detection_compares_strings_with_case_and_null_markers_normalized(run):
    versions = [
        {"crime_type": "NA"},
        {"crime_type": None, "location_type": "STREET"},
        {"occurrence_year": "2018.0"},
    ]
    conflicts_df = run(
        quality.conflicting_reports,
        [("2018-01-01", {"event_id": "a", **fields}) for fields in versions],
    )
    assert rows_of(conflicts_df) == [("a", 1, 3, 1, ["crime_type", "occurrence_year"])]


def test_invalid_date_suppresses_other_calendar_mismatches(run):
    incidents = [
        ("2019-02-28", {"occurrence_day": "29"}),
        ("2020-03-01", {"day_of_year": "60", "day_of_week": None}),
    ]
    assert rows_of(run(quality.calendar_mismatches, incidents)) == [
        (1, "impossible_date", 2019, 2, 29, None, None),
        (2, "day_of_week", 2020, 3, 1, None, "sunday"),
        (2, "day_of_year", 2020, 3, 1, "60", "61"),
    ]


def test_full_daily_coverage_requires_24_temperature_readings(run):
    readings = [
        make_reading(
            f"2018-01-0{day} {hour:02d}:00", 1.0 if hour < measured_hours else None
        )
        for day, measured_hours in ((1, 24), (2, 23), (3, 0))
        for hour in range(24)
    ]
    coverage_df = run(quality.weather_coverage, [("2018-01-04", {})], readings).filter(
        "kept_readings + incidents > 0"
    )
    assert [row[-1] for row in rows_of(coverage_df)] == [
        "full",
        "partial",
        "no_temperature",
        "no_readings",
    ]


def test_column_profile_counts_code_points_and_breaks_ties_by_min_value(run):
    incidents = [
        ("2018-01-01", {"crime_type": value, "hood_id": "NaN"})
        for value in ("b", "B", "😀😀", "")
    ]
    profile_df = run(quality.incident_column_profile, incidents).filter(
        "column_name IN ('crime_type', 'hood_id')"
    )
    assert rows_of(profile_df) == [
        ("crime_type", 1, 3, 2, "B", 1),
        ("hood_id", 4, 0, None, None, 0),
    ]


def test_load_diff_excludes_reverted_revisions(run):
    revisions = [
        make_incident("E0", hood_id="9"),
        make_incident("e0"),
        make_incident("e1", crime_type=None),
        make_incident("new"),
    ]
    diff_df = run(
        maintenance.incident_load_diff, [("2017-01-01", {})] * 2, revisions=revisions
    )
    assert rows_of(diff_df) == [
        ("e1", "updated", ["crime_type"], 3),
        ("new", "inserted", [], 4),
    ]


def test_as_of_counts_apply_midnight_revisions_from_next_date_and_ignore_undated_revisions(
    run,
):
    revisions = [
        make_incident("e0", "2018-02-01", revised_at=datetime(2021, 5, 1)),
        make_incident("e0", "2019-03-01"),
    ]
    counts_df = run(
        maintenance.incident_counts_as_of, [("2017-01-01", {})], revisions=revisions
    )
    assert [(as_of.month, year) for as_of, year, *_ in rows_of(counts_df)] == [
        (4, 2017),
        (5, 2017),
        (6, 2018),
        (7, 2018),
    ]


def test_distinct_event_counts_are_non_additive_across_periods(run):
    incidents = [
        ("2018-03-31", {"event_id": "a"}),
        ("2018-04-01", {"event_id": "A"}),
        ("2018-04-01", {}),
    ]
    assert rows_of(
        run(reports.calendar_rollup, incidents).filter("level IN ('quarter', 'all')")
    ) == [
        ("all", None, None, None, 3, 2, 2, 2),
        ("quarter", 2018, 1, None, 1, 1, 1, 1),
        ("quarter", 2018, 2, None, 2, 1, 2, 2),
    ]


def test_weekday_pivot_uses_reported_weekday_with_spaces_trimmed(run):
    pivot_df = run(
        reports.weekday_pivot,
        [
            ("2018-01-02", {"day_of_week": day})
            for day in (" MONDAY ", "\tMonday", None)
        ],
    )
    assert rows_of(pivot_df) == [("street", "assault", 1, 0, 0, 0, 0, 0, 0, 2)]


def test_cube_distinguishes_null_values_from_subtotals(run):
    cube_df = run(
        reports.crime_cube, [("2018-01-01", {"crime_type": None}), ("2018-01-01", {})]
    )
    cells = rows_of(
        cube_df.filter("crime_type IS NULL AND rolled_up IN (13, 15)"),
        "rolled_up",
        "incidents",
    )
    assert cells == [(13, 1), (15, 2)]


def test_temperature_correlation_includes_days_with_zero_incidents(run):
    readings = [make_reading(f"2018-01-0{day} 00:00", 2.0 * day) for day in (1, 2, 3)]
    correlation_df = run(
        reports.temperature_correlation,
        [(f"2018-01-0{day}", {}) for day in (2, 3, 3)],
        readings,
    )
    assert rows_of(correlation_df) == [
        (7, "assault", 3, 3, pytest.approx(1), pytest.approx(0.5))
    ]
