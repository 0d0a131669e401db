"""Test models and approximations against exact solutions, optimality conditions or held-out data."""

import datetime
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from starloom.analytics.estimates import frequent_hotspots
from starloom.errors import StarloomError
from starloom.models import crime_types, weather_labels
from starloom.models.decision_table import apply_rules, learn_rules
from starloom.models.duplicates import find_probable_duplicates
from starloom.models.forecast import forecast_last_year
from starloom.models.neighbourhoods import crime_mix_clusters
from starloom.models.offsets import station_offsets
from starloom.models.poisson import fit_poisson
from starloom.plans.incidents import clean_incidents
from starloom.queries import models, reports, sql, stations
from starloom.queries.data_folder import DataFolder
from starloom.queries.loads import CLEAN_INCIDENTS_SQL, DAILY_WEATHER_SQL
from starloom.runtime.scratch import materialize
from starloom.sources.layouts import HOURLY_READINGS, INCIDENT_REPORTS
from starloom.sources.store import TableStore
from tests.samples import (
    make_incident,
    add_row_numbers,
    make_raw_df,
    make_reading,
    table,
    write_data_folder,
)
from tests.support import arrow_to_rows, rows_of, run_sql


@pytest.fixture(scope="module")
def sample(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(params=["sample", "odd_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


def query_to_pandas(data_dir: str, statement: str) -> pd.DataFrame:
    return run_sql(data_dir, statement).to_pandas()


def test_approx_distinct_events_are_within_five_percent(spark, any_data):
    exact_sql = f"""
    SELECT ['hood_year', 'hood', '', 'all'][grouping(hood_id, occurrence_year) + 1], hood_id, occurrence_year,
           count(*), count(DISTINCT event_id)
    FROM incident_reports WHERE {sql.null_if_missing("event_id")} IS NOT NULL GROUP BY ROLLUP (hood_id, occurrence_year)"""
    exact_counts = {
        row[:4]: row[4] for row in arrow_to_rows(run_sql(any_data, exact_sql))
    }
    estimates = {
        row[:4]: row[4]
        for row in rows_of(reports.approx_distinct_events(spark, any_data))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_hotspots_include_all_frequent_combinations_and_exclude_rare_ones(
    spark, any_data
):
    exact_sql = f"SELECT hood_id, location_type, crime_type, count(*) FROM ({CLEAN_INCIDENTS_SQL}) GROUP BY ALL"
    exact_counts = {
        row[:3]: row[3] for row in arrow_to_rows(run_sql(any_data, exact_sql))
    }
    estimates = {
        row[:3]: row[3]
        for row in rows_of(reports.approx_frequent_hotspots(spark, any_data))
    }
    margin = 0.001 * sum(exact_counts.values())
    assert {key for key in exact_counts if exact_counts[key] >= 2 * margin} <= set(
        estimates
    )
    assert all(
        exact_counts[key] >= margin >= abs(estimate - exact_counts[key])
        for key, estimate in estimates.items()
    )


def test_finds_hotspots_when_cardinality_exceeds_sketch_capacity(spark):
    location_expr = "CASE WHEN id % 500 = 0 THEN 'frequent' WHEN id % 1100 = 1 THEN 'rare' ELSE string(id) END"
    incidents = spark.range(0, 100_000, numPartitions=3).selectExpr(
        "7 AS hood_id",
        f"{location_expr} AS location_type",
        "string(NULL) AS crime_type",
    )
    assert rows_of(frequent_hotspots(incidents)) == [
        (7, "frequent", None, pytest.approx(200, abs=100))
    ]


def test_temperature_quantile_rank_error_is_within_one_percent(spark, any_data):
    readings = query_to_pandas(any_data, stations.STATION_READINGS_SQL).dropna(
        subset="temperature"
    )
    groups = readings.groupby(["climate_id", readings.date_time.dt.month]).temperature
    estimates = rows_of(stations.approx_temperature_quantiles(spark, any_data))
    assert {row[:2]: row[2] for row in estimates} == groups.size().to_dict()
    for station, month, size, *quantiles in estimates:
        sorted_values = np.sort(groups.get_group((station, month)))
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            assert (
                np.abs(
                    np.flatnonzero(sorted_values == value) + 1 - probability * size
                ).min()
                <= 0.01 * size + 1
            )


def test_daily_count_coefficients_have_zero_log_likelihood_gradient(spark, sample):
    days = (
        query_to_pandas(sample, DAILY_WEATHER_SQL)
        .query("2017 <= year <= 2020")
        .dropna(subset="temperature_mean")
    )
    is_weekend = pd.to_datetime(days[["year", "month", "day"]]).dt.weekday >= 5
    is_wet = days.weather.str.contains("rain|snow")
    design = np.column_stack(
        [np.ones(len(days)), days.temperature_mean, is_wet, is_weekend]
    )
    counts = (
        query_to_pandas(sample, CLEAN_INCIDENTS_SQL)
        .groupby(["year", "month", "day", "hood_id"])
        .size()
        .unstack()
    )
    counts = counts.reindex(
        pd.MultiIndex.from_frame(days[["year", "month", "day"]])
    ).fillna(0)
    fitted = {
        row[0]: row[1:] for row in rows_of(models.daily_count_model(spark, sample))
    }
    incident_day_flags = {hood: design[counts[hood] > 0, 2:] for hood in counts}
    eligible = {
        hood
        for hood, flags in incident_day_flags.items()
        if len(flags) >= 30 and len(np.unique(flags, axis=0)) == 4
    }
    assert set(fitted) == eligible
    for hood, (total, *coefficients) in fitted.items():
        assert total == counts[hood].sum()
        assert design.T @ (
            counts[hood] - np.exp(design @ coefficients)
        ) == pytest.approx(0, abs=1e-6)


@pytest.mark.parametrize(
    ("temperatures", "solvable"),
    [
        ([5, 5, 0, 9], True),
        ([5, 5, 0, 1], False),
        ([5, 5, 5, 5], False),
        ([0, 0, 0, 0], False),
        ([5, 6, 0, 1], True),
    ],
)
def test_poisson_fit_returns_none_without_unique_finite_maximum(temperatures, solvable):
    design = np.column_stack([np.ones(4), temperatures])
    assert (fit_poisson(design, np.array([3.0, 1.0, 0.0, 0.0])) is not None) == solvable


def test_station_offsets_match_direct_least_squares_solution(spark):
    rng = random.Random(11)
    stations_by_hour = [
        "AB",
        "AB",
        "AB",
        "BC",
        "CD",
        "CD",
        "DE",
        "ABC",
        "XY",
        "XYZ",
        "A",
        "Q",
    ]
    readings = [
        (name, hour, rng.uniform(-20, 40))
        for hour, names in enumerate(stations_by_hour)
        for name in names
    ]
    rows = [
        (name, datetime.datetime(2018, 3, 11, hour), value)
        for name, hour, value in [*readings, ("Q", 0, None)]
    ]
    offsets = station_offsets(
        table(
            spark,
            "climate_id string, date_time timestamp_ntz, temperature double",
            rows,
        )
    )

    overlapping = pd.DataFrame(
        readings[:-2], columns=["station", "hour", "temperature"]
    )
    design = pd.concat(
        [pd.get_dummies(overlapping.station), pd.get_dummies(overlapping.hour)], axis=1
    ).astype(float)
    solution = pd.Series(
        np.linalg.lstsq(design, overlapping.temperature)[0], design.columns
    )
    assert rows_of(offsets) == [
        (
            name,
            (overlapping.station == name).sum(),
            pytest.approx(solution[name] - solution[list(component)].mean(), abs=1e-7),
        )
        for component in ("ABCDE", "XYZ")
        for name in component
    ]


def test_neighbourhoods_are_assigned_to_nearest_centroid(spark, any_data):
    incidents = (
        query_to_pandas(any_data, CLEAN_INCIDENTS_SQL)
        .query("hood_id != 0")
        .dropna(subset="crime_type")
    )
    profiles = pd.crosstab(incidents.hood_id, incidents.crime_type, normalize="index")
    result = (
        models.neighbourhood_clusters(spark, any_data)
        .toPandas()
        .set_index("hood_id")
        .sort_index()
    )
    centroids = profiles.groupby(result.cluster_no).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert result.incidents.to_dict() == incidents.hood_id.value_counts().to_dict()
    assert list(result.cluster_no.unique()) == [1, 2, 3, 4, 5]
    assert list(result.distance) == pytest.approx(
        distances[np.arange(len(result)), result.cluster_no - 1], abs=1e-9
    )
    assert list(result.distance) == pytest.approx(distances.min(axis=1), abs=1e-6)


def test_one_cluster_per_distinct_profile_when_fewer_profiles_than_clusters(spark):
    rows = [(9, "a"), (2, "b"), (5, "a"), (5, "a"), (0, "c"), (7, None)]
    clusters = crime_mix_clusters(table(spark, "hood_id int, crime_type string", rows))
    assert rows_of(clusters) == [(2, 1, 1, 0.0), (5, 2, 2, 0.0), (9, 1, 2, 0.0)]


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(spark, sample):
    counts = (
        query_to_pandas(sample, CLEAN_INCIDENTS_SQL)
        .groupby(["hood_id", "year", "month"])
        .size()
    )
    forecast = rows_of(models.neighbourhood_forecast(spark, sample))
    assert [row[2] for row in forecast] == [
        counts.get((hood, 2020, month), 0) for hood, month, *_ in forecast
    ]
    naive_error = sum(
        abs(actual - counts.get((hood, 2019, month), 0))
        for hood, month, actual, _ in forecast
    )
    assert (
        sum(abs(actual - predicted) for *_, actual, predicted in forecast) < naive_error
    )
    history_only_forecast = forecast_last_year(
        DataFolder(spark, sample).incidents().where("year < 2020")
    )
    assert rows_of(history_only_forecast, "hood_id", "month", "forecast") == [
        (*row[:2], row[3]) for row in forecast
    ]


def baseline_accuracy(examples: pd.DataFrame, feature: str, label: str) -> float:
    """Return the accuracy, from 2020 onward, of predicting the most frequent pre-2020 label per feature value."""
    train_df, test_df = (
        examples.dropna(subset=label).query(condition)
        for condition in ("year < 2020", "year >= 2020")
    )
    mode_by_feature = train_df.groupby(feature)[label].agg(
        lambda labels: labels.mode()[0]
    )
    return (
        test_df[feature].map(mode_by_feature).fillna(train_df[label].mode()[0])
        == test_df[label]
    ).mean()


def test_crime_type_accuracy_is_comparable_to_location_type_baseline(spark, sample):
    incidents = query_to_pandas(sample, CLEAN_INCIDENTS_SQL)
    result = models.crime_type_classifier(spark, sample).toPandas()
    assert sorted(result.line_no) == sorted(incidents.query("year == 2020").line_no)
    assert set(result.predicted_type) <= set(
        incidents.query("year < 2020").crime_type.dropna()
    )
    labelled = result.dropna(subset="crime_type")
    baseline = baseline_accuracy(incidents, "location_type", "crime_type")
    assert (labelled.crime_type == labelled.predicted_type).mean() > baseline - 0.01


def test_weather_label_model_beats_visibility_baseline(spark, sample):
    examples_sql = f"""
    SELECT s.weather, year(s.date_time) AS year, floor(visibility_km) AS visibility
    FROM ({stations.STATION_READINGS_SQL}) s JOIN hourly_readings USING (reading_no)"""
    readings = query_to_pandas(sample, examples_sql)
    result = models.weather_label_model(spark, sample).toPandas()
    assert (
        result.predicted_weather.count()
        == (readings.weather.isna() | (readings.year >= 2020)).sum()
    )
    labelled = result.dropna(subset="weather")
    baseline = baseline_accuracy(readings, "visibility", "weather")
    assert (labelled.weather == labelled.predicted_weather).mean() > baseline + 0.1


@pytest.mark.parametrize(
    ("label", "predicted"),
    [(None, [(1, None), (2, None), (3, None)]), ("Fog", [(2, "fog"), (3, "fog")])],
)
def test_weather_label_model_handles_zero_or_one_training_example(
    spark, tmp_path, label, predicted
):
    readings = [
        make_reading("2019-01-01 00:00", 1.0, label),
        make_reading("2019-01-01 01:00", float("nan"), visibility_km=float("inf")),
        make_reading("2020-01-01 00:00", 1.0, "Rain", dew_point_c=float("nan")),
    ]
    data_dir = write_data_folder(
        tmp_path, {HOURLY_READINGS.name: add_row_numbers("reading_no", readings)}
    )
    assert (
        rows_of(
            models.weather_label_model(spark, data_dir),
            "reading_no",
            "predicted_weather",
        )
        == predicted
    )


def test_rules_require_minimum_support_and_fall_back_for_unseen_values(spark):
    schema = "place string, season string, label string"
    examples = (
        [("park", "winter", "a")] * 30
        + [("park", "summer", "b")] * 20
        + [("park", "spring", "c")]
    )
    examples += [("shop", None, "d")] * 40 + [("shop", "winter", None)] * 99
    features = [col("place"), col("season")]
    cases = [
        ("park", "summer", "b"),
        ("park", "spring", "a"),
        ("shop", "winter", "d"),
        ("new", None, "d"),
    ]
    for training_rows, expected in (
        (examples, cases),
        ([], [(*case[:2], None) for case in cases]),
    ):
        rules = materialize(
            learn_rules(table(spark, schema, training_rows), features, "label")
        )
        predicted = apply_rules(
            table(spark, schema, cases), features, rules, "predicted"
        )
        assert rows_of(predicted.drop("label")) == sorted(expected)


def test_later_run_predicts_with_saved_model(spark, store, odd_data):
    staged = DataFolder(spark, odd_data).staged()
    crime_types.train(store, staged)
    predicted = crime_types.predict(
        TableStore(spark, store.location), staged.drop("crime_type")
    )
    assert predicted.dropna(subset="predicted_type").count() == staged.count()


def test_detects_injected_duplicates_among_similar_records(spark):
    rng = random.Random(13)
    background = [
        make_incident(
            f"EV-{100_000 + 3 * i}",
            str(datetime.date(2017, 1, 1) + datetime.timedelta(i // 4)),
            location_type=rng.choice(["Street", "House"]),
        )
        for i in range(5000)
    ]
    burst = [make_incident(f"EV-{200_000 + i}", "2020-10-01") for i in range(40)]
    injected = [
        make_incident("ev 100003", "2020-11-01"),
        make_incident("EV-734512", "2020-11-02", crime_type="Arson"),
        make_incident("EV-743512", "2020-11-02", crime_type=" Arson"),
        make_incident("EV-555555", "2020-11-03", location_type="Lighthouse"),
        make_incident("XY-9", "2020-11-03", location_type="Lighthouse"),
        make_incident("--", "2020-11-04", crime_type=None),
        make_incident("??", "2020-11-04", crime_type=None),
    ]
    incidents = clean_incidents(
        make_raw_df(
            spark,
            INCIDENT_REPORTS,
            add_row_numbers("line_no", background + burst + injected),
        )
    )
    assert rows_of(
        find_probable_duplicates(incidents), "event_id", "original_event_id", "evidence"
    ) == [
        ("ev 100003", "ev-100003", "same_id"),
        ("ev-743512", "ev-734512", "mistyped_id"),
        ("xy-9", "ev-555555", "same_details"),
    ]


@pytest.mark.parametrize("per_day", [30, 3000])
def test_detects_mistyped_ids_regardless_of_daily_volume(spark, per_day):
    originals = spark.range(20 * per_day).selectExpr(
        "id AS line_no",
        "concat('ev-', 10000000 + id) AS event_id",
        "2018 AS year",
        "3 AS month",
        f"int(id / {per_day}) + 1 AS day",
        "pmod(hash(id), 20) AS hood_id",
        "nullif(string(pmod(hash(id, 1), 6)), '0') AS location_type",
        "string(pmod(hash(id, 2), 4)) AS crime_type",
    )
    mistyped_id = expr(
        "overlay(event_id PLACING string(1 + pmod(hash(line_no, 3), 9)) FROM 5 + pmod(hash(line_no, 4), 2))"
    )
    duplicates = originals.where(f"line_no % {per_day // 3} = 0").withColumn(
        "event_id", mistyped_id
    )
    detected = find_probable_duplicates(
        originals.union(duplicates.withColumn("line_no", col("line_no") + 10**6))
    )
    matched_pairs = rows_of(detected, "line_no", "original_line_no")
    true_positives = sum(
        line_no == original_line_no + 10**6
        for line_no, original_line_no in matched_pairs
    )
    assert true_positives >= 0.95 * duplicates.count() and true_positives >= 0.9 * len(
        matched_pairs
    )


def test_predicts_rare_label_with_distinctive_features(spark, store):
    readings = spark.range(20_000).selectExpr(
        "CASE WHEN id < 8 THEN 'tornado' WHEN id % 40 < 10 THEN 'snow' ELSE 'clear' END AS weather",
        "double(id % 40 - 10) AS temperature",
        "if(id < 8, 300, id % 997 / 20) AS wind_spd_kmh",
        *[
            f"double(NULL) AS {name}"
            for name in weather_labels.MEASUREMENTS
            if name != "wind_spd_kmh"
        ],
    )
    weather_labels.train(store, readings)
    assert weather_labels.predict(store, readings).where(
        "predicted_weather = 'tornado'"
    ).count() in range(4, 9)


def test_poisson_fit_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr("starloom.models.poisson.MAX_STEPS", 1)
    with pytest.raises(StarloomError, match="converge"):
        fit_poisson(
            np.column_stack([np.ones(3), [1, 2, 3]]), np.array([1.0, 5.0, 40.0])
        )
