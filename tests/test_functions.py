"""Tests for column expressions on edge-case values."""

import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from starloom.functions import dates, numbers, text
from tests.samples import table
from tests.support import rows_of, settings


def apply_to_values(spark, function, dtype: str, values) -> dict:
    df = table(spark, f"value {dtype}", [(value,) for value in values])
    return dict(df.select("value", function(col("value"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("function", "kind", "converted", "refused"),
    [
        (
            numbers.parse_count,
            "string",
            {"7": 7, "007": 7, "2018.0": 2018, "999999999": 999999999},
            [
                "",
                " 7",
                "7\n",
                "-7",
                "7.",
                "7.00",
                "12.5",
                "1e3",
                "3rd",
                "٧",
                "1234567890",
                None,
            ],
        ),
        (
            numbers.parse_int,
            "string",
            {"-7": -7, "0": 0},
            ["+7", "7.0", "-", "1234567890"],
        ),
        (numbers.parse_bigint, "string", {"-1234567890": -1234567890}, ["1" * 19]),
        (
            numbers.parse_double,
            "string",
            {"-4.5": -4.5, "12": 12.0},
            ["4,5", ".5", "5.", "NaN", "Infinity", "1e2"],
        ),
        (
            dates.month_number,
            "string",
            {"January": 1, "DECEMBER": 12},
            ["Sep", "7", "May ", None],
        ),
        (
            dates.parse_date,
            "string",
            {"2020-02-29": datetime.date(2020, 2, 29)},
            ["2019-02-29", "2020-2-9", "2020"],
        ),
        (
            text.lower_present,
            "string",
            {"ÉTÉ ": "été ", "na": "na", "NULL": "null"},
            [*text.MISSING_MARKERS, None],
        ),
        (
            numbers.round_half_even,
            "double",
            {2.5: 2, 3.5: 4, -3.5: -4, 2.51: 3},
            [1e300, None],
        ),
        (
            numbers.truncate_to_int,
            "double",
            {-6.7: -6, 6.99: 6, -0.25: 0},
            [1e300, None],
        ),
        (
            numbers.finite_or_null,
            "double",
            {1e300: 1e300},
            [float("inf"), float("-inf"), None],
        ),
    ],
)
def test_conversions(spark, ansi, function, kind, converted, refused):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_to_values(spark, function, kind, [*converted, *refused]) == {
            **converted,
            **dict.fromkeys(refused),
        }


def test_is_count_among_is_consistent_with_parse_count(spark):
    raw_values = [
        "2017",
        "2018.0",
        "000002018",
        "0000002018",
        "2019",
        "20180",
        "2018.5",
        "2018\n",
        "12018",
    ]
    matched = apply_to_values(
        spark,
        lambda value: numbers.is_count_among(value, [2017, 2018]),
        "string",
        raw_values,
    )
    parsed = apply_to_values(spark, numbers.parse_count, "string", raw_values)
    assert matched == {
        raw_value: number in (2017, 2018) for raw_value, number in parsed.items()
    }


def test_require_not_null_raises_on_null(spark):
    with pytest.raises(SparkRuntimeException, match="no month"):
        apply_to_values(
            spark,
            lambda value: numbers.require_not_null(
                dates.month_number(value), "no month"
            ),
            "string",
            ["Jan"],
        )


def test_exact_mean_avoids_rounding_error_and_overflow(spark):
    groups = {
        "cancel": [0.1, 0.2, -0.3],
        "half": [0.1, 0.7, 6.7],
        "huge": [1.5e308, 1.5e308],
        "none": [None],
    }
    df = table(
        spark,
        "name string, value double",
        [(name, value) for name in groups for value in groups[name]],
    )
    means_df = df.groupBy("name").agg(numbers.exact_mean(col("value")))
    assert rows_of(means_df) == [
        ("cancel", 0.0),
        ("half", 2.5),
        ("huge", 1.5e308),
        ("none", None),
    ]


def test_invalid_date_parts_are_formatted_but_yield_null_date(spark):
    df = table(
        spark,
        "year int, month int, day int",
        [(2020, 2, 29), (2019, 2, 29), (2019, 1, 999999999)],
    )
    assert rows_of(
        df.select(dates.format_date_parts(), dates.weekday_name(dates.calendar_date()))
    ) == [
        ("2019-01-999999999", None),
        ("2019-02-29", None),
        ("2020-02-29", "saturday"),
    ]


def test_timestamp_arithmetic_ignores_daylight_saving_time(spark):
    dst_gap_time = datetime.datetime(2018, 3, 11, 2, 30)
    df = table(
        spark,
        "start timestamp_ntz, end timestamp_ntz",
        [(dst_gap_time, datetime.datetime(2018, 3, 11, 4))],
    )
    start, end = col("start"), col("end")
    assert rows_of(
        df.select(dates.truncate_to_hour(start), dates.seconds_between(start, end))
    ) == [(datetime.datetime(2018, 3, 11, 2), 5400)]
