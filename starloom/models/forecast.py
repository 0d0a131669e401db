"""Forecast each neighbourhood's monthly incidents for one year from the years before it.

A seasonal naive forecast (the same month last year) preserves local patterns, but also their noise. Distributing
last year's total by citywide monthly shares is smoother, but ignores local seasonality. The forecast blends
the two and optionally applies the citywide trend. The blend weight and trend limit are selected by a grid
search, backtested on the last training year.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, element_at, lit

from starloom.analytics.crime import monthly_counts
from starloom.plans.incidents import YEARS
from starloom.runtime.scratch import materialize

SMOOTHING_CHOICES = (0.0, 0.25, 0.5, 0.75, 1.0)
MONTHS = range(1, 13)

CityCounts = dict[tuple[int, int], int]


def forecast_last_year(
    incidents: DataFrame, years: range = YEARS, max_trend: float = 0.1
) -> DataFrame:
    """Hold out the last of ``years`` and return its monthly ``forecast`` and ``actual`` counts.

    Citywide yearly growth or decline is capped at ``max_trend``; anything larger is treated as a change in coverage.
    """
    target_year = years[-1]
    hood_window = Window.partitionBy("hood_id")
    monthly_features = materialize(
        monthly_counts(incidents, years).withColumns(
            {
                "same_month": F.lag("incidents", len(MONTHS)).over(
                    hood_window.orderBy("year", "month")
                ),
                "year_before": F.sum("incidents").over(
                    hood_window.orderBy("year").rangeBetween(-1, -1)
                ),
                "all_before": F.sum("incidents").over(
                    hood_window.orderBy("year").rangeBetween(
                        Window.unboundedPreceding, -1
                    )
                ),
            }
        )
    )
    history = monthly_features.filter(col("year") < target_year)
    city_counts = {
        (year, month): total
        for year, month, total in history.groupBy("year", "month")
        .sum("incidents")
        .collect()
    }
    param_grid = list(product(SMOOTHING_CHOICES, (0.0, max_trend)))
    error_exprs = [
        F.sum(
            F.abs(_forecast(city_counts, target_year - 1, *params) - col("incidents"))
        )
        for params in param_grid
    ]
    errors = (
        history.filter(col("year") == target_year - 1)
        .agg(array(*error_exprs))
        .first()[0]
    )
    _, best_params = min(zip((error or 0.0 for error in errors), param_grid))
    return monthly_features.filter(
        (col("year") == target_year) & (col("all_before") > 0)
    ).select(
        "hood_id",
        "month",
        col("incidents").alias("actual"),
        _forecast(city_counts, target_year, *best_params).alias("forecast"),
    )


def _forecast(
    city_counts: CityCounts, year: int, smoothing: float, max_trend: float
) -> Column:
    """Build the forecast expression for rows of ``year``, using only earlier years."""
    month_totals = [
        sum(count for (y, m), count in city_counts.items() if y < year and m == month)
        for month in MONTHS
    ]
    month_shares = lit([count / max(sum(month_totals), 1) for count in month_totals])
    last_total, prior_total = (
        sum(city_counts.get((year - lag, month), 0) for month in MONTHS)
        for lag in (1, 2)
    )
    growth = last_total / prior_total if prior_total else 1.0
    trend = min(max(growth, 1 - max_trend), 1 + max_trend)
    smoothed = col("year_before") * element_at(month_shares, col("month"))
    return trend * (smoothing * smoothed + (1 - smoothing) * col("same_month"))
