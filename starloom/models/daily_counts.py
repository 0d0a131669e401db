"""Model the effect of temperature, wet weather and weekends on each neighbourhood's daily incident count."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    lit,
    pandas_udf,
    size,
    struct,
    unix_date,
)

from starloom.analytics.crime import count_by
from starloom.analytics.crime_weather import days_with_temperature
from starloom.functions.dates import DATE_COLUMNS, calendar_date, is_weekend
from starloom.models.poisson import fit_poisson
from starloom.operators.joins import join_lookup
from starloom.plans.incidents import YEARS
from starloom.runtime.scratch import materialize
from starloom.runtime.shipping import ship_library

MIN_ACTIVE_DAYS = 30
COEFFICIENTS = ("intercept", "temperature_effect", "wet_effect", "weekend_effect")


def fit_daily_counts(
    incidents: DataFrame, weather: DataFrame, years: range = YEARS
) -> DataFrame:
    """Fit a Poisson regression per neighbourhood with enough active days, covering all wet/weekend combinations.

    Spark aggregates incidents by neighbourhood and valid date, so each fit receives at most one count per day
    in ``years``. The daily weather data is equally small and is copied to every task.
    """
    ship_library(incidents.sparkSession)
    daily_features = materialize(
        days_with_temperature(weather, years)
        .select(
            *DATE_COLUMNS,
            unix_date(calendar_date()).alias("day_no"),
            "temperature_mean",
            col("weather").rlike("rain|snow").cast("int").alias("wet"),
            is_weekend(calendar_date()).cast("int").alias("weekend"),
        )
        .dropna(subset="day_no")
    )
    feature_matrix = np.array(
        sorted(
            daily_features.select(
                "day_no", lit(1), "temperature_mean", "wet", "weekend"
            ).collect()
        ),
        float,
    )

    @pandas_udf("array<double>")
    def fit_udf(active_days: pd.Series, active_counts: pd.Series) -> pd.Series:
        def fit_neighbourhood(
            day_numbers: np.ndarray, counts: np.ndarray
        ) -> list[float] | None:
            dense_counts = np.bincount(
                np.searchsorted(feature_matrix[:, 0], day_numbers),
                counts,
                len(feature_matrix),
            )
            return fit_poisson(feature_matrix[:, 1:], dense_counts)

        return pd.Series(
            list(map(fit_neighbourhood, active_days, active_counts)), dtype=object
        )

    models = (
        join_lookup(
            count_by(incidents, *DATE_COLUMNS, "hood_id"),
            daily_features,
            DATE_COLUMNS,
            "inner",
        )
        .groupBy("hood_id")
        .agg(
            F.sum("incidents").alias("incidents"),
            collect_list(struct("day_no", "incidents")).alias("active"),
            size(collect_set(struct("wet", "weekend"))).alias("kinds_of_day"),
        )
        .where((size("active") >= MIN_ACTIVE_DAYS) & (col("kinds_of_day") == 4))
        .withColumn("fitted", fit_udf("active.day_no", "active.incidents"))
    )
    coefficient_columns = [
        col("fitted")[index].alias(name) for index, name in enumerate(COEFFICIENTS)
    ]
    return models.select("hood_id", "incidents", *coefficient_columns)
