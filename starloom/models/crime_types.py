"""Predict an incident's crime type. Training saves a model that any later run can use."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor

from starloom.functions.dates import calendar_date, is_weekend
from starloom.models.decision_table import apply_rules, learn_rules
from starloom.sources.store import TableStore

CRIME_TYPE_MODEL = "crime_type_model"
BAND_DEGREES = 10


def _features() -> list[Column]:
    """Return the feature columns. Neighbourhood is excluded to avoid overfitting to its single-day spikes."""
    temperature_band = floor(col("temperature_mean") / BAND_DEGREES)
    return [col("location_type"), temperature_band, is_weekend(calendar_date())]


def train(store: TableStore, staged: DataFrame) -> None:
    """Train and save a crime type classifier on the staging rows' location type, temperature and weekend flag."""
    with store.edit() as draft:
        draft.replace(CRIME_TYPE_MODEL, learn_rules(staged, _features(), "crime_type"))


def predict(store: TableStore, staged: DataFrame) -> DataFrame:
    """Add ``predicted_type`` to staging rows using the saved model."""
    return apply_rules(
        staged, _features(), store.read(CRIME_TYPE_MODEL), "predicted_type"
    )
