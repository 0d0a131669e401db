"""Predict a reading's weather label with a decision tree, since labels depend on measurement thresholds.

Labels are free text, so there can be too many for one class each. The tree only assigns readings to leaves, and a
decision table maps each leaf to its most frequent label. All examples are used, and any label can be predicted.
"""

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    atan,
    coalesce,
    col,
    desc,
    least,
    lit,
    nanvl,
)

from starloom.models.decision_table import apply_rules, learn_rules
from starloom.operators.joins import join_lookup
from starloom.operators.ordering import with_row_number
from starloom.sources.store import TableStore

WEATHER_LABEL_MODEL = "weather_label_model"
LEAF_LABELS = "weather_label_rules"

# Raw measurements used as features in addition to the cleaned temperature.
MEASUREMENTS = (
    "visibility_km",
    "rel_hum_pct",
    "wind_spd_kmh",
    "stn_press_kpa",
    "dew_point_c",
)


def _features() -> Column:
    """Build the feature vector, encoding missing values as a sentinel below the range of arctangent.

    Tree splits depend only on the order of the values, which arctangent preserves.
    """
    values = [
        nanvl(col(name).cast("double"), lit(None))
        for name in ("temperature", *MEASUREMENTS)
    ]
    return array_to_vector(
        array(*[coalesce(atan(value), lit(-2.0)) for value in values])
    )


def train(store: TableStore, readings: DataFrame, num_top_labels: int = 64) -> None:
    """Train and save the model using the labelled station readings.

    ``readings`` must be stored or materialized and include the ``MEASUREMENTS``. When fitting the tree, the
    ``num_top_labels`` most frequent labels each get a class. The rest are assigned round-robin to the same
    number of additional classes.
    """
    train_df = readings.dropna(subset="weather").withColumn("features", _features())
    ranks = with_row_number(
        train_df.groupBy("weather").count(), [desc("count"), "weather"], "rank", start=0
    )
    label = least("rank", num_top_labels + col("rank") % num_top_labels).alias("label")
    with store.edit() as txn:
        txn.notes[WEATHER_LABEL_MODEL] = model_dir = (
            None if ranks.isEmpty() else txn.new_folder(WEATHER_LABEL_MODEL)
        )
        if model_dir:
            clf = DecisionTreeClassifier(
                impurity="entropy",
                maxDepth=10,
                maxBins=128,
                minInstancesPerNode=3,
                seed=1,
            )
            tree = clf.setLeafCol("leaf").fit(
                join_lookup(train_df, ranks.select("weather", label), ["weather"])
            )
            tree.save(f"{store.location}/{model_dir}")
            txn.replace(
                LEAF_LABELS,
                learn_rules(tree.transform(train_df), _context_features(), "weather"),
            )


def _context_features() -> list[Column]:
    """Return the decision table features: the leaf ID and the magnitude of each measurement.

    The magnitudes distinguish rare outliers that the tree's quantile-based splits miss.
    """
    magnitudes = [F.round(asinh(name)) for name in ("temperature", *MEASUREMENTS)]
    return [col("leaf"), array(*magnitudes)]


def predict(store: TableStore, readings: DataFrame) -> DataFrame:
    """Add ``predicted_weather`` using the saved model. It is null only if there was no labelled training data."""
    snapshot = store.snapshot()
    if not snapshot.notes[WEATHER_LABEL_MODEL]:
        return readings.withColumn("predicted_weather", lit(None).cast("string"))
    tree = DecisionTreeClassificationModel.load(
        f"{store.location}/{snapshot.notes[WEATHER_LABEL_MODEL]}"
    )
    leaf_df = tree.transform(readings.withColumn("features", _features())).select(
        *readings.columns, "leaf"
    )
    return apply_rules(
        leaf_df, _context_features(), snapshot.read(LEAF_LABELS), "predicted_weather"
    ).drop("leaf")
