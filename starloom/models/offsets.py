"""Estimate each station's temperature bias relative to the others, allowing for differences in time coverage.

The model is temperature = time effect + station offset, fitted by least squares. Eliminating the time effects
leaves one linear equation per station. The system matrix has an entry for each pair of stations that share a
timestamp and is never built: the conjugate gradient method needs only matrix-vector products, which take a mean
per timestamp and a sum per station. Vectors are stored as DataFrames with one row per station.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, bit_xor, col, count, lit, xxhash64

from starloom.errors import StarloomError
from starloom.operators.graph import find_connected_groups
from starloom.operators.joins import join_lookup
from starloom.plans.stations import STATION_TIME_KEY
from starloom.runtime.concurrency import run_concurrently
from starloom.runtime.scratch import materialize

# Convergence threshold for the root mean square of the stations' mean residuals, in degrees.
TOLERANCE = 1e-11


def station_offsets(readings: DataFrame) -> DataFrame:
    """Estimate each station's ``offset_c`` from shared timestamps. Offsets sum to zero per connected component."""
    valid_readings = materialize(
        readings.dropna(subset="temperature").select(*STATION_TIME_KEY, "temperature")
    )
    timestamp_stats = valid_readings.groupBy("date_time").agg(
        count("*").alias("stations"), avg("temperature").alias("mean")
    )
    shared_readings = materialize(
        join_lookup(
            valid_readings,
            materialize(timestamp_stats.filter(col("stations") > 1)),
            ["date_time"],
            "inner",
        ).select(
            *STATION_TIME_KEY,
            "stations",
            (col("temperature") - col("mean")).alias("deviation")
        )
    )
    offsets, components = run_concurrently(
        readings.sparkSession,
        [
            lambda: _solve_conjugate_gradient(shared_readings),
            lambda: materialize(
                find_connected_groups(shared_readings, "climate_id", "date_time")
            ),
        ],
    )
    stations = offsets.join(components, "climate_id")
    component_means = materialize(
        stations.groupBy("group_id").agg(avg("offset").alias("level"))
    )
    return join_lookup(stations, component_means, ["group_id"], "inner").select(
        "climate_id",
        "shared_readings",
        (col("offset") - col("level")).alias("offset_c"),
    )


def _solve_conjugate_gradient(shared_readings: DataFrame) -> DataFrame:
    """Solve by preconditioned conjugate gradient with one reduction per iteration (Chronopoulos and Gear, 1989)."""
    residual = col("residual")
    weight = col("weight")
    matrix_product = col("image")
    state = materialize(
        shared_readings.groupBy("climate_id")
        .agg(
            count("*").alias("shared_readings"),
            F.sum(1 - 1 / col("stations")).alias("weight"),
            F.sum("deviation").alias("residual"),
        )
        .withColumns(
            dict.fromkeys(("offset", "direction", "direction_image"), lit(0.0))
        )
    )
    num_stations, total_weight, initial_error = state.agg(
        count("*"), F.sum(weight), F.sum(residual**2 / weight)
    ).first()
    if not num_stations:
        return state
    patterns = _station_patterns(shared_readings)
    previous_error = None
    alpha = None
    for _ in range(10 * num_stations + 10):
        state = materialize(
            _with_matrix_product(state.withColumn("guess", residual / weight), patterns)
        )
        error, curvature = state.agg(
            F.sum(residual * col("guess")), F.sum(matrix_product * col("guess"))
        ).first()
        if not error > TOLERANCE**2 * max(total_weight, initial_error):
            return state
        beta = error / previous_error if previous_error else 0.0
        alpha = error / (curvature - (beta * error / alpha if beta else 0.0))
        previous_error = error
        state = state.withColumns(
            {
                "direction": col("guess") + beta * col("direction"),
                "direction_image": matrix_product + beta * col("direction_image"),
            }
        ).withColumns(
            {
                "offset": col("offset") + alpha * col("direction"),
                "residual": residual - alpha * col("direction_image"),
            }
        )
    raise StarloomError("the station offsets did not converge")


def _station_patterns(shared_readings: DataFrame) -> DataFrame:
    """Deduplicate timestamps by station set, keeping the earliest along with the timestamp count in ``times``.

    Timestamps with the same set of stations contribute identically to the matrix.
    """
    station_set_hashes = [
        bit_xor(xxhash64("climate_id", lit(seed))) for seed in range(2)
    ]
    station_sets = shared_readings.groupBy("date_time").agg(
        array(*station_set_hashes).alias("stations")
    )
    first_timestamps = station_sets.groupBy("stations").agg(
        F.min("date_time").alias("date_time"), count("*").alias("times")
    )
    first_timestamps = materialize(first_timestamps.drop("stations"))
    return materialize(
        join_lookup(
            shared_readings.select(*STATION_TIME_KEY),
            first_timestamps,
            ["date_time"],
            "inner",
        )
    )


def _with_matrix_product(state: DataFrame, patterns: DataFrame) -> DataFrame:
    """Set ``image`` to the product of the system matrix and ``guess``.

    For each station, this sums the difference between its ``guess`` and the mean ``guess`` at each of its timestamps.
    """
    vector_entries = join_lookup(
        patterns, state.select("climate_id", "guess"), ["climate_id"], "inner"
    )
    timestamp_means = materialize(
        vector_entries.groupBy("date_time").agg(avg("guess").alias("mean"))
    )
    with_means = join_lookup(patterns, timestamp_means, ["date_time"], "inner")
    weighted_sums = with_means.groupBy("climate_id").agg(
        F.sum(col("mean") * col("times")).alias("explained")
    )
    matrix_product = col("shared_readings") * col("guess") - col("explained")
    return (
        state.join(weighted_sums, "climate_id")
        .withColumn("image", matrix_product)
        .drop("explained")
    )
