"""Resolve neighbourhood aliases and cluster neighbourhoods by crime type distribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    bit_xor,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    sqrt,
    struct,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.analytics.crime import count_by
from starloom.operators.graph import find_connected_groups
from starloom.operators.joins import coalesce_if_small, join_lookup
from starloom.operators.ordering import get_top_rows
from starloom.plans.incidents import NO_AREA_ID, NO_AREA_NAME
from starloom.runtime.scratch import materialize

# Reassign a neighbourhood only if another centroid is closer by more than floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-9


def alias_groups(incidents: DataFrame) -> DataFrame:
    """Map each neighbourhood id to its connected component, where ids are linked by shared names."""
    name = trim("neighbourhood_name")
    valid_name = when(
        (col("hood_id") != NO_AREA_ID) & ~name.isin("", NO_AREA_NAME), name
    )
    name_counts = materialize(count_by(incidents, "hood_id", valid_name.alias("name")))
    totals = name_counts.groupBy("hood_id").agg(F.sum("incidents").alias("incidents"))
    hoods = materialize(
        find_connected_groups(name_counts, "hood_id", "name").join(totals, "hood_id")
    )
    groups = hoods.groupBy("group_id").agg(
        count("*").cast("int").alias("group_size"),
        F.sum("incidents").alias("group_incidents"),
    )
    return join_lookup(
        hoods.select("hood_id", "group_id"), materialize(groups), ["group_id"], "inner"
    )


def crime_mix_clusters(incidents: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster neighbourhoods by their crime type shares, running k-means to convergence.

    Clusters are numbered from 1 by their smallest ``hood_id``; ``distance`` is measured to the centroid. Crime types
    are free text, so distributions and centroids are stored as tables with a row per observed type, not as vectors.
    """
    shares = coalesce_if_small(_crime_mixes(incidents))
    mix_hashes = shares.groupBy("hood_id").agg(
        bit_xor(xxhash64("crime_type", "share")).alias("mix")
    )
    seeds = get_top_rows(
        mix_hashes.groupBy("mix").agg(F.min("hood_id").alias("hood_id")),
        ["mix"],
        num_clusters,
        "cluster",
    )
    initial_state = {
        "incidents": lit(0).cast("bigint"),
        "distance": lit(0.0),
        "moved": lit(True),
    }
    assignments = materialize(seeds.withColumns(initial_state))
    cluster_ids = set(range(1, assignments.count() + 1))
    while True:
        aggregations = [
            count("*").alias("size"),
            F.max("moved").alias("moved"),
            F.min("hood_id").alias("first"),
        ]
        cluster_stats = (
            coalesce_if_small(assignments)
            .groupBy("cluster")
            .agg(*aggregations)
            .collect()
        )
        if empty_clusters := cluster_ids - {row.cluster for row in cluster_stats}:
            assignments = _reseed_empty_cluster(assignments, min(empty_clusters))
        elif any(row.moved for row in cluster_stats):
            assignments = _assign_nearest_centroids(
                shares,
                assignments,
                {row.cluster: row.size for row in sorted(cluster_stats)},
            )
        else:
            ordered_ids = lit(
                [
                    row.cluster
                    for row in sorted(cluster_stats, key=lambda row: row.first)
                ]
            ).cast("array<int>")
            cluster_no = (
                array_position(ordered_ids, col("cluster"))
                .cast("int")
                .alias("cluster_no")
            )
            return assignments.select("hood_id", "incidents", cluster_no, "distance")


def _crime_mixes(incidents: DataFrame) -> DataFrame:
    """Compute each observed crime type's ``share`` of a neighbourhood's ``incidents``."""
    valid_incidents = incidents.filter(
        col("crime_type").isNotNull() & (col("hood_id") != NO_AREA_ID)
    )
    counts = materialize(valid_incidents.groupBy("hood_id", "crime_type").count())
    totals = materialize(
        counts.groupBy("hood_id").agg(F.sum("count").alias("incidents"))
    )
    return materialize(
        join_lookup(counts, totals, ["hood_id"]).withColumn(
            "share", expr("count / incidents")
        )
    )


def _reseed_empty_cluster(assignments: DataFrame, cluster_id: int) -> DataFrame:
    """Reseed an empty cluster with the neighbourhood farthest from its own centroid."""
    is_farthest = (
        col("hood_id")
        == assignments.orderBy(desc("distance"), "hood_id").first().hood_id
    )
    updates = {"cluster": cluster_id, "distance": 0.0, "moved": True}
    return assignments.withColumns(
        {
            name: when(is_farthest, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def _assign_nearest_centroids(
    shares: DataFrame, assignments: DataFrame, cluster_sizes: dict[int, int]
) -> DataFrame:
    """Run one k-means iteration: assign each neighbourhood to the nearest ``cluster`` and flag whether it ``moved``."""
    assigned_shares = join_lookup(
        shares, assignments.select("hood_id", "cluster"), ["hood_id"]
    )
    means = {
        f"centre_{n}": F.sum(when(col("cluster") == n, col("share"))) / size
        for n, size in cluster_sizes.items()
    }
    centroids = materialize(
        assigned_shares.groupBy("crime_type").agg(
            *[mean.alias(name) for name, mean in means.items()]
        )
    )
    centroid_stats = centroids.agg(
        *[struct(count(name), F.sum(col(name) ** 2)) for name in means]
    ).first()

    def compute_distance(name: str, num_types: int, squared_norm: float) -> Column:
        centroid = zeroifnull(name)
        absent_types_term = when(
            count(name) < num_types, F.abs(squared_norm - F.sum(centroid**2))
        ).otherwise(0.0)
        return sqrt(F.sum((col("share") - centroid) ** 2) + absent_types_term)

    distances = array(
        *[compute_distance(name, *stats) for name, stats in zip(means, centroid_stats)]
    ).alias("distances")
    with_distances = (
        join_lookup(assigned_shares, centroids, ["crime_type"])
        .groupBy("hood_id", "incidents", "cluster")
        .agg(distances)
    )
    current_distance = get("distances", col("cluster") - 1)
    min_distance = array_min("distances")
    is_reassigned = ~(
        current_distance <= min_distance + _ROUNDING_TOLERANCE
    ).eqNullSafe(True)
    cluster = when(
        is_reassigned, array_position("distances", min_distance).cast("int")
    ).otherwise(col("cluster"))
    return materialize(
        with_distances.withColumns(
            {"moved": is_reassigned, "cluster": cluster}
        ).withColumn("distance", current_distance)
    )
