"""Find connected components of nodes linked by shared values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from starloom.operators.joins import join_lookup
from starloom.runtime.scratch import materialize


def find_connected_groups(df: DataFrame, node_col: str, link_col: str) -> DataFrame:
    """Group nodes that are transitively connected by equal, non-null ``link_col`` values.

    ``df`` must be stored or materialized. Returns each distinct ``node_col`` value with its ``group_id``, the
    smallest node in its component. A node is linked only to the smallest node sharing each of its values,
    so the edge count is linear rather than quadratic in the number of nodes that share a value.
    """
    links = df.dropna(subset=link_col)
    min_nodes = materialize(links.groupBy(link_col).agg(F.min(node_col).alias("low")))
    edges = join_lookup(links, min_nodes, [link_col], "inner").select(
        col(node_col).alias("high"), "low"
    )
    roots = _contract_to_stars(edges).select(col("high").alias(node_col), "low")
    nodes = df.select(node_col).distinct()
    return nodes.join(roots, node_col, "left").select(
        node_col, coalesce("low", node_col).alias("group_id")
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewrite ``high``-``low`` edges until every node points directly to the smallest node in its component.

    Alternates the small-star and large-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), which roughly halve path lengths on each iteration.
    """
    while True:
        edges = materialize(edges.filter(col("high") != col("low")).distinct())
        min_neighbours = materialize(
            edges.groupBy("high").agg(
                F.min("low").alias("lowest"), count("*").alias("degree")
            )
        )
        if _is_star_forest(min_neighbours):
            return edges
        edges = _large_star(materialize(_small_star(edges, min_neighbours)))


def _is_star_forest(min_neighbours: DataFrame) -> bool:
    """Return True if no node has multiple smaller neighbours, or both a smaller and a larger one."""
    centres = min_neighbours.select(col("lowest").alias("high")).distinct()
    non_root_centres = centres.join(min_neighbours, "high", "left_semi")
    return (
        min_neighbours.filter(col("degree") > 1)
        .select("high")
        .union(non_root_centres)
        .isEmpty()
    )


def _small_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined_df = join_lookup(edges, min_neighbours, ["high"], "inner")
    return joined_df.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = materialize(
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    return join_lookup(edges, min_neighbours, ["low"]).select(
        "high", coalesce("lowest", "low").alias("low")
    )
