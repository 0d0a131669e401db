"""Connected components using union-find within partitions and pointer jumping across them."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from starloom.llm.selection import task_count
from starloom.operators.joins import join_lookup
from starloom.runtime.scratch import materialize
from starloom.runtime.shipping import ship_library

LINKS_SCHEMA = "node long, root long"


class UnionFind:
    """Disjoint sets of integers, each represented by its smallest member."""

    def __init__(self):
        self._parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        """Return the root (smallest member) of the node's set, applying path compression."""
        root = node
        while root in self._parents:
            root = self._parents[root]
        while node != root:
            self._parents[node], node = root, self._parents[node]
        return root

    def union(self, left: int, right: int) -> None:
        """Merge the sets of two nodes."""
        min_root, max_root = sorted((self.find(left), self.find(right)))
        if min_root != max_root:
            self._parents[max_root] = min_root

    def links(self) -> pa.RecordBatch:
        """Return an edge from every non-root node to its root."""
        nodes = list(self._parents)
        roots = [self.find(node) for node in nodes]
        return pa.record_batch(
            {"node": pa.array(nodes, pa.int64()), "root": pa.array(roots, pa.int64())}
        )


def connected_components(
    edges_df: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, given edges from ``node`` to a smaller ``root``.

    Edges are partitioned by their larger endpoint to avoid skew on the root of a large component, and union-find
    processes one Arrow batch at a time. Each iteration at least halves path lengths.
    """
    ship_library(edges_df.sparkSession)
    num_partitions = task_count(edges_df, edges_per_task)
    while True:
        partitioned_df = (
            edges_df.repartition("node")
            .coalesce(num_partitions)
            .sortWithinPartitions("node", "root")
        )
        contracted_df = materialize(
            partitioned_df.mapInArrow(_contract_links, LINKS_SCHEMA)
        )
        parents_df = contracted_df.groupBy("node").agg(
            F.min("root").alias("low"), F.max("root").alias("high")
        )
        parents_df = materialize(parents_df.coalesce(num_partitions))
        grandparents_df = materialize(
            join_lookup(
                contracted_df, parents_df.selectExpr("node AS root", "low"), ["root"]
            ).coalesce(num_partitions)
        )
        multi_parent_df = parents_df.filter(col("low") < col("high")).select("node")
        if not multi_parent_df.union(
            grandparents_df.dropna(subset="low").select("node")
        ).count():
            return parents_df.select("node", col("low").alias("root"))
        edges_df = grandparents_df.select("node", coalesce("low", "root").alias("root"))


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        union_find = UnionFind()
        for node, root in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            union_find.union(node, root)
        yield union_find.links()
