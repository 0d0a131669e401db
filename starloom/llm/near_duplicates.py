"""Cluster near-duplicate documents by the similarity of their word-shingle sets.

1. Sketch every text with SuperMinHash in a single scan. Deduplicate identical sets to one representative.
2. Group representatives whose sketches match in a band into an LSH bucket. Split buckets into blocks of bounded size.
3. Compare the members of each block with each other and with the bucket's lowest-id member. This resolves all
   single-block buckets, and connects a near-duplicate group of any size in linear work.
4. In multi-block buckets, compare the members still outside the largest component with all other members,
   block by block. No candidate is missed; the cost is the number of such members times the bucket size.

Every edge is verified on the full shingle sets, which are built only for documents that have a candidate match.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from starloom.llm.components import LINKS_SCHEMA, connected_components
from starloom.llm.selection import drop_listed, task_count
from starloom.llm.texts import with_text_columns
from starloom.llm.tiles import BOTH, LEFT, RIGHT, Similarity
from starloom.operators.joins import join_lookup
from starloom.operators.key_filter import KeyFilter
from starloom.runtime.scratch import materialize, materialize_result

_SKETCH_SCHEMA = "n_shingles long, fingerprint binary, sketch binary"
_MEMBER_COLUMNS = ["tile", "side", "band", "group", "doc_id"]

# A document uses one unit of block capacity per this many shingles, which bounds both a tile's pair count and its bytes.
_SHINGLES_PER_WEIGHT_UNIT = 2048

_DOCUMENTS_PER_TASK = 10_000


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_seats: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the smallest id in the connected component of similar texts, and that document is kept. The
    whole text is split into words on ASCII whitespace, with A-Z lower-cased. ``block_seats`` is the target block
    capacity in weight units, and affects only the query plan.

    A null or blank text has no shingles and no edges. A row with a null id has no edges and is kept, with a null
    component. Rows that share an id are treated as one document with the edges of all its texts.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")

    def assign_components() -> DataFrame:
        sketches = materialize(
            with_text_columns(texts, similarity.sketch, _SKETCH_SCHEMA).drop("text")
        )
        num_tasks = task_count(sketches, _DOCUMENTS_PER_TASK)
        representatives, exact_edges = _collapse_exact_duplicates(
            sketches.filter("doc_id IS NOT NULL AND n_shingles > 0"), num_tasks
        )
        search = _SimilaritySearch(
            texts, representatives, similarity, block_seats, num_tasks
        )
        roots = search.components(exact_edges).withColumnRenamed("node", "doc_id")
        component = coalesce("root", "doc_id")
        return (
            sketches.join(roots, "doc_id", "left")
            .coalesce(num_tasks)
            .select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                col("root").isNull().alias("kept"),
            )
        )

    return materialize_result(docs.sparkSession, assign_components)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns."""
    duplicates = find_near_duplicates(docs, similarity).filter(~col("kept"))
    return drop_listed(docs, col("doc_id").cast("long"), duplicates.select("doc_id"))


def _collapse_exact_duplicates(
    sketches: DataFrame, num_tasks: int
) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document for each distinct shingle set, and the edges to it from its duplicates."""
    min_aggs = [
        F.min(column).alias(column) for column in ("doc_id", "n_shingles", "sketch")
    ]
    representatives = sketches.groupBy("fingerprint").agg(
        *min_aggs, count("*").alias("copies")
    )
    representatives = materialize(representatives.coalesce(num_tasks))
    roots = materialize(
        representatives.filter("copies > 1").select(
            "fingerprint", col("doc_id").alias("root")
        )
    )
    edges = join_lookup(
        sketches.select("fingerprint", col("doc_id").alias("node")),
        roots,
        ["fingerprint"],
        "inner",
    )
    return representatives.select("doc_id", "n_shingles", "sketch"), edges.filter(
        "node > root"
    ).select("node", "root")


def _assign_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("bucket", "doc_id"), num_blocks_col)


def _explode_blocks(num_blocks_col: str) -> Column:
    return explode(sequence(lit(0), col(num_blocks_col) - 1))


@dataclass(frozen=True)
class _SimilaritySearch:
    """Finds similarity edges between the representatives of distinct shingle sets."""

    texts: DataFrame
    representatives: DataFrame
    similarity: Similarity
    block_seats: int
    tasks: int

    def components(self, known_edges: DataFrame) -> DataFrame:
        """Map each connected ``node`` to ``root``, the smallest id in its component. Roots themselves are omitted."""
        buckets, members = self._shared_buckets()
        roots = connected_components(
            known_edges.union(self._links(self._within_blocks(buckets, members)))
        )
        if buckets.filter("blocks > 1").isEmpty():
            return roots
        cross_block_edges = self._links(
            self._across_blocks(members.filter("blocks > 1"), roots)
        )
        return (
            roots
            if cross_block_edges.isEmpty()
            else connected_components(roots.union(cross_block_edges))
        )

    def _store(self, df: DataFrame) -> DataFrame:
        return materialize(df.coalesce(self.tasks))

    def _shared_buckets(self) -> tuple[DataFrame, DataFrame]:
        """Return the LSH buckets with more than one member, and their members."""
        width = self.similarity.band_slots
        banded_df = self.representatives.withColumn(
            "band", explode(lit(list(range(self.similarity.bands))))
        )
        entries = banded_df.select(
            xxhash64("band", substring("sketch", col("band") * width + 1, width)).alias(
                "bucket"
            ),
            "band",
            "doc_id",
            ceil(col("n_shingles") / _SHINGLES_PER_WEIGHT_UNIT).alias("seats"),
        )
        bucket_stats = entries.groupBy("bucket", "band").agg(
            count("*").alias("members"),
            F.min("doc_id").alias("hub"),
            ceil(F.sum("seats") / self.block_seats).alias("blocks"),
        )
        buckets = self._store(bucket_stats.filter("members > 1").drop("members"))
        candidates = self._store(
            KeyFilter(buckets.select("bucket")).maybe_in(entries, col("bucket"))
        )
        return buckets, self._store(
            join_lookup(candidates, buckets, ["bucket", "band"], "inner")
        )

    @staticmethod
    def _within_blocks(buckets: DataFrame, members: DataFrame) -> DataFrame:
        """Build one tile per block, replicating the bucket's lowest-id member into each."""
        assigned_df = members.filter("doc_id > hub").select(
            "bucket", "band", "doc_id", _assign_block("blocks").alias("block")
        )
        block_members = assigned_df.union(
            buckets.select("bucket", "band", "hub", _explode_blocks("blocks"))
        )
        tile = xxhash64("bucket", "block")
        return block_members.withColumns(
            {"tile": tile, "side": lit(BOTH), "group": col("doc_id")}
        ).select(_MEMBER_COLUMNS)

    def _across_blocks(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        """Build tiles pairing each block of members outside a bucket's largest component with each block of the bucket."""
        joined_df = members.join(
            roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        labeled_df = self._store(
            joined_df.withColumn("group", coalesce("root", "doc_id")).drop(
                "root", "hub"
            )
        )
        component_sizes = labeled_df.groupBy("bucket", "group").agg(
            F.sum("seats").alias("seats")
        )
        bucket_stats = component_sizes.groupBy("bucket").agg(
            F.max(struct("seats", "group"))["group"].alias("largest"),
            ceil((F.sum("seats") - F.max("seats")) / self.block_seats).alias(
                "outer_blocks"
            ),
        )
        unresolved_df = join_lookup(
            labeled_df,
            self._store(bucket_stats.filter("outer_blocks > 0")),
            ["bucket"],
            "inner",
        )
        outside_largest = col("group") != col("largest")
        left = unresolved_df.filter(outside_largest).withColumns(
            {"side": lit(LEFT), "outer": _assign_block("outer_blocks")}
        )
        right = unresolved_df.withColumns(
            {"side": lit(RIGHT), "block": _assign_block("blocks")}
        )
        tile_members = left.withColumn("block", _explode_blocks("blocks")).unionByName(
            right.withColumn("outer", _explode_blocks("outer_blocks"))
        )
        return tile_members.withColumn(
            "tile", xxhash64("bucket", "outer", "block")
        ).select(_MEMBER_COLUMNS)

    def _links(self, tile_members: DataFrame) -> DataFrame:
        """Find candidates in each tile by sketch, and return edges between their groups verified on full shingle sets."""

        def partition_by_tile(members: DataFrame) -> DataFrame:
            return (
                members.repartition("tile")
                .coalesce(self.tasks)
                .sortWithinPartitions("tile", "side", "doc_id")
            )

        sketches = tile_members.join(self.representatives, "doc_id").select(
            *_MEMBER_COLUMNS, "n_shingles", "sketch"
        )
        candidates = self._store(
            partition_by_tile(sketches).mapInArrow(
                self.similarity.shortlist, tile_members.schema.toNullable()
            )
        )
        texts = KeyFilter(candidates.select("doc_id")).maybe_in(
            self.texts, col("doc_id")
        )
        shingle_sets = with_text_columns(
            texts,
            partial(self.similarity.sketch, with_sets=True),
            f"{_SKETCH_SCHEMA}, shingles binary",
        )
        distinct_sets = (
            shingle_sets.drop("text")
            .repartition("doc_id")
            .dropDuplicates(["doc_id", "fingerprint"])
        )
        members = candidates.hint("shuffle_hash").join(
            distinct_sets.filter("n_shingles > 0").drop("fingerprint"), "doc_id"
        )
        return self._store(
            partition_by_tile(members).mapInArrow(self.similarity.verify, LINKS_SCHEMA)
        )
