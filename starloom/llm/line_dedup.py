"""Remove lines that are near-duplicates of an earlier line in the corpus, using an exact set-similarity join.

The join follows PPJoin (Xiao et al., 2008). With every line's distinct words ordered from rare to common, two
similar lines must share one of their first few words. Only those prefix words are used as join keys; the length,
positional and bitmap filters prune pairs that cannot be similar, and the remaining candidates are verified on their
full word sets. Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starloom.llm.selection import attach_sparse, document_key, task_count
from starloom.operators.joins import join_lookup
from starloom.operators.key_filter import KeyFilter, unique_column_name
from starloom.runtime.scratch import materialize, materialize_result

# Number of hash slots for counting word frequencies. Word order affects only performance, not the result.
RARITY_SLOTS = 2**15

_HAS_WORD = r"[^\x20\x09-\x0D]"

# Number of hash slots per shuffle partition for counting prefix entries to detect skewed join keys.
_LOAD_SLOTS = 64

_LINES_PER_TASK = 200_000


def remove_repeated_lines(
    docs: DataFrame, percent: int = 90, lane_rows: int = 1024
) -> DataFrame:
    """Remove near-duplicate lines from each document and list their zero-based line numbers in ``removed_lines``.

    A line is removed if the Jaccard similarity of its set of lower-cased words to that of any earlier line, removed
    or not, is at least ``percent``. Unigram matching is lenient: at 90, one word in twenty may differ. Lines end
    at line feeds, and are ordered by ``doc_id`` and then by line number. ``lane_rows`` is the target number of rows
    per salt bucket (lane) of a hot join key, and affects only the query plan.

    Null texts stay null, blank lines are kept, and a text with all its lines removed becomes empty. Lines and texts
    are never truncated. Null ids sort first; different texts with the same id are ordered by their hashes, and
    rows with the same id and text are treated as one document and get the same result.
    """
    removed_df = materialize_result(
        docs.sparkSession, lambda: _find_removed_lines(docs, percent, lane_rows)
    )
    removed_col = unique_column_name(docs, "gone")

    def rebuild_text(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), F.size(lines) - 1), removed_col)
        return array_join(
            transform(kept_indices, lambda index: get(lines, index)), "\n"
        )

    # Bind the lines to a lambda argument so the text is split only once, wherever the optimizer inlines this expression.
    deduplicated_text = transform(array(split("text", "\n")), rebuild_text)[0]
    text = when(col(removed_col).isNull(), col("text")).otherwise(deduplicated_text)
    annotated_df = attach_sparse(docs, document_key(), removed_df, removed_col)
    return annotated_df.withColumns(
        {"text": text, "removed_lines": coalesce(removed_col, array())}
    ).drop(removed_col)


def drop_repeated_lines(docs: DataFrame, percent: int = 90) -> DataFrame:
    """Like ``remove_repeated_lines``, but keep the input schema and drop rows whose words were all removed."""
    backup_col = unique_column_name(docs, "own_removed_lines")
    cleaned_df = remove_repeated_lines(
        docs.withColumnRenamed("removed_lines", backup_col), percent
    )
    filtered_df = cleaned_df.filter(
        (F.size("removed_lines") == 0) | col("text").rlike(_HAS_WORD)
    )
    return filtered_df.drop("removed_lines").toDF(*docs.columns)


def _find_removed_lines(docs: DataFrame, percent: int, lane_rows: int) -> DataFrame:
    """Return the line numbers to remove, as ``value``, for each document ``key`` that has any."""
    lines = materialize(
        _compute_line_signatures(
            _explode_lines(_key_documents(docs)), _word_frequency_levels(docs), percent
        )
    )
    join = _LineSimilarityJoin(percent, lane_rows, task_count(lines, _LINES_PER_TASK))
    distinct_lines, duplicates = join.split_off_copies(lines.filter("size > 0"))
    positions = duplicates.select("place").union(
        join.later_matches(distinct_lines, docs)
    )
    line_numbers = sort_array(collect_set("place.number"))
    return (
        positions.groupBy(col("place.document").alias("key"))
        .agg(line_numbers.alias("value"))
        .coalesce(join.tasks)
    )


def _key_documents(docs: DataFrame) -> DataFrame:
    return docs.select(document_key().alias("document"), "text")


def _explode_lines(keyed: DataFrame) -> DataFrame:
    """Return one row per ``line``, with its corpus position (``place``) and a 96-bit fingerprint."""
    return keyed.select(
        "document", posexplode(split("text", "\n")).alias("number", "line")
    ).select(
        struct("document", "number").alias("place"),
        xxhash64("line").alias("line_id"),
        F.hash("line").alias("line_check"),
        "line",
    )


def _words(line_col: str) -> Column:
    return array_remove(split(lower(line_col), r"\s"), "")


def _hash_slot(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(RARITY_SLOTS - 1).cast("int")


def _word_frequency_levels(docs: DataFrame) -> Column:
    """Return an array of ``RARITY_SLOTS`` log-scaled word frequencies, one per hash slot.

    All documents are counted, but words are only split on spaces and not normalized, which is much cheaper and ranks
    them just as well.
    """
    slots = docs.select(explode(split("text", " ")).alias("word")).select(
        _hash_slot(xxhash64("word")).alias("slot")
    )
    counts = (
        slots.union(docs.sparkSession.range(RARITY_SLOTS).select(col("id").cast("int")))
        .groupBy("slot")
        .count()
    )
    packed = sort_array(
        collect_list(col("slot") * 128 + (2 * log2("count")).cast("int"))
    )
    return materialize(
        counts.agg(transform(packed, lambda x: x % 128).alias("levels"))
    ).scalar()


def _prefix_length(size: Column, percent: int) -> Column:
    return (floor(size.cast("long") * (100 - percent) / 100) + 1).cast("int")


def _compute_line_signatures(
    lines: DataFrame, frequency_levels: Column, percent: int
) -> DataFrame:
    """Replace each line with the ``size``, parity ``bitmap`` and ``prefix`` of its sorted word set."""

    def build_sort_key(word: Column) -> Column:
        """Order words by frequency, treating longer ones as rarer because rare words share a slot with many others."""
        level = get("levels", _hash_slot(xxhash64(word))) - least(
            octet_length(word), lit(32)
        )
        return shiftleft(level.cast("long"), 56).bitwiseOR(
            shiftrightunsigned(xxhash64(word), 8)
        )

    # A lambda cannot contain a subquery, so add it as a column. Used only once, it is inlined, not copied into every row.
    sorted_words = sort_array(array_distinct(transform(_words("line"), build_sort_key)))
    words_df = lines.withColumn("levels", frequency_levels).select(
        "place", "line_id", "line_check", sorted_words.alias("words")
    )
    prefix = F.slice("words", 1, _prefix_length(F.size("words"), percent))
    return words_df.select(
        "place",
        "line_id",
        "line_check",
        F.size("words").cast("long").alias("size"),
        expr(
            "aggregate(words, 0L, (bits, word) -> bits ^ shiftleft(1L, int(word & 63)))"
        ).alias("bitmap"),
        transform(prefix, lambda word: F.hash(word)).alias("prefix"),
    )


@dataclass(frozen=True)
class _LineSimilarityJoin:
    """Similarity self-join of distinct lines. In join conditions, ``a`` is the probe line and ``b`` its candidate match."""

    percent: int
    lane_rows: int
    tasks: int

    def split_off_copies(self, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split lines into first occurrences and later exact duplicates, which can skip the similarity join."""
        fingerprint = ["line_id", "line_check"]
        duplicate_filter = KeyFilter(
            lines.groupBy("line_id").count().filter("count > 1").select("line_id")
        )
        candidates = duplicate_filter.maybe_in(lines, col("line_id"))
        first = F.min(struct(lines.columns)).alias("first")
        first_lines = self._store(
            candidates.groupBy(fingerprint).agg(first).select("first.*")
        )
        first_positions = first_lines.select(*fingerprint, col("place").alias("origin"))
        occurrences = join_lookup(
            candidates.select("place", *fingerprint),
            first_positions,
            fingerprint,
            "inner",
        )
        return duplicate_filter.surely_out(lines, col("line_id")).union(
            first_lines
        ), occurrences.filter("place > origin")

    def later_matches(self, distinct_lines: DataFrame, docs: DataFrame) -> DataFrame:
        """Return the ``place`` of each distinct line that is similar to an earlier one. May contain duplicates."""
        candidates = self._store(self._suspects(distinct_lines))
        word_stats = candidates.groupBy("word").agg(
            count("*").alias("lines"), avg("size").alias("size")
        )
        # A pairwise join shuffles a line once per pair, probing once per prefix word. Pick the cheaper for each word.
        hot_threshold = least(
            4 + _prefix_length(col("size"), self.percent), lit(self.lane_rows)
        )
        hot_words = word_stats.filter(col("lines") > hot_threshold)
        salt_counts = self._store(
            hot_words.select("word", ceil(col("lines") / self.lane_rows).alias("lanes"))
        )
        candidates = self._store(join_lookup(candidates, salt_counts, ["word"]))
        regular_entries = candidates.filter("lanes IS NULL")
        hot_entries = candidates.filter("lanes IS NOT NULL")

        pairs = regular_entries.alias("a").join(
            regular_entries.alias("b"),
            self._may_match() & expr("a.line_id < b.line_id"),
        )
        pairs = self._store(
            pairs.selectExpr("a.line_id AS one", "b.line_id AS other").distinct()
        )
        line_ids = pairs.select(explode(array("one", "other")).alias("line_id")).union(
            hot_entries.select("line_id")
        )
        texts = self._texts_of(
            KeyFilter(line_ids).maybe_in(
                distinct_lines.select("line_id", "place"), col("line_id")
            ),
            docs,
        )
        return self._verify_pairs(pairs, texts).union(
            self._probe_lanes(hot_entries, texts)
        )

    def _store(self, rows: DataFrame) -> DataFrame:
        return materialize(rows.coalesce(self.tasks))

    def _may_match(self) -> Column:
        """Build a join condition that holds for similar lines at their first shared word and rejects most other pairs."""
        threshold = f"{self.percent} * (a.size + b.size)"
        length = (
            f"100 * least(a.size, b.size) >= {self.percent} * greatest(a.size, b.size)"
        )
        positional = f"{100 + self.percent} * least(a.size - a.position, b.size - b.position) >= {threshold}"
        bitmap = f"{100 + self.percent} * (a.size + b.size - bit_count(a.bitmap ^ b.bitmap)) >= 2 * {threshold}"
        return expr(f"a.word = b.word AND {length} AND {positional} AND {bitmap}")

    def _similar(self) -> Column:
        overlap = "size(array_intersect(a.words, b.words))"
        return expr(
            f"{100 + self.percent}L * {overlap} >= {self.percent}L * (size(a.words) + size(b.words))"
        )

    def _suspects(self, distinct_lines: DataFrame) -> DataFrame:
        """Return prefix entries that pass the filters against another line, using a semi-join to avoid building pairs.

        Skewed words, with more entries than an average partition, bypass this check and are salted later.
        There are fewer such words than partitions, which bounds the list collected to the driver.
        """
        entries = distinct_lines.select(
            "line_id", "size", "bitmap", posexplode("prefix").alias("position", "word")
        )
        num_partitions = int(
            distinct_lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        slot = pmod("word", lit(num_partitions * _LOAD_SLOTS))
        slot_counts = self._store(entries.groupBy(slot.alias("slot")).count())
        skewed_slots = slot_counts.filter(
            col("count") * num_partitions > slot_counts.agg(F.sum("count")).scalar()
        )
        is_skewed = slot.isin([row.slot for row in skewed_slots.collect()])
        unskewed_entries = entries.filter(~is_skewed)
        matched_entries = unskewed_entries.alias("a").join(
            unskewed_entries.hint("merge").alias("b"),
            self._may_match() & expr("a.line_id != b.line_id"),
            "left_semi",
        )
        return matched_entries.union(entries.filter(is_skewed))

    def _verify_pairs(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the position of the later line in each pair that meets the similarity threshold."""
        for id_col, side in (("one", "a"), ("other", "b")):
            pairs = pairs.join(
                texts.select(
                    col("line_id").alias(id_col), struct("place", "line").alias(side)
                ),
                id_col,
            )
        tokenized_sides = {
            side: col(side).withField("words", array_distinct(_words(f"{side}.line")))
            for side in "ab"
        }
        return (
            pairs.withColumns(tokenized_sides)
            .filter(self._similar())
            .select(greatest("a.place", "b.place"))
        )

    def _probe_lanes(self, entries: DataFrame, texts: DataFrame) -> DataFrame:
        """Return positions of lines with an earlier match on a hot word, using semi-joins that stop at the first match.

        Each line first probes its own salt bucket (``lane``), which resolves almost all of a near-duplicate group.
        Only unmatched lines are replicated to the word's other salt buckets.
        """
        salted_df = entries.join(texts, "line_id").withColumn(
            "lane", pmod(xxhash64("word", "line_id"), "lanes")
        )
        salted_df = salted_df.withColumn("words", array_distinct(_words("line"))).drop(
            "line"
        )

        def find_matches(probes: DataFrame, candidates: DataFrame) -> DataFrame:
            condition = (
                expr("a.lane = b.lane")
                & self._may_match()
                & expr("b.place < a.place")
                & self._similar()
            )
            matched_df = probes.alias("a").join(
                candidates.hint("merge").alias("b"), condition, "left_semi"
            )
            return matched_df.select("line_id", "place").distinct()

        same_salt_matches = self._store(find_matches(salted_df, salted_df))
        if entries.filter("lanes > 1").isEmpty():
            return same_salt_matches.select("place")
        multi_salt_df = salted_df.filter("lanes > 1")
        other_salts = array_remove(sequence(lit(0), col("lanes") - 1), col("lane"))
        unmatched_df = multi_salt_df.join(
            same_salt_matches, "line_id", "left_anti"
        ).withColumn("lane", explode(other_salts))
        return same_salt_matches.union(
            find_matches(unmatched_df, multi_salt_df)
        ).select("place")

    def _texts_of(self, line_keys: DataFrame, docs: DataFrame) -> DataFrame:
        """Look up the ``line`` text for each ``line_id`` and ``place`` in ``line_keys``."""
        line_keys = self._store(line_keys)
        lines = _explode_lines(
            KeyFilter(line_keys.select("place.document")).maybe_in(
                _key_documents(docs), col("document")
            )
        )
        candidates = (
            KeyFilter(line_keys.select("place"))
            .maybe_in(lines, col("place"))
            .select("line_id", "place", "line")
        )
        return self._store(
            candidates.dropDuplicates(line_keys.columns).join(
                line_keys, line_keys.columns, "left_semi"
            )
        )
