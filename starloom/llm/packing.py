"""Pack tokenized documents into sequences that fit a fixed context window with little padding.

A document is split only if it is longer than the window. Spark counts the pieces by length, a packing plan is solved
from that histogram, and each piece is assigned a position in the plan by its rank. Token ids are stored as binary:
little-endian unsigned 32-bit integers.
"""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    inline,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)

from starloom.llm.arrays import (
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
    to_binary,
    to_lists,
)
from starloom.llm.packing_plan import PackingPattern, plan_sequences
from starloom.llm.texts import with_text_columns
from starloom.llm.token_ids import load_encoder
from starloom.operators.key_filter import unique_column_name
from starloom.operators.ordering import with_row_number
from starloom.runtime.scratch import materialize

CONTEXT_WINDOW = 4096


@dataclass(frozen=True)
class TokenizerConfig:
    """The path to a ``tokenizers`` file on the submitting machine, and the end-of-document token id.

    Set ``by_word`` only if the tokenizer discards whitespace and tokenizes each word independently.
    """

    path: str
    end_id: int
    by_word: bool = False


def tokenize_and_split(
    docs: DataFrame, config: TokenizerConfig, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Tokenize each full text, append the end-of-document token, and split the ids every ``window`` tokens.

    Returns one row per piece, with ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens`` and ``ids``. A null
    or empty text yields one piece containing only the end-of-document token. Each row is split independently, even if
    its id is null or duplicated.
    """
    tokenizer_json = Path(config.path).read_text(encoding="utf-8")

    def tokenize_batch(texts: pa.Array) -> list:
        ids, offsets = load_encoder(tokenizer_json, config.by_word).encode(texts)
        ids = np.insert(ids, offsets[1:], config.end_id)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // window)
        starts = concat_ranges(0, piece_counts) * window
        doc_tokens = token_counts[sizes_to_row_indices(piece_counts)]
        lengths = np.minimum(doc_tokens - starts, window)
        columns = [
            starts,
            lengths,
            doc_tokens,
            to_binary(ids.astype("<u4", copy=False), sizes_to_offsets(lengths)),
        ]
        pieces = pa.StructArray.from_arrays(
            columns, ["start", "length", "doc_tokens", "ids"]
        )
        return [to_lists(pieces, sizes_to_offsets(piece_counts))]

    schema = (
        "pieces array<struct<start long, length long, doc_tokens long, ids binary>>"
    )
    return with_text_columns(
        docs.select("doc_id", "text"), tokenize_batch, schema
    ).select("doc_id", inline("pieces"))


def pack_pieces(pieces: DataFrame, window: int = CONTEXT_WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``start`` and a ``length`` up to ``window``.

    Both are zero-based and leave no gaps. Pieces of equal length are assigned in ``doc_id`` and ``start`` order. They
    are ranked with a range-partitioned sort, so a common length does not cause skew. Empty input yields no sequences.
    """
    row_id_col = unique_column_name(pieces, "row")
    indexed_df = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, monotonically_increasing_id()
    )
    materialized_df = materialize(indexed_df, compression="zstd")
    histogram = np.zeros(window + 1, np.int64)
    for length, count in (
        materialized_df.groupBy(when(col("length").between(1, window), col("length")))
        .count()
        .collect()
    ):
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {window}")
        histogram[length] = count
    sort_cols = ["length", "doc_id", "start", row_id_col]
    ranked_df = with_row_number(
        materialized_df.select(sort_cols), sort_cols, "rank", start=0
    )
    positions = ranked_df.select(
        row_id_col, _place(plan_sequences(histogram), col("rank")).alias("place")
    ).select(row_id_col, "place.*")
    return materialized_df.join(positions.hint("shuffle_hash"), row_id_col).drop(
        row_id_col
    )


def assemble_sequences(
    packed_df: DataFrame, pad_id: int = 0, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Return one row per ``sequence_id``, with ``n_tokens``, the start ``offsets`` of its pieces, and its ``ids``.

    The ids are padded to the window, unless the token count is a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(window - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = concat(
        aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)), padding
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        ids.alias("ids"),
    )


def _place(patterns: list[PackingPattern], rank: Column) -> Column:
    """Map a piece's rank to its ``sequence_id`` and ``offset``.

    Each length in each pattern gets a contiguous run of ranks, which fills that pattern's sequences in order.
    """
    runs, sequence_id = [], 0
    for pattern in patterns:
        offset = 0
        for length, count in pattern.pieces.items():
            runs.append((length, sequence_id, offset, count, count * pattern.repeats))
            offset += length * count
        sequence_id += pattern.repeats
    lengths, sequence_ids, offsets, counts, sizes = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    run_starts = sizes_to_offsets(sizes)

    @arrow_udf("sequence_id long, offset long")
    def assign_positions(ranks: pa.Array) -> pa.Array:
        run = np.searchsorted(run_starts, ranks.to_numpy(), "right") - 1
        repeat_index, piece_index = np.divmod(
            ranks.to_numpy() - run_starts[run], counts[run]
        )
        columns = [
            sequence_ids[run] + repeat_index,
            offsets[run] + piece_index * lengths[run],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return assign_positions(rank)
