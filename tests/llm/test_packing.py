"""Test token IDs against the tokenizer, packing plans against length histograms, and packing round trips."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starloom.llm.corpus_folder import load_word_tokenization
from starloom.llm.packing import (
    TokenizerConfig,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from starloom.llm.packing_plan import (
    non_negative_least_squares,
    plan_sequences,
    solve_repeats,
)
from starloom.llm.token_ids import WordEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import rows_of


def test_cached_word_encoding_matches_tokenizer_despite_cache_overflow():
    rng = random.Random(16)
    tokenizer = Tokenizer.from_file(load_word_tokenization().path)
    fragments = [
        *"aAΣİ1.é😀\u0301\u00a0\u2003\x1c\x85\x00\x0b\t\n   ",
        "'s",
        "word",
        "<|endoftext|>",
    ]
    encoder = WordEncoder(tokenizer, slots=64, capacity=500)
    for _ in range(60):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(60)))
            for _ in range(rng.randint(1, 5))
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [row.tolist() for row in np.split(token_ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("shape", [(30, 8), (8, 30), (5, 0)])
def test_nnls_solution_satisfies_kkt_conditions(shape):
    rng = np.random.default_rng(17)
    for _ in range(30):
        matrix = rng.random(shape) - 0.2
        target = rng.normal(size=shape[0])
        solution = non_negative_least_squares(matrix, target)
        neg_grad = (target - matrix @ solution) @ matrix
        assert (
            (solution >= 0).all()
            and (neg_grad < 1e-7).all()
            and np.allclose(neg_grad[solution > 0], 0, atol=1e-7)
        )


def test_repeat_counts_reproduce_perfectly_packable_histogram():
    histogram = np.bincount([16] * 3 + [11, 5] * 40 + [7, 7, 2] * 25)
    assert solve_repeats(histogram, 1, 3) == [
        ((16,), 3),
        ((11, 5), 40),
        ((7, 7, 2), 25),
    ]


@pytest.mark.parametrize(("window", "scale"), [(4096, 1), (4096, 10**9), (1001, 3)])
def test_packing_plan_covers_all_pieces_with_low_padding(window, scale):
    lengths = (
        np.random.default_rng(18).lognormal(np.log(window / 6), 1, 8000).astype(int)
        % window
        + 1
    )
    histogram = np.bincount(lengths, minlength=window + 1) * scale
    patterns = plan_sequences(histogram)
    packed_counts = Counter()
    for pattern in patterns:
        assert sum(pattern.pieces.elements()) <= window
        packed_counts.update(
            {
                length: count * pattern.repeats
                for length, count in pattern.pieces.items()
            }
        )
    assert [packed_counts[length] for length in range(window + 1)] == histogram.tolist()
    assert (
        sum(pattern.repeats for pattern in patterns) * window
        < 1.005 * lengths.sum() * scale
    )
    assert len(patterns) < 3 * window


@pytest.mark.parametrize("by_word", [True, False])
def test_documents_round_trip_through_packed_sequences(large, by_word):
    rng, window = random.Random(19), 96
    bpe_config = TokenizerConfig(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2
    )
    config = load_word_tokenization() if by_word else bpe_config
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, rng.randrange(70))) for _ in range(200)),
    ]
    packed_df = pack_pieces(
        tokenize_and_split(documents(large, enumerate(texts)), config, window), window
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 9, window).collect()
    }
    restored = [[] for _ in texts]
    token_counts = Counter()
    for doc_id, start, length, seq_id, offset in rows_of(
        packed_df, "doc_id", "start", "length", "sequence_id", "offset"
    ):
        assert start == len(restored[doc_id]) and offset in sequences[seq_id].offsets
        restored[doc_id] += np.frombuffer(sequences[seq_id].ids, "<u4")[
            offset : offset + length
        ].tolist()
        token_counts[seq_id] += length
    encodings = Tokenizer.from_file(config.path).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    assert restored == [[*encoding.ids, 2] for encoding in encodings]
    assert sorted(sequences) == list(range(len(sequences)))
    for seq_id, row in sequences.items():
        padding = (
            []
            if token_counts[seq_id].bit_count() == 1
            else [9] * (window - token_counts[seq_id])
        )
        assert (
            token_counts[seq_id] <= window
            and np.frombuffer(row.ids, "<u4")[token_counts[seq_id] :].tolist()
            == padding
        )


def test_packs_duplicate_rows_and_skips_padding_for_power_of_two_length(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, None), (1, ""), (1, ""), (1, None)])
    )
    pieces_df = tokenize_and_split(docs_df, load_word_tokenization())
    assert rows_of(assemble_sequences(pack_pieces(pieces_df))) == [
        (0, 4, [0, 1, 2, 3], b"\x02\0\0\0" * 4)
    ]
    assert (
        pack_pieces(
            tokenize_and_split(docs_df.limit(0), load_word_tokenization())
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(pieces_df.selectExpr("doc_id", "start", "5000 AS length"))
