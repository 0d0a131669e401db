"""Encode texts as token ids from a ``tokenizers`` vocabulary inside Spark tasks."""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starloom.llm.arrays import split_by_budget, sizes_to_offsets, concat_ranges
from starloom.llm.texts import TextBuffer

_CACHE_SLOTS = 2**22
_CACHE_IDS = 2**24
_BYTES_PER_CALL = 16 * 1024


@lru_cache(maxsize=1)
def load_encoder(definition: str, by_word: bool) -> "TextEncoder | WordEncoder":
    """Load an encoder from a tokenizer's JSON. Each Python worker reuses it, including its word cache, across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return WordEncoder(tokenizer) if by_word else TextEncoder(tokenizer)


class TextEncoder:
    """Passes full texts directly to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text."""
        ids_per_text = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                column.to_pylist(), add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(ids_per_text), np.uint32
        ), sizes_to_offsets([len(ids) for ids in ids_per_text])


class WordEncoder:
    """Tokenizes each word once and stores its token ids in a bounded cache that is cleared when full.

    This is many times faster than ``TextEncoder``, and exact for tokenizers that drop whitespace and tokenize each
    whitespace-delimited word independently.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        slots: int = _CACHE_SLOTS,
        capacity: int = _CACHE_IDS,
    ):
        self._tokenizer = tokenizer
        self._capacity = capacity
        self._entries = np.zeros(
            slots, [("word", np.uint64), ("start", np.int32), ("count", np.int32)]
        )
        self._ids = np.zeros(
            capacity, np.min_scalar_type(max(tokenizer.get_vocab().values()))
        )
        self._used = 0

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text."""
        if self._used >= self._capacity:
            self._entries[:], self._used = 0, 0
        buffer = TextBuffer(column)
        words = buffer.words()
        slots = (words.hashes % len(self._entries)).view(np.int64)
        entries = self._entries.take(slots)
        cache_misses = np.flatnonzero(entries["word"] != words.hashes)
        _, first_indices, inverse = np.unique(
            words.hashes[cache_misses], return_index=True, return_inverse=True
        )
        starts, counts = self._learn(
            buffer,
            words.starts[cache_misses[first_indices]],
            words.ends[cache_misses[first_indices]],
        )
        for field, values in (
            ("word", words.hashes[cache_misses]),
            ("start", starts[inverse]),
            ("count", counts[inverse]),
        ):
            entries[field][cache_misses] = values
        self._entries[slots[cache_misses]] = entries[cache_misses]
        ids = self._ids[concat_ranges(entries["start"], entries["count"])]
        return ids.astype(np.uint32), sizes_to_offsets(entries["count"])[words.bounds]

    def _learn(
        self, buffer: TextBuffer, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize new words into the cache, and return each word's cache offset and token count."""
        base_offset = self._used
        token_counts = np.zeros(len(starts), np.int64)
        for chunk in split_by_budget(ends - starts, _BYTES_PER_CALL):
            words = buffer.decode(starts[chunk], ends[chunk])
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            token_counts[chunk] = np.bincount(
                np.array(encoding.word_ids, int), minlength=len(words)
            )
            if self._used + len(encoding) > len(self._ids):
                self._ids = np.pad(self._ids, (0, len(encoding) + len(self._ids) // 4))
            self._ids[self._used : self._used + len(encoding)] = encoding.ids
            self._used += len(encoding)
        return base_offset + sizes_to_offsets(token_counts)[:-1], token_counts
