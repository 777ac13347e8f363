"""Word-level tokenizer cache that avoids re-encoding repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayledger.llm.arrays import (
    distinct,
    flatten_bytes,
    flatten_lists,
    get_list_offsets,
    to_binaries,
    to_lists,
)
from stayledger.llm.words import hash_slices

# Split before these characters: whitespace when it follows a visible character, punctuation only when it follows a letter.
SPLIT_BEFORE_CHARS = " \n.,"

_SLOT_BITS = 22


class WordCache:
    """Caching wrapper for ``encode``, a byte-level tokenizer whose pre-tokens include a word's leading space.

    Such pre-tokens never extend from a visible character into whitespace, or from a letter into punctuation. Text is
    split only at those boundaries, so the token IDs match those from encoding the whole text. Words are cached in
    first-seen order, which favors frequent words, until the cache reaches ``capacity`` bytes. A broadcast cache
    persists across tasks.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], capacity: int = 40 << 20
    ):
        self._encode, self._capacity = encode, capacity
        self._entry_of_slot = self._words = self._ids = None

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        split_points = _find_split_points(data, offsets)
        unique_words, word_idx = distinct(to_binaries(data, split_points))
        ids_per_word = self._ids_of(unique_words).take(word_idx)
        return to_lists(
            ids_per_word.flatten(),
            get_list_offsets(ids_per_word)[np.searchsorted(split_points, offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._entry_of_slot is None:
            self._entry_of_slot = np.zeros(1 << _SLOT_BITS, np.int32)
            self._words, self._ids = _RaggedBuffer(
                np.uint8, self._capacity
            ), _RaggedBuffer(np.int32, self._capacity)
        cached_words = self._words.as_binaries()
        cached_ids = self._ids.as_lists()
        data, offsets = flatten_bytes(words)
        slots = hash_slices(data, offsets[:-1], np.diff(offsets)) >> 64 - _SLOT_BITS
        entries = self._entry_of_slot[slots]
        is_cache_miss = pc.not_equal(cached_words.take(entries), words).to_numpy(
            zero_copy_only=False
        )
        new_words = words.filter(is_cache_miss)
        new_slots = slots[is_cache_miss]
        new_ids = self._encode(new_words.cast(pa.string()))
        token_ids = pa.concat_arrays([cached_ids.take(entries), new_ids])

        if (
            cached_words.nbytes + cached_ids.nbytes + new_words.nbytes + new_ids.nbytes
            <= self._capacity
        ):
            insert_idx = np.flatnonzero(self._entry_of_slot[new_slots] == 0)
            self._entry_of_slot[new_slots[insert_idx]] = len(cached_words) + np.arange(
                len(insert_idx)
            )
            self._words.append(*flatten_bytes(new_words.take(insert_idx)))
            self._ids.append(*flatten_lists(new_ids.take(insert_idx)))
        return token_ids.take(
            np.where(
                is_cache_miss,
                len(words) + np.cumsum(is_cache_miss) - 1,
                np.arange(len(words)),
            )
        )


class _RaggedBuffer:
    """Append-only ragged array of up to ``capacity`` bytes, initialized with one empty row.

    The buffer is preallocated and uses physical memory only as it fills, so appends and reads never copy existing rows.
    """

    def __init__(self, dtype: type, capacity: int):
        self._values = np.empty(capacity // np.dtype(dtype).itemsize, dtype)
        self._bounds = np.zeros(capacity // 4 + 2, np.int32)
        self._count = 1

    def append(self, values: np.ndarray, offsets: np.ndarray) -> None:
        end = self._bounds[self._count]
        self._values[end : end + len(values)] = values
        self._bounds[self._count : self._count + len(offsets)] = end + offsets
        self._count += len(offsets) - 1

    def as_binaries(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._values)]
        return pa.Array.from_buffers(pa.binary(), self._count, buffers)

    def as_lists(self) -> pa.Array:
        return to_lists(self._values, self._bounds[: self._count + 1])


def _find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    lead_byte = data[:-2]
    prev_byte = data[1:-1]
    current_byte = data[2:]
    # U+00C0 to U+07FF are two-byte UTF-8 sequences with a lead byte from 0xC3 to 0xDF. None of them is whitespace.
    after_visible = (prev_byte > 0x20) & (prev_byte < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    )
    after_letter = (prev_byte | 0x20 >= ord("a")) & (prev_byte | 0x20 <= ord("z"))
    is_space, is_newline, is_period, is_comma = (
        current_byte == ord(char) for char in SPLIT_BEFORE_CHARS
    )
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[2:-1] = after_visible & (is_space | is_newline) | after_letter & (
        is_period | is_comma
    )
    split_mask[offsets] = True
    return np.flatnonzero(split_mask)
