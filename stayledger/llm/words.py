"""Vectorized word tokenization and 64-bit hashing of words and shingles."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from stayledger.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    flatten_bytes,
    concat_ranges,
    offsets_to_row_indices,
    to_binaries,
    find_true_runs,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# Longer slices are rare, so they are hashed individually with xxHash.
_LONG_SLICE_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ values >> 30) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of each 8-byte sliding window as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte slice."""
    blocks = sliding_uint64_view(np.pad(data, (0, 8)))
    hashes = mix64(
        (blocks[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SLICE_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ blocks[starts[pending] + offset]
            & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` uint64 values."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = np.full(num_windows, width, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN
        hashes += values[offset : offset + num_windows]
    return mix64(hashes)


def sort_unique_per_row(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the hashes within each row, and return them with the new row offsets."""
    hashes = np.concatenate([np.sort(row) for row in np.split(hashes, offsets[1:-1])])
    is_first = mark_run_starts(hashes) | mark_run_starts(
        offsets_to_row_indices(offsets)
    )
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


class WordBatch:
    """A batch of texts split into words on ASCII whitespace (0x09 to 0x0D, and 0x20)."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_bounds = flatten_bytes(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        self.starts, self.ends = find_true_runs(in_word, self.text_bounds)
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as a binary array. Index -1 yields an empty word."""
        return self._words_and_gaps.take(2 * indices + 2)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``width``-word shingle hashes and per-text offsets. A shorter non-empty text yields one shingle."""
        padded_starts = self.bounds[:-1] + width * np.arange(len(self.counts))
        padded_hashes = np.zeros(len(self.starts) + width * len(self.counts), np.uint64)
        padded_hashes[concat_ranges(padded_starts, self.counts)] = hash_slices(
            self.data, self.starts, self.ends - self.starts
        )
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return hash_windows(padded_hashes, width)[
            concat_ranges(padded_starts, counts)
        ], lengths_to_offsets(counts)

    @cached_property
    def _words_and_gaps(self) -> pa.Array:
        return to_binaries(
            self.data,
            np.concatenate([[0, 0], np.column_stack([self.starts, self.ends]).ravel()]),
        )
