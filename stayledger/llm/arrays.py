"""Ragged array utilities. Rows are stored as flat values plus *offsets*: each row's start, then the last row's end."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers. Sorting packed (key, index) values is several times faster."""
    key_bits = int(keys.max(initial=0)).bit_length()
    index_bits = len(keys).bit_length()
    if key_bits <= 16:
        return np.argsort(keys.astype(np.uint16), kind="stable")
    if key_bits + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return (
        np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys)))
        & (1 << index_bits) - 1
    )


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of all maximal runs of true values, split at row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each row and return them in sorted order."""
    row_prefix = row_indices.astype(np.int64) << 32
    starts = np.sort(row_prefix + starts)
    ends = np.sort(row_prefix + ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return (
        starts[is_new_span] >> 32,
        starts[is_new_span] & 0xFFFFFFFF,
        ends[np.roll(is_new_span, -1)] & 0xFFFFFFFF,
    )


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Convert disjoint spans to a boolean mask, using a prefix sum over +1 at starts and -1 at ends."""
    deltas = np.zeros(size + 1, np.int8)
    np.add.at(deltas, starts, 1)
    np.subtract.at(deltas, ends, 1)
    return np.cumsum(deltas[:-1], dtype=np.int8) > 0


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(zero_copy_only=False), get_list_offsets(lists)


def get_list_offsets(lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def to_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the raw bytes of each row as one binary value."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values.ravel())],
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_structs(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in order of first appearance, and each input value's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split rows into slices with under ``target_bytes`` of text, not counting the last row of each slice."""
    start_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    slice_starts = np.flatnonzero(
        mark_run_starts(start_offsets // target_bytes)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(texts)]))


def split_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``slice_by_bytes`` to its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], target_bytes)
    )


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by integer ``keys`` so no group is split. Yield each batch with its group offsets."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(
            np.any([mark_run_starts(batch[key].to_numpy()) for key in keys], axis=0)
        )
        pending = [batch[starts[-1] :]]
        if len(starts) > 1:
            yield batch[: starts[-1]], starts
    for batch in pending:
        yield batch, np.array([0, len(batch)])
