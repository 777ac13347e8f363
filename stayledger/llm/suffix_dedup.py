"""Byte-level exact substring deduplication using external-memory suffix arrays.

Identical byte windows must land in the same suffix array, so the corpus is sharded by content rather than by document.
A window's shard key is its minimizer: the smallest hash among its half-length substrings. Adjacent windows usually
share a minimizer and are shuffled as one excerpt. Each task concatenates its excerpts into an on-disk shard and sorts
the suffixes. Identical windows are then adjacent, and all occurrences outside the earliest document are duplicates.
"""

from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.llm import arrays
from stayledger.llm.external_queue import SpillWorkspace
from stayledger.llm.induced_sorting import iter_suffixes_descending
from stayledger.llm.repeats import (
    Excerpts,
    RepeatFinder,
    to_document_spans,
    read_spans,
    with_repeats,
)
from stayledger.llm.words import GOLDEN, sliding_uint64_view, mix64

_RESULT_SCHEMA = "n_bytes long, n_removed long, removed array<struct<start long, end long>>, kept_bytes binary"
_NO_DOCUMENT = np.iinfo(np.int64).max

# Number of windows hashed at a time, chosen so that the hashes fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 15


def remove_repeated_bytes(
    documents: DataFrame,
    length: int = 50,
    memory_items: int = 1 << 20,
    hot_holders: int | None = None,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller doc_id.

    Text is compared as UTF-8, and matches never cross document boundaries. Matching uses the original input, and
    repeats within a single document are ignored. Returns every row of ``documents`` (doc_id, text) with:

    - ``n_bytes`` and ``n_removed``;
    - ``removed``: the maximal removed spans, as zero-based (start, end) byte offsets with an exclusive end;
    - ``kept_bytes``: the remaining bytes. Removal may split a character; ``make_valid_utf8`` marks the invalid bytes.

    Null text is treated as empty. Rows with the same doc_id are not deduplicated against each other, so duplicate
    rows get the same result. Rows with a null doc_id are excluded from matching.

    Shards can be any size: each queue and array spills to disk once it exceeds ``memory_items`` items.
    """
    if length < 1:
        raise ValueError("a string has at least one byte")
    remove_spans_udf = F.arrow_udf(_remove_spans, _RESULT_SCHEMA)
    finder = SuffixArrayFinder(length, SpillWorkspace(memory_items))
    return with_repeats(
        documents, finder, lambda spans: remove_spans_udf("text", spans), hot_holders
    )


class SuffixArrayFinder(RepeatFinder):
    """Finds repeats using a suffix array.

    An anchor is a run of consecutive windows with the same minimizer, and its excerpt is the bytes they span.
    """

    def __init__(self, length: int, workspace: SpillWorkspace):
        self.length, self.workspace = length, workspace
        self.gram = (length + 1) // 2
        self.grams_per_string = length - self.gram + 1

    def anchors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = arrays.flatten_bytes(texts)
        starts, _, minimizers = self._runs(data, offsets)
        return np.searchsorted(starts, offsets), minimizers, np.zeros(len(starts), bool)

    def excerpts(self, texts: pa.Array, rows: np.ndarray, hits: np.ndarray) -> Excerpts:
        data, offsets = arrays.flatten_bytes(texts)
        starts, window_counts, minimizers = self._runs(data, offsets)
        run_idx = np.searchsorted(starts, offsets)[rows] + hits
        starts = starts[run_idx]
        lengths = window_counts[run_idx] + self.length - 1
        return Excerpts(
            rows,
            starts - offsets[rows],
            lengths,
            minimizers[run_idx],
            _extract_slices(data, starts, lengths),
        )

    def windows(self, excerpts: Excerpts) -> Excerpts:
        data, offsets = arrays.flatten_bytes(excerpts.texts)
        window_counts = excerpts.lengths - self.length + 1
        excerpt_idx = arrays.offsets_to_row_indices(
            arrays.lengths_to_offsets(window_counts)
        )
        shifts = arrays.concat_ranges(0, window_counts)
        starts = excerpts.starts[excerpt_idx] + shifts
        lengths = np.full(len(excerpt_idx), self.length)
        texts = _extract_slices(data, offsets[excerpt_idx] + shifts, lengths)
        return Excerpts(
            excerpts.rows[excerpt_idx],
            starts,
            lengths,
            excerpts.anchors[excerpt_idx],
            texts,
        )

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with self.workspace.file() as shard_file, self.workspace.file() as index_file:
            _write_shard(batches, shard_file, index_file)
            if not shard_file.tell():
                return
            min_doc_ids = self._earliest_holders(
                np.asarray(np.memmap(shard_file, np.uint8, "r")), index_file
            )
            for batch, offsets, positions, doc_ids in self._strings(index_file):
                starts, ends = arrays.find_true_runs(
                    min_doc_ids[positions] < doc_ids, offsets
                )
                rows = np.searchsorted(offsets, starts, "right") - 1
                yield to_document_spans(
                    batch,
                    rows,
                    starts - offsets[rows],
                    ends - offsets[rows] + self.length - 1,
                )

    def _earliest_holders(self, shard: np.ndarray, index_file: BinaryIO) -> np.ndarray:
        """Return, for the window at each shard position, the smallest doc_id that contains it."""
        min_doc_ids = self.workspace.array(len(shard), np.int64)
        min_doc_ids[:] = _NO_DOCUMENT
        for _, _, positions, doc_ids in self._strings(index_file):
            np.minimum.at(min_doc_ids, positions, doc_ids)

        # Suffixes that start with the same window are adjacent. Aggregate each group's minimum doc_id into its first suffix.
        with self.workspace.file() as spill_file:
            last_head = num_blocks = 0
            for positions, lcp_lengths in iter_suffixes_descending(
                shard, self.length, self.workspace
            ):
                matches_prev = lcp_lengths >= self.length
                group_heads = np.append(last_head, positions[~matches_prev])
                pairs, last_head = (
                    np.array(
                        [
                            positions[matches_prev],
                            group_heads[np.cumsum(~matches_prev)[matches_prev]],
                        ]
                    ),
                    group_heads[-1],
                )
                np.minimum.at(min_doc_ids, pairs[1], min_doc_ids[pairs[0]])
                np.save(spill_file, pairs)
                num_blocks += 1
            spill_file.seek(0)
            for positions, group_heads in (
                np.load(spill_file) for _ in range(num_blocks)
            ):
                min_doc_ids[positions] = min_doc_ids[group_heads]
        return min_doc_ids

    def _strings(
        self, index_file: BinaryIO
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each batch of excerpts with its per-excerpt window offsets and each window's shard position and doc_id."""
        index_file.seek(0)
        while index_file.peek(1):
            (batch,) = pa.ipc.open_stream(index_file)
            window_counts = batch["length"].to_numpy() - self.length + 1
            positions = arrays.concat_ranges(
                batch["position"].to_numpy(), window_counts
            )
            yield batch, arrays.lengths_to_offsets(window_counts), positions, np.repeat(
                batch["doc_id"].to_numpy(), window_counts
            )

    def _runs(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each run's start, window count and rehashed minimizer. Long runs in periodic text are split."""
        change_points = [np.zeros(0, np.int64)]
        minimizers = [np.zeros(0, np.uint64)]
        for start in range(0, len(data) - self.length + 1, _HASH_BATCH_SIZE):
            batch_minimizers = self._minimizers(
                data[start : start + _HASH_BATCH_SIZE + self.length]
            )
            run_starts = np.flatnonzero(arrays.mark_run_starts(batch_minimizers))[
                1 if start else 0 :
            ]
            change_points.append(start + run_starts)
            minimizers.append(batch_minimizers[run_starts])
        change_points = np.concatenate(change_points)
        minimizers = np.concatenate(minimizers)

        split_points = np.insert(
            change_points, np.searchsorted(change_points, offsets), offsets
        )
        text_ends = offsets[
            np.minimum(
                np.searchsorted(offsets, split_points[:-1], "right"), len(offsets) - 1
            )
        ]
        ends = np.minimum(split_points[1:], text_ends - self.length + 1)
        chunk_counts = np.maximum(
            -((split_points[:-1] - ends) // self.grams_per_string), 0
        )
        starts = np.repeat(
            split_points[:-1], chunk_counts
        ) + self.grams_per_string * arrays.concat_ranges(0, chunk_counts)
        window_counts = np.minimum(
            np.repeat(ends, chunk_counts) - starts, self.grams_per_string
        )
        return (
            starts,
            window_counts,
            mix64(minimizers[np.searchsorted(change_points, starts, "right") - 1]),
        )

    def _minimizers(self, data: np.ndarray) -> np.ndarray:
        """Compute the minimizer of every window in ``data``."""
        step = min(self.gram, 8)
        num_grams = len(data) - self.gram + 1
        chunk_hashes = (
            sliding_uint64_view(np.append(data, np.zeros(8, np.uint8)))
            << np.uint64(64 - 8 * step)
        ) * GOLDEN
        chunk_hashes ^= chunk_hashes >> 32
        hashes = np.zeros(num_grams, np.uint64)
        for offset in [*range(0, self.gram - step, step), self.gram - step]:
            hashes += chunk_hashes[offset : offset + num_grams]
            hashes *= GOLDEN
        grams_covered = 1
        while grams_covered < self.grams_per_string:
            shift = min(grams_covered, self.grams_per_string - grams_covered)
            hashes = np.minimum(hashes[:-shift], hashes[shift:])
            grams_covered = grams_covered + shift
        return hashes


def _write_shard(
    batches: Iterator[pa.RecordBatch], shard_file: BinaryIO, index_file: BinaryIO
) -> None:
    """Write each batch's distinct excerpts to ``shard_file``, and their document metadata and positions to ``index_file``."""
    for batch in batches:
        texts, excerpt_ids = arrays.distinct(batch["excerpt"])
        data, offsets = arrays.flatten_bytes(texts)
        batch = batch.drop_columns(["anchor", "excerpt"]).append_column(
            "position", shard_file.tell() + offsets[excerpt_ids]
        )
        with pa.ipc.new_stream(index_file, batch.schema) as stream:
            stream.write(batch)
        shard_file.write(data)
    shard_file.flush()


def _extract_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract short, possibly overlapping byte slices."""
    max_length = lengths.max(initial=1)
    padded = sliding_window_view(np.pad(data, (0, max_length)), max_length)[starts]
    return arrays.to_binaries(
        padded[np.arange(max_length) < lengths[:, None]],
        arrays.lengths_to_offsets(lengths),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, text_offsets = arrays.flatten_bytes(texts)
    span_offsets, starts, ends = read_spans(spans, np.diff(text_offsets))
    text_starts = text_offsets[arrays.offsets_to_row_indices(span_offsets)]
    deduplicated = data[
        ~arrays.spans_to_mask(len(data), text_starts + starts, text_starts + ends)
    ]
    return arrays.to_structs(
        n_bytes=np.diff(text_offsets),
        n_removed=arrays.sum_rows(ends - starts, span_offsets),
        removed=arrays.to_lists(
            arrays.to_structs(start=starts, end=ends), span_offsets
        ),
        kept_bytes=arrays.to_binaries(
            deduplicated,
            text_offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
        ),
    )
