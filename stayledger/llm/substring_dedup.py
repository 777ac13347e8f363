"""Removing repeated passages of words, found by fixed-block anchors.

Every text is cut into blocks of half a window, which don't overlap, so every window contains one of its blocks whole.
These blocks are the index, and every run of as many words, at any offset, probes it. A hit is extended to both sides
for as long as the words agree. It need only be followed until the next block takes over: the extended hits along a
passage overlap, and their union is the maximal exact repeat.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.llm import arrays
from stayledger.llm.repeats import (
    Excerpts,
    RepeatFinder,
    to_document_spans,
    read_spans,
    with_repeats,
)
from stayledger.llm.words import WordBatch

_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start long, end long>>, kept_text string"


def remove_repeated_passages(
    documents: DataFrame, window: int = 13, hot_holders: int | None = None
) -> DataFrame:
    """Removes each word that lies in ``window`` consecutive words which a document with a smaller doc_id has too.

    Words are separated by ASCII white space and compared as they are. Windows are judged on the input, not on what
    is left, and repeats within one document don't count. Every row of ``documents`` (doc_id, text) comes back, with:

    - ``n_words`` and ``n_removed``;
    - ``removed``: the maximal removed runs, as (start, end) in words from 0, the end not included;
    - ``kept_text``: the text without them and the white space that follows them. All else stays as it was.

    A null text has no words and stays null. Rows with one doc_id aren't earlier than each other, so repeated rows get
    the same result. A row without doc_id neither loses words nor makes others lose any.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    # Unmarked, the cut would be copied into any filter on its results, and run twice, by two Python workers per task.
    cut = F.arrow_udf(_remove_spans, _RESULT_SCHEMA).asNondeterministic()
    return with_repeats(
        documents,
        BlockAnchorFinder(window),
        lambda spans: cut("text", spans),
        hot_holders,
    )


class BlockAnchorFinder(RepeatFinder):
    """An excerpt is a block with ``reach`` words on either side, joined by spaces. Words that it lacks are empty."""

    def __init__(self, window: int):
        self.window = window
        self.block = (window + 1) // 2
        self.reach = window - self.block
        self.width = window + self.reach

    def anchors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = WordBatch(texts)
        hashes, bounds = words.shingles(self.block)
        counts = np.diff(bounds) * (words.counts >= self.window)
        is_probe = arrays.concat_ranges(0, counts) % self.block != 0
        return (
            arrays.lengths_to_offsets(counts),
            hashes[arrays.concat_ranges(bounds[:-1], counts)],
            is_probe,
        )

    def excerpts(self, texts: pa.Array, rows: np.ndarray, hits: np.ndarray) -> Excerpts:
        words = WordBatch(texts)
        places = hits[:, None] + np.arange(-self.reach, self.window)
        present = (places >= 0) & (places < words.counts[rows, None])
        fields = words.take(
            np.where(present, places + words.bounds[rows, None], -1).ravel()
        )
        hashes, bounds = words.shingles(self.block)
        starts = np.maximum(hits - self.reach, 0)
        return Excerpts(
            rows,
            starts,
            present.sum(axis=1),
            hashes[bounds[rows] + hits],
            self._joined(fields),
        )

    def windows(self, excerpts: Excerpts) -> Excerpts:
        vocabulary, words = self._split(excerpts.texts)
        parents, shifts = np.nonzero(self._has_window(words))
        columns = np.arange(self.width) - shifts[:, None]
        fields = vocabulary.take(
            (words[parents] * ((columns >= 0) & (columns < self.window))).ravel()
        )
        starts = excerpts.starts[parents] + shifts - (words > 0).argmax(axis=1)[parents]
        lengths = np.full(len(parents), self.window)
        return Excerpts(
            excerpts.rows[parents],
            starts,
            lengths,
            excerpts.anchors[parents],
            self._joined(fields),
        )

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = []
        for batch in batches:
            batch = pa.concat_batches([*carried, batch])
            yield self._extend(batch)
            # The last anchor may go on in the next batch, which then needs the earliest holder of each excerpt.
            unfinished = batch.filter(pc.equal(batch["anchor"], batch["anchor"][-1]))
            carried = [
                unfinished.take(
                    np.unique(
                        arrays.distinct(unfinished["excerpt"])[1], return_index=True
                    )[1]
                )
            ]

    def _extend(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Extends all hits of a block together, without forming pairs: each word splits them into those that agree."""
        texts, kinds = arrays.distinct(batch["excerpt"])
        _, words = self._split(texts)
        *_, block = accumulate(words.T[self.reach : self.window], _factorize_pairs)
        leftward = list(
            accumulate(words.T[: self.reach][::-1], _factorize_pairs, initial=block)
        )
        rightward = accumulate(words.T[self.window :], _factorize_pairs, initial=block)

        doc_ids = batch["doc_id"].to_numpy()
        repeated = self._has_window(words)[kinds]
        for shift, (left, right) in enumerate(zip(reversed(leftward), rightward)):
            same_window = _factorize_pairs(left, right)[kinds]
            earliest = np.full(len(texts), np.iinfo(np.int64).max)
            np.minimum.at(earliest, same_window, doc_ids)
            repeated[:, shift] &= earliest[same_window] < doc_ids

        rows = np.flatnonzero(repeated.any(axis=1))
        absent = (words[kinds[rows]] > 0).argmax(axis=1)
        starts = repeated[rows].argmax(axis=1)
        ends = self.width - repeated[rows, ::-1].argmax(axis=1)
        return to_document_spans(batch, rows, starts - absent, ends - absent)

    def _has_window(self, words: np.ndarray) -> np.ndarray:
        return (words[:, : self.reach + 1] > 0) & (words[:, self.window - 1 :] > 0)

    def _joined(self, fields: pa.Array) -> pa.Array:
        return pc.binary_join(
            arrays.to_lists(fields, np.arange(0, len(fields) + 1, self.width)), b" "
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The distinct words, the empty one first, and a row of their numbers for each excerpt."""
        fields = pc.split_pattern(texts, " ").flatten()
        vocabulary, words = arrays.distinct(
            pa.concat_arrays([pa.array([b""], fields.type), fields])
        )
        return vocabulary, words[1:].reshape(-1, self.width)


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Numbers that are equal just where both given numbers are."""
    return pd.factorize(first << 32 | second)[0]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = WordBatch(texts)
    bounds, starts, ends = read_spans(spans, words.counts)
    rows = arrays.offsets_to_row_indices(bounds)
    word_starts = np.append(words.starts, len(words.data))
    cut_from = word_starts[words.bounds[rows] + starts]
    cut_to = np.minimum(
        word_starts[words.bounds[rows] + ends], words.text_bounds[rows + 1]
    )
    kept_bounds = (
        words.text_bounds - arrays.lengths_to_offsets(cut_to - cut_from)[bounds]
    )
    kept = arrays.to_binaries(
        words.data[~arrays.spans_to_mask(len(words.data), cut_from, cut_to)],
        kept_bounds,
    )
    return arrays.to_structs(
        n_words=words.counts,
        n_removed=arrays.sum_rows(ends - starts, bounds),
        removed=arrays.to_lists(arrays.to_structs(start=starts, end=ends), bounds),
        kept_text=pc.if_else(texts.is_valid(), kept.view(pa.string()), None),
    )
