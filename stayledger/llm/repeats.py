"""Detection of text windows that also occur in a document with a smaller id.

A matching strategy (``RepeatFinder``) selects *anchors* in the texts such that identical windows share an anchor.

1. Count anchors across the corpus and keep only those that occur in multiple distinct texts.
2. Extract an *excerpt* for each anchor: the text covered by its windows. Shuffle excerpts by anchor so that identical
   windows land in the same task, where the strategy compares the actual text.
3. Join the matched spans back to their documents.

Two measures keep frequent text from causing skew. Identical texts (by 128-bit digest) and identical excerpts within a
batch are deduplicated to the earliest document, since the rest are complete duplicates. A hot anchor, which occurs in
many documents with different surrounding text, is split into one excerpt per window, keyed by that window's hash.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stayledger.functions.columns import alias_columns
from stayledger.llm import arrays, shared_keys
from stayledger.llm.frames import (
    BATCH_BYTES,
    get_document_join_keys,
    materialize,
    join_result_fields,
)
from stayledger.llm.words import hash_slices
from stayledger.operators.joins import lookup_join

_DOCUMENT_KEY_FIELDS = {"doc_id": pa.int64(), "variant": pa.int32()}
_HITS_SCHEMA = pa.schema(
    _DOCUMENT_KEY_FIELDS
    | {
        "digest": pa.binary(),
        "hits": pa.list_(pa.int32()),
        "holders": pa.list_(pa.int32()),
    }
)
_EXCERPTS_SCHEMA = pa.schema(
    _DOCUMENT_KEY_FIELDS
    | {
        "starts": pa.list_(pa.int32()),
        "length": pa.int32(),
        "anchor": pa.int32(),
        "excerpt": pa.binary(),
    }
)
_SPANS_SCHEMA = pa.schema(
    _DOCUMENT_KEY_FIELDS | {"start": pa.int32(), "end": pa.int32()}
)

# Default hot-anchor threshold: one document per this many bytes of text in a bucket, subject to a minimum.
_TEXT_PER_HOLDER, _FEWEST_HOT_HOLDERS = 512, 100

# Use smaller batches because overlapping excerpts can be tens of times larger than their source text.
_EXCERPT_BATCH_BYTES = BATCH_BYTES // 4

_MAX_TEXT_OFFSET = 2**31 - 1


class Excerpts(NamedTuple):
    """Slices of a batch's texts. Starts and lengths use the same unit as the windows: words or bytes."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    texts: pa.Array

    def take(self, indices: np.ndarray) -> "Excerpts":
        return Excerpts(*(column.take(indices) for column in self))


class RepeatFinder(ABC):
    """Strategy interface for finding repeated windows."""

    @abstractmethod
    def anchors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-text offsets, hashes and probe-only flags of the anchors in texts with at least one window.

        Matching anchors count as hits only if at least one of them is not probe-only.
        """

    @abstractmethod
    def excerpts(self, texts: pa.Array, rows: np.ndarray, hits: np.ndarray) -> Excerpts:
        """Return excerpts, each at least one window long, for the anchors at indices ``hits`` in the texts at ``rows``."""

    @abstractmethod
    def windows(self, excerpts: Excerpts) -> Excerpts:
        """Split ``excerpts`` into one excerpt per window."""

    @abstractmethod
    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield repeated spans (see ``to_document_spans``) from a partition of excerpts sorted by anchor and doc_id."""


def with_repeats(
    documents: DataFrame,
    finder: RepeatFinder,
    build_fields: Callable[[Column], Column],
    hot_holders: int | None = None,
) -> DataFrame:
    """Add the fields of the struct ``build_fields(spans)`` to ``documents``. Use ``read_spans`` to decode spans in a task.

    ``hot_holders`` is the document frequency above which an anchor is treated as a hot key. It does not affect results.
    """
    join_keys = get_document_join_keys()
    texts_df = documents.select(*alias_columns(**join_keys), "text").dropna()
    total_bytes = shared_keys.count_text_bytes(texts_df)
    n_buckets = shared_keys.get_bucket_count(texts_df, total_bytes)
    hot_holders = hot_holders or max(
        total_bytes // n_buckets // _TEXT_PER_HOLDER, _FEWEST_HOT_HOLDERS
    )

    hits_df = materialize(
        shared_keys.count_shared_keys(
            texts_df,
            partial(_extract_anchors, finder),
            _collect_hits,
            _HITS_SCHEMA,
            n_buckets,
        ),
        "hits",
    )
    copies_df = materialize(_copies(hits_df), "copies")
    hits_df = hits_df.repartition(*join_keys).dropDuplicates(list(join_keys))
    originals_df = hits_df.join(copies_df.where("is_first"), list(join_keys))
    extract_excerpts = partial(_extract_excerpts, finder, hot_holders)
    excerpts_df = materialize(
        texts_df.join(originals_df, list(join_keys)).mapInArrow(
            extract_excerpts, from_arrow_schema(_EXCERPTS_SCHEMA)
        ),
        "excerpts",
    )

    known_repeats_df = excerpts_df.where(F.col("excerpt").isNull()).withColumn(
        "start", F.explode("starts")
    )
    known_repeats_df = known_repeats_df.select(
        *join_keys, "start", (F.col("start") + F.col("length")).alias("end")
    )
    candidates_df = excerpts_df.where(F.col("excerpt").isNotNull()).repartition(
        shared_keys.get_task_count(2 * n_buckets), "anchor"
    )
    matches_df = candidates_df.sortWithinPartitions("anchor", "doc_id").mapInArrow(
        finder.compare, from_arrow_schema(_SPANS_SCHEMA)
    )
    exact_duplicates_df = copies_df.where(~F.col("is_first")).select(
        *join_keys, F.lit(0), F.lit(_MAX_TEXT_OFFSET)
    )
    spans = (
        matches_df.union(known_repeats_df)
        .union(exact_duplicates_df)
        .repartition(*join_keys)
        .groupBy(*join_keys)
    )
    spans = materialize(
        spans.agg(F.collect_list(F.struct("start", "end")).alias("spans")), "spans"
    )
    return join_result_fields(
        documents, spans, join_keys, lambda match: build_fields(match["spans"])
    )


def to_document_spans(
    excerpts: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Convert excerpt-relative spans to document-relative spans, one for each occurrence of the excerpt."""
    excerpt_starts, offsets = arrays.flatten_lists(excerpts["starts"].take(rows))
    span_indices = arrays.offsets_to_row_indices(offsets)
    doc_keys = excerpts.select(list(_DOCUMENT_KEY_FIELDS)).take(rows[span_indices])
    return pa.record_batch(
        [
            *doc_keys.columns,
            excerpt_starts + starts[span_indices],
            excerpt_starts + ends[span_indices],
        ],
        schema=_SPANS_SCHEMA,
    )


def read_spans(
    spans: pa.Array, doc_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-document offsets, starts and ends of the merged spans, clipped to ``doc_lengths``."""
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    rows, starts, ends = arrays.merge_spans(
        arrays.offsets_to_row_indices(arrays.get_list_offsets(spans)), starts, ends
    )
    return (
        np.searchsorted(rows, np.arange(len(spans) + 1)),
        starts,
        np.minimum(ends, doc_lengths[rows]),
    )


def _extract_anchors(
    finder: RepeatFinder, batch: pa.RecordBatch
) -> shared_keys.KeyBatch:
    digests = [xxhash.xxh3_128_digest(text.as_buffer()) for text in batch["text"]]
    return shared_keys.KeyBatch(
        batch.drop_columns("text").append_column("digest", digests),
        *finder.anchors(batch["text"])
    )


def _collect_hits(tally: shared_keys.KeyCounts) -> pa.RecordBatch:
    hit_indices = np.flatnonzero((tally.holders > 1) & (tally.lowest == 0))
    offsets = np.searchsorted(hit_indices, tally.bounds)
    hits = arrays.to_lists(
        hit_indices - np.repeat(tally.bounds[:-1], np.diff(offsets)), offsets
    )
    doc_frequencies = arrays.to_lists(tally.holders[hit_indices], offsets)
    return pa.record_batch(
        [*tally.documents.columns, hits, doc_frequencies], _HITS_SCHEMA.names
    ).filter(np.diff(offsets) > 0)


def _copies(hits_df: DataFrame) -> DataFrame:
    """For each document with hits, count the exact ``copies`` of its text and flag the lowest doc_id as ``is_first``."""
    groups_df = hits_df.groupBy("digest").agg(
        *alias_columns(first=F.min("doc_id"), copies=F.count("*"))
    )
    members_df = lookup_join(
        hits_df.select(*_DOCUMENT_KEY_FIELDS, "digest").distinct(),
        groups_df,
        ["digest"],
        spread_by=["doc_id"],
    )
    return members_df.select(
        *_DOCUMENT_KEY_FIELDS,
        "copies",
        (F.col("doc_id") == F.col("first")).alias("is_first")
    )


def _extract_excerpts(
    finder: RepeatFinder, hot_holders: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, _EXCERPT_BATCH_BYTES):
        batch = batch.sort_by("doc_id")
        hits, offsets = arrays.flatten_lists(batch["hits"])
        rows, (doc_frequencies, _) = arrays.offsets_to_row_indices(
            offsets
        ), arrays.flatten_lists(batch["holders"])
        in_other_texts = (
            doc_frequencies
            > np.minimum(batch["copies"], shared_keys.MAX_DOC_FREQUENCY - 1)[rows]
        )
        rows = rows[in_other_texts]
        hits = hits[in_other_texts]
        is_hot = doc_frequencies[in_other_texts] > hot_holders
        doc_ids = batch["doc_id"].to_numpy()

        originals, duplicates = _split_by_first_occurrence(
            finder.excerpts(batch["text"], rows[~is_hot], hits[~is_hot]), doc_ids
        )
        yield from (
            _build_candidate_rows(batch, originals),
            _build_known_repeat_rows(batch, duplicates),
        )
        if is_hot.any():
            originals, duplicates = _split_by_first_occurrence(
                finder.excerpts(batch["text"], rows[is_hot], hits[is_hot]), doc_ids
            )
            yield _build_known_repeat_rows(batch, duplicates)
            originals, duplicates = _split_by_first_occurrence(
                finder.windows(originals), doc_ids
            )
            data, offsets = arrays.flatten_bytes(originals.texts)
            originals = originals._replace(
                anchors=hash_slices(data, offsets[:-1], np.diff(offsets))
            )
            yield from (
                _build_candidate_rows(batch, originals),
                _build_known_repeat_rows(batch, duplicates),
            )


def _split_by_first_occurrence(
    excerpts: Excerpts, doc_ids: np.ndarray
) -> tuple[Excerpts, Excerpts]:
    """Split excerpts into originals and duplicates, by whether an earlier document in the batch has the same excerpt."""
    distinct_texts, text_ids = arrays.distinct(excerpts.texts)
    excerpt_doc_ids = doc_ids[excerpts.rows]
    min_doc_ids = np.full(len(distinct_texts), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_ids, excerpt_doc_ids)
    is_duplicate = excerpt_doc_ids > min_doc_ids[text_ids]
    return excerpts.take(np.flatnonzero(~is_duplicate)), excerpts.take(
        np.flatnonzero(is_duplicate)
    )


def _build_candidate_rows(batch: pa.RecordBatch, excerpts: Excerpts) -> pa.RecordBatch:
    """Build one row per document and distinct excerpt, listing the start position of every occurrence."""
    _, text_ids = arrays.distinct(excerpts.texts)
    group_keys = excerpts.rows * len(text_ids) + text_ids
    order = arrays.stable_argsort(group_keys)
    group_starts = np.flatnonzero(arrays.mark_run_starts(group_keys[order]))
    starts = arrays.to_lists(
        excerpts.starts[order], np.append(group_starts, len(order))
    )
    rows, _, lengths, anchors, texts = excerpts.take(order[group_starts])
    doc_keys = batch.select(list(_DOCUMENT_KEY_FIELDS)).take(rows)
    return pa.record_batch(
        [*doc_keys.columns, starts, lengths, anchors.astype(np.int32), texts],
        schema=_EXCERPTS_SCHEMA,
    )


def _build_known_repeat_rows(
    batch: pa.RecordBatch, excerpts: Excerpts
) -> pa.RecordBatch:
    """Build rows with null text for excerpts already known to be duplicates."""
    rows, starts, ends = arrays.merge_spans(
        excerpts.rows, excerpts.starts, excerpts.starts + excerpts.lengths
    )
    doc_keys = batch.select(list(_DOCUMENT_KEY_FIELDS)).take(rows)
    nulls = pa.nulls(len(rows))
    start_lists = arrays.to_lists(starts, np.arange(len(rows) + 1))
    return pa.record_batch(
        [*doc_keys.columns, start_lists, ends - starts, nulls, nulls],
        schema=_EXCERPTS_SCHEMA,
    )
