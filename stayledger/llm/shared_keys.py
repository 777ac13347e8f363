"""Distributed document-frequency counts that identify which hashed keys each document shares with others.

A corpus has about as many keys (blocks, minimizers, signatures) as words, so one row per key would be several times
larger than the text. Instead, each batch of documents pre-aggregates its keys and sends one packed request row per
bucket. Each bucket aggregates its requests and responds only for keys that occur in multiple documents. Even a hot
key contributes just one entry per batch to its bucket.

A very large corpus has so many buckets that a batch would have barely one key for each. Buckets are then grouped into
*ranges*, and a batch sends one row per range to one of that range's *relays*. A relay aggregates the keys of its
batches, queries the buckets in its range as if it were a batch, and forwards the responses. The counts are the same,
but each task's fan-in and fan-out are limited to about the square root of the bucket count, so rows stay packed.

Keys are truncated to 32 bits within a bucket, so a few in ten thousand collide. Collisions can only inflate counts,
and all documents with a given key get the same result. Callers must verify the candidate matches.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stayledger.llm import arrays
from stayledger.llm.frames import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    get_shuffle_partitions,
)

# Approximate amount of text whose keys go to one bucket. Each bucket must fit in memory.
_TEXT_BYTES_PER_BUCKET = 8 << 20

# Up to this limit, each bucket gets its own task, which reads all its input before writing. Above it, buckets share tasks.
_MOST_TASKS = 200_000

# Up to this many buckets, a batch has tens of keys per bucket and sends its requests directly, without relays.
_MOST_ASKED_DIRECTLY = 1 << 15

# Packed columns of a request or response. A slot is a key's index within its batch, and a target is the index of
# its bucket within the range.
_PACKED_DTYPES = {
    "keys": np.uint32,
    "targets": np.uint16,
    "slots": np.uint32,
    "holders": np.uint32,
    "lowest": np.int64,
}

# Each batch also sends itself a "receipt" row with the metadata needed to decode the responses.
_MESSAGE_SCHEMA = pa.schema(
    {"bucket": "int32", "batch": "int64", "receipt": "binary"}
    | dict.fromkeys(_PACKED_DTYPES, "binary")
)

# Document counts are capped at this value.
MAX_DOC_FREQUENCY = np.iinfo(np.int32).max


class KeyBatch(NamedTuple):
    """Key-value pairs for a batch of documents. ``documents`` holds the columns passed through to ``KeyCounts``."""

    documents: pa.RecordBatch
    bounds: np.ndarray
    keys: np.ndarray
    values: np.ndarray


class KeyCounts(NamedTuple):
    """The document frequency (``holders``) of each key in a batch and, for shared keys, the minimum value (``lowest``)."""

    documents: pa.RecordBatch
    bounds: np.ndarray
    holders: np.ndarray
    lowest: np.ndarray


def count_text_bytes(documents: DataFrame) -> int:
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def get_bucket_count(documents: DataFrame, size: int) -> int:
    """Return the number of buckets needed for the keys of ``size`` bytes of text."""
    return max(
        get_shuffle_partitions(documents), math.ceil(size / _TEXT_BYTES_PER_BUCKET)
    )


def get_task_count(num_buckets: int) -> int:
    return min(num_buckets, _MOST_TASKS)


def count_shared_keys(
    documents: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], KeyBatch],
    build_output: Callable[[KeyCounts], pa.RecordBatch],
    schema: pa.Schema,
    num_buckets: int,
) -> DataFrame:
    """Count keys across ``documents`` (doc_id, text, ...). ``build_output`` maps each batch's counts to ``schema`` rows."""
    range_size = 1 if num_buckets <= _MOST_ASKED_DIRECTLY else math.isqrt(num_buckets)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch_id = TaskContext.get().partitionId() << 32
        for batch_id, batch in enumerate(
            arrays.split_batches(batches, 2 * BATCH_BYTES), first_batch_id
        ):
            yield from _build_requests(
                extract_keys(batch), batch_id, num_buckets, range_size
            )

    def finalize_batch(answers: pa.Table) -> pa.Table:
        return pa.table(build_output(_collect_key_counts(answers))).cast(schema)

    def repartition_and_group(messages: DataFrame, key_col: str) -> GroupedData:
        return messages.repartitionById(get_task_count(num_buckets), key_col).groupBy(
            key_col
        )

    limit_arrow_batch_size(documents.sparkSession)
    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    # Sort so that a retried task builds the same batches and its metadata matches the responses to its first attempt.
    requests = documents.sortWithinPartitions("doc_id", "text").mapInArrow(
        emit_requests, message_schema
    )
    if range_size == 1:
        responses = repartition_and_group(requests, "bucket").applyInArrow(
            _aggregate_requests, message_schema
        )
    else:
        # Relays are stateless: they reread their requests once the responses are available.
        relay_groups = repartition_and_group(requests, "bucket")
        relayed_requests = relay_groups.applyInArrow(
            lambda group: _relay_requests(group, range_size), message_schema
        )
        bucket_responses = repartition_and_group(
            relayed_requests, "bucket"
        ).applyInArrow(_aggregate_requests, message_schema)
        bucket_responses = repartition_and_group(
            bucket_responses.withColumn("relay", F.col("batch").cast("int")), "relay"
        )
        responses = relay_groups.cogroup(bucket_responses).applyInArrow(
            _relay_responses, message_schema
        )
    return responses.groupBy("batch").applyInArrow(
        finalize_batch, from_arrow_schema(schema)
    )


def _build_requests(
    key_batch: KeyBatch, batch: int, num_buckets: int, range_size: int
) -> Iterator[pa.RecordBatch]:
    bucket_ids = ((key_batch.keys >> 32) * np.uint64(num_buckets) >> 32).astype(
        np.int64
    )
    truncated_keys = key_batch.keys.astype(np.uint32)
    composite_keys = bucket_ids << 32 | truncated_keys
    order = arrays.stable_argsort(composite_keys)
    is_first = arrays.mark_run_starts(composite_keys[order])

    # Deduplicate keys within the batch, aggregating into each key's first slot.
    duplicate_idx = np.flatnonzero(~is_first)
    duplicate_slots = order[duplicate_idx]
    first_slots = order[
        np.maximum.accumulate(np.arange(len(order)) * is_first)[duplicate_idx]
    ]
    doc_idx = arrays.offsets_to_row_indices(key_batch.bounds)
    doc_counts = 1 + np.bincount(
        first_slots[doc_idx[duplicate_slots] != doc_idx[order[duplicate_idx - 1]]],
        minlength=len(order),
    )
    min_values = key_batch.values.astype(np.int64)
    np.minimum.at(min_values, first_slots, min_values[duplicate_slots])

    slots = np.delete(np.arange(len(order)), duplicate_slots)
    slots = slots[arrays.stable_argsort(bucket_ids[slots])]
    range_ids, targets = np.divmod(bucket_ids[slots], range_size)
    group_starts = np.flatnonzero(arrays.mark_run_starts(range_ids))
    payload = {
        "keys": truncated_keys[slots],
        "slots": slots,
        "holders": doc_counts[slots],
        "lowest": min_values[slots],
    }
    if range_size > 1:
        payload["targets"] = targets
    # Each range has one relay per bucket, and relays reuse the bucket IDs.
    batch_bucket = xxhash.xxh3_64_intdigest(batch.to_bytes(8, "little")) % num_buckets
    destinations = range_ids[group_starts] * range_size + batch_bucket % range_size
    yield _pack_messages(
        destinations,
        np.full(len(group_starts), batch),
        np.append(group_starts, len(slots)),
        payload,
    )

    metadata = pickle.dumps(
        (
            key_batch.documents,
            key_batch.bounds,
            duplicate_slots.astype(np.uint32),
            first_slots.astype(np.uint32),
        )
    )
    yield pa.RecordBatch.from_pylist(
        [{"bucket": batch_bucket, "batch": batch, "receipt": metadata}], _MESSAGE_SCHEMA
    )


def _aggregate_requests(questions: pa.Table) -> pa.Table:
    keys, _ = _unpack_field(questions, "keys")
    doc_counts = _unpack_field(questions, "holders")[0].copy()
    min_values = _unpack_field(questions, "lowest")[0].copy()

    order = arrays.stable_argsort(keys)
    is_first = arrays.mark_run_starts(keys[order])
    is_duplicated = ~(is_first & np.roll(is_first, -1))
    order = order[is_duplicated]
    group_starts = np.flatnonzero(is_first[is_duplicated])
    group_sizes = np.diff(np.append(group_starts, len(order)))
    doc_counts[order] = np.repeat(
        np.minimum(np.add.reduceat(doc_counts[order], group_starts), MAX_DOC_FREQUENCY),
        group_sizes,
    )
    min_values[order] = np.repeat(
        np.minimum.reduceat(min_values[order], group_starts), group_sizes
    )
    return _build_responses(questions, doc_counts, min_values)


def _relay_requests(questions: pa.Table, range_size: int) -> pa.Table:
    composite_keys, slots = _assign_relay_slots(questions)
    doc_counts = np.minimum(
        np.bincount(slots, _unpack_field(questions, "holders")[0]), MAX_DOC_FREQUENCY
    )
    min_values = np.full(len(composite_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_values, slots, _unpack_field(questions, "lowest")[0])

    relay_id = questions["bucket"][0].as_py()
    group_starts = np.flatnonzero(arrays.mark_run_starts(composite_keys >> 32))
    bucket_ids = relay_id - relay_id % range_size + (composite_keys[group_starts] >> 32)
    payload = {
        "keys": composite_keys,
        "slots": np.arange(len(composite_keys)),
        "holders": doc_counts,
        "lowest": min_values,
    }
    return pa.table(
        _pack_messages(
            bucket_ids,
            np.full(len(group_starts), relay_id),
            np.append(group_starts, len(composite_keys)),
            payload,
        )
    )


def _relay_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    composite_keys, slots = _assign_relay_slots(questions)
    doc_counts, min_values = _get_totals_by_slot(answers, len(composite_keys))
    return _build_responses(questions, doc_counts[slots], min_values[slots])


def _assign_relay_slots(questions: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a relay's distinct (target, key) pairs and each entry's slot. Sorting keeps both stable across reads."""
    targets, keys = (
        _unpack_field(questions, name)[0].astype(np.int64)
        for name in ("targets", "keys")
    )
    return np.unique(targets << 32 | keys, return_inverse=True)


def _build_responses(
    questions: pa.Table, holders: np.ndarray, lowest: np.ndarray
) -> pa.Table:
    """Build responses for the requested keys that occur in multiple documents, and pass metadata rows through."""
    shared_idx, (slots, offsets) = np.flatnonzero(holders > 1), _unpack_field(
        questions, "slots"
    )
    payload = {
        "slots": slots[shared_idx],
        "holders": holders[shared_idx],
        "lowest": lowest[shared_idx],
    }
    offsets = np.searchsorted(shared_idx, offsets)
    responses = _pack_messages(
        questions["bucket"].to_numpy(), questions["batch"].to_numpy(), offsets, payload
    )
    metadata_rows = questions.filter(questions["receipt"].is_valid()).cast(
        _MESSAGE_SCHEMA
    )
    return pa.concat_tables(
        [pa.table(responses.filter(np.diff(offsets) > 0)), metadata_rows]
    )


def _collect_key_counts(answers: pa.Table) -> KeyCounts:
    documents, offsets, duplicate_slots, first_slots = pickle.loads(
        answers["receipt"].drop_null()[0].as_py()
    )
    doc_counts, min_values = _get_totals_by_slot(answers, offsets[-1])
    doc_counts[duplicate_slots], min_values[duplicate_slots] = (
        doc_counts[first_slots],
        min_values[first_slots],
    )
    return KeyCounts(documents, offsets, doc_counts, min_values)


def _get_totals_by_slot(answers: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each slot's document count and minimum value. Slots without a response default to a count of 1."""
    doc_counts = np.ones(size, np.int64)
    min_values = np.zeros(size, np.int64)
    slots, _ = _unpack_field(answers, "slots")
    doc_counts[slots], min_values[slots] = (
        _unpack_field(answers, "holders")[0],
        _unpack_field(answers, "lowest")[0],
    )
    return doc_counts, min_values


def _pack_messages(
    bucket: np.ndarray, batch: np.ndarray, offsets: np.ndarray, payload: dict
) -> pa.RecordBatch:
    columns = {
        field.name: pa.nulls(len(bucket), field.type) for field in _MESSAGE_SCHEMA
    } | {"bucket": bucket, "batch": batch}
    columns |= {
        name: arrays.to_binaries(values.astype(_PACKED_DTYPES[name]), offsets)
        for name, values in payload.items()
    }
    return pa.record_batch(columns, _MESSAGE_SCHEMA)


def _unpack_field(messages: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = arrays.flatten_bytes(messages[name].combine_chunks())
    values = data.view(_PACKED_DTYPES[name])
    return values, byte_offsets // values.itemsize
