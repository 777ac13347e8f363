"""Pack tokenised documents into training sequences using best-fit decreasing on a length histogram.

Best-fit decreasing places chunks longest first, each into the fullest sequence that can hold it. Chunks of equal
length are interchangeable, as are sequences with equal remaining capacity. The packing plan can therefore be computed
from the chunk count per length, in time and space independent of corpus size. Chunks are then ranked within each
length and assigned to the planned slot for their rank.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer, pre_tokenizers

from stayledger.functions.columns import alias_columns
from stayledger.llm import arrays
from stayledger.llm.frames import (
    limit_arrow_batch_size,
    broadcast,
    get_shuffle_partitions,
    materialize,
    sanitize_text,
    with_rank,
)
from stayledger.llm.word_cache import SPLIT_BEFORE_CHARS, WordCache
from stayledger.session import create_local_dataframe

# Bounds on the target size of the salt buckets (lanes) used to rank chunks of equal length.
# The maximum is used unless it would leave tasks idle.
_MOST_IN_LANE, _FEWEST_IN_LANE = 50_000, 100

_TEXT_BATCH_BYTES = 1 << 20
_WORD_BATCH_SIZE = 1_000


class SlotAllocation(NamedTuple):
    """Placement of the chunks of one length with ranks from ``first_rank`` to ``end_rank`` (exclusive).

    They fill consecutive sequences from ``first_sequence``, ``per_sequence`` in each, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str | Path,
    eos_token_id: int,
    capacity: int,
    read_special_tokens: bool = True,
) -> DataFrame:
    """Tokenise ``documents`` (doc_id, text), append ``eos_token_id``, and chunk to at most ``capacity`` tokens.

    Only a document's first chunk can be partial. Each output row has the ``doc_id``, the chunk index ``piece``, its
    token offset ``start`` in the document, its ``length``, and its ``ids`` as little-endian uint32 values. Null or
    empty text yields only the EOS token. Each input row is a separate document, even if its id is null or duplicated.

    The tokenizer is loaded on the driver. Special token strings in the text are parsed as special tokens (the
    tokenizer's default) unless ``read_special_tokens`` is false.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    encoder = broadcast(
        _encoder(Tokenizer.from_file(str(tokenizer_file)), read_special_tokens)
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, _TEXT_BATCH_BYTES):
            ids, doc_offsets = arrays.flatten_lists(encoder.value(batch["text"]))
            doc_lengths = np.diff(doc_offsets) + 1
            chunk_counts = -(-doc_lengths // capacity)
            row_idx = arrays.offsets_to_row_indices(
                arrays.lengths_to_offsets(chunk_counts)
            )
            chunk_idx = arrays.concat_ranges(0, chunk_counts)
            ends = doc_lengths[row_idx] - capacity * (
                chunk_counts[row_idx] - 1 - chunk_idx
            )
            lengths = np.minimum(ends, capacity)
            ids = arrays.to_binaries(
                np.insert(ids.astype("<u4"), doc_offsets[1:], eos_token_id),
                arrays.lengths_to_offsets(lengths),
            )
            columns = [
                batch["doc_id"].take(row_idx),
                chunk_idx.astype(np.int32),
                ends - lengths,
                lengths,
                ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each row of ``chunks`` a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    Raises ``ValueError`` if a ``length`` is null or outside 1 to ``capacity``. Duplicate rows are separate chunks.
    Each full chunk forms its own sequence and skips the shuffle, so sequence ids are unique but not consecutive.
    """
    passthrough_columns = [
        name for name in chunks.columns if name.lower() not in ("sequence_id", "offset")
    ]
    row = F.struct(
        *(F.col(f"`{name.replace('`', '``')}`") for name in passthrough_columns)
    )
    columns = alias_columns(
        row=row,
        length=F.col("length").cast("bigint"),
        serial=F.monotonically_increasing_id(),
    )
    indexed = materialize(chunks.select(*columns), "pieces")

    histogram = dict(
        indexed.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    histogram.pop(capacity, None)
    slots, num_sequences = plan_best_fit(histogram, capacity)

    full_chunks = indexed.filter(F.col("length") == capacity)
    full_chunks = full_chunks.select(
        "row.*",
        *alias_columns(
            sequence_id=F.col("serial") + num_sequences, offset=F.lit(0).cast("bigint")
        ),
    )
    return full_chunks.union(
        _assign_slots(indexed.filter(F.col("length") < capacity), histogram, slots)
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into training sequences with ``sequence_id``, ``ids`` and chunk start ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(
        chunks["ids"], F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return packed_chunks.groupBy("sequence_id").agg(
        ids.alias("ids"), chunks["offset"].alias("offsets")
    )


def plan_best_fit(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[SlotAllocation], int]:
    """Run best-fit decreasing on a chunk length histogram and return the slot allocations and sequence count."""
    slots, num_sequences = [], 0
    # Runs of consecutive sequences with equal free space, as (free space, first sequence id, sequence count).
    runs: list[tuple[int, int, int]] = []
    for length, count in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_placed < count:
            best_fit_idx = bisect_left(runs, (length,))
            free_space, first_sequence, num_available = (
                runs.pop(best_fit_idx)
                if best_fit_idx < len(runs)
                else (capacity, num_sequences, count)
            )
            # A sequence remains the best fit until it cannot hold another chunk of this length.
            per_sequence = min(free_space // length, count - num_placed)
            num_used = min(num_available, (count - num_placed) // per_sequence)
            slots.append(
                SlotAllocation(
                    length,
                    num_placed,
                    num_placed + num_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            num_placed += num_used * per_sequence
            if free_space == capacity:
                num_sequences += num_used
            elif num_used < num_available:
                insort(
                    runs,
                    (free_space, first_sequence + num_used, num_available - num_used),
                )
            insort(runs, (free_space - per_sequence * length, first_sequence, num_used))
    return slots, num_sequences


def _assign_slots(
    chunks: DataFrame, histogram: dict[int, int], slots: list[SlotAllocation]
) -> DataFrame:
    """Rank chunks within each length and look up their ``sequence_id`` and ``offset`` in ``slots``.

    Both broadcast tables are bounded by the capacity: each length adds at most two runs and uses each at most twice.
    """
    spark = chunks.sparkSession
    bucket_size = min(
        max(
            sum(histogram.values()) // get_shuffle_partitions(chunks) // 2,
            _FEWEST_IN_LANE,
        ),
        _MOST_IN_LANE,
    )
    bucket_counts = [
        (length, count // bucket_size + 1) for length, count in histogram.items()
    ]
    chunks = chunks.join(
        F.broadcast(
            create_local_dataframe(spark, bucket_counts, "length long, lanes long")
        ),
        "length",
    )
    chunks = chunks.withColumn("lane", F.pmod(F.xxhash64("serial"), "lanes"))

    plan = create_local_dataframe(
        spark, slots, ", ".join(f"{field} long" for field in SlotAllocation._fields)
    )
    candidates = with_rank(chunks, "length", "lane", "serial").join(
        F.broadcast(plan), "length"
    )
    return candidates.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def _encoder(tokenizer: Tokenizer, read_special_tokens: bool):
    """Return a callable that encodes texts as token id lists, cached per word for plain byte-level tokenizers."""
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode(text: str | list[str]) -> Encoding:
        # Set here because this setting is lost when the tokenizer is serialised.
        tokenizer.encode_special_tokens = not read_special_tokens
        return tokenizer.encode(
            text, is_pretokenized=isinstance(text, list), add_special_tokens=False
        )

    def encode_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            (encode(text).ids for text in texts.to_pylist()),
            pa.list_(pa.int32()),
            size=len(texts),
        )

    def encode_words(words: pa.Array) -> pa.Array:
        ids, token_counts = [], []
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            word_batch = words[start : start + _WORD_BATCH_SIZE].to_pylist()
            encoding = encode(word_batch)
            ids += encoding.ids
            token_counts += np.bincount(
                encoding.word_ids, minlength=len(word_batch)
            ).tolist()
        return arrays.to_lists(
            np.array(ids, np.int32), arrays.lengths_to_offsets(token_counts)
        )

    return WordCache(encode_words) if _splits_before_spaces(tokenizer) else encode_texts


def _splits_before_spaces(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or set(SPLIT_BEFORE_CHARS) & set(token.content)
            for token in added_tokens
        )
    )
