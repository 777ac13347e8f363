import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stayledger.llm import packing, queries
from stayledger.session import create_local_dataframe
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    create_indexed_documents,
    random_text,
    read_sample_texts,
)


def validated_sequence_lengths(packed_chunks):
    """Assert that the chunks in each sequence are contiguous and return the sorted sequence lengths."""
    sequence_lengths = Counter()
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    return sorted(sequence_lengths.values())


@pytest.mark.parametrize("seed", range(20))
def test_plan_matches_best_fit_decreasing(seed):
    rng = random.Random(seed)
    capacity = rng.randrange(1, 50)
    lengths = rng.choices(rng.choices(range(1, capacity + 1), k=12), k=300)
    slots, num_sequences = packing.plan_best_fit(Counter(lengths), capacity)
    sequence_lengths = [0] * num_sequences
    for slot in slots:
        for rank in range(slot.end_rank - slot.first_rank):
            sequence_lengths[
                slot.first_sequence + rank // slot.per_sequence
            ] += slot.length
    assert sorted(sequence_lengths) == plain.best_fit_sequence_lengths(
        lengths, capacity
    )


def test_plan_stays_small_for_large_corpus():
    slots, _ = packing.plan_best_fit(
        {length: 10**12 // length for length in range(1, 1024)}, 1024
    )
    assert len(slots) < 5_000


def test_pack_matches_best_fit_with_skewed_chunk_lengths(spark):
    lengths = [7] * 700 + random.Random(1).choices(range(1, 33), k=1_400)
    packed_chunks = packing.pack(
        documents(spark, list(zip(lengths)), "offset", schema="length int"), 32
    ).collect()
    assert_extra_columns_preserved(packed_chunks)
    assert validated_sequence_lengths(packed_chunks) == plain.best_fit_sequence_lengths(
        lengths, 32
    )


@pytest.mark.parametrize("length", [None, 0, 33])
def test_pack_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 32"):
        packing.pack(create_local_dataframe(spark, [(length,)], "length int"), 32)


@pytest.mark.parametrize("file", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_packed_sequences_preserve_all_tokens(spark, file):
    path = queries.vocabulary_file(file)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 15,
        " a" * 16,
        " a" * 31,
        "a <|endoftext|> b   c  d ",
        random_text(random.Random(2), 5_000),
    ]
    packed_df = packing.pack(
        packing.tokenize_and_chunk(
            create_indexed_documents(spark, texts, "ids"), path, 2, 16
        ),
        16,
    )
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids, _ in packing.assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for chunk in packed_df.orderBy("doc_id", "piece").collect():
        assert chunk.start == len(tokens_by_doc[chunk.doc_id]) and (
            chunk.length == 16 or chunk.piece == 0
        )
        tokens_by_doc[chunk.doc_id] += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
    tokenizer = Tokenizer.from_file(str(path))
    encodings = [
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    ]
    assert list(tokens_by_doc.values()) == [
        [*encoding.ids, 2] for encoding in encodings
    ]


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    def tokenize_and_pack(rows):
        path = queries.vocabulary_file(queries.TOKENIZER_FILE)
        chunks_df = packing.tokenize_and_chunk(
            documents(spark, rows), path, 2, 16, read_special_tokens=False
        )
        return packing.pack(chunks_df, 16).collect()

    assert validated_sequence_lengths(
        tokenize_and_pack([(None, None), (1, "<|endoftext|>"), (1, "<|endoftext|>")])
    ) == [1, 16]
    assert tokenize_and_pack([]) == []


def test_tokenizes_large_batch_in_one_megabyte_slices(spark, monkeypatch):
    def encode_as_batch_size(texts):
        return pa.array([[texts.nbytes]] * len(texts), pa.list_(pa.int32()))

    monkeypatch.setattr(packing, "_encoder", lambda *_: encode_as_batch_size)
    docs_df = spark.range(500, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('a ', 5000) AS text"
    )
    chunks = packing.tokenize_and_chunk(
        docs_df, queries.vocabulary_file(queries.TOKENIZER_FILE), 2, 16
    ).collect()
    assert (
        len(chunks) == 500
        and max(np.frombuffer(chunk.ids, "<u4")[0] for chunk in chunks) < 1_100_000
    )


def test_packing_query_matches_reference_checksums_and_sequence_lengths(spark, sample):
    tokenizer = Tokenizer.from_file(
        str(queries.vocabulary_file(queries.TOKENIZER_FILE))
    )
    tokens_by_doc = {
        doc_id: np.array([*tokenizer.encode(text).ids, 2], "<u4")
        for doc_id, text in read_sample_texts(sample).items()
    }
    packed_chunks = queries.packed_pieces(spark, sample).collect()
    assert all(
        chunk.ids_crc32
        == zlib.crc32(tokens_by_doc[chunk.doc_id][chunk.start :][: chunk.length])
        for chunk in packed_chunks
    )
    assert validated_sequence_lengths(packed_chunks) == plain.best_fit_sequence_lengths(
        [chunk.length for chunk in packed_chunks], 1024
    )
    assert sum(validated_sequence_lengths(packed_chunks)) == sum(
        map(len, tokens_by_doc.values())
    )
