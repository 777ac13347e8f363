"""Test the word cache using a fake tokenizer that returns a word's bytes as its token IDs."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from stayledger.llm import arrays
from stayledger.llm.word_cache import WordCache


def byte_ids(texts):
    data, bounds = arrays.flatten_bytes(texts)
    return arrays.to_lists(data.astype(np.int32), bounds)


def test_caching_new_word_does_not_copy_existing_entries():
    cache = WordCache(byte_ids)
    cache(pa.array([f"word{i}" for i in range(200_000)]))
    pool = pa.default_memory_pool()
    arrow_bytes_before = pool.total_bytes_allocated()
    tracemalloc.start()
    try:
        cache(pa.array(["another"]))
        _, peak_non_arrow_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        pool.total_bytes_allocated() - arrow_bytes_before + peak_non_arrow_bytes
        < 100_000
    )


def test_cached_word_is_not_encoded_again():
    encoded_words = []
    cache = WordCache(
        lambda words: encoded_words.extend(words.to_pylist()) or byte_ids(words)
    )
    for text in ["one two two", "one three", "one three two"]:
        assert cache(pa.array([text])).to_pylist() == [list(text.encode())]
    assert encoded_words == ["one", " two", " three"]


@pytest.mark.parametrize("capacity", [0, 13, 100, 5_000])
def test_token_ids_are_unchanged_when_cache_is_full(capacity):
    cache = WordCache(byte_ids, capacity)
    for i in [*range(300), *range(300)]:
        texts = pa.array(["", f"{i}", f"{i // 2}" + "é" * (i % 7)])
        assert cache(texts) == byte_ids(texts)
