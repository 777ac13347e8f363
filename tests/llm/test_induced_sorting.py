import os
import random
import tracemalloc
from itertools import pairwise

import numpy as np
import pytest

from stayledger.llm.external_queue import ExternalPriorityQueue, SpillWorkspace
from stayledger.llm.induced_sorting import iter_suffixes_descending


def fibonacci_word(length: int) -> bytes:
    """Return a prefix of the Fibonacci word, a worst case for recursion depth in induced sorting."""
    word, next_word = b"a", b"ab"
    while len(word) < length:
        word, next_word = next_word, next_word + word
    return word[:length]


TEXTS = [
    b"",
    b"a",
    b"\0\0\xff\0",
    b"mississippi",
    b"a" * 200,
    bytes(range(256)),
    bytes(range(255, -1, -1)) * 2,
]
TEXTS += [
    fibonacci_word(700),
    b"ab" * 99 + b"a" * 70,
    bytes(random.Random(1).choices(b"\0ab", k=900)),
]


@pytest.mark.parametrize("memory_items", [128, 1 << 20])
@pytest.mark.parametrize("text", TEXTS, ids=range(len(TEXTS)))
def test_suffix_order_and_lcp_lengths_match_naive_sort(text, memory_items):
    blocks = iter_suffixes_descending(
        np.frombuffer(text, np.uint8), 50, SpillWorkspace(memory_items)
    )
    positions, lcp_lengths = (
        np.concatenate(column).tolist() for column in zip(*blocks)
    )
    assert positions == sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    prefixes = [b"", *(text[start : start + 50] for start in positions)]
    assert lcp_lengths == [
        len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)
    ]


def test_peak_memory_is_below_half_the_suffix_array_size():
    text = np.random.default_rng(2).integers(97, 101, 1_000_000, np.uint8)
    tracemalloc.start()
    num_suffixes = sum(
        len(positions)
        for positions, _ in iter_suffixes_descending(text, 50, SpillWorkspace(1 << 15))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert num_suffixes == len(text) and peak_bytes < 8 * len(text) / 2


def test_priority_queue_is_stable_across_spills():
    rng = np.random.default_rng(3)
    queue = ExternalPriorityQueue(SpillWorkspace(64))
    expected = []
    for step in range(300):
        keys, prepend = rng.integers(0, 12, rng.integers(30)), step % 5 == 0
        pushed = [(key, 100 * step + index) for index, key in enumerate(keys)]
        queue.push(keys, 100 * step + np.arange(len(keys)), prepend)
        expected = sorted(
            pushed + expected if prepend else expected + pushed,
            key=lambda item: item[0],
        )
        if expected and step % 2:
            popped = list(zip(*queue.pop(rng.integers(1, 40))))
            assert popped and popped == expected[: len(popped)]
            expected = expected[len(popped) :]
    assert [item for block in queue.drain() for item in zip(*block)] == expected
