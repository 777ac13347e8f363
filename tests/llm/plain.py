"""Plain Python reference implementations of the operators, intended for small inputs only."""

import base64
import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations, groupby
from pathlib import Path

import numpy as np
import tiktoken

from stayledger.llm.bpe import SPLIT_PATTERN


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def load_tiktoken_encoding(path: Path) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def mark_duplicate_windows(
    documents: Sequence[tuple[int | None, Sequence]], window_size: int
) -> list[list[bool]]:
    """Return a mask per document marking the words or bytes in windows that also occur under a lower document ID."""
    min_doc_ids = {}
    for doc_id, tokens in sorted(
        (document for document in documents if document[0] is not None), reverse=True
    ):
        min_doc_ids.update(
            (tokens[start : start + window_size], doc_id)
            for start in range(len(tokens) - window_size + 1)
        )
    masks = []
    for doc_id, tokens in documents:
        masks.append([False] * len(tokens))
        for start in range(len(tokens) - window_size + 1):
            if (
                doc_id is not None
                and min_doc_ids[tokens[start : start + window_size]] < doc_id
            ):
                masks[-1][start : start + window_size] = [True] * window_size
    return masks


def drop_marked(tokens: Sequence, mask: list[bool]) -> list:
    return [token for token, marked in zip(tokens, mask) if not marked]


def find_marked_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = [
        list(indices)
        for marked, indices in groupby(range(len(mask)), mask.__getitem__)
        if marked
    ]
    return [(indices[0], indices[-1] + 1) for indices in runs]


def shingle_set(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    return {
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(
    shingle_sets: dict[int, set], threshold_pct: int = 80
) -> dict[tuple[int, int], float]:
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for doc_ids, count in Counter(map(tuple, inverted_index.values())).items():
        for pair in combinations(doc_ids, 2):
            overlaps[pair] += count
    union_sizes = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        for (a, b), overlap in overlaps.items()
    }
    return {
        pair: overlap / union_sizes[pair]
        for pair, overlap in overlaps.items()
        if 100 * overlap >= threshold_pct * union_sizes[pair]
    }


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def vector_links(
    ids: list[int], vectors: np.ndarray, labels: list
) -> dict[int, tuple[int, int]]:
    """Return each vector's near-duplicate link count and connected component ID."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = components(ids, ((ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency))))
    return {
        vec_id: (int(num_links), roots[vec_id])
        for vec_id, num_links in zip(ids, adjacency.sum(axis=1))
    }


def best_fit_sequence_lengths(lengths: Iterable[int], capacity: int) -> list[int]:
    """Return the sorted sequence lengths produced by best-fit decreasing bin packing."""
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)
