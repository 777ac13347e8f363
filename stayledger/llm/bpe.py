"""Byte-level byte-pair encoding (BPE) and decoding using a table of merge ranks.

The bytes of all pre-tokens in a batch are stored in linked lists. A priority queue holds pair positions in one bucket
per merge rank, and a hierarchical bitmap locates the lowest non-empty bucket. The queue uses lazy deletion: entries
invalidated by a merge are skipped when their bucket is popped. The cost is therefore roughly linear in pre-token
length, whereas rescanning for the best pair is quadratic.
"""

import base64
from collections import defaultdict
from collections.abc import Callable, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stayledger.llm import arrays
from stayledger.llm.frames import limit_arrow_batch_size, broadcast, map_texts
from stayledger.llm.word_cache import WordCache

# Pre-tokenisation pattern used by common byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Vocabulary:
    """A BPE vocabulary and its pre-tokenisation pattern. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        single_bytes = [bytes([byte]) for byte in range(256)]
        if not all(token in ranks for token in single_bytes):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.pattern = pattern
        self.size = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self.size)], pa.binary()
        )
        self.byte_ids = np.array([ranks[token] for token in single_bytes])
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs, self._pair_ranks = np.array(
            sorted([*merges, (self.size << 32 | self.size, self.size)])
        ).T.copy()

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file from the driver's filesystem. Each line holds a Base64-encoded token and its rank."""
        fields = Path(path).read_bytes().split()
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in zip(fields[::2], fields[1::2])
            },
            pattern,
        )

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the rank of the token formed by merging ``left`` and ``right``, or ``size`` if there is none."""
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], self.size
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Pre-tokens already in the vocabulary skip merging."""
        pre_tokenise = regex.compile(self.pattern).findall
        split_texts = pa.array(
            map(pre_tokenise, texts.to_pylist()), pa.list_(pa.string()), size=len(texts)
        )
        pre_tokens, indices = arrays.distinct(split_texts.flatten().cast(pa.binary()))
        vocab_ids = pc.index_in(pre_tokens, self.tokens).fill_null(-1).to_numpy()
        merged = _LinkedTokenLists(
            self, *arrays.flatten_bytes(pre_tokens.filter(vocab_ids < 0))
        ).merge_all()
        ids = pa.concat_arrays(
            [arrays.to_lists(vocab_ids, np.arange(len(vocab_ids) + 1)), merged]
        )
        ids = ids.take(
            np.where(
                vocab_ids < 0,
                len(vocab_ids) + np.cumsum(vocab_ids < 0) - 1,
                np.arange(len(vocab_ids)),
            )[indices]
        )
        return arrays.to_lists(
            ids.flatten(),
            arrays.get_list_offsets(ids)[arrays.get_list_offsets(split_texts)],
        )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text of any length as token ids, without special tokens. Null or empty text gives an empty array."""
    return map_texts(make_broadcast_encoder(vocabulary), "array<int>", text)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Null lists and null ids produce no bytes; out-of-range ids raise an error."""
    limit_arrow_batch_size(SparkSession.active())
    tokens = vocabulary.tokens

    @F.arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return decode_token_ids(tokens, id_lists)

    return decode_batch(ids)


def encode_and_decode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Round-trip text in one pass, returning a struct of token ``ids`` and ``decoded`` bytes."""
    encoder = make_broadcast_encoder(vocabulary)
    tokens = vocabulary.tokens

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return arrays.to_structs(ids=ids, decoded=decode_token_ids(tokens, ids))

    return map_texts(round_trip, "ids array<int>, decoded binary", text)


def make_broadcast_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    """Broadcast the vocabulary and return a function that runs ``vocabulary.encode`` on executors."""
    broadcast_encoder = broadcast(
        WordCache(vocabulary.encode)
        if vocabulary.pattern == SPLIT_PATTERN
        else vocabulary.encode
    )
    return lambda texts: broadcast_encoder.value(texts)


def decode_token_ids(tokens: pa.Array, id_lists: pa.Array) -> pa.Array:
    """Look up and concatenate the token bytes for each list of ids."""
    data, token_offsets = arrays.flatten_bytes(tokens.take(id_lists.flatten()))
    return arrays.to_binaries(data, token_offsets[arrays.get_list_offsets(id_lists)])


class RankQueue:
    """A bucket queue of positions keyed by rank.

    The lowest bitmap marks non-empty buckets, and each higher bitmap marks the non-zero 64-bit words below it.
    """

    def __init__(self, num_ranks: int):
        self._ranks = num_ranks
        self._buckets: dict[int, list[np.ndarray]] = defaultdict(list)
        self._bitmaps = [[0] * (num_ranks // 64 + 1)]
        while len(self._bitmaps[-1]) > 1:
            self._bitmaps.append([0] * (len(self._bitmaps[-1]) // 64 + 1))

    def __bool__(self) -> bool:
        return self._bitmaps[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, ignoring ranks above the maximum."""
        order = np.argsort(ranks)[: np.count_nonzero(ranks < self._ranks)]
        ranks, positions = ranks[order], positions[order]
        run_starts = np.flatnonzero(arrays.mark_run_starts(ranks))
        for index, (start, end) in zip(
            ranks[run_starts].tolist(), pairwise([*run_starts.tolist(), len(ranks)])
        ):
            self._buckets[index].append(positions[start:end])
            for bitmap in self._bitmaps:
                index, bit = divmod(index, 64)
                if bitmap[index] >> bit & 1:
                    break
                bitmap[index] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest non-empty bucket and return its rank and positions, using one find-first-set per bitmap."""
        rank = 0
        for bitmap in reversed(self._bitmaps):
            word = bitmap[rank]
            rank = 64 * rank + (word & -word).bit_length() - 1
        index = rank
        for bitmap in self._bitmaps:
            index, bit = divmod(index, 64)
            bitmap[index] ^= 1 << bit
            if bitmap[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class _LinkedTokenLists:
    """Pre-tokens stored as doubly linked lists of tokens. All lists end in a shared sentinel node that never merges."""

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray):
        self._rank_of = vocabulary.rank_of
        self._nothing = vocabulary.size
        self._bounds = offsets
        sentinel = len(data)
        self._token = np.append(vocabulary.byte_ids[data], self._nothing)
        self._next = np.arange(1, sentinel + 2)
        self._previous = np.arange(-1, sentinel)
        self._next[offsets - 1] = self._previous[offsets] = sentinel
        self._pair = self._rank_of(self._token, self._token[self._next])
        self._queue = RankQueue(vocabulary.size)
        self._queue.push(self._pair, np.arange(sentinel + 1))

    def merge_all(self) -> pa.Array:
        """Apply all possible merges and return the token ids of each pre-token."""
        while self._queue:
            rank, entries = self._queue.pop()
            candidates = np.sort(entries[self._pair[entries] == rank])
            if len(candidates):
                self._merge(rank, candidates[arrays.mark_run_starts(candidates)])
        has_token = self._token != self._nothing
        return arrays.to_lists(
            self._token[has_token].astype(np.int32),
            arrays.lengths_to_offsets(has_token)[self._bounds],
        )

    def _merge(self, rank: int, candidates: np.ndarray) -> None:
        """Merge pairs of the given rank in one vectorised step, equivalent to merging from left to right."""
        positions = self._without_overlaps(candidates)
        removed = self._next[positions]
        left = self._previous[positions]
        right = self._next[removed]
        left_token = self._token[left]
        after_merge = np.flatnonzero(left[1:] == removed[:-1]) + 1
        left[after_merge], left_token[after_merge] = positions[after_merge - 1], rank
        left_rank = self._rank_of(left_token, rank)
        right_rank = self._rank_of(rank, self._token[right])

        preempts = np.minimum(left_rank, right_rank) < rank
        if preempts.any():
            # A new pair with a lower rank takes priority, so defer later merges in the same pre-token.
            self._queue.push(self._pair[candidates], candidates)
            preemptions = np.cumsum(preempts) - preempts
            ready = preemptions == np.maximum.accumulate(
                preemptions
                * arrays.mark_run_starts(
                    np.searchsorted(self._bounds, positions, "right")
                )
            )
            positions = positions[ready]
            removed = removed[ready]
            left = left[ready]
            right = right[ready]
            left_rank = left_rank[ready]
            right_rank = right_rank[ready]

        self._token[positions] = rank
        self._token[removed] = self._pair[removed] = self._nothing
        self._next[positions], self._previous[right] = right, positions
        self._pair[positions] = right_rank
        self._pair[left] = left_rank
        changed = np.concatenate([left, positions])
        self._queue.push(self._pair[changed], changed)

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each chain of overlapping pairs (e.g. ``aaaaa``), starting from the left."""
        overlaps = self._next[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        index = np.arange(len(positions))
        chain_start = np.maximum.accumulate(index * np.append(True, ~overlaps))
        return positions[(index - chain_start) % 2 == 0]
