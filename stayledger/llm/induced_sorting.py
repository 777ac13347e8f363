"""Suffix array and longest common prefix (LCP) construction for one shard, using external-memory induced sorting.

The method follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013).
A suffix is *S-type* if it is smaller than the next suffix in the text, and *L-type* otherwise. An *LMS* (leftmost
S-type) suffix is an S-type suffix that follows an L-type one.

1. Sample short substrings at the LMS positions, and between them where they are far apart, then sort and rank them.
   The ranks form a reduced text of at most two thirds the length. Sorting its suffixes recursively orders the LMS
   suffixes.
2. Seed a priority queue with the LMS suffixes and drain it in ascending order. Each popped suffix pushes its L-type
   predecessor. Suffixes with the same first symbol are popped in FIFO order, which keeps them sorted.
3. Repeat in descending order, seeded with the L-type suffixes, to induce the S-type suffixes.

Each queue entry holds a suffix's first symbol and type, its position, and its LCP in bytes with the previous suffix
in sort order. LCPs are also induced at every level, and are computed from the text only when a suffix has no induced
neighbour. Queue I/O is sequential, and the text of each level is memory-mapped.
"""

from collections.abc import Iterator

import numpy as np

from stayledger.llm.arrays import mark_run_starts, stable_argsort
from stayledger.llm.external_queue import ExternalPriorityQueue, SpillWorkspace
from stayledger.llm.words import sliding_uint64_view

# Batches of sorted suffixes, as (positions, LCP in bytes with the previous suffix).
SuffixBatches = Iterator[tuple[np.ndarray, np.ndarray]]

_LCP_BITS = 15
_UNKNOWN_LCP = (1 << _LCP_BITS) - 1
_INT64_MAX = np.iinfo(np.int64).max

# Maximum number of successive induction steps within one block that bypass the queue.
_GENERATIONS = 32


def iter_suffixes_descending(
    text: np.ndarray, depth: int, workspace: SpillWorkspace
) -> SuffixBatches:
    """Yield all suffixes of a byte array in descending order, with their LCPs capped at ``depth`` bytes."""
    if not 0 < depth < _UNKNOWN_LCP:
        raise ValueError(f"depth must lie between 0 and {_UNKNOWN_LCP}")
    symbols = workspace.array(len(text) + 1, np.int16)
    for block in workspace.blocks(len(text)):
        symbols[block] = text[block].astype(np.int16) + 1
    symbols[-1] = 0
    for positions, lcp in _Level(
        _Text(text, depth, workspace), symbols, 257
    ).descending():
        in_bounds = positions < len(text)
        yield positions[in_bounds], lcp[in_bounds]


class _Text:
    """The original input bytes, shared by all recursion levels for computing LCPs."""

    def __init__(self, data: np.ndarray, depth: int, workspace: SpillWorkspace):
        self.size = len(data)
        self.depth = depth
        self.workspace = workspace
        padded = workspace.array(len(data) + depth + 8, np.uint8)
        padded[: len(data)], padded[len(data) :] = data, 0
        self._numbers = sliding_uint64_view(padded)

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        for offset in range(0, self.depth, 8):
            diff_bits = (
                self._numbers[left[active] + offset]
                ^ self._numbers[right[active] + offset]
            )
            lcp[active] += np.bitwise_count(~diff_bits & diff_bits - np.uint64(1)) >> 3
            active = active[diff_bits == 0]
        return np.minimum(
            lcp, np.minimum(self.size - np.maximum(left, right), self.depth)
        )


class _Level:
    """The text at one recursion level, ending in a unique sentinel. ``byte_offsets`` maps its symbols to the input."""

    def __init__(
        self,
        text: _Text,
        symbols: np.ndarray,
        alphabet_size: int,
        byte_offsets: np.ndarray | None = None,
    ):
        self.text, self.workspace = text, text.workspace
        self.size = len(symbols)
        self.alphabet = alphabet_size
        self._origins = byte_offsets
        self.codes = self._with_directions(symbols)

    def origin(self, positions: np.ndarray) -> np.ndarray:
        return positions if self._origins is None else self._origins[positions]

    def descending(self) -> SuffixBatches:
        descending_pass = _InductionPass(self, descending=True)
        if self.alphabet == self.size and self._origins is not None:
            # Base case: all ranks are unique, so the first symbol determines the order.
            for block in self.workspace.blocks(self.size):
                descending_pass.seed(np.arange(block.start, block.stop), _UNKNOWN_LCP)
            return descending_pass.without_inducing()

        ascending_pass = _InductionPass(self, descending=False)
        ascending_pass.seed(np.array([self.size - 1]), _UNKNOWN_LCP)
        for positions, lcp in self._sorted_valleys():
            ascending_pass.seed(positions, lcp)
        for positions, lcp in ascending_pass.inducing():
            l_indices = np.flatnonzero(self.codes[positions] & 1 == 0)[::-1]
            descending_pass.seed(
                positions[l_indices],
                np.append(lcp, _UNKNOWN_LCP)[l_indices + 1],
                ahead=True,
            )
        return descending_pass.inducing()

    def _with_directions(self, symbols: np.ndarray) -> np.ndarray:
        """Encode suffix types in place: ``2 * symbol`` for L-type and ``2 * symbol + 1`` for S-type."""
        next_code = -2
        for block in reversed(self.workspace.blocks(self.size)):
            deltas = np.diff(symbols[block], append=next_code >> 1)
            run_ends = np.flatnonzero(deltas)
            run_lengths = np.diff(run_ends, prepend=-1, append=len(deltas) - 1)
            symbols[block] = 2 * symbols[block] + np.repeat(
                np.append(deltas[run_ends] > 0, next_code & 1), run_lengths
            )
            next_code = int(symbols[block.start])
        return symbols

    def _is_valley(self, positions: np.ndarray) -> np.ndarray:
        return (self.codes[positions] & 1 > self.codes[positions - 1] & 1) & (
            positions > 0
        )

    def _sorted_valleys(self) -> SuffixBatches:
        samples, reduced = self._reduced()
        for indices, lcp in reduced.descending():
            positions = samples[indices]
            lms = np.flatnonzero(self._is_valley(positions))
            if len(lms):
                yield positions[lms], np.append(
                    _UNKNOWN_LCP, _compute_range_minima(lcp, lms[:-1], lms[1:])
                )

    def _reduced(self) -> tuple[np.ndarray, "_Level"]:
        """Return the sampled positions and the reduced text of their ranks, assigned in descending substring order.

        Each rank represents as many symbols as fit in a key, plus the suffix type of the last one. This determines the
        position of the next sample, so suffixes that start with the same rank are ordered by the ranks that follow.
        """
        bits = (self.alphabet - 1).bit_length()
        width = 62 // bits
        if width < 2:
            raise ValueError(
                "a shard may have at most 2**31 distinct substrings on one level; use more shards"
            )
        samples = self.workspace.array(2 * self.size // 3 + 2, np.int64)
        queue = ExternalPriorityQueue(self.workspace)
        count = last_lms = 0
        for block in self.workspace.blocks(self.size):
            positions = np.arange(block.start, block.stop)
            lms_positions = np.maximum.accumulate(
                np.where(self._is_valley(positions), positions, last_lms)
            )
            sampled, last_lms = (
                np.flatnonzero((positions - lms_positions) % width == 0),
                lms_positions[-1],
            )
            codes = np.append(
                self.codes[block.start : block.stop + width], np.zeros(width, np.int64)
            )
            keys = sum(
                codes[sampled + offset] >> 1 << bits * (width - 1 - offset)
                for offset in range(width)
            )
            queue.push(
                _INT64_MAX - (keys << 1 | codes[sampled + width - 1] & 1),
                count + np.arange(len(sampled)),
            )
            samples[count : count + len(sampled)] = positions[sampled]
            count += len(sampled)

        ranks = self.workspace.array(count, np.int64)
        byte_offsets = self.workspace.array(count, np.int64)
        last_rank = last_key = -1
        for keys, indices in queue.drain():
            ranks[indices] = last_rank + np.cumsum(
                keys != np.append(last_key, keys[:-1])
            )
            last_rank = int(ranks[indices[-1]])
            last_key = keys[-1]
        for block in self.workspace.blocks(count):
            byte_offsets[block] = self.origin(samples[block])
        return samples, _Level(self.text, ranks, last_rank + 1, byte_offsets)


class _InductionPass:
    """A single induced-sorting pass over a level. Induced suffixes have even keys and seeds have odd keys."""

    def __init__(self, level: _Level, descending: bool):
        self._level, self._descending = level, descending
        self._queue = ExternalPriorityQueue(level.workspace)
        self._last_key = -1
        self._last_origin = level.text.size

    def seed(
        self, positions: np.ndarray, lcp: np.ndarray | int, ahead: bool = False
    ) -> None:
        self._queue.push(self._key(positions), positions << _LCP_BITS | lcp, ahead)

    def without_inducing(self) -> SuffixBatches:
        return (self._completed(keys, entries) for keys, entries in self._queue.drain())

    def inducing(self) -> SuffixBatches:
        size = max_size = self._level.workspace.block
        while self._queue:
            keys, entries, limit = self._next_block(size)
            positions, lcp = self._completed(keys, entries)
            self._induce(positions, lcp, limit)
            yield positions, lcp
            size = min(4 * len(keys), max_size)

    def _key(self, positions: np.ndarray) -> np.ndarray:
        codes = self._level.codes[positions].astype(np.int64, copy=False)
        return 2 * self._level.alphabet - 1 - codes if self._descending else codes

    def _induced_key(self, positions: np.ndarray) -> np.ndarray:
        """Return the key of each suffix's predecessor in the text, or ``_INT64_MAX`` if this pass doesn't induce it."""
        keys = self._key(positions - 1)
        return keys | (keys & 1 | (positions == 0)) * _INT64_MAX

    def _next_block(self, size: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the next sorted block as (keys, entries, limit), including the suffixes it induces below ``limit``."""
        keys, entries = self._queue.pop(size)
        limit, positions = keys[-1], entries >> _LCP_BITS
        parents = np.flatnonzero(self._induced_key(positions) < limit)
        if not len(parents):
            return keys, entries, limit

        frontier = positions[parents] - 1
        for _ in range(_GENERATIONS):
            frontier = frontier[self._induced_key(frontier) < limit] - 1
        limit = self._key(frontier).min(initial=limit)
        cutoff = keys.searchsorted(limit, "right")
        self._queue.push(keys[cutoff:], entries[cutoff:], ahead=True)

        # Induced suffixes keep the relative order of their parents. Each iteration resolves one more induction step.
        induced, prev_count = positions[:0], -1
        while len(induced) > prev_count:
            sources = np.concatenate([positions[parents], induced])
            prev_count = len(induced)
            sources = sources[stable_argsort(self._key(sources))]
            induced = sources[self._induced_key(sources) < limit] - 1
        keys = np.concatenate([keys[:cutoff], self._key(induced)])
        order = np.argsort(keys, kind="stable")
        return (
            keys[order],
            np.concatenate([entries[:cutoff], induced << _LCP_BITS | _UNKNOWN_LCP])[
                order
            ],
            limit,
        )

    def _completed(
        self, keys: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Unpack entries into positions and LCPs, computing the LCP from the text if unknown or at a key boundary."""
        positions = entries >> _LCP_BITS
        lcp = (entries & _UNKNOWN_LCP).astype(np.int16)
        unknown = np.flatnonzero(
            (lcp == _UNKNOWN_LCP) | (keys != np.append(self._last_key, keys[:-1]))
        )
        byte_offsets = np.append(self._last_origin, self._level.origin(positions))
        lcp[unknown] = self._level.text.common_prefix(
            byte_offsets[unknown], byte_offsets[unknown + 1]
        )
        self._last_key, self._last_origin = keys[-1], byte_offsets[-1]
        return positions, lcp

    def _induce(self, positions: np.ndarray, lcp: np.ndarray, limit: int) -> None:
        """Enqueue induced suffixes. Within a key, LCP = the symbol's byte length + the minimum LCP between parents."""
        keys = self._induced_key(positions)
        parents = np.flatnonzero((keys >= limit) & (keys != _INT64_MAX))
        parents = parents[stable_argsort(keys[parents])]
        keys = keys[parents]
        induced = positions[parents] - 1
        ties = np.flatnonzero(~mark_run_starts(keys))
        symbol_bytes = self._level.origin(induced[ties] + 1) - self._level.origin(
            induced[ties]
        )
        induced_lcp = np.full(len(induced), _UNKNOWN_LCP)
        induced_lcp[ties] = symbol_bytes + _compute_range_minima(
            lcp, parents[ties - 1], parents[ties]
        )
        induced_lcp[ties] = np.minimum(induced_lcp[ties], self._level.text.depth)
        self._queue.push(keys, induced << _LCP_BITS | induced_lcp)


def _compute_range_minima(
    values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values`` over each index range ``(left, right]``, using a sparse table."""
    powers = np.frexp(right - left)[1] - 1
    table = np.empty((powers.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for power in range(1, len(table)):
        half = 1 << power - 1
        np.minimum(
            table[power - 1, :-half], table[power - 1, half:], out=table[power, :-half]
        )
    return np.minimum(table[powers, left + 1], table[powers, right + 1 - (1 << powers)])
