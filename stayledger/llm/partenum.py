"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Sets are grouped into size bands such that similar sets fall in the same or adjacent bands. Each set gets signatures
for its own band and the one below, and within a band the Hamming distance between similar sets is bounded. The domain
is hashed into more *partitions* than those differences can invalidate, and each partition is split into ``parts``.
A partition produces one signature for each way of omitting ``errors`` of its parts, so changing all of them takes
``errors + 1`` differences. Similar sets therefore always share a signature.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations

import numpy as np

from stayledger.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from stayledger.llm.words import mix64

_MAX_SET_SIZE = 1 << 31


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for sets with a Jaccard similarity of at least ``threshold``.

    Partitions are over-provisioned by a factor of ``spare`` so that a set's most frequent signatures can be pruned.
    """

    threshold: Fraction
    parts: int = 3
    errors: int = 1
    spare: float = 1.5

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1 and 0 <= self.errors < self.parts and self.spare >= 1
        ):
            raise ValueError(
                "expected 0 < threshold < 1, 0 <= errors < parts and spare >= 1"
            )

    def signatures(
        self, elements: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures and their per-set offsets for sets of 64-bit hashes. Empty sets have no signatures."""
        bands, partition_counts = self._signings(np.diff(offsets))
        partition_offsets = lengths_to_offsets(partition_counts)
        sizes = np.diff(offsets)
        part_sums = np.zeros(partition_offsets[-1] * self.parts, np.uint64)
        high_bits = (elements >> 34).astype(np.int64)
        for band_slice in (slice(0, None, 2), slice(1, None, 2)):
            part = (
                high_bits * np.repeat(partition_counts[band_slice] * self.parts, sizes)
                >> 30
            )
            np.add.at(
                part_sums,
                np.repeat(partition_offsets[:-1][band_slice] * self.parts, sizes)
                + part,
                elements,
            )

        subsets = combinations(range(self.parts), self.parts - self.errors)
        subset_sums = np.column_stack(
            [
                sum(part_sums[part :: self.parts] for part in subset)
                for subset in subsets
            ]
        )
        salts = concat_ranges(
            bands << 40, partition_counts * subset_sums.shape[1]
        ).astype(np.uint64)
        return (
            mix64(subset_sums.ravel() + mix64(salts)),
            partition_offsets[::2] * subset_sums.shape[1],
        )

    def needed(self, sizes: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        """Return a mask of the signatures to keep, given the number of sets that contain each (prefix filtering).

        Each set keeps enough of its rarest signatures that no similar set can differ in all of them, so two similar
        sets both keep the rarest one they share. This prunes signatures from empty parts and common passages.
        """
        bands, partition_counts = self._signings(sizes)
        n_subsets = math.comb(self.parts, self.errors)
        # d differences invalidate at most this many signatures in a partition; the next one takes another difference.
        max_invalidated = [
            n_subsets - math.comb(self.parts - d, self.errors - d)
            for d in range(self.errors + 1)
        ]
        cutoffs = np.sort(frequencies.reshape(-1, n_subsets), axis=1)[
            :, max_invalidated
        ].ravel()
        cutoff_offsets = lengths_to_offsets(partition_counts * len(max_invalidated))
        cutoffs = (
            np.sort(offsets_to_row_indices(cutoff_offsets) << 32 | cutoffs) & 0xFFFFFFFF
        )

        has_signatures = partition_counts > 0
        max_distances = self._most_differences(
            np.minimum(np.repeat(sizes, 2), self._band_tops[bands])
        )
        max_frequencies = cutoffs[(cutoff_offsets[:-1] + max_distances)[has_signatures]]
        return frequencies <= np.repeat(
            max_frequencies, partition_counts[has_signatures] * n_subsets
        )

    @cached_property
    def _band_tops(self) -> np.ndarray:
        """The maximum set size in each band. Band 0 contains only the empty set."""
        upper_bounds = [0]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(math.floor((upper_bounds[-1] + 1) / self.threshold))
        return np.array(upper_bounds)

    def _signings(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the two bands in which each set gets signatures, and their partition counts."""
        own_bands = np.searchsorted(self._band_tops, sizes)
        bands = np.column_stack([np.maximum(own_bands - 1, 0), own_bands]).ravel()
        partition_counts = np.ceil(
            self.spare
            * (self._most_differences(self._band_tops[bands]) + 1)
            / (self.errors + 1)
        )
        return bands, partition_counts.astype(np.int64) * (bands > 0)

    def _most_differences(self, max_overlap: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between similar sets that share at most ``max_overlap`` elements."""
        return (
            max_overlap
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )
