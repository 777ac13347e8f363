"""Batch text feature extraction for the classifiers: lower-cased words, character n-grams, stems and sentences."""

import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa

from stayledger.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    concat_ranges,
    find_true_runs,
)
from stayledger.llm.words import hash_slices, hash_windows, mix64

# Line feed, plus the full stops, question marks and exclamation marks of widely used scripts.
_SENTENCE_TERMINATORS = "\n.!?。！？؟।"


class TermBatch:
    """A tokenised batch of texts. A word is a maximal run of letters and combining marks; a *term* is a distinct word."""

    def __init__(self, texts: pa.Array):
        lines = [f"{text}\n" for text in texts.to_pylist()]
        self.text = "".join(lines)
        self.text_bounds = lengths_to_offsets([len(line) for line in lines])
        self._points = np.frombuffer(self.text.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self._alphabet = np.flatnonzero(np.bincount(self._points))
        codes = self._translated(_encode_letter, np.uint16)

        self._starts, ends = find_true_runs(codes > 0, self.text_bounds)
        self.bounds = np.searchsorted(self._starts, self.text_bounds)
        lengths = ends - self._starts
        self.terms, self.term_hashes = pd.factorize(
            hash_slices(codes.view(np.uint8), 2 * self._starts, 2 * lengths)
        )

        term_to_word = np.empty(len(self.term_hashes), np.intp)
        term_to_word[self.terms] = np.arange(len(self.terms))
        self._framed_lengths = lengths[term_to_word] + 2
        self._framed = codes[
            concat_ranges(self._starts[term_to_word] - 1, self._framed_lengths)
        ].astype(np.uint64)

    def has_letter(self) -> np.ndarray:
        return np.logical_or.reduceat(
            self._translated(str.isalpha, bool), self.text_bounds[:-1]
        )

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and term id of every n-gram. Terms are padded with a boundary character on each side."""
        counts = np.maximum(self._framed_lengths - order + 1, 0)
        hashes = hash_windows(self._framed, order)[
            concat_ranges(lengths_to_offsets(self._framed_lengths)[:-1], counts)
        ]
        return hashes, np.repeat(np.arange(len(counts)), counts)

    def stems(self, min_length: int, max_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and term id of every proper prefix with ``min_length`` to ``max_length`` letters."""
        term_ids = np.arange(len(self.term_hashes))
        offsets = lengths_to_offsets(self._framed_lengths)[:-1]
        hashes = np.zeros(len(term_ids), np.uint64)
        stems = []
        for length in range(1, max_length + 1):
            is_longer = self._framed_lengths[term_ids] > length + 2
            term_ids = term_ids[is_longer]
            hashes = mix64(hashes[is_longer] + self._framed[offsets[term_ids] + length])
            stems.append((hashes, term_ids))
        hashes, term_ids = zip(*stems[min_length - 1 :])
        return np.concatenate(hashes), np.concatenate(term_ids)

    def sentences(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word offsets, and the start and end positions in ``text``, of sentences that contain words."""
        terminators = np.flatnonzero(
            self._translated(_SENTENCE_TERMINATORS.__contains__, bool)
        )
        word_offsets = np.concatenate([[0], np.searchsorted(self._starts, terminators)])
        has_words = mark_run_starts(word_offsets)
        return (
            word_offsets[has_words],
            np.concatenate([[0], terminators[:-1] + 1])[has_words[1:]],
            terminators[has_words[1:]] + 1,
        )

    def _translated(self, map_char, dtype: type) -> np.ndarray:
        lookup_table = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup_table[self._alphabet] = [
            map_char(chr(code_point)) for code_point in self._alphabet
        ]
        return lookup_table[self._points]


def _encode_letter(character: str) -> int:
    """Return a case-insensitive 16-bit code, or 0 for a non-word character."""
    return (
        ord(character.lower()[0]) % 0xFFFF + 1
        if unicodedata.category(character)[0] in "LM"
        else 0
    )
