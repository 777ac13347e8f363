"""FracMinHash sketches: a text's fingerprint is its set of shingle hashes in the lowest ``1 / scale`` of the range.

Whether a shingle is retained depends only on its hash. The sketch of a union is therefore the union of the sketches,
and the sketch of a subset is a subset of the full sketch, so containment can be estimated for texts of very different
sizes. Sketches are comparable only at the same scale and shingle width; ``downsample_sketch`` increases the scale.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from stayledger.llm import arrays
from stayledger.llm.frames import map_texts
from stayledger.llm.words import WordBatch, sort_unique_per_row

_MAX_HASH = 2**63 - 1


def build_sketch(text: Column | str, scale: int = 8, words: int = 5) -> Column:
    """Return the distinct retained shingle hashes of the full text, in ascending order.

    Shingles are n-grams of ``words`` ASCII-lowercased words; a shorter text forms a single shingle. The sketch is empty
    if the text is null or has no words, and often if it has fewer than about ``scale`` shingles.
    """
    if scale < 1:
        raise ValueError("the scale is at least 1")

    def sketch_batch(texts: pa.Array) -> pa.Array:
        hashes, offsets = WordBatch(pc.ascii_lower(texts)).shingles(words)
        hashes = (hashes >> 1).view(np.int64)
        retained = np.flatnonzero(hashes <= _MAX_HASH // scale)
        return arrays.to_lists(
            *sort_unique_per_row(hashes[retained], np.searchsorted(retained, offsets))
        )

    return map_texts(sketch_batch, "array<bigint>", text)


def merge(left: Column | str, right: Column | str) -> Column:
    """Return the sorted union of two sketches."""
    return F.sort_array(F.array_union(left, right))


def downsample_sketch(hashes: Column | str, scale: int) -> Column:
    """Downsample a sketch to a larger ``scale``, which is equivalent to building it at that scale."""
    return F.filter(hashes, lambda value: value <= _MAX_HASH // scale)


def estimate_containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query`` shingles that also occur in ``reference``; null if ``query`` is empty."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity, from 0 to 1. Equal sketches, including two empty ones, score 1."""
    intersection_size = F.size(F.array_intersect(left, right))
    union_size = F.size(F.array_union(left, right))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def serialize_sketch(hashes: Column | str) -> Column:
    """Serialize a sketch as space-separated hexadecimal values."""
    return F.array_join(F.transform(hashes, F.hex), " ")


def deserialize_sketch(text: Column | str) -> Column:
    return F.transform(
        F.array_remove(F.split(text, " "), ""),
        lambda digits: F.conv(digits, 16, 10).cast("bigint"),
    )
