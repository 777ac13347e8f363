"""An exact edit-distance join that avoids a cross join.

If a word is split into ``k + 1`` segments, any text within ``k`` edits of it contains one segment unchanged, near
its original position (Li et al., "Pass-Join", 2011). Candidate pairs are therefore found by an equi-join on segments,
and the number of join keys per text depends only on ``k``, not on the text length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.operators.joins import lookup_join


def edit_distance_join(
    texts_df: DataFrame,
    text_col: str,
    words_df: DataFrame,
    word_col: str,
    max_distance: int,
) -> DataFrame:
    """Return the distinct text and word pairs within ``max_distance`` edits, with their ``edit_distance``."""
    num_segments = max_distance + 1
    segment_hashes = [
        _segment_hash(word_col, F.length(word_col), segment, num_segments, 0)
        for segment in range(num_segments)
    ]
    index_df = words_df.select(
        word_col, F.explode(F.array(*segment_hashes)).alias("piece_key")
    )

    # At least one unchanged segment has no more edits than segments before it, and likewise after it.
    alignments = [
        F.struct(
            F.lit(length_diff).alias("growth"),
            F.lit(segment).alias("piece"),
            F.lit(shift).alias("shift"),
        )
        for length_diff in range(-max_distance, max_distance + 1)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_distance - segment
    ]
    probe_hash = _segment_hash(
        text_col,
        F.length(text_col) - F.col("growth"),
        F.col("piece"),
        num_segments,
        F.col("shift"),
    )
    probes_df = texts_df.select(text_col, F.inline(F.array(*alignments))).select(
        text_col, probe_hash.alias("piece_key")
    )
    return (
        lookup_join(probes_df, index_df, ["piece_key"], "inner")
        .select(
            text_col,
            word_col,
            F.levenshtein(text_col, word_col, max_distance).alias("edit_distance"),
        )
        .filter(F.col("edit_distance") >= 0)
        .distinct()
    )


def _segment_hash(
    source_col: str,
    word_length: Column,
    segment: Column | int,
    num_segments: int,
    shift: Column | int,
) -> Column:
    """Hash the substring of ``source_col`` at the segment's position in a word of ``word_length``, offset by ``shift``."""
    start, end = (
        F.floor(word_length * boundary / num_segments).cast("int")
        for boundary in (segment, segment + 1)
    )
    return F.xxhash64(
        word_length,
        F.lit(segment),
        F.substring(source_col, start + shift + 1, end - start),
    )
