import random

import pytest

from stayledger.functions.columns import alias_columns
from stayledger.llm import fingerprints
from stayledger.session import create_local_dataframe
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
)


def compute_sketches(spark, pairs, **options):
    pairs_df = create_local_dataframe(spark, pairs, "a string, b string")
    return pairs_df.select(
        *alias_columns(
            a=fingerprints.build_sketch("a", **options),
            b=fingerprints.build_sketch("b", **options),
        )
    )


@pytest.mark.parametrize(("scale", "tolerance"), [(1, 1e-9), (8, 0.1)])
def test_estimates_containment_and_jaccard_for_unequal_text_lengths(
    spark, scale, tolerance
):
    rng = random.Random(1)
    short_text = random_text(rng, 2_000)
    long_text = random_text(rng, 100_000)
    pairs = [
        (short_text, other)
        for other in (
            f"{long_text} {short_text}",
            f"{short_text[:5_000]} {long_text}",
            long_text,
            apply_random_edits(rng, short_text, 150),
        )
    ]
    metrics = fingerprints.estimate_containment(
        "a", "b"
    ), fingerprints.estimate_jaccard("a", "b")
    estimates_df = compute_sketches(spark, pairs, scale=scale).select(*metrics)
    for estimates, pair in zip(estimates_df.collect(), pairs, strict=True):
        a, b = map(plain.shingle_set, pair)
        assert tuple(estimates) == pytest.approx(
            (len(a & b) / len(a), len(a & b) / len(a | b)), abs=tolerance
        )


def test_sketch_merge_downsampling_and_serialization_round_trip(spark):
    words = random_text(random.Random(2), 4_000).split()
    halves_df = compute_sketches(
        spark, [(" ".join(words[:2_004]), " ".join(words[2_000:]))], scale=2
    )
    merged_sketch = fingerprints.downsample_sketch(
        fingerprints.merge("a", "b"), scale=8
    )
    full_sketch, uppercase_sketch = compute_sketches(
        spark, [(" ".join(words), "\n".join(words).replace("w", "W"))]
    ).first()
    assert (
        halves_df.select(
            fingerprints.deserialize_sketch(
                fingerprints.serialize_sketch(merged_sketch)
            )
        ).first()[0]
        == full_sketch
        == uppercase_sketch
    )
    assert len(full_sketch) == pytest.approx(4_000 / 8, rel=0.15)


def test_edge_case_texts_have_one_hash_per_shingle_and_match_themselves(spark):
    sketches_df = documents(spark, list(enumerate(EDGE_CASE_TEXTS)) * 2).withColumn(
        "row", fingerprints.build_sketch("text", scale=1)
    )
    estimates_df = sketches_df.select(
        "text",
        "row",
        fingerprints.estimate_jaccard("row", "row"),
        fingerprints.estimate_containment("row", "row"),
    )
    for text, hashes, jaccard, containment in estimates_df.collect():
        assert (len(hashes), jaccard, containment) == (
            len(plain.shingle_set(text)),
            1,
            1 if hashes else None,
        )
    assert (
        documents(spark, []).select(fingerprints.build_sketch("text")).collect() == []
    )
