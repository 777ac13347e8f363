import random
from collections import Counter
from fractions import Fraction

import duckdb
import numpy as np
import pytest

from stayledger.llm import queries
from stayledger.llm.jaccard import JaccardJoin
from stayledger.llm.partenum import PartEnum
from tests.comparison import DEFINITIONS, assert_matches
from tests.llm import plain
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    random_text,
    repetitive_corpus,
)


@pytest.mark.parametrize(
    ("parts", "errors", "spare"), [(3, 1, 1.5), (1, 0, 1), (5, 2, 1)]
)
def test_sets_at_threshold_share_a_signature_after_pruning(parts, errors, spare):
    rng = np.random.default_rng(1)
    scheme = PartEnum(Fraction(4, 5), parts, errors, spare)
    for overlap in [*range(1, 200), 1_000, 20_000]:
        elements = rng.integers(0, 2**64, overlap + overlap // 4, np.uint64)
        num_left_only = rng.choice([0, rng.integers(overlap // 4 + 1)])
        sets = [elements[: overlap + num_left_only], elements[num_left_only:]]
        sizes = np.array([len(members) for members in sets])
        signatures, offsets = scheme.signatures(
            np.concatenate(sets), np.append(0, sizes.cumsum())
        )
        _, inverse, counts = np.unique(
            signatures, return_inverse=True, return_counts=True
        )
        # Other sets can make any signature frequent. Simulate the worst case: the shared signatures are the most frequent.
        is_required = scheme.needed(
            sizes, (counts * 10**6 + rng.permutation(len(counts)))[inverse]
        )
        left, right = (
            set(signatures[side][is_required[side]])
            for side in (slice(offsets[1]), slice(offsets[1], None))
        )
        assert left & right


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus with many near duplicates on both sides of the similarity threshold.

    Also includes a transitive chain, one pair exactly at the threshold and one just below it.
    """
    rng = random.Random(2)
    base_text = random_text(rng, 90)
    unique_words = [f"u{index}" for index in range(400)]
    texts = [
        apply_random_edits(rng, base_text, rng.randrange(1, 4)) for _ in range(120)
    ]
    texts += [
        " ".join(unique_words[start : start + 60])
        for start in rng.sample(range(0, 150, 5), 30)
    ]
    texts += [
        " ".join(unique_words[start:end])
        for start, end in ((220, 274), (220, 264), (300, 354), (300, 343))
    ]
    return repetitive_corpus(seed=2)[:-1] + list(enumerate(texts, 2_000))


@pytest.mark.parametrize("chunk_shingles", [250_000, 2_000])
def test_components_and_pairs_match_brute_force(spark, corpus, chunk_shingles):
    shingle_sets = {
        doc_id: plain.shingle_set(text) for doc_id, text in corpus if doc_id is not None
    }
    similar_pairs = plain.find_similar_pairs(shingle_sets)
    roots = plain.components(shingle_sets, similar_pairs)
    join = JaccardJoin(
        documents(spark, corpus, "component_id"), chunk_shingles=chunk_shingles
    )

    rows = join.classes().collect()
    assert_extra_columns_preserved(rows)
    expected = [
        (doc_id, len(plain.shingle_set(text)), roots.get(doc_id))
        for doc_id, text in corpus
    ]
    assert Counter(
        (row.doc_id, row.n_shingles, row.component_id) for row in rows
    ) == Counter(expected)

    duplicates = {
        duplicate_id: canonical_id
        for (canonical_id, duplicate_id), similarity in sorted(
            similar_pairs.items(), reverse=True
        )
        if similarity == 1
    }
    assert dict(join.copies().collect()) == duplicates
    canonical_pairs = [
        (*pair, similarity)
        for pair, similarity in similar_pairs.items()
        if not duplicates.keys() & pair
    ]
    assert 0.8 in similar_pairs.values() and sorted(join.pairs().collect()) == sorted(
        canonical_pairs
    )


def test_rows_with_same_id_are_treated_as_one_document(spark):
    components_df = JaccardJoin(
        documents(spark, [(1, "a"), (2, "b"), (3, "A"), (3, "b"), (4, ""), (5, "")])
    ).classes()
    assert [row.component_id for row in components_df.orderBy("doc_id").collect()] == [
        1,
        1,
        1,
        1,
        4,
        5,
    ]


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin(documents(spark, [])).classes().collect() == []


def test_near_duplicate_documents_query_matches_reference_sql(spark, sample):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
    expected = connection.sql(DEFINITIONS.statement("near_duplicate_documents"))
    assert_matches(queries.near_duplicate_documents(spark, sample), expected)
