import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from stayledger.llm import queries
from stayledger.llm.embedding_dedup import CosineLSHIndex, link_near_duplicates
from stayledger.operators.joins import ROWS_PER_LANE_SETTING
from tests.llm import plain
from tests.llm.corpora import assert_extra_columns_preserved, documents
from tests.support import configured

SCHEMA = "vec_id long, embedding array<double>, label int"


def test_collision_filter_accepts_pairs_at_threshold_with_few_false_positives():
    rng = np.random.default_rng(1)
    index = CosineLSHIndex()
    planes = np.linalg.qr(rng.standard_normal((1_000, 64, 2)))[0]
    vectors = planes @ [1, 0]
    neighbours = planes @ [0.98, math.sqrt(1 - 0.98**2)]
    is_candidate = index.collisions(vectors, neighbours) >= index.least_collisions
    assert is_candidate.diagonal().mean() > 0.995 and is_candidate.sum() < 1_010
    assert (index.cells(vectors, bits=16) == index.cells(neighbours, bits=16)).any(
        axis=1
    ).mean() > 0.995


@pytest.mark.parametrize("chunk_size", [1_000, 60])
def test_links_match_brute_force_within_recall_tolerance(spark, chunk_size):
    """A third of the vectors form one dense cluster; the rest form groups with cosine similarity near the threshold."""
    rng = np.random.default_rng(2)
    cluster_ids = np.concatenate([np.zeros(200, int), rng.integers(1, 120, 400)])
    vectors = rng.standard_normal((120, 24))[cluster_ids] + 0.13 * rng.standard_normal(
        (600, 24)
    )
    vectors[::7] = vectors[1::7]
    vectors[::11] *= 3
    ids = rng.permutation(600).tolist()
    labels = (rng.random(600) < 0.2).astype(int).tolist()

    embeddings_df = documents(
        spark, list(zip(ids, vectors.tolist(), labels)), "n_links", schema=SCHEMA
    )
    rows = link_near_duplicates(
        embeddings_df, CosineLSHIndex(chunk_size=chunk_size)
    ).collect()
    assert_extra_columns_preserved(rows)
    expected = plain.vector_links(ids, vectors, labels)
    assert len(rows) == 600 and all(
        row.n_links <= expected[row.vec_id][0] for row in rows
    )
    assert sum(row.n_links for row in rows) > 0.995 * sum(
        num_links for num_links, _ in expected.values()
    )
    assert np.mean([row.component_id == expected[row.vec_id][1] for row in rows]) > 0.99


def test_invalid_vectors_stay_unlinked_and_extreme_magnitudes_link_by_direction(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None)]
    singletons = [(vec_id, 0, vec_id) for vec_id, _, _ in rows]
    rows += [
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1e-300], 1),
        (31, [1e-300, 1e-300], 1),
    ]
    rows += [(32, [1.0, 1.0], 2), (33, [1.0, 1.0, 0.0], 1), (None, [1.0, 1.0], 1)]
    linked_df = link_near_duplicates(documents(spark, rows, schema=SCHEMA)).select(
        "vec_id", "n_links", "component_id"
    )
    expected = [
        (None, 0, None),
        *singletons,
        (30, 2, 30),
        (31, 2, 30),
        (31, 2, 30),
        (32, 0, 32),
        (33, 0, 33),
    ]
    assert linked_df.orderBy("vec_id").collect() == expected


def test_counts_each_pair_once_across_buckets_and_salted_partitions(spark):
    vectors = 1 + 0.01 * np.random.default_rng(3).standard_normal((45, 8))
    rows = [
        (vec_id, vector, int(vec_id >= 40))
        for vec_id, vector in enumerate(vectors.tolist())
    ]
    with configured(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", ROWS_PER_LANE_SETTING: "10"},
    ):
        linked_df = link_near_duplicates(
            documents(spark, rows, schema=SCHEMA), CosineLSHIndex(chunk_size=20)
        )
        assert (
            linked_df.orderBy("vec_id").select("n_links", "component_id").collect()
            == [(39, 0)] * 40 + [(4, 40)] * 5
        )


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    """Use adjacent float32 values whose cosine similarities fall a few billionths either side of the threshold."""
    near = 0.125
    far = float(np.nextafter(np.float32(0.125), np.float32(1)))
    index = CosineLSHIndex(threshold=1 / math.hypot(1, (near + far) / 2))
    rows = [
        (0, [1.0, 0.0], 0),
        (1, [1.0, near], 0),
        (2, [1.0, 0.0], 1),
        (3, [1.0, far], 1),
    ]
    linked_df = link_near_duplicates(
        documents(spark, rows, schema=SCHEMA.replace("double", "float")), index
    )
    assert [row.n_links for row in linked_df.orderBy("vec_id").collect()] == [
        1,
        1,
        0,
        0,
    ]


def test_empty_input_returns_no_links(spark):
    assert link_near_duplicates(documents(spark, [], schema=SCHEMA)).collect() == []


def test_near_duplicate_vectors_query_matches_brute_force(spark, sample):
    ids, vectors, labels = (
        pq.read_table(f"{sample}/embeddings.parquet").to_pydict().values()
    )
    reference_links = plain.vector_links(ids, np.array(vectors), labels)
    expected = [
        (vec_id, num_links, root, vec_id == root)
        for vec_id, (num_links, root) in reference_links.items()
    ]
    assert sorted(queries.near_duplicate_vectors(spark, sample).collect()) == sorted(
        expected
    )
