from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stayledger.llm import arrays, shared_keys
from stayledger.llm.words import WordBatch
from tests.llm.corpora import create_indexed_documents
from tests.support import configured


@pytest.mark.parametrize("buckets", [5, 11, 400])
def test_counts_are_exact_and_batches_are_deterministic_when_retry_reorders_rows(
    spark, monkeypatch, buckets
):
    """Cover direct lookups (5 buckets), a partial last range (11), and relays that only get an acknowledgement (400)."""
    monkeypatch.setattr(shared_keys, "_MOST_ASKED_DIRECTLY", 5)
    monkeypatch.setattr(shared_keys, "_MOST_TASKS", 6)

    def extract_word_keys(batch):
        hashes, bounds = WordBatch(batch["text"]).shingles(1)
        return shared_keys.KeyBatch(
            batch, bounds, hashes, np.repeat(batch["doc_id"], np.diff(bounds))
        )

    def build_output_batch(key_counts):
        doc_ids = key_counts.documents["doc_id"]
        doc_counts, min_doc_ids = (
            arrays.to_lists(values, key_counts.bounds)
            for values in (key_counts.holders, key_counts.lowest)
        )
        return pa.record_batch(
            [doc_ids, pa.repeat(doc_ids[0], len(doc_ids)), doc_counts, min_doc_ids],
            schema=schema,
        )

    int_list_type = pa.list_(pa.int64())
    schema = pa.schema(
        {
            "doc_id": "int64",
            "first_in_batch": "int64",
            "holders": int_list_type,
            "lowest": int_list_type,
        }
    )
    texts = [f"everywhere some{i % 7} own{i} everywhere" for i in range(200)]
    input_dfs = [
        create_indexed_documents(spark, texts)
        .select("doc_id", "text")
        .sortWithinPartitions(F.rand(seed))
        for seed in (1, 2)
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}):
        result_dfs = [
            shared_keys.count_shared_keys(
                df, extract_word_keys, build_output_batch, schema, buckets
            )
            for df in input_dfs
        ]
        first, second = (sorted(df.collect()) for df in result_dfs)
    assert first == second

    doc_ids_by_word = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for word in text.split():
            doc_ids_by_word[word].add(doc_id)
    for row, text in zip(first, texts, strict=True):
        assert row.holders == [len(doc_ids_by_word[word]) for word in text.split()]
        assert row.lowest[:2] == [
            min(doc_ids_by_word[word]) for word in text.split()[:2]
        ]
