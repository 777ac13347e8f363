"""Test passage-level and byte-level deduplication against a reference that indexes every window."""

from collections import Counter

import duckdb
import pytest

from stayledger.llm import queries
from stayledger.llm.substring_dedup import remove_repeated_passages
from stayledger.llm.suffix_dedup import remove_repeated_bytes
from tests.comparison import DEFINITIONS, assert_matches
from tests.llm import plain
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    repetitive_corpus,
    read_sample_texts,
)
from tests.support import configured


@pytest.fixture
def tiny_batches(spark):
    """Use small Arrow batches so that duplicates, and the excerpts of a single anchor, span batch boundaries."""
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}):
        yield


@pytest.mark.parametrize(("window", "hot_holders"), [(13, 1_000), (13, 3), (4, 10)])
def test_removes_repeated_passages(spark, tiny_batches, window, hot_holders):
    corpus = repetitive_corpus(seed=hot_holders)
    rows = remove_repeated_passages(
        documents(spark, corpus, "n_words", "removed"), window, hot_holders
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(corpus)
    assert_extra_columns_preserved(rows)
    tokenized_docs = [(row.doc_id, plain.split_words(row.text)) for row in rows]
    for row, (_, words), mask in zip(
        rows, tokenized_docs, plain.mark_duplicate_windows(tokenized_docs, window)
    ):
        assert (row.n_words, row.n_removed, row.removed) == (
            len(words),
            sum(mask),
            plain.find_marked_spans(mask),
        )
        assert list(plain.split_words(row.kept_text)) == plain.drop_marked(words, mask)
        assert any(mask) or row.kept_text == row.text


@pytest.mark.parametrize(
    ("length", "hot_holders", "memory_items"),
    [(50, 1_000, 4_096), (50, 3, 1 << 20), (9, 10, 1 << 20)],
)
def test_removes_repeated_bytes(spark, tiny_batches, length, hot_holders, memory_items):
    corpus = [
        (doc_id, text and text[-length * 400 :])
        for doc_id, text in repetitive_corpus(seed=hot_holders)
    ]
    rows = remove_repeated_bytes(
        documents(spark, corpus, "n_bytes"), length, memory_items, hot_holders
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(corpus)
    assert_extra_columns_preserved(rows)
    encoded_docs = [(row.doc_id, (row.text or "").encode()) for row in rows]
    for row, (_, data), mask in zip(
        rows, encoded_docs, plain.mark_duplicate_windows(encoded_docs, length)
    ):
        assert (row.n_bytes, row.n_removed, row.removed) == (
            len(data),
            sum(mask),
            plain.find_marked_spans(mask),
        )
        assert row.kept_bytes == bytes(plain.drop_marked(data, mask))


def test_kept_text_preserves_whitespace(spark):
    deduped_df = remove_repeated_passages(
        documents(spark, [(1, "b c d"), (2, " a\tb\nc  d e\n\nb c f b c d")]), window=3
    )
    assert deduped_df.filter("doc_id = 2").select("removed", "kept_text").first() == (
        [(1, 4), (8, 11)],
        " a\te\n\nb c f ",
    )


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).collect() == []


def test_repeated_passages_query_matches_reference_sql(spark, sample):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
    assert_matches(
        queries.repeated_passages(spark, sample),
        connection.sql(DEFINITIONS.statement("repeated_passages")),
    )


def test_repeated_bytes_query_hashes_kept_bytes(spark, sample):
    encoded_docs = [
        (doc_id, text.encode()) for doc_id, text in read_sample_texts(sample).items()
    ]
    expected = [
        (
            doc_id,
            len(data),
            sum(mask),
            len(plain.find_marked_spans(mask)),
            plain.sha256(bytes(plain.drop_marked(data, mask))),
        )
        for (doc_id, data), mask in zip(
            encoded_docs, plain.mark_duplicate_windows(encoded_docs, 50)
        )
    ]
    assert sorted(queries.repeated_bytes(spark, sample).collect()) == sorted(expected)
