"""Pipeline tests using a synthetic corpus with test cases for each stage."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stayledger.llm.queries import TOKENIZER_FILE, vocabulary_file
from stayledger.session import materialize, create_local_dataframe
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    random_language_text,
)
from tests.support import physical_plan

SCHEMA = "doc_id long, text string, lang string, n_chars long"


@pytest.fixture
def source_dir(spark, tmp_path):
    labels = [(doc_id, int(doc_id < 10)) for doc_id in range(30)]
    create_local_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, source_dir):
    rng = random.Random(1)
    texts = {
        doc_id: random_language_text(rng, "ka", 100)
        + (". Grubnik grubniks" if doc_id < 10 else "")
        for doc_id in range(30)
    }
    unique_prefix = random_language_text(rng, "ka", 40) + " kakakaka\n"
    texts |= {30: "Kati grubnik, grubniks.", 31: None, 32: "1 2 3", 33: "слово другое"}
    texts |= {
        34: texts[10],
        35: f"{texts[11]} kati",
        36: unique_prefix + texts[12],
        37: " ".join(texts[13].split()[:20]),
    }
    rows = [
        (doc_id, text, None if doc_id == 33 else "ka", text and len(text))
        for doc_id, text in texts.items()
    ]
    docs_df = documents(
        spark,
        [*rows, rows[14]],
        "toxicity",
        "language",
        "component_id",
        "kept_text",
        schema=SCHEMA,
    )
    expected_dtypes = docs_df.dtypes
    remaining_ids = [*texts, 14]

    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[*range(10), 30], [31, 32, 33], [14, 34, 35], [37]]
    ):
        docs_df = materialize(stage(spark, docs_df, source_dir), "stage")
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        output_rows = docs_df.collect()
        assert docs_df.dtypes == expected_dtypes and sorted(
            row.doc_id for row in output_rows
        ) == sorted(remaining_ids)
        assert_extra_columns_preserved(output_rows)
    expected = {doc_id: texts[doc_id] for doc_id in remaining_ids} | {36: unique_prefix}
    assert {row.doc_id: row.text for row in output_rows} == expected and all(
        row.n_chars == len(row.text) for row in output_rows
    )

    tokenizer = Tokenizer.from_file(str(vocabulary_file(TOKENIZER_FILE)))
    chunks = corpus_pipeline.pack_sequences(spark, docs_df, source_dir).collect()
    assert {
        chunk.doc_id: tokenizer.decode(np.frombuffer(chunk.ids, "<u4")[:-1])
        for chunk in chunks
    } == expected


def test_passage_deduplication_uses_one_python_worker_per_task(
    spark, source_dir, capsys
):
    docs_df = documents(spark, [(1, "kati moru", "ka", 9)], schema=SCHEMA)
    plan = physical_plan(
        corpus_pipeline.cut_repeated_passages(spark, docs_df, source_dir), capsys
    )
    assert plan.count(") ArrowEvalPython") == 1


def test_empty_corpus_returns_no_sequences(spark, source_dir):
    documents(spark, [], schema=SCHEMA).write.parquet(f"{source_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, source_dir).collect() == []
