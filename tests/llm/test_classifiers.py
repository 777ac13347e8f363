"""Tests for toxicity scoring and language identification. The insults and languages are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from stayledger.llm import language, queries, toxicity
from stayledger.session import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_extra_columns_preserved,
    documents,
    create_indexed_documents,
    random_language_text,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def sentences(rng, count):
    return [f"{random_language_text(rng, 'ka', 6)}. " for _ in range(count)]


def held_out(predictions_df, source_dir, table_name):
    holdout_pdf = predictions_df.where("held_out").toPandas()
    return holdout_pdf.merge(
        pq.read_table(f"{source_dir}/{table_name}.parquet").to_pandas(), on="doc_id"
    )


class TestToxicity:
    @pytest.fixture(scope="class")
    @classmethod
    def model(cls, spark):
        """Train on a corpus where one sentence in each toxic document contains a variant of the same insult.

        Some labels are deliberately flipped, duplicated, null or unmatched.
        """
        rng, rows = random.Random(1), []
        for doc_id in range(200):
            doc_sentences = sentences(rng, rng.randrange(1, 30))
            if doc_id % 4 == 0:
                doc_sentences.insert(
                    rng.randrange(len(doc_sentences)),
                    f"kati grubnik{rng.choice(['', 's', 'ish'])}!",
                )
            rows.append((doc_id, "".join(doc_sentences)))
        labels = [
            (doc_id, int((doc_id % 4 == 0) != (doc_id in (4, 5))))
            for doc_id in range(200)
        ]
        labels += [(0, 1), (1, None), (None, 1), (900, 1), (999, 1)]
        docs_df = documents(
            spark, [*rows, rows[0], (900, None), (None, "grubnik")], "toxic"
        )
        return toxicity.train(
            docs_df, create_local_dataframe(spark, labels, "doc_id long, toxic int")
        )

    def test_locates_toxic_sentences_using_only_document_labels(self, spark, model):
        rng = random.Random(2)
        long_text = "".join(sentences(rng, 20_000))
        texts = [
            "Kati 🙂 moru.\nMoti GRUBNIKERY ruka? Tika.",
            long_text,
            f"{long_text}grubnik, grubniks",
        ]
        short_toxic, non_toxic, long_toxic = (
            toxicity.score(create_indexed_documents(spark, texts), model)
            .orderBy("doc_id")
            .collect()
        )
        assert non_toxic.toxicity < 0.05 and not non_toxic.offending
        for row, insult in (
            (short_toxic, "Moti GRUBNIKERY ruka?"),
            (long_toxic, " grubnik, grubniks"),
        ):
            assert row.toxicity > 0.7 and [
                row.text[start:end] for start, end, _ in row.offending
            ] == [insult]

    def test_document_score_is_noisy_or_of_sentence_scores(self, spark, model):
        (row,) = toxicity.score(
            documents(spark, [(1, "grub kati. grubnik. moru")]), model, offending_from=0
        ).collect()
        first, second, third = (1 - sentence.score for sentence in row.offending)
        assert row.toxicity == pytest.approx(1 - first * second * third)

    def test_edge_case_texts_score_as_non_toxic(self, spark, model):
        rows = toxicity.score(
            documents(
                spark, [(None, text) for text in EDGE_CASE_TEXTS * 2], "toxicity"
            ),
            model,
        ).collect()
        assert_extra_columns_preserved(rows)
        assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and all(
            0 <= row.toxicity < 0.01 for row in rows
        )
        assert [row.toxicity for row in rows if not row.text] == [0] * 4

    def test_model_trained_on_empty_input_predicts_non_toxic(self, spark):
        empty_df = documents(spark, [])
        model = toxicity.train(
            empty_df, create_local_dataframe(spark, [], "doc_id long, toxic int")
        )
        assert toxicity.score(empty_df, model).collect() == []
        assert (
            toxicity.score(documents(spark, [(1, "grubnik")]), model).first().toxicity
            < 0.01
        )

    def test_holdout_recall_and_precision(self, spark, data_dir):
        holdout_pdf = held_out(
            queries.toxicity_scores(spark, str(data_dir / "sf0.1")),
            data_dir / "sf0.1",
            "labels",
        )
        assert (
            holdout_pdf.predicted[holdout_pdf.toxic == 1].mean() > 0.88
            and holdout_pdf.toxic[holdout_pdf.predicted == 1].mean() > 0.95
        )


class TestLanguage:
    @pytest.fixture(scope="class")
    @classmethod
    def model(cls, spark):
        rng = random.Random(3)
        rows = [
            (1, random_language_text(rng, lang, 300), lang) for lang in [*SYLLABLES] * 3
        ]
        rows += [(2, None, "ka"), (3, "123", "no"), (4, "abc", None)]
        return language.train(documents(spark, rows, schema=LABELLED_SCHEMA))

    def test_identifies_languages_and_their_shares(self, spark, model):
        rng = random.Random(4)
        mixtures = [
            {"ka": 3},
            {"zh": 500},
            {"zh": 70, "ka": 30},
            {"el": 50, "ka": 30, "zh": 20},
        ]
        mixtures.append({"ka": 60_000, "el": 90_000})
        texts = [
            " ".join(
                random_language_text(rng, lang, num_words).upper()
                for lang, num_words in mixture.items()
            )
            for mixture in mixtures
        ]
        rows = (
            language.identify(create_indexed_documents(spark, texts, "language"), model)
            .orderBy("doc_id")
            .collect()
        )
        assert_extra_columns_preserved(rows)
        for row, mixture in zip(rows, mixtures, strict=True):
            expected_shares = {
                lang: num_words / sum(mixture.values())
                for lang, num_words in mixture.items()
            }
            assert dict(row.mixture) == pytest.approx(expected_shares, abs=0.04)
            assert (row.language, row.language_share) == row.mixture[
                0
            ] and row.language == max(mixture, key=mixture.get)

    def test_handles_texts_without_letters_or_in_unknown_script(self, spark, model):
        texts = [None, "", "12 + 3 🙂", "\N{COMBINING ACUTE ACCENT}", "слово другое"]
        rows = (
            language.identify(create_indexed_documents(spark, texts), model)
            .orderBy("doc_id")
            .collect()
        )
        assert [row[-3:] for row in rows] == [("und", 0, [])] * 4 + [
            (rows[-1].language, 0, [("und", 1)])
        ]
        assert rows[-1].language in model.languages == ["el", "ka", "zh"]

    def test_breaks_language_ties_alphabetically(self, spark):
        tied_df = documents(
            spark,
            [(1, "kati moru", "b"), (2, "kati moru", "a")],
            schema=LABELLED_SCHEMA,
        )
        assert [
            row.language
            for row in language.identify(tied_df, language.train(tied_df)).collect()
        ] == ["a", "a"]

    def test_model_trained_on_empty_input_predicts_undetermined(self, spark):
        empty_df = documents(spark, [], schema=LABELLED_SCHEMA)
        model = language.train(empty_df)
        assert language.identify(empty_df, model).collect() == []
        assert (
            language.identify(documents(spark, [(1, "kati")]), model).first().language
            == "und"
        )

    def test_holdout_accuracy(self, spark, data_dir):
        holdout_pdf = held_out(
            queries.language_mixtures(spark, str(data_dir / "sf0.01")),
            data_dir / "sf0.01",
            "documents",
        )
        assert (
            holdout_pdf.lang_pred == holdout_pdf.lang
        ).mean() > 0.99 and holdout_pdf.score.between(0, 1).all()
