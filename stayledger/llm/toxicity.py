"""Toxicity classification using multiple-instance learning.

Labels are per document, but toxicity occurs in individual sentences. Each sentence is scored by a logistic function
of its words and their stems, and a document is toxic if any of its sentences is:

    score(document) = 1 - product(1 - score(sentence))

Fitting this noisy-OR model to the document labels yields sentence scores that identify the offending sentences.
Weights are non-negative, so benign words cannot offset toxic ones. The prior is split across a document's sentences;
otherwise the noisy-OR would classify any sufficiently long document as toxic.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm import arrays
from stayledger.llm.frames import (
    limit_arrow_batch_size,
    broadcast,
    map_texts,
    get_shuffle_partitions,
    materialize,
    sanitize_text,
    with_struct_fields,
)
from stayledger.llm.letters import TermBatch
from stayledger.llm.words import sort_unique_per_row

_SHORTEST_STEM, _LONGEST_STEM = 2, 12
_TEXT_BATCH_BYTES = 1 << 19

# Feature selection thresholds: minimum lift (toxic vs. non-toxic documents) and minimum log-likelihood ratio.
_LEAST_LIFT, _LEAST_EVIDENCE = 4, 5

# Log-odds of a sentence with no selected features in a one-word text. Training starts higher to avoid vanishing gradients.
_PRIOR, _FIRST_PRIOR = -8.0, 1.0

# Fraction of toxic labels not explained by any sentence. Prevents overfitting to mislabelled documents.
_NOISY_OR_LEAK = 0.002

_STEPS, _STEP_SIZE, _PENALTY = 500, 0.4, 0.1

_FILTER_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of the selected features (``cues``) in ascending order, and their weights."""

    cues: np.ndarray
    weights: np.ndarray

    def sightings(
        self, term_batch: TermBatch, sentence_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence ID and feature ID of each occurrence of a selected feature, ordered by sentence."""
        hashes, term_ids = _extract_features(term_batch)
        candidates = np.flatnonzero(self._filter[hashes >> 64 - _FILTER_BITS])
        feature_ids = np.searchsorted(self.cues, hashes[candidates], "right") - 1
        is_match = self.cues[feature_ids] == hashes[candidates]
        word_idx, feature_ids = _expand_terms_to_words(
            term_batch, term_ids[candidates][is_match], feature_ids[is_match]
        )
        return np.searchsorted(sentence_offsets, word_idx, "right") - 1, feature_ids

    def score(self, texts: pa.Array, offending_from: float) -> pa.Array:
        term_batch = TermBatch(texts)
        sentence_offsets, starts, ends = term_batch.sentences()
        sentence_ids, feature_ids = self.sightings(term_batch, sentence_offsets)
        rows = np.searchsorted(term_batch.text_bounds, starts, "right") - 1
        hazards = _compute_hazards(
            np.bincount(sentence_ids, self.weights[feature_ids], len(starts)),
            np.diff(term_batch.bounds)[rows],
        )

        scores = -np.expm1(-hazards)
        toxic_idx = np.flatnonzero(scores >= offending_from)
        offsets = term_batch.text_bounds[rows[toxic_idx]]
        lengths = np.diff(term_batch.text_bounds)[rows[toxic_idx]] - 1
        toxic_spans = arrays.to_structs(
            start=starts[toxic_idx] - offsets,
            end=np.minimum(ends[toxic_idx] - offsets, lengths),
            score=scores[toxic_idx],
        )
        return arrays.to_structs(
            toxicity=-np.expm1(-np.bincount(rows, hazards, len(texts))) + 0.0,
            offending=arrays.to_lists(
                toxic_spans, np.searchsorted(rows[toxic_idx], np.arange(len(texts) + 1))
            ),
        )

    @cached_property
    def _filter(self) -> np.ndarray:
        """Lookup table of the selected features' hash prefixes, used to skip the binary search for most features."""
        return np.isin(
            np.arange(1 << _FILTER_BITS, dtype=np.uint64),
            self.cues >> 64 - _FILTER_BITS,
        )


def train(
    documents: DataFrame, labels: DataFrame, rows_per_label: int = 3_000
) -> ToxicityModel:
    """Train a model on ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic as 0 or 1).

    Up to ``rows_per_label`` documents per class are sampled by doc_id hash. Feature selection and extraction run in
    Spark, and the weights are fitted locally on the submitting machine. Null labels and IDs are ignored, identical
    texts are deduplicated, and conflicting labels resolve to toxic. If either class is missing, the model has no
    features and classifies nothing as toxic.
    """
    examples = materialize(
        _build_training_examples(documents, labels, rows_per_label), "examples"
    )
    features = _select_toxic_features(examples)
    untrained_model = broadcast(ToxicityModel(features, np.zeros(len(features))))

    def featurize(texts: pa.Array) -> pa.Array:
        term_batch = TermBatch(texts)
        sentence_offsets, starts, _ = term_batch.sentences()
        sentence_ids, feature_ids = untrained_model.value.sightings(
            term_batch, sentence_offsets
        )
        offsets = np.searchsorted(starts[sentence_ids], term_batch.text_bounds)
        matches = arrays.to_lists(
            arrays.to_structs(
                opens_sentence=arrays.mark_run_starts(sentence_ids), cue=feature_ids
            ),
            offsets,
        )
        return arrays.to_structs(words=np.diff(term_batch.bounds), sightings=matches)

    result_schema = (
        "words long, sightings array<struct<opens_sentence boolean, cue int>>"
    )
    bag_col = map_texts(featurize, result_schema, "text", _TEXT_BATCH_BYTES)
    bags = (
        with_struct_fields(examples, bag_col)
        .withColumn("order", F.xxhash64("text"))
        .drop("text")
        .toArrow()
    )
    weights = _fit_weights(bags.sort_by("order"), len(features))
    return ToxicityModel(features[weights > 0], weights[weights > 0])


def score(
    documents: DataFrame, model: ToxicityModel, offending_from: float = 0.5
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and a list of ``offending`` sentences to every row of ``documents``.

    Sentences scoring at least ``offending_from`` are listed as (start, end, score), using zero-based code point
    offsets with an exclusive end. Text that is null or has no words scores 0.
    """
    broadcast_model = broadcast(model)
    result_schema = (
        "toxicity double, offending array<struct<start long, end long, score double>>"
    )
    scores = map_texts(
        lambda texts: broadcast_model.value.score(texts, offending_from),
        result_schema,
        "text",
        _TEXT_BATCH_BYTES,
    )
    return with_struct_fields(documents, scores)


def _compute_hazards(
    weight_sums: np.ndarray, doc_word_counts: np.ndarray, prior: float = _PRIOR
) -> np.ndarray:
    """Compute ``-log(1 - score)`` for each sentence. These values are additive under the noisy-OR."""
    return np.logaddexp(0, prior - np.log(doc_word_counts) + weight_sums)


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, rows_per_label: int
) -> DataFrame:
    labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    labels = labels.join(documents.select("doc_id"), "doc_id", "semi")
    nontoxic_sample, toxic_sample = (
        labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows_per_label)
        for label in (0, 1)
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(nontoxic_sample.union(toxic_sample)), "doc_id"
    )
    texts = texts.withColumn("text", sanitize_text("text")).repartition(
        get_shuffle_partitions(texts), "text"
    )
    return texts.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _extract_features(term_batch: TermBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and term ID of every feature (whole terms and their stems)."""
    hashes, term_ids = term_batch.stems(_SHORTEST_STEM, _LONGEST_STEM)
    return np.concatenate([term_batch.term_hashes, hashes]), np.concatenate(
        [np.arange(len(term_batch.term_hashes)), term_ids]
    )


def _expand_terms_to_words(
    term_batch: TermBatch, term_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Join per-term values to each occurrence of the term, returning word indices and values in word order."""
    counts_per_term = np.bincount(term_ids, minlength=len(term_batch.term_hashes))
    counts_per_word = counts_per_term[term_batch.terms]
    value_idx = arrays.concat_ranges(
        arrays.lengths_to_offsets(counts_per_term)[term_batch.terms], counts_per_word
    )
    return (
        np.repeat(np.arange(len(counts_per_word)), counts_per_word),
        values[arrays.stable_argsort(term_ids)][value_idx],
    )


def _select_toxic_features(examples: DataFrame) -> np.ndarray:
    """Return the sorted hashes of features that are significantly overrepresented in toxic documents."""
    totals = dict(examples.groupBy("toxic").count().collect())
    if len(totals) < 2:
        return np.zeros(0, np.uint64)
    limit_arrow_batch_size(examples.sparkSession)
    counts = (
        examples.mapInArrow(_count_features, "feature long, toxic long, harmless long")
        .groupBy("feature")
        .sum()
    )
    toxic_count = F.col("sum(toxic)")
    nontoxic_count = F.col("sum(harmless)")
    toxic_rate = totals[1] / (totals[0] + totals[1])

    def compute_llr_term(count: Column, class_rate: float) -> Column:
        return F.when(
            count > 0,
            count * F.log(count / (toxic_count + nontoxic_count) / class_rate),
        ).otherwise(0)

    has_min_lift = toxic_count / totals[1] >= _LEAST_LIFT * nontoxic_count / totals[0]
    is_significant = (
        compute_llr_term(toxic_count, toxic_rate)
        + compute_llr_term(nontoxic_count, 1 - toxic_rate)
        >= _LEAST_EVIDENCE
    )
    return np.sort(
        counts.filter(has_min_lift & is_significant)
        .select("feature")
        .toArrow()["feature"]
        .to_numpy()
        .view(np.uint64)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and non-toxic documents that contain each feature, per batch."""
    for batch in arrays.split_batches(batches, _TEXT_BATCH_BYTES):
        term_batch = TermBatch(batch["text"])
        hashes, term_ids = _extract_features(term_batch)
        word_idx, hashes = _expand_terms_to_words(term_batch, term_ids, hashes)
        hashes, offsets = sort_unique_per_row(
            hashes, np.searchsorted(word_idx, term_batch.bounds)
        )
        features, feature_ids = arrays.distinct(pa.array(hashes.view(np.int64)))
        counts = np.bincount(
            2 * feature_ids + np.repeat(batch["toxic"], np.diff(offsets)),
            minlength=2 * len(features),
        )
        yield pa.record_batch(
            {"feature": features, "toxic": counts[1::2], "harmless": counts[::2]}
        )


def _fit_weights(bags: pa.Table, num_features: int) -> np.ndarray:
    """Fit L1-regularized maximum-likelihood weights using projected Adam, with a learning rate that decays to zero.

    The minority class is upweighted. Sentences with no selected features barely affect a document's score and are skipped.
    """
    matches = bags["sightings"].combine_chunks()
    is_toxic = bags["toxic"].to_numpy() == 1
    is_new_sentence, feature_ids = (
        field.to_numpy(zero_copy_only=False) for field in matches.flatten().flatten()
    )
    feature_ids = feature_ids.astype(np.intp)
    sentence_ids = np.cumsum(is_new_sentence) - 1
    sentence_to_bag = arrays.offsets_to_row_indices(arrays.get_list_offsets(matches))[
        is_new_sentence
    ]
    doc_word_counts = bags["words"].to_numpy()[sentence_to_bag]
    nontoxic_weight = np.sqrt(is_toxic.sum() / max((~is_toxic).sum(), 1))

    weights, first_moment, second_moment = np.zeros((3, num_features))
    for step in range(1, _STEPS + 1):
        prior = np.interp(step, [0, _STEPS / 2], [_FIRST_PRIOR, _PRIOR])
        hazards = _compute_hazards(
            np.bincount(sentence_ids, weights[feature_ids]), doc_word_counts, prior
        )
        bag_hazards = _NOISY_OR_LEAK + np.bincount(sentence_to_bag, hazards, len(bags))
        bag_gradients = np.where(
            is_toxic, np.exp(-bag_hazards) / np.expm1(-bag_hazards), nontoxic_weight
        )
        sentence_gradients = bag_gradients[sentence_to_bag] * -np.expm1(-hazards)
        gradient = (
            np.bincount(feature_ids, sentence_gradients[sentence_ids], num_features)
            + _PENALTY
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += (gradient**2 - second_moment) / min(step, 20)
        weights = np.maximum(
            weights
            - _STEP_SIZE
            * (1 - step / _STEPS)
            * first_moment
            / np.sqrt(second_moment + 1e-12),
            0,
        )
    return weights
