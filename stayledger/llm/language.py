"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, 2014).

Each language is modelled as a character n-gram distribution, which assigns a likelihood to every word. Each text is
modelled as a mixture of languages, with proportions estimated by expectation-maximisation (EM). Languages are then
selected greedily, in descending order of proportion, while the log-likelihood gain exceeds a penalty.

An additional background component with a uniform n-gram distribution absorbs words that match no trained language.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.llm import arrays
from stayledger.llm.frames import (
    limit_arrow_batch_size,
    broadcast,
    map_texts,
    sanitize_text,
    with_struct_fields,
)
from stayledger.llm.letters import TermBatch

UNDETERMINED = "und"

_NGRAM_ORDERS = (1, 2, 3, 4)

# N-grams are hashed into a fixed number of slots. Together with MAX_LANGUAGES, this caps the broadcast model at 256 MB.
_SLOT_BITS = 17
_SLOTS = 1 << _SLOT_BITS
MAX_LANGUAGES = 512

# Fraction of each language's probability mass spread uniformly over all n-grams, including unseen ones.
_SMOOTHING = 0.01

_EM_ITERATIONS = 6
_TEXT_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities per hash slot, with one row per language and a final row for the background component."""

    languages: list[str]
    log_probabilities: np.ndarray

    def identify(self, texts: pa.Array, penalty: float) -> pa.Array:
        term_batch = TermBatch(texts)
        labels = pa.array([*self.languages, UNDETERMINED])
        is_scorable = term_batch.has_letter() & bool(self.languages)
        predictions = np.full(len(texts), len(self.languages))
        shares = np.zeros((len(texts), len(labels)))
        if is_scorable.any():
            word_counts = np.diff(term_batch.bounds)
            likelihoods = self._likelihoods(term_batch).take(
                term_batch.terms[np.repeat(is_scorable, word_counts)], axis=1
            )
            full_mixture, selected = _select_components(
                likelihoods, word_counts[is_scorable], penalty
            )
            shares[is_scorable] = selected.T / selected.T.sum(
                axis=1, keepdims=True, dtype=np.float64
            )
            predictions[is_scorable] = np.where(
                selected[:-1].any(axis=0), selected[:-1], full_mixture[:-1]
            ).argmax(axis=0)

        rows, components = np.nonzero(shares)
        order = np.lexsort([-shares[rows, components], rows])
        mixture = arrays.to_structs(
            language=labels.take(components[order]),
            share=shares[rows, components][order],
        )
        return arrays.to_structs(
            language=labels.take(predictions),
            language_share=shares[np.arange(len(texts)), predictions],
            mixture=arrays.to_lists(
                mixture, np.searchsorted(rows, np.arange(len(texts) + 1))
            ),
        )

    def _likelihoods(self, term_batch: TermBatch) -> np.ndarray:
        """Return each term's likelihood per component, averaged over n-gram orders and scaled by the term's maximum."""
        slots, term_ids = _hash_ngrams(term_batch)
        log_probs = np.array(
            [np.bincount(term_ids, row[slots]) for row in self.log_probabilities]
        ) / len(_NGRAM_ORDERS)
        return np.exp(
            np.maximum(log_probs - log_probs.max(axis=0), -20), dtype=np.float32
        )


def train(documents: DataFrame) -> LanguageModel:
    """Train a model from per-language n-gram counts in ``documents`` (text, lang), ignoring rows missing either."""
    labelled_df = documents.filter(F.col("lang") != UNDETERMINED).select(
        sanitize_text("text").alias("text"), "lang"
    )
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"a model can tell at most {MAX_LANGUAGES} languages apart")
    limit_arrow_batch_size(documents.sparkSession)
    counts = labelled_df.mapInArrow(_count_ngrams, "lang string, slot long, count long")
    counts = (
        counts.groupBy("lang", "slot")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("lang")
    )

    languages, rows = arrays.distinct(counts["lang"].combine_chunks())
    frequencies = counts["count"].to_numpy()
    probabilities = np.full(
        (len(languages) + 1, _SLOTS), _SMOOTHING / _SLOTS, np.float32
    )
    probabilities[rows, counts["slot"].to_numpy()] += (
        (1 - _SMOOTHING) * frequencies / np.bincount(rows, frequencies)[rows]
    )
    probabilities[-1] = 1 / _SLOTS
    return LanguageModel(languages.to_pylist(), np.log(probabilities))


def identify(
    documents: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Add language columns to every row of ``documents``, based on its full text:

    - ``mixture``: detected languages and their word shares, in descending order; ``und`` marks unknown languages;
    - ``language`` and ``language_share``: the trained language with the largest share, and that share (0 to 1).

    Each additional language must improve the log-likelihood by ``penalty`` times the log of the word count. Ties are
    broken alphabetically. If the text is null or has no letters, or the model has no languages, the language is
    ``und``, its share is 0 and the mixture is empty.
    """
    broadcast_model = broadcast(model)
    schema = "language string, language_share double, mixture array<struct<language string, share double>>"
    batch_bytes = _TEXT_BATCH_BYTES // (1 + len(model.languages) // 64)
    prediction = map_texts(
        lambda texts: broadcast_model.value.identify(texts, penalty),
        schema,
        "text",
        batch_bytes,
    )
    return with_struct_fields(documents, prediction)


def _hash_ngrams(term_batch: TermBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slot and term id for every n-gram of every term."""
    hashes, term_ids = zip(*map(term_batch.ngrams, _NGRAM_ORDERS))
    return (np.concatenate(hashes) >> 64 - _SLOT_BITS).view(np.int64), np.concatenate(
        term_ids
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language = defaultdict(lambda: np.zeros(_SLOTS))
    for batch in batches:
        languages, language_ids = arrays.distinct(batch["lang"])
        for language_id, language in enumerate(languages.to_pylist()):
            texts = batch["text"].filter(language_ids == language_id)
            for text_slice in arrays.slice_by_bytes(texts, _TEXT_BATCH_BYTES):
                term_batch = TermBatch(texts[text_slice])
                slots, term_ids = _hash_ngrams(term_batch)
                counts_by_language[language] += np.bincount(
                    slots, np.bincount(term_batch.terms)[term_ids], _SLOTS
                )
    for language, counts in counts_by_language.items():
        slots = np.flatnonzero(counts)
        frequencies = counts[slots].astype(np.int64)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(slots)),
                "slot": slots,
                "count": frequencies,
            }
        )


def _select_components(
    likelihoods: np.ndarray, word_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mixture proportions before and after penalised forward selection of components."""
    full_mixture, _ = _estimate_proportions(
        likelihoods,
        word_counts,
        np.ones((len(likelihoods), len(word_counts)), bool),
        _EM_ITERATIONS,
    )
    ranks = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)
    selected, loglik = _estimate_proportions(
        likelihoods, word_counts, ranks == 0, rounds=1
    )
    active_rows = np.arange(len(word_counts))
    for n_components in range(2, len(likelihoods) + 1):
        proportions, new_loglik = _estimate_proportions(
            likelihoods,
            word_counts,
            ranks[:, active_rows] < n_components,
            _EM_ITERATIONS,
        )
        improved = new_loglik - loglik > penalty * np.log1p(word_counts)
        if not improved.any():
            break
        likelihoods = likelihoods.compress(np.repeat(improved, word_counts), axis=1)
        active_rows = active_rows[improved]
        word_counts = word_counts[improved]
        loglik = new_loglik[improved]
        selected[:, active_rows] = proportions[:, improved]
    return full_mixture, selected


def _estimate_proportions(
    likelihoods: np.ndarray,
    word_counts: np.ndarray,
    component_mask: np.ndarray,
    rounds: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorised EM over all texts and return the proportions and the log-likelihood before the final update."""
    starts = arrays.lengths_to_offsets(word_counts)[:-1]
    proportions = (component_mask / component_mask.sum(axis=0)).astype(np.float32)
    for _ in range(rounds):
        joint = likelihoods * np.repeat(proportions, word_counts, axis=1)
        marginal = joint.sum(axis=0)
        joint /= marginal
        proportions = (
            np.maximum(
                np.add.reduceat(joint, starts, axis=1) / word_counts.astype(np.float32),
                1e-12,
            )
            * component_mask
        )
    return proportions, np.add.reduceat(np.log(marginal), starts, dtype=np.float64)
