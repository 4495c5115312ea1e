"""Toxicity classifier trained only on confirmed toxic documents and unlabelled text (PU learning).

Moderation confirms toxic texts but rarely clean ones. The risk on clean texts is therefore estimated
as the risk on the whole corpus minus the toxic contribution, weighted by the class prior. The estimate
is clipped at zero (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

The model is a noisy-OR over the distinct words and word stems in a text: the score is ``1 - exp(-z)``,
where ``z`` is the sum of their weights plus a bias. The log loss on a clean text is then ``z`` itself.
The risk on clean texts therefore decomposes into per-word terms, each clipped at zero, and only needs
each word's document frequency from the unlabelled corpus.

Weights are non-negative, so padding a text cannot hide abuse. Case and punctuation are ignored. A null
or empty text gets the minimum score. Training drops rows with a null ``doc_id``, deduplicates by
``doc_id`` and ignores other columns.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, desc, explode, expm1

from spokecast.llm.documents import bounded_sample, deduplicate_by_id, sanitise_text
from spokecast.llm.words import Lists, Words, iter_row_chunks, iter_text_chunks
from spokecast.sources.workspace import materialize_with_metrics

_MIN_DOC_FREQUENCY = 1e-6
_STEM_BYTES = 5
# A word qualifies as a feature if at least this fraction of the texts containing it are estimated to be toxic.
_MIN_PRECISION = 0.25


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Size limits and hyperparameters for training.

    Attributes:
        max_confirmed: Maximum number of confirmed documents to train on; larger sets are sampled using ``seed``.
        max_candidates: Maximum number of words from those documents to count across the corpus, most frequent first.
        max_words: Maximum number of candidates kept as features, most over-represented first.
        sparsity: Pseudocount added to each word's clean document count, divided by its log-likelihood ratio.
        steps: Number of weight updates. Early stopping keeps co-occurring words from displacing each other.
    """

    max_confirmed: int = 5_000
    max_candidates: int = 200_000
    max_words: int = 2_000
    sparsity: float = 6.0
    steps: int = 12
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted noisy-OR model: hashes of the selected words and stems, their weights, and a bias term."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, column: str = "text") -> Column:
        """Return a score from 0 to 1 for each full text; higher means more likely toxic."""

        @arrow_udf("DOUBLE")
        def sum_weights(texts: pa.Array) -> pa.Array:
            chunk_indices = (
                _to_vocabulary_indices(
                    pd.Index(self.words), _hash_words_and_stems(chunk)
                )
                for chunk in iter_text_chunks(texts)
            )
            return pa.array(
                np.concatenate(
                    [
                        indices.totals(self.weights[indices.values])
                        for indices in chunk_indices
                    ]
                )
            )

        return -expm1(-self.bias - sum_weights(sanitise_text(column)))


def fit_toxicity(
    docs: DataFrame,
    confirmed_ids: DataFrame,
    prior: float,
    learning: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model from a corpus, the confirmed toxic ``doc_id`` values, and the corpus's toxic fraction (``prior``).

    If there are no confirmed documents, the model scores every text as the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior is a share within 0..1, not {prior}")
    docs = deduplicate_by_id(docs)
    prior = min(max(prior, _MIN_DOC_FREQUENCY), 1 - _MIN_DOC_FREQUENCY)
    positives, metrics = materialize_with_metrics(
        _sample_confirmed_words(docs, confirmed_ids, learning), examples="count(*)"
    )
    if not metrics["examples"]:
        return ToxicityModel(
            np.zeros(0, np.int64), np.zeros(0), float(-np.log1p(-prior))
        )

    word_counts = (
        positives.select(explode("words").alias("word"))
        .groupBy("word")
        .count()
        .where("count > 1")
    )
    candidates = (
        word_counts.orderBy(desc("count"), "word")
        .limit(learning.max_candidates)
        .toArrow()
    )
    word_hashes = candidates["word"].to_numpy()
    observed = candidates["count"].to_numpy()
    expected = _compute_doc_frequencies(docs, word_hashes) * metrics["examples"]
    # Log-likelihood ratio of each word's count under its observed rate versus the corpus rate.
    log_likelihood_ratio = observed * np.log(observed / expected) - observed + expected
    selected = np.flatnonzero(observed > expected * max(_MIN_PRECISION / prior, 1.01))
    selected = selected[
        np.argsort(-log_likelihood_ratio[selected], kind="stable")[: learning.max_words]
    ]
    vocabulary = pd.Index(word_hashes[selected])

    @arrow_udf("ARRAY<LONG>")
    def to_indices(hash_lists: pa.Array) -> pa.Array:
        return _to_vocabulary_indices(
            vocabulary, Lists.from_arrow(hash_lists)
        ).to_arrow()

    features = (
        positives.withColumn("words", to_indices("words")).toArrow().sort_by("doc_id")
    )
    clean_counts = (
        np.maximum(expected / prior - observed, 0)[selected]
        + learning.sparsity / log_likelihood_ratio[selected]
    )
    weights, bias = _minimise_risk(
        Lists.from_arrow(features["words"].combine_chunks()),
        clean_counts,
        prior,
        learning.steps,
    )
    return ToxicityModel(word_hashes[selected], weights, bias)


def _minimise_risk(
    positives: Lists, clean_counts: np.ndarray, prior: float, n_steps: int
) -> tuple[np.ndarray, float]:
    """Iteratively fit the weights and bias to reduce the loss on toxic examples plus ``clean_counts @ weights``.

    ``clean_counts`` holds each word's clean document count, scaled to a corpus whose only toxic documents
    are ``positives``. The risk is convex, and the multiplicative updates keep all weights non-negative.
    """
    row_indices = positives.owners
    n_features = len(clean_counts)
    total_counts = np.bincount(positives.values, minlength=n_features) + clean_counts
    n_docs = len(positives.sizes) / prior
    weights = np.full(n_features, 0.1)
    bias = prior / 2
    for _ in range(n_steps):
        inverse_scores = -1 / np.expm1(
            -bias - positives.totals(weights[positives.values])
        )
        weights *= (
            np.bincount(positives.values, inverse_scores[row_indices], n_features)
            / total_counts
        )
        bias = max(bias * inverse_scores.sum() / n_docs, _MIN_DOC_FREQUENCY)
    return weights, float(bias)


def _sample_confirmed_words(
    docs: DataFrame, confirmed_ids: DataFrame, learning: ToxicityTrainingConfig
) -> DataFrame:
    """Sample the confirmed documents and return the distinct word and stem hashes of each as ``words``."""

    @arrow_udf("ARRAY<LONG>")
    def hash_distinct_words(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _hash_words_and_stems(chunk).distinct().to_arrow()
                for chunk in iter_text_chunks(texts)
            ]
        )

    matched_ids = docs.select("doc_id").join(
        confirmed_ids.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_ids = broadcast(
        bounded_sample(matched_ids, learning.max_confirmed, learning.seed)
    )
    return docs.join(sampled_ids, "doc_id").select(
        "doc_id", hash_distinct_words(sanitise_text()).alias("words")
    )


def _compute_doc_frequencies(docs: DataFrame, word_hashes: np.ndarray) -> np.ndarray:
    """Return the fraction of documents that contain each word."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(pd.Index(word_hashes))

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last element holds the total document count.
        doc_counts = np.zeros(len(vocabulary.value) + 1, np.int64)
        for chunk in iter_row_chunks(batches):
            np.add.at(
                doc_counts,
                _to_vocabulary_indices(
                    vocabulary.value, _hash_words_and_stems(chunk["text"])
                ).values,
                1,
            )
            doc_counts[-1] += len(chunk)
        yield pa.record_batch(
            {"place": np.flatnonzero(doc_counts), "count": doc_counts[doc_counts > 0]}
        )

    partial_counts = docs.select(sanitise_text()).mapInArrow(
        count_documents, "place LONG, count LONG"
    )
    doc_counts = (
        partial_counts.groupBy("place")
        .sum("count")
        .toArrow()
        .sort_by("place")[1]
        .to_numpy()
    )
    return doc_counts[:-1] / doc_counts[-1]


def _hash_words_and_stems(texts: pa.Array) -> Lists:
    """Return two hashes per word: one for the full word and one for its stem, a prefix shared by inflected forms."""
    words = Words.folded(texts)
    stems = Words(
        words.text, words.starts, np.minimum(words.ends, words.starts + _STEM_BYTES)
    )
    word_hashes = words.hashes()
    is_truncated = stems.ends < words.ends
    return Lists(
        np.column_stack(
            (word_hashes.values, stems.hashes().values + is_truncated)
        ).ravel(),
        2 * word_hashes.bounds,
    )


def _to_vocabulary_indices(vocabulary: pd.Index, word_hashes: Lists) -> Lists:
    """Map each list of word hashes to distinct vocabulary indices, dropping out-of-vocabulary words."""
    indices = vocabulary.get_indexer(word_hashes.values)
    return Lists(indices, word_hashes.bounds).where(indices >= 0).distinct()
