"""A quality classifier: a support vector machine on naive Bayes features (Wang and Manning, ACL 2012).

Each text is represented as a set of hashed unigrams and bigrams. Every binary feature is scaled by its
log-count ratio between high- and low-quality texts, and a linear model with hinge loss is
fitted to those vectors by dual coordinate descent (Hsieh et al., ICML 2008).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from stagedoor.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    mix64,
    numbers,
    owners,
    concat_ranges,
    segment_sums,
)
from stagedoor.llm.labelled import (
    WORD_BYTES,
    PUNCTUATION_BYTES,
    SampleBounds,
    hash_terms,
    sample_labelled_texts,
    sigmoid,
    score_text,
)
from stagedoor.llm.texts import map_text_slices

FEATURE_BITS = 20
TRAINING_BOUNDS = SampleBounds(rows=10_000, text_bytes=16 << 20)

_REPEAT_STEPS = 32
_MAX_PASSES, _TOLERANCE = 50, 0.05
# Chosen so that a text on the positive margin scores 0.95.
_STEEPNESS = 3.0


@dataclass(frozen=True)
class QualityModel:
    """An NBSVM model: a log-count ratio and a weight for each of the ``2 ** FEATURE_BITS`` features, plus a bias."""

    log_count_ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        bounds: SampleBounds = TRAINING_BOUNDS,
        cost: float = 10.0,
    ) -> QualityModel:
        """Train on a bounded sample (see ``sample_labelled_texts``). ``cost`` trades off hinge loss against the margin.

        With no labelled texts, every score is 0.5. With only one class, the model always predicts that class.
        """
        features = arrow_udf(_build_feature_lists, "array<int>")("text").alias(
            "features"
        )
        sample = sample_labelled_texts(docs, labels, label_column, bounds).select(
            "content", "label", features
        )
        model = cls._fit_features(sample.toArrow(), cost)
        # The pools would otherwise retain the sample's memory until the application exits, leaving less for later jobs.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return model

    @classmethod
    def _fit_features(cls, sample: pa.Table, cost: float) -> QualityModel:
        order = np.argsort(numbers(sample["content"]), kind="stable")
        labels = numbers(sample["label"])[order]
        counts = np.ones((2, 1 << FEATURE_BITS))
        if len(set(labels)) < 2:
            return cls(
                *np.zeros_like(counts, np.float32),
                float(np.sign(np.sum(2 * labels - 1))),
            )

        unsorted_rows = [features.values.to_numpy() for features in sample["features"]]
        rows = [unsorted_rows[index] for index in order]
        for features, label in zip(rows, labels):
            counts[label, features] += 1
        # Features unseen in training carry no signal, regardless of class imbalance.
        seen = counts.sum(axis=0) > 2
        likelihoods = counts / counts[:, seen].sum(axis=1, keepdims=True)
        ratios = np.where(seen, np.log(likelihoods[1] / likelihoods[0]), 0).astype(
            np.float32
        )

        vectors = [
            (features, ratios[features] / (np.linalg.norm(ratios[features]) or 1))
            for features in rows
        ]
        weights, bias = fit_hinge_loss(vectors, 2 * labels - 1, len(ratios), cost)
        return cls(ratios, weights.astype(np.float32), bias)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column between 0 and 1, where 0.5 or above indicates high quality.

        The score depends only on the row's full ``text``, and a null text is scored as empty. Each
        text must fit in a single task. Empty input returns no rows.
        """
        return docs.withColumn("score", score_text(docs.sparkSession, self._scores))

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Return the rows classified as high quality, unchanged."""
        return docs.filter(score_text(docs.sparkSession, self._scores) >= 0.5)

    def _scores(self, texts: pa.Array) -> np.ndarray:
        features, offsets = _extract_binary_features(texts)
        values = self.log_count_ratios[features].astype(np.float64)
        norms = np.sqrt(segment_sums(values**2, offsets))
        margins = (
            segment_sums(values * self.weights[features], offsets)
            / np.where(norms > 0, norms, 1)
            + self.bias
        )
        return sigmoid(_STEEPNESS * margins)


def fit_hinge_loss(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    signed_labels: np.ndarray,
    dimensions: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the total hinge loss.

    Vectors are sparse (indices, values) pairs. Each step optimises one example's dual variable
    within [0, ``cost``] and updates the weights to match.
    """
    weights = np.zeros(dimensions)
    bias = 0.0
    duals = np.zeros(len(vectors))
    hessian_diagonal = [float(values @ values) + 1 for _, values in vectors]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_PASSES):
        max_violation = 0.0
        for row in rng.permutation(len(vectors)).tolist():
            features, values = vectors[row]
            gradient = signed_labels[row] * (weights[features] @ values + bias) - 1
            new_dual = min(max(duals[row] - gradient / hessian_diagonal[row], 0), cost)
            if step := (new_dual - duals[row]) * signed_labels[row]:
                weights[features] += step * values
                duals[row], bias, max_violation = (
                    new_dual,
                    bias + step,
                    max(max_violation, abs(gradient)),
                )
        if max_violation < _TOLERANCE:
            break
    return weights, float(bias)


def _build_feature_lists(texts: pa.Array) -> pa.Array:
    def extract_features(text_slice: pa.Array) -> pa.Array:
        features, offsets = _extract_binary_features(text_slice)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), features)

    return map_text_slices(texts, extract_features)


def _extract_binary_features(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct features and the per-text offsets. Case, punctuation and newlines are significant."""
    term_hashes, offsets = hash_terms(texts, WORD_BYTES, PUNCTUATION_BYTES, b"\n")
    text_indices = owners(np.diff(offsets))
    same_text = text_indices[1:] == text_indices[:-1]
    bigram_keys = _distinct_text_features(
        text_indices[1:][same_text],
        mix64(term_hashes[:-1] * GOLDEN_RATIO_64 + term_hashes[1:])[same_text],
    )

    # Binary features cannot capture repetition, so add a thermometer encoding of the fraction of repeated bigrams.
    total, distinct = (
        np.bincount(indices, minlength=len(texts))
        for indices in (text_indices[1:][same_text], bigram_keys >> FEATURE_BITS)
    )
    repeat_steps = _REPEAT_STEPS * (total - distinct) // np.maximum(total, 1)
    repeat_keys = _distinct_text_features(
        owners(repeat_steps), mix64(concat_ranges(1, repeat_steps).view(np.uint64))
    )

    keys = np.sort(
        np.concatenate(
            [
                _distinct_text_features(text_indices, term_hashes),
                bigram_keys,
                repeat_keys,
            ]
        ),
        kind="stable",
    )
    keys = keys[run_start_mask(keys)]
    feature_offsets = np.searchsorted(keys, np.arange(len(offsets)) << FEATURE_BITS)
    return (keys & (1 << FEATURE_BITS) - 1).astype(np.int32), feature_offsets


def _distinct_text_features(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack (text index, feature) pairs into sorted, deduplicated integer keys."""
    keys = np.sort(
        text_indices << FEATURE_BITS | (hashes >> 64 - FEATURE_BITS).view(np.int64)
    )
    return keys[run_start_mask(keys)]
