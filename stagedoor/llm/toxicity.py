"""Toxicity scoring with two interpolated Kneser-Ney bigram models: one for toxic texts, one for non-toxic texts.

A text's evidence is its per-word log-likelihood ratio. Independently fitted models would differ
mostly by sampling noise in the rare words each happened to see, so both are estimated from shared
counts. An n-gram's count is split between the classes in the observed ratio only to the extent that
enough documents support it. Otherwise a bigram backs off to its word's ratio, and a word to the
corpus-wide ratio. Kneser-Ney smoothing is then applied to these fractional counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_min,
    array_union,
    broadcast,
    col,
    count,
    greatest,
    lit,
    make_valid_utf8,
    sequence,
    size,
    transform,
    xxhash64,
)

from stagedoor.functions import evaluate_once
from stagedoor.llm.arrays import find, numbers, owners, find_runs, segment_sums
from stagedoor.llm.corpus import split_words
from stagedoor.llm.labelled import (
    WORD_BYTES,
    SampleBounds,
    hash_terms,
    sample_labelled_texts,
    sigmoid,
    score_text,
)
from stagedoor.llm.texts import iter_text_slices
from stagedoor.operators.ordering import with_exclusive_cumsum
from stagedoor.operators.sizing import repartition_for_fanout
from stagedoor.storage.scratch import materialize

TRAINING_BOUNDS = SampleBounds(rows=20_000, text_bytes=6 << 20)
DISCOUNT = 0.75
# Minimum Jaccard similarity of five-word shingles for two texts to count as near-duplicates.
NEAR_DUPLICATE_THRESHOLD = 0.8
# Prior odds that an n-gram indicates toxicity.
DISTINCTIVE_PRIOR_ODDS = 1e-3
# Factor by which language and topic alone can raise the odds that a text containing a given n-gram is toxic.
NON_TOXIC_BIAS = 1.5

# Reserved context ids: the start-of-text token, and the marker for unigram counts.
_START, _ANY = 0, 1
_CALIBRATION_FOLDS = 3
_COUNT_COLUMNS = ("uses", "toxic_uses", "texts", "toxic_texts")


@dataclass(frozen=True)
class ClassLanguageModels:
    """Per-class language models over a shared vocabulary. Column 0 is non-toxic and column 1 is toxic.

    The last row of ``unigrams`` and ``backoffs`` is for unknown words, and that of ``bigrams`` for unseen bigrams.
    """

    words: np.ndarray
    unigrams: np.ndarray
    backoffs: np.ndarray
    pairs: np.ndarray
    bigrams: np.ndarray

    @classmethod
    def fit(cls, sample: DataFrame) -> ClassLanguageModels:
        """Count the unigrams and bigrams in a bounded sample of ``text`` and ``label``, and estimate both models."""
        schema = ", ".join(
            ["context bigint, word bigint", *(f"{name} int" for name in _COUNT_COLUMNS)]
        )
        ngrams = repartition_for_fanout(
            sample.selectExpr("make_valid_utf8(text) AS text", "label")
        ).mapInArrow(_count_ngrams, schema)
        counts = ngrams.groupBy("context", "word").agg(
            *(F.sum(name).cast("int").alias(name) for name in _COUNT_COLUMNS)
        )
        counts = counts.toArrow().sort_by(
            [("context", "ascending"), ("word", "ascending")]
        )
        is_unigram = pc.field("context") == _ANY
        return cls._estimate(counts.filter(is_unigram), counts.filter(~is_unigram))

    @classmethod
    def _estimate(
        cls, unigram_counts: pa.Table, bigram_counts: pa.Table
    ) -> ClassLanguageModels:
        vocab = numbers(unigram_counts["word"])
        context_ids, word_ids = (
            find(vocab, numbers(bigram_counts[name])) for name in ("context", "word")
        )
        is_word = vocab != _START

        def get_toxic_rate(mask: np.ndarray, unit: str) -> float:
            return (numbers(unigram_counts[f"toxic_{unit}"])[mask].sum() + 1) / (
                numbers(unigram_counts[unit])[mask].sum() + 2
            )

        # By chance alone, the toxic rate of an n-gram's texts lies between that of rare n-grams and those in every text.
        base_rate = max(
            get_toxic_rate(is_word, "texts"), get_toxic_rate(~is_word, "texts")
        )
        unigram_rates = _smooth_toxic_rates(
            unigram_counts, base_rate, get_toxic_rate(is_word, "uses")
        )
        bigram_rates = _smooth_toxic_rates(
            bigram_counts, base_rate, unigram_rates[word_ids]
        )

        def sum_by_word(
            ids: np.ndarray, weights: np.ndarray | None = None
        ) -> np.ndarray:
            return np.bincount(ids, weights, len(vocab) + 1)

        base_probs = (sum_by_word(word_ids) + 0.5) * np.append(is_word, True)
        base_probs /= base_probs.sum()
        occurrences = numbers(bigram_counts["uses"])
        class_params = []
        for unigram_weights, bigram_weights in (
            (1 - unigram_rates, 1 - bigram_rates),
            (unigram_rates, bigram_rates),
        ):
            continuations = np.maximum(
                sum_by_word(word_ids, bigram_weights)
                - DISCOUNT * np.append(unigram_weights, 0),
                0,
            )
            continuations /= max(bigram_weights.sum(), 1)
            bigrams = (
                (occurrences - DISCOUNT)
                * bigram_weights
                / sum_by_word(context_ids, occurrences * bigram_weights)[context_ids]
            )
            unigrams = continuations + (1 - continuations.sum()) * base_probs
            class_params.append(
                (unigrams, 1 - sum_by_word(context_ids, bigrams), np.append(bigrams, 0))
            )
        unigrams, backoffs, bigrams = (
            np.stack(columns, axis=1, dtype=np.float32)
            for columns in zip(*class_params)
        )
        return cls(
            vocab, unigrams, backoffs, context_ids * len(vocab) + word_ids, bigrams
        )

    def probabilities(
        self, context_ids: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return P(word | context) under both models. Ids are indices into ``words``, or -1 if unknown."""
        bigram_ids = find(
            self.pairs,
            np.where(
                (context_ids < 0) | (word_ids < 0),
                -1,
                context_ids * len(self.words) + word_ids,
            ),
        )
        return (
            self.bigrams[bigram_ids]
            + self.backoffs[context_ids] * self.unigrams[word_ids]
        )

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean per-word log-likelihood ratio of toxic to non-toxic, or 0 if it has no words."""
        terms, offsets = _extract_terms(texts)
        word_ids = find(self.words, terms)
        probs = self.probabilities(
            _get_bigram_contexts(
                word_ids, offsets, find(self.words, np.array([_START]))[0]
            ),
            word_ids,
        )
        return segment_sums(np.log(probs[:, 1] / probs[:, 0]), offsets) / np.maximum(
            np.diff(offsets), 1
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models, plus the Platt scaling parameters that convert their evidence to a probability."""

    models: ClassLanguageModels
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        bounds: SampleBounds = TRAINING_BOUNDS,
        similarity_threshold: float = NEAR_DUPLICATE_THRESHOLD,
    ) -> ToxicityModel:
        """Train on a bounded sample (see ``sample_labelled_texts``) after dropping verified near-duplicates.

        Calibration uses a held-out third of the sample, scored by models trained on the rest. With no toxic
        examples every score is 0, and with only toxic examples every score is 1.
        """
        sample = materialize(
            drop_near_duplicates(
                sample_labelled_texts(docs, labels, label, bounds), similarity_threshold
            )
        )
        numbered = with_exclusive_cumsum(
            sample, "turn", lit(1), ["label"], ["content"], large=True
        )
        sample = materialize(
            numbered.withColumn("aside", col("turn") % _CALIBRATION_FOLDS == 0)
        )
        fold_models = ClassLanguageModels.fit(sample.filter("NOT aside"))
        holdout = sample.filter("aside").select(
            "content",
            "label",
            _score_documents(sample, fold_models.evidence).alias("evidence"),
        )
        scored = holdout.toArrow().sort_by("content")
        return cls(
            ClassLanguageModels.fit(sample),
            *_fit_platt_scaling(numbers(scored["evidence"]), numbers(scored["label"])),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability, from 0 to 1, that the text is toxic.

        The score depends only on the row's full ``text``, ignoring case and punctuation. A null text is
        scored as an empty one, which gives no evidence for either class. Each text, however long, must fit
        in a single task. An empty input returns no rows.
        """
        return docs.withColumn("score", _score_documents(docs, self._scores))

    def _scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.slope * self.models.evidence(texts) + self.intercept)


def drop_near_duplicates(sample: DataFrame, threshold: float) -> DataFrame:
    """Drop near-duplicates of retained texts from a bounded sample, since they are not independent evidence.

    Each text is compared only with the first text that shares its label and minimum shingle hash.
    """

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - 4, lit(1)))
        return array_distinct(
            transform(starts, lambda start: xxhash64(F.slice(words, start, 5)))
        )

    keys = ["label", "smallest"]
    shingled = sample.withColumn(
        "shingles", evaluate_once(split_words("text"), hash_shingles)
    )
    keyed = materialize(shingled.withColumn("smallest", array_min("shingles")))
    buckets = (
        keyed.groupBy(*keys)
        .agg(F.min("content").alias("content"), count("*").alias("texts"))
        .filter("texts > 1")
    )
    representatives = keyed.join(buckets, [*keys, "content"]).selectExpr(
        *keys, "content AS leader", "shingles AS theirs"
    )
    jaccard = size(array_intersect("shingles", "theirs")) / size(
        array_union("shingles", "theirs")
    )
    is_duplicate = (
        (col("content") != col("leader")) & (jaccard >= threshold)
    ).eqNullSafe(True)
    return (
        keyed.join(broadcast(representatives), keys, "left")
        .filter(~is_duplicate)
        .select(sample.columns)
    )


def _score_documents(
    docs: DataFrame, model: Callable[[pa.Array], np.ndarray]
) -> Column:
    return score_text(docs.sparkSession, model, make_valid_utf8("text"))


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    terms, offsets = hash_terms(pc.utf8_lower(texts), WORD_BYTES)
    return terms.view(np.int64), offsets


def _get_bigram_contexts(
    words: np.ndarray, offsets: np.ndarray, start_token: int
) -> np.ndarray:
    contexts = np.append(start_token, words)
    contexts[offsets] = start_token
    return contexts[:-1]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row of counts per distinct unigram and bigram in each text. The start token counts as a unigram."""
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            terms, offsets = _extract_terms(batch["text"][text_slice])
            text_ids = np.arange(len(offsets) - 1)
            term_text_ids = owners(np.diff(offsets))
            ngram_text_ids = np.concatenate([term_text_ids, term_text_ids, text_ids])
            contexts = np.concatenate(
                [
                    _get_bigram_contexts(terms, offsets, _START),
                    np.full(len(terms) + len(text_ids), _ANY),
                ]
            )
            words = np.concatenate([terms, terms, np.full(len(text_ids), _START)])
            order = np.lexsort([words, contexts, ngram_text_ids])
            starts, term_freq = find_runs(
                ngram_text_ids[order], contexts[order], words[order]
            )
            first_rows = order[starts]
            is_toxic = numbers(batch["label"][text_slice])[ngram_text_ids[first_rows]]
            counts = (
                values.astype(np.int32)
                for values in (
                    term_freq,
                    term_freq * is_toxic,
                    np.ones_like(term_freq),
                    is_toxic,
                )
            )
            yield pa.record_batch(
                [contexts[first_rows], words[first_rows], *counts],
                names=["context", "word", *_COUNT_COLUMNS],
            )


def _smooth_toxic_rates(
    counts: pa.Table, base_rate: float, fallback: np.ndarray | float
) -> np.ndarray:
    """Estimate the toxic fraction of each n-gram's occurrences by shrinking the observed rate towards ``fallback``.

    The observed rate is weighted by the posterior probability that more of its texts are toxic than chance explains.
    N-grams are never treated as indicators of non-toxicity, so benign words cannot mask toxic content.
    """
    term_freq, toxic_term_freq, doc_freq, toxic_doc_freq = (
        numbers(counts[name]) for name in _COUNT_COLUMNS
    )
    log_factorial = np.append(
        0, np.cumsum(np.log(np.arange(1, doc_freq.max(initial=0) + 2)))
    )
    marginal_loglik = (
        log_factorial[toxic_doc_freq]
        + log_factorial[doc_freq - toxic_doc_freq]
        - log_factorial[doc_freq + 1]
    )
    null_rate = np.minimum(
        toxic_doc_freq / doc_freq,
        NON_TOXIC_BIAS * base_rate / (NON_TOXIC_BIAS * base_rate + 1 - base_rate),
    )
    null_loglik = toxic_doc_freq * np.log(np.where(toxic_doc_freq, null_rate, 1)) + (
        doc_freq - toxic_doc_freq
    ) * np.log1p(-null_rate)
    posterior = sigmoid(marginal_loglik - null_loglik + np.log(DISTINCTIVE_PRIOR_ODDS))
    return fallback + posterior * (
        (toxic_term_freq + fallback) / (term_freq + 1) - fallback
    )


def _fit_platt_scaling(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept of a logistic curve using Newton's method on smoothed labels (Platt, 1999)."""
    num_toxic = labels.sum()
    num_non_toxic = len(labels) - labels.sum()
    if not num_toxic or not num_non_toxic:
        return 0.0, np.inf if num_toxic else -np.inf
    targets = np.where(
        labels == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_non_toxic + 2)
    )
    features = np.stack([evidence, np.ones(len(labels))], axis=1)

    def log_loss(params: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, features @ params) - targets * (features @ params)
        )

    params = np.array([0, np.log(num_toxic / num_non_toxic)])
    for _ in range(50):
        probs = sigmoid(features @ params)
        step = np.linalg.lstsq(
            features.T * probs * (1 - probs) @ features, features.T @ (targets - probs)
        )[0]
        params = min(
            (params + step / 2**halvings for halvings in range(12)), key=log_loss
        )
    return float(params[0]), float(params[1])
