"""Compare both classifiers with pure-Python reference implementations. All texts are synthetic."""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest

from stagedoor.llm.quality_classifier import QualityModel
from stagedoor.llm.toxicity import (
    DISCOUNT,
    DISTINCTIVE_PRIOR_ODDS,
    NON_TOXIC_BIAS,
    ClassLanguageModels,
)
from tests.llm.corpora import documents
from tests.llm.test_classifiers import labels, generate_labeled_texts
from tests.support import to_sorted_rows

WORD_PATTERN = "[A-Za-z0-9\x80-\U0010ffff]+"
START_TOKEN = "<start>"

ROWS = [
    *generate_labeled_texts(80),
    (80, "", 0),
    (81, "la la la la la la\n\nla", 0),
    (82, "Nitwit!! unheard of", 1),
]
TRAINING_EXAMPLES = [row[1:] for row in ROWS[:60]]


def features(text: str) -> set:
    terms = re.findall(f"{WORD_PATTERN}|[{re.escape(string.punctuation)}]+|\n+", text)
    bigrams = list(pairwise(terms))
    return {
        *terms,
        *bigrams,
        *range(32 * (len(bigrams) - len(set(bigrams))) // max(len(bigrams), 1)),
    }


def fit_reference_quality_model(train_rows: list[tuple[str, int]], cost: float):
    doc_freqs = [
        Counter(
            f for text, label in train_rows if label == value for f in features(text)
        )
        for value in (0, 1)
    ]
    vocabulary = set(doc_freqs[0] + doc_freqs[1])
    neg_total, pos_total = (counts.total() + len(vocabulary) for counts in doc_freqs)
    log_ratios = {
        f: math.log(
            (doc_freqs[1][f] + 1) / pos_total * neg_total / (doc_freqs[0][f] + 1)
        )
        for f in vocabulary
    }

    def vectorize(text: str) -> dict:
        values = {f: log_ratios[f] for f in features(text) & vocabulary}
        norm = math.hypot(*values.values())
        return {f: value / norm for f, value in values.items()} | {None: 1.0}

    def margin(values: dict) -> float:
        return sum(weights[f] * value for f, value in values.items())

    examples = [(vectorize(text), 2 * label - 1) for text, label in train_rows]
    weights = defaultdict(float)
    duals = [0.0] * len(examples)
    for _ in range(100):
        for i, (values, sign) in enumerate(examples):
            # The squared norm is 2: 1 from the L2-normalized features plus 1 from the bias term.
            new_dual = min(max(duals[i] + (1 - sign * margin(values)) / 2, 0), cost)
            for f, value in values.items():
                weights[f] += (new_dual - duals[i]) * sign * value
            duals[i] = new_dual
    return lambda text: 1 / (1 + math.exp(-3 * margin(vectorize(text))))


def tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.lower())


def compute_counts_and_toxic_weights(
    train_rows: list[tuple[str, int]],
) -> tuple[Counter, dict]:
    """Return unigram and bigram counts, and the fraction of each count assigned to the toxic model."""
    counts, toxic_counts, doc_freqs, toxic_doc_freqs = (Counter() for _ in range(4))
    for text, label in train_rows:
        ngrams = [*tokenize(text), *pairwise([START_TOKEN, *tokenize(text)])]
        counts.update(ngrams)
        doc_freqs.update(set(ngrams))
        toxic_counts.update(ngrams * label)
        toxic_doc_freqs.update(set(ngrams * label))
    words = [ngram for ngram in counts if isinstance(ngram, str)]

    def estimate_toxic_rate(toxic: Counter, totals: Counter) -> float:
        return (sum(toxic[word] for word in words) + 1) / (
            sum(totals[word] for word in words) + 2
        )

    base_rate = max(
        estimate_toxic_rate(toxic_doc_freqs, doc_freqs),
        (sum(label for _, label in train_rows) + 1) / (len(train_rows) + 2),
    )
    biased_odds = NON_TOXIC_BIAS * base_rate / (1 - base_rate)

    def compute_toxic_weight(ngram: str | tuple, prior: float) -> float:
        n, k = doc_freqs[ngram], toxic_doc_freqs[ngram]
        rate = min(k / n, biased_odds / (1 + biased_odds))
        odds = DISTINCTIVE_PRIOR_ODDS / (
            (n + 1) * math.comb(n, k) * rate**k * (1 - rate) ** (n - k)
        )
        return (prior + odds * (toxic_counts[ngram] + prior) / (counts[ngram] + 1)) / (
            1 + odds
        )

    global_prior = estimate_toxic_rate(toxic_counts, counts)
    word_weights = {word: compute_toxic_weight(word, global_prior) for word in words}
    return counts, word_weights | {
        bigram: compute_toxic_weight(bigram, word_weights[bigram[1]])
        for bigram in counts
        if bigram not in word_weights
    }


def fit_reference_kneser_ney(counts: Counter, weights: dict):
    bigrams = [ngram for ngram in counts if isinstance(ngram, tuple)]
    continuation_counts, continuation_weights, successor_weights, context_totals = (
        Counter() for _ in range(4)
    )
    for context, word in bigrams:
        continuation_counts[word] += 1
        continuation_weights[word] += weights[context, word]
        successor_weights[context] += weights[context, word]
        context_totals[context] += weights[context, word] * counts[context, word]
    total_weight = continuation_weights.total()
    continuation_probs = Counter(
        {
            word: max(continuation_weights[word] - DISCOUNT * weights[word], 0)
            / total_weight
            for word in continuation_weights
        }
    )
    smoothing_weight = (1 - continuation_probs.total()) / (
        len(bigrams) + (len(continuation_weights) + 1) / 2
    )

    def probability(context: str, word: str) -> float:
        unigram_prob = continuation_probs[word] + smoothing_weight * (
            continuation_counts[word] + 0.5
        )
        discounted_count = max(counts[context, word] - DISCOUNT, 0) * weights.get(
            (context, word), 0
        )
        return (
            (discounted_count + DISCOUNT * successor_weights[context] * unigram_prob)
            / context_totals[context]
            if context_totals[context]
            else unigram_prob
        )

    return lambda text: sum(
        math.log(probability(*bigram))
        for bigram in pairwise([START_TOKEN, *tokenize(text)])
    )


def test_quality_scores_match_unhashed_reference_model(spark):
    docs = documents(spark, (row[:2] for row in ROWS))
    model = QualityModel.fit(
        docs, labels(spark, (row[::2] for row in ROWS[:60])), "label", cost=10
    )
    reference_model = fit_reference_quality_model(TRAINING_EXAMPLES, cost=10)
    scores = [
        score for _, score in to_sorted_rows(model.score(docs), "doc_id", "score")
    ]
    # Allow for occasional feature hash collisions and for coordinate descent stopping just short of the optimum.
    assert scores == pytest.approx(
        [reference_model(text) for _, text, _ in ROWS], abs=0.05
    )


def test_toxicity_evidence_matches_reference_log_likelihood_ratio(spark):
    models = ClassLanguageModels.fit(
        spark.createDataFrame(TRAINING_EXAMPLES, "text string, label int")
    )
    counts, toxic_weights = compute_counts_and_toxic_weights(TRAINING_EXAMPLES)
    toxic_model = fit_reference_kneser_ney(counts, toxic_weights)
    non_toxic_model = fit_reference_kneser_ney(
        counts, {ngram: 1 - weight for ngram, weight in toxic_weights.items()}
    )
    texts = [text for _, text, _ in ROWS]
    expected = [
        (toxic_model(text) - non_toxic_model(text)) / max(len(tokenize(text)), 1)
        for text in texts
    ]
    assert list(models.evidence(pa.array(texts))) == pytest.approx(expected, abs=1e-4)
    assert max(expected) > 0.05
