from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from stagedoor.llm.jobs import lm_scoring
from stagedoor.llm.lm_scoring import PRIOR_EXPONENT, PRIOR_FACTOR, TrigramModel
from stagedoor.llm.ngram_trie import EliasFano, NgramTrie
from stagedoor.llm.varints import from_varints, to_varints
from stagedoor.llm.word_ids import WordIds
from tests.llm.corpora import (
    documents,
    lower_ascii,
    generate_edge_case_corpus,
    split_words,
)

NUMBERS = st.one_of(
    st.integers(0, 300), st.integers(0, 2**30), st.integers(0, 2**56 - 1)
)


def stored(probability):
    """Return the probability after a round trip through 8-bit quantization."""
    return probability and 10 ** (
        -14 * (round(254 * math.sqrt(-math.log10(probability) / 14)) / 254) ** 2
    )


def reference_scores(train_texts, texts):
    """Yield each text's token count, known-token count, unigram score and trigram score from in-memory counts."""

    def get_context_token_pairs(text):
        tokens = ["<start> ", *split_words(lower_ascii(text)), "<end> "]
        return [
            (tuple(tokens[max(i - 2, 0) : i]), tokens[i]) for i in range(1, len(tokens))
        ]

    train_pairs = [
        pair for text in train_texts for pair in get_context_token_pairs(text)
    ]
    ngrams = [
        (history[start:], token)
        for history, token in train_pairs
        for start in range(len(history) + 1)
    ]
    ngram_counts = Counter(ngrams)
    context_counts = Counter(context for context, _ in ngrams)
    vocab_size = sum(not context for context, _ in ngram_counts)

    def probability(context, token):
        if not context:
            return (ngram_counts[(), token] + 0.5) / (
                context_counts[()] + 0.5 * (vocab_size + 1)
            )
        weight = PRIOR_FACTOR * max(context_counts[context], 1) ** PRIOR_EXPONENT
        ngram_prob, backoff = (
            count / (context_counts[context] + weight)
            for count in (ngram_counts[context, token], weight)
        )
        return stored(ngram_prob) + (
            stored(backoff) if context[1:] else backoff
        ) * probability(context[1:], token)

    for text in texts:
        pairs = get_context_token_pairs(text)
        unigram_score = sum(math.log10(probability((), token)) for _, token in pairs)
        n_known = sum(((), token) in ngram_counts for _, token in pairs)
        yield len(pairs), n_known, unigram_score, sum(
            math.log10(probability(*pair)) for pair in pairs
        )


@pytest.mark.parametrize(
    ("shard_tokens", "trains"),
    [(1500, "row % 4 > 0"), (10**6, "row % 2 = 0"), (1500, "false")],
)
def test_scores_match_reference_model(spark, shard_tokens, trains):
    rows = [
        (row, *document, "taken")
        for row, document in enumerate(generate_edge_case_corpus())
    ]
    docs = spark.createDataFrame(
        rows, "row int, doc_id bigint, text string, score string"
    )
    vocabulary = WordIds.fit(docs.filter(trains))
    encoded = vocabulary.encode(docs, block_bytes=50_000)
    model = TrigramModel.fit(
        encoded.filter(trains), vocabulary.frequencies, shard_tokens=shard_tokens
    )
    actual = (
        model.score(encoded)
        .select("row", "n_tokens", "n_known", "base_score", "score")
        .collect()
    )
    expected = reference_scores(
        [row.text for row in docs.filter(trains).collect()], [row[2] for row in rows]
    )
    np.testing.assert_allclose(
        [row[1:] for row in sorted(actual)], list(expected), rtol=1e-9
    )


def test_empty_input_returns_no_rows(spark):
    vocabulary = WordIds.fit(documents(spark, []))
    encoded = vocabulary.encode(documents(spark, []))
    assert (
        TrigramModel.fit(encoded, vocabulary.frequencies).score(encoded).collect() == []
    )


def test_trigrams_predict_held_out_texts_better_than_unigrams(spark, data_root):
    held_out = lm_scoring(spark, f"{data_root}/sf0.01").filter("held_out")
    assert (
        held_out.select(avg((col("score") > col("base_score")).cast("int"))).first()[0]
        > 0.8
    )


@settings(deadline=None)
@given(st.lists(NUMBERS, min_size=1, max_size=200).map(sorted), st.lists(NUMBERS))
def test_elias_fano_round_trips_values_and_finds_successors(values, extra_targets):
    sequence = EliasFano(EliasFano.encode(np.array(values)))
    targets = np.array([*values, *extra_targets, values[-1] + 1])
    assert sequence[np.arange(len(values))].tolist() == values
    assert (
        sequence.successor(targets).tolist()
        == np.searchsorted(values, targets).tolist()
    )


def test_memory_mapped_trie_has_exact_prefix_lookup_and_is_compact(tmp_path):
    rng = np.random.default_rng(0)
    ngrams = np.unique(rng.zipf(1.5, (20_000, 3)) - 1, axis=0)
    queries = rng.zipf(1.5, (5000, 3)) - 1
    NgramTrie.build(ngrams.T).save(str(tmp_path / "trie"))
    for depth, nodes in enumerate(
        NgramTrie.open(str(tmp_path / "trie")).find(queries.T), 1
    ):
        node_by_prefix = {
            tuple(prefix): node
            for node, prefix in enumerate(np.unique(ngrams[:, :depth], axis=0))
        }
        assert nodes.tolist() == [
            node_by_prefix.get(tuple(ngram[:depth]), -1) for ngram in queries
        ]
    assert (tmp_path / "trie").stat().st_size < ngrams.nbytes / 4


@settings(deadline=None)
@given(st.lists(st.lists(NUMBERS)))
def test_varints_round_trip(lists):
    values = sum(lists, [])
    offsets = [0, *accumulate(map(len, lists))]
    decoded = from_varints(to_varints(np.array(values, np.int64), np.array(offsets)))
    assert [part.tolist() for part in decoded] == [values, offsets]
