"""Compare ranked lexical search with brute-force scoring of every document. All texts are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stagedoor.llm import jobs
from stagedoor.llm.arrays import lengths_to_offsets
from stagedoor.llm.corpus import read_corpus_table
from stagedoor.llm.lexical_search import TERM_PATTERN, LexicalIndex
from stagedoor.llm.top_scores import (
    PostingLists,
    find_top_documents,
    iter_scored_documents,
)
from tests.llm.corpora import (
    documents,
    lower_ascii,
    generate_text,
    generate_edge_case_corpus,
)


def reference_ranking(docs, queries, top_k):
    doc_terms = [
        (doc_id, Counter(re.findall(TERM_PATTERN, lower_ascii(text))))
        for doc_id, text in docs
    ]
    doc_terms = [
        (doc_id, counts, counts.total()) for doc_id, counts in doc_terms if counts
    ]
    n_docs = len(doc_terms)
    total_length = sum(length for *_, length in doc_terms)
    doc_freqs = Counter(term for _, counts, _ in doc_terms for term in counts)
    query_terms = defaultdict(set)
    for query_id, text in queries:
        query_terms[query_id] |= set(re.findall(TERM_PATTERN, lower_ascii(text)))

    def score_term(term, term_freq, length):
        idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
        return idf * (
            10**9
            * term_freq
            // (1000 * term_freq + 20 * (50 + 50 * length * n_docs // total_length))
        )

    ranked = Counter()
    for query_id, terms in query_terms.items():
        scores = [
            (
                sum(score_term(t, counts[t], length) for t in terms & counts.keys()),
                doc_id,
            )
            for doc_id, counts, length in doc_terms
        ]
        hits = sorted(
            (hit for hit in scores if hit[0]),
            key=lambda hit: (-hit[0], hit[1] is None, hit[1] or 0),
        )
        ranked.update(
            (query_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(hits[:top_k], 1)
        )
    return ranked


def make_queries_df(spark, rows):
    return spark.createDataFrame(rows, "query_id bigint, text string")


def build_posting_lists(matrix):
    """Build posting lists from a term-document score matrix, where -1 means no posting."""
    term_idx, doc_idx = np.nonzero(matrix >= 0)
    return PostingLists(
        lengths_to_offsets((matrix >= 0).sum(axis=1)),
        doc_idx,
        matrix[term_idx, doc_idx],
        matrix.shape[1],
    )


@settings(deadline=None, max_examples=200)
@given(
    st.integers(0, 2**32),
    st.integers(1, 8),
    st.sampled_from([0, 0.1, 0.4, 1]),
    st.sampled_from([2, 1000]),
)
def test_top_k_is_exact_for_any_short_and_long_list_split(
    seed, top_k, short_list_fraction, score_limit
):
    rng = np.random.default_rng(seed)
    shape = (rng.choice([3, 12, 150]), rng.integers(1, 60))
    matrix = np.where(
        rng.random(shape) < rng.random((shape[0], 1)) ** 2,
        rng.integers(0, score_limit, shape),
        -1,
    )
    query_term_mask = rng.random((6, shape[0])) < rng.random((6, 1))
    expected = {
        (query_idx, doc_idx, scores[doc_idx])
        for query_idx, scores in enumerate(query_term_mask @ np.maximum(matrix, 0))
        for doc_idx in np.argsort(-scores, kind="stable")[:top_k]
        if scores[doc_idx]
    }
    assert (
        set(
            zip(
                *find_top_documents(
                    build_posting_lists(matrix),
                    *np.nonzero(query_term_mask),
                    top_k,
                    short_list_fraction,
                )
            )
        )
        == expected
    )


def test_score_accumulators_prune_most_long_list_postings():
    rng = np.random.default_rng(0)
    matrix = np.where(
        rng.random((8, 5000)) < [[0.004]] * 4 + [[0.9]] * 4,
        rng.integers(1, 10, (8, 5000)),
        -1,
    )
    matrix[:4] *= 100
    batches = iter_scored_documents(
        build_posting_lists(matrix),
        np.zeros(8, int),
        np.arange(8),
        np.arange(8) < 4,
        top=10,
    )
    visited = np.concatenate([doc_idx for _, doc_idx, _ in batches])
    assert list(visited) == sorted(set(visited))
    assert set(visited) <= set(np.nonzero(matrix[:4] > 0)[1]) and len(visited) < 100


@pytest.mark.parametrize(
    ("segment_bytes", "block_terms"), [(1 << 24, 10**6), (6000, 3000)]
)
def test_edge_case_ranking_matches_brute_force_reference(
    spark, segment_bytes, block_terms
):
    rng = random.Random(1)
    rows = [*generate_edge_case_corpus(), (5000, "ÉCOLE école_X9-x9 …")]
    queries = [
        *enumerate(text for _, text in rng.sample(rows, 25)),
        (-1, generate_text(rng, 20_000)),
        (-2, "x9 École"),
    ]
    queries += [
        (None, "la one"),
        (None, "Two"),
        (-3, None),
        (-4, " ?! "),
        (-5, "unheard"),
        (-6, "ka"),
        (-6, "ka"),
    ]
    conflicting_cols = {
        name: lit("taken") for name in ("term", "segment", "score", "rank", "block")
    }
    index = LexicalIndex.build(
        documents(spark, rows).withColumns(conflicting_cols), segment_bytes
    )
    result = index.search(
        make_queries_df(spark, queries).withColumns(conflicting_cols),
        top=7,
        block_terms=block_terms,
    )
    assert Counter(map(tuple, result.collect())) == reference_ranking(rows, queries, 7)


@pytest.mark.parametrize(
    ("rows", "queries"),
    [([], [(1, "a")]), ([(1, None), (2, "!")], [(1, "a")]), ([(1, "a")], [])],
)
def test_returns_no_rows_without_document_or_query_terms(spark, rows, queries):
    assert (
        LexicalIndex.build(documents(spark, rows))
        .search(make_queries_df(spark, queries))
        .collect()
        == []
    )


def test_search_job_ranks_documents_for_every_benchmark_item(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    docs = (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    items = read_corpus_table(spark, data_dir, "benchmark").collect()
    result = jobs.ranked_lexical_search(spark, data_dir)
    assert result.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert Counter(map(tuple, result.collect())) == reference_ranking(docs, items, 50)
