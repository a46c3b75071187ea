from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from stagedoor.llm.simhash_dedup import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    documents,
    lower_ascii,
    generate_edge_case_corpus,
    split_words,
)

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def find_near_duplicate_pairs(nodes, max_distance):
    return [
        (left, right)
        for left in nodes
        for right in nodes
        if ((left ^ right) & UINT64_MASK).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def grouped_corpus():
    """Return each document's id, fingerprint and connected component of fingerprints."""
    fingerprints = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in generate_edge_case_corpus()
    ]
    nodes = {fingerprint for _, fingerprint in fingerprints}
    components = find_connected_components(nodes, find_near_duplicate_pairs(nodes, 3))
    assert any(len(members) > 1 for members in components.values())
    return [
        (doc_id, fingerprint, components[fingerprint])
        for doc_id, fingerprint in fingerprints
    ]


def get_min_doc_id(grouped_corpus, group):
    return min(
        (
            doc_id
            for doc_id, fingerprint, _ in grouped_corpus
            if fingerprint in group and doc_id is not None
        ),
        default=None,
    )


def test_groups_match_all_pairs_comparison(spark, grouped_corpus):
    docs = documents(spark, generate_edge_case_corpus()).withColumns(
        {"fingerprint": lit("taken"), "first": lit(0)}
    )
    actual = Counter(
        (r.doc_id, r.fingerprint & UINT64_MASK, r.component_id)
        for r in find_near_duplicate_groups(docs).collect()
    )
    assert actual == Counter(
        (doc_id, fingerprint, get_min_doc_id(grouped_corpus, group))
        for doc_id, fingerprint, group in grouped_corpus
    )


def test_keeps_exactly_one_row_per_group(spark, grouped_corpus):
    docs = documents(spark, generate_edge_case_corpus()).withColumns(
        {"row": lit(1), "identity": lit(2)}
    )
    deduplicated_df = drop_near_duplicates(docs)
    expected = Counter(
        get_min_doc_id(grouped_corpus, group)
        for group in {group for *_, group in grouped_corpus}
    )
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == expected


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_edges_connect_exactly_the_fingerprints_within_hamming_distance(
    spark, distance
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(60)] + [0, UINT64_MASK]
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    nodes = {fingerprint - (fingerprint >> 63 << 64) for fingerprint in fingerprints}
    edges = build_fingerprint_edges(
        spark.createDataFrame([(node,) for node in nodes], "fingerprint bigint"),
        distance,
    )
    assert find_connected_components(
        nodes, edges.collect()
    ) == find_connected_components(nodes, find_near_duplicate_pairs(nodes, distance))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []
