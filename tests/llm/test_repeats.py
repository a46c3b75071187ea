"""Test word- and byte-level substring deduplication against a brute-force index of every window."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stagedoor.llm import substring_dedup, suffix_dedup, suffix_search
from stagedoor.llm.blocks import DocumentBlocks
from stagedoor.llm.stretches import Windows
from stagedoor.llm.substring_dedup import remove_repeated_passages
from stagedoor.llm.suffix_dedup import remove_repeated_bytes
from stagedoor.llm.suffix_sort import suffix_arrays
from stagedoor.llm.texts import ByteBatch
from tests.llm.corpora import documents, generate_edge_case_corpus, split_words
from tests.support import to_sorted_rows


def reference_removals(rows, length):
    """Yield (id, token count, removed token count, removed spans, kept tokens) for each (id, tokens) row."""
    min_doc_ids = {}
    for doc_id, tokens in rows:
        for i in range(len(tokens) - length + 1):
            window = tokens[i : i + length]
            min_doc_ids[window] = min(
                min_doc_ids.get(window, math.inf),
                math.inf if doc_id is None else doc_id,
            )
    for doc_id, tokens in rows:
        removed = [False] * len(tokens)
        for i in range(len(tokens) - length + 1):
            if min_doc_ids[tokens[i : i + length]] < (
                math.inf if doc_id is None else doc_id
            ):
                removed[i : i + length] = [True] * length
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(tokens)), removed.__getitem__)
            if is_removed
        ]
        kept_tokens = tuple(
            token for token, is_removed in zip(tokens, removed) if not is_removed
        )
        yield doc_id, len(tokens), sum(removed), tuple(
            (span[0], span[-1] + 1) for span in spans
        ), kept_tokens


def get_removed_spans(row):
    return tuple(map(tuple, row.removed_spans))


@pytest.mark.parametrize(
    ("length", "block_bytes"), [(13, 20_000), (13, 10**7), (4, 50_000), (1, 100_000)]
)
def test_passage_dedup_matches_brute_force(spark, monkeypatch, length, block_bytes):
    monkeypatch.setattr(substring_dedup, "AUTOMATON_WORDS", 2000)
    rows = generate_edge_case_corpus()
    result = remove_repeated_passages(
        documents(spark, rows), length, block_bytes
    ).collect()
    actual = Counter(
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            get_removed_spans(r),
            tuple(split_words(r.kept_text)),
        )
        for r in result
    )
    assert actual == Counter(
        reference_removals(
            [(doc_id, tuple(split_words(text))) for doc_id, text in rows], length
        )
    )
    assert all(row.kept_text == row.text for row in result if not row.n_removed)


@pytest.mark.parametrize(
    ("length", "block_bytes"), [(50, 20_000), (50, 10**7), (21, 50_000), (2, 100_000)]
)
def test_byte_dedup_matches_brute_force(spark, length, block_bytes):
    rows = generate_edge_case_corpus(1)
    result = remove_repeated_bytes(
        documents(spark, rows), length, block_bytes
    ).collect()
    actual = Counter(
        (r.doc_id, r.n_bytes, r.n_removed, get_removed_spans(r), tuple(r.kept_bytes))
        for r in result
    )
    assert actual == Counter(
        reference_removals(
            [(doc_id, (text or "").encode()) for doc_id, text in rows], length
        )
    )


def test_no_bytes_are_removed_without_suffix_arrays(spark, monkeypatch):
    monkeypatch.setattr(
        suffix_search, "suffix_arrays", lambda data, offsets: offsets[:0]
    )
    result = remove_repeated_bytes(
        documents(spark, generate_edge_case_corpus(1)), block_bytes=100_000
    )
    assert to_sorted_rows(result.select("n_removed").distinct()) == [(0,)]


def test_finds_duplicates_across_blocks_whose_chunks_are_not_colocated(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "MEETING_BLOCKS", 2)
    rows = generate_edge_case_corpus(2)
    result = remove_repeated_bytes(documents(spark, rows), block_bytes=50_000).collect()
    actual = Counter(
        (r.doc_id, r.n_bytes, r.n_removed, get_removed_spans(r), tuple(r.kept_bytes))
        for r in result
    )
    assert actual == Counter(
        reference_removals(
            [(doc_id, (text or "").encode()) for doc_id, text in rows], 50
        )
    )


def test_suffix_array_length_stays_bounded_with_many_duplicates(monkeypatch):
    lengths = []

    def suffix_arrays_spy(data, offsets):
        lengths.extend(np.diff(offsets))
        return suffix_arrays(data, offsets)

    monkeypatch.setattr(suffix_search, "suffix_arrays", suffix_arrays_spy)
    ids = np.arange(2000)
    chunks = pa.table(
        {
            "text": [bytes(range(60))] * 2000,
            "key": ids * 0,
            "doc_id": ids,
            "start": ids * 60,
        }
    )
    matches = suffix_search.find_repeated_windows(chunks, ids == 0, 50)
    assert to_sorted_rows(matches) == [
        (row, row * 60, row * 60 + 11) for row in range(1, 2000)
    ]
    assert max(lengths) < 1000


def test_wide_symbol_padding_is_not_matched_as_text():
    texts = [b"abcde", b"abcde\0\0", b"abcde"]
    chunks = pa.table(
        {"text": texts, "key": [0] * 3, "doc_id": [1, 2, 3], "start": [0] * 3}
    )
    matches = suffix_search.find_repeated_windows(
        chunks, np.array([True, False, False]), 4, suffix_search.WIDE_SYMBOL_BYTES
    )
    assert set(to_sorted_rows(matches)) <= {(1, 0, 2), (2, 0, 2)}


def test_heavily_duplicated_row_is_distributed_across_blocks(spark):
    docs = documents(spark, [(5, "a b c")] * 3000 + [(9, "a b c d")])
    sizes = [
        row_count
        for _, row_count in to_sorted_rows(
            DocumentBlocks.of(docs, 20_000).rows.groupBy("block").count()
        )
    ]
    assert max(sizes) < 400
    removal_counts = (
        remove_repeated_passages(docs, 3, 20_000).groupBy("doc_id", "n_removed").count()
    )
    assert to_sorted_rows(removal_counts) == [(5, 0, 3000), (9, 3, 1)]


def test_phrase_shared_by_all_documents_does_not_cause_key_skew(spark):
    rng = random.Random(7)
    phrase = "the one phrase that all of them share"
    texts = [
        f"{rng.randbytes(20).hex()} {phrase} {rng.randbytes(20).hex()}"
        for _ in range(2000)
    ]
    blocks = DocumentBlocks.of(documents(spark, enumerate(texts)), 30_000)
    windows = Windows(ByteBatch, 50, blocks.count)

    def get_candidate_keys(_, rows, census):
        return pa.table(
            {"key": windows.candidates(rows, census)[0]["key"].cast(pa.string())}
        )

    key_counts = (
        blocks.receive(windows.census(blocks), get_candidate_keys, "key string")
        .groupBy("key")
        .count()
    )
    assert key_counts.count() > 2000 and key_counts.agg(F.max("count")).first()[0] < 100


def test_preserves_whitespace_around_removed_passage(spark):
    docs = documents(
        spark,
        [
            (1, "a b c"),
            (2, " x\n\na  b\tc y\nz"),
            (3, "w a b c\n"),
            (4, "a b"),
            (5, "c"),
        ],
    )
    assert to_sorted_rows(remove_repeated_passages(docs, 3), "doc_id", "kept_text") == [
        (1, "a b c"),
        (2, " x\n\ny\nz"),
        (3, "w "),
        (4, "a b"),
        (5, "c"),
    ]


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_extra_columns_pass_through_despite_internal_name_collisions(spark, remove):
    extra_columns = {
        name: lit(name)
        for name in ("block", "recipient", "sender", "_2", "a.b", "n_removed")
    }
    row = (
        remove(documents(spark, [(1, "a b")]).withColumns(extra_columns))
        .first()
        .asDict()
    )
    assert {name: row[name] for name in extra_columns} == {
        name: name for name in extra_columns
    } | {"n_removed": 0}


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).collect() == []


@settings(deadline=None)
@given(
    st.lists(
        st.one_of(st.binary(max_size=40), st.text("ab", max_size=60).map(str.encode)),
        max_size=8,
    )
)
def test_suffix_arrays_match_naive_sort(texts):
    batch = ByteBatch.of(pa.array(texts, pa.binary()))
    expected = [
        start + i
        for text, start in zip(texts, batch.offsets)
        for i in sorted(range(len(text)), key=lambda offset: text[offset:])
    ]
    assert suffix_arrays(batch.data, batch.offsets).tolist() == expected
