"""Compare exact deduplication with a dictionary-based reference implementation. All texts are synthetic."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit

from stagedoor.llm import exact_dedup, jobs
from stagedoor.llm.corpus import read_corpus_table
from stagedoor.llm.cuckoo import SLOTS_PER_BUCKET, CuckooFilter, TextEntry, TextEntrySet
from stagedoor.llm.exact_dedup import (
    TextIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
    normalize_whitespace,
)
from tests.llm.corpora import documents, generate_edge_case_corpus


def plain_form(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()


def reference_duplicate_groups(rows):
    groups, expected = defaultdict(list), Counter()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[plain_form(text)].append(doc_id)
    for content, ids in groups.items():
        expected.update(
            (member_id, ids[0], len(ids), i == 0, sha256(content).hexdigest())
            for i, member_id in enumerate(ids)
        )
    return expected


def collect_row_counts(df):
    return Counter(map(tuple, df.collect()))


def live(entry_id, digest=None):
    content = str(entry_id).encode()
    return TextEntry(digest or sha256(content).digest(), content, entry_id, entry_id, 1)


@given(st.lists(st.none() | st.text("ab \t\n\r\x0b\x0c\x1c\x85\xa0é", max_size=12)))
def test_normalize_whitespace_collapses_only_ascii_whitespace(texts):
    assert normalize_whitespace(pa.array(texts, pa.string())) == list(
        map(plain_form, texts)
    )


def test_cuckoo_filter_reaches_high_load_factor_with_few_false_positives():
    trial_filter = CuckooFilter.empty(256)
    digests = [live(i).digest for i in range(21_000)]
    n_inserted = next(
        count for count, digest in enumerate(digests) if not trial_filter.insert(digest)
    )
    assert n_inserted > 0.9 * 256 * SLOTS_PER_BUCKET

    full_filter = CuckooFilter.empty(256)
    assert all(map(full_filter.insert, digests[:n_inserted]))
    reloaded = CuckooFilter(bytes(full_filter))
    assert all(digest in reloaded for digest in digests[:n_inserted])
    assert sum(digest in reloaded for digest in digests[n_inserted:]) < 15


def test_filter_is_rebuilt_on_overflow_and_empty_after_deleting_all_entries():
    index = TextEntrySet()
    for i in range(5000):
        index.insert(live(i))
    assert index.filter.buckets * SLOTS_PER_BUCKET >= 5000
    assert all(index.find(live(i)) for i in range(5000))
    for i in range(6000):
        index.delete(live(i))
    assert not any(bytes(index.filter)) and not list(index)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.booleans(), st.integers(0, 40)), max_size=200),
    st.sampled_from([None, bytes(32)]),
)
def test_insert_and_delete_track_counts_despite_digest_collisions(operations, digest):
    index, expected = TextEntrySet(), Counter()
    for is_insert, entry_id in operations:
        (index.insert if is_insert else index.delete)(live(entry_id, digest))
        expected[entry_id] = expected[entry_id] + 1 if is_insert else 0
    assert {entry.keep_id: entry.copies for entry in index} == +expected


def test_lookup_returns_none_on_filter_miss():
    index = TextEntrySet()
    index.insert(live(1))
    index.filter = CuckooFilter.empty()
    assert index.find(live(1)) is None


@pytest.mark.parametrize("live_bytes", [1 << 24, 4000])
def test_edge_case_duplicate_groups_match_reference(spark, live_bytes):
    rows = [
        *generate_edge_case_corpus(),
        *((9000 + i, "hot\ttext" if i % 3 else str(i)) for i in range(3000)),
    ]
    docs = documents(spark, rows).withColumns(
        {name: lit("taken") for name in ("row", "kept", "ticket", "digest")}
    )
    assert collect_row_counts(
        find_exact_duplicates(docs, live_bytes)
    ) == reference_duplicate_groups(rows)


def test_digest_collisions_do_not_merge_different_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "digest_of", lambda content: bytes([len(content) % 3]) * 32
    )
    result = find_exact_duplicates(documents(spark, generate_edge_case_corpus())).drop(
        "text_sha256"
    )
    assert collect_row_counts(result) == Counter(
        row[:4]
        for row in reference_duplicate_groups(generate_edge_case_corpus()).elements()
    )


def test_deduplication_preserves_columns_and_handles_empty_input(spark):
    rows = [
        (2, "a b"),
        (1, "a \n b"),
        (3, " a b"),
        (4, None),
        (5, ""),
        (6, "c"),
        (6, "c"),
    ]
    docs = documents(spark, rows).withColumns(
        {"kept": lit("taken"), "a.b": array(lit(1))}
    )
    deduplicated_rows = sorted(map(tuple, drop_exact_duplicates(docs).collect()))
    assert deduplicated_rows == [
        (*row, "taken", [1]) for row in (rows[1], rows[2], rows[3], rows[5])
    ]
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_persisted_index_tracks_texts_across_batches_until_deleted(spark, tmp_path):
    first_batch = [(i, f"text {i % 900}") for i in range(1000)]
    assert collect_row_counts(
        TextIndex(spark, str(tmp_path), shards=2).insert(documents(spark, first_batch))
    ) == reference_duplicate_groups(first_batch)

    index = TextIndex(spark, str(tmp_path))
    index.delete(documents(spark, [(None, "text\n7"), (None, "never seen")]))
    second_batch = [
        (2000, "text 7"),
        (2001, "text  8"),
        (-1, "text 9"),
        (10, "text 10"),
    ]
    second_batch += [(3000 + i, f"more {i}") for i in range(2000)]
    results_by_id = {
        row.doc_id: row[1:4]
        for row in index.insert(documents(spark, second_batch)).collect()
    }
    expected = [(2000, 1, True), (8, 3, False), (-1, 3, True), (10, 3, False)]
    assert [results_by_id[doc_id] for doc_id, _ in second_batch[:4]] == expected

    remaining = reference_duplicate_groups(
        [*(row for row in first_batch if row[1] != "text 7"), *second_batch]
    )
    assert set(collect_row_counts(index.live())) == {
        (digest, keep_id, size) for _, keep_id, size, _, digest in remaining
    }
    assert not any(
        row.kept
        for row in index.insert(
            documents(spark, [*first_batch[10:900], *second_batch])
        ).collect()
    )


def test_exact_dedup_job_reports_every_document(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    result = jobs.exact_dedup(spark, data_dir)
    assert result.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert collect_row_counts(result) == reference_duplicate_groups(
        [row[:2] for row in read_corpus_table(spark, data_dir, "documents").collect()]
    )
