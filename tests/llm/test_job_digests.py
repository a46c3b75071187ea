"""Compare the corpus jobs' derived columns with reference implementations on the smallest stored corpus."""

from __future__ import annotations

import struct
import zlib
from hashlib import sha256

import pyarrow as pa
import pytest

from stagedoor.llm import jobs
from stagedoor.llm.byte_bpe import Vocabulary
from stagedoor.llm.corpus import read_corpus_table
from tests.llm.corpora import split_words
from tests.llm.test_repeats import reference_removals
from tests.llm.test_simhash_dedup import reference_fingerprint
from tests.support import to_sorted_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return [
        (doc_id, text or "")
        for doc_id, text, *_ in to_sorted_rows(
            read_corpus_table(spark, folder, "documents")
        )
    ]


def digest(content):
    return sha256(content).hexdigest()


def test_substring_dedup_matches_reference(spark, folder, texts):
    reference_rows = reference_removals(
        [(doc_id, tuple(split_words(text))) for doc_id, text in texts], 13
    )
    expected = [
        (*counts, digest(" ".join(retained_words).encode()))
        for *counts, _, retained_words in reference_rows
    ]
    assert to_sorted_rows(jobs.substring_dedup(spark, folder)) == expected


def test_suffix_array_dedup_matches_reference(spark, folder, texts):
    reference_rows = reference_removals(
        [(doc_id, text.encode()) for doc_id, text in texts], 50
    )
    expected = [
        (*counts, len(spans), digest(bytes(retained_bytes)))
        for *counts, spans, retained_bytes in reference_rows
    ]
    assert to_sorted_rows(jobs.suffix_array_dedup(spark, folder)) == expected


def test_byte_bpe_round_trip_matches_local_encoding(spark, folder, texts):
    encoded = (
        Vocabulary.load().encode(pa.array([text for _, text in texts])).to_pylist()
    )
    expected = [
        (
            doc_id,
            len(ids),
            digest(struct.pack(f"<{len(ids)}I", *ids)),
            digest(text.encode()),
        )
        for (doc_id, text), ids in zip(texts, encoded)
    ]
    assert to_sorted_rows(jobs.byte_bpe_round_trip(spark, folder)) == expected


def test_simhash_fingerprints_match_reference(spark, folder, texts):
    expected = [
        (doc_id, f"{reference_fingerprint(text):016x}") for doc_id, text in texts
    ]
    assert (
        to_sorted_rows(jobs.simhash_near_dedup(spark, folder), "doc_id", "fingerprint")
        == expected
    )


def test_lm_scoring_token_counts_match_reference(spark, folder, texts):
    doc_stats = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 1, len(split_words(text)) + 1)
        for doc_id, text in texts
    ]
    train_tokens = sum(n_tokens for _, held_out, n_tokens in doc_stats if not held_out)
    actual = to_sorted_rows(
        jobs.lm_scoring(spark, folder), "doc_id", "held_out", "n_tokens", "train_tokens"
    )
    assert actual == [(*stats, train_tokens) for stats in doc_stats]
