from __future__ import annotations

import base64
import os
import random
import struct
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stagedoor.llm.byte_bpe import (
    RANK_FILE,
    SPLIT_PATTERN,
    MAX_ROW_WIDTH,
    Vocabulary,
    decode_tokens,
    encode_and_decode,
    encode_texts,
)
from tests.llm.corpora import documents, generate_edge_case_corpus


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def assert_round_trip(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert [
        text
        for text, actual in zip(texts, ids.to_pylist(), strict=True)
        if actual != expected_ids(text)
    ] == []
    assert vocabulary.decode(ids).to_pylist() == [
        (text or "").encode() for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text("aaelst'AB12 \n\t\r.!é字  \x1c\x85\x00\U0001f3b8", max_size=50),
        max_size=6,
    )
)
def test_encoding_matches_tiktoken_for_mixed_whitespace_and_scripts(
    vocabulary, expected_ids, texts
):
    assert_round_trip(vocabulary, expected_ids, texts)


def test_pretokenization_matches_tiktoken_across_unicode_categories(
    vocabulary, expected_ids
):
    characters = [
        chr(code) for code in range(0x3400) if unicodedata.category(chr(code)) != "Cn"
    ]
    assert_round_trip(
        vocabulary, expected_ids, [f"a{c}'s  {c}\n\n{c}1" for c in characters]
    )


def test_pieces_around_max_row_width_round_trip(vocabulary, expected_ids):
    rng = random.Random(2)
    sizes = (MAX_ROW_WIDTH - 1, MAX_ROW_WIDTH, MAX_ROW_WIDTH + 1, 30_000)
    texts = [
        text
        for size in sizes
        for text in ("a" * size, "=" * size, "".join(rng.choices("etaoin", k=size)))
    ]
    assert_round_trip(vocabulary, expected_ids, [*texts, "<|endoftext|>"])


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.tuples(st.text("abet", min_size=1, max_size=5), st.integers(1, 700)),
        max_size=4,
    ),
    st.booleans(),
)
def test_periodic_pieces_spanning_multiple_rows_round_trip(
    vocabulary, expected_ids, runs, use_punctuation
):
    text = "".join(pattern * repeats for pattern, repeats in runs)
    assert_round_trip(
        vocabulary,
        expected_ids,
        [text.translate(str.maketrans("abet", "=-.*")) if use_punctuation else text],
    )


def test_merge_at_end_of_long_piece_cascades_to_earlier_tokens():
    letters = [chr(0x4E00 + offset).encode() for offset in range(MAX_ROW_WIDTH + 1)]
    pairs = [left + right for left, right in zip(letters, letters[1:])]
    tokens = [
        *(bytes([value]) for value in range(256)),
        *sorted({letter[:2] for letter in letters}),
        *letters,
        *pairs[::-1],
    ]
    [ids] = (
        Vocabulary(tokens).encode(pa.array([b"".join(letters).decode()])).to_pylist()
    )
    assert [tokens[token_id] for token_id in ids] == [letters[0], *pairs[1::2]]


def test_decode_raises_on_unknown_token_id(vocabulary):
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[10**6]]))


def test_ties_merge_leftmost_first_and_exact_token_matches_take_precedence():
    small_vocabulary = Vocabulary(
        [*(bytes([value]) for value in range(256)), b"aa", b"xyz"]
    )
    assert small_vocabulary.encode(pa.array(["aaa", "xyz", "xyzx"])).to_pylist() == [
        [256, 97],
        [257],
        [120, 121, 122, 120],
    ]


def test_edge_case_corpus_round_trips(spark, vocabulary, expected_ids):
    docs = documents(spark, generate_edge_case_corpus()).withColumns(
        {"token_ids": lit("taken"), "decoded": lit(1)}
    )
    rows = decode_tokens(encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(generate_edge_case_corpus())
    assert all(
        row.token_ids == expected_ids(row.text)
        and row.decoded == (row.text or "").encode()
        for row in rows
    )


def test_encode_and_decode_returns_ids_decoded_text_and_packed_ids(
    spark, vocabulary, expected_ids
):
    docs = (
        documents(spark, generate_edge_case_corpus())
        .union(spark.sql("SELECT 1L, string(X'61FF62')"))
        .withColumn("a.b", lit(1))
    )
    for row in encode_and_decode(docs, vocabulary).collect():
        ids = expected_ids(row.text)
        assert row[2:] == (
            1,
            ids,
            (row.text or "").encode(),
            struct.pack(f"<{len(ids)}I", *ids),
        )


def test_null_ids_and_empty_inputs_produce_empty_outputs(spark, vocabulary):
    df = spark.createDataFrame([(None,), ([None],), ([],)], "token_ids array<int>")
    assert [row.decoded for row in decode_tokens(df, vocabulary).collect()] == [b""] * 3
    assert encode_texts(documents(spark, []), vocabulary).collect() == []
