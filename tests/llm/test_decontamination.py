"""Tests for benchmark decontamination. All benchmark items and documents are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, inline, lit
from xxhash import xxh64_intdigest

from stagedoor.llm.corpus import read_corpus_table
from stagedoor.llm.decontamination import (
    WINDOW_SIZES,
    find_benchmark_matches,
    find_block_collisions,
    build_block_masks,
    drop_contaminated,
    find_near_fingerprints,
    weighted_similarity,
    compute_window_fingerprints,
)
from stagedoor.operators.sizing import SMALL_INPUT_SETTING
from tests.llm.corpora import documents, apply_random_edits, generate_text
from tests.support import to_sorted_rows, settings

UINT64_MASK = 2**64 - 1


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


def reference_similarity(window, item):
    width = min(len(item), 5)
    window_shingles = [window[i : i + width] for i in range(len(window))]
    starts = [
        i
        for i in range(len(item) - width + 1)
        if item[i : i + width] in window_shingles
    ]
    return sum(
        len(item[i])
        for i in {start + offset for start in starts for offset in range(width)}
    ) / len("".join(item))


def reference_fingerprint(words):
    hashes = [xxh64_intdigest(word.encode(), 42) for word in words]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_best_match(words, item):
    """Return the best (similarity, start offset) among windows within Hamming distance 4, or None if below 0.8."""
    size = max(
        size
        for size in WINDOW_SIZES
        if size <= max(0.85 * len(item), min(len(item), 5))
    )
    doc_hashes, item_hashes = (
        [reference_fingerprint(w[i : i + size]) for i in range(len(w) - size + 1)]
        for w in (words, item)
    )
    starts = {
        i - j
        for i, a in enumerate(doc_hashes)
        for j, b in enumerate(item_hashes)
        if (a ^ b).bit_count() <= 4
    }
    candidates = [
        (reference_similarity(words[max(i, 0) : i + len(item)], item), -max(i, 0))
        for i in starts
    ]
    similarity, negated_start = max(candidates, default=(0, 0))
    return (similarity, -negated_start) if similarity >= 0.8 else None


def test_window_fingerprint_is_bitwise_majority_of_word_hashes(spark):
    words = generate_text(random.Random(0), 70).split() + ["same"] * 70
    sizes = [1, 3, 11, 63]
    hashes = [xxh64_intdigest(word.encode(), 42) for word in words]
    expected = {
        (i, size): sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes[i : i + size]) > size
        )
        for size in sizes
        for i in range(len(words) - size + 1)
    }
    result = compute_window_fingerprints(
        spark.createDataFrame([(1, words), (2, [])], "key int, words array<string>"),
        sizes,
    )
    assert {
        (row.at, row.size): row.fingerprint & UINT64_MASK for row in result.collect()
    } == expected


@pytest.mark.parametrize("sizes", [WINDOW_SIZES, (1, 3, 5, 7, 63), (15, 23, 31, 63)])
def test_codegen_methods_stay_below_jit_size_limit(spark, capsys, sizes):
    texts_df = spark.range(3).selectExpr(
        "struct(id, id AS content) AS key", "array(string(id)) AS words"
    )
    index_df = spark.sql("SELECT 1 AS key, 0 AS at, 0L AS fingerprint, 1 AS size")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        find_near_fingerprints(
            compute_window_fingerprints(texts_df, sizes), index_df, radius=4
        ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize("radius", [0, 4, 8])
def test_block_index_finds_all_fingerprints_within_hamming_radius(spark, radius):
    rng = random.Random(radius)
    values = [rng.getrandbits(64) for _ in range(10)]
    values += [
        rng.choice(values)
        ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 9)))
        for _ in range(300)
    ]
    rows = [(key, value - 2**63, 7) for key, value in enumerate(values)]
    fingerprints_df = spark.createDataFrame(
        rows, "key int, fingerprint bigint, size int"
    )
    actual = (
        find_near_fingerprints(fingerprints_df, fingerprints_df, radius)
        .select("window.key", "indexed.key")
        .collect()
    )
    expected = {
        (i, j)
        for i, a in enumerate(values)
        for j, b in enumerate(values)
        if (a ^ b).bit_count() <= radius
    }
    assert set(map(tuple, actual)) == expected


def test_similarity_weights_shared_shingle_words_by_length(spark):
    rng = random.Random(1)
    pairs = [
        [rng.choices(["a", "bbb"], k=rng.randint(1, 40)) for _ in range(2)]
        for _ in range(60)
    ]
    pairs_df = spark.createDataFrame(pairs, "ours array<string>, theirs array<string>")
    actual = pairs_df.select(
        weighted_similarity(col("ours"), col("theirs"), 5)
    ).collect()
    assert [value for (value,) in actual] == pytest.approx(
        [reference_similarity(*pair) for pair in pairs]
    )


def test_flags_only_exact_and_near_exact_item_matches(spark):
    rng = random.Random(2)
    short = generate_text(rng, 6)
    medium = generate_text(rng, 30)
    long = generate_text(rng, 120)
    benchmark = items(
        spark,
        [
            (1, short),
            (2, medium),
            (2, medium),
            (3, long),
            (4, None),
            (5, "?!"),
            (None, ""),
        ],
    )
    texts = {
        1: f"{generate_text(rng, 20)} {medium} {generate_text(rng, 20)}",
        2: f"{generate_text(rng, 30_000)}\n{short}",
        3: medium.upper().replace(" ", ",\n "),
        4: medium.split(" ", 2)[2],
        5: f"{generate_text(rng, 5)} {apply_random_edits(rng, long, 1)} {short}",
        6: f"{generate_text(rng, 20)} {medium.split(' ', 15)[15]}",
        7: " ".join(reversed(medium.split())),
        8: generate_text(rng, 500),
        9: "",
        10: None,
        None: short,
    }
    rows = [*texts.items(), (1, texts[1]), (1, "another text under the same id")]
    docs = documents(spark, rows).withColumns(
        {"key": lit(0), "row": lit(0), "matches": lit("taken")}
    )
    result = find_benchmark_matches(docs, benchmark).collect()

    actual = Counter(
        (row.doc_id, *(match.item_id for match in row.matches)) for row in result
    )
    expected_matches = [(1, 2), (1, 2), (2, 1), (3, 2), (4, 2), (5, 1, 3), (None, 1)]
    assert actual == Counter([*expected_matches, *zip([1, 6, 7, 8, 9, 10])])
    assert all(row.contaminated == bool(row.matches) for row in result)
    first_matches = {row.doc_id: row.matches[0][1:] for row in result if row.matches}
    assert (first_matches[1], first_matches[2]) == ((1.0, 20), (1.0, 30_000))
    assert first_matches[4] == (
        pytest.approx(reference_similarity(texts[4].split(), medium.split())),
        0,
    )


def test_empty_benchmark_or_corpus_drops_nothing(spark):
    assert to_sorted_rows(
        drop_contaminated(documents(spark, [(1, "a b c d e")]), items(spark, []))
    ) == [(1, "a b c d e")]
    assert (
        drop_contaminated(
            documents(spark, []), items(spark, [(1, "a b c d e")])
        ).collect()
        == []
    )


@pytest.mark.parametrize("small_input_bytes", [2**23, 0])
def test_matches_equal_brute_force_reference(spark, small_input_bytes):
    rng = random.Random(3)
    benchmark = list(
        enumerate(
            generate_text(rng, length).lower()
            for length in (1, 2, 4, 9, 14, 14, 20, 30)
        )
    )
    edited_items = [
        apply_random_edits(rng, text, min(edits, text.count(" ")))
        for _, text in benchmark
        for edits in (0, 1, 1, 2, 5)
    ]
    rows = list(
        enumerate(
            f"{generate_text(rng, rng.randint(0, 12))} {text} {generate_text(rng, 9)}".lower()
            for text in edited_items
        )
    )
    with settings(spark, {SMALL_INPUT_SETTING: str(small_input_bytes)}):
        result = find_benchmark_matches(
            documents(spark, rows), items(spark, benchmark)
        ).select("doc_id", inline("matches"))
    expected = {
        (doc_id, item_id): reference_best_match(text.split(), item.split())
        for doc_id, text in rows
        for item_id, item in benchmark
    }
    assert to_sorted_rows(result) == sorted(
        (*pair, *match) for pair, match in expected.items() if match
    )


def test_short_and_unsegmented_items_match_when_fully_contained(spark):
    question = "一个长方形的长是十七米宽是九米请问它的面积比周长的数值大多少平方"
    benchmark = items(spark, [(1, "what is seventeen squared"), (2, question)])
    texts = [
        "So, what is seventeen squared?",
        f"老师问{question}然后下课",
        "what is seventeen cubed",
        question[::-1],
    ]
    result = find_benchmark_matches(documents(spark, enumerate(texts)), benchmark)
    assert to_sorted_rows(result.select("doc_id", "matches.item_id")) == [
        (0, [1]),
        (1, [2]),
        (2, []),
        (3, []),
    ]


def test_recall_stays_high_after_single_word_edit(spark, data_root):
    rng = random.Random(0)
    benchmark = read_corpus_table(spark, f"{data_root}/sf0.1", "benchmark")
    item_texts = [" ".join(text.split()) for _, text in to_sorted_rows(benchmark)]
    contaminated = [
        (
            1,
            f"{generate_text(rng, 20)} {apply_random_edits(rng, text, 1)} {generate_text(rng, 20)}",
        )
        for text in item_texts * 10
    ]
    clean = [
        (0, " ".join(rng.sample(text.split(), len(text.split()))))
        for text in item_texts
    ]
    result = find_benchmark_matches(documents(spark, contaminated + clean), benchmark)
    detection_rates = dict(
        to_sorted_rows(
            result.groupBy("doc_id").agg(avg(col("contaminated").cast("int")))
        )
    )
    assert detection_rates[0] == 0 and detection_rates[1] >= 0.9


def test_join_keys_widen_with_index_size_without_losing_recall(spark):
    def make_fingerprints_df(count, salt):
        return spark.range(count).selectExpr(
            "id AS key", f"xxhash64(id, {salt}) AS fingerprint", "7 AS size"
        )

    collision_rates = [
        find_block_collisions(
            make_fingerprints_df(2000, 0), make_fingerprints_df(index_size, 1), 4
        ).count()
        / 2000
        for index_size in (2_000, 200_000)
    ]
    assert collision_rates[1] < 3 * collision_rates[0]
    rng = random.Random(0)
    for masks in (
        build_block_masks(4, index_size) for index_size in (10**3, 10**5, 10**7, 10**9)
    ):
        differences = (
            sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2000)
        )
        assert all(
            any(not difference & mask for mask in masks) for difference in differences
        )
