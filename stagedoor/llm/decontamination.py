"""Detect benchmark contamination in documents using only built-in DataFrame functions.

1. Compute a SimHash for sliding word windows at every position of every document. Item lengths are
   rounded down to a few fixed window sizes, and each item is indexed by all its windows of that size.
2. Split fingerprints into more blocks than the Hamming radius. Two fingerprints within the radius
   differ in at most that many blocks, so an equi-join on each combination of the remaining blocks finds
   all such pairs (Norouzi et al., CVPR 2012). Larger indexes use more blocks, giving wider join keys.
3. Use each hit to locate the item's start in the document. Verify the window of exactly the item's
   length against the item by computing the exact weight of the item's words in shared shingles.

An item is always a candidate if a document contains all of it or a contiguous 85% of its words.
An item with internal edits is a candidate if any window's fingerprint stays within the radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from stagedoor.functions import evaluate_once
from stagedoor.llm.corpus import column, row_key, left_join_results
from stagedoor.operators.combine import union_by_name
from stagedoor.operators.sizing import broadcast_if_small, has_small_input
from stagedoor.storage.scratch import materialize

# Sizes are odd to avoid ties in the per-bit majority vote.
WINDOW_SIZES = (1, 3, 5, 7, 11, 15, 23, 31, 47, 63)
WINDOW_RATIO = 0.85

# Thai, Lao, Burmese, Khmer, kana and Han are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPT_CHARS = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_WORD_CHARS = r"\p{L}\p{M}\p{N}"
# Each character class starts with a literal range, so most characters skip the Unicode category lookup.
_TERM_PATTERN = rf"[a-z[{_WORD_CHARS}&&[^{_UNSPACED_SCRIPT_CHARS}]]]+|[\u0E00-\x{{3FFFF}}&&[{_WORD_CHARS}]]"
_EACH_NIBBLE = 0x1111111111111111
_EACH_BYTE = 0x0101010101010101
# More words per tile would overflow a four-bit counter into the sign bit.
_TILE_WORDS = 7
# A pass that spans more entries of WINDOW_SIZES generates a method too large for the JVM to compile.
_STEPS_PER_PASS = 5
# Maximum size, in 64-bit words, of the key bitmap that is broadcast when the index itself is too large.
_PREFILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for matching a document window to an item: Hamming distance first, then shingle similarity."""

    radius: int = 4
    shingle_words: int = 5
    min_similarity: float = 0.8


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Add ``contaminated`` and ``matches``: each matched ``item_id`` with its best ``similarity`` and ``first_word``.

    Case and punctuation are ignored. An item shorter than a shingle is treated as one shingle, so it
    matches wherever it appears in full. Items without words and null texts never match. Similarity
    ties resolve to the earliest position. Each row is evaluated on its own full text regardless of
    its id, and that text must fit in one task. Items that share an id are reported as one. An empty
    benchmark flags no documents, and empty input returns no rows.
    """
    joined = left_join_results(
        docs, row_key("text"), _find_verified_matches(docs, benchmark, thresholds)
    )
    matches = col("matches")
    return joined.withColumns(
        {"contaminated": matches.isNotNull(), "matches": coalesce(matches, array())}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Drop the rows that ``find_benchmark_matches`` flags and return the rest unchanged."""
    keyed_rows = docs.select(
        row_key("text").alias("key"), struct(*map(column, docs.columns)).alias("row")
    )
    return keyed_rows.join(
        _find_verified_matches(docs, benchmark, thresholds), "key", "left_anti"
    ).select("row.*")


def compute_window_fingerprints(texts: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return the ``key``, start position ``at``, ``fingerprint`` and ``size`` of each sliding window over ``words``."""
    hashed = texts.select(
        "key", transform("words", lambda word: xxhash64(word)).alias("hashes")
    )
    # An inner explode would make Spark hash every text a second time, just to drop the empty ones early.
    starts = hashed.select(
        "key", "hashes", posexplode_outer("hashes").alias("at", "hash")
    )

    def compute_pass(pass_sizes: list[int]) -> DataFrame:
        simhash_exprs = (
            f"{_simhash_sql(size, pass_sizes)} AS window_{size}" for size in pass_sizes
        )
        fingerprints = starts.selectExpr(
            "key", "at", "size(hashes) - at AS room", *simhash_exprs
        )
        explode_expr = posexplode(array(*fingerprints.columns[3:])).alias(
            "step", "fingerprint"
        )
        exploded = fingerprints.select("key", "at", "room", explode_expr)
        return (
            exploded.withColumn("size", lit(pass_sizes)[col("step")])
            .filter("size <= room")
            .drop("step", "room")
        )

    passes = []
    for size in sizes:
        if (
            not passes
            or WINDOW_SIZES.index(size)
            >= WINDOW_SIZES.index(passes[-1][0]) + _STEPS_PER_PASS
        ):
            passes.append([])
        passes[-1].append(size)
    return union_by_name(map(compute_pass, passes))


def build_block_masks(radius: int, num_entries: int) -> list[int]:
    """Build join key bitmasks such that fingerprints within the radius share at least one key.

    More blocks mean more key lookups per window, but fewer index entries per key.
    """

    def estimate_rows_per_window(num_blocks: int) -> float:
        return math.comb(num_blocks, radius) * (
            1 + num_entries / 2 ** (64 // num_blocks * (num_blocks - radius))
        )

    num_blocks = min(range(radius + 1, 65), key=estimate_rows_per_window)
    boundaries = [64 * block // num_blocks for block in range(num_blocks + 1)]
    masks = map(
        sum,
        combinations(
            [(1 << high) - (1 << low) for low, high in pairwise(boundaries)],
            num_blocks - radius,
        ),
    )
    return [mask - (mask >> 63 << 64) for mask in masks]


def find_block_collisions(
    windows: DataFrame, indexed: DataFrame, radius: int
) -> DataFrame:
    """Join each ``window`` to every ``indexed`` window that shares a block key, with one row per shared key."""
    indexed = materialize(indexed)
    masks = build_block_masks(
        radius, indexed.groupBy("size").count().agg(F.max("count")).first()[0] or 0
    )

    def add_block_keys(fingerprints: DataFrame) -> DataFrame:
        masked = fingerprints.withColumn(
            "mask", explode(lit(masks).cast("array<bigint>"))
        )
        # Encode the window size in the bits outside the mask.
        return masked.withColumn(
            "block", expr(f"xxhash64(fingerprint & mask | size * {_EACH_BYTE} & ~mask)")
        )

    probes = add_block_keys(windows)
    index = materialize(add_block_keys(indexed))
    if not has_small_input(index):
        # Almost all windows have no match, so prefilter them before the shuffle.
        word_index = expr(f"shiftright(block, 6) & {_PREFILTER_WORDS - 1}")
        bit_sql = "shiftleft(1L, int(block & 63))"
        bitmap = index.groupBy(word_index.alias("word")).agg(
            expr(f"bit_or({bit_sql})").alias("bits")
        )
        probes = (
            probes.withColumn("word", word_index)
            .join(broadcast(bitmap), "word")
            .filter(f"bits & {bit_sql} != 0")
        )
    return probes.alias("window").join(
        broadcast_if_small(index).alias("indexed"), "block"
    )


def find_near_fingerprints(
    windows: DataFrame, indexed: DataFrame, radius: int
) -> DataFrame:
    """Join each ``window`` to same-size ``indexed`` windows within the radius, with one row per shared key."""
    is_near = f"bit_count(window.fingerprint ^ indexed.fingerprint) <= {radius} AND window.size - indexed.size = 0"
    return find_block_collisions(windows, indexed, radius).filter(is_near)


def weighted_similarity(window: Column, item: Column, shingle_words: int) -> Column:
    """Return the fraction of the item's characters covered by shingles that also occur in the window.

    Both inputs are word arrays. Overlapping shingles count each word once, so a changed word costs
    only its own weight rather than that of a whole shingle.
    """
    width = least(F.size(item), lit(shingle_words))

    def build_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(F.size(words) - width + 1, lit(1)))
        return transform(
            starts, lambda pos: array_join(F.slice(words, pos, width), " ")
        )

    def flag_shared(item_shingles: Column) -> Column:
        missing_shingles = array_except(item_shingles, build_shingles(window))
        return evaluate_once(
            missing_shingles,
            lambda missing: transform(
                item_shingles, lambda shingle: ~array_contains(missing, shingle)
            ),
        )

    def is_covered(flags: Column, pos: Column) -> Column:
        return array_contains(
            F.slice(flags, greatest(pos + 2 - width, lit(1)), least(pos + 1, width)),
            True,
        )

    covered_words = evaluate_once(
        evaluate_once(build_shingles(item), flag_shared),
        lambda flags: F.filter(item, lambda _, pos: is_covered(flags, pos)),
    )
    return try_divide(
        *(length(array_join(words, "")) for words in (covered_words, item))
    )


def _find_verified_matches(
    docs: DataFrame, benchmark: DataFrame, thresholds: MatchThresholds
) -> DataFrame:
    """Return the ``key`` and ``matches`` of each contaminated row."""
    items = _items(benchmark, thresholds.shingle_words)
    sizes = (
        sorted(row.size for row in items.select("size").distinct().collect())
        or WINDOW_SIZES[:1]
    )
    indexed = compute_window_fingerprints(items, sizes).join(
        items.select("key", "size", "length"), ["key", "size"]
    )
    texts = docs.select(row_key("text").alias("key"), "text")

    hits = find_near_fingerprints(
        compute_window_fingerprints(texts.withColumn("words", _extract_terms()), sizes),
        indexed,
        thresholds.radius,
    )
    spans = hits.selectExpr(
        "window.key",
        "struct(indexed.key AS item, window.at - indexed.at AS start, length) place",
    )
    candidates = materialize(
        spans.groupBy("key").agg(collect_set("place").alias("places"))
    )

    candidate_docs = texts.join(broadcast_if_small(candidates), "key").select(
        "key", "places", _extract_terms().alias("words")
    )
    windows = candidate_docs.select("key", "words", inline("places")).selectExpr(
        "key",
        "item",
        "greatest(start, 0) AS first_word",
        "slice(words, greatest(start, 0) + 1, length + least(start, 0)) AS window",
    )
    pairs = windows.join(
        broadcast_if_small(items.selectExpr("key AS item", "words")), "item"
    )
    similarity = weighted_similarity(
        col("window"), col("words"), thresholds.shingle_words
    )
    scored = pairs.withColumn("similarity", similarity)
    best_matches = scored.groupBy("key", "item.item_id").agg(
        F.max("similarity").alias("similarity"),
        expr("max_by(first_word, struct(similarity, -first_word))").alias("first_word"),
    )
    matches = sort_array(
        collect_list(struct("item_id", "similarity", "first_word"))
    ).alias("matches")
    verified = (
        best_matches.filter(col("similarity") >= thresholds.min_similarity)
        .groupBy("key")
        .agg(matches)
    )
    return broadcast_if_small(materialize(verified))


def _extract_terms() -> Column:
    return regexp_extract_all(lower(coalesce("text", lit(""))), lit(_TERM_PATTERN), 0)


def _items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return the distinct non-empty items, each with the largest window size within ``WINDOW_RATIO`` of its length.

    For short items, the limit is raised to one shingle or the whole item, whichever is shorter.
    """
    items = benchmark.select(
        expr("struct(item_id, xxhash64(text) AS content) AS key"),
        _extract_terms().alias("words"),
    )
    items = items.distinct().withColumn("length", F.size("words")).filter("length > 0")
    max_size = greatest(
        WINDOW_RATIO * col("length"), least("length", lit(shingle_words))
    )
    eligible_sizes = F.filter(lit(list(WINDOW_SIZES)), lambda size: size <= max_size)
    return materialize(items.withColumn("size", array_max(eligible_sizes)))


def _simhash_sql(size: int, sizes: Sequence[int]) -> str:
    """Build SQL for the bitwise majority of ``size`` values of ``hashes``, starting at position ``at``.

    Bits are counted in parallel using packed counters: sixteen four-bit counters per integer within
    a tile of words, then eight one-byte counters across tiles. Tiles are shared across window
    sizes, so Spark computes each only once.
    """
    tile_starts = [
        start
        for low, high in pairwise([0, *sizes])
        for start in range(low, high, _TILE_WORDS)
        if start < size
    ]

    def sum_sql(terms: Iterable[str]) -> str:
        return f"({' + '.join(terms)})"

    def nibble_counts_sql(tile: range, bit: int) -> str:
        hashes = (f"coalesce(get(hashes, at + {offset}), 0L)" for offset in tile)
        return sum_sql(
            f"(shiftrightunsigned({value}, {bit}) & {_EACH_NIBBLE})" for value in hashes
        )

    def majority_sql(bit: int) -> str:
        tiles = (
            nibble_counts_sql(range(low, high), bit % 4)
            for low, high in pairwise([*tile_starts, size])
        )
        counts = sum_sql(
            f"(shiftrightunsigned({tile}, {bit // 4 * 4}) & {15 * _EACH_BYTE})"
            for tile in tiles
        )
        # Bias each counter so that it reaches 64 exactly when more than half of the word hashes have the bit set.
        return f"shiftleft(shiftrightunsigned({counts} + {(63 - size // 2) * _EACH_BYTE}, 6) & {_EACH_BYTE}, {bit})"

    return " | ".join(majority_sql(bit) for bit in range(8))
