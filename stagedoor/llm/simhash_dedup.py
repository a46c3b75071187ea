"""Near-duplicate detection with SimHash fingerprints (Charikar, STOC 2002) and a meet-in-the-middle search.

Two fingerprints within a given Hamming distance share a variant within half that distance of each,
rounded up for one and down for the other. Each fingerprint therefore emits all variants in its Hamming
ball, equal variants are shuffled together, and colliding pairs are deduplicated and verified.

Variants are bucketed by XOR-folding their bits. Folding is linear, so a ball of 2,081 variants maps to
only a few dozen buckets: the fingerprint is shuffled once per bucket and expanded after the shuffle.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, lit, struct, xxhash64
from xxhash import xxh64_intdigest

from stagedoor.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    find,
    lengths_to_offsets,
    owners,
    slice_by_size,
    concat_ranges,
    find_runs,
    segment_sums,
)
from stagedoor.llm.corpus import column
from stagedoor.llm.texts import TokenizedBatch, map_text_slices, lower_ascii
from stagedoor.operators.graphs import connected_components, compute_local_stars
from stagedoor.operators.sizing import repartition_for_fanout
from stagedoor.storage.scratch import materialize

_SEED = 42
# Target number of variants per bucket, used to choose the bucket count.
BUCKET_VARIANTS = 2_000_000
_VARIANTS_PER_BATCH = 200_000


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a text's word shingles, after lowercasing ASCII letters.

    A text shorter than ``shingle_words`` is a single shingle. Null texts and texts with no words hash to 0.
    """
    fingerprint_slice = partial(_compute_fingerprints, shingle_words)
    return arrow_udf(lambda texts: map_text_slices(texts, fingerprint_slice), "bigint")(
        text
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Texts with no words are
    matched like any other. Rows with a null id are grouped too, but never supply the component id; a group
    of only such rows has a null ``component_id``. Other columns are ignored. Empty input returns no rows.
    """
    return _group_near_duplicates(docs, shingle_words, max_distance).selectExpr(
        "doc_id", "fingerprint", "first.doc_id component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, even if ids are duplicated or null."""
    canonical_df = (
        _group_near_duplicates(docs, shingle_words, max_distance)
        .select(col("first").alias("identity"))
        .distinct()
    )
    keyed_df = docs.select(
        _row_sort_key().alias("identity"),
        struct(*map(column, docs.columns)).alias("row"),
    )
    return (
        keyed_df.dropDuplicates(["identity"])
        .join(canonical_df, "identity", "left_semi")
        .select("row.*")
    )


def build_fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges between distinct fingerprints that yield the same components as all pairs within ``max_distance``."""
    flip_masks = _hamming_ball_masks((max_distance + 1) // 2)
    target_buckets = fingerprints.count() * len(flip_masks) / BUCKET_VARIANTS
    bucket_bits = math.ceil(
        math.log2(
            max(
                target_buckets,
                fingerprints.sparkSession.sparkContext.defaultParallelism,
                2,
            )
        )
    )
    fold_exprs = [
        f"(shiftrightunsigned(fingerprint, {shift}) & {(1 << bucket_bits) - 1})"
        for shift in range(0, 64, bucket_bits)
    ]
    bucket_deltas = lit(np.unique(_xor_fold(flip_masks, bucket_bits)).astype(np.int64))
    bucketed_df = fingerprints.select(
        "fingerprint", explode(bucket_deltas).alias("step")
    )
    bucketed_df = bucketed_df.selectExpr(
        "fingerprint", f"step ^ {' ^ '.join(fold_exprs)} AS bucket"
    )

    def build_bucket_edges(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        bucket_fingerprints = group["fingerprint"].to_numpy().view(np.uint64)
        pairs = _find_colliding_pairs(
            bucket_fingerprints, key[0].as_py(), bucket_bits, flip_masks, max_distance
        )
        return pa.table(
            list(compute_local_stars(*pairs.view(np.int64))),
            names=["fingerprint", "other"],
        )

    return (
        repartition_for_fanout(bucketed_df, "bucket")
        .groupBy("bucket")
        .applyInArrow(build_bucket_edges, "fingerprint bigint, other bigint")
    )


def _row_sort_key() -> Column:
    """Return a sort key that orders rows by id, nulls last, with a hash of the text as the tiebreaker."""
    return struct(
        col("doc_id").isNull().alias("missing"),
        "doc_id",
        xxhash64("text").alias("content"),
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``, with the smallest sort key in its group as ``first``."""
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        docs.select(_row_sort_key().alias("identity"), fingerprint_col)
    )
    # Documents with the same fingerprint collapse into a single node.
    nodes_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    # Materialize so that no task needs two Python workers, one to find edges and another to merge them.
    edges_df = materialize(build_fingerprint_edges(nodes_df, max_distance))
    components_df = connected_components(edges_df).toDF("fingerprint", "component")
    connected_df = nodes_df.join(components_df, "fingerprint")
    canonical_df = connected_df.groupBy("component").agg(F.min("first").alias("first"))
    nodes_df = nodes_df.join(components_df, "fingerprint", "left_anti").unionByName(
        components_df.join(canonical_df, "component").drop("component")
    )
    return fingerprints_df.join(nodes_df, "fingerprint").select(
        "identity.doc_id", "fingerprint", "first"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = TokenizedBatch.of(lower_ascii(texts))
    word_counts = np.diff(words.offsets)
    shingle_sizes = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_sizes + 1, 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    spans = zip(
        words.bounds[starts].tolist(),
        (words.bounds[starts + np.repeat(shingle_sizes, shingle_counts)] - 1).tolist(),
    )
    data = words.data.tobytes()
    hashes = np.array(
        [xxh64_intdigest(data[start:end], _SEED) for start, end in spans], "<u8"
    )

    offsets = lengths_to_offsets(shingle_counts)
    fingerprints = np.zeros(len(texts), np.uint64)
    for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T.copy()):
        for bit in range(8):
            fingerprints |= (
                2 * segment_sums(values >> bit & 1, offsets) > shingle_counts
            ).astype(np.uint64) << 8 * byte_idx + bit
    return pa.array(fingerprints.view(np.int64))


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return every 64-bit mask with at most ``radius`` bits set."""
    masks = (
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in combinations(range(64), size)
    )
    return np.fromiter(masks, np.uint64)


def _xor_fold(values: np.ndarray, bits: int) -> np.ndarray:
    return np.bitwise_xor.reduce(
        [values >> shift & (1 << bits) - 1 for shift in range(0, 64, bits)]
    )


def _find_colliding_pairs(
    fingerprints: np.ndarray,
    bucket: int,
    bucket_bits: int,
    flip_masks: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return the distinct, verified fingerprint pairs that share a variant in this bucket, as a 2 x N array.

    A fingerprint within ``max_distance // 2`` of a variant is within ``max_distance`` of all others that
    generate it. Linking those to one such *hub* connects them without enumerating every pair.
    """
    bucket_deltas = _xor_fold(fingerprints, bucket_bits) ^ np.uint64(bucket)

    def iter_variants(masks: np.ndarray):
        masks = masks[np.argsort(_xor_fold(masks, bucket_bits))]
        starts, ends = (
            np.searchsorted(_xor_fold(masks, bucket_bits), bucket_deltas, side)
            for side in ("left", "right")
        )
        for batch in slice_by_size(ends - starts, _VARIANTS_PER_BATCH):
            counts = ends[batch] - starts[batch]
            fingerprint_idx = batch.start + owners(counts)
            yield fingerprints[fingerprint_idx] ^ masks[
                concat_ranges(starts[batch], counts)
            ], fingerprint_idx

    hub_variants, hub_idx = map(
        np.concatenate,
        zip(
            *iter_variants(
                flip_masks[np.bitwise_count(flip_masks) <= max_distance // 2]
            )
        ),
    )
    order = np.lexsort([fingerprints[hub_idx], hub_variants])
    order = order[run_start_mask(hub_variants[order])]
    hub_variants = hub_variants[order]
    hub_idx = hub_idx[order]

    # Most variants match no hub, so prefilter with one probe of a sparse hash table to avoid searching for them.
    shift = 64 - (32 * len(hub_variants) + 1).bit_length()
    occupied = np.zeros(1 << 64 - shift, bool)
    occupied[hub_variants * GOLDEN_RATIO_64 >> shift] = True

    pairs = []
    for variants, fingerprint_idx in iter_variants(flip_masks):
        is_candidate = occupied[variants * GOLDEN_RATIO_64 >> shift]
        match_idx = find(hub_variants, variants[is_candidate])
        pair_keys = np.sort(
            fingerprint_idx[is_candidate][match_idx >= 0] * len(fingerprints)
            + hub_idx[match_idx[match_idx >= 0]]
        )
        candidate_pairs = fingerprints[
            np.stack(np.divmod(pair_keys[find_runs(pair_keys)[0]], len(fingerprints)))
        ]
        distance = np.bitwise_count(candidate_pairs[0] ^ candidate_pairs[1])
        pairs.append(candidate_pairs[:, (distance > 0) & (distance <= max_distance)])
    return np.concatenate(pairs, axis=1)
