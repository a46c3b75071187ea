"""Exact and MinHash-based Jaccard similarity self-joins that avoid comparing all pairs.

The exact join sorts items by ascending frequency. If two sets overlap enough, their first few common items lie
within a short prefix of each. With low-cardinality items such as shows, a single prefix item is not
selective, so a signature combines several. To limit the number of combinations for a large set,
items are hashed into buckets (the ``colour`` column) and only combined within a bucket: among
``num_buckets * (width - 1) + 1`` common items, ``width`` must fall in the same bucket. Every similar
pair therefore shares a signature. (Partitioned k-wise prefix filtering; Wang et al., SIGMOD 2016.)

Each set also has a 64-bit fingerprint in which every item flips one bit. The Hamming distance between two
fingerprints is a lower bound on the number of differing items, which cheaply prunes most false positives.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stagedoor.operators.sizing import repartition_for_fanout
from stagedoor.storage.scratch import materialize

# Target rows per salt value when spreading one side of a skewed join key across tasks.
ROWS_PER_SALT = 500

# Assumed factor by which each additional signature item reduces random matches.
_RARITY_PER_ITEM = 30
# The equivalent factor for each additional hash value in a MinHash band.
_RARITY_PER_MINIMUM = 6
# Overlaps of up to this bit length use one bucket; each additional bit doubles the bucket count.
_SINGLE_COLOUR_BITS = 4
# Estimated signatures per set. Only used to size the tasks that sort them.
_SIGNATURES_PER_SET = 50
_ITEM_BIT = "shiftleft(1L, pmod(hash(item), 64))"


@dataclass(frozen=True)
class SimilarSets:
    """Result of a similarity join. Owners of identical sets form one group, identified by its minimum owner.

    members: ``owner`` and its ``group``.
    groups: ``group``, its number of ``owners``, its ``items`` and their ``size``.
    links: one row per similar pair of groups (``left``, ``right``), with the sizes of their
        intersection (``shared``) and union (``either``).
    """

    members: DataFrame
    groups: DataFrame
    links: DataFrame

    def owner_pairs(self) -> DataFrame:
        """Return all pairs of owners with similar or identical sets, with ``left`` < ``right``."""
        multi_owner_groups = self.groups.filter("owners > 1")
        self_links = multi_owner_groups.selectExpr(
            "group AS left", "group AS right", "size AS shared", "size AS either"
        )
        salt_counts = self.groups.select(
            col("group").alias("left"), _salt_count("owners").alias("lanes")
        )
        owners = self.members.selectExpr("group AS left", "owner AS first").join(
            salt_counts, "left"
        )
        left_owners = owners.select("left", "first", _hash_salt("first").alias("lane"))
        links = (
            self.links.unionByName(self_links)
            .join(salt_counts, "left")
            .withColumn("lane", _explode_salts())
        )
        right_owners = self.members.selectExpr("group AS right", "owner AS second")
        pairs = repartition_for_fanout(
            links.join(right_owners, "right"), "left", "lane"
        ).join(left_owners, ["left", "lane"])
        return pairs.filter("left != right OR first < second").selectExpr(
            "least(first, second) AS left",
            "greatest(first, second) AS right",
            "shared",
            "either",
        )


def find_similar_sets(
    sets: DataFrame, min_overlap: int, min_jaccard: Fraction, width: int | None = None
) -> SimilarSets:
    """Find all pairs of sets with at least ``min_overlap`` common items and ``min_jaccard`` similarity.

    ``sets`` has one row per ``owner``, with ``items`` as a sorted array without duplicates. ``width``,
    the number of items per signature, only affects performance; by default it grows with the number of sets.
    """

    def build_prefix_signatures(groups: DataFrame) -> DataFrame:
        default_width = math.ceil(math.log(groups.count() + 2, _RARITY_PER_ITEM))
        return _build_signatures(
            groups, min_overlap, min_jaccard, min(min_overlap, width or default_width)
        )

    return _link_similar_sets(sets, min_overlap, min_jaccard, build_prefix_signatures)


def find_similar_sets_minhash(
    sets: DataFrame,
    min_overlap: int,
    min_jaccard: Fraction,
    false_negative_rate: float = 0.01,
) -> SimilarSets:
    """Approximate ``find_similar_sets`` using banded MinHash LSH.

    Pairs exactly at the threshold are missed at ``false_negative_rate``, more similar pairs less often,
    and identical sets never. Every candidate is verified exactly. The band size grows with the
    number of sets, so that each set has about one random collision per band.
    """

    def build_minhash_signatures(groups: DataFrame) -> DataFrame:
        band_size = math.ceil(math.log(groups.count() + 2, _RARITY_PER_MINIMUM))
        num_bands = math.ceil(-math.log(false_negative_rate) / min_jaccard**band_size)
        minhash_expr = (
            "array_min(transform(hashes, value -> xxhash64(band, place, value)))"
        )
        hashed = groups.selectExpr(
            f"struct(size, group, aggregate(items, 0L, (bits, item) -> bits ^ {_ITEM_BIT}) AS fingerprint) AS signer",
            "transform(items, item -> xxhash64(item)) AS hashes",
        )
        return (
            repartition_for_fanout(hashed)
            .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
            .selectExpr(
                "signer",
                f"xxhash64(transform(sequence(1, {band_size}), place -> {minhash_expr})) AS signature",
                "true AS as_smaller",
            )
        )

    return _link_similar_sets(sets, min_overlap, min_jaccard, build_minhash_signatures)


def _link_similar_sets(
    sets: DataFrame,
    min_overlap: int,
    min_jaccard: Fraction,
    signature_fn: Callable[[DataFrame], DataFrame],
) -> SimilarSets:
    eligible = materialize(sets.filter(array_size("items") >= min_overlap))
    grouped = eligible.groupBy("items").agg(
        F.min("owner").alias("group"), count("*").alias("owners")
    )
    groups = materialize(grouped.withColumn("size", array_size("items").cast("bigint")))
    members = eligible.join(groups, "items").select("owner", "group")

    candidates = _find_candidate_pairs(signature_fn(groups), min_jaccard)
    left, right = (
        groups.selectExpr(f"group AS {side}", f"items AS {side}_items")
        for side in ("left", "right")
    )
    pairs = candidates.join(left, "left").join(right, "right")
    intersection_size = array_size(array_intersect("left_items", "right_items")).cast(
        "bigint"
    )
    union_size = array_size("left_items") + array_size("right_items") - col("shared")
    scored = pairs.withColumn("shared", intersection_size).select(
        "left", "right", "shared", union_size.alias("either")
    )
    links = scored.filter(
        (col("shared") >= min_overlap)
        & _meets_ratio(col("shared"), col("either"), min_jaccard)
    )
    return SimilarSets(members, groups, materialize(links))


def _sort_tokens_by_rarity(groups: DataFrame) -> DataFrame:
    """Return each group's ``fingerprint`` and its hashed items as ``tokens``, sorted by ascending frequency."""
    group_items = groups.select("group", "size", explode("items").alias("item"))
    frequencies = group_items.groupBy("item").agg(count("*").alias("holders"))
    sorted_items = sort_array(
        collect_list(struct("holders", "item", xxhash64("item").alias("token")))
    )
    fingerprint = expr(f"bit_xor({_ITEM_BIT})")
    grouped = repartition_for_fanout(
        group_items.join(frequencies, "item"), "group"
    ).groupBy("group", "size")
    return grouped.agg(
        sorted_items["token"].alias("tokens"), fingerprint.alias("fingerprint")
    )


def _build_signatures(
    groups: DataFrame, min_overlap: int, min_jaccard: Fraction, width: int
) -> DataFrame:
    """Return one row per set (``signer``) and prefix ``signature``.

    ``as_smaller`` flags signatures that also apply when the set is the smaller of a pair. The smaller
    set must share more of its items, so a shorter prefix is enough. This avoids generating candidates
    among many sets that share a common subset but each have too many other items.
    """
    required_overlap = greatest(_ceil_fraction_of_size(min_jaccard), lit(min_overlap))
    overlap_as_smaller = greatest(
        _ceil_fraction_of_size(2 * min_jaccard / (1 + min_jaccard)), lit(min_overlap)
    )

    # Both sets in a pair must use the same buckets, so the bucket count depends on their overlap.
    # Each set emits signatures for every level that its overlaps can fall in.
    levels = explode(
        sequence(_overlap_level(required_overlap), _overlap_level(col("size")))
    )
    num_buckets = expr("shiftleft(1, level)")
    level_start = when(col("level") > 0, num_buckets * 2 ** (_SINGLE_COLOUR_BITS - 1))

    def get_bucket_prefix(overlap: Column) -> Column:
        length = (
            col("size") - greatest(overlap, level_start) + num_buckets * (width - 1) + 1
        )
        prefix = F.slice("tokens", 1, length.cast("int"))
        return F.filter(prefix, lambda token: pmod(token, num_buckets) == col("colour"))

    signatures = (
        _sort_tokens_by_rarity(groups)
        .withColumn("level", levels)
        .withColumn("colour", explode(sequence(lit(0), num_buckets - 1)))
        .withColumn("rest", get_bucket_prefix(required_overlap))
        .select(
            struct("size", "group", "fingerprint").alias("signer"),
            (
                array_size("rest") - array_size(get_bucket_prefix(overlap_as_smaller))
            ).alias("tail"),
            col("level").cast("bigint").alias("signature"),
            "rest",
        )
    )
    for _ in range(width):
        signatures = signatures.select(
            "*", posexplode("rest").alias("index", "token")
        ).selectExpr(
            "signer",
            "tail",
            "xxhash64(signature, token) AS signature",
            "slice(rest, index + 2, size(rest)) AS rest",
        )
    return signatures.selectExpr(
        "signer", "signature", "size(rest) >= tail AS as_smaller"
    )


def _find_candidate_pairs(signatures: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return pairs of groups that share a signature and pass the size and fingerprint filters.

    Frequent signatures are salted, and each set only joins the size bands in which it could meet ``min_jaccard``.
    """
    # Most signatures belong to a single set. Those are shuffled once and never materialized.
    signature_window = Window.partitionBy("signature")
    stats_cols = {
        "signers": count("*").over(signature_window),
        "usable": F.max("as_smaller").over(signature_window),
    }
    with_stats = repartition_for_fanout(
        signatures, "signature", growth=_SIGNATURES_PER_SET
    ).withColumns(stats_cols)
    joinable = with_stats.filter("signers > 1 AND usable")
    shared_signatures = materialize(
        joinable.select(*signatures.columns, _salt_count("signers").alias("lanes"))
    )
    join_keys = ["signature", "lane", "band"]
    size = col("signer.size")
    larger = shared_signatures.withColumns(
        {"lane": _hash_salt("signer"), "band": _size_band(size)}
    )
    max_match_size = floor(size * min_jaccard.denominator / min_jaccard.numerator)
    smaller = shared_signatures.filter("as_smaller").withColumn(
        "lane", _explode_salts()
    )
    smaller = smaller.withColumn(
        "band", explode(sequence(_size_band(size), _size_band(max_match_size)))
    )
    smaller = smaller.selectExpr(*join_keys, "signer AS smaller")
    larger = larger.selectExpr(*join_keys, "signer AS larger")
    pairs = repartition_for_fanout(smaller, *join_keys).join(
        repartition_for_fanout(larger, *join_keys), join_keys
    )

    total_size = expr("smaller.size + larger.size")
    min_difference = expr(
        "greatest(larger.size - smaller.size, bit_count(smaller.fingerprint ^ larger.fingerprint))"
    )
    candidates = pairs.filter("smaller < larger").filter(
        _meets_ratio(
            total_size - min_difference, total_size + min_difference, min_jaccard
        )
    )
    return candidates.selectExpr(
        "smaller.group AS left", "larger.group AS right"
    ).distinct()


def _size_band(size: Column) -> Column:
    return floor(4 * log2(size))


def _ceil_fraction_of_size(fraction: Fraction) -> Column:
    """Compute ``ceil(size * fraction)`` using integer arithmetic."""
    return expr(
        f"(size * {fraction.numerator} + {fraction.denominator - 1}) DIV {fraction.denominator}"
    )


def _meets_ratio(numerator: Column, denominator: Column, min_ratio: Fraction) -> Column:
    return numerator * min_ratio.denominator >= denominator * min_ratio.numerator


def _overlap_level(overlap: Column) -> Column:
    return greatest(F.length(F.bin(overlap)) - _SINGLE_COLOUR_BITS, lit(0))


def _salt_count(rows: str) -> Column:
    return ceil(col(rows) / ROWS_PER_SALT)


def _hash_salt(name: str) -> Column:
    return pmod(xxhash64(name), col("lanes"))


def _explode_salts() -> Column:
    return explode(sequence(lit(0), col("lanes") - 1))
