"""Jobs that run each corpus operator on the stored tables with production settings and return a compact report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    broadcast,
    col,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from stagedoor.llm.byte_bpe import Vocabulary, encode_and_decode
from stagedoor.llm.centroid_clustering import cluster_points, quantize_embeddings
from stagedoor.llm.chat_format import format_conversations
from stagedoor.llm.corpus import read_corpus_table, in_fold, split_words
from stagedoor.llm.decontamination import find_benchmark_matches
from stagedoor.llm.exact_dedup import find_exact_duplicates
from stagedoor.llm.lexical_search import LexicalIndex
from stagedoor.llm.lm_scoring import TrigramModel
from stagedoor.llm.quality_classifier import QualityModel
from stagedoor.llm.quality_rules import apply_quality_rules
from stagedoor.llm.simhash_dedup import find_near_duplicate_groups
from stagedoor.llm.substring_dedup import remove_repeated_passages
from stagedoor.llm.suffix_dedup import remove_repeated_bytes
from stagedoor.llm.toxicity import ToxicityModel
from stagedoor.llm.word_ids import WordIds


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents, and report word counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(_read_texts(spark, data_dir), window_words=13)
    digest = sha2(array_join(split_words("kept_text"), " "), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of the token ids and the decoded text."""
    return encode_and_decode(
        _read_texts(spark, data_dir), Vocabulary.load()
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, and report byte counts and a digest of the remainder."""
    cleaned = remove_repeated_bytes(_read_texts(spark, data_dir), min_bytes=50)
    return cleaned.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) n_spans",
        "sha2(kept_bytes, 256) kept_sha256",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, match count and best match. Ties go to the highest ``item_id``."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    best_match = array_max(
        transform(
            "matches", lambda match: struct(match["similarity"], match["item_id"])
        )
    )
    results = find_benchmark_matches(docs, benchmark).withColumn(
        "closest", best_match.cast("struct<value: double, id: bigint>")
    )
    return results.selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(matches)) n_items",
        "closest.id item_id",
        "closest.value similarity",
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training text with assistant spans, dropping snapshots of longer conversations."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text metrics, the amount of per-source boilerplate removed, and whether it is kept."""
    results = apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents"), host="source"
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    removed_line_count = size("removed_lines").cast("bigint").alias("n_removed_lines")
    return results.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        removed_line_count,
        "n_removed_words",
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on four fifths of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", in_fold(1, 5).alias("held_out")
    )
    vocabulary = WordIds.fit(docs.filter("NOT held_out"))
    encoded = vocabulary.encode(docs)
    scored = TrigramModel.fit(
        encoded.filter("NOT held_out"), vocabulary.frequencies
    ).score(encoded)
    train_tokens = (
        lit(vocabulary.frequencies.tokens).cast("bigint").alias("train_tokens")
    )
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the labels of two thirds of the corpus."""
    return _classify_documents(
        spark, data_dir, QualityModel, held_out=in_fold(1, 3), threshold=0.5
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on the labels of three quarters of the corpus."""
    return _classify_documents(
        spark, data_dir, ToxicityModel, held_out=in_fold(2, 4), threshold=0.3
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint and near-duplicate group, linking pairs within Hamming distance 3."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def ranked_lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 matching documents for each benchmark item."""
    index = LexicalIndex.build(_read_texts(spark, data_dir))
    return index.search(
        read_corpus_table(spark, data_dir, "benchmark"), top=50, id_column="item_id"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate group after whitespace normalization, and whether the document is kept."""
    return find_exact_duplicates(_read_texts(spark, data_dir))


def centroid_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 40 clusters, and report cluster inertia, total inertia and the centroid digest."""
    points = quantize_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), dimensions=64, scale=256
    )
    clustering = cluster_points(points, clusters=40, iterations=5, seed=2)
    digest = (
        "sha2(array_join(cast(centroid AS array<string>), ','), 256) AS centroid_sha256"
    )
    clusters = clustering.clusters().selectExpr(
        "cluster", "cluster_inertia", f"{sum(clustering.inertia)}L AS inertia", digest
    )
    joined = clustering.assignments.join(broadcast(clusters), "cluster")
    return joined.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def _classify_documents(
    spark: SparkSession,
    data_dir: str,
    model_cls: type[QualityModel | ToxicityModel],
    held_out: Column,
    threshold: float,
) -> DataFrame:
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = model_cls.fit(docs, labels.filter(~held_out)).score(docs)
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
