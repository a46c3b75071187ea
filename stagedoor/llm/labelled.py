"""Helpers shared by the quality and toxicity classifiers: bounded sampling of labelled texts and term hashing."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from stagedoor.llm.arrays import find_runs
from stagedoor.llm.corpus import column
from stagedoor.llm.texts import ByteBatch, map_text_slices, broadcast_model, span_hashes
from stagedoor.operators.ordering import with_exclusive_cumsum

# Every byte of a non-ASCII character counts as a letter.
WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
PUNCTUATION_BYTES = string.punctuation.encode()


@dataclass(frozen=True)
class SampleBounds:
    """Per-class limits on the size of the training sample. These also bound the model size."""

    rows: int
    text_bytes: int


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, bounds: SampleBounds
) -> DataFrame:
    """Sample distinct texts within ``bounds``, returning ``text``, ``label`` and the ``content`` hash used for sampling.

    Labels other than 0 and 1, and labels for null or unknown ids, are ignored. Conflicting labels for
    an id or a text are resolved by majority vote, with ties going to 1. Null text is treated as empty.
    """
    majority_label = (avg("label") >= 0.5).cast("int").alias("label")
    valid_labels = labels.select(
        "doc_id", column(label_col).cast("double").alias("label")
    ).filter("label IN (0, 1)")
    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text").withColumn(
        "content", xxhash64("text")
    )
    text_sizes = texts.selectExpr("doc_id", "content", "octet_length(text) AS size")
    labelled = text_sizes.join(
        valid_labels.groupBy("doc_id").agg(majority_label), "doc_id"
    )
    deduplicated = labelled.groupBy("content", "size").agg(
        F.min("doc_id").alias("doc_id"), majority_label
    )

    eligible = deduplicated.filter(col("size") <= bounds.text_bytes)
    negatives, positives = (
        eligible.filter(col("label") == value).orderBy("content").limit(bounds.rows)
        for value in (0, 1)
    )
    candidates = with_exclusive_cumsum(
        negatives.union(positives), "before", "size", ["label"], ["content"], large=True
    )
    sampled = candidates.filter(col("before") + col("size") <= bounds.text_bytes)
    return (
        texts.join(broadcast(sampled), ["doc_id", "content"])
        .select("content", "text", "label")
        .distinct()
    )


def hash_terms(
    texts: pa.Array | pa.ChunkedArray, *byte_classes: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the term hashes and each text's offset into them. A term is a run of bytes from one of ``byte_classes``."""
    class_lookup = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(byte_classes, 1):
        class_lookup[list(class_bytes)] = class_id
    raw = ByteBatch.of(texts, ending=b" ")
    class_ids = class_lookup[raw.data]
    starts, lengths = find_runs(class_ids)
    starts, lengths = starts[class_ids[starts] > 0], lengths[class_ids[starts] > 0]
    return span_hashes(raw.data, starts, starts + lengths), np.searchsorted(
        starts, raw.offsets
    )


def score_text(
    spark: SparkSession,
    model: Callable[[pa.Array], np.ndarray],
    text: Column | str = "text",
) -> Column:
    """Score each text with ``model``, which must be small enough to broadcast."""
    load_model = broadcast_model(spark, model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = load_model()
        return (
            map_text_slices(texts, lambda chunk: pa.array(predict(chunk)))
            for texts in batches
        )

    return arrow_udf(score, "double")(text)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
