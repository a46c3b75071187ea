"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes a session, the previous stage's output and the directory of input tables.
All stages except the last preserve their input columns. See the operators' docstrings for how they
handle null and very long texts, missing or duplicate ids and empty tables. Extra columns pass
through regardless of their names, and no stage modifies the session configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from stagedoor.llm.byte_bpe import Vocabulary, encode_and_decode
from stagedoor.llm.corpus import column, read_corpus_table
from stagedoor.llm.decontamination import drop_contaminated
from stagedoor.llm.quality_classifier import QualityModel
from stagedoor.llm.simhash_dedup import drop_near_duplicates
from stagedoor.llm.substring_dedup import remove_repeated_passages
from stagedoor.session import rebind_to_session, create_isolated_session
from stagedoor.storage import files
from stagedoor.storage.commits import CommitFolder
from stagedoor.storage.scratch import create_scratch_folder

# Executors and their Python workers retain their peak memory across stages, so every stage uses small batches.
BATCH_BYTES = 2 << 20


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop those it rejects. Without labels, keep all."""
    docs = _with_small_batches(docs)
    return QualityModel.fit(docs, read_corpus_table(spark, sf_dir, "labels")).accepted(
        docs
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(
        _with_small_batches(docs), shingle_words=3, max_distance=3
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages from all but the first document containing them, and update ``n_chars``.

    Documents with every word removed are dropped. Those with none removed, even empty ones, are unchanged.
    """
    docs = _with_small_batches(docs)
    passthrough = struct(
        *(column(name) for name in docs.columns if name != "text")
    ).alias("row")
    deduped = remove_repeated_passages(
        docs.select("doc_id", "text", passthrough),
        window_words=13,
        block_bytes=BATCH_BYTES,
    )
    is_changed = col("n_removed") > 0
    length = when(is_changed, F.length("kept_text")).otherwise(col("row.n_chars"))
    updated_columns = {"text": col("kept_text"), "n_chars": length}
    remaining = deduped.filter(~is_changed | (col("n_removed") < col("n_words")))
    return remaining.select(
        *(
            updated_columns.get(name, col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that contains a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``token_ids`` and whether the tokens decode to the original text.

    A null text produces no tokens.
    """
    return encode_and_decode(
        _with_small_batches(docs.select("doc_id", "text")), Vocabulary.load()
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "decoded = binary(coalesce(text, '')) AS round_trip",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the stored documents, committing each stage's output as Parquet and reading it back.

    Rerunning with the same ``work_dir`` resumes after the last committed stage.
    A checkpoint written by this run is deleted as soon as the next one is committed.
    """
    work_dir = work_dir or create_scratch_folder(spark, "pipeline")
    checkpoints = [CommitFolder(spark, f"{work_dir}/{name}") for name, _ in STAGES]
    completed_stages = max(
        (
            index
            for index, checkpoint in enumerate(checkpoints, 1)
            if checkpoint.latest()
        ),
        default=0,
    )
    for index in range(completed_stages, len(STAGES)):
        docs = (
            checkpoints[index - 1].read_latest()
            if index
            else read_corpus_table(spark, sf_dir, "documents")
        )
        checkpoints[index].replace(STAGES[index][1](spark, docs, sf_dir))
        if index:
            files.delete_if_owned(spark, checkpoints[index - 1].latest())
    return checkpoints[-1].read_latest()


def _with_small_batches(docs: DataFrame) -> DataFrame:
    settings = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    return rebind_to_session(create_isolated_session(docs.sparkSession, settings), docs)
