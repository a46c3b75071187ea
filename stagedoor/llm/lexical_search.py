"""BM25 search with integer scores over a segmented inverted index.

Building postings needs no shuffle: each task indexes its own documents into size-bounded segments, so
posting lists stay short even for a term that occurs in every document. A search shuffles only the posting
lists of the query terms, ranks each segment independently (see ``top_scores``), and merges the top hits.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    lit,
    ln,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stagedoor.llm.arrays import (
    to_binary_array,
    factorize,
    to_list_array,
    numbers,
    lengths_to_offsets,
    owners,
    find_runs,
    whole,
)
from stagedoor.llm.corpus import column
from stagedoor.llm.texts import ByteBatch, lower_ascii, iter_text_slices
from stagedoor.llm.top_scores import PostingLists, find_top_documents
from stagedoor.operators.sizing import (
    broadcast_if_small,
    repartition_for_fanout,
    repartition_if_small,
)
from stagedoor.operators.survivors import top_per_key
from stagedoor.storage.scratch import materialize

# Matches runs of ASCII letters, ASCII digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SEGMENT_BYTES = 12 << 20
QUERY_BLOCK_TERMS = 200_000

_IS_TERM_BYTE = np.array([value > 127 or chr(value).isalnum() for value in range(256)])
# Memory overhead per document, in addition to its text.
_ROW_BYTES = 64
_POSTINGS_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "documents": pa.int32(),
        "places": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "length": pa.int64(),
    }
)
_TASK_KEYS = ("segment", "block")
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: ``k1`` in tenths, ``b`` in hundredths. Integer scores make ranks independent of summation order."""

    k1_tenths: int = 20
    b_percent: int = 50

    def length_norms(
        self, doc_lengths: np.ndarray, documents: int, total_length: int
    ) -> np.ndarray:
        relative_lengths = (
            self.b_percent * length * documents // total_length
            for length in doc_lengths.tolist()
        )
        return 100 - self.b_percent + np.fromiter(relative_lengths, np.int64)

    def saturation(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the term frequency saturation factor, in millionths."""
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index: the ``postings``, the number of ``documents`` with any terms, and their total term count.

    Each row is the posting list of one ``term`` in one ``segment``: its document frequency (``documents``),
    segment-local document ordinals (``places``) and term frequencies (``counts``). Each segment also has
    a metadata row with a null term, which stores the id and length of every document.
    """

    postings: DataFrame
    documents: int
    total_length: int

    @classmethod
    def build(cls, docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> LexicalIndex:
        """Index each ``text`` in full, lowercasing ASCII letters. Only ``text`` and ``doc_id`` are read.

        Each row is a document, even if its id is null or duplicated. Texts that are null or have no terms
        are neither counted nor searchable. Texts are never split, so each must fit in a single task.
        """
        texts = repartition_if_small(
            docs.selectExpr("bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text")
        )
        return cls.of(
            materialize(
                texts.mapInArrow(
                    partial(_index_partition, segment_bytes),
                    from_arrow_schema(_POSTINGS_SCHEMA),
                )
            )
        )

    @classmethod
    def of(cls, postings: DataFrame) -> LexicalIndex:
        """Create an index from previously saved postings."""
        num_docs, total_length = (
            postings.where("term IS NULL")
            .agg(F.sum("documents"), F.sum("length"))
            .first()
        )
        return cls(postings, num_docs or 0, total_length or 0)

    def search(
        self,
        queries: DataFrame,
        top: int = 50,
        id_column: str = "query_id",
        scoring: Bm25 = Bm25(),
        block_terms: int = QUERY_BLOCK_TERMS,
    ) -> DataFrame:
        """Return ``rank``, ``doc_id`` and ``score`` of the ``top`` documents with a positive score for each query id.

        Ties are broken by ascending ``doc_id``, nulls last. The terms of a query's ``text`` are
        deduplicated, and rows that share an id, including null, form one query. A query with no indexed
        terms returns no rows, and the result is empty if either input is. Each task searches one segment
        with a block of queries totalling about ``block_terms`` terms.
        """
        terms = queries.select(
            column(id_column).cast("bigint").alias("query_id"),
            explode(extract_terms("text")),
        )
        terms = materialize(terms.toDF("query_id", "term").distinct())
        num_blocks = max(1, math.ceil(terms.count() / block_terms))
        terms = terms.withColumn("block", pmod(F.hash("query_id"), lit(num_blocks)))

        metadata = self.postings.where("term IS NULL").withColumn(
            "block", explode(lit(list(range(num_blocks))))
        )
        matched_postings = self.postings.join(
            broadcast_if_small(self._weights(terms)), "term"
        )
        query_groups = terms.groupBy("block", "query_id").agg(
            collect_list("term").alias("terms")
        )
        query_groups = metadata.select(*_TASK_KEYS).join(
            broadcast_if_small(query_groups), "block"
        )

        inputs = (
            matched_postings.unionByName(metadata, allowMissingColumns=True),
            query_groups,
        )
        posting_groups, query_groups = (
            repartition_for_fanout(df.toDF(*df.columns), *_TASK_KEYS).groupBy(
                *_TASK_KEYS
            )
            for df in inputs
        )
        search_segment = partial(
            _search_segment, scoring, self.documents, self.total_length, top
        )
        hits = posting_groups.cogroup(query_groups).applyInArrow(
            lambda rows, block: search_segment(rows, block),
            from_arrow_schema(_HITS_SCHEMA),
        )
        top_hits = top_per_key(
            hits, ["query_id"], [desc("score"), asc_nulls_last("doc_id")], top
        )
        return top_hits.select(
            col("query_id").alias(id_column),
            expr("int(place) AS rank"),
            "doc_id",
            "score",
        )

    def _weights(self, terms: DataFrame) -> DataFrame:
        """Return the inverse document frequency, in thousandths, of each indexed ``term`` in each query ``block``."""
        matched_postings = self.postings.join(
            broadcast_if_small(terms.select("term").distinct()), "term"
        )
        idf_ratio = lit(2.0 * self.documents + 2) / (2 * F.sum("documents") + 1)
        weights = matched_postings.groupBy("term").agg(
            floor(1000 * ln(idf_ratio)).alias("weight")
        )
        return materialize(
            terms.select("term", "block").distinct().join(weights, "term")
        )


def extract_terms(text: Column | str) -> Column:
    lowercased = translate(
        make_valid_utf8(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(TERM_PATTERN), 0)


def _index_partition(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment_index, docs in enumerate(_iter_segments(batches, segment_bytes)):
        yield from _build_postings(
            TaskContext.get().partitionId() << 32 | segment_index, docs
        )


def _iter_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], segment_bytes // 16 + 1)
    ):
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes + _ROW_BYTES * len(chunk)
        if buffered_bytes >= segment_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _tokenize(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the terms of all texts in order, and the term count of each text."""
    raw = ByteBatch.of(lower_ascii(texts), ending=b" ")
    term_mask = _IS_TERM_BYTE[raw.data]
    boundaries = np.flatnonzero(np.diff(term_mask, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    return to_binary_array(
        lengths_to_offsets(ends - starts), raw.data[term_mask]
    ), np.diff(np.searchsorted(starts, raw.offsets))


def _build_postings(segment_id: int, docs: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield one segment's posting lists and metadata row. Document ordinals follow the tie-breaking order."""
    docs = docs.sort_by("doc_id")
    token_chunks, doc_lengths = zip(
        *(_tokenize(docs["text"][rows]) for rows in iter_text_slices(docs["text"]))
    )
    terms, term_ids = factorize(pa.chunked_array(token_chunks))
    if not len(terms):
        return
    doc_lengths = np.concatenate(doc_lengths)
    doc_ids = whole(docs["doc_id"]).filter(doc_lengths > 0)
    doc_lengths = doc_lengths[doc_lengths > 0]
    occurrences = term_ids << 32 | owners(doc_lengths)
    occurrences.sort()
    run_starts, term_freqs = find_runs(occurrences)
    postings = occurrences[run_starts]
    doc_freqs = np.bincount(postings >> 32)

    def build_batch(
        doc_counts: np.ndarray, **columns: pa.Array | list
    ) -> pa.RecordBatch:
        columns |= {
            "segment": np.full(len(doc_counts), segment_id),
            "documents": doc_counts.astype(np.int32),
        }
        arrays = [
            columns.get(field.name, pa.nulls(len(doc_counts), field.type))
            for field in _POSTINGS_SCHEMA
        ]
        return pa.record_batch(arrays, schema=_POSTINGS_SCHEMA)

    offsets = lengths_to_offsets(doc_freqs)
    metadata_offsets = np.array([0, len(doc_lengths)])
    ordinals, term_freqs = (
        to_list_array(offsets, values.astype(np.int32))
        for values in (postings, term_freqs)
    )
    yield build_batch(
        doc_freqs, term=terms.cast(pa.string()), places=ordinals, counts=term_freqs
    )
    metadata = {
        "doc_ids": to_list_array(metadata_offsets, doc_ids),
        "counts": to_list_array(metadata_offsets, doc_lengths.astype(np.int32)),
    }
    yield build_batch(metadata_offsets[1:], length=[len(occurrences)], **metadata)


def _search_segment(
    scoring: Bm25,
    documents: int,
    total_length: int,
    top: int,
    rows: pa.Table,
    queries: pa.Table,
) -> pa.Table:
    metadata = rows.filter(pc.field("term").is_null())
    postings = rows.filter(pc.field("weight") > 0)
    if not len(postings):
        return _HITS_SCHEMA.empty_table()
    norms = scoring.length_norms(
        numbers(pc.list_flatten(metadata["counts"])), documents, total_length
    )
    ordinals, term_freqs = (
        numbers(pc.list_flatten(postings[name])).astype(np.int64)
        for name in ("places", "counts")
    )
    doc_freqs = numbers(postings["documents"])
    scores = np.repeat(numbers(postings["weight"]), doc_freqs) * scoring.saturation(
        term_freqs, norms[ordinals]
    )

    query_terms = whole(queries["terms"])
    term_indices = numbers(
        pc.index_in(query_terms.flatten(), whole(postings["term"])).fill_null(-1)
    )
    query_indices = owners(numbers(query_terms.value_lengths()))
    index = PostingLists(lengths_to_offsets(doc_freqs), ordinals, scores, len(norms))
    hit_queries, hit_ordinals, hit_scores = find_top_documents(
        index, query_indices[term_indices >= 0], term_indices[term_indices >= 0], top
    )
    doc_ids = pc.list_flatten(metadata["doc_ids"]).take(hit_ordinals)
    return pa.table(
        [queries["query_id"].take(hit_queries), doc_ids, hit_scores],
        schema=_HITS_SCHEMA,
    )
