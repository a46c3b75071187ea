"""Score texts with an unpruned trigram language model.

    vocabulary = WordIds.fit(training)
    model = TrigramModel.fit(vocabulary.encode(training), vocabulary.frequencies)
    scored = model.score(vocabulary.encode(docs))

Each order is interpolated with the next lower order under a Dirichlet prior (MacKay and Peto, 1995):
``P(w | h) = (c(h w) + a * P(w | shorter h)) / (c(h) + a)``. The prior weight ``a`` grows with
``c(h)``, like the number of distinct continuations. Probabilities are quantised to one byte each.

The model grows with the corpus, so it is never broadcast or loaded by a single task. It is a folder of
tries (see ``ngram_trie``), sharded by a trigram's first two words; a context of two frequent words is
salted across several shards. Each block of texts sends lookup requests for its distinct trigrams to their shards.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagedoor.llm import arrays
from stagedoor.llm.arrays import (
    to_binary_array,
    run_start_mask,
    numbers,
    lengths_to_offsets,
    owners,
    slice_by_size,
    concat_ranges,
    find_runs,
    segment_sums,
)
from stagedoor.llm.blocks import DocumentBlocks, materialize
from stagedoor.llm.ngram_trie import NgramTrie
from stagedoor.llm.parcels import (
    apply_per_recipient,
    pack,
    message_schema,
    senders,
    unpack,
)
from stagedoor.llm.texts import ByteBatch, iter_text_slices
from stagedoor.llm.varints import from_varints, to_varints
from stagedoor.llm.word_ids import END, UNKNOWN, Frequencies
from stagedoor.operators.combine import union_by_name
from stagedoor.storage import files
from stagedoor.storage.scratch import create_scratch_folder

SHARD_TOKENS = 500_000
PRIOR_FACTOR, PRIOR_EXPONENT = 4.0, 0.75

# Codebook from byte to probability. Resolution is finest near 1, where the most used values lie; the last code is zero.
_DECADES, _ZERO, _ONE = 14, 255, 0
_PROBABILITIES = np.append(10 ** (-_DECADES * np.linspace(0, 1, _ZERO) ** 2), 0)

_TRIGRAM_SCHEMA = message_schema(rows="binary")
_BYTES_PER_ID = 2
# Lookup requests are three times the size of the texts, so they run in waves to limit the data in flight.
_LOOKUP_WAVES = 2


@dataclass(frozen=True)
class Sharding:
    """Assigns trigrams to shards."""

    frequencies: Frequencies
    shard_tokens: int

    @property
    def count(self) -> int:
        return self.frequencies.tokens // self.shard_tokens + 1

    def lanes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the number of salt buckets per context, using its rarer word's count as an upper bound on its own."""
        tokens_per_salt = max(1, self.shard_tokens // 4)
        counts = self.frequencies.counts
        first_ids = self.frequencies.first_ids
        first_rare_id = first_ids[(counts < tokens_per_salt) & (first_ids > END)].min(
            initial=np.iinfo(np.int64).max
        )
        hot_rows = np.flatnonzero(np.maximum(first, second) < first_rare_id)
        num_salts = np.ones(len(first), np.int64)
        num_salts[hot_rows] += (
            np.minimum(
                self.frequencies.of(first[hot_rows]),
                self.frequencies.of(second[hot_rows]),
            )
            // tokens_per_salt
        )
        return np.minimum(num_salts, self.count)

    def of_lane(
        self, first: np.ndarray, second: np.ndarray, salt: np.ndarray
    ) -> np.ndarray:
        return ((_hash_columns(first, second) >> 2).view(np.int64) + salt) % self.count

    def of(
        self, first: np.ndarray, second: np.ndarray, third: np.ndarray
    ) -> np.ndarray:
        return self.of_lane(first, second, third % self.lanes(first, second))


@dataclass(frozen=True)
class TrigramModel:
    """A sharded trigram model. ``shards`` maps each ``shard`` to the ``path`` of its trie."""

    sharding: Sharding
    shards: DataFrame

    @classmethod
    def fit(
        cls,
        encoded: DataFrame,
        frequencies: Frequencies,
        folder: str | None = None,
        shard_tokens: int = SHARD_TOKENS,
    ) -> TrigramModel:
        """Count all trigrams in ``word_ids``. ``frequencies`` must have been computed from the same texts.

        The tries are written to ``folder``, which must exist and be accessible to all executors; it defaults to scratch space.
        """
        sharding = Sharding(frequencies, shard_tokens)
        texts = encoded.select("word_ids")
        salted_contexts = texts.mapInArrow(
            partial(_count_salted_contexts, sharding), "first long, second long, n long"
        )
        context_totals = salted_contexts.groupBy("first", "second").agg(
            F.sum("n").alias("n")
        )
        counts = texts.mapInArrow(
            partial(_emit_trigram_counts, sharding), _TRIGRAM_SCHEMA
        ).union(
            context_totals.mapInArrow(
                partial(_emit_context_totals, sharding), _TRIGRAM_SCHEMA
            )
        )
        spark = encoded.sparkSession
        write_shard = partial(
            _write_shard,
            frequencies,
            files.to_uri(spark, folder or create_scratch_folder(spark, "trigrams")),
        )
        return cls(
            sharding,
            materialize(
                apply_per_recipient(counts, write_shard, "shard bigint, path string")
            ),
        )

    def score(self, encoded: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``n_known`` and two log10 probabilities: ``base_score`` (unigram) and ``score`` (trigram).

        A null or empty text consists of just the end token. Unknown words share one small probability, so
        scores are always finite. Rows are scored independently, regardless of their ids, and each text
        must fit in a single task. Empty input returns no rows.
        """
        blocks = DocumentBlocks.of(
            encoded, _BYTES_PER_ID * self.sharding.shard_tokens, text="word_ids"
        )
        replies = union_by_name(
            materialize(self._replies(wave)) for wave in blocks.waves(_LOOKUP_WAVES)
        )
        schema = "n_tokens bigint, n_known bigint, base_score double, score double"
        return blocks.annotate(
            replies, partial(_aggregate_scores, self.sharding), schema
        )

    def _replies(self, blocks: DocumentBlocks) -> DataFrame:
        requests = blocks.send(
            partial(_build_lookup_requests, self.sharding), _TRIGRAM_SCHEMA
        ).groupBy("recipient")
        return requests.cogroup(self.shards.groupBy("shard")).applyInArrow(
            _look_up, _TRIGRAM_SCHEMA
        )


def _hash_columns(*columns: np.ndarray) -> np.ndarray:
    combined = np.zeros(len(columns[0]), np.uint64)
    for values in columns:
        combined = (combined + values.view(np.uint64)) * arrays.GOLDEN_RATIO_64
    return arrays.mix64(combined)


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers. Sorting values packed with their indices is faster than argsort."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(values, kind="stable")
    return (
        np.sort(values << index_bits | np.arange(len(values))) & (1 << index_bits) - 1
    )


def _distinct_trigrams(
    sharding: Sharding, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct trigrams sorted by shard, their shards, and the index of the trigram centred on each token.

    END pads both sides of a text and is always followed by END. A rare hash collision can leave
    duplicate trigrams, which is harmless.
    """
    trigrams = (
        np.roll(word_ids, 1),
        word_ids,
        np.where(word_ids == END, END, np.roll(word_ids, -1)),
    )
    shards = sharding.of(*trigrams)
    hash_bits = max(8, 63 - len(word_ids).bit_length() - sharding.count.bit_length())
    order = _stable_argsort(
        shards << hash_bits
        | (_hash_columns(*trigrams) >> 64 - hash_bits).view(np.int64)
    )
    rows = np.stack([*trigrams, shards], axis=1).take(order, axis=0)
    is_run_start = run_start_mask(*rows.T[:3])
    inverse_indices = np.empty_like(order)
    inverse_indices[order] = np.cumsum(is_run_start) - 1
    rows = rows.compress(is_run_start, axis=0)
    return rows[:, :3], rows[:, 3], inverse_indices


def _pack_records(shards: np.ndarray, sender: int, records: np.ndarray) -> pa.Table:
    """Pack records into one varint-encoded message per shard. The records must be sorted by shard."""
    starts, sizes = find_runs(shards)
    return pack(
        shards[starts],
        sender,
        rows=to_varints(records.ravel(), lengths_to_offsets(sizes) * records.shape[1]),
    )


def _iter_id_slices(
    batches: Iterator[pa.RecordBatch], sharding: Sharding
) -> Iterator[np.ndarray]:
    for batch in batches:
        for chunk in iter_text_slices(
            batch["word_ids"], _BYTES_PER_ID * sharding.shard_tokens
        ):
            yield from_varints(batch["word_ids"][chunk])[0]


def _emit_trigram_counts(
    sharding: Sharding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for word_ids in _iter_id_slices(batches, sharding):
        trigrams, shards, inverse_indices = _distinct_trigrams(sharding, word_ids)
        yield from _pack_records(
            shards, 0, np.column_stack([trigrams, np.bincount(inverse_indices)])
        ).to_batches()


def _count_salted_contexts(
    sharding: Sharding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for word_ids in _iter_id_slices(batches, sharding):
        previous_ids = np.roll(word_ids, 1)
        contexts = pa.table({"first": previous_ids, "second": word_ids}).filter(
            sharding.lanes(previous_ids, word_ids) > 1
        )
        counts = contexts.group_by(["first", "second"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from counts.rename_columns({"count_all": "n"}).to_batches()


def _emit_context_totals(
    sharding: Sharding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Send each salted context's total to all its shards, with UNKNOWN (absent from training) as a sentinel third word."""
    for batch in batches:
        first, second, totals = map(numbers, batch.columns)
        num_salts = sharding.lanes(first, second)
        for chunk in slice_by_size(num_salts, sharding.shard_tokens):
            indices = chunk.start + owners(num_salts[chunk])
            shards = sharding.of_lane(
                first[indices], second[indices], concat_ranges(0, num_salts[chunk])
            )
            indices = indices[_stable_argsort(shards)]
            records = np.column_stack(
                [
                    first[indices],
                    second[indices],
                    np.full(len(indices), UNKNOWN),
                    totals[indices],
                ]
            )
            yield from _pack_records(np.sort(shards), 0, records).to_batches()


def _prior_weight(context_counts: np.ndarray) -> np.ndarray:
    return PRIOR_FACTOR * np.maximum(context_counts, 1) ** PRIOR_EXPONENT


def _quantise(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(
        (_ZERO - 1) * np.sqrt(np.minimum(-np.log10(probabilities) / _DECADES, 1))
    ).astype(np.uint8)


def _write_shard(
    frequencies: Frequencies, folder: str, shard: int, parcels: pa.Table
) -> pa.Table:
    records = from_varints(unpack(parcels, "rows"))[0].reshape(-1, 4)
    for position in (2, 1, 0):
        records = records.take(_stable_argsort(records[:, position]), axis=0)
    *words, counts = records.T
    starts = np.flatnonzero(run_start_mask(*words))
    first, second, third = (values[starts] for values in words)
    counts = np.add.reduceat(counts, starts)

    context_starts, num_children = find_runs(first, second)
    totals = np.where(
        third[context_starts] == UNKNOWN,
        counts[context_starts],
        np.add.reduceat(counts, context_starts),
    )
    prior_weights = _prior_weight(totals)
    first_counts = frequencies.of(first[context_starts])
    trigram_codes = _quantise(counts / np.repeat(totals + prior_weights, num_children))
    trigram_codes[third == UNKNOWN] = _ZERO
    trie = NgramTrie.build(
        [first, second, third],
        bigram=_quantise(totals / (first_counts + _prior_weight(first_counts))),
        backoff=_quantise(prior_weights / (totals + prior_weights)),
        trigram=trigram_codes,
    )
    # Each task attempt writes to a unique file, and only a successful attempt's path is recorded.
    path = f"{folder}/shard-{shard}-{uuid.uuid4().hex}.arrow"
    trie.save(path)
    return pa.table({"shard": [shard], "path": [path]})


def _build_lookup_requests(sharding: Sharding, block: int, rows: pa.Table) -> pa.Table:
    trigrams, shards, _ = _distinct_trigrams(sharding, from_varints(rows["text"])[0])
    return _pack_records(shards, block, trigrams)


def _look_up(key: tuple[pa.Scalar], questions: pa.Table, shard: pa.Table) -> pa.Table:
    """Return three bytes per trigram: its context's bigram probability and backoff weight, and its own probability."""
    words, offsets = from_varints(unpack(questions, "rows"))
    trigrams = words.reshape(-1, 3)
    # Sort by first word so that lookups access each trie level sequentially.
    order = _stable_argsort(trigrams[:, 0])
    codes = np.tile(np.array([_ZERO, _ONE, _ZERO], np.uint8), (len(trigrams), 1))
    for path in shard["path"].to_pylist():
        trie = NgramTrie.open(path)
        nodes = trie.find(trigrams.take(order, axis=0).T)
        for column, name, level_nodes in zip(
            codes.T, ("bigram", "backoff", "trigram"), nodes[[1, 1, 2]]
        ):
            column[order[level_nodes >= 0]] = trie.arrays[name][
                level_nodes[level_nodes >= 0]
            ]
    return pack(
        senders(questions, "rows"),
        key[0].as_py(),
        rows=to_binary_array(offsets, codes.ravel()),
    )


def _aggregate_scores(
    sharding: Sharding, rows: pa.Table, replies: pa.Table
) -> dict[str, np.ndarray]:
    word_ids, offsets = from_varints(rows["text"])
    *_, inverse_indices = _distinct_trigrams(sharding, word_ids)
    codes = ByteBatch.of(unpack(replies.sort_by("sender"), "rows")).data.reshape(-1, 3)
    bigram, backoff, trigram = _PROBABILITIES[codes.take(inverse_indices, axis=0).T]

    counts = sharding.frequencies.of(word_ids)
    prior_weights = _prior_weight(counts)
    unigram_probs = sharding.frequencies.probabilities(counts)
    bigram_probs = (
        bigram + np.roll(prior_weights / (counts + prior_weights), 1) * unigram_probs
    )
    # A token's two-word context was looked up with the previous token. The first token of a text has none.
    trigram_probs = np.roll(trigram, 1) + np.roll(backoff, 1) * bigram_probs
    trigram_probs[offsets[:-1]] = bigram_probs[offsets[:-1]]
    return {
        "n_tokens": np.diff(offsets),
        "n_known": segment_sums(counts > 0, offsets),
        "base_score": segment_sums(np.log10(unigram_probs), offsets),
        "score": segment_sums(np.log10(trigram_probs), offsets),
    }
