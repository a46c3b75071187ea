"""Rule-based quality filtering and per-host boilerplate removal, using only built-in DataFrame functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    flatten,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from stagedoor.functions import evaluate_once
from stagedoor.llm.corpus import (
    WORD_PATTERN,
    column,
    row_key,
    left_join_results,
    split_words,
)
from stagedoor.operators.sizing import broadcast_if_small
from stagedoor.storage.scratch import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WORDS = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Rule thresholds. A line is boilerplate if it occurs in more than ``max_line_documents`` distinct texts of a host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 6
    max_removed_percent: int = 50


def with_text_stats(docs: DataFrame) -> DataFrame:
    """Add per-document text statistics, all of which are 0 for a null or blank text.

    The columns are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and
    duplicate an earlier line) and ``n_repeat_words`` (words covered by a trigram that occurs more than once).
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_stats(words: Column) -> Column:
        stats = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": evaluate_once(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in stats.items())
        )

    with_stats = docs.withColumn(
        "n_words", evaluate_once(split_words(text), compute_stats)
    )
    stat_names = with_stats.schema["n_words"].dataType.names
    return with_stats.withColumns({name: col("n_words")[name] for name in stat_names})


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the text statistics, ``base_failed``, ``removed_lines``, ``n_removed_words``, ``kept_text`` and ``kept``.

    A document fails the base rules if it is too short or too repetitive. Otherwise it is kept, unless
    stripping its host's boilerplate lines removes too many words or leaves too few. Line comparison
    ignores case, spacing and numeric values. Exact duplicates of a text count as one document, so
    duplicating a good text does not turn it into boilerplate.

    A null text is treated as empty and fails. Rows with a null host are grouped as one host. Ids may be
    duplicated or missing. Empty input returns no rows.
    """
    join_key = row_key(column(host).isNull(), column(host), "text")
    boilerplate = materialize(
        _find_boilerplate(docs, join_key, column(host), limits.max_line_documents)
    )
    joined = left_join_results(
        with_text_stats(docs), join_key, broadcast_if_small(boilerplate)
    )

    n_words = col("n_words")
    n_removed = coalesce("n_removed_words", lit(0))
    removed_lines = coalesce("removed_lines", array())
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    boilerplate_failed = (n_words - n_removed < limits.min_words) | (
        100 * n_removed > limits.max_removed_percent * n_words
    )
    return joined.withColumns(
        {
            "base_failed": base_failed,
            "removed_lines": removed_lines,
            "n_removed_words": n_removed,
            "kept_text": evaluate_once(
                split("text", "\n"), lambda lines: _remove_lines(lines, removed_lines)
            ),
            "kept": ~base_failed & ~boilerplate_failed,
        }
    )


def _find_boilerplate(
    docs: DataFrame, join_key: Column, host: Column, max_documents: int
) -> DataFrame:
    """Return the ``key``, boilerplate line numbers and boilerplate word count of each row that contains boilerplate."""
    lines = docs.select(join_key.alias("key"), host.alias("host"), "text")
    lines = lines.select(
        "key",
        "host",
        posexplode(split(regexp_replace(lower("text"), "[0-9]+", "0"), "\n")),
    )
    lines = lines.filter(col("col").rlike(WORD_PATTERN)).withColumn(
        "words", split_words("col")
    )
    lines = materialize(
        lines.selectExpr(
            "key",
            "xxhash64(host IS NULL, host, words) AS line",
            "pos AS number",
            "size(words) AS words",
        )
    )
    # The distinct count partitions by line and text first, so neither a host nor a line becomes a hot key.
    doc_counts = lines.groupBy("line").agg(
        count_distinct("key.content").alias("documents")
    )
    frequent_lines = materialize(
        doc_counts.filter(col("documents") > max_documents).select("line")
    )
    boilerplate = (
        lines.join(broadcast_if_small(frequent_lines), "line", "left_semi")
        .drop("line")
        .distinct()
    )
    return boilerplate.groupBy("key").agg(
        sort_array(collect_list("number")).alias("removed_lines"),
        F.sum("words").alias("n_removed_words"),
    )


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    remaining = array_except(transform(lines, lambda _, index: index), line_numbers)
    return array_join(transform(remaining, lambda index: lines[index]), "\n")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. The n-grams are sorted so that duplicates are adjacent."""

    def build_ngram(start: Column) -> Column:
        text = concat_ws(
            " ", *(words[start + offset] for offset in range(_REPEAT_WORDS))
        )
        return struct(text.alias("text"), start.alias("at"))

    def find_duplicates(ngrams: Column) -> Column:
        return F.filter(
            ngrams,
            lambda ngram, i: (ngram["text"] == get(ngrams, i - 1)["text"])
            | (ngram["text"] == get(ngrams, i + 1)["text"]),
        )

    ngrams = sort_array(
        transform(sequence(lit(0), size(words) - _REPEAT_WORDS), build_ngram)
    )
    covered_positions = transform(
        evaluate_once(ngrams, find_duplicates),
        lambda ngram: sequence(ngram["at"], ngram["at"] + _REPEAT_WORDS - 1),
    )
    return when(
        size(words) > _REPEAT_WORDS, size(array_distinct(flatten(covered_positions)))
    ).otherwise(0)
