from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql.functions import lit

from stagedoor.llm.quality_rules import QualityThresholds, apply_quality_rules
from tests.llm.corpora import generate_text, generate_edge_case_corpus, split_words

SCHEMA = "doc_id bigint, text string, source string"
RESULT_COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed n_removed_words kept_text kept".split()


def reference_quality_results(rows):
    def normalize_line(line):
        return tuple(split_words(re.sub("[0-9]+", "0", line.lower())))

    docs_by_line = defaultdict(set)
    for _, text, host in rows:
        for line in filter(normalize_line, (text or "").split("\n")):
            docs_by_line[host, normalize_line(line)].add(text)
    for doc_id, text, host in rows:
        words, lines = split_words(text), (text or "").split("\n")
        trigrams = list(zip(words, words[1:], words[2:]))
        counts, nonblank_lines = Counter(trigrams), [
            line for line in lines if split_words(line)
        ]
        n_repeat_words = len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        )
        failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
        kept_text = text and "\n".join(
            line for line in lines if len(docs_by_line[host, normalize_line(line)]) <= 6
        )
        n_kept = len(split_words(kept_text))
        n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        metrics = (
            len(words),
            len("".join(words)),
            n_symbols,
            len(nonblank_lines) - len(set(nonblank_lines)),
            n_repeat_words,
        )
        yield doc_id, *metrics, failed, len(
            words
        ) - n_kept, kept_text, not failed and n_kept >= 50 and 2 * n_kept >= len(words)


def test_metrics_and_filter_results_match_reference(spark):
    rng = random.Random(3)
    banner = generate_text(rng, 60)
    rows = [
        (doc_id, text, rng.choice(["a", "b", None]))
        for doc_id, text in generate_edge_case_corpus()
    ]
    for i in range(40):
        body = generate_text(rng, rng.choice([20, 55, 90]))
        text = f"<Page  {i}> | {rng.choice(['HOME', 'home'])}\r\n{body}\n \n \n{banner * (i % 2)}\n$1\n$1"
        rows.append((i % 30 or None, text, rng.choice(["a", "a", "a", "c", None])))
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: lit(1) for name in ("key", "row", "col", "kept")}
    )
    actual = apply_quality_rules(docs).select("doc_id", *RESULT_COLUMNS).collect()
    assert Counter(map(tuple, actual)) == Counter(reference_quality_results(rows))
    assert {
        row.kept for row in actual if row.n_removed_words and not row.base_failed
    } == {True, False}


def test_line_frequency_counts_distinct_documents_per_host(spark):
    rows = [
        (1, "menu\none", "a"),
        (2, "two\nMenu", "a"),
        (3, "menu\nthree", "b"),
        (4, "menu\nthree", "b"),
    ]
    result_df = apply_quality_rules(
        spark.createDataFrame(rows, SCHEMA),
        limits=QualityThresholds(min_words=1, max_line_documents=1),
    )
    actual = sorted(
        map(tuple, result_df.select("doc_id", "removed_lines", "kept_text").collect())
    )
    assert actual == [
        (1, [0], "one"),
        (2, [1], "two"),
        (3, [], "menu\nthree"),
        (4, [], "menu\nthree"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(spark.createDataFrame([], SCHEMA)).collect() == []
