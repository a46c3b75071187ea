"""End-to-end pipeline tests on a synthetic corpus with one targeted case per stage."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from stagedoor.llm.corpus import SCHEMAS, read_corpus_table
from stagedoor.storage.scratch import materialize
from tests.llm.corpora import generate_text

RNG = random.Random(6)
CLEAN_DOCS = {doc_id: generate_text(RNG, 120) for doc_id in range(60)}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(RNG, 80).upper().replace(" ", "$$$ ")
    for doc_id in range(100, 130)
}
PASSAGE = " ".join(CLEAN_DOCS[5].split()[20:80])
ITEM = generate_text(RNG, 25)
OWN = generate_text(RNG, 90)
EDGE_CASE_DOCS = {
    200: CLEAN_DOCS[3],
    201: f"{PASSAGE} {OWN}",
    202: PASSAGE,
    203: f"{generate_text(RNG, 50)} {ITEM}",
    None: generate_text(RNG, 99),
}


def write_corpus(spark, data_dir, texts, labels, items):
    rows = [(doc_id, text, None, "site", text and len(text)) for doc_id, text in texts]
    for name, table_rows in (
        ("documents", rows),
        ("labels", labels),
        ("benchmark", items),
    ):
        spark.createDataFrame(table_rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS), 0)
        for doc_id in [*CLEAN_DOCS, *LOW_QUALITY_DOCS]
        if doc_id % 5
    ]
    texts = [
        *CLEAN_DOCS.items(),
        *LOW_QUALITY_DOCS.items(),
        *EDGE_CASE_DOCS.items(),
        (7, CLEAN_DOCS[7]),
    ]
    data_dir = write_corpus(spark, tmp_path, texts, labels, [(1, ITEM)])
    extra_cols = {
        name: lit(name)
        for name in (
            "score",
            "row",
            "key",
            "n_words",
            "kept_text",
            "matches",
            "token_ids",
        )
    }
    docs = read_corpus_table(spark, data_dir, "documents").withColumns(extra_cols)

    expected_dtypes, dropped_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, data_dir))
        dropped_ids.append(
            sorted(
                row.doc_id
                for row in input_docs.select("doc_id")
                .exceptAll(docs.select("doc_id"))
                .collect()
            )
        )
        assert docs.dtypes == expected_dtypes
    assert dropped_ids == [list(LOW_QUALITY_DOCS), [7, 200], [202], [203]]
    expected_docs = CLEAN_DOCS | {201: OWN, None: EDGE_CASE_DOCS[None]}
    assert {(row.doc_id, row.text, row.n_chars) for row in docs.collect()} == {
        (k, v, len(v)) for k, v in expected_docs.items()
    }

    tokenized = corpus_pipeline.tokenize(spark, docs, data_dir).collect()
    assert len(tokenized) == len(expected_docs) and all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in tokenized
    )


@pytest.mark.parametrize(
    ("texts", "expected"),
    [([], []), ([(2, None), (1, None), (3, "Hello")], [(1, 0), (3, 1)])],
)
def test_runs_on_small_or_empty_unlabeled_corpus(spark, tmp_path, texts, expected):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts, [], []))
    assert sorted((row.doc_id, row.n_tokens) for row in result.collect()) == expected


def test_restart_skips_completed_stages_and_preserves_spark_conf(
    spark, tmp_path, monkeypatch
):
    def simulate_failure(*_):
        raise InterruptedError

    def inject_failures(failing_indices):
        return [
            (name, simulate_failure if i in failing_indices else stage)
            for i, (name, stage) in enumerate(stages)
        ]

    stages = corpus_pipeline.STAGES
    original_conf = spark.conf.getAll
    texts = [(1, generate_text(RNG, 60_000)), (2, CLEAN_DOCS[0]), (3, CLEAN_DOCS[0])]
    run_args = (
        spark,
        write_corpus(spark, tmp_path, texts, [], [(1, ITEM)]),
        str(tmp_path / "work"),
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", inject_failures({3}))
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(*run_args)
    monkeypatch.setattr(corpus_pipeline, "STAGES", inject_failures({0, 1, 2}))

    result = sorted(
        (row.doc_id, row.n_tokens > 60_000)
        for row in corpus_pipeline.run(*run_args).collect()
    )
    assert result == [(1, True), (2, False)]
    assert {
        path.parents[1].name for path in (tmp_path / "work").rglob("*.parquet")
    } == {"byte_bpe"}
    assert spark.conf.getAll == original_conf
