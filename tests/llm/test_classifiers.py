"""Tests for the quality and toxicity models. All texts generated here, including the insults, are synthetic."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from stagedoor.llm import jobs
from stagedoor.llm.corpus import read_corpus_table, in_fold
from stagedoor.llm.labelled import SampleBounds, sample_labelled_texts
from stagedoor.llm.quality_classifier import QualityModel, fit_hinge_loss
from stagedoor.llm.toxicity import (
    ClassLanguageModels,
    ToxicityModel,
    drop_near_duplicates,
)
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    generate_edge_case_corpus,
)
from tests.support import to_sorted_rows


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, label int")


def generate_labeled_texts(count):
    """Yield (doc_id, text, label) rows. Every fourth text contains a few marker words and has label 1."""
    rng = random.Random(5)
    for doc_id in range(count):
        words = generate_text(rng, rng.randint(40, 150)).split()
        for i in rng.sample(range(len(words)), len(words) // 20 * (doc_id % 4 == 0)):
            words[i] = rng.choice(["dimwit!!", "nitwit!!", "halfwit!!"])
        yield doc_id, " ".join(words), int(doc_id % 4 == 0)


@pytest.mark.parametrize("kind", [QualityModel, ToxicityModel])
def test_classifies_held_out_texts_and_scores_edge_cases(spark, kind):
    rows = list(generate_labeled_texts(400))
    docs = documents(spark, (row[:2] for row in rows))
    model = kind.fit(docs, labels(spark, (row[::2] for row in rows[:300])), "label")
    held_out_scores = to_sorted_rows(
        model.score(docs.filter("doc_id >= 300")), "doc_id", "score"
    )
    assert (
        np.mean(
            [(score >= 0.5) == rows[doc_id][2] for doc_id, score in held_out_scores]
        )
        >= 0.95
    )

    edge_case_df = documents(spark, generate_edge_case_corpus()).union(
        spark.sql("SELECT 1L, string(X'61FF62')")
    )
    scored_df = model.score(edge_case_df.withColumn("score", lit("taken"))).selectExpr(
        "hash(coalesce(text, '')) text", "score"
    )
    scores = scored_df.collect()
    assert len(scores) == len(generate_edge_case_corpus()) + 1 and all(
        0 <= row.score <= 1 for row in scores
    )
    assert len({(row.text, round(row.score, 9)) for row in scores}) == len(
        {row.text for row in scores}
    )
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("kind", "given", "expected"),
    [
        (QualityModel, [], 0.5),
        (QualityModel, [(1, 0)], 0.05),
        (ToxicityModel, [], 0),
        (ToxicityModel, [(1, 1)], 1),
    ],
)
def test_scores_are_constant_when_a_class_is_missing(spark, kind, given, expected):
    docs = documents(spark, [(1, "some words"), (2, None)])
    scores = kind.fit(docs, labels(spark, given), "label").score(docs).collect()
    assert [row.score for row in scores] == pytest.approx([expected] * 2, abs=0.01)


@pytest.mark.parametrize(
    ("job", "label", "fold", "folds"),
    [(jobs.quality_classifier, "quality", 1, 3), (jobs.toxicity, "toxic", 2, 4)],
)
def test_held_out_recall_is_high_for_both_classes(
    spark, data_root, job, label, fold, folds
):
    data_dir = f"{data_root}/sf0.1"
    rows = (
        job(spark, data_dir)
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    recalls = [
        np.mean(
            [row.predicted == value for row in held_out_rows if row[label] == value]
        )
        for value in (0, 1)
    ]
    assert min(recalls) > 0.85 and np.mean(recalls) > 0.93


def test_sampling_resolves_label_conflicts_and_respects_bounds(spark):
    texts = [
        (1, "same"),
        (2, "same"),
        (3, "same"),
        (4, None),
        (5, "tie"),
        (5, "tie"),
        (6, "odd"),
        (None, "x"),
    ]
    docs = documents(spark, texts)
    labels_df = labels(
        spark,
        [
            (1, 0),
            (2, 0),
            (3, 1),
            (4, 0),
            (5, 0),
            (5, 1),
            (6, 7),
            (6, None),
            (None, 1),
            (99, 1),
        ],
    )
    sample_df = sample_labelled_texts(docs, labels_df, "label", SampleBounds(10, 100))
    assert to_sorted_rows(sample_df, "text", "label") == [
        ("", 0),
        ("same", 0),
        ("tie", 1),
    ]

    unique_docs = documents(spark, ((doc_id, f"{doc_id:04}") for doc_id in range(100)))
    labels_df = labels(spark, ((doc_id, doc_id % 2) for doc_id in range(100)))
    for bounds, per_class in ((SampleBounds(7, 1000), 7), (SampleBounds(50, 21), 5)):
        assert to_sorted_rows(
            sample_labelled_texts(unique_docs, labels_df, "label", bounds)
            .groupBy("label")
            .count()
        ) == [(0, per_class), (1, per_class)]


def test_coordinate_descent_finds_max_margin_solution():
    vectors = [(np.array([0]), np.array([value])) for value in (-3.0, -0.5, 0.5, 2.0)]
    weights, bias = fit_hinge_loss(
        vectors, np.array([-1, -1, 1, 1]), dimensions=1, cost=100
    )
    assert (weights[0], bias) == pytest.approx((2, 0), abs=0.1)


def test_language_model_probabilities_sum_to_one_for_every_context(spark):
    models = ClassLanguageModels.fit(
        spark.createDataFrame(
            [row[1:] for row in generate_labeled_texts(60)], "text string, label int"
        )
    )
    word_ids = np.arange(-1, len(models.words))
    totals = [
        models.probabilities(np.full(len(word_ids), context), word_ids).sum(axis=0)
        for context in word_ids
    ]
    np.testing.assert_allclose(totals, 1, atol=1e-3)


def test_drops_only_verified_near_duplicates_from_sample(spark):
    rng = random.Random(7)
    footer = generate_text(rng, 40)
    original = generate_text(rng, 400)
    texts = [
        *(f"{generate_text(rng, 30)} {footer}" for _ in range(200)),
        *(apply_random_edits(rng, original, 1) for _ in range(50)),
    ]
    rows = [
        *((content, text, 0) for content, text in enumerate(texts)),
        (999, original, 1),
    ]
    sample_df = spark.createDataFrame(rows, "content bigint, text string, label int")
    retained_ids = [
        content
        for (content,) in to_sorted_rows(
            drop_near_duplicates(sample_df, 0.8), "content"
        )
    ]
    assert (
        retained_ids[:201] == list(range(201))
        and retained_ids[-1] == 999
        and len(retained_ids) < 206
    )


@pytest.mark.parametrize(
    ("job", "fold", "folds"), [(jobs.quality_classifier, 1, 3), (jobs.toxicity, 2, 4)]
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, data_root, tmp_path, job, fold, folds
):
    data_dir = f"{data_root}/sf0.001"
    read_corpus_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = {
        name: col(name).bitwiseXOR(in_fold(fold, folds).cast("int"))
        for name in ("quality", "toxic")
    }
    read_corpus_table(spark, data_dir, "labels").withColumns(flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert to_sorted_rows(job(spark, str(tmp_path))) == to_sorted_rows(
        job(spark, data_dir)
    )
