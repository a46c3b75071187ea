"""Test driver memory usage when training the quality classifier on a synthetic corpus."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pyarrow as pa

from stagedoor.llm.quality_classifier import QualityModel
from tests.llm.corpora import generate_text


def test_fit_collects_only_features_and_releases_memory(spark, monkeypatch):
    rng, calls = random.Random(3), []
    texts = [
        (
            doc_id,
            generate_text(rng, 60) if doc_id % 2 else generate_text(rng, 60).upper(),
        )
        for doc_id in range(20)
    ]
    docs = spark.createDataFrame([*texts, (20, None)], "doc_id bigint, text string")
    original_to_arrow = type(docs).toArrow
    mock_pool = SimpleNamespace(release_unused=lambda: calls.append("released"))
    with monkeypatch.context() as patch:
        patch.setattr(
            type(docs),
            "toArrow",
            lambda df: calls.append(df.columns) or original_to_arrow(df),
        )
        patch.setattr(pa, "system_memory_pool", lambda: mock_pool)
        model = QualityModel.fit(
            docs, docs.selectExpr("doc_id", "doc_id % 2 AS quality")
        )
    assert calls == [["content", "label", "features"], "released"]
    assert sorted(row.doc_id for row in model.accepted(docs).collect()) == list(
        range(1, 20, 2)
    )
