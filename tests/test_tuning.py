"""The registered stacking jobs and the tuning jobs on small made-up sentences."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brindle.functions.text import with_pairs_sql
from brindle.plans.features import text_features_pipeline
from tests.test_learning import corpus


@pytest.fixture(scope="module")
def tables(spark) -> str:
    """Sentences with a third of the test split left for development, some
    without a valid category, and some repeated."""
    folder = tempfile.mkdtemp(prefix="brindle-sentences-")
    rows = corpus(spark, 240).selectExpr(
        "sentence_id", "1L AS review_id", "1L AS venue_id",
        "CASE WHEN split = 'test' AND sentence_id % 3 = 0 THEN 'dev' ELSE split END AS split",
        "CASE WHEN sentence_id % 17 = 0 THEN 'DRINK' WHEN sentence_id % 19 = 0 THEN NULL ELSE category END AS category",
        "descript", "TIMESTAMP '2024-01-01' AS posted_at", "TIMESTAMP '2024-01-02' AS received_at")
    rows.union(rows.limit(20)).write.parquet(f"{folder}/review_sentences.parquet")
    return folder


def _valid(spark, folder: str, split: str):
    return (spark.read.parquet(f"{folder}/review_sentences.parquet").where(f"split = '{split}'")
            .where("upper(trim(category)) IN ('FOOD', 'PAS', 'MISC')").dropDuplicates(["sentence_id"]))


def test_feature_sets_count_terms(spark):
    texts = ["a b  a", "", "b", None, "a b a b"]
    rows = spark.createDataFrame([(k, "FOOD", t) for k, t in enumerate(texts)], "sentence_id long, category string, descript string")
    for pairs, binary in ((False, False), (False, True), (True, False)):
        model = text_features_pipeline(pairs=pairs, binary=binary).fit(rows)
        vocabulary = next(s.vocabulary for s in model.stages if hasattr(s, "vocabulary"))
        for r in model.transform(rows).collect():
            words = (texts[r.id] or "").split(" ")
            terms = Counter(words + [f"{a} {b}" for a, b in zip(words, words[1:])] * pairs)
            got = {vocabulary[i]: n for i, n in zip(r.features.indices.tolist(), r.features.values.tolist())}
            assert got == ({t: 1 for t in terms} if binary else terms)
    assert spark.range(1).select(F.expr(with_pairs_sql("CAST(array() AS array<string>)")).alias("t")).first().t == []
