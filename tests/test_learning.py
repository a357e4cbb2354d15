"""Features, classifiers and the stacked ensemble on small made-up corpora."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.ml import PipelineModel
from brindle.plans.classify import (fit_concurrently,
                                    naive_bayes_estimator)
from brindle.plans.features import category_ranking, term_ranking, text_features_pipeline
from brindle.plans.features import split_sentences

WORDS = {"FOOD": ["soup", "curry", "bread", "spicy"],
         "PAS": ["service", "music", "price", "waiter"],
         "MISC": ["city", "parking", "date", "friends"]}
FILLER = ["the", "a", "was", "and", "we"]


def corpus(spark, n=150, seed=3):
    """Made-up labelled sentences whose class words separate the classes."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        cat = ["FOOD", "PAS", "MISC"][i % 3]
        text = " ".join(rng.choice(WORDS[cat] + FILLER) for _ in range(6)) + " " + WORDS[cat][i % 4]
        split = "train" if i % 5 else "test"
        rows.append((1000 + i, split, cat if i % 7 else cat.lower() + " ", text))
    return spark.createDataFrame(rows, "sentence_id long, split string, category string, descript string")


def test_vocabulary_ties_are_broken_by_term(spark):
    df = spark.createDataFrame([(["b", "a", "c", "a"],), (["c", "b", "d"],)], "t array<string>")
    for parts in (1, 4):
        got = term_ranking(df.repartition(parts), "t").orderBy("term_index").collect()
        assert [(r["term"], r["n"], r["term_index"]) for r in got] == \
            [("a", 2, 0), ("b", 2, 1), ("c", 2, 2), ("d", 1, 3)]
    labels = spark.createDataFrame([(c,) for c in "cbazz"], "category string")
    assert [r["category"] for r in category_ranking(labels, "category").orderBy("label").collect()] \
        == ["z", "a", "b", "c"]


def test_feature_model_round_trip_and_unknown_category(spark, scratch):
    data = corpus(spark)
    model = text_features_pipeline().fit(data.filter("split = 'train'"))
    model.save(f"{scratch}/features")
    loaded = PipelineModel.load(f"{scratch}/features")
    a = model.transform(data).orderBy("id").collect()
    b = loaded.transform(data).orderBy("id").collect()
    assert a == b
    bad = spark.createDataFrame([(1, "test", "DRINK", "soup")],
                                "sentence_id long, split string, category string, descript string")
    with pytest.raises(Exception):
        model.transform(bad).collect()


def test_concurrent_fits_equal_serial_fits(spark):
    data = corpus(spark)
    train = text_features_pipeline().fit(data).transform(data)
    serial = [naive_bayes_estimator().fit(train).theta.toArray().tolist() for _ in range(2)]
    parallel = [m.theta.toArray().tolist()
                for m in fit_concurrently([(naive_bayes_estimator(), train)] * 2, 2)]
    assert serial == parallel


def test_folds_of_training_sentences(spark, sf001):
    import math

    from brindle.plans.features import assign_folds

    folds = assign_folds(spark, sf001)
    n = folds.count()
    assert n == folds.select("id").distinct().count()
    sizes = dict(folds.groupBy("group").count().collect())
    assert sorted(sizes) == [0, 1, 2, 3, 4]
    bound = 5 * math.sqrt(n * 0.2 * 0.8)
    assert all(abs(s - n / 5) <= bound for s in sizes.values())
    assert sorted(folds.collect()) == sorted(assign_folds(spark, sf001).collect())


def test_selection_reports_three_models_and_refits_one(spark, sf001):
    from brindle.plans.classify import review_classifier_selection

    rows = {r["model"]: r for r in review_classifier_selection(spark, sf001).collect()}
    assert set(rows) == {"lr", "nb", "svm"}
    chosen = [m for m, r in rows.items() if r["chosen"]]
    assert len(chosen) == 1
    best = max(rows.values(), key=lambda r: (r["mean_cv_f1"], -ord(r["model"][0])))
    assert chosen[0] == best["model"]
    for m, r in rows.items():
        assert 0.0 <= r["mean_cv_f1"] <= 1.0
        assert (r["test_f1"] is not None) == (m == chosen[0])
    assert 0.0 <= rows[chosen[0]]["test_f1"] <= 1.0


def test_base_features_equal_the_count_triples_and_labels(spark, sf001):
    from brindle.plans.features import base_features, count_vectors, index_labels

    feats = base_features(spark, sf001).collect()
    from_vectors = {(r["id"], int(i), int(v)) for r in feats
                    for i, v in zip(r["features"].indices, r["features"].values)}
    triples = {(r["sentence_id"], r["term_index"], r["n"]) for r in count_vectors(spark, sf001).collect()}
    assert from_vectors == triples
    label_of = {r["category"]: r["label"] for r in index_labels(spark, sf001).collect()}
    truth = {r["sentence_id"]: label_of[r["category"]]
             for r in split_sentences(spark, sf001).select("sentence_id", "category").collect()}
    assert {r["id"]: r["label"] for r in feats} == truth


def test_count_vectors_never_group_the_terms_of_many_sentences(spark, sf001):
    """A task that grouped by sentence and term would hold all its counts."""
    from brindle.plans.features import count_vectors
    from tests.helpers import plan_text

    plan = plan_text(count_vectors(spark, sf001))
    grouped = re.findall(r"Aggregate\(keys?=\[(sentence_id[^\]]*)\]", plan)
    assert grouped and not any("term" in keys for keys in grouped)
