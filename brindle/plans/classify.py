"""Single-level text classifiers and cross-validated model selection.

Every model is a stock MLlib estimator fitted on the bag-of-words features of
``brindle.plans.features``.  Cross-validation fits the (model, fold) pairs
from a thread pool so that many small Spark jobs share the cluster at once,
then scores all held-out predictions with one confusion-table aggregate.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brindle.operators.metrics import classification_metrics, confusion_counts, per_class_metrics
from brindle.plans.features import (FOLD_SEED, FOLDS, category_ranking, split_sentences,
                                    text_features_pipeline, training_folds)
from brindle.session import fresh_dir
from brindle.sources.files import materialize

POSITIVE_CATEGORY = "FOOD"


def naive_bayes_estimator(label_col: str = "label", prediction_col: str = "prediction") -> NaiveBayes:
    """Multinomial naive Bayes with add-one smoothing (prior included)."""
    return NaiveBayes(featuresCol="features", labelCol=label_col, predictionCol=prediction_col,
                      smoothing=1.0, modelType="multinomial")


def logistic_regression_estimator(label_col: str = "label", prediction_col: str = "prediction",
                                  features_col: str = "features",
                                  family: str = "multinomial") -> LogisticRegression:
    """Logistic regression, L2 weight 1, at most 20 iterations.  For a label
    with two values, ``family="auto"`` penalises one set of coefficients."""
    return LogisticRegression(featuresCol=features_col, labelCol=label_col,
                              predictionCol=prediction_col, maxIter=20, regParam=1.0,
                              elasticNetParam=0.0, family=family)


def linear_svm_estimator(label_col: str = "label", prediction_col: str = "prediction") -> LinearSVC:
    """Binary hinge-loss SVM with intercept, no regularisation, 100 iterations."""
    return LinearSVC(featuresCol="features", labelCol=label_col, predictionCol=prediction_col,
                     maxIter=100, regParam=0.0)


MODELS = {"lr": partial(logistic_regression_estimator, family="auto"), "nb": naive_bayes_estimator,
          "svm": linear_svm_estimator}


# Most fits in flight at once.  Iterative solvers run one small job per
# iteration, so a few concurrent fits keep the executors busy; each of them
# holds its own copy of the training rows.
MAX_CONCURRENT_FITS = 6


def fit_concurrently(jobs: list[tuple[Estimator, DataFrame]],
                     parallelism: int | None = None) -> list[Model]:
    """Fit each (estimator, data) pair, up to ``parallelism`` at once
    (default: all of them, at most ``MAX_CONCURRENT_FITS``)."""
    workers = parallelism or min(MAX_CONCURRENT_FITS, len(jobs))
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        return list(pool.map(lambda job: job[0].fit(job[1]), jobs))


def _train_and_predict(spark: SparkSession, data_dir: str, name: str, estimator: Estimator,
                       positive_category: str | None = None) -> DataFrame:
    run = fresh_dir(spark, name)
    train_text = materialize(split_sentences(spark, data_dir, "train"), f"{run}/train_text")
    feature_model = text_features_pipeline(positive_category=positive_category).fit(train_text)
    train = feature_model.transform(train_text)
    if not isinstance(estimator, NaiveBayes):
        # Iterative solvers scan the training set once per iteration.
        train = materialize(train, f"{run}/train_features")
    model = estimator.fit(train)
    fitted = PipelineModel(stages=[feature_model, model])
    fitted.save(f"{run}/model")
    return (fitted.transform(split_sentences(spark, data_dir, "dev"))
            .select("id", "label", "prediction"))


NAIVE_BAYES_SQL = """
WITH valid AS (SELECT DISTINCT sentence_id, split, upper(trim(category)) AS category,
                      coalesce(descript, '') AS descript
               FROM review_sentences WHERE upper(trim(category)) IN ('FOOD', 'PAS', 'MISC')),
tok AS (SELECT sentence_id, split, category,
               CASE WHEN regexp_full_match(descript, '[\\t\\n\\x0B\\f\\r ]+') THEN []::VARCHAR[]
                    ELSE string_split_regex(regexp_replace(lower(descript), '[\\t\\n\\x0B\\f\\r ]+$', ''),
                                            '[\\t\\n\\x0B\\f\\r ]') END AS tokens
        FROM valid),
train AS (SELECT * FROM tok WHERE split = 'train'),
labels AS (SELECT category, row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS label,
                  count(*) AS n_docs FROM train GROUP BY category),
terms AS (SELECT sentence_id, category, unnest(tokens) AS term FROM train),
vocab AS (SELECT term FROM terms GROUP BY term
          QUALIFY row_number() OVER (ORDER BY count(*) DESC, term) <= 262144),
class_term AS (SELECT l.label, t.term, count(*) AS n_ct
               FROM terms t JOIN labels l USING (category) JOIN vocab USING (term) GROUP BY 1, 2),
class_total AS (SELECT l.label, coalesce(sum(c.n_ct), 0) AS n_c
                FROM labels l LEFT JOIN class_term c USING (label) GROUP BY 1),
sizes AS (SELECT (SELECT count(*) FROM train) AS n, (SELECT count(*) FROM labels) AS c,
                 (SELECT count(*) FROM vocab) AS v),
dev AS (SELECT sentence_id, category, tokens FROM tok WHERE split = 'dev'),
dev_tf AS (SELECT sentence_id, term, count(*) AS tf
           FROM (SELECT sentence_id, unnest(tokens) AS term FROM dev) JOIN vocab USING (term)
           GROUP BY 1, 2),
prior AS (SELECT d.sentence_id, l.label, ln((l.n_docs + 1.0) / (s.n + s.c)) AS score
          FROM dev d CROSS JOIN labels l CROSS JOIN sizes s),
evidence AS (SELECT f.sentence_id, ct.label,
                    sum(f.tf * ln((coalesce(x.n_ct, 0) + 1.0) / (ct.n_c + s.v))) AS score
             FROM dev_tf f CROSS JOIN class_total ct CROSS JOIN sizes s
             LEFT JOIN class_term x ON x.label = ct.label AND x.term = f.term
             GROUP BY 1, 2),
scored AS (SELECT p.sentence_id, p.label, p.score + coalesce(e.score, 0) AS score
           FROM prior p LEFT JOIN evidence e USING (sentence_id, label))
SELECT s.sentence_id AS id, CAST(l.label AS DOUBLE) AS label, CAST(s.label AS DOUBLE) AS prediction
FROM scored s JOIN dev d USING (sentence_id) JOIN labels l ON l.category = d.category
QUALIFY row_number() OVER (PARTITION BY s.sentence_id ORDER BY s.score DESC, s.label) = 1
"""


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes trained on split train, predicting split dev."""
    return _train_and_predict(spark, data_dir, "naive_bayes", naive_bayes_estimator())


NAIVE_BAYES_CLASS_REPORT_SQL = f"""
WITH p AS ({NAIVE_BAYES_SQL}),
c AS (SELECT label, prediction, count(*) AS n FROM p GROUP BY 1, 2),
a AS (SELECT label AS cls, sum(n) AS actual, sum(CASE WHEN label = prediction THEN n ELSE 0 END) AS tp
      FROM c GROUP BY 1),
b AS (SELECT prediction AS cls, sum(n) AS predicted FROM c GROUP BY 1),
j AS (SELECT coalesce(a.cls, b.cls) AS cls, coalesce(a.actual, 0) AS actual,
             coalesce(b.predicted, 0) AS predicted, coalesce(a.tp, 0) AS tp
      FROM a FULL JOIN b ON a.cls = b.cls),
names AS (SELECT category, CAST(row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS DOUBLE) AS label
          FROM (SELECT DISTINCT sentence_id, upper(trim(category)) AS category FROM review_sentences
                WHERE split = 'train' AND upper(trim(category)) IN ('FOOD', 'PAS', 'MISC'))
          GROUP BY category)
SELECT n.category, j.cls AS label, CAST(j.actual AS BIGINT) AS actual, CAST(j.predicted AS BIGINT) AS predicted,
       CAST(j.tp AS BIGINT) AS tp,
       CASE WHEN j.predicted = 0 THEN 0.0 ELSE j.tp / j.predicted END AS precision,
       CASE WHEN j.actual = 0 THEN 0.0 ELSE j.tp / j.actual END AS recall,
       CASE WHEN j.actual + j.predicted = 0 THEN 0.0 ELSE 2.0 * j.tp / (j.actual + j.predicted) END AS f1
FROM j JOIN names n ON n.label = j.cls
"""


def naive_bayes_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category precision, recall and F1 of naive Bayes (trained on
    split train) on the dev sentences, with the counts behind them."""
    predictions = naive_bayes(spark, data_dir)
    names = (category_ranking(split_sentences(spark, data_dir, "train"), "category")
             .select("category", "label"))
    report = per_class_metrics(confusion_counts(predictions))
    # One row per category on each side.
    return (report.join(F.broadcast(names), "label")
            .select("category", "label", "actual", "predicted", "tp", "precision", "recall", "f1"))


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression trained on split train, predicting split dev."""
    return _train_and_predict(spark, data_dir, "logistic_regression", logistic_regression_estimator())


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """FOOD-versus-rest linear SVM trained on split train, predicting dev."""
    return _train_and_predict(spark, data_dir, "linear_svm", linear_svm_estimator(),
                              positive_category=POSITIVE_CATEGORY)


def fold_coverage(counts: DataFrame, n_classes: int) -> list[tuple[int, int]]:
    """(fold, class) pairs whose training side (all other folds) has no row.
    ``counts`` is (group, label, n) -- at most k * C rows."""
    rows = counts.collect()
    totals: dict[int, int] = {}
    per_fold: dict[tuple[int, int], int] = {}
    for r in rows:
        c = int(r["label"])
        totals[c] = totals.get(c, 0) + r["n"]
        per_fold[(r["group"], c)] = r["n"]
    folds = sorted({r["group"] for r in rows})
    return [(g, c) for g in folds for c in range(n_classes)
            if totals.get(c, 0) - per_fold.get((g, c), 0) <= 0]


def check_fold_coverage(train: DataFrame, n_classes: int) -> list[int]:
    """Raise when some fold's training side lacks a class; return the folds."""
    counts = train.groupBy("group", "label").agg(F.count(F.lit(1)).alias("n"))
    missing = fold_coverage(counts, n_classes)
    if missing:
        detail = ", ".join(f"fold {g} lacks class {c}" for g, c in missing)
        raise ValueError(f"cross-validation training sides miss classes: {detail}")
    return sorted(r["group"] for r in counts.select("group").distinct().collect())


def cross_validate(train: DataFrame, models: dict, folds: list[int],
                   parallelism: int | None = None) -> DataFrame:
    """(model, fold, f1): weighted F1 on each held-out fold after fitting on
    the other folds.  ``train`` has id, features, label and group."""
    jobs = [(name, g, factory(), train.filter(F.col("group") != F.lit(g)))
            for name, factory in models.items() for g in folds]
    fitted = fit_concurrently([(est, data) for _, _, est, data in jobs], parallelism)
    predictions = [model.transform(train.filter(F.col("group") == F.lit(g)))
                   .select(F.lit(name).alias("model"), F.lit(g).alias("fold"), "label", "prediction")
                   for (name, g, _, _), model in zip(jobs, fitted)]
    held_out = reduce(DataFrame.unionByName, predictions)
    conf = confusion_counts(held_out, by=["model", "fold"])
    return classification_metrics(conf, by=["model", "fold"]).select("model", "fold", "f1")


def review_classifier_selection(spark: SparkSession, data_dir: str, k: int = FOLDS,
                                seed: int = FOLD_SEED, parallelism: int | None = None) -> DataFrame:
    """Compare lr, nb and svm by mean k-fold F1 on FOOD versus the rest,
    refit the best on all training rows and score split test.

    Writes the per-fold scores and the refitted model under a fresh run
    folder; returns (model, mean_cv_f1, chosen, test_f1).
    """
    run = fresh_dir(spark, "review_classifier_selection")
    train_text = materialize(split_sentences(spark, data_dir, "train"), f"{run}/train_text")
    feature_model = text_features_pipeline(positive_category=POSITIVE_CATEGORY).fit(train_text)
    train = materialize(training_folds(feature_model.transform(train_text), k, seed),
                        f"{run}/train_features")
    folds = sorted(r["group"] for r in train.select("group").distinct().collect())
    if len(folds) != k:
        raise ValueError(f"only {len(folds)} of {k} folds hold training rows")
    check_fold_coverage(train, 2)
    per_fold = materialize(cross_validate(train, MODELS, folds, parallelism), f"{run}/fold_scores")
    means = per_fold.groupBy("model").agg(F.avg("f1").alias("mean_cv_f1"))
    best = means.orderBy(F.desc("mean_cv_f1"), F.asc("model")).first()["model"]
    final = PipelineModel(stages=[feature_model, MODELS[best]().fit(train)])
    final.save(f"{run}/model")
    test_pred = final.transform(split_sentences(spark, data_dir, "test"))
    test_f1 = (classification_metrics(confusion_counts(test_pred))
               .select(F.lit(best).alias("model"), F.col("f1").alias("test_f1")))
    return (means.withColumn("chosen", F.col("model") == F.lit(best))
            .join(test_f1, "model", "left")
            .select("model", "mean_cv_f1", "chosen", "test_f1"))
