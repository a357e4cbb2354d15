"""Bag-of-words features for review sentences.

The fitted feature step is an ordinary ``PipelineModel``: tokens (a SQL
expression), term counts over a vocabulary fitted on training text, and a
numeric label.  ``CountVectorizer`` orders equally frequent terms differently
under different partitionings, and ``StringIndexer`` has no tie rule we want
to depend on, so both rankings are computed here as DataFrame aggregates with
explicit tie-breaks and loaded into the stock model classes
(``CountVectorizerModel.from_vocabulary``, ``StringIndexerModel.from_labels``).
Only the vocabulary (at most ``VOCAB_CAP`` terms) and the label list reach
the driver.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, StringIndexerModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brindle.functions.text import bag_of_words, bag_of_words_sql, normalized_category_sql, occurrences, with_pairs_sql
from brindle.operators.row_ids import assign_row_ids
from brindle.operators.sampling import fold_of
from brindle.plans.reviews import read_sentences, valid_sentences
from brindle.session import fresh_dir
from brindle.sources.files import materialize

VOCAB_CAP = 262_144
FOLDS = 5
FOLD_SEED = 1024
TOKENS = "tokens"
LABEL_CATEGORY = "label_category"


def term_ranking(tokens: DataFrame, tokens_col: str, cap: int = VOCAB_CAP) -> DataFrame:
    """(term, term_index, n): terms by total count descending, then by term
    (binary, i.e. code-point order), the first ``cap`` of them.

    Term counts are written once to the shared folder and ranked by a
    range-partitioned sort with per-partition offsets, so no single task or
    the driver ever merges an unbounded list.
    """
    spark = tokens.sparkSession
    counts = materialize(
        tokens.select(F.explode(tokens_col).alias("term"))
        .groupBy("term").agg(F.count(F.lit(1)).alias("n")),
        fresh_dir(spark, "term_counts"))
    order = [F.desc("n"), F.asc("term")]
    ranked = assign_row_ids(counts, order, "term_index")
    return (ranked.filter(F.col("term_index") < F.lit(cap))
            .withColumn("term_index", F.col("term_index").cast("int")))


def category_ranking(df: DataFrame, category_col: str) -> DataFrame:
    """(category, label, n): categories by count descending, ties by name;
    label is the 0-based position as a double."""
    order = [F.desc("n"), F.asc("category")]
    counts = df.groupBy(F.col(category_col).alias("category")).agg(F.count(F.lit(1)).alias("n"))
    # One row per category reaches this window.
    return counts.withColumn("label", (F.row_number().over(Window.orderBy(*order)) - 1).cast("double"))


class RankedVocabulary(Estimator, HasInputCol, HasOutputCol):
    """Fits a ``CountVectorizerModel`` whose vocabulary is ``term_ranking``."""

    vocabSize = Param(Params._dummy(), "vocabSize", "largest number of terms kept",
                      typeConverter=TypeConverters.toInt)
    binary = Param(Params._dummy(), "binary", "1 for each term that occurs instead of its count",
                   typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None,
                 vocabSize: int = VOCAB_CAP, binary: bool = False) -> None:
        super().__init__()
        self._setDefault(vocabSize=VOCAB_CAP, binary=False)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> CountVectorizerModel:
        ranked = term_ranking(dataset, self.getInputCol(), self.getOrDefault(self.vocabSize))
        vocab = [r["term"] for r in ranked.orderBy("term_index").select("term").collect()]
        if not vocab:
            raise ValueError("cannot fit a vocabulary: the training text has no tokens")
        return CountVectorizerModel.from_vocabulary(
            vocab, inputCol=self.getInputCol(), outputCol=self.getOutputCol()).setBinary(self.getOrDefault(self.binary))


class RankedLabels(Estimator, HasInputCol, HasOutputCol):
    """Fits a ``StringIndexerModel`` with labels from ``category_ranking``;
    an unseen category is an error when the model is applied."""

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> StringIndexerModel:
        ranked = category_ranking(dataset.filter(F.col(self.getInputCol()).isNotNull()),
                                  self.getInputCol())
        labels = [r["category"] for r in ranked.orderBy("label").select("category").collect()]
        if not labels:
            raise ValueError("cannot index labels: no training categories")
        return StringIndexerModel.from_labels(labels, inputCol=self.getInputCol(),
                                              outputCol=self.getOutputCol(), handleInvalid="error")


def text_features_pipeline(text_col: str = "descript", category_col: str = "category",
                           id_col: str = "sentence_id", positive_category: str | None = None,
                           keep_cols: tuple[str, ...] = (), vocab_size: int = VOCAB_CAP,
                           pairs: bool = False, binary: bool = False) -> Pipeline:
    """Unfitted pipeline from raw sentences to ``(id, features, label)``.

    Features are counts of tokens, with ``pairs`` also of pairs of neighbouring
    tokens; with ``binary``, 1 for each of them that occurs.

    With ``positive_category`` the label is 1.0 for that category and 0.0
    otherwise; without it, categories are indexed by training frequency.
    ``keep_cols`` are passed through unchanged.
    """
    prepare = SQLTransformer(statement=(
        f"SELECT *, {bag_of_words_sql(text_col)} AS {TOKENS}, "
        f"{normalized_category_sql(category_col)} AS {LABEL_CATEGORY} FROM __THIS__"))
    neighbours = SQLTransformer(statement=f"SELECT * EXCEPT ({TOKENS}), {with_pairs_sql(TOKENS)} AS {TOKENS} FROM __THIS__")
    vocabulary = RankedVocabulary(inputCol=TOKENS, outputCol="features", vocabSize=vocab_size, binary=binary)
    if positive_category is None:
        label = RankedLabels(inputCol=LABEL_CATEGORY, outputCol="label")
    else:
        label = SQLTransformer(statement=(
            f"SELECT *, CASE WHEN {LABEL_CATEGORY} = '{positive_category}' THEN 1.0D ELSE 0.0D END "
            f"AS label FROM __THIS__"))
    keep = "".join(f", {c}" for c in keep_cols)
    select = SQLTransformer(statement=f"SELECT {id_col} AS id, features, label{keep} FROM __THIS__")
    return Pipeline(stages=[prepare, *[neighbours] * pairs, vocabulary, label, select])


def class_labels(feature_model: PipelineModel) -> list[str]:
    """Category names in label order, from a fitted multi-class feature model."""
    for stage in feature_model.stages:
        if isinstance(stage, StringIndexerModel):
            return list(stage.labels)
    raise ValueError("the feature model has no label index")


def for_unlabelled(feature_model: PipelineModel) -> PipelineModel:
    """The same features for sentences with a missing or unseen category too;
    their label is the number of classes."""
    return PipelineModel(stages=[stage.copy().setHandleInvalid("keep") if isinstance(stage, StringIndexerModel) else stage
                                 for stage in feature_model.stages])


def split_sentences(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    """Valid sentences, each once, of one split (all splits for None)."""
    sentences = read_sentences(spark, data_dir)
    # Copies of a sentence agree in its split, so the scan can drop the others first.
    return valid_sentences(sentences if split is None else sentences.filter(F.col("split") == F.lit(split)))


_VALID_SQL = """
valid AS (SELECT DISTINCT sentence_id, split, upper(trim(category)) AS category,
                 coalesce(descript, '') AS descript
          FROM review_sentences WHERE upper(trim(category)) IN ('FOOD', 'PAS', 'MISC'))"""

_TOKENS_SQL = (r"CASE WHEN regexp_full_match(descript, '[\t\n\x0B\f\r ]+') THEN []::VARCHAR[] "
               r"ELSE string_split_regex(regexp_replace(lower(descript), '[\t\n\x0B\f\r ]+$', ''), "
               r"'[\t\n\x0B\f\r ]') END")

TOKENIZE_SQL = f"""
SELECT sentence_id, {_TOKENS_SQL} AS tokens
FROM (SELECT DISTINCT sentence_id, coalesce(descript, '') AS descript FROM review_sentences)
"""


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag-of-words tokens of every sentence (each sentence_id once)."""
    return (read_sentences(spark, data_dir).select("sentence_id", "descript")
            .dropDuplicates(["sentence_id"])
            .select("sentence_id", bag_of_words("descript").alias("tokens")))


FIT_VOCABULARY_SQL = f"""
WITH {_VALID_SQL},
t AS (SELECT unnest({_TOKENS_SQL}) AS term FROM valid WHERE split = 'train'),
c AS (SELECT term, count(*) AS n FROM t GROUP BY term)
SELECT term, CAST(row_number() OVER (ORDER BY n DESC, term) - 1 AS INTEGER) AS term_index, n
FROM c QUALIFY row_number() OVER (ORDER BY n DESC, term) <= {VOCAB_CAP}
"""


def fit_vocabulary(spark: SparkSession, data_dir: str, cap: int = VOCAB_CAP) -> DataFrame:
    """The vocabulary of the training sentences: (term, term_index, n)."""
    train = split_sentences(spark, data_dir, "train").select(bag_of_words("descript").alias(TOKENS))
    return term_ranking(train, TOKENS, cap).select("term", "term_index", "n")


COUNT_VECTORS_SQL = f"""
WITH {_VALID_SQL},
t AS (SELECT unnest({_TOKENS_SQL}) AS term FROM valid WHERE split = 'train'),
v AS (SELECT term, CAST(row_number() OVER (ORDER BY count(*) DESC, term) - 1 AS INTEGER) AS term_index
      FROM t GROUP BY term QUALIFY row_number() OVER (ORDER BY count(*) DESC, term) <= {VOCAB_CAP}),
a AS (SELECT sentence_id, unnest({_TOKENS_SQL}) AS term FROM valid)
SELECT sentence_id, term_index, count(*) AS n FROM a JOIN v USING (term) GROUP BY 1, 2
"""


def count_vectors(spark: SparkSession, data_dir: str, cap: int = VOCAB_CAP) -> DataFrame:
    """(sentence_id, term_index, n) for every valid sentence and vocabulary
    term in it.  The vocabulary is broadcast (it never exceeds
    ``cap`` rows); tokens are counted sentence by sentence, so a task never
    holds the counts of many sentences."""
    # The ranking reads a written term-count table, so using it twice is cheap.
    vocab = fit_vocabulary(spark, data_dir, cap).select("term", "term_index")
    tokens = (split_sentences(spark, data_dir)
              .select("sentence_id", F.inline(occurrences(bag_of_words("descript")))))
    return tokens.join(F.broadcast(vocab), "term").select("sentence_id", "term_index", "n")


INDEX_LABELS_SQL = f"""
WITH {_VALID_SQL}
SELECT category, CAST(row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS DOUBLE) AS label,
       count(*) AS n
FROM valid WHERE split = 'train' GROUP BY category
"""


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(category, label, n) over the training sentences."""
    return category_ranking(split_sentences(spark, data_dir, "train"), "category") \
        .select("category", "label", "n")


def base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature step on training sentences, save it, and return
    (id, features, label) for every valid sentence of every split."""
    model = text_features_pipeline().fit(split_sentences(spark, data_dir, "train"))
    model.save(f"{fresh_dir(spark, 'base_features')}/model")
    return model.transform(split_sentences(spark, data_dir))


def training_folds(train: DataFrame, k: int = FOLDS, seed: int = FOLD_SEED,
                   id_col: str = "id") -> DataFrame:
    """Adds ``group``: a fold in 0..k-1 that depends only on the id and seed."""
    return train.withColumn("group", fold_of(id_col, k, seed))


def assign_folds(spark: SparkSession, data_dir: str, k: int = FOLDS, seed: int = FOLD_SEED) -> DataFrame:
    """(id, group) for every valid training sentence."""
    train = split_sentences(spark, data_dir, "train").select(F.col("sentence_id").alias("id"))
    return training_folds(train, k, seed)


TOP_WORDS_PER_CATEGORY_SQL = f"""
WITH {_VALID_SQL},
t AS (SELECT category, unnest({_TOKENS_SQL}) AS term FROM valid WHERE split = 'train'),
c AS (SELECT category, term, count(*) AS n FROM t WHERE term <> '' GROUP BY 1, 2)
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY n DESC, term) AS INTEGER) AS rank,
       term, n
FROM c QUALIFY row_number() OVER (PARTITION BY category ORDER BY n DESC, term) <= 10
"""


def top_words_per_category(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent non-empty tokens of each category in training
    text.  ``row_number() <= k`` runs as a WindowGroupLimit, trimming each
    partition to k terms per category before the shuffle."""
    counts = (split_sentences(spark, data_dir, "train")
              .select("category", F.explode(bag_of_words("descript")).alias("term"))
              .filter(F.col("term") != F.lit(""))
              .groupBy("category", "term").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("category").orderBy(F.desc("n"), F.asc("term"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= F.lit(k))
            .select("category", "rank", "term", "n"))
