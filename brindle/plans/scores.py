"""Score-table jobs: per-name extremes, means and top scores, per-subject
summaries, distinct names, range expansion and a JSON Lines round trip.

Names are keys exactly as stored (case and white space count).  All keyed
aggregates are partial/final hash aggregates, so a name or subject holding a
large share of the rows is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brindle.functions.hashing import bloom_false_positive_rate
from brindle.session import fresh_dir
from brindle.sources.files import read_json_lines, write_json_lines
from brindle.sources.tables import read_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subject_scores")


SCORE_EXTREMES_BY_NAME_SQL = """
SELECT name, max(score) + min(score) AS max_plus_min
FROM subject_scores WHERE score IS NOT NULL GROUP BY name
"""


def score_extremes_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest plus smallest non-null score of each name, in one aggregate
    (no self-join of a max table with a min table)."""
    return (_scores(spark, data_dir).filter(F.col("score").isNotNull())
            .groupBy("name")
            .agg((F.max("score") + F.min("score")).alias("max_plus_min")))


MEAN_SCORE_BY_NAME_SQL = """
SELECT name, avg(score) AS mean_score
FROM subject_scores WHERE score IS NOT NULL GROUP BY name
"""


def mean_score_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the non-null scores of each name."""
    return (_scores(spark, data_dir).filter(F.col("score").isNotNull())
            .groupBy("name").agg(F.avg("score").alias("mean_score")))


TOP_TWO_SCORES_BY_NAME_SQL = """
SELECT name, list(score ORDER BY score DESC) AS top_scores
FROM (SELECT name, score,
             row_number() OVER (PARTITION BY name ORDER BY score DESC) AS rn
      FROM subject_scores WHERE score IS NOT NULL)
WHERE rn <= 2 GROUP BY name
"""


def top_scores_by_name(scores: DataFrame, k: int = 2) -> DataFrame:
    """The k largest non-null scores of each name, descending, duplicates kept.

    ``row_number() <= k`` is planned as a WindowGroupLimit, which trims every
    partition to k rows per name before the shuffle, so a name with a huge
    number of rows never travels whole.
    """
    w = Window.partitionBy("name").orderBy(F.desc("score"))
    return (scores.filter(F.col("score").isNotNull())
            .withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") <= F.lit(k))
            .groupBy("name")
            .agg(F.sort_array(F.collect_list("score"), asc=False).alias("top_scores")))


def top_two_scores_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two largest non-null scores of each name, descending."""
    return top_scores_by_name(_scores(spark, data_dir), 2)


COUNT_DISTINCT_SQL = "SELECT count(DISTINCT name) AS n FROM subject_scores"


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct names (two-phase distinct aggregate)."""
    return _scores(spark, data_dir).agg(F.count_distinct("name").alias("n"))


EXPLODE_RANGE_SQL = """
SELECT name, subject, score, unnest(range(1, score)) AS k
FROM subject_scores WHERE score > 1
"""


def explode_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per k in 1..score-1 for every row (none when score <= 1)."""
    return (_scores(spark, data_dir).filter(F.col("score") > 1)
            .select("name", "subject", "score",
                    F.explode(F.sequence(F.lit(1).cast("long"), F.col("score") - 1)).alias("k")))


BLOOM_BITS = 1_048_576
BLOOM_HASHES = 2

BLOOM_FP_ESTIMATE_SQL = f"""
SELECT subject, count(DISTINCT name) AS n_keys,
       pow(1 - exp(-{BLOOM_HASHES}.0 * count(DISTINCT name) / {BLOOM_BITS}.0), {BLOOM_HASHES}) AS fp_rate
FROM subject_scores GROUP BY subject
"""


def bloom_fp_estimate(spark: SparkSession, data_dir: str, m_bits: int = BLOOM_BITS,
                      k_hashes: int = BLOOM_HASHES) -> DataFrame:
    """Expected false-positive rate of a per-subject Bloom filter of names."""
    return (_scores(spark, data_dir).groupBy("subject")
            .agg(F.count_distinct("name").alias("n_keys"))
            .withColumn("fp_rate", bloom_false_positive_rate(F.col("n_keys"), m_bits, k_hashes)))


SUBJECT_SCORE_SUMMARY_SQL = """
SELECT subject, count(*) AS n_rows, count(score) AS n_scores, avg(score) AS mean_score,
       min(score) AS min_score, max(score) AS max_score, count(DISTINCT name) AS n_names
FROM subject_scores GROUP BY subject
"""


def subject_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and score counts, mean, extremes and distinct names per subject."""
    return _scores(spark, data_dir).groupBy("subject").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("score").alias("n_scores"),
        F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.count_distinct("name").alias("n_names"))


SCORE_EXPORT_JSON_LINES_SQL = "SELECT name, subject, score FROM subject_scores"


def export_json_lines(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as JSON Lines under ``folder`` and read it back with
    the same schema."""
    write_json_lines(df, folder)
    return read_json_lines(df.sparkSession, folder, df.schema)


def score_export_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of the score table through a JSON Lines folder."""
    return export_json_lines(_scores(spark, data_dir), fresh_dir(spark, "score_export_json_lines"))
