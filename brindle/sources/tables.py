"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema (instead of inferring one) keeps column types
stable across files and lets the Parquet scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "review_sentences": T.StructType([
        T.StructField("sentence_id", T.LongType()),
        T.StructField("review_id", T.LongType()),
        T.StructField("venue_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("descript", T.StringType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "hotel_sentences": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("descript", T.StringType()),
    ]),
    "venues": T.StructType([
        T.StructField("venue_id", T.LongType()),
        T.StructField("venue_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("cuisine", T.StringType()),
        T.StructField("opened_on", T.DateType()),
    ]),
    "point_hashes": T.StructType([
        T.StructField("point_id", T.LongType()),
        T.StructField("hashes", T.ArrayType(T.LongType())),
    ]),
    "hash_queries": T.StructType([
        T.StructField("query_id", T.LongType()),
        T.StructField("hashes", T.ArrayType(T.LongType())),
    ]),
    "dense_vectors": T.StructType([
        T.StructField("vec_id", T.LongType()),
        T.StructField("vec", T.ArrayType(T.DoubleType())),
    ]),
    "vector_queries": T.StructType([
        T.StructField("query_id", T.LongType()),
        T.StructField("vec", T.ArrayType(T.DoubleType())),
    ]),
    "subject_scores": T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("score", T.LongType()),
    ]),
    "course_grades": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("course_id", T.LongType()),
        T.StructField("grade", T.LongType()),
        T.StructField("graded_at", T.TimestampType()),
    ]),
    "text_lines": T.StructType([
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    """``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
