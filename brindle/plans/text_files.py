"""Jobs over lines of plain-text files: word counts, bucket loads of two
word hashes, global line numbering and reading text folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brindle.functions.hashing import length_bucket, letter_sum_bucket
from brindle.functions.text import words
from brindle.operators.row_ids import assign_row_ids as number_rows
from brindle.session import fresh_dir
from brindle.sources.files import read_text_lines
from brindle.sources.tables import read_table

# Characters with the Unicode White_Space property, as an RE2 class for DuckDB.
WHITE_SPACE_CLASS = (r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                     r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(word, n) over all lines.  Counting is a partial/final aggregate, so a
    very common word is combined inside each task before the shuffle."""
    return (lines.select(F.explode(words(F.col(line_col))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


WORD_COUNT_REPORT_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^{WHITE_SPACE_CLASS}]+')) AS word FROM text_lines)
GROUP BY word
"""


def word_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every word of the text files, write the counts to a fresh
    folder and return them as read back from it."""
    out = fresh_dir(spark, "word_count_report")
    word_counts(_lines(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


BUCKETS = 8

TOKEN_HASH_BUCKETS_SQL = f"""
WITH w AS (SELECT unnest(regexp_extract_all(line, '[^{WHITE_SPACE_CLASS}]+')) AS word FROM text_lines),
l AS (SELECT word FROM w WHERE regexp_full_match(word, '[a-z]+'))
SELECT 'letters' AS hash,
       CAST(list_sum(list_transform(str_split(word, ''), lambda c: ascii(c) - 97)) % {BUCKETS} AS INTEGER) AS bucket,
       count(*) AS n
FROM l GROUP BY 1, 2
UNION ALL
SELECT 'length' AS hash, CAST(length(word) % {BUCKETS} AS INTEGER) AS bucket, count(*) AS n
FROM l GROUP BY 1, 2
"""


def token_hash_buckets(spark: SparkSession, data_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Word occurrences per bucket under the letter-sum and length hashes,
    over words made only of a..z.  Words are counted first, so each hash is
    computed once per distinct word, not once per occurrence."""
    counted = (word_counts(_lines(spark, data_dir))
               .filter(F.col("word").rlike("^[a-z]+$")))
    per_hash = counted.select(
        F.col("n"),
        F.explode(F.array(
            F.struct(F.lit("letters").alias("hash"),
                     letter_sum_bucket(F.col("word"), buckets).alias("bucket")),
            F.struct(F.lit("length").alias("hash"),
                     length_bucket(F.col("word"), buckets).alias("bucket")))).alias("h"))
    return (per_hash.groupBy(F.col("h.hash").alias("hash"), F.col("h.bucket").alias("bucket"))
            .agg(F.sum("n").alias("n")))


ASSIGN_ROW_IDS_SQL = """
SELECT file, line_no, row_number() OVER (ORDER BY file, line_no) - 1 AS row_id FROM text_lines
"""


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based position of every line in (file, line_no) order."""
    return number_rows(_lines(spark, data_dir).select("file", "line_no"), ["file", "line_no"])


def scan_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every text file under ``folder``."""
    return read_text_lines(spark, folder)
