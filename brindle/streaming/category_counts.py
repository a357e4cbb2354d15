"""Per-day category counts of arriving review sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brindle.functions.text import normalized_category, valid_category
from brindle.plans.reviews import utc_day
from brindle.session import fresh_dir
from brindle.streaming.common import (append_with_batch_id, latest_per_key, one_per_sentence,
                                      run_to_end, stored_table_stream)


def _valid(stream: DataFrame) -> DataFrame:
    return (stream.withColumn("category", normalized_category("category"))
            .filter(valid_category(F.col("category"))))


def start_daily_category_counts(sentences: DataFrame, out_dir: str, checkpoint_dir: str,
                                dedupe_horizon: str | None = None,
                                available_now: bool = True) -> StreamingQuery:
    """Distinct sentences per (UTC posting day, category), updated whenever
    a row arrives, however late: no day is ever closed."""
    counts = (_valid(one_per_sentence(sentences, dedupe_horizon))
              .groupBy(utc_day(F.col("posted_at")).alias("day"), "category")
              .agg(F.count(F.lit(1)).alias("n")))
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(append_with_batch_id(out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_category_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals written by ``start_daily_category_counts``."""
    return latest_per_key(spark, out_dir, ["day", "category"], "day date, category string, n bigint")


STREAMING_DAILY_CATEGORY_COUNTS_SQL = """
SELECT CAST(timezone('UTC', posted_at) AS DATE) AS day, upper(trim(category)) AS category,
       count(*) AS n
FROM (SELECT DISTINCT sentence_id, posted_at, category FROM review_sentences)
WHERE upper(trim(category)) IN ('FOOD', 'PAS', 'MISC')
GROUP BY 1, 2
"""


def streaming_daily_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``review_sentences`` of ``data_dir`` to the end; return the totals."""
    run = fresh_dir(spark, "streaming_daily_category_counts")
    stream = stored_table_stream(spark, data_dir, "review_sentences")
    run_to_end(start_daily_category_counts(stream, f"{run}/counts", f"{run}/checkpoint"))
    return read_daily_category_counts(spark, f"{run}/counts")


LATENESS_ALLOWANCE = "3 days"


def start_watermarked_category_counts(sentences: DataFrame, out_dir: str, checkpoint_dir: str,
                                      allowance: str = LATENESS_ALLOWANCE,
                                      available_now: bool = True) -> StreamingQuery:
    """Per (posting day, category) counts, each day written once when the
    watermark (latest posting time seen minus ``allowance``) passes its end;
    rows for a closed day are dropped.  State stays bounded: open days only,
    and ids within the allowance."""
    counts = (_valid(sentences.withWatermark("posted_at", allowance)
                     .dropDuplicatesWithinWatermark(["sentence_id"]))
              .groupBy(F.window("posted_at", "1 day"), "category")
              .agg(F.count(F.lit(1)).alias("n"))
              .select(utc_day(F.col("window.start")).alias("day"), "category", "n"))
    writer = (counts.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint_dir).option("path", out_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def streaming_watermarked_category_counts(spark: SparkSession, data_dir: str, allowance: str = LATENESS_ALLOWANCE,
                                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``review_sentences`` of ``data_dir``; return the closed days.

    A day is closed, and later rows for it are dropped, between two batches;
    ``max_files_per_trigger`` cuts a table of several files into batches, in the
    order in which the files were written."""
    run = fresh_dir(spark, "streaming_watermarked_category_counts")
    stream = stored_table_stream(spark, data_dir, "review_sentences", max_files_per_trigger)
    run_to_end(start_watermarked_category_counts(stream, f"{run}/counts", f"{run}/checkpoint",
                                                 allowance))
    return spark.read.schema("day date, category string, n bigint").parquet(f"{run}/counts")
