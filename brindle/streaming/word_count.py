"""Running word counts over a stream of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brindle.functions.text import words
from brindle.plans import text_files
from brindle.session import fresh_dir
from brindle.streaming.common import append_with_batch_id, latest_per_key, run_to_end, stored_table_stream


def start_word_count(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                     available_now: bool = True) -> StreamingQuery:
    """Keep (word, n) totals for a stream with a ``line`` column; after every
    micro-batch the changed totals are appended to ``out_dir``."""
    counts = (lines.select(F.explode(words(F.col("line"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(append_with_batch_id(out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals written by ``start_word_count``."""
    return latest_per_key(spark, out_dir, ["word"], "word string, n bigint")


# After the whole table has streamed in, the totals equal the batch counts.
STREAMING_WORD_COUNT_SQL = text_files.WORD_COUNT_REPORT_SQL


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``text_lines`` of ``data_dir`` to the end and return the totals."""
    run = fresh_dir(spark, "streaming_word_count")
    lines = stored_table_stream(spark, data_dir, "text_lines")
    run_to_end(start_word_count(lines, f"{run}/counts", f"{run}/checkpoint"))
    return read_word_counts(spark, f"{run}/counts")
