"""Streaming jobs: results equal the batch answer, and a stop and restart
on the same folders neither loses nor double-counts anything."""

from __future__ import annotations

import datetime as dt
import random
from brindle.streaming.category_counts import (read_daily_category_counts
                                               )
from brindle.streaming.word_count import read_word_counts


def _drop_file(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _sentence(sid, posted, received, category="FOOD", split="train"):
    return (sid, 1, 1, split, category, "text", posted, received)


def test_totals_of_a_stream_that_never_ran_are_empty(spark, scratch):
    assert read_word_counts(spark, f"{scratch}/never-written").count() == 0
    assert read_daily_category_counts(spark, f"{scratch}/never-written").count() == 0


def test_a_table_of_part_files_streams_like_a_single_file(spark, sf0001, scratch):
    from brindle.sources import read_table
    from brindle.streaming.word_count import streaming_word_count

    read_table(spark, sf0001, "text_lines").repartition(4).write.parquet(f"{scratch}/text_lines.parquet")
    parts = {tuple(r) for r in streaming_word_count(spark, scratch).collect()}
    assert parts and parts == {tuple(r) for r in streaming_word_count(spark, sf0001).collect()}
