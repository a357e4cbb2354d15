"""Find rows with equal texts, the most frequent texts without a shuffle.

Texts are compared by their SHA-256.  A Misra-Gries summary of each task shows
which digests may be frequent.  Their exact sizes and the rows that stay are
aggregated and broadcast, so that copies of them are settled where they are
read.  All other digests are rare enough for an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brindle.llm.corpus import read_corpus_table, saved

SHARE = 10_000   # a digest is frequent if more than one row in so many holds it


def text_digest(normalise: Callable[[Column], Column] | None = None) -> Column:
    """SHA-256 of the column ``text``, in lower-case hex, after ``normalise``;
    a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return F.sha2(normalise(text) if normalise else text, 256)


def add_to_summary(keys: np.ndarray, counts: np.ndarray, more: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Add the values ``more`` to a Misra-Gries summary of ``size`` counters.
    No count ends lower than the truth by more than the total over ``size``."""
    found, n = np.unique(more, return_counts=True)
    keys, at = np.unique(np.concatenate([keys, found]), return_inverse=True)
    total = np.zeros(len(keys), np.int64)
    np.add.at(total, at, np.concatenate([counts, n]))
    if len(keys) > size:
        total -= np.partition(total, -size - 1)[-size - 1]
    return keys[total > 0], total[total > 0]


def frequent_values(rows: DataFrame, column: str, share: int = SHARE) -> DataFrame:
    """The values of a long column that more than one row in ``share`` holds,
    maybe with some that half as many hold: 2 * ``share`` values at most."""
    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = counts = np.empty(0, np.int64)
        for batch in batches:
            keys, counts = add_to_summary(keys, counts, batch[column].to_numpy(zero_copy_only=False), 2 * share)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], [column, "n"])

    least = max(1, rows.count() / (2 * share))
    return (rows.select(column).mapInArrow(summary, f"`{column}` long, n long")
            .groupBy(column).agg(F.sum("n").alias("n")).where(F.col("n") > least).select(column))


def _frequent_winners(digests: DataFrame, share: int) -> DataFrame:
    """(digest, winner, size) of the frequent digests in ``digests`` (digest,
    place): the greatest place and the number of rows, both exact."""
    short = digests.withColumn("short", F.xxhash64("digest"))
    winners = (short.join(F.broadcast(frequent_values(short, "short", share)), "short")
               .groupBy("digest").agg(F.max("place").alias("winner"), F.count("*").alias("size")))
    return saved(winners, "exact_copies")


def label_copies(docs: DataFrame, normalise: Callable[[Column], Column] | None = None, share: int = SHARE) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, text_sha256, keep_id,
    group_size and kept.  Of the rows with equal texts (``group_size`` many)
    the one with the largest id, ``keep_id``, is kept.

    A null text counts as empty.  A row without an id is kept only if no equal
    text has one.  If rows repeat both id and text, one of them is kept."""
    # The number of a row is fixed once it is written; it tells repeated rows apart.
    place = F.struct(F.col("doc_id"), F.monotonically_increasing_id().alias("row"))
    digests = saved(docs.select(text_digest(normalise).alias("digest"), place.alias("place")), "exact_copies")
    known = digests.join(F.broadcast(_frequent_winners(digests, share)), "digest", "left")
    same = Window.partitionBy("digest")
    rare = (known.where("size IS NULL")
            .select("digest", "place", F.max("place").over(same).alias("winner"), F.count("*").over(same).alias("size")))
    return known.where("size IS NOT NULL").select(rare.columns).union(rare).select(
        "place.doc_id", F.col("digest").alias("text_sha256"), F.col("winner.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"), (F.col("place.row") == F.col("winner.row")).alias("kept"))


def remove_copies(docs: DataFrame, normalise: Callable[[Column], Column] | None = None, share: int = SHARE) -> DataFrame:
    """The rows of ``docs`` that ``label_copies`` keeps, with all their columns.
    Copies of frequent texts go before anything is shuffled."""
    rows = docs.select(text_digest(normalise).alias("digest"), F.struct("doc_id").alias("place"), F.struct("*").alias("doc"))
    digests = saved(rows.select("digest", "place"), "exact_copies")
    winners = F.broadcast(_frequent_winners(digests, share).select("digest", "winner"))
    left = rows.join(winners, "digest", "left").where("winner IS NULL OR place >= winner")
    return left.groupBy("digest").agg(F.max_by("doc", "place").alias("doc")).select("doc.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the digest of its text, the number of documents that
    hold the same text, and the one of them that stays: doc_id, keep_id,
    group_size, kept and text_sha256."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return label_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
