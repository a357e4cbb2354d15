"""Draw documents that resemble a target text collection, by importance.

Words and pairs of neighbouring words are hashed into buckets.  A bucket's gain
tells how much more frequent it is in the target than in the documents, and a
document's weight is the mean gain of what it holds.  Weights with Gumbel noise
added are ranked; the highest form a random sample without replacement in which
likelier documents come more often.

Weights are exact integer sums from bit planes: bit i of all bucket counts of a
document forms one plane, bit j of all gains another.  The bits that both have
in common, times 2^(i+j), add up to the sum of count times gain.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brindle.llm.corpus import read_corpus_table, saved
from brindle.llm.words import lower_bytes, slices, text_bytes, word_spans
from brindle.operators.row_ids import assign_row_ids

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 25
SEED = 7
BLOCK_ROWS = 256     # documents whose bucket counts are held at once
LONG_WORD = 64       # bytes; longer words are hashed one by one

# A word consists of digits, lower-case letters a-z and all characters beyond ASCII.
IS_WORD = np.zeros(256, dtype=bool)
IS_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def _crc_table() -> np.ndarray:
    """The effect of one byte on a CRC-32."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc32_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of many words at once, each continuing the CRC-32 ``before`` it."""
    sizes = ends - starts
    order = np.argsort(-sizes, kind="stable")
    at, state = starts[order], ~before[order]
    longer = np.searchsorted(-sizes[order], -np.arange(min(sizes.max(initial=0), LONG_WORD)), side="left")
    for k, n in enumerate(longer.tolist()):
        state[:n] = _CRC[(state[:n] ^ data[at[:n] + k]) & 255] ^ (state[:n] >> 8)
    out = np.empty_like(state)
    out[order] = ~state
    for k in np.flatnonzero(sizes > LONG_WORD).tolist():
        out[k] = zlib.crc32(data[starts[k]:ends[k]].tobytes(), int(before[k]))
    return out


def feature_buckets(column: pa.Array, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice of a text column: its first row, the number of words of
    each of its rows, and the row and bucket of every word and word pair."""
    data, offsets = text_bytes(column)
    for first, end in slices(offsets):
        part = lower_bytes(data[offsets[first]:offsets[end]])
        starts, ends, rows = word_spans(part, offsets[first:end + 1] - offsets[first], IS_WORD)
        words = crc32_words(part, starts, ends, np.zeros(len(starts), np.uint32))
        owner = np.repeat(np.arange(end - first), np.diff(rows))
        pair = np.flatnonzero(owner[1:] == owner[:-1])
        # A pair's CRC-32 goes on from that of its first word and a space.
        spaced = ~(_CRC[(~words[pair] ^ np.uint32(ord(" "))) & 255] ^ (~words[pair] >> 8))
        pairs = crc32_words(part, starts[pair + 1], ends[pair + 1], spaced)
        yield (first, np.diff(rows), np.concatenate([owner, owner[pair]]),
               np.concatenate([words, pairs]).astype(np.int64) % buckets)


def bucket_totals(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """The number of words and word pairs of all texts, by bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for *_, found in feature_buckets(batch["text"], buckets):
                total += np.bincount(found, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in
    the target, both sides smoothed by one, rounded down."""
    size, to, of = len(target), int(target.sum()), int(source.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (of + size) / ((s + 1.0) * (to + size))))
                     for t, s in zip(target.tolist(), source.tolist())], np.int64)


def bit_planes(values: np.ndarray, n: int) -> list[np.ndarray]:
    """The lowest ``n`` bits of each row of numbers, one packed plane per bit."""
    values = np.pad(values, ((0, 0), (0, -values.shape[1] % 64)))
    return [np.packbits((values >> i & 1).astype(bool), axis=1).view(np.uint64) for i in range(n)]


def gain_sums(counts: np.ndarray, gain_planes: list[np.ndarray]) -> np.ndarray:
    """The sum of count times gain of each row of ``counts``.  The gains are in
    two's complement, so their highest plane counts negative."""
    total = np.zeros(len(counts), np.int64)
    for i, plane in enumerate(bit_planes(counts, int(counts.max(initial=0)).bit_length())):
        for j, gains in enumerate(gain_planes):
            common = np.bitwise_count(plane & gains).sum(axis=1, dtype=np.int64) << (i + j)
            total += -common if j == len(gain_planes) - 1 else common
    return total


def weigh_texts(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words, n_features
    and weight, the mean gain of its words and word pairs, rounded down (0 for
    a text without words or a null one)."""
    buckets = len(gains)
    planes = bit_planes(gains[None, :], int(np.abs(gains).max(initial=0)).bit_length() + 1)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, sums = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for first, sizes, owner, found in feature_buckets(batch["text"], buckets):
                n_words[first:first + len(sizes)] = sizes
                order = np.argsort(owner, kind="stable")
                owner, found = owner[order], found[order]
                for row in range(0, len(sizes), BLOCK_ROWS):
                    rows = min(BLOCK_ROWS, len(sizes) - row)
                    lo, hi = np.searchsorted(owner, [row, row + rows])
                    counts = np.bincount((owner[lo:hi] - row) * buckets + found[lo:hi], minlength=rows * buckets)
                    sums[first + row:first + row + rows] = gain_sums(counts.reshape(rows, buckets), planes)
            n_features = n_words + np.maximum(n_words - 1, 0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, (n_words, n_features, sums // np.maximum(n_features, 1)))],
                ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
                     seed: int = SEED, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` % of the documents with at least ``min_words`` words,
    those that resemble the texts of ``target`` most often.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, n_words,
    n_features, weight, score (weight plus noise) and rank, 1 for the highest
    score, null for what isn't drawn.  Ties go to the smaller id.  The noise
    follows from ``seed`` and the id, so a draw can be repeated; rows that
    repeat an id get the same noise, rows without one that of an empty id."""
    gains = bucket_gains(bucket_totals(target, buckets), bucket_totals(docs, buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = saved(weigh_texts(docs, gains).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "target_sampling")
    eligible = F.col("n_words") >= min_words
    drawn = scored.where(eligible).count() * percent // 100
    ranked = assign_row_ids(scored.withColumn("_eligible", eligible), [F.desc("_eligible"), F.desc("score"), "doc_id"], "_row")
    # The documents that can be drawn come first.
    return ranked.select(*scored.columns, F.when(F.col("_row") < drawn, F.col("_row") + 1).alias("rank"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark's texts:
    every document's doc_id, n_features, weight, score and rank."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    target = read_corpus_table(spark, data_dir, "benchmark")
    return draw_like_target(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
