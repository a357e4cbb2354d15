"""Text quality as a generalised additive model with pairwise interactions.

Every feature of a text has a lookup table of score contributions, and a few
pairs of features have a two-dimensional one; a score is the sum of the cells
that the text falls into.  The tables are learned by cyclic boosting: one
shallow tree per feature and turn, each a small step along the gradient of
the log-loss.  Scoring only needs the binned features and additions.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brindle.llm.corpus import fold, read_corpus_table
from brindle.llm.words import hash_words, slices, text_bytes, word_spans

FEATURES = ["log_words", "word_length", "upper_share", "mark_share", "digit_share", "wide_share",
            "distinct_share", "repeat_share", "short_share", "bare_share", "line_words"]

SLICE_BYTES = 1 << 19    # text whose features are counted at once, with some 100 bytes of memory per byte


def _byte_class(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[ord(c) for c in chars]] = True
    return table


_UPPER = _byte_class(string.ascii_uppercase)
_LETTER = _byte_class(string.ascii_letters)
_LETTER[128:] = True
_DIGIT = _byte_class(string.digits)
_MARK = _byte_class(string.punctuation)
_WIDE = np.arange(256) >= 128


def text_features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text: its length, shares of kinds of
    characters, and how much its words vary.  Shares of nothing are 0."""
    data, offsets = text_bytes(column)
    parts = [np.empty((0, len(FEATURES)))]
    for first, end in slices(offsets, SLICE_BYTES):
        part, at = data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        starts, ends, rows = word_spans(part, at)
        hashes, docs = hash_words(part, starts, ends, lower=True), np.repeat(np.arange(end - first), np.diff(rows))

        def count(of: np.ndarray, cuts: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(of, dtype=np.int64)])
            return np.diff(sums[cuts]).astype(float)

        words = np.diff(rows).astype(float)
        per_word, lengths = np.maximum(words, 1), ends - starts
        letter = np.concatenate([[0], np.cumsum(_LETTER[part], dtype=np.int64)])
        order = np.lexsort((hashes, docs))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (np.diff(docs[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])
        same = np.zeros(len(hashes), dtype=bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (docs[1:] == docs[:-1])
        chars = np.maximum(count(~(part <= 32), at), 1)
        parts.append(np.column_stack([
            np.log1p(words), count(lengths, rows) / per_word,
            count(_UPPER[part], at) / chars, count(_MARK[part], at) / chars, count(_DIGIT[part], at) / chars,
            count(_WIDE[part], at) / chars,
            # Long texts repeat words anyway; the exponent evens that out.
            np.bincount(docs[order], new, end - first) / per_word ** 0.8,
            count(same, rows) / per_word, count(lengths <= 3, rows) / per_word,
            count(letter[ends] == letter[starts], rows) / per_word,
            words / (count(part == 10, at) + 1)]))
    return np.concatenate(parts)


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; ``pairs`` maps two features to their table."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, features[:, k], side="right") for k, e in enumerate(self.edges)])

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        at = self.bins(features)
        total = np.full(len(at), self.base)
        for k, table in enumerate(self.tables):
            total += table[at[:, k]]
        for (a, b), table in self.pairs.items():
            total += table[at[:, a], at[:, b]]
        return 1 / (1 + np.exp(-total))


def _gain(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    return grad ** 2 / (hess + 1.0)


def _stump(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    """Leaf values, by bin, of the best tree with up to three leaves."""
    def cut(lo: int, hi: int) -> tuple[float, int]:
        g, h = np.cumsum(grad[lo:hi]), np.cumsum(hess[lo:hi])
        gains = _gain(g[:-1], h[:-1]) + _gain(g[-1] - g[:-1], h[-1] - h[:-1]) - _gain(g[-1], h[-1])
        return (float(gains.max()), lo + 1 + int(gains.argmax())) if len(gains) else (0.0, lo)

    _, first = cut(0, len(grad))
    second = max(cut(0, first), cut(first, len(grad)))[1]
    bounds = sorted({0, first, second, len(grad)})
    out = np.zeros(len(grad))
    for lo, hi in zip(bounds, bounds[1:]):
        out[lo:hi] = grad[lo:hi].sum() / (hess[lo:hi].sum() + 1.0)
    return out


def _quadrants(grad: np.ndarray, hess: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and cell values of the best tree that cuts each of two features once."""
    g, h = grad.cumsum(0).cumsum(1), hess.cumsum(0).cumsum(1)

    def four(s: np.ndarray) -> list[np.ndarray]:
        a, top, left = s[:-1, :-1], s[:-1, -1:], s[-1:, :-1]
        return [a, top - a, left - a, s[-1, -1] - top - left + a]

    gains = sum(_gain(x, y) for x, y in zip(four(g), four(h)))
    if not gains.size:
        return 0.0, np.zeros_like(grad)
    i, j = np.unravel_index(int(gains.argmax()), gains.shape)
    values = [x[i, j] / (y[i, j] + 1.0) for x, y in zip(four(g), four(h))]
    out = np.empty_like(grad)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = values
    return float(gains[i, j] - _gain(g[-1, -1], h[-1, -1])), out


def fit_additive_model(features: np.ndarray, labels: np.ndarray, turns: int = 150, pair_turns: int = 40,
                       n_pairs: int = 6, rate: float = 0.15, n_bins: int = 32) -> AdditiveModel:
    """Boost every feature's table in turn, then those of the ``n_pairs``
    pairs that explain most of what is left."""
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, n_bins + 1)[1:-1])) if len(x) else np.empty(0)
             for x in features.T]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if not len(labels):
        return model    # nothing to learn from: every text gets one half
    at, total = model.bins(features), np.full(len(labels), model.base)

    def pull() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(turns):
        for k, table in enumerate(model.tables):
            grad, hess = pull()
            step = rate * _stump(np.bincount(at[:, k], grad, len(table)), np.bincount(at[:, k], hess, len(table)))
            table += step
            total += step[at[:, k]]

    def grid(a: int, b: int) -> tuple[float, np.ndarray]:
        shape = (len(edges[a]) + 1, len(edges[b]) + 1)
        cell = at[:, a] * shape[1] + at[:, b]
        return _quadrants(*(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in pull()))

    pairs = [(a, b) for a in range(len(edges)) for b in range(a)]
    for a, b in sorted(pairs, key=lambda p: -grid(*p)[0])[:n_pairs]:
        model.pairs[a, b] = np.zeros((len(edges[a]) + 1, len(edges[b]) + 1))
    for _ in range(pair_turns):
        for (a, b), table in model.pairs.items():
            step = rate * grid(a, b)[1]
            table += step
            total += step[at[:, a], at[:, b]]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Fit the model on ``labels`` (doc_id, quality) of ``docs``.

    At most ``max_rows`` labelled documents are used, those whose hashed ids
    are smallest; only their feature rows reach the driver.  Labels that are
    null, or that contradict another label of the document, are left out."""
    sample = (labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
              .where("quality = other").select("doc_id", F.col("quality").cast("double"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([batch["quality"].to_numpy(), text_features(batch["text"])])
            yield pa.RecordBatch.from_arrays([pa.array(rows.tolist(), pa.list_(pa.float64()))], ["row"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text")
            .mapInArrow(featured, "row array<double>").collect())
    table = np.array(sorted(r.row for r in rows)).reshape(-1, len(FEATURES) + 1)
    return fit_additive_model(table[:, 1:], table[:, 0])


def score_quality(docs: DataFrame, model: AdditiveModel, score_col: str = "score") -> DataFrame:
    """``docs`` with the probability (0 to 1) that each text is good.  A null
    text is scored like an empty one; all columns and rows stay."""
    @F.pandas_udf("double")
    def score(text):
        return _series(model.predict(text_features(pa.array(text, pa.large_string(), from_pandas=True))))

    return docs.withColumn(score_col, score(F.col("text")))


def _series(values: np.ndarray):
    import pandas as pd

    return pd.Series(values)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones.

    Returns doc_id, held_out (the document's label was not available to the
    model), score (0 to 1) and predicted (1 from a score of 0.3 on)."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
    return (score_quality(docs, learn_quality(docs, labels))
            .select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))
