"""Find passages of test sets in training documents.

The test items form a BM25 index with block maxima.  Every document is a query
against it and retrieves all items that reach the score they give to themselves,
less that of the words that may be missing.  Retrieved items are then verified: enough of the item's
word runs must occur in the document, and its answer too where there is one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brindle.llm.bm25 import BlockMaxIndex, distinct_words, idf
from brindle.llm.corpus import read_corpus_table
from brindle.llm.words import hashed_words, windows

RUN_WORDS = 5
MIN_OVERLAP = 0.75       # of an item's runs
PART_BYTES = 16 << 20    # of test items that are indexed and broadcast at a time


def _all_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    parts = [(w, r) for _, w, r in hashed_words(column, lower=True)]
    counts = np.concatenate([np.empty(0, np.int64), *(np.diff(r) for _, r in parts)])
    return np.concatenate([np.empty(0, np.uint64), *(w for w, _ in parts)]), np.concatenate([[0], np.cumsum(counts)])


def _runs(words: np.ndarray) -> np.ndarray:
    """Distinct runs of a text's words; a short text is one run."""
    size = min(RUN_WORDS, len(words))
    return np.unique(windows(words, np.array([0, len(words)]), size)[0]) if size else np.empty(0, np.uint64)


def benchmark_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and a test item that it contains.

    ``docs`` has doc_id and text, ``items`` item_id, text and perhaps answer.
    Returns doc_id, item_id, score (part of the item's own BM25 score) and
    overlap (part of the item's word runs).  Items and documents without words
    match nothing; equal rows match once."""
    columns = ["item_id", "text", *(["answer"] if "answer" in items.columns else [])]
    items = items.select(*columns).where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = -(-size // PART_BYTES) or 1
    part = F.pmod(F.xxhash64("item_id"), F.lit(parts))
    return reduce(DataFrame.union, [
        _matches(docs, items.where(part == k).toArrow()) for k in range(parts)]).distinct()


def _matches(docs: DataFrame, items: pa.Table) -> DataFrame:
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id long, score double, overlap double")
    words, rows = _all_words(items["text"])
    runs = [_runs(words[a:b]) for a, b in zip(rows, rows[1:])]
    answers = [_all_words(pa.array([a or ""]))[0] for a in items["answer"].to_pylist()] if "answer" in items.column_names \
        else [np.empty(0, np.uint64)] * len(runs)
    index = BlockMaxIndex(words, rows, len(words) / max(len(runs), 1))
    weights = idf(len(runs), np.bincount(np.searchsorted(index.terms, distinct_words(words, rows)[1]), minlength=len(index.terms)))
    owner, term, _ = distinct_words(words, rows)
    part = weights[np.searchsorted(index.terms, term)] * index.impact
    own = np.bincount(owner, part, len(runs))
    # A word that a document lacks breaks a run at least, so no more words may be missing than runs.
    may_miss = np.array([len(r) - math.ceil(len(r) * MIN_OVERLAP) for r in runs], np.int64)
    order = np.lexsort((-part, owner))
    place = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
    heaviest = order[place < may_miss[owner[order]]]
    needed = np.where(own > 0, (own - np.bincount(owner[heaviest], part[heaviest], len(runs))) * (1 - 1e-9), np.inf)
    shared = docs.sparkSession.sparkContext.broadcast((index, weights, own, needed, runs, answers, items["item_id"].to_numpy()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weights, own, needed, runs, answers, item_ids = shared.value
        for batch in batches:
            found: list[tuple[int, int, float, float]] = []
            for first, words, rows in hashed_words(batch["text"], lower=True) if len(index.terms) else ():
                at = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
                known = index.terms[at] == words
                docs_at = np.repeat(np.arange(len(rows) - 1), np.diff(rows))[known]
                pairs = np.unique(docs_at * len(index.terms) + at[known])
                docs_at, terms = np.divmod(pairs, len(index.terms))
                cuts = np.searchsorted(docs_at, np.arange(len(rows)))
                for k in np.flatnonzero(np.add.reduceat(np.append(weights[terms], 0), cuts[:-1]) * (cuts[1:] > cuts[:-1])):
                    query = terms[cuts[k]:cuts[k + 1]]
                    hits, scores = index.above(index.terms[query], weights[query], needed)
                    if not len(hits):
                        continue
                    text = words[rows[k]:rows[k + 1]]
                    for item, score in zip(hits.tolist(), scores.tolist()):
                        size = min(RUN_WORDS, len(text), index.lengths[item])
                        held = windows(text, np.array([0, len(text)]), size)[0]
                        overlap = float(np.isin(runs[item], held).mean())
                        answer = answers[item]
                        if overlap >= MIN_OVERLAP and (not len(answer) or len(answer) <= len(text) and np.isin(
                                windows(answer, np.array([0, len(answer)]), len(answer))[0],
                                windows(text, np.array([0, len(text)]), len(answer))[0]).all()):
                            found.append((first + k, item, score / own[item], overlap))
            rows_at = pa.array([f[0] for f in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(rows_at), pa.array([int(item_ids[f[1]]) for f in found], pa.int64()),
                 pa.array([f[2] for f in found], pa.float64()), pa.array([f[3] for f in found], pa.float64())],
                ["doc_id", "item_id", "score", "overlap"])

    return docs.select("doc_id", "text").mapInArrow(search, schema)


def document_benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains an item of the table ``benchmark``:
    doc_id, item_id, score, overlap.  Clean documents have no row."""
    return benchmark_matches(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark"))
