"""Exact top-k text search by BM25 over sharded inverted indexes.

Each task indexes its own share of the documents and answers all queries from
it with block-max pruning.  Term weights and lengths come from counts of the
whole corpus, so scores of different shards compare, and the best of all
shards' answers are the exact result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brindle.llm.bm25 import BlockMaxIndex, distinct_words, idf
from brindle.llm.corpus import read_corpus_table, saved
from brindle.llm.decontamination import _all_words

QUERY_TERMS = 4_000_000  # (query, term) pairs that are broadcast at a time, 16 bytes each


def document_frequencies(docs: DataFrame) -> DataFrame:
    """(word, n): in how many texts each word occurs, by its hash.  The row
    without a word has the number of words in all texts, repeats included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every, rows = _all_words(batch["text"])
            found, n = np.unique(distinct_words(every, rows)[1], return_counts=True)
            no_word = np.arange(len(found) + 1) == len(found)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(found, np.uint64(0)).view(np.int64), mask=no_word),
                                              pa.array(np.append(n, len(every)))], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def query_words(queries: DataFrame) -> DataFrame:
    """(query_id, word): the distinct words of each query text, by their hashes."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, words, _ = distinct_words(*_all_words(batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["query_id"].take(pa.array(owner)), pa.array(words.view(np.int64))],
                                             ["query_id", "word"])

    return queries.select("query_id", "text").mapInArrow(split, "query_id long, word long").distinct()


def search_texts(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query (query_id, text) the ``k`` best documents (doc_id, text):
    query_id, rank, doc_id, score.

    Words count in lower case.  Equal scores are ranked by doc_id.  Documents
    that share no word with a query aren't found; rows without an id are left
    out, and rows that share an id count with their best score."""
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    queries = queries.select(F.col("query_id").cast("long"), "text").where("query_id IS NOT NULL")
    n_docs = docs.count()
    # The row without a word stays beside the queries' terms, so one pass over the texts gives both.
    counted = saved(document_frequencies(docs).join(query_words(queries), "word", "left").where(
        "query_id IS NOT NULL OR word IS NULL"), "search")
    mean = (counted.where("word IS NULL").agg(F.sum("n")).first()[0] or 0) / max(n_docs, 1)
    terms = counted.where("word IS NOT NULL").select("query_id", "word", "n")
    parts = -(-terms.count() // QUERY_TERMS) or 1
    part = F.pmod(F.xxhash64("query_id"), F.lit(parts))
    # One part after the other, so that only one is in memory.
    found = reduce(DataFrame.union, [_search(docs, terms.where(part == p), n_docs, mean, k) for p in range(parts)])
    found = found.groupBy("query_id", "doc_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "doc_id", "score")


def _search(docs: DataFrame, query_terms: DataFrame, n_docs: int, mean: float, k: int) -> DataFrame:
    """(query_id, doc_id, score): the best ``k`` documents of each batch, saved."""
    terms = query_terms.toArrow()
    ids, words = terms["query_id"].to_numpy(), terms["word"].to_numpy().view(np.uint64)
    order = np.lexsort((words, ids))
    queries, starts = np.unique(ids[order], return_index=True)
    distinct, word = np.unique(words[order], return_inverse=True)
    shared = docs.sparkSession.sparkContext.broadcast(
        (queries, np.append(starts, len(order)), distinct, word.astype(np.int32), idf(n_docs, terms["n"].to_numpy()[order])))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, starts, distinct, word, weights = shared.value
        needed = np.zeros(len(queries))
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            index = BlockMaxIndex(*_all_words(batch["text"]), mean)
            places = index.places(distinct)
            # So many rows of one id at most: k times as many rows hold k documents.
            repeats = int(np.unique(ids, return_counts=True)[1].max(initial=1))
            rows = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            for q in range(len(queries)) if len(ids) else ():
                span = slice(starts[q], starts[q + 1])
                at, scores = index.top(places[word[span]], weights[span], k * repeats, needed[q])
                order = np.lexsort((ids[at], -scores))
                # The first row of each id has its best score.
                order = order[np.sort(np.unique(ids[at][order], return_index=True)[1])[:k]]
                at, scores = at[order], scores[order]
                if len(at) == k:
                    # What a later batch of this task finds must beat these.
                    needed[q] = max(needed[q], scores.min())
                rows.append((np.full(len(at), queries[q]), ids[at], scores))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*rows)], ["query_id", "doc_id", "score"])

    found = saved(docs.mapInArrow(search, "query_id long, doc_id long, score double"), "search")
    shared.unpersist()
    return found


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all documents for the whole text of every
    document whose id is divisible by 100: query_id, rank, doc_id, score."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return search_texts(docs, docs.where("doc_id % 100 = 0").select(F.col("doc_id").alias("query_id"), "text"))
