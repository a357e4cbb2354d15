"""Remove passages that repeat across documents, by partitioned suffix trees.

Every word of a text begins a suffix.  The suffixes are split into groups by
their first words: a prefix of one word where that is rare enough, a longer
one where it isn't, so that each group fits into a task.  A group's suffixes,
sorted, are the leaves of one subtree; its internal nodes at the depth of
``min_words`` words are passages that occur more than once, and adjoining ones
add up to the maximal repeats.  Below a group's prefix a suffix is kept as one
edge, the digest of its words down to that depth.

Passages so frequent that no prefix splits them are resolved where they are
read: only their smallest document is aggregated.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brindle.llm.corpus import read_corpus_table
from brindle.llm.words import hashed_words, mix, windows

MIN_WORDS = 13
PREFIXES = (1, 2, 3, 5, 8)
GROUP_BYTES = 12 << 20       # text behind the suffixes of one group, about two million words
SAMPLE_BYTES = 16 << 20      # text from which frequent prefixes are told; they only steer the grouping


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def _unpack(blobs: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(map(zstandard.decompress, blobs.to_pylist())), kind)


def _steps(values: np.ndarray) -> np.ndarray:
    """Differences of neighbours, which take less space than the values."""
    return np.diff(values, prepend=values.dtype.type(0))


def _unpack_steps(blobs: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(np.cumsum(np.frombuffer(zstandard.decompress(b), kind), dtype=kind)
                                                for b in blobs.to_pylist())])


def _text_tags(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A digest of each row's words; it tells apart rows that share an id."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words))])
    return mix(sums[rows[1:]] - sums[rows[:-1]]).astype(np.uint32).view(np.int32)


def _frequent(docs: DataFrame, size: int, total: int, groups: int, depths: tuple[int, ...]) -> dict[int, np.ndarray]:
    """Hashes of the prefixes, by length, that start more than an eighth of an
    average group each.  There are at most eight times as many per length as
    groups; a sample of the documents is enough."""
    share = 1 / (8 * groups)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, rows in hashed_words(batch["text"]):
                for depth in depths:
                    found, counts = np.unique(windows(words, rows, depth)[0], return_counts=True)
                    # What is frequent overall is so in some slice; half the share allows for chance.
                    often = counts > max(1, len(words) * share / 2)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(often.sum(), depth), pa.int32()), pa.array(found[often].view(np.int64)),
                         pa.array(counts[often], pa.int64()), pa.array(np.full(often.sum(), len(words)), pa.int64())],
                        ["depth", "prefix", "n", "words"])

    part = min(1.0, SAMPLE_BYTES / max(total, 1))
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(part * 1_000_000) + 1).select("text")
    found = (sample.mapInArrow(count, "depth int, prefix long, n long, words long").groupBy("depth", "prefix")
             .agg(F.sum("n").alias("n")).where(F.col("n") > share / 2 * part * total / 7)
             .orderBy(F.desc("n")).limit(16 * groups * len(depths)).collect())
    return {d: np.sort(np.array([r.prefix for r in found if r.depth == d], np.int64).view(np.uint64)) for d in depths}


def _is_in(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(values), dtype=bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove from each text of ``docs`` (doc_id, text) every word inside a run
    of ``min_words`` words that also occurs in a document with a smaller id.

    Returns one row per input row: doc_id, n_words, n_removed and text, the
    words that stay joined by single spaces.  All runs are judged on the texts
    as given.  A null text has no words; rows without an id keep all words and
    remove none elsewhere; rows that share an id don't affect each other."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = -(-total // GROUP_BYTES) or 1
    depths = tuple(d for d in PREFIXES if d < min_words)
    frequent = _frequent(docs, min_words, total, groups, (*depths, min_words))
    known = docs.where("doc_id IS NOT NULL")

    # Passages that are frequent as a whole: their smallest documents.
    first_docs: dict[str, np.ndarray] = {"passage": frequent[min_words], "doc": np.empty(0, np.int64)}
    if len(frequent[min_words]):
        table = frequent[min_words]

        def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["doc_id"].to_numpy()
                for first, words, rows in hashed_words(batch["text"]):
                    found, at = windows(words, rows, min_words)
                    hot = _is_in(found, table)
                    owners = ids[first + np.searchsorted(rows, at[hot], side="right") - 1]
                    order = np.lexsort((owners, found[hot]))
                    passages, new = np.unique(found[hot][order], return_index=True)
                    yield pa.RecordBatch.from_arrays([pa.array(passages.view(np.int64)), pa.array(owners[order][new])],
                                                     ["passage", "doc"])

        rows = known.mapInArrow(smallest, "passage long, doc long").groupBy("passage").agg(F.min("doc").alias("doc")).collect()
        least = {r.passage: r.doc for r in rows}
        first_docs["doc"] = np.array([least.get(p, np.iinfo(np.int64).max) for p in table.view(np.int64).tolist()], np.int64)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, words, rows in hashed_words(batch["text"]):
                edges, at = windows(words, rows, min_words)
                if not len(at):
                    continue
                owner = np.searchsorted(rows, at, side="right") - 1
                group, rest = np.full(len(at), -1, np.int64), np.arange(len(at))
                for depth in depths:
                    prefixes, starts = windows(words, rows, depth)
                    prefixes = prefixes[np.searchsorted(starts, at[rest])]
                    rare = ~_is_in(prefixes, frequent[depth])
                    group[rest[rare]] = prefixes[rare] % np.uint64(groups)
                    rest = rest[~rare]
                hot = _is_in(edges[rest], first_docs["passage"])
                group[rest[~hot]] = edges[rest[~hot]] % np.uint64(groups)
                tags, docs_at, places = _text_tags(words, rows)[owner], ids[first + owner], (at - rows[owner]).astype(np.int32)
                hot = rest[hot]
                later = hot[docs_at[hot] > first_docs["doc"][np.searchsorted(first_docs["passage"], edges[hot])]]
                order = np.argsort(group, kind="stable")
                order = order[np.searchsorted(group[order], 0):]
                cuts = np.flatnonzero(np.diff(group[order], prepend=-1)).tolist() + [len(order)]
                # Group -1 is settled: these occur in a document with a smaller id.
                parts = [later, *(order[a:b] for a, b in zip(cuts, cuts[1:]))]
                parts = [p for p in parts if len(p)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(group[p[0]]) for p in parts], pa.int64()),
                     *(pa.array([_pack(f(x[p])) for p in parts], pa.binary())
                       for f, x in ((np.asarray, edges), (_steps, docs_at), (_steps, tags), (_steps, places)))],
                    ["group", "edges", "docs", "tags", "places"])

    buckets = groups

    def by_bucket(docs_at: np.ndarray, tags: np.ndarray, places: np.ndarray) -> pa.Table:
        bucket = (mix(docs_at.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((places, tags, docs_at, bucket))
        cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1)).tolist() + [len(order)]
        parts = [order[a:b] for a, b in zip(cuts, cuts[1:])]
        return pa.table({"bucket": pa.array([int(bucket[p[0]]) for p in parts], pa.int64()),
                         **{n: pa.array([_pack(_steps(x[p])) for p in parts], pa.binary())
                            for n, x in (("docs", docs_at), ("tags", tags), ("places", places))}})

    def repeats(table: pa.Table) -> pa.Table:
        docs_at, tags = _unpack_steps(table["docs"], np.int64), _unpack_steps(table["tags"], np.int32)
        places, edges = _unpack_steps(table["places"], np.int32), _unpack(table["edges"], np.uint64)
        if table["group"][0].as_py() >= 0:
            order = np.argsort(edges)
            nodes = np.flatnonzero(np.diff(edges[order], prepend=~edges[order[0]]))
            least = np.repeat(np.minimum.reduceat(docs_at[order], nodes), np.diff(np.append(nodes, len(order))))
            later = order[docs_at[order] > least]
            docs_at, tags, places = docs_at[later], tags[later], places[later]
        return by_bucket(docs_at, tags, places)

    leaves = known.mapInArrow(suffixes, "group long, edges binary, docs binary, tags binary, places binary")
    # What is settled already needs no common task.
    spread = F.when(F.col("group") < 0, F.xxhash64("docs")).otherwise(F.lit(0))
    covered = (leaves.withColumn("spread", spread).groupBy("group", "spread")
               .applyInArrow(lambda t: repeats(t), "bucket long, docs binary, tags binary, places binary"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].fill_null(0).to_numpy()
            bucket = (mix(ids.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
            texts = [zstandard.compress((t or "").encode(), 1) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(bucket), batch["doc_id"], pa.array(texts, pa.binary())],
                                             ["bucket", "doc_id", "text"])

    def cut(texts: pa.Table, spans: pa.Table) -> pa.Table:
        docs_at, tags = _unpack_steps(spans["docs"], np.int64), _unpack_steps(spans["tags"], np.int32)
        places = _unpack_steps(spans["places"], np.int32)
        order = np.lexsort((tags, docs_at))
        docs_at, tags, places = docs_at[order], tags[order], places[order]
        out: dict[str, list] = {"n_words": [], "n_removed": [], "text": []}
        for doc_id, blob in zip(texts["doc_id"].to_pylist(), texts["text"].to_pylist()):
            text = zstandard.decompress(blob)
            words, n_removed = text.split(), 0
            lo, hi = np.searchsorted(docs_at, [doc_id, doc_id + 1]) if doc_id is not None else (0, 0)
            out["n_words"].append(len(words))
            if hi > lo:
                _, hashes, rows = next(hashed_words(pa.array([text.decode()])))
                a, b = np.searchsorted(tags[lo:hi], _text_tags(hashes, rows)[0] + np.array([0, 1], np.int64))
                edge = np.zeros(len(words) + min_words + 1, np.int32)
                np.add.at(edge, places[lo + a:lo + b], 1)
                np.add.at(edge, places[lo + a:lo + b] + min_words, -1)
                stays = np.cumsum(edge)[:len(words)] == 0
                n_removed = len(words) - int(stays.sum())
                words = compress(words, stays.tolist())
            out["n_removed"].append(n_removed)
            out["text"].append(b" ".join(words).decode())
        return pa.table({"doc_id": texts["doc_id"], "n_words": pa.array(out["n_words"], pa.int64()),
                         "n_removed": pa.array(out["n_removed"], pa.int64()), "text": pa.array(out["text"], pa.string())})

    texts = docs.mapInArrow(packed, "bucket long, doc_id long, text binary")
    return texts.groupBy("bucket").cogroup(covered.groupBy("bucket")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, text string")


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of 13 words or more that a document
    with a smaller id holds too: doc_id, n_words, n_removed and kept_sha256,
    the digest of the words that stay, joined by spaces."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
