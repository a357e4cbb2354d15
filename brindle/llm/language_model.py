"""Score texts with an n-gram model by deleted interpolation.

After a word v, the maximum-likelihood estimate of the pair (v, w) is mixed
with the plain probability of w.  The weight of the mixture depends on how
frequent v is, and is learned by expectation-maximisation on texts that were
held out of the counts.  All words and all pairs of the training texts count.

Texts are encoded in slices.  A slice asks for the counts of its distinct words
and pairs; the questions are dealt out by key, added up, and the sums go back
to the slices that asked.  So a frequent pair costs one number per slice,
however often it occurs, and no task holds the counts of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brindle.llm.corpus import fold, read_corpus_table, saved
from brindle.llm.words import hashed_words, mix

END = np.uint64(0x51ED270B35F1A3C6)  # stands for the end of a text among the word hashes
SMOOTHING = 0.1
TRAIN, TUNE, TEST = 0, 1, 2          # texts that are counted, counted but held out when weights are learned, only scored
PART_TOKENS = 2_000_000              # tokens whose keys are added up together
SLICES_PER_FILE = 8                  # slices, of some megabytes each, that a task reads at once
RATIO_STEPS = 16                     # steps per doubling when pair estimates are tallied for the weights


def tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice of texts: first row, even token hashes (lower-case words and one
    end per text), and the offsets of each row's tokens."""
    for first, words, rows in hashed_words(column, lower=True):
        yield first, np.insert(words & ~np.uint64(1), rows[1:], END), rows + np.arange(len(rows))


def _row(names: list[str], *values) -> pa.RecordBatch:
    """A batch of one row; arrays become lists."""
    return pa.RecordBatch.from_arrays([
        pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v if isinstance(v, pa.Array) else pa.array(v))
        if isinstance(v, (pa.Array, np.ndarray)) else pa.array([v]) for v in values], names)


def encoded_slices(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, role) as slices of texts with the same role:
    slice_id, role, doc_ids, ends (of each text's tokens), words (distinct
    hashes) and tokens (places in ``words``)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_id = TaskContext.get().partitionId() << 33
        for batch in batches:
            for role in (TRAIN, TUNE, TEST):
                part = batch.filter(pc.equal(batch["role"], role))
                for first, found, rows in tokens(part["text"]):
                    words, at = np.unique(found, return_inverse=True)
                    yield _row(["slice_id", "role", "doc_ids", "ends", "words", "tokens"], slice_id, role,
                               part["doc_id"].slice(first, len(rows) - 1), rows[1:].astype(np.int32), words.view(np.int64),
                               at.astype(np.int32))
                    slice_id += 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.col("role").cast("long")).mapInArrow(
        encode, f"slice_id long, role long, doc_ids array<{kind}>, ends array<int>, words array<long>, tokens array<int>")


def _keys(table: pa.RecordBatch | pa.Table, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct keys of a slice's words (even) and pairs (odd), how
    often each occurs, and for each token the places of its word, of the word
    before it (an end, for a text's first) and of their pair."""
    ends, words, at = (table[name][row].values.to_numpy() for name in ("ends", "words", "tokens"))
    found = words.view(np.uint64)[at]
    before = np.roll(found, 1)
    before[np.append(0, ends[:-1])] = END
    pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + found) | np.uint64(1)
    keys, places, n = np.unique(np.concatenate([found, pairs]), return_inverse=True, return_counts=True)
    word, pair = places[:len(at)], places[len(at):]
    return keys, n, word, np.where(before == END, np.searchsorted(keys, END), np.roll(word, 1)), pair


def corpus_counts(slices: DataFrame, parts: int) -> DataFrame:
    """How often the keys of each slice occur in all training texts.

    Returns slice_id, part, total and, for held-out slices, kept (without
    held-out texts); a slice's lists, joined in the order of ``part``, follow
    its sorted keys.  A row per part with slice_id -1 holds the number of
    distinct training words."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, role in enumerate(batch["role"].to_pylist()):
                keys, n = _keys(batch, row)[:2]
                part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
                cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(x)) for x in (
                    keys.view(np.int64), (n * (role != TEST)).astype(np.int32))]
                asked = pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(parts)), pa.array(np.full(parts, batch["slice_id"][row].as_py())),
                     pa.array(np.full(parts, role)), *lists], ["part", "slice_id", "role", "keys", "n"])
                yield asked.filter(pa.array(np.diff(cuts) > 0))

    def add(table: pa.Table) -> pa.Table:
        sizes, roles = pc.list_value_length(table["keys"]).to_numpy(), table["role"].to_numpy()
        keys, at = np.unique(pc.list_flatten(table["keys"]).to_numpy(), return_inverse=True)
        n = pc.list_flatten(table["n"]).to_numpy()
        total = np.bincount(at, n, len(keys)).astype(np.int64)
        kept = np.bincount(at, n * np.repeat(roles == TRAIN, sizes), len(keys)).astype(np.int64)
        tune = roles == TUNE
        answers = [np.append(total[at], ((total > 0) & (keys & 1 == 0)).sum()), kept[at[np.repeat(tune, sizes)]]]
        ends = [np.cumsum(np.concatenate([[0], s])).astype(np.int32) for s in (np.append(sizes, 1), np.append(sizes * tune, 0))]
        return pa.table([pa.array(np.append(table["slice_id"].to_numpy(), -1)), pa.array(np.full(len(sizes) + 1, table["part"][0].as_py())),
                         *(pa.ListArray.from_arrays(pa.array(e), pa.array(a)) for e, a in zip(ends, answers))],
                        ["slice_id", "part", "total", "kept"])

    asked = slices.mapInArrow(ask, "part long, slice_id long, role long, keys array<long>, n array<int>")
    return asked.groupBy("part").applyInArrow(add, "slice_id long, part long, total array<long>, kept array<long>")


def _estimates(table: pa.Table, counts: pa.Table, name: str, scale: float) -> tuple[np.ndarray, ...]:
    """For each token of a slice: the count of its word, the plain probability,
    how many times likelier the pair estimate is, and the context's bucket
    (-1 for unseen contexts), which holds counts between two powers of two."""
    n = pc.list_flatten(counts.sort_by("part")[name]).to_numpy()
    _, _, word, before, pair = _keys(table, 0)
    plain, context = (n[word] + SMOOTHING) / scale, n[before]
    return n[word], plain, n[pair] / np.maximum(context, 1) / plain, np.frexp(context)[1] - 1


def mixture_weights(tally: pa.Table, steps: int = 50) -> np.ndarray:
    """The weight of the pair estimate for each bucket of contexts, under which
    the held-out tokens in ``tally`` (bucket, ratio, n) are likeliest.

    How many times likelier the pair estimate is than the plain one is all
    that expectation-maximisation needs to know of a token."""
    of, n = tally["bucket"].to_numpy(), tally["n"].to_numpy()
    ratio = np.where(tally["ratio"].is_null(), 0, np.exp2(tally["ratio"].fill_null(0).to_numpy() / RATIO_STEPS))
    weight, seen = np.full(64, 0.5), np.bincount(of, n, 64)
    for _ in range(steps):
        share = weight[of] * ratio / (weight[of] * ratio + 1 - weight[of])
        weight = np.where(seen > 0, np.bincount(of, n * share, 64) / np.maximum(seen, 1), 0)
        weight = np.minimum(weight, 0.999)
    return weight


def score_texts(docs: DataFrame) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text, role).  Texts with the role
    TRAIN or TUNE are what the model learns from; those with TUNE also serve
    to weigh the mixture.

    Returns doc_id, n_tokens, n_known (tokens that occur in training),
    train_tokens, base_score (log10 probability from single words, add-0.1
    smoothed) and score (from words and pairs).  A null text is empty: only an
    end.  Rows that share an id, or have none, are scored one by one."""
    slices = saved(encoded_slices(docs), "language_model", SLICES_PER_FILE)
    size = slices.agg(F.coalesce(F.sum(F.size("tokens")), F.lit(0)).alias("all"), F.coalesce(
        F.sum(F.when(F.col("role") != TEST, F.size("tokens"))), F.lit(0)).alias("train"), F.coalesce(
        F.sum(F.when(F.col("role") == TRAIN, F.size("tokens"))), F.lit(0)).alias("kept")).first()
    counts = saved(corpus_counts(slices, -(-size["all"] // PART_TOKENS) or 1), "language_model")
    distinct = counts.where("slice_id = -1").agg(F.coalesce(F.sum(F.col("total")[0]), F.lit(0))).first()[0]
    scale, kept_scale = (n + SMOOTHING * (distinct + 1) for n in (size.train, size.kept))

    def tally(table: pa.Table, counts: pa.Table) -> pa.Table:
        _, _, ratio, bucket = _estimates(table, counts, "kept", kept_scale)
        step = np.round(np.log2(np.maximum(ratio, 1e-300)) * RATIO_STEPS)
        rows = pa.table([pa.array(bucket.astype(np.int64)), pa.array(step.astype(np.int64), mask=ratio == 0)], ["bucket", "ratio"])
        found = rows.filter(pa.array(bucket >= 0)).group_by(["bucket", "ratio"]).aggregate([([], "count_all")])
        return found.rename_columns(["bucket", "ratio", "n"])

    held_out = slices.where(F.col("role") == TUNE)
    answers = counts.where("slice_id >= 0 AND size(kept) > 0")
    # A few thousand rows at most: 64 buckets, and ratios between 1 and the size of the corpus.
    weights = mixture_weights(held_out.groupBy("slice_id").cogroup(answers.groupBy("slice_id")).applyInArrow(
        tally, "bucket long, ratio long, n long").groupBy("bucket", "ratio").agg(F.sum("n").alias("n")).toArrow())

    def score(table: pa.Table, counts: pa.Table) -> pa.Table:
        n, plain, ratio, bucket = _estimates(table, counts, "total", scale)
        weight = np.where(bucket >= 0, weights[bucket], 0)
        starts = np.append(0, table["ends"][0].values.to_numpy())
        base, pairs = np.log10(plain), np.log10(weight * ratio + 1 - weight)
        sums = [np.add.reduceat(x, starts[:-1]) for x in ((n > 0).astype(np.int64), base, base + pairs)]
        return pa.table([table["doc_ids"][0].values, pa.array(np.diff(starts).astype(np.int64)), *map(pa.array, sums)],
                        ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    scored = slices.groupBy("slice_id").cogroup(counts.where("slice_id >= 0").groupBy("slice_id")).applyInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(size.train).cast("long"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from nine tenths of them:
    doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score."""
    part = fold(F.col("doc_id"), 10)
    role = F.when(part == 0, TEST).when(part == 1, TUNE).otherwise(TRAIN)
    scored = score_texts(read_corpus_table(spark, data_dir, "documents").select("doc_id", "text", role.alias("role")))
    return scored.select("doc_id", (fold(F.col("doc_id"), 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
