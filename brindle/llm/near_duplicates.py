"""Near-duplicate documents, found with SetSketch registers.

A document is the set of its word shingles.  Each register of its sketch holds
the minimum, over the set, of an exponentially distributed hash, truncated to
a power of ``BASE``.  Registers of a union are the larger registers of its
parts, and two sets agree in a register about as often as they are similar.

1. Documents with equal sets are grouped by a digest of the set.
2. Sets that agree in a whole band of registers become candidates.  Each set
   is first paired with one head per bucket only.
3. Where that leaves a bucket in several components, the sets of different
   components are compared by their registers, in blocks of bounded size.
4. The registers of both sets jointly give the likelihood of each similarity.
   Pairs whose most likely similarity is far too low are dropped, and all
   others are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brindle.llm.components import connected_components
from brindle.llm.corpus import read_corpus_table, saved
from brindle.llm.words import hashed_words, mix, windows

SHINGLE_WORDS = 5
MIN_SIMILARITY = 75          # percent
REGISTERS = 1024
BASE = 1.1
BANDS, BAND_REGISTERS = 40, 5
# Register estimates of a pair at the threshold stay above this with 3.5 standard deviations.
LIKELY_SIMILARITY = 0.7
BLOCK = 1000
CELL_SETS = 50_000  # sets in the cells of one task, if all buckets stayed open

_RANDOM = np.random.default_rng(7)
_XOR = _RANDOM.integers(0, 2**32, REGISTERS, dtype=np.uint32)
_FACTOR = _RANDOM.integers(0, 2**32, REGISTERS, dtype=np.uint32) | np.uint32(1)


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each slice of texts: its first row, the distinct shingles of all its
    rows, and the offsets of each row's part.  Words count in lower case; a
    text with fewer words than a shingle has all of them as its only one."""
    for first, words, rows in hashed_words(column, lower=True):
        shingles, at = windows(words, rows, SHINGLE_WORDS)
        docs = np.searchsorted(rows, at, side="right") - 1
        counts = np.diff(rows)
        short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
        if len(short):
            whole = np.array([mix(np.array([n], np.uint64) + mix(np.bitwise_xor.accumulate(
                mix(words[a:a + n] + np.arange(1, n + 1, dtype=np.uint64))))[-1:])[0]
                for a, n in zip(rows[short], counts[short])], dtype=np.uint64)
            shingles, docs = np.concatenate([shingles, whole]), np.concatenate([docs, short])
        order = np.lexsort((shingles, docs))
        shingles, docs = shingles[order], docs[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (docs[1:] != docs[:-1])
        shingles, docs = shingles[new], docs[new]
        yield first, shingles, np.searchsorted(docs, np.arange(len(rows)))


def registers(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SetSketch registers (one byte each) of the non-empty sets that begin at
    ``starts``."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), REGISTERS), np.uint8)
    for k in range(REGISTERS):
        least = np.minimum.reduceat((values ^ _XOR[k]) * _FACTOR[k], starts)
        exponential = -np.log1p(-(least + 0.5) / 2.0**32)
        out[:, k] = np.clip(np.floor(30 - np.log(exponential) / np.log(BASE)), 0, 255)
    return out


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, digest, registers) of every row of ``docs``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, cuts in shingle_sets(batch["text"]):
                sizes = np.diff(cuts)
                full = np.flatnonzero(sizes)
                digests, found = [b""] * len(sizes), [b""] * len(sizes)
                if len(full):
                    starts = cuts[:-1][full]
                    sums = np.column_stack([np.add.reduceat(mix(shingles), starts),
                                            np.add.reduceat(mix(~shingles), starts)])
                    rows = registers(shingles, starts)
                    for k, row in enumerate(full):
                        digests[row], found[row] = sums[k].tobytes(), rows[k].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(sizes)), pa.array(sizes, pa.int64()),
                     pa.array(digests, pa.binary()), pa.array(found, pa.binary())],
                    ["doc_id", "n_shingles", "digest", "registers"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, digest binary, registers binary")


def likely(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether the most likely similarity of two sketched sets, given their
    sizes, is at least ``LIKELY_SIMILARITY``.

    With the shares u and v of the sizes, one register exceeds the other with
    probability p(u - vJ) or p(v - uJ).  The log-likelihood of J is concave, so
    its slope tells on which side of a value the maximum lies."""
    fits = 100 * np.minimum(size_a, size_b) >= MIN_SIMILARITY * np.maximum(size_a, size_b)
    u = size_a / (size_a + size_b)
    v, j, step = 1 - u, LIKELY_SIMILARITY, (BASE - 1) / BASE
    above, below = (a > b).sum(-1), (a < b).sum(-1)
    equal = a.shape[-1] - above - below
    x, y = np.maximum(u - v * j, 1e-9), np.maximum(v - u * j, 1e-9)
    p, q = -np.log1p(-x * step) / np.log(BASE), -np.log1p(-y * step) / np.log(BASE)
    dp, dq = (step / np.log(BASE) * s / (1 - z * step) for s, z in ((v, x), (u, y)))
    slope = equal * (dp + dq) / np.maximum(1 - p - q, 1e-9) - above * dp / p - below * dq / q
    return fits & (slope >= 0)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, REGISTERS)


def _likely_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that the registers don't rule out."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            ok = likely(_matrix(x["ra"]), _matrix(x["rb"]), x["na"].to_numpy(), x["nb"].to_numpy())
            yield x.select(["a", "b"]).filter(pa.array(ok))

    side = lambda s: sets.select(F.col("set_id").alias(s), F.col("n_shingles").alias(f"n{s}"),
                                 F.col("registers").alias(f"r{s}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(kept, "a long, b long")


def _confirmed(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose full sets are similar enough."""
    side = lambda s: members.select(F.col("set_id").alias(s), F.col("shingles").alias(f"s{s}"))
    shared = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(100 * shared >= MIN_SIMILARITY * (F.size("sa") + F.size("sb") - shared)).select("a", "b"))


def _across_components(rows: DataFrame, tasks: int) -> DataFrame:
    """Likely pairs of one bucket, but of different components.

    ``rows`` holds bucket, band, size, set_id, component, n_shingles and
    registers.  Large buckets are cut into blocks, and a cell compares two of
    them; ``tasks`` groups of cells are worked on.  A pair counts in the first band that it shares."""
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    cells = (rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("other", "size"))

    cells = cells.withColumn("cell", F.xxhash64("bucket", "i", "j")).withColumn("task", F.pmod("cell", F.lit(tasks)))

    def compare(table: pa.Table) -> pa.Table:
        table = table.take(pa.array(np.argsort(table["cell"].to_numpy(), kind="stable")))
        x = {c: table[c].to_numpy() for c in ("set_id", "component", "n_shingles", "own", "band", "i", "j")}
        regs, cell = _matrix(table["registers"]), table["cell"].to_numpy()
        cuts = np.append(np.flatnonzero(np.diff(cell, prepend=cell[0] + 1)), len(cell))
        found = [pairs for lo, hi in zip(cuts, cuts[1:]) for pairs in across({c: v[lo:hi] for c, v in x.items()}, regs[lo:hi])]
        pairs = np.unique(np.concatenate([np.empty((0, 2), np.int64), *found]), axis=0)
        return pa.table({"a": pa.array(pairs[:, 0], pa.int64()), "b": pa.array(pairs[:, 1], pa.int64())})

    def across(x: dict[str, np.ndarray], regs: np.ndarray) -> Iterator[np.ndarray]:
        values, counts = np.unique(x["component"], return_counts=True)
        rest = x["component"] != values[counts.argmax()]
        for k in np.flatnonzero(rest):
            # Pairs of two rows outside the largest component come up twice; one is left out.
            fit = (x["component"] != x["component"][k]) & (~rest | (x["set_id"] > x["set_id"][k]))
            if x["i"][0] != x["j"][0]:
                fit &= x["own"] != x["own"][k]
            with_k = np.flatnonzero(fit)
            with_k = with_k[likely(regs[with_k], regs[k], x["n_shingles"][with_k], x["n_shingles"][k])]
            same = (regs[with_k] == regs[k])[:, :BANDS * BAND_REGISTERS].reshape(-1, BANDS, BAND_REGISTERS).all(-1)
            with_k = with_k[same.argmax(-1) == x["band"][0]]
            yield np.column_stack([np.full(len(with_k), x["set_id"][k]), x["set_id"][with_k]])

    return cells.drop("bucket").groupBy("task").applyInArrow(compare, "a long, b long")


def _with_heads(shared: DataFrame) -> DataFrame:
    """``shared`` (bucket, set_id, size, ...) with the head of each bucket: the
    set that meets the most others over all its buckets.  Where many copies
    stem from one text, that text is nearer to each of them than they are to
    one another, so it links them at once."""
    rank = shared.groupBy("set_id").agg(F.struct(F.sum("size").alias("met"), F.col("set_id")).alias("rank"))
    heads = shared.join(rank, "set_id").groupBy("bucket").agg(F.max("rank").alias("rank"))
    return shared.join(heads.select("bucket", F.col("rank.set_id").alias("head")), "bucket")


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """Group near-duplicate rows of ``docs`` (doc_id, text).

    Returns one row (doc_id, n_shingles, component_id) per input row.  Two
    documents are linked if their shingle sets have a Jaccard similarity of
    ``MIN_SIMILARITY`` percent or more; ``component_id`` is the smallest id that links
    lead to.  Texts without words, null ones included, and rows without an id
    are linked with nothing.  Rows that repeat an id are grouped by their own
    texts."""
    rows = saved(sketches(docs), "near_duplicates")
    sets = saved(rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest", "n_shingles")
                 .agg(F.min("doc_id").alias("first_id"), F.first("registers").alias("registers"))
                 .withColumn("set_id", F.monotonically_increasing_id()), "near_duplicates")

    bands = sets.select("set_id", F.posexplode(F.array(*[
        F.xxhash64(F.lit(k), F.substring("registers", k * BAND_REGISTERS + 1, BAND_REGISTERS)) for k in range(BANDS)
    ])).alias("band", "bucket"))
    sizes = bands.groupBy("bucket").agg(F.count("set_id").alias("size")).where("size > 1")
    shared = saved(_with_heads(bands.join(sizes, "bucket")), "near_duplicates")

    involved = shared.select("set_id").distinct().join(sets.select("set_id", "digest", "n_shingles", "first_id"), "set_id")
    members = saved(_full_sets(docs, involved), "near_duplicates")
    heads = shared.where("set_id <> head").select(F.col("head").alias("a"), F.col("set_id").alias("b")).distinct()
    links = saved(_confirmed(_likely_pairs(heads, sets), members), "near_duplicates")

    # Buckets of two are settled; of the others, those that still hold several components.
    parts = connected_components(links).withColumnRenamed("node", "set_id")
    placed = (shared.where("size > 2").join(parts, "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    open_buckets = placed.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo <> hi")
    rest = (placed.join(open_buckets.select("bucket"), "bucket").join(sets.select("set_id", "n_shingles", "registers"), "set_id")
            .select("bucket", "band", "size", "set_id", "component", "n_shingles", "registers"))
    more = saved(_confirmed(_across_components(rest, -(-shared.count() // CELL_SETS) or 1).distinct(), members), "near_duplicates")

    parts = connected_components(links.union(more)).withColumnRenamed("node", "set_id")
    named = sets.select("set_id", "digest", "n_shingles", "first_id").join(parts, "set_id", "left")
    smallest = (named.where("component IS NOT NULL").groupBy("component").agg(F.min("first_id").alias("smallest")))
    named = named.join(smallest, "component", "left").select(
        "digest", "n_shingles", F.coalesce("smallest", "first_id").alias("component_id"))
    # A digest of its own keeps rows without words, or without an id, out of the join.
    return (rows.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("digest")).alias("digest"))
            .join(named, ["digest", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _full_sets(docs: DataFrame, involved: DataFrame) -> DataFrame:
    """(set_id, shingles) of the sets in ``involved``, from their documents' texts."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, cuts in shingle_sets(batch["text"]):
                sizes = len(cuts) - 1
                starts, filled = cuts[:-1], np.flatnonzero(np.diff(cuts))
                digests = [b""] * sizes
                if len(filled):
                    sums = np.column_stack([np.add.reduceat(mix(shingles), starts[filled]),
                                            np.add.reduceat(mix(~shingles), starts[filled])])
                    for k, row in enumerate(filled):
                        digests[row] = sums[k].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, sizes), pa.array(digests, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(shingles.view(np.int64)))],
                    ["first_id", "digest", "shingles"])

    texts = docs.select("doc_id", "text").join(
        involved.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    found = texts.mapInArrow(full, f"first_id {kind}, digest binary, shingles array<long>").dropDuplicates(["first_id", "digest"])
    return found.join(involved, ["first_id", "digest"]).select("set_id", "shingles")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, n_shingles,
    component_id and kept (true for the one document of each group to keep)."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicate_components(docs).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
