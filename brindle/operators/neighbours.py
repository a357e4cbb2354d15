"""Nearest vectors by cosine for many queries at once.

``build_index`` hashes every vector once and writes the index for later
searches.  A hash function is a random direction; a vector's bit tells on which
side of the plane across it the vector lies.  The bits of one table, read as a
number, put similar vectors next to each other, so a query's likely neighbours
stand around the place where it would stand itself.  Blocks of neighbouring
places are all a search reads, however densely the vectors lie; every further
table catches neighbours that the others cut off.

``exact_neighbours`` compares the queries, in bounded blocks, with everything.
It serves to measure what a search misses.

Projections are matrix products, so they run as numpy code on Arrow batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brindle.functions.vectors import dot, is_complete_vector, norm
from brindle.operators.row_ids import assign_row_ids
from brindle.sources.files import materialize

SEED = 1024
TABLES = 32
BITS = 48
PAIRS_PER_TASK = 500_000    # pairs of a query and a vector that a task of a search scores
QUERY_BLOCK = 4096    # queries that are sent to all tasks at once
SCORE_ROWS = 1000     # vectors that a task compares with them at once


def has_direction(vec: Column, dim: int) -> Column:
    """True for ``dim`` finite numbers that aren't all zero."""
    finite = ~F.exists(vec, lambda x: F.isnan(x) | (F.abs(x) == float("inf")))
    return is_complete_vector(vec, dim) & finite & F.exists(vec, lambda x: x != 0)


def _divided(vec: Column, by: Column) -> Column:
    """``vec`` with its elements divided by ``by``, which is computed once per
    vector and not once per element."""
    return F.transform(F.array(F.struct(vec.alias("vec"), by.alias("by"))),
                       lambda row: F.transform(row["vec"], lambda x: x / row["by"]))[0]


def unit_vectors(vectors: DataFrame, dim: int, id_col: str, vec_col: str = "vec") -> DataFrame:
    """(id, unit): the valid vectors scaled to length 1, each id once."""
    valid = vectors.filter(has_direction(F.col(vec_col), dim)).select(id_col, F.col(vec_col).alias("unit"))
    # Dividing by the largest element first keeps the squares in range.
    largest = F.array_max(F.transform("unit", F.abs))
    return (valid.dropDuplicates([id_col]).withColumn("unit", _divided(F.col("unit"), largest))
            .withColumn("unit", _divided(F.col("unit"), norm(F.col("unit")))))


def save_hash_functions(spark: SparkSession, folder: str, n: int, dim: int, width: float | None = None,
                        seed: int = SEED) -> None:
    """Draw ``n`` hash functions and keep them in ``folder``: standard normal
    directions, and offsets that are uniform below ``width`` (0 without it)."""
    draw = np.random.default_rng(seed)
    directions, offsets = draw.standard_normal((n, dim)), draw.uniform(0, width or 0.0, n)
    rows = [(k, d, float(o), width) for k, (d, o) in enumerate(zip(directions.tolist(), offsets))]
    (spark.createDataFrame(rows, "function int, direction array<double>, offset double, width double")
     .coalesce(1).write.mode("errorifexists").parquet(folder))


def load_hash_functions(spark: SparkSession, folder: str) -> tuple[np.ndarray, np.ndarray, float | None]:
    """Directions, offsets and width from ``save_hash_functions``."""
    rows = spark.read.parquet(folder).orderBy("function").collect()
    return np.array([r.direction for r in rows]), np.array([r.offset for r in rows]), rows[0].width


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def quantised_codes(units: DataFrame, id_col: str, functions_folder: str) -> DataFrame:
    """(id, hashes): floor((direction . vector + offset) / width) under every
    saved hash function."""
    directions, offsets, width = load_hash_functions(units.sparkSession, functions_folder)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [] if not len(batch) else np.floor((_matrix(batch["unit"]) @ directions.T + offsets) / width).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch[id_col], pa.array(list(found), pa.list_(pa.int64()))], [id_col, "hashes"])

    return units.select(id_col, "unit").mapInArrow(codes, f"`{id_col}` long, hashes array<long>")


def side_codes(units: DataFrame, id_col: str, functions_folder: str, bits: int = BITS) -> DataFrame:
    """(table, code, id): one row per vector and table of ``bits`` functions."""
    directions, _, _ = load_hash_functions(units.sparkSession, functions_folder)
    tables = len(directions) // bits
    weights = 1 << np.arange(bits, dtype=np.int64)[::-1]

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, SCORE_ROWS) for k in range(0, len(batch), SCORE_ROWS)):
                sides = (_matrix(part["unit"]) @ directions.T > 0).reshape(len(part), tables, bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.tile(np.arange(tables, dtype=np.int32), len(part))), pa.array((sides @ weights).ravel()),
                     pa.array(np.repeat(part[id_col].to_numpy(), tables))], ["table", "code", id_col])

    return units.select(id_col, "unit").mapInArrow(codes, f"table int, code long, `{id_col}` long")


def build_index(vectors: DataFrame, folder: str, dim: int, tables: int = TABLES, bits: int = BITS, seed: int = SEED) -> None:
    """Hash all valid vectors of ``vectors`` (vec_id, vec) and write to
    ``folder``: the hash functions, the unit vectors, and the codes of each
    table in order, cut into blocks.

    A block holds a third of the square root of the number of vectors.  With 32
    tables, searches then find 9 in 10 true neighbours or more among thousands
    and among hundreds of thousands of clustered vectors alike."""
    save_hash_functions(vectors.sparkSession, f"{folder}/functions", tables * bits, dim, seed=seed)
    units = materialize(unit_vectors(vectors, dim, "vec_id"), f"{folder}/vectors")
    size = math.ceil(math.sqrt(units.count()) / 3) or 1
    ordered = assign_row_ids(side_codes(units, "vec_id", f"{folder}/functions", bits), ["table", "code", "vec_id"], "place")
    ordered.select("table", "code", "vec_id", F.floor(F.col("place") / size).alias("block"),
                   (F.col("place") % size == 0).alias("first")).write.mode("errorifexists").parquet(f"{folder}/codes")
    (vectors.sparkSession.createDataFrame([(dim, bits, size)], "dim int, bits int, block_size int")
     .coalesce(1).write.mode("errorifexists").parquet(f"{folder}/settings"))


def _query_blocks(codes: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` (table, code, query_id) with ``block``: the last block of
    ``codes`` that begins at or before the query's place.

    In one order of block beginnings and queries, what stands before a query are
    queries, which are counted in an order of their own, and beginnings."""
    starts = codes.filter("first").select("table", "code", F.lit(None).cast("long").alias("query_id"))
    # Nulls come first, so a block begins before the queries with its first code.
    order = ["table", "code", "query_id"]
    both = assign_row_ids(starts.union(asked.select(order)), order, "place").filter("query_id IS NOT NULL")
    queries = assign_row_ids(asked.select(order), order, "before")
    return both.join(queries, order).select("table", "query_id", (F.col("place") - F.col("before") - 1).alias("block"))


def _ranked(scored: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("cosine"), F.asc("vec_id"))
    return (scored.withColumn("rank", F.row_number().over(best).cast("int")).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "cosine"))


def search_index(queries: DataFrame, folder: str, k: int) -> DataFrame:
    """The ``k`` nearest vectors that the index in ``folder`` yields for each
    valid query of ``queries`` (query_id, vec): query_id, rank, vec_id, cosine.

    Each query gets k vectors, or all if there are fewer; some may stand in for
    nearer ones that were missed.  Ties go to the smaller id."""
    spark = queries.sparkSession
    settings = spark.read.parquet(f"{folder}/settings").first()
    codes, units = spark.read.parquet(f"{folder}/codes"), spark.read.parquet(f"{folder}/vectors")
    asked = unit_vectors(queries, settings.dim, "query_id")
    places = _query_blocks(codes, side_codes(asked, "query_id", f"{folder}/functions", settings.bits))
    reach = math.ceil(k / settings.block_size)    # blocks on each side that hold k vectors
    around = places.withColumn("block", F.explode(F.sequence(F.col("block") - reach, F.col("block") + reach)))
    # The number of pairs grows faster than that of vectors; so does the number of tasks, and none gets more to hold.
    tasks = math.ceil(places.count() * (2 * reach + 1) * settings.block_size / PAIRS_PER_TASK) or 1
    # A vector that several tables find is scored once.
    met = codes.join(around, ["table", "block"]).select("query_id", "vec_id").repartition(tasks, "vec_id").distinct()
    scored = (met.join(units, "vec_id").join(asked.withColumnRenamed("unit", "asked"), "query_id")
              .select("query_id", "vec_id", dot(F.col("asked"), F.col("unit")).alias("cosine")))
    return _ranked(scored, k)


def _nearest_in_tasks(units: DataFrame, ids: np.ndarray, asked: np.ndarray, k: int) -> DataFrame:
    """(query_id, vec_id, cosine): the k nearest vectors of each task to each
    query, with some that came before nearer ones."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        needed = np.full(len(ids), -np.inf)
        for batch in batches:
            for part in (batch.slice(n, SCORE_ROWS) for n in range(0, len(batch), SCORE_ROWS)):
                found, vectors = part["vec_id"].to_numpy(), _matrix(part["unit"])
                rough = asked @ vectors.T
                if len(found) >= k:
                    needed = np.maximum(needed, np.partition(rough, -k, axis=1)[:, -k])
                # The margin keeps ties, which a matrix product may tell apart by rounding.
                query, row = np.nonzero(rough >= needed[:, None] - 1e-9)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[query]), pa.array(found[row]), pa.array((asked[query] * vectors[row]).sum(axis=1))],
                    ["query_id", "vec_id", "cosine"])

    return units.select("vec_id", "unit").mapInArrow(score, "query_id long, vec_id long, cosine double")


def exact_neighbours(vectors: DataFrame, queries: DataFrame, dim: int, k: int, folder: str) -> DataFrame:
    """The ``k`` nearest valid vectors of ``vectors`` (vec_id, vec) for each valid
    query of ``queries`` (query_id, vec): query_id, rank, vec_id, cosine.  Ties
    go to the smaller id.

    Every query meets every vector.  ``QUERY_BLOCK`` queries at a time are sent
    to all tasks, and their result is written to ``folder`` before the next.  The
    unit vectors stay in ``folder``/vectors."""
    units = materialize(unit_vectors(vectors, dim, "vec_id"), f"{folder}/vectors")
    found = [units.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, cosine double")]
    for n, rows in enumerate(batched(unit_vectors(queries, dim, "query_id").toLocalIterator(), QUERY_BLOCK)):
        ids, asked = np.array([r.query_id for r in rows]), np.array([r.unit for r in rows])
        found.append(materialize(_ranked(_nearest_in_tasks(units, ids, asked, k), k), f"{folder}/neighbours_{n}"))
    return reduce(DataFrame.union, found)
