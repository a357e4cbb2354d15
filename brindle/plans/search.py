"""Candidate near-neighbour search by hash-collision counting over
``point_hashes`` and ``hash_queries`` (24 codes per point)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brindle.operators.similarity import (batch_candidate_search, candidate_search,
                                          collision_counts, complete_codes, query_codes)
from brindle.sources.tables import read_table

CODE_LENGTH = 24

_VALID_POINTS_SQL = """
p AS (SELECT DISTINCT point_id, hashes FROM point_hashes
      WHERE hashes IS NOT NULL AND len(hashes) = 24
        AND NOT list_contains(list_transform(hashes, lambda x: x IS NULL), true))"""

_FIRST_QUERY_SQL = """
q AS (SELECT hashes AS qh FROM hash_queries ORDER BY query_id LIMIT 1)"""

LSH_COLLISION_COUNT_SQL = f"""
WITH {_VALID_POINTS_SQL}, {_FIRST_QUERY_SQL}
SELECT point_id,
       CAST(len(list_filter(list_transform(range(1, 25), lambda i: abs(hashes[i] - qh[i])), lambda g: g <= 5))
            AS INTEGER) AS collisions
FROM p, q
"""

LSH_FIXED_RADIUS_SQL = f"""
WITH {_VALID_POINTS_SQL}, {_FIRST_QUERY_SQL}
SELECT point_id FROM p, q
WHERE len(list_filter(list_transform(range(1, 25), lambda i: abs(hashes[i] - qh[i])), lambda g: g <= 5)) >= 10
"""

LSH_CANDIDATE_SEARCH_SQL = f"""
WITH {_VALID_POINTS_SQL}, {_FIRST_QUERY_SQL},
r AS (SELECT point_id, list_sort(list_transform(range(1, 25), lambda i: abs(hashes[i] - qh[i])))[10] AS radius
      FROM p, q)
SELECT point_id, radius FROM r
WHERE radius <= coalesce((SELECT radius FROM r ORDER BY radius LIMIT 1 OFFSET 9),
                         (SELECT max(radius) FROM r))
"""

BATCH_LSH_CANDIDATE_SEARCH_SQL = f"""
WITH {_VALID_POINTS_SQL},
r AS (SELECT query_id, point_id,
             list_sort(list_transform(range(1, 25), lambda i: abs(p.hashes[i] - q.hashes[i])))[10] AS radius
      FROM p, hash_queries q),
k AS (SELECT query_id, coalesce(max(radius) FILTER (WHERE rn = 10), max(radius)) AS big_r
      FROM (SELECT query_id, radius, row_number() OVER (PARTITION BY query_id ORDER BY radius) AS rn FROM r)
      GROUP BY query_id)
SELECT r.query_id, r.point_id, r.radius FROM r JOIN k USING (query_id) WHERE r.radius <= k.big_r
"""


def _first_query_id(queries: DataFrame) -> int:
    row = queries.agg(F.min("query_id")).first()
    if row is None or row[0] is None:
        raise ValueError("hash_queries is empty")
    return int(row[0])


def lsh_collision_count(spark: SparkSession, data_dir: str, query_id: int | None = None,
                        offset: int = 5) -> DataFrame:
    """Collisions of every valid point with one query at a fixed offset."""
    queries = read_table(spark, data_dir, "hash_queries")
    q = query_codes(queries, _first_query_id(queries) if query_id is None else query_id, CODE_LENGTH)
    points = read_table(spark, data_dir, "point_hashes").filter(complete_codes(F.col("hashes"), CODE_LENGTH))
    # Only ids and counts are shuffled to drop copies of a point.
    return points.select("point_id", collision_counts(points, q, offset).alias("collisions")).distinct()


def lsh_fixed_radius(spark: SparkSession, data_dir: str, query_id: int | None = None,
                     alpha_m: int = 10, offset: int = 5) -> DataFrame:
    """Ids of points colliding with the query in at least alpha_m positions."""
    counts = lsh_collision_count(spark, data_dir, query_id, offset)
    return counts.filter(F.col("collisions") >= F.lit(alpha_m)).select("point_id")


def lsh_candidate_search(spark: SparkSession, data_dir: str, query_id: int | None = None,
                         alpha_m: int = 10, beta_n: int = 10) -> DataFrame:
    """(point_id, radius) of the candidates of one query (ties kept)."""
    queries = read_table(spark, data_dir, "hash_queries")
    q = query_codes(queries, _first_query_id(queries) if query_id is None else query_id, CODE_LENGTH)
    return candidate_search(read_table(spark, data_dir, "point_hashes"), q, alpha_m, beta_n)


def batch_lsh_candidate_search(spark: SparkSession, data_dir: str, alpha_m: int = 10,
                               beta_n: int = 10) -> DataFrame:
    """(query_id, point_id, radius) for every query of ``hash_queries``."""
    return batch_candidate_search(read_table(spark, data_dir, "point_hashes"),
                                  read_table(spark, data_dir, "hash_queries"),
                                  alpha_m, beta_n, CODE_LENGTH)
