"""Nearest vectors for many queries, against comparing everything."""

from __future__ import annotations

import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from brindle.operators import neighbours
from brindle.operators.neighbours import (build_index, exact_neighbours, load_hash_functions, quantised_codes,
                                          save_hash_functions, search_index, unit_vectors)
from tests.helpers import plan_text

DIM = 6
INVALID = [None, [], [0.0] * DIM, [1.0] * (DIM - 1), [1.0, None] + [0.0] * (DIM - 2), [float("nan")] + [1.0] * (DIM - 1),
           [float("inf")] + [1.0] * (DIM - 1)]


def _clustered(n: int, seed: int) -> list[list[float]]:
    """Vectors around ten centres, a third of them around the first; some repeat."""
    draw = np.random.default_rng(seed)
    centres = np.random.default_rng(0).standard_normal((10, DIM))
    at = np.where(draw.random(n) < 0.33, 0, draw.integers(0, 10, n))
    found = centres[at] + draw.standard_normal((n, DIM)) * 0.2
    found[n // 2: n // 2 + 5] = found[0]
    return found.tolist()


def _tables(spark, n: int, queries: int):
    rows = list(enumerate(_clustered(n, 1) + INVALID))
    vectors = spark.createDataFrame(rows + rows[:9], "vec_id long, vec array<double>").repartition(5)
    asked = spark.createDataFrame(list(enumerate(_clustered(queries, 2) + INVALID)), "query_id long, vec array<double>")
    return vectors, asked


def _nearest(n: int, queries: int, k: int) -> dict[int, list[tuple[int, float]]]:
    vectors, asked = np.array(_clustered(n, 1)), np.array(_clustered(queries, 2))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    asked /= np.linalg.norm(asked, axis=1, keepdims=True)
    scores = np.round((asked[:, None, :] * vectors[None]).sum(axis=2), 12)
    return {q: [(int(v), s[v]) for v in np.lexsort((np.arange(n), -s))[:k]] for q, s in enumerate(scores)}


def _lists(found) -> dict[int, list]:
    out: dict[int, list] = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append(r)
        assert r["rank"] == len(out[r.query_id])
    return out


@pytest.mark.parametrize("k", [1, 10, 60])
def test_exact_neighbours_equal_comparing_everything(spark, scratch, monkeypatch, k):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 4)
    monkeypatch.setattr(neighbours, "SCORE_ROWS", 7)
    vectors, asked = _tables(spark, 50, 9)
    found = _lists(exact_neighbours(vectors, asked, DIM, k, scratch + "/run").collect())
    assert {q: [r.vec_id for r in rows] for q, rows in found.items()} == {
        q: [v for v, _ in best] for q, best in _nearest(50, 9, k).items()}


def test_index_finds_most_neighbours_and_serves_later_queries(spark, scratch):
    vectors, asked = _tables(spark, 3000, 40)
    build_index(vectors, scratch + "/index", DIM, tables=16)
    found = _lists(search_index(asked, scratch + "/index", 10).collect())
    best = _nearest(3000, 40, 10)
    assert set(found) == set(best) and all(len({r.vec_id for r in rows}) == 10 for rows in found.values())
    assert np.mean([len({r.vec_id for r in found[q]} & {v for v, _ in best[q]}) / 10 for q in best]) >= 0.9
    for rows in found.values():
        assert [(-r.cosine, r.vec_id) for r in rows] == sorted((-r.cosine, r.vec_id) for r in rows)
    # An index from the same rows in other partitions, and longer queries, give the same answers.
    build_index(vectors.repartition(3, "vec_id"), scratch + "/again", DIM, tables=16)
    longer = asked.withColumn("vec", F.transform("vec", lambda x: x * 4))
    for queries, index in ((asked, "/again"), (longer, "/index")):
        again = _lists(search_index(queries, scratch + index, 10).collect())
        assert {q: [r.vec_id for r in rows] for q, rows in again.items()} == {q: [r.vec_id for r in rows] for q, rows in found.items()}


def test_small_and_empty_indexes(spark, scratch):
    vectors, asked = _tables(spark, 12, 3)
    build_index(vectors, scratch + "/small", DIM, tables=2)
    assert {len(rows) for rows in _lists(search_index(asked, scratch + "/small", 20).collect()).values()} == {12}
    build_index(vectors.limit(0), scratch + "/empty", DIM, tables=2)
    assert search_index(asked, scratch + "/empty", 5).count() == 0
    assert search_index(asked.limit(0), scratch + "/small", 5).count() == 0
    assert exact_neighbours(vectors.limit(0), asked, DIM, 5, scratch + "/exact").count() == 0


def test_codes_follow_the_saved_functions(spark, scratch):
    vectors, _ = _tables(spark, 20, 1)
    save_hash_functions(spark, scratch + "/functions", 8, DIM, 0.1)
    directions, offsets, width = load_hash_functions(spark, scratch + "/functions")
    assert directions.shape == (8, DIM) and ((0 <= offsets) & (offsets < width)).all()
    units = unit_vectors(vectors, DIM, "vec_id")
    lengths = {r.vec_id: np.array(r.unit) for r in units.collect()}
    assert set(lengths) == set(range(20))
    for r in quantised_codes(units, "vec_id", scratch + "/functions").collect():
        assert r.hashes == np.floor((directions @ lengths[r.vec_id] + offsets) / width).astype(int).tolist()


def test_scaling_takes_time_in_proportion_to_the_length(spark):
    wide = np.random.default_rng(3).standard_normal((4, 20_000))
    vectors = spark.createDataFrame(list(enumerate(wide.tolist())), "vec_id long, vec array<double>")
    start = time.monotonic()
    found = {r.vec_id: r.unit for r in unit_vectors(vectors, 20_000, "vec_id").collect()}
    # Computing a vector's length anew for each element would take minutes.
    assert time.monotonic() - start < 20
    for k, row in enumerate(wide):
        assert np.allclose(found[k], row / np.linalg.norm(row))


def test_a_search_deals_its_pairs_over_more_tasks_as_they_grow(spark, scratch, monkeypatch):
    vectors, asked = _tables(spark, 300, 20)
    build_index(vectors, scratch, DIM)
    found = []
    for pairs in (5000, 500):
        monkeypatch.setattr(neighbours, "PAIRS_PER_TASK", pairs)
        answer = search_index(asked, scratch, 5)
        found.append((sorted(answer.collect()), re.findall(r"hashpartitioning\(vec_id#\d+L, (\d+)\), REPARTITION_BY_NUM", plan_text(answer))))
    (few, one), (many, more) = found
    assert few == many and len(few) == 100
    # 20 queries meet 3 blocks of 6 vectors in each of 32 tables: 11,520 pairs.
    assert set(one) == {"3"} and set(more) == {"24"}
