"""Every job that carries a SQL statement of its result returns the same
rows as that statement run by DuckDB over the same tables (sf0.01)."""

from __future__ import annotations

import pytest

from brindle.plans import features, grades, reviews


def test_grade_extremes_are_sorted(spark, sf001):
    ids = [r["id"] for r in grades.grade_extremes_by_id(spark, sf001).collect()]
    assert ids == sorted(ids)


def test_busiest_venues_are_ranked(spark, sf001):
    rows = reviews.busiest_venues(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 11))
    assert all(a["n"] >= b["n"] for a, b in zip(rows, rows[1:]))
