"""Repeatable sampling, folds and global row ids."""

from __future__ import annotations

import math

import pytest

from brindle.operators.row_ids import assign_row_ids


def _rows(spark, n=4000, copies_of_hot=600):
    rows = [(i, f"t{i % 7}") for i in range(n)]
    rows += [(-1, "hot")] * copies_of_hot
    return spark.createDataFrame(rows, "k bigint, v string")


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_row_ids_follow_the_order_whatever_the_partitioning(spark, parts):
    rows = [(f"f{f}", line) for f in (3, 1, 2, 10) for line in range(1, 40 + f)]
    df = spark.createDataFrame(rows, "file string, line_no bigint").repartition(parts)
    got = assign_row_ids(df, ["file", "line_no"]).collect()
    expected = {key: i for i, key in enumerate(sorted(rows))}
    assert {(r["file"], r["line_no"]): r["row_id"] for r in got} == expected
    assert sorted(r["row_id"] for r in got) == list(range(len(rows)))


def test_review_samples_keep_size_and_shares(spark, sf001):
    from brindle.plans.reviews import read_sentences
    from brindle.plans.reviews import sample_with_replacement as poisson_job
    from brindle.plans.reviews import sample_without_replacement as bernoulli_job

    raw = read_sentences(spark, sf001)
    n = raw.count()
    shares = {r["split"]: r["count"] / n for r in raw.groupBy("split").count().collect()}
    drawn = poisson_job(spark, sf001, fraction=2.0, seed=11)
    m = drawn.count()
    assert abs(m - 2 * n) <= 5 * math.sqrt(2 * n)
    for split, cnt in drawn.groupBy("split").count().collect():
        p = shares[split]
        assert abs(cnt / m - p) <= 5 * math.sqrt(p * (1 - p) / (2 * n)) + 0.01
    assert sorted(drawn.collect()) == sorted(poisson_job(spark, sf001, fraction=2.0, seed=11).collect())
    kept = bernoulli_job(spark, sf001, fraction=0.1, seed=11).count()
    assert abs(kept - 0.1 * n) <= 5 * math.sqrt(0.1 * 0.9 * n)
    assert bernoulli_job(spark, sf001, fraction=2.0, seed=11).count() == n
