"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest
from brindle.plans import features, grades, reviews, scores, search, text_files
from tests.helpers import plan_text


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return plan_text(df)


def test_top_k_per_key_trims_partitions_before_the_shuffle(spark, sf001):
    for df in (scores.top_two_scores_by_name(spark, sf001), features.top_words_per_category(spark, sf001)):
        plan = _plan(df)
        assert "WindowGroupLimit" in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = grades.filter_rows(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(grade), IsNotNull(course_id), GreaterThanOrEqual(grade,50)" in plan
    counted = reviews.count_by_key(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<venue_id:bigint>" in counted


def test_city_mix_joins_pre_aggregated_rows_to_broadcast_venues(spark, sf001):
    plan = _plan(reviews.category_mix_by_city(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert plan.index("BroadcastHashJoin") < plan.rindex("partial_count")


def test_keyed_counts_combine_before_the_shuffle(spark, sf001):
    plan = _plan(reviews.count_by_key(spark, sf001))
    assert "partial_count" in plan


@pytest.mark.parametrize("job", [
    scores.score_extremes_by_name, scores.top_two_scores_by_name, grades.current_grades,
    reviews.category_mix_by_city, reviews.busiest_venues, text_files.word_count_report,
    text_files.token_hash_buckets, search.lsh_candidate_search, search.lsh_collision_count,
     features.tokenize,
    features.count_vectors])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("job, wide", [
    (search.lsh_collision_count, "hashes"), (search.lsh_fixed_radius, "hashes"),
    ])
def test_points_are_scored_before_copies_are_dropped(spark, sf001, job, wide):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    distinct = next(line for line in plan.splitlines() if "Aggregate [" in line)
    assert f"{wide}#" not in distinct
