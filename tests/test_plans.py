"""Physical plans: no Python evaluation in the column jobs, filters and column pruning reach
the Parquet scan, and windows over data rows are partitioned."""

import pytest

from tablelearn.plans import articles, points, sampling
from tablelearn.plans.points import load_points


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


JOBS = [articles.article_word_counts_df, articles.article_words_df, articles.tokenize_text,
        articles.unicode_word_counts, points.specimen_points, points.vector_norm,
        points.vector_self_dot, points.vector_elements, points.first_two_features,
        points.feature_slots]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_word_count_scan_is_pruned_and_filtered(spark, sf001):
    plan = _plan(articles.article_word_counts_df(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(title), Not(EqualTo(title,<PARSE ERROR>)), " \
           "IsNull(redirect_title), IsNotNull(text)]" in scan
    assert "ingested_at" not in scan and "page_id" not in scan and "ts:" not in scan
    # Partial counts before the shuffle on word.
    assert plan.count("HashAggregate") >= 2


def test_stop_words_are_sent_to_every_task(spark, sf001):
    plan = _plan(articles.article_word_counts_df(spark, sf001))
    assert "BroadcastHashJoin [word" in plan and "LeftAnti" in plan


def test_data_windows_are_partitioned(spark, sf001):
    split = sampling.with_exact_split(load_points(spark, sf001))
    optimized = _optimized(split)
    for line in optimized.splitlines():
        if "Window [" in line and "row_number()" in line:
            assert "windowspecdefinition(_bucket" in line
