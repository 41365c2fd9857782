"""Plan checks: no row-at-a-time Python, no cartesian or nested-loop joins, Python only
where text is normalised, and no single-task window or exchange over fact rows."""

from __future__ import annotations

import pytest

from playlens.jobs import catalog, ingest, series, text

# Jobs over fact rows whose plans must never gather rows into one partition.
PARTITIONED = [
    catalog.top_games_by_raters,
    catalog.top_platforms,
    catalog.popular_game_count,
    catalog.games_in_several_genres,
    catalog.genre_rating_summary,
    catalog.genre_rating_quantiles,
    series.forecast_holdout_error,
    text.reviewer_activity,
    text.review_month_profile,
    text.user_review_word_count,
    text.genre_top_words,
    text.approx_vocabulary_size,
    series.centered_moving_average,
    series.seasonal_report,
    series.double_exp_smooth,
    series.trend_forecast,
    ingest.ingest_coverage,
    ingest.crawl_shortfall,
    ingest.append_catalog_batches,
]

# Jobs that may end in a small global ranking or offset table (one row per genre or per
# partition), but still never evaluate Python row by row.
ANY = PARTITIONED + [catalog.catalog_report, catalog.document_index, text.term_frequency, text.tf_idf, text.preview_reviews]

TEXT_JOBS = {text.user_review_word_count, text.genre_top_words, text.approx_vocabulary_size, text.term_frequency, text.tf_idf}


def _plan(spark, job, tables) -> str:
    return job(spark, tables)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ANY, ids=lambda j: j.__name__)
def test_no_row_python_or_cartesian_join(spark, sf0001, job):
    plan = _plan(spark, job, sf0001)
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    if job not in TEXT_JOBS:
        assert "ArrowEvalPython" not in plan


@pytest.mark.parametrize("job", PARTITIONED, ids=lambda j: j.__name__)
def test_no_single_partition_over_fact_rows(spark, sf0001, job):
    assert "SinglePartition" not in _plan(spark, job, sf0001)


def test_holdout_error_smooths_the_series_once(spark, sf0001):
    plan = series.forecast_holdout_error(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode(arrays_zip(") == 1
