"""Each query with expected-result SQL returns exactly what DuckDB returns for it."""

import pytest

from ratewise.plans import batch, cleaning_jobs, report_jobs, warehouse_jobs
from ratewise.sql import RESULT_SQL

from helpers import assert_same_rows, duck

QUERIES = {
    "apps_catalog": batch.apps_catalog,
    "app_kpis": batch.app_kpis,
    "app_daily_metrics": batch.app_daily_metrics,
    "attach_app_title": batch.attach_app_title,
    "rolling_score": batch.rolling_score,
    "review_kpis_job": batch.review_kpis_job,
    "app_leaderboard": batch.app_leaderboard,
    "top_app_by_volume": batch.top_app_by_volume,
    "top_app_series": batch.top_app_series,
    "rating_trend_top_app": batch.rating_trend_top_app,
    "review_sentiment": batch.review_sentiment,
    "flag_contradictions": batch.flag_contradictions,
    "clean_reviews": cleaning_jobs.clean_reviews,
    "dirty_batch_cleaning": cleaning_jobs.dirty_batch_cleaning,
    "new_batch_cleaning": cleaning_jobs.new_batch_cleaning,
    "schema_drift_cleaning": cleaning_jobs.schema_drift_cleaning,
    "filter_valid_score": cleaning_jobs.filter_valid_score,
    "filter_valid_timestamp": cleaning_jobs.filter_valid_timestamp,
    "parse_review_times": cleaning_jobs.parse_review_times,
    "fill_review_defaults": cleaning_jobs.fill_review_defaults,
    "coerce_numeric": cleaning_jobs.coerce_numeric,
    "remap_schema_drift": cleaning_jobs.remap_schema_drift,
    "dedup_keep_first": cleaning_jobs.dedup_keep_first,
    "orphan_app_ids": cleaning_jobs.orphan_app_ids,
    "row_accounting": cleaning_jobs.row_accounting,
    "app_rating_health": cleaning_jobs.app_rating_health,
    "overall_daily_metrics": cleaning_jobs.overall_daily_metrics,
    "contradiction_job": cleaning_jobs.contradiction_job,
    "contradiction_kpis": cleaning_jobs.contradiction_kpis,
    "contradictory_reviews": cleaning_jobs.contradictory_reviews,
    "stage_apps": warehouse_jobs.stage_apps,
    "stage_reviews": warehouse_jobs.stage_reviews,
    "dim_categories": warehouse_jobs.dim_categories,
    "dim_developers": warehouse_jobs.dim_developers,
    "dim_date": warehouse_jobs.dim_date,
    "dim_apps": warehouse_jobs.dim_apps,
    "fact_reviews": warehouse_jobs.fact_reviews,
    "warehouse_review_cube": report_jobs.warehouse_review_cube,
    "install_growth": report_jobs.install_growth,
    "infer_review_schema": report_jobs.infer_review_schema,
    "review_reply_latency": report_jobs.review_reply_latency,
    "reply_effect": report_jobs.reply_effect,
    "reviewer_activity": report_jobs.reviewer_activity,
    "low_rating_words": report_jobs.low_rating_words,
    "monthly_kpi_restatements": report_jobs.monthly_kpi_restatements,
    "similar_apps": report_jobs.similar_apps,
    "delivery_check_job": report_jobs.delivery_check_job,
}


def test_every_result_sql_has_a_query():
    assert set(RESULT_SQL) <= set(QUERIES)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(RESULT_SQL))
def test_query_matches_result_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    con = duck(folder)
    expected = con.execute(RESULT_SQL[name]).fetchall()
    columns = [d[0] for d in con.description]
    assert_same_rows(QUERIES[name](spark, folder), expected, columns)
