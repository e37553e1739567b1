"""Expected-result SQL of the queries, gathered by query name.

Each statement is DuckDB SQL over the input tables registered as views under
their own names; it lives beside the code of its query and is collected here
for tests.
"""

from ratewise.operators import (
    app_reports, catalog, cleaning, contradictions, deliveries, kpis, restatements, review_reports,
    similar_apps, warehouse)

RESULT_SQL = {
    "apps_catalog": catalog.APPS_CATALOG_SQL,
    "app_kpis": kpis.APP_KPIS_SQL,
    "app_daily_metrics": kpis.APP_DAILY_METRICS_SQL,
    "attach_app_title": kpis.ATTACH_APP_TITLE_SQL,
    "rolling_score": kpis.ROLLING_SCORE_SQL,
    "review_kpis_job": kpis.KPIS_WITH_TITLES_SQL,
    "app_leaderboard": kpis.APP_LEADERBOARD_SQL,
    "top_app_by_volume": kpis.TOP_APP_BY_VOLUME_SQL,
    "top_app_series": kpis.TOP_APP_SERIES_SQL,
    "rating_trend_top_app": kpis.RATING_TREND_TOP_APP_SQL,
    "clean_reviews": cleaning.CLEAN_REVIEWS_SQL,
    "dirty_batch_cleaning": cleaning.CLEAN_REVIEWS_SQL,
    "new_batch_cleaning": cleaning.NEW_BATCH_CLEANING_SQL,
    "schema_drift_cleaning": cleaning.SCHEMA_DRIFT_CLEANING_SQL,
    "filter_valid_score": cleaning.FILTER_VALID_SCORE_SQL,
    "filter_valid_timestamp": cleaning.FILTER_VALID_TIMESTAMP_SQL,
    "parse_review_times": cleaning.PARSE_REVIEW_TIMES_SQL,
    "fill_review_defaults": cleaning.FILL_REVIEW_DEFAULTS_SQL,
    "coerce_numeric": cleaning.COERCE_NUMERIC_SQL,
    "remap_schema_drift": cleaning.REMAP_SCHEMA_DRIFT_SQL,
    "dedup_keep_first": cleaning.DEDUP_KEEP_FIRST_SQL,
    "orphan_app_ids": cleaning.ORPHAN_APP_IDS_SQL,
    "row_accounting": cleaning.ROW_ACCOUNTING_SQL,
    "app_rating_health": cleaning.APP_RATING_HEALTH_SQL,
    "overall_daily_metrics": cleaning.OVERALL_DAILY_METRICS_SQL,
    "review_sentiment": contradictions.REVIEW_SENTIMENT_SQL,
    "flag_contradictions": contradictions.FLAG_CONTRADICTIONS_SQL,
    "contradiction_job": contradictions.CONTRADICTION_JOB_SQL,
    "contradiction_kpis": contradictions.CONTRADICTION_KPIS_SQL,
    "contradictory_reviews": contradictions.CONTRADICTORY_REVIEWS_SQL,
    "stage_apps": warehouse.STAGE_APPS_SQL,
    "stage_reviews": warehouse.STAGE_REVIEWS_SQL,
    "dim_categories": warehouse.DIM_CATEGORIES_SQL,
    "dim_developers": warehouse.DIM_DEVELOPERS_SQL,
    "dim_date": warehouse.DIM_DATE_SQL,
    "dim_apps": warehouse.DIM_APPS_SQL,
    "fact_reviews": warehouse.FACT_REVIEWS_SQL,
    "warehouse_review_cube": app_reports.REVIEW_CUBE_SQL,
    "install_growth": app_reports.INSTALL_GROWTH_SQL,
    "infer_review_schema": warehouse.STAGE_REVIEWS_SQL,
    "review_reply_latency": review_reports.REVIEW_REPLY_LATENCY_SQL,
    "reply_effect": review_reports.REPLY_EFFECT_SQL,
    "reviewer_activity": review_reports.REVIEWER_ACTIVITY_SQL,
    "low_rating_words": review_reports.LOW_RATING_WORDS_SQL,
    "monthly_kpi_restatements": restatements.MONTHLY_KPI_RESTATEMENTS_SQL,
    "similar_apps": similar_apps.SIMILAR_APPS_SQL,
    "delivery_check_job": deliveries.DELIVERY_REPORT_SQL,
}
