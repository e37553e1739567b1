"""Batch analytics: catalog, review table, rating KPIs, trends, dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import catalog as cat
from ratewise.operators import kpis
from ratewise.operators import reviews as rev
from ratewise.session import new_run_dir
from ratewise.sources.tables import APP_LISTINGS, REVIEW_RECORDS, read_table
from ratewise.functions.text import installs_or_zero as installs_or_zero_expr
from ratewise.functions.times import iso_timestamps_everywhere


def _listings(spark, folder):
    return read_table(spark, folder, APP_LISTINGS)


def _records(spark, folder):
    return read_table(spark, folder, REVIEW_RECORDS)


def _current(spark, folder):
    return cat.current_catalog(_listings(spark, folder))


def apps_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing record as the eight-column catalog (plus fetched_at)."""
    return cat.apps_catalog(_listings(spark, folder))


def reviews_table(spark: SparkSession, folder: str) -> DataFrame:
    return rev.reviews_table(_records(spark, folder))


def app_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.app_kpis(_records(spark, folder))


def app_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.app_daily_metrics(_records(spark, folder))


def attach_app_title(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.attach_app_title(kpis.app_daily_metrics(_records(spark, folder)),
                                 _current(spark, folder))


def rolling_score(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.rolling_score(kpis.app_daily_metrics(_records(spark, folder)))


def kpis_with_titles(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.attach_app_title(kpis.app_kpis(_records(spark, folder)), _current(spark, folder))


def app_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.leaderboard(kpis_with_titles(spark, folder))


def top_app_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.top_app_by_volume(kpis_with_titles(spark, folder))


def top_app_series(spark: SparkSession, folder: str) -> DataFrame:
    top = top_app_by_volume(spark, folder)
    return kpis.top_app_series(kpis.app_daily_metrics(kpis.of_top_app(_records(spark, folder), top)), top)


def rating_trend_top_app(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard series: smoothed daily rating of the most-reviewed app."""
    top = top_app_by_volume(spark, folder)
    return kpis.rating_trend(kpis.app_daily_metrics(kpis.of_top_app(_records(spark, folder), top)), top)


def review_kpis_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Whole batch job: write the catalog, the review table, app KPIs with
    titles and daily metrics with titles; return the KPIs as written."""
    out = out or new_run_dir(spark, "review_kpis_job")
    listings, records = _listings(spark, folder), _records(spark, folder)
    current = cat.current_catalog(listings)
    cat.apps_catalog(listings).write.mode("overwrite").parquet(f"{out}/apps_catalog")
    rev.reviews_table(records).write.mode("overwrite").parquet(f"{out}/reviews")
    kpis.attach_app_title(kpis.app_kpis(records), current).write.mode("overwrite").parquet(
        f"{out}/app_kpis")
    kpis.attach_app_title(kpis.app_daily_metrics(records), current).write.mode("overwrite").parquet(
        f"{out}/app_daily_metrics")
    return spark.read.parquet(f"{out}/app_kpis")


# ---------------------------------------------------------------- column jobs


def normalize_installs(spark: SparkSession, folder: str) -> DataFrame:
    return cat.normalize_installs_table(_listings(spark, folder))


def installs_or_zero(spark: SparkSession, folder: str) -> DataFrame:
    return _listings(spark, folder).select("appId", "fetched_at", "installs",
                                           installs_or_zero_expr("installs").alias("installs_num"))


def resolve_app_key(spark: SparkSession, folder: str) -> DataFrame:
    return cat.resolve_app_key(_listings(spark, folder))


def resolve_installs(spark: SparkSession, folder: str) -> DataFrame:
    return cat.resolve_installs(_listings(spark, folder))


def resolve_price(spark: SparkSession, folder: str) -> DataFrame:
    return cat.resolve_price(_listings(spark, folder))


def iso_timestamps_nested(spark: SparkSession, folder: str) -> DataFrame:
    listings = _listings(spark, folder)
    f = listings.schema["fetched_at"]
    return listings.select("appId", iso_timestamps_everywhere(F.col("fetched_at"), f.dataType)
                           .alias("fetched_at_iso"))


def normalize_times_utc(spark: SparkSession, folder: str) -> DataFrame:
    return rev.normalize_times_utc(_records(spark, folder))


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return rev.surrogate_keys(_records(spark, folder))


def calendar_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return rev.calendar_attributes(_records(spark, folder))


def strict_casts(spark: SparkSession, folder: str) -> DataFrame:
    return rev.strict_casts(_records(spark, folder))


def review_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return rev.review_sentiment(_records(spark, folder))


def flag_contradictions(spark: SparkSession, folder: str) -> DataFrame:
    return rev.flag_contradictions(_records(spark, folder))
