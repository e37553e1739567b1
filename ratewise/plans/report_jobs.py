"""Reports and hand-overs that build on the warehouse, on cleaned batches and on landed reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.sentiment import contradiction
from ratewise.operators import (
    app_reports, cleaning, deliveries, kpis, rating_breaks, rating_model, restatements, review_reports,
    similar_apps as competitors)
from ratewise.operators.catalog import current_catalog
from ratewise.operators.consolidation import consolidate_reviews
from ratewise.operators.contradictions import contradiction_kpis
from ratewise.operators.reviews import reviews_table
from ratewise.operators.warehouse import stage_apps, stage_reviews
from ratewise.plans.cleaning_jobs import new_batch_clean
from ratewise.plans.warehouse_jobs import dim_apps_scd
from ratewise.session import new_run_dir
from ratewise.sources import export
from ratewise.sources.landing import app_titles, page_elements
from ratewise.sources.store import TableStore
from ratewise.sources.tables import (
    APP_LISTINGS, REVIEW_BATCH_ROWS, REVIEW_DRIFT_ROWS, REVIEW_PAGES, REVIEW_RECORDS, read_table)


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REVIEW_RECORDS)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def app_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How each app's mean rating moved after a change of name, price, category or developer."""
    return app_reports.app_change_impact(dim_apps_scd(spark, folder), stage_reviews(_records(spark, folder)))


def warehouse_review_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews by category, developer and quarter, with all subtotals."""
    return app_reports.review_cube(stage_apps(read_table(spark, folder, APP_LISTINGS)),
                                   stage_reviews(_records(spark, folder)))


def install_growth(spark: SparkSession, folder: str) -> DataFrame:
    return app_reports.install_growth(read_table(spark, folder, APP_LISTINGS))


def similar_apps(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The ten likeliest competitors of each current app, by description."""
    store = TableStore(spark, root or new_run_dir(spark, "similar_apps"))
    return competitors.similar_apps(store, read_table(spark, folder, APP_LISTINGS))


def consolidate_reviews_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write one current review table out of all four deliveries, and its per-app KPIs."""
    out = out or new_run_dir(spark, "consolidate_reviews_job")
    titles = app_titles(current_catalog(read_table(spark, folder, APP_LISTINGS)))
    drift = cleaning.clean_reviews(cleaning.remap_schema_drift(read_table(spark, folder, REVIEW_DRIFT_ROWS)))
    reviews = _write(consolidate_reviews(
        _records(spark, folder), page_elements(read_table(spark, folder, REVIEW_PAGES), titles),
        new_batch_clean(spark, folder), drift), f"{out}/reviews")
    _write(kpis.app_kpis(reviews), f"{out}/app_kpis")
    return reviews


def import_reviews_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Hand the review table over as a CSV folder and read it back as its receivers do."""
    out = out or new_run_dir(spark, "import_reviews_csv")
    reviews = reviews_table(_records(spark, folder))
    export.write_text_csv(reviews, out)
    return export.read_text_csv(spark, out, reviews.schema)


def infer_review_schema(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land reviews as raw JSON, read them without a declared schema and stage them."""
    out = out or new_run_dir(spark, "infer_review_schema")
    export.land_raw_json(_records(spark, folder), out)
    return stage_reviews(export.read_reviews_inferred(spark, out))


def learned_sentiment_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Flag new-batch reviews whose text contradicts their rating, by a sentiment learned from
    landed reviews; write them and the contradiction KPIs per app."""
    out = out or new_run_dir(spark, "learned_sentiment_job")
    model = rating_model.fit_sentiment_model(_records(spark, folder))
    batch = new_batch_clean(spark, folder).select(
        "batch_id", "line_no", "app_id", "reviewId", "score", "content")
    scored = _write(rating_model.predict_sentiment(model, batch).withColumn(
        "contradiction", contradiction("sentiment", "score")), f"{out}/scored_reviews")
    _write(contradiction_kpis(scored), f"{out}/contradiction_kpis")
    return scored


def review_reply_latency(spark: SparkSession, folder: str) -> DataFrame:
    return review_reports.review_reply_latency(_records(spark, folder))


def reply_effect(spark: SparkSession, folder: str) -> DataFrame:
    return review_reports.reply_effect(_records(spark, folder))


def reviewer_activity(spark: SparkSession, folder: str) -> DataFrame:
    return review_reports.reviewer_activity(_records(spark, folder))


def low_rating_words(spark: SparkSession, folder: str) -> DataFrame:
    return review_reports.low_rating_words(_records(spark, folder))


def rating_break_dates(spark: SparkSession, folder: str) -> DataFrame:
    return rating_breaks.rating_break_dates(_records(spark, folder))


def monthly_kpi_restatements(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write how each landing changed the monthly figures of the apps."""
    out = out or new_run_dir(spark, "monthly_kpi_restatements")
    return _write(restatements.monthly_kpi_restatements(_records(spark, folder)), out)


def delivery_check_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Report both kinds of delivered batches column by column, and set unusable rows aside."""
    out = out or new_run_dir(spark, "delivery_check_job")
    batch = read_table(spark, folder, REVIEW_BATCH_ROWS).withColumn("delivery", F.lit("batch"))
    drift = cleaning.remap_schema_drift(read_table(spark, folder, REVIEW_DRIFT_ROWS))
    delivered = batch.unionByName(drift.withColumn("delivery", F.lit("drift")))
    _write(deliveries.quarantine(delivered), f"{out}/quarantine")
    return _write(deliveries.delivery_report(delivered), f"{out}/column_report")
