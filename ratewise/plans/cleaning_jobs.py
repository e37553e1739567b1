"""Review-batch and catalog-update jobs: dedup, validation, KPIs, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import catalog as cat
from ratewise.operators import catalog_update as cu
from ratewise.operators import cleaning as cl
from ratewise.operators import contradictions as con
from ratewise.session import new_run_dir
from ratewise.sources.catalog_csv import parse_csv_lines
from ratewise.sources.tables import (APP_LISTINGS, CATALOG_UPDATE_LINES, REVIEW_BATCH_ROWS,
                                     REVIEW_DRIFT_ROWS, read_table)


def _batch(spark, folder):
    return read_table(spark, folder, REVIEW_BATCH_ROWS)


def _current(spark, folder):
    return cat.current_catalog(read_table(spark, folder, APP_LISTINGS))


def new_batch_deduped(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Null tokens nulled, then the first row per review id in file order.

    Only ``columns`` are shuffled, next to the review id and the file order; all if none is named.
    """
    batch = _batch(spark, folder)
    if columns:
        batch = batch.select(*cl.FILE_ORDER, "reviewId", *columns)
    return cl.dedup_keep_first(cl.nullify_tokens(batch))


def new_batch_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned new-batch reviews without their texts and names."""
    return cl.clean_reviews(new_batch_deduped(spark, folder, "app_id", "score", "at"))


def new_batch_clean(spark: SparkSession, folder: str) -> DataFrame:
    return cl.clean_batch_output(cl.clean_reviews(new_batch_deduped(spark, folder)))


def _write_cleaning_outputs(clean: DataFrame, out: str, only_if_rows: bool = False) -> DataFrame:
    spark = clean.sparkSession
    clean.write.mode("overwrite").parquet(f"{out}/clean_reviews")
    written = spark.read.parquet(f"{out}/clean_reviews")
    if not only_if_rows or not written.isEmpty():
        cl.app_rating_health(written).write.mode("overwrite").parquet(f"{out}/app_rating_health")
        cl.overall_daily_metrics(written).write.mode("overwrite").parquet(
            f"{out}/overall_daily_metrics")
    return written


def new_batch_cleaning(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Whole new-batch job: dedup, orphan report, validation and cleaning,
    rating KPIs and row accounting, all written under ``out``."""
    out = out or new_run_dir(spark, "new_batch_cleaning")
    batch = _batch(spark, folder)
    # The deduplicated batch feeds three outputs; write it once and read it back.
    cl.dedup_keep_first(cl.nullify_tokens(batch)).write.mode("overwrite").parquet(f"{out}/deduped")
    deduped = spark.read.parquet(f"{out}/deduped")
    cl.orphan_app_ids(deduped, _current(spark, folder)).write.mode("overwrite").parquet(
        f"{out}/orphan_app_ids")
    cl.row_accounting_from(batch, deduped).write.mode("overwrite").parquet(f"{out}/row_accounting")
    return _write_cleaning_outputs(cl.clean_batch_output(cl.clean_reviews(deduped)), out)


def schema_drift_cleaning(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Drifted batch: rename columns back, clean without dedup, write KPIs."""
    out = out or new_run_dir(spark, "schema_drift_cleaning")
    renamed = cl.remap_schema_drift(read_table(spark, folder, REVIEW_DRIFT_ROWS))
    return _write_cleaning_outputs(cl.clean_batch_output(cl.clean_reviews(renamed)), out)


def dirty_batch_cleaning(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Dirty batch: clean without dedup; KPIs only when rows survive; drop
    counts per rule."""
    out = out or new_run_dir(spark, "dirty_batch_cleaning")
    batch = _batch(spark, folder)
    cl.row_accounting(batch, deduplicate=False).write.mode("overwrite").parquet(
        f"{out}/row_accounting")
    return _write_cleaning_outputs(cl.clean_batch_output(cl.clean_reviews(batch)), out,
                                   only_if_rows=True)


def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return cl.clean_batch_output(cl.clean_reviews(_batch(spark, folder)))


def filter_valid_score(spark: SparkSession, folder: str) -> DataFrame:
    return cl.filter_valid_score(_batch(spark, folder))


def filter_valid_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return cl.filter_valid_timestamp(_batch(spark, folder))


def parse_review_times(spark: SparkSession, folder: str) -> DataFrame:
    return cl.parse_review_times(_batch(spark, folder))


def fill_review_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return cl.fill_review_defaults(_batch(spark, folder))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return cl.coerce_numeric(_batch(spark, folder))


def remap_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    return cl.remap_schema_drift(read_table(spark, folder, REVIEW_DRIFT_ROWS))


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    return cl.dedup_keep_first(_batch(spark, folder))


def orphan_app_ids(spark: SparkSession, folder: str) -> DataFrame:
    return cl.orphan_app_ids(new_batch_deduped(spark, folder, "app_id"), _current(spark, folder))


def row_accounting(spark: SparkSession, folder: str) -> DataFrame:
    return cl.row_accounting(_batch(spark, folder).select(*cl.FILE_ORDER, "reviewId", "score", "at"))


def app_rating_health(spark: SparkSession, folder: str) -> DataFrame:
    return cl.app_rating_health(new_batch_ratings(spark, folder))


def overall_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return cl.overall_daily_metrics(new_batch_ratings(spark, folder))


# ---------------------------------------------------------------- contradictions


def contradiction_scored(spark: SparkSession, folder: str) -> DataFrame:
    return con.score_contradictions(new_batch_clean(spark, folder))


def contradiction_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Score cleaned new-batch reviews, write them, their per-app KPIs and the
    list of contradicting reviews; return the scored reviews as written."""
    out = out or new_run_dir(spark, "contradiction_job")
    contradiction_scored(spark, folder).write.mode("overwrite").parquet(f"{out}/scored_reviews")
    scored = spark.read.parquet(f"{out}/scored_reviews")
    con.contradiction_kpis(scored).write.mode("overwrite").parquet(f"{out}/contradiction_kpis")
    con.contradictory_reviews(scored).write.mode("overwrite").parquet(f"{out}/contradictory_reviews")
    return scored


def contradiction_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return con.contradiction_kpis(contradiction_scored(spark, folder))


def contradictory_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return con.contradictory_reviews(contradiction_scored(spark, folder))


# ---------------------------------------------------------------- catalog updates


def parsed_catalog_update(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return parse_csv_lines(read_table(spark, folder, CATALOG_UPDATE_LINES))


def parse_catalog_update_csv(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_catalog_update(spark, folder)[0]


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    return cu.duplicate_report(parse_catalog_update_csv(spark, folder))


def apps_missing_score(spark: SparkSession, folder: str) -> DataFrame:
    return cu.apps_missing_score(cu.keep_first_app(parse_catalog_update_csv(spark, folder)))


def clean_apps(spark: SparkSession, folder: str) -> DataFrame:
    return cu.clean_apps(parse_catalog_update_csv(spark, folder))


def price_or_zero(spark: SparkSession, folder: str) -> DataFrame:
    return cu.price_or_zero_table(parse_catalog_update_csv(spark, folder))


def updated_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed, deduplicated (first per appId) and cleaned catalog update."""
    deduped = cu.keep_first_app(parse_catalog_update_csv(spark, folder))
    return cu.clean_apps(deduped).select(*cat.CATALOG_COLUMNS)


def catalog_update_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse the update files, report rejects, duplicates and missing
    scores, replace the stored catalog and check new-batch reviews against
    it; return the stored catalog."""
    out = out or new_run_dir(spark, "catalog_update_job")
    parsed, rejected = parsed_catalog_update(spark, folder)
    rejected.write.mode("overwrite").parquet(f"{out}/rejected_lines")
    cu.duplicate_report(parsed).write.mode("overwrite").parquet(f"{out}/duplicate_report")
    deduped = cu.keep_first_app(parsed)
    cu.apps_missing_score(deduped).write.mode("overwrite").parquet(f"{out}/apps_missing_score")
    cu.clean_apps(deduped).select(*cat.CATALOG_COLUMNS).write.mode("overwrite").parquet(
        f"{out}/apps_catalog")
    stored = spark.read.parquet(f"{out}/apps_catalog")
    cu.catalog_join_check(new_batch_clean(spark, folder), stored).write.mode("overwrite").parquet(
        f"{out}/catalog_join_check")
    return stored


def catalog_join_check(spark: SparkSession, folder: str) -> DataFrame:
    return cu.catalog_join_check(new_batch_clean(spark, folder), updated_catalog(spark, folder))
