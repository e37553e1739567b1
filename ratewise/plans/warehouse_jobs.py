"""Warehouse jobs: staging, dimensions, fact loads, history and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import history as hist
from ratewise.operators import quality as q
from ratewise.operators import warehouse as wh
from ratewise.session import new_run_dir
from ratewise.sources.store import TableStore
from ratewise.sources.tables import APP_LISTINGS, REVIEW_RECORDS, read_table


def _inputs(spark, folder):
    return read_table(spark, folder, APP_LISTINGS), read_table(spark, folder, REVIEW_RECORDS)


def _tables(spark, folder) -> dict[str, DataFrame]:
    return wh.warehouse_tables(*_inputs(spark, folder))


def stage_apps(spark: SparkSession, folder: str) -> DataFrame:
    return wh.stage_apps(read_table(spark, folder, APP_LISTINGS))


def stage_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return wh.stage_reviews(read_table(spark, folder, REVIEW_RECORDS))


def dim_categories(spark: SparkSession, folder: str) -> DataFrame:
    return wh.dim_categories(stage_apps(spark, folder))


def dim_developers(spark: SparkSession, folder: str) -> DataFrame:
    return wh.dim_developers(stage_apps(spark, folder))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return wh.dim_date(stage_reviews(spark, folder))


def dim_apps(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["dim_apps"]


def fact_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["fact_reviews"]


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return q.check_not_null(_stored_tables(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return q.check_unique(_stored_tables(spark, folder))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return q.check_relationships(_stored_tables(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return q.quality_report(_stored_tables(spark, folder))


def _published_dims(spark: SparkSession, store: TableStore, listings: DataFrame,
                    records: DataFrame) -> dict[str, DataFrame]:
    """Stage and rebuild the dimensions, publishing each as a table."""
    out = {}
    out["staged_apps"] = store.publish("staged_apps", wh.stage_apps(listings))
    out["staged_reviews"] = hist.staged_by_landing(store, records)
    out["dim_categories"] = store.publish("dim_categories", wh.dim_categories(out["staged_apps"]))
    out["dim_developers"] = store.publish("dim_developers", wh.dim_developers(out["staged_apps"]))
    out["dim_date"] = store.publish("dim_date", wh.dim_date(out["staged_reviews"]))
    out["dim_apps"] = store.publish("dim_apps", wh.dim_apps(
        out["staged_apps"], out["dim_developers"], out["dim_categories"]))
    return out


def _stored_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every warehouse table, built and written once, for checks that read them repeatedly."""
    store = TableStore(spark, new_run_dir(spark, "checked_tables"))
    tables = _published_dims(spark, store, *_inputs(spark, folder))
    fact = wh.fact_rows(tables["staged_reviews"], tables["dim_apps"])
    return tables | {"fact_reviews": store.publish("fact_reviews", fact)}


def fact_reviews_incremental(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """High-water-mark fact after one run per landing date."""
    listings, records = _inputs(spark, folder)
    store = TableStore(spark, root or new_run_dir(spark, "fact_reviews_incremental"))
    apps = store.publish("dim_apps", wh.warehouse_tables(listings, records)["dim_apps"])
    staged = hist.staged_by_landing(store, records)
    return hist.fact_reviews_incremental(store, staged, hist.landing_dates(records), apps)


def fact_reviews_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Lossless fact: each landing merged by key (latest version wins)."""
    listings, records = _inputs(spark, folder)
    store = TableStore(spark, root or new_run_dir(spark, "fact_reviews_upsert"))
    apps = store.publish("dim_apps", wh.warehouse_tables(listings, records)["dim_apps"])
    return hist.fact_reviews_upsert(store, records, apps)


def incremental_load_gaps(spark: SparkSession, folder: str) -> DataFrame:
    listings, records = _inputs(spark, folder)
    store = TableStore(spark, new_run_dir(spark, "incremental_load_gaps"))
    apps = store.publish("dim_apps", wh.warehouse_tables(listings, records)["dim_apps"])
    staged = hist.staged_by_landing(store, records)
    fact = hist.fact_reviews_incremental(store, staged, hist.landing_dates(records), apps)
    return hist.incremental_load_gaps(staged, apps, fact)


def snapshot_apps(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    store = TableStore(spark, root or new_run_dir(spark, "snapshot_apps"))
    return hist.snapshot_apps(store, read_table(spark, folder, APP_LISTINGS))


def dim_apps_scd(spark: SparkSession, folder: str) -> DataFrame:
    return hist.dim_apps_scd(snapshot_apps(spark, folder))


def warehouse_build(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Whole warehouse job; returns the quality report of the written tables."""
    listings, records = _inputs(spark, folder)
    store = TableStore(spark, root or new_run_dir(spark, "warehouse_build"))
    tables = _published_dims(spark, store, listings, records)
    tables["fact_reviews"] = hist.fact_reviews_incremental(
        store, tables["staged_reviews"], hist.landing_dates(records), tables["dim_apps"])
    history = hist.snapshot_apps(store, listings)
    store.publish("dim_apps_scd", hist.dim_apps_scd(history))
    return store.publish("quality_report", q.quality_report(tables))
