"""Read the raw input tables from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.session import ensure_utc

APP_LISTINGS = "app_listings"
REVIEW_RECORDS = "review_records"
REVIEW_BATCH_ROWS = "review_batch_rows"
REVIEW_DRIFT_ROWS = "review_drift_rows"
CATALOG_UPDATE_LINES = "catalog_update_lines"
REVIEW_PAGES = "review_pages"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the session pinned to UTC."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(folder, name))
