"""Entry points for the streaming jobs over landed review records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.session import new_run_dir
from ratewise.sources.store import TableStore
from ratewise.sources.tables import REVIEW_RECORDS, read_table, table_path
from ratewise.streaming import reviews_stream as rs


def _source(spark, folder):
    return table_path(folder, REVIEW_RECORDS), read_table(spark, folder, REVIEW_RECORDS).schema


def stream_first_reviews(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "stream_first_reviews")
    path, schema = _source(spark, folder)
    return rs.stream_first_reviews(spark, path, schema, TableStore(spark, root), f"{root}/_checkpoint")


def stream_app_kpis(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "stream_app_kpis")
    path, schema = _source(spark, folder)
    return rs.stream_app_kpis(spark, path, schema, TableStore(spark, root), f"{root}/_checkpoint")


def stream_daily_app_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "stream_daily_app_counts")
    path, schema = _source(spark, folder)
    return rs.stream_daily_app_counts(spark, path, schema, TableStore(spark, root),
                                      f"{root}/_checkpoint")


def stream_complaint_bursts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "stream_complaint_bursts")
    path, schema = _source(spark, folder)
    return rs.stream_complaint_bursts(spark, path, schema, TableStore(spark, root), f"{root}/_checkpoint")


def stream_contradiction_alerts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "stream_contradiction_alerts")
    path, schema = _source(spark, folder)
    return rs.stream_contradiction_alerts(spark, path, schema, f"{root}/alerts", f"{root}/_checkpoint")
