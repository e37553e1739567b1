"""Export, landing and raw-JSON jobs that write folders and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.operators import catalog as cat
from ratewise.operators import warehouse as wh
from ratewise.session import new_run_dir
from ratewise.sources import export as ex
from ratewise.sources.landing import app_titles, land_pages, land_pages_stream
from ratewise.sources.tables import APP_LISTINGS, REVIEW_PAGES, REVIEW_RECORDS, read_table, table_path

CATALOG_SCHEMA = T.StructType([
    T.StructField("appId", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("developer", T.StringType()), T.StructField("score", T.DoubleType()),
    T.StructField("ratings", T.LongType()), T.StructField("installs", T.LongType()),
    T.StructField("genre", T.StringType()), T.StructField("price", T.DoubleType()),
])


def export_reviews_jsonl(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write landed reviews as JSON lines; return them read back."""
    out = out or new_run_dir(spark, "export_reviews_jsonl")
    records = read_table(spark, folder, REVIEW_RECORDS)
    ex.write_jsonl(records, out)
    return ex.read_jsonl(spark, out, records.schema)


def export_catalog_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the current catalog as CSV with a header; return it read back."""
    out = out or new_run_dir(spark, "export_catalog_csv")
    current = cat.current_catalog(read_table(spark, folder, APP_LISTINGS))
    ex.write_csv(cat.apps_catalog(current, keep=()), out)
    return ex.read_csv(spark, out, CATALOG_SCHEMA)


def bucket_json_documents(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One JSON array document per app and UTC landing day, written out."""
    out = out or new_run_dir(spark, "bucket_json_documents")
    records = read_table(spark, folder, REVIEW_RECORDS)
    fields = records.columns
    docs = ex.json_array_documents(
        records.withColumn("landed_date", F.to_date("landed_at")), ["app_id", "landed_date"], fields)
    docs.select("app_id", "landed_date", "n_records", "document").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def infer_listing_schema(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land listings as raw JSON, read them back with an inferred nested
    schema and stage them for the warehouse."""
    out = out or new_run_dir(spark, "infer_listing_schema")
    ex.land_raw_json(read_table(spark, folder, APP_LISTINGS), f"{out}/raw_listings")
    inferred = ex.read_json_inferred(spark, f"{out}/raw_listings")
    return wh.stage_apps(inferred)


def land_review_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land review pages of known apps through a checkpointed stream."""
    out = out or new_run_dir(spark, "land_review_pages")
    titles = app_titles(cat.current_catalog(read_table(spark, folder, APP_LISTINGS)))
    pages_path = table_path(folder, REVIEW_PAGES)
    schema = read_table(spark, folder, REVIEW_PAGES).schema
    land_pages_stream(spark, pages_path, schema, titles, f"{out}/reviews", f"{out}/_checkpoint")
    landed_schema = land_pages(read_table(spark, folder, REVIEW_PAGES), titles).schema
    return spark.read.schema(landed_schema).parquet(f"{out}/reviews")
