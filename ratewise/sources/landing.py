"""Landing fetched review pages as flat review rows.

Pages arrive as rows (run, app, page number, list of reviews).  Landing keeps
pages of apps with catalog metadata, flattens each page's list with
``inline`` and stamps every review with the app id and current title.  The
streaming form reads the page folder incrementally with a checkpoint, so a
stopped landing resumes where it stopped without landing a page twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDED_COLUMNS = ["fetch_run", "app_id", "page_no", "app_name", "reviewId", "userName", "content",
                  "score", "thumbsUpCount", "reviewCreatedVersion", "at"]


def app_titles(catalog: DataFrame) -> DataFrame:
    """One (appId, title) per current app; an empty title counts as null."""
    title = F.when(F.col("title") != "", F.col("title"))
    return catalog.groupBy("appId").agg(F.min(title).alias("_title"))


def land_pages(pages: DataFrame, titles: DataFrame) -> DataFrame:
    """Flatten pages of known apps into review rows stamped with the title."""
    known = pages.join(titles, pages["app_id"] == titles["appId"], "inner")
    return known.select(
        "fetch_run", "app_id", "page_no", F.col("_title").alias("app_name"),
        F.inline("reviews"),
    ).select(*LANDED_COLUMNS)


def page_elements(pages: DataFrame, titles: DataFrame) -> DataFrame:
    """The rows of ``land_pages`` with their ``position`` in the page."""
    known = pages.join(titles, pages["app_id"] == titles["appId"], "inner")
    return (known.select("fetch_run", "app_id", "page_no", F.col("_title").alias("app_name"),
                         F.posexplode("reviews").alias("position", "_review"))
            .select("fetch_run", "app_id", "page_no", "app_name", "position", "_review.*"))


def land_pages_stream(spark: SparkSession, pages_path: str, pages_schema: T.StructType,
                      titles: DataFrame, out_path: str, checkpoint_path: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Land every page available now, resuming from ``checkpoint_path``.

    The parquet file sink records each micro-batch in its log after the write,
    so a restart after a stop re-lands nothing that was committed and loses
    nothing that was not.
    """
    reader = spark.readStream.schema(pages_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = reader.parquet(_as_glob(pages_path))
    query = (land_pages(pages, titles).writeStream.format("parquet")
             .option("path", out_path).option("checkpointLocation", checkpoint_path)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def _as_glob(path: str) -> str:
    """The path as a one-match glob pattern.

    A file stream over a plain path treats that path as the partition root,
    which must be a folder; a glob lets a single file (or a folder) be the
    source.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"
