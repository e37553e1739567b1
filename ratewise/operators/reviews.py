"""Landed reviews: the normalized review table and per-row derivations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.keys import md5_key
from ratewise.functions.sentiment import contradiction, sentiment
from ratewise.functions.times import calendar_columns, parse_iso_utc, strict_iso_utc


def reviews_table(records: DataFrame) -> DataFrame:
    """Eight-column review table with ``at`` as a UTC instant; no filter."""
    return records.select(
        "app_id", "app_name", "reviewId", "userName",
        F.col("score").cast("int").alias("score"),
        "content",
        F.col("thumbsUpCount").cast("int").alias("thumbsUpCount"),
        parse_iso_utc("at").alias("at"),
        "seq",
    )


def with_review_time(records: DataFrame, name: str = "review_time") -> DataFrame:
    return records.withColumn(name, parse_iso_utc("at"))


def normalize_times_utc(records: DataFrame) -> DataFrame:
    return records.select("seq", "at", parse_iso_utc("at").alias("at_utc"))


def surrogate_keys(records: DataFrame) -> DataFrame:
    return records.select("seq", "reviewId", md5_key("reviewId").alias("review_key"))


def calendar_attributes(records: DataFrame) -> DataFrame:
    t = parse_iso_utc("at")
    return (records.select("seq", t.alias("_t")).where(F.col("_t").isNotNull())
            .select("seq", *calendar_columns(F.to_date("_t"))))


def strict_casts(records: DataFrame) -> DataFrame:
    """Strict warehouse types: a value that does not convert fails the job."""
    return records.select(
        "seq",
        F.col("score").cast("int").alias("rating"),
        F.col("thumbsUpCount").cast("int").alias("thumbs_up_count"),
        strict_iso_utc("at").alias("review_at"),
    )


def review_sentiment(records: DataFrame) -> DataFrame:
    return records.select("seq", sentiment("content").alias("sentiment"))


def flag_contradictions(records: DataFrame) -> DataFrame:
    return (records.select("seq", "score", sentiment("content").alias("sentiment"))
            .withColumn("contradiction", contradiction("sentiment", "score")))
