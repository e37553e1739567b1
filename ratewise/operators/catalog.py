"""App catalog: current listing per app and the eight-column catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.functions.text import normalize_installs

CATALOG_COLUMNS = ["appId", "title", "developer", "score", "ratings", "installs", "genre", "price"]


def current_catalog(listings: DataFrame, key: str = "appId", version: str = "fetched_at") -> DataFrame:
    """Rows of each non-null app with its greatest fetch time; copies once.

    One shuffle on the app key: the window and the following distinct share
    the hash partitioning on ``key``.
    """
    latest = F.max(version).over(Window.partitionBy(key))
    return (
        listings.where(F.col(key).isNotNull())
        .withColumn("_latest", latest)
        .where(F.col(version) == F.col("_latest"))
        .drop("_latest")
        .dropDuplicates()
    )


def resolve_app_key(listings: DataFrame) -> DataFrame:
    """The app id column chosen by presence: ``appId``, else ``app_id``."""
    return listings.select(F.col("fetched_at"), app_key_column(listings).alias("app_key_resolved"))


def app_key_column(listings: DataFrame):
    if "appId" in listings.columns:
        return F.col("appId")
    if "app_id" in listings.columns:
        return F.col("app_id")
    return F.lit(None).cast("string")


def installs_column(listings: DataFrame):
    """First existing column among realInstalls, minInstalls, installs.

    The choice is per column, never per value, so a null realInstalls stays
    null even when minInstalls is set.
    """
    cols = listings.columns
    if "realInstalls" in cols:
        return F.col("realInstalls").cast("long")
    if "minInstalls" in cols:
        return F.col("minInstalls").cast("long")
    if "installs" in cols:
        return normalize_installs("installs")
    return F.lit(None).cast("long")


def price_column(listings: DataFrame):
    """0.0 for free apps, else the listed price (null free keeps the price)."""
    cols = listings.columns
    if "price" not in cols:
        return F.lit(None).cast("double")
    price = F.col("price").cast("double")
    if "free" not in cols:
        return price
    return F.when(F.col("free") == F.lit(True), F.lit(0.0)).otherwise(price)


def _col_or_null(df: DataFrame, name: str, data_type: T.DataType):
    if name in df.columns:
        return F.col(name).cast(data_type)
    return F.lit(None).cast(data_type)


def resolve_installs(listings: DataFrame) -> DataFrame:
    return listings.select("appId", "fetched_at", installs_column(listings).alias("installs_resolved"))


def resolve_price(listings: DataFrame) -> DataFrame:
    return listings.select("appId", "fetched_at", price_column(listings).alias("price_resolved"))


def apps_catalog(listings: DataFrame, keep=("fetched_at",)) -> DataFrame:
    """The eight-column catalog, one row per listing record; nothing dropped.

    Absent source columns become typed nulls; ``keep`` lists extra columns
    carried along (for telling fetches apart).
    """
    out = [
        app_key_column(listings).alias("appId"),
        _col_or_null(listings, "title", T.StringType()).alias("title"),
        _col_or_null(listings, "developer", T.StringType()).alias("developer"),
        _col_or_null(listings, "score", T.DoubleType()).alias("score"),
        _col_or_null(listings, "ratings", T.LongType()).alias("ratings"),
        installs_column(listings).alias("installs"),
        _col_or_null(listings, "genre", T.StringType()).alias("genre"),
        price_column(listings).alias("price"),
    ]
    out += [F.col(k) for k in keep if k in listings.columns]
    return listings.select(*out)


def normalize_installs_table(listings: DataFrame) -> DataFrame:
    return listings.select("appId", "fetched_at", "installs",
                           normalize_installs("installs").alias("installs_num"))


def current_titles(listings: DataFrame) -> DataFrame:
    """(appId, title) of the current catalog, one row per distinct current row."""
    return current_catalog(listings).select("appId", "title")


# Expected-result SQL (DuckDB, over tables registered as views under their names)
# stating what the catalog queries return; the tests compare against it.
CURRENT_CATALOG_SQL = """
select distinct * from (
  select * from app_listings where appId is not null
  qualify fetched_at = max(fetched_at) over (partition by appId))
"""

APPS_CATALOG_SQL = """
select appId, title, developer, score, ratings, realInstalls as installs, genre,
       case when free then 0.0 else price end as price, fetched_at
from app_listings
"""
