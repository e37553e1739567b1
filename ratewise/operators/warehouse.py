"""Star schema: staging, dimensions and the review fact.

Staging applies strict types (a value that does not convert fails the job),
dimensions are rebuilt from staged apps, and the fact joins staged reviews to
the app dimension.  Dimensions hold one row per app, developer, category or
day, so their joins to the fact are broadcast by adaptive execution when the
measured size allows and sort-merged otherwise.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.functions.keys import md5_key
from ratewise.functions.times import calendar_columns, date_key, strict_iso_utc
from ratewise.operators.catalog import current_catalog

PRICE_TYPE = T.DecimalType(18, 3)
_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _fail(message: str, value: Column, data_type: T.DataType) -> Column:
    return F.raise_error(F.concat(F.lit(message), value.cast("string"))).cast(data_type)


def strict_int(col) -> Column:
    """Integer cast that fails the query on a value outside the int range."""
    c = F.col(col) if isinstance(col, str) else col
    fits = (c >= _INT_MIN) & (c <= _INT_MAX)
    return (F.when(c.isNull(), F.lit(None).cast("int"))
            .when(fits, F.bround(c, 0).cast("int"))
            .otherwise(_fail("value does not fit int: ", c, T.IntegerType())))


def strict_decimal3(col) -> Column:
    """Three decimals: the double times 1000 in double precision, rounded to a whole number with
    halves away from zero, over 1000; a value that does not fit fails the query."""
    c = F.col(col) if isinstance(col, str) else col
    thousandths = F.round(c * 1000).try_cast(T.DecimalType(18, 0))
    return (F.when(c.isNull(), F.lit(None).cast(PRICE_TYPE))
            .when(thousandths.isNotNull(), (thousandths * F.lit(Decimal("0.001"))).cast(PRICE_TYPE))
            .otherwise(_fail("value does not fit decimal(18,3): ", c, PRICE_TYPE)))


def stage_apps(listings: DataFrame, current: bool = True) -> DataFrame:
    """Staged apps: surrogate key, warehouse names and strict types."""
    src = current_catalog(listings) if current else listings.where(F.col("appId").isNotNull()).dropDuplicates()
    return src.select(
        md5_key("appId").alias("app_key"),
        F.col("appId").alias("app_id"),
        F.col("title").alias("app_name"),
        F.col("developer").alias("developer_name"),
        F.col("developerId").alias("developer_id"),
        F.col("developerEmail").alias("developer_email"),
        F.col("developerWebsite").alias("developer_website"),
        F.col("genre").alias("category_name"),
        F.col("genreId").alias("category_id"),
        strict_decimal3("price").alias("price"),
        (~F.col("free")).alias("is_paid"),
        F.col("installs").alias("installs"),
        strict_decimal3("score").alias("catalog_rating"),
        strict_int("ratings").alias("ratings_count"),
    )


def stage_reviews(records: DataFrame) -> DataFrame:
    """Staged reviews with an id: key, warehouse names, strict types."""
    return records.where(F.col("reviewId").isNotNull()).select(
        md5_key("reviewId").alias("review_key"),
        F.col("reviewId").alias("review_id"),
        "app_id", "app_name",
        strict_int("score").alias("rating"),
        strict_int("thumbsUpCount").alias("thumbs_up_count"),
        F.col("content").alias("review_text"),
        F.col("reviewCreatedVersion").alias("review_version"),
        strict_iso_utc("at").alias("review_at"),
        "seq", "landed_at",
    )


def dim_categories(staged_apps: DataFrame) -> DataFrame:
    return (staged_apps.where(F.col("category_id").isNotNull())
            .select(md5_key("category_id").alias("category_key"), "category_id", "category_name")
            .distinct())


def dim_developers(staged_apps: DataFrame) -> DataFrame:
    """One row per developer name; contact details of its smallest app id."""
    first = F.min(F.struct("app_id", "developer_website", "developer_email"))
    return (staged_apps.where(F.col("developer_name").isNotNull())
            .groupBy("developer_name").agg(first.alias("_f"))
            .select(md5_key("developer_name").alias("developer_key"), "developer_name",
                    F.col("_f.developer_website").alias("developer_website"),
                    F.col("_f.developer_email").alias("developer_email")))


def dim_date(staged_reviews: DataFrame) -> DataFrame:
    days = (staged_reviews.select(F.to_date("review_at").alias("d"))
            .where(F.col("d").isNotNull()).distinct())
    return days.select(*calendar_columns(F.col("d")))


def dim_apps(staged_apps: DataFrame, developers: DataFrame, categories: DataFrame) -> DataFrame:
    devs = developers.select(F.col("developer_name").alias("_dn"), "developer_key")
    cats = categories.select(F.col("category_id").alias("_ci"), "category_key")
    return (staged_apps
            .join(devs, staged_apps["developer_name"] == devs["_dn"], "left")
            .join(cats, staged_apps["category_id"] == cats["_ci"], "left")
            .select("app_key", "app_id", "app_name", "developer_key", "category_key", "price",
                    "is_paid", "installs", "catalog_rating", "ratings_count"))


FACT_COLUMNS = ["review_id", "app_key", "developer_key", "date_key", "rating", "thumbs_up_count",
                "review_text", "review_version"]


def fact_rows(staged_reviews: DataFrame, apps_dim: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged reviews of known apps with app, developer and date keys."""
    apps = apps_dim.select(F.col("app_id").alias("_app_id"), "app_key", "developer_key")
    joined = staged_reviews.join(apps, staged_reviews["app_id"] == apps["_app_id"], "inner")
    return joined.select(
        F.col("review_key").alias("review_id"), "app_key", "developer_key",
        date_key("review_at").alias("date_key"), "rating", "thumbs_up_count", "review_text",
        "review_version", *keep)


def warehouse_tables(listings: DataFrame, records: DataFrame) -> dict[str, DataFrame]:
    """The full build as lazy DataFrames, keyed by warehouse table name."""
    sa = stage_apps(listings)
    sr = stage_reviews(records)
    cats = dim_categories(sa)
    devs = dim_developers(sa)
    dates = dim_date(sr)
    apps = dim_apps(sa, devs, cats)
    return {
        "staged_apps": sa, "staged_reviews": sr, "dim_categories": cats,
        "dim_developers": devs, "dim_date": dates, "dim_apps": apps,
        "fact_reviews": fact_rows(sr, apps),
    }


# Expected-result SQL (DuckDB, over tables registered as views under their names).
_CURRENT_SQL = """
select distinct * from (
  select * from app_listings where appId is not null
  qualify fetched_at = max(fetched_at) over (partition by appId))
"""

STAGE_APPS_SQL = f"""
select md5(appId) as app_key, appId as app_id, title as app_name, developer as developer_name,
       developerId as developer_id, developerEmail as developer_email,
       developerWebsite as developer_website, genre as category_name, genreId as category_id,
       cast(round(price * 1000) / 1000 as decimal(18,3)) as price, not free as is_paid, installs,
       cast(round(score * 1000) / 1000 as decimal(18,3)) as catalog_rating,
       cast(ratings as integer) as ratings_count
from ({_CURRENT_SQL}) c
"""

STAGE_REVIEWS_SQL = """
select md5(reviewId) as review_key, reviewId as review_id, app_id, app_name,
       cast(score as integer) as rating, cast(thumbsUpCount as integer) as thumbs_up_count,
       content as review_text, reviewCreatedVersion as review_version,
       timezone('UTC', cast("at" as timestamptz)) as review_at, seq, landed_at
from review_records where reviewId is not null
"""

DIM_CATEGORIES_SQL = f"""
select distinct md5(category_id) as category_key, category_id, category_name
from ({STAGE_APPS_SQL}) s where category_id is not null
"""

DIM_DEVELOPERS_SQL = f"""
select md5(developer_name) as developer_key, developer_name, developer_website, developer_email
from ({STAGE_APPS_SQL}) s where developer_name is not null
qualify row_number() over (partition by developer_name
                           order by app_id, developer_website nulls first,
                                    developer_email nulls first) = 1
"""

DIM_DATE_SQL = f"""
select cast(strftime(d, '%Y%m%d') as integer) as date_key, d as date,
       cast(year(d) as integer) as year, cast(month(d) as integer) as month,
       cast(quarter(d) as integer) as quarter, cast(dayofweek(d) as integer) as day_of_week,
       dayofweek(d) in (0, 6) as is_weekend
from (select distinct cast(review_at as date) as d from ({STAGE_REVIEWS_SQL}) s
      where review_at is not null) x
"""

DIM_APPS_SQL = f"""
select a.app_key, a.app_id, a.app_name, d.developer_key, c.category_key, a.price, a.is_paid,
       a.installs, a.catalog_rating, a.ratings_count
from ({STAGE_APPS_SQL}) a
left join ({DIM_DEVELOPERS_SQL}) d on a.developer_name = d.developer_name
left join ({DIM_CATEGORIES_SQL}) c on a.category_id = c.category_id
"""

FACT_REVIEWS_SQL = f"""
select r.review_key as review_id, a.app_key, a.developer_key,
       cast(strftime(cast(r.review_at as date), '%Y%m%d') as integer) as date_key,
       r.rating, r.thumbs_up_count, r.review_text, r.review_version
from ({STAGE_REVIEWS_SQL}) r join ({DIM_APPS_SQL}) a on r.app_id = a.app_id
"""
