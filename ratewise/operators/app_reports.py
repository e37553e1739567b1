"""Reports over app versions, catalog growth and the warehouse's dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.warehouse import STAGE_APPS_SQL, STAGE_REVIEWS_SQL

#: Pieces into which an app's reviews are dealt to meet the app's versions.
PIECES = 16


def app_change_impact(versions: DataFrame, staged_reviews: DataFrame) -> DataFrame:
    """Per app version: reviews written while it was valid, and how their mean rating moved.

    ``versions`` has an app's versions with ``valid_from`` and ``valid_to`` (exclusive; null: no
    end).  The reviews of one app are dealt over ``PIECES`` keys, each of which meets
    all versions of the app, so a popular app is shared by many tasks.
    """
    spans = versions.select("app_id", "valid_from", "valid_to",
                            F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))).alias("piece"))
    dated = (staged_reviews.where(F.col("app_id").isNotNull() & F.col("review_at").isNotNull())
             .select("app_id", "review_at", "rating",
                     F.pmod(F.xxhash64("review_key", "seq"), F.lit(PIECES)).cast("int").alias("piece")))
    counted = (dated.join(spans, ["app_id", "piece"])
               .where((F.col("review_at") >= F.col("valid_from"))
                      & (F.col("valid_to").isNull() | (F.col("review_at") < F.col("valid_to"))))
               .groupBy("app_id", "valid_from")
               .agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating")))
    before = F.lag("avg_rating").over(Window.partitionBy("app_id").orderBy("valid_from"))
    return (versions.join(counted, ["app_id", "valid_from"], "left")
            .select("app_id", "valid_from", "valid_to", "app_name", "developer_name", "category_name", "price",
                    F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"), "avg_rating",
                    (F.col("avg_rating") - before).alias("rating_change")))


CUBE_DIMENSIONS = {"category_id": "by_category", "developer_name": "by_developer", "quarter": "by_quarter"}


def review_cube(staged_apps: DataFrame, staged_reviews: DataFrame) -> DataFrame:
    """Review volume, mean rating and thumbs-up for every subset of category, developer and quarter.

    The ``by_`` flags tell a subtotal from a group of nulls.  Reviews are summed up by app and quarter
    before they meet the apps, so the join and the cube work on few rows.  The grand total is
    there even if no review has a known app.
    """
    summed = (staged_reviews.where(F.col("app_id").isNotNull())
              .groupBy("app_id", F.trunc(F.to_date("review_at"), "quarter").alias("quarter"))
              .agg(F.count(F.lit(1)).alias("n"), F.count("rating").alias("rated"),
                   F.sum("rating").alias("stars"), F.sum("thumbs_up_count").alias("thumbs")))
    measures = ["n", "rated", "stars", "thumbs"]
    cube = (staged_apps.select("app_id", "category_id", "developer_name").join(summed, "app_id")
            .cube(*CUBE_DIMENSIONS)
            .agg(*[(F.grouping(c) == 0).alias(flag) for c, flag in CUBE_DIMENSIONS.items()],
                 *[F.sum(m).alias(m) for m in measures]))
    nothing = cube.sparkSession.range(1).select(
        *[F.lit(None).cast(cube.schema[c].dataType).alias(c) for c in CUBE_DIMENSIONS],
        *[F.lit(False).alias(flag) for flag in CUBE_DIMENSIONS.values()],
        *[F.lit(0).cast("long").alias(m) for m in measures])
    keys = [*CUBE_DIMENSIONS.values(), *CUBE_DIMENSIONS]
    return (cube.unionByName(nothing).groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
            .select(*keys, F.col("n").alias("reviews"),
                    F.when(F.col("rated") > 0, F.col("stars") / F.col("rated")).alias("avg_rating"),
                    F.coalesce("thumbs", F.lit(0)).cast("long").alias("thumbs_up")))


def install_growth(listings: DataFrame) -> DataFrame:
    """Change of installs and ratings from one fetch of an app to its next."""
    fetches = (listings.where(F.col("appId").isNotNull()).groupBy("appId", "fetched_at")
               .agg(F.max("realInstalls").alias("installs"), F.max("ratings").alias("ratings")))
    by_time = Window.partitionBy("appId").orderBy("fetched_at")
    change = lambda c: (F.col(c) - F.lag(c).over(by_time)).cast("long").alias(f"{c}_change")
    return fetches.select("appId", "fetched_at", F.lag("fetched_at").over(by_time).alias("prev_fetched_at"),
                          change("installs"), change("ratings")).where("prev_fetched_at is not null")


# Expected-result SQL (DuckDB, over tables registered as views under their names).
REVIEW_CUBE_SQL = f"""
select grouping(category_id) = 0 as by_category, grouping(developer_name) = 0 as by_developer,
       grouping(quarter) = 0 as by_quarter, category_id, developer_name, quarter, count(*) as reviews,
       avg(rating) as avg_rating, cast(coalesce(sum(thumbs_up_count), 0) as bigint) as thumbs_up
from (select a.category_id, a.developer_name, cast(date_trunc('quarter', r.review_at) as date) as quarter,
             r.rating, r.thumbs_up_count
      from ({STAGE_REVIEWS_SQL}) r join ({STAGE_APPS_SQL}) a on r.app_id = a.app_id) j
group by cube (category_id, developer_name, quarter)
"""

INSTALL_GROWTH_SQL = """
select * from (
  select appId, fetched_at, lag(fetched_at) over w as prev_fetched_at,
         installs - lag(installs) over w as installs_change, ratings - lag(ratings) over w as ratings_change
  from (select appId, fetched_at, max(realInstalls) as installs, max(ratings) as ratings
        from app_listings where appId is not null group by all) f
  window w as (partition by appId order by fetched_at)) g
where prev_fetched_at is not null
"""
