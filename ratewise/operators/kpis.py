"""Rating KPIs over the review table: per app, per app and day, trends.

Every aggregation groups on the app key (or app and day) with partial
aggregation before the shuffle, so an app holding a large share of all reviews
costs one pre-aggregated row per map task rather than a hot reduce task.
Windows run over per-day rows, never over raw reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.times import parse_iso_utc
from ratewise.operators.ordering import with_positions

ROLLING_DAYS = 14


def app_kpis(records: DataFrame) -> DataFrame:
    """Per app: reviews (non-null ids), mean/min/max score, thumbs-up total,
    first and last review time.  Every row counts as it is."""
    t = parse_iso_utc("at")
    return (
        records.where(F.col("app_id").isNotNull())
        .select("app_id", "reviewId", "score", "thumbsUpCount", t.alias("_t"))
        .groupBy("app_id")
        .agg(
            F.count("reviewId").alias("total_reviews"),
            F.avg("score").alias("avg_score"),
            F.min("score").cast("int").alias("min_score"),
            F.max("score").cast("int").alias("max_score"),
            F.coalesce(F.sum("thumbsUpCount"), F.lit(0)).cast("long").alias("total_thumbs_up"),
            F.min("_t").alias("first_review_date"),
            F.max("_t").alias("last_review_date"),
        )
    )


def app_daily_metrics(records: DataFrame) -> DataFrame:
    """Per app and UTC day with reviews: count of non-null ids, mean score."""
    t = parse_iso_utc("at")
    return (
        records.select("app_id", "reviewId", "score", F.to_date(t).alias("date"))
        .where(F.col("app_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("app_id", "date")
        .agg(F.count("reviewId").alias("daily_reviews"),
             F.avg("score").alias("daily_avg_score"))
    )


def attach_app_title(metrics: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join the current catalog title on app_id = appId (exact).

    ``catalog`` is the current catalog; an app with several distinct current
    rows repeats the metric row once per catalog row.  The catalog side is
    one row per app, so adaptive execution broadcasts it when its measured
    size is under the broadcast threshold and sort-merges otherwise.
    """
    titles = catalog.select(F.col("appId").alias("_appId"), "title")
    return (metrics.join(titles, metrics["app_id"] == titles["_appId"], "left")
            .drop("_appId"))


def rolling_score(daily: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Trailing mean of daily mean scores over the last ``days`` observed days
    of each app (rows, not calendar days; nulls ignored)."""
    w = Window.partitionBy("app_id").orderBy("date").rowsBetween(-(days - 1), 0)
    return daily.select("app_id", "date", "daily_avg_score",
                        F.avg("daily_avg_score").over(w).alias("rolling_score"))


def leaderboard(kpis_with_titles: DataFrame) -> DataFrame:
    """Apps by mean score, best first (nulls last), ties by app_id, title."""
    order = [F.col("avg_score").desc_nulls_last(), F.col("app_id").asc_nulls_last(),
             F.col("title").asc_nulls_last()]
    ranked = with_positions(
        kpis_with_titles.select("app_id", "title", "avg_score", "total_reviews"), order)
    return ranked.select("position", "app_id", "title", "avg_score", "total_reviews")


def top_app_by_volume(kpis_with_titles: DataFrame) -> DataFrame:
    """The single row with the most reviews; ties to the smallest app_id,
    then the smallest title (nulls last).  Planned as a distributed top-1."""
    return (kpis_with_titles
            .orderBy(F.col("total_reviews").desc_nulls_last(), F.col("app_id").asc_nulls_last(),
                     F.col("title").asc_nulls_last())
            .limit(1)
            .select("app_id", "title", "total_reviews", "avg_score"))


def of_top_app(records: DataFrame, top_app: DataFrame) -> DataFrame:
    """Reviews of the chosen app, so that no other app is aggregated for its series."""
    return records.join(F.broadcast(top_app.select("app_id")), "app_id", "left_semi")


def top_app_series(daily: DataFrame, top_app: DataFrame) -> DataFrame:
    """Daily rows of the chosen app in date order (semi-join on one row)."""
    one = F.broadcast(top_app.select("app_id"))
    return (daily.join(one, "app_id", "left_semi")
            .select("app_id", "date", "daily_reviews", "daily_avg_score")
            .orderBy("date"))


def rating_trend(daily: DataFrame, top_app: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Smoothed daily series of the chosen app with its title."""
    one = F.broadcast(top_app.select("app_id", "title"))
    series = daily.join(one, "app_id", "inner")
    w = Window.partitionBy("app_id").orderBy("date").rowsBetween(-(days - 1), 0)
    return (series.select("app_id", "title", "date", "daily_reviews", "daily_avg_score",
                          F.avg("daily_avg_score").over(w).alias("rolling_score"))
            .orderBy("date"))


# Expected-result SQL (DuckDB, over tables registered as views under their names).
REVIEW_TIME_SQL = """
select *, timezone('UTC', try_cast("at" as timestamptz)) as t from review_records
"""

APP_KPIS_SQL = f"""
select app_id, count(reviewId) as total_reviews, avg(score) as avg_score,
       min(score) as min_score, max(score) as max_score,
       coalesce(sum(thumbsUpCount), 0)::bigint as total_thumbs_up,
       min(t) as first_review_date, max(t) as last_review_date
from ({REVIEW_TIME_SQL}) r where app_id is not null group by app_id
"""

APP_DAILY_METRICS_SQL = f"""
select app_id, cast(t as date) as date, count(reviewId) as daily_reviews,
       avg(score) as daily_avg_score
from ({REVIEW_TIME_SQL}) r where app_id is not null and t is not null
group by app_id, cast(t as date)
"""

CURRENT_CATALOG_SQL = """
select distinct * from (
  select * from app_listings where appId is not null
  qualify fetched_at = max(fetched_at) over (partition by appId))
"""

ATTACH_APP_TITLE_SQL = f"""
select d.*, c.title from ({APP_DAILY_METRICS_SQL}) d
left join ({CURRENT_CATALOG_SQL}) c on d.app_id = c.appId
"""

KPIS_WITH_TITLES_SQL = f"""
select k.*, c.title from ({APP_KPIS_SQL}) k
left join ({CURRENT_CATALOG_SQL}) c on k.app_id = c.appId
"""

ROLLING_SCORE_SQL = f"""
select app_id, date, daily_avg_score,
       avg(daily_avg_score) over (partition by app_id order by date
                                  rows between 13 preceding and current row) as rolling_score
from ({APP_DAILY_METRICS_SQL}) d
"""

APP_LEADERBOARD_SQL = f"""
select cast(row_number() over (order by avg_score desc nulls last, app_id asc nulls last,
                                  title asc nulls last) as int) as position,
       app_id, title, avg_score, total_reviews
from ({KPIS_WITH_TITLES_SQL}) k
"""

TOP_APP_BY_VOLUME_SQL = f"""
select app_id, title, total_reviews, avg_score from ({KPIS_WITH_TITLES_SQL}) k
order by total_reviews desc, app_id asc nulls last, title asc nulls last limit 1
"""

TOP_APP_SERIES_SQL = f"""
select d.* from ({APP_DAILY_METRICS_SQL}) d
where d.app_id in (select app_id from ({TOP_APP_BY_VOLUME_SQL}) t)
order by date
"""

RATING_TREND_TOP_APP_SQL = f"""
select d.app_id, t.title, d.date, d.daily_reviews, d.daily_avg_score,
       avg(d.daily_avg_score) over (order by d.date rows between 13 preceding and current row)
         as rolling_score
from ({APP_DAILY_METRICS_SQL}) d join ({TOP_APP_BY_VOLUME_SQL}) t on d.app_id = t.app_id
order by d.date
"""
