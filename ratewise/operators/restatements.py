"""How late and edited reviews changed monthly figures that were already reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.times import parse_iso_utc


def monthly_kpi_restatements(records: DataFrame) -> DataFrame:
    """Per app and month: reviews and mean score after each landing that changed them.

    After a landing (a UTC day of ``landed_at``) each review counts by its latest version so far.
    A landing therefore takes back the version a review had before and adds the new one.  Only
    these differences are summed up, so no landing is counted again from the start.
    """
    counted = (records.where(F.col("reviewId").isNotNull())
               .groupBy("reviewId", F.to_date("landed_at").alias("landing"))
               .agg(F.max(F.struct("landed_at", "seq", "app_id", "score", "at")).alias("v"))
               .select("reviewId", "landing", F.struct(
                   "v.app_id", F.trunc(parse_iso_utc("v.at"), "month").alias("month"), "v.score").alias("new")))
    old = F.lag("new").over(Window.partitionBy("reviewId").orderBy("landing"))
    signed = lambda version, sign: F.struct(F.lit(sign).alias("sign"), version.alias("version"))
    changes = (counted.withColumn("old", old)
               .select("landing", F.explode(F.array(signed(F.col("new"), 1), signed(F.col("old"), -1))).alias("c"))
               .select("landing", "c.sign", "c.version.*").where("app_id is not null and month is not null")
               .groupBy("app_id", "month", "landing")
               .agg(F.sum("sign").alias("reviews"), F.sum(F.col("sign") * F.col("score")).alias("stars"),
                    F.sum(F.when(F.col("score").isNotNull(), F.col("sign"))).alias("rated")))

    # One row per landing at most, however many reviews an app has.
    by_landing = Window.partitionBy("app_id", "month").orderBy("landing")

    def after(c: str) -> Column:
        return F.coalesce(F.sum(c).over(by_landing), F.lit(0))

    totals = changes.select("app_id", "month", "landing", F.col("reviews").alias("change"),
                            after("reviews").alias("reviews"), after("stars").alias("stars"), after("rated").alias("rated"))
    before = lambda c: F.lag(c, 1, 0).over(by_landing)
    exact = lambda c: c.cast("decimal(18,0)")
    # Two means are equal if their cross products are, which needs no rounding.
    same_mean = (((F.col("rated") == 0) == (before("rated") == 0))
                 & (exact(F.col("stars")) * exact(before("rated")) == exact(before("stars")) * exact(F.col("rated"))))
    return (totals.withColumn("same_mean", same_mean).where("change != 0 or not same_mean")
            .select("app_id", "month", "landing", "reviews", F.try_divide("stars", "rated").alias("avg_score")))


# Expected-result SQL (DuckDB, over tables registered as views under their names): it counts all
# reviews again after every landing.
MONTHLY_KPI_RESTATEMENTS_SQL = """
with landings as (select distinct cast(landed_at as date) as landing from review_records),
latest as (
  select l.landing, r.app_id, r.score, cast(date_trunc('month', timezone('UTC', try_cast(r."at" as timestamptz))) as date) as month
  from landings l join review_records r on cast(r.landed_at as date) <= l.landing
  where r.reviewId is not null
  qualify row_number() over (partition by l.landing, r.reviewId order by r.landed_at desc, r.seq desc) = 1),
months as (select distinct app_id, month from latest where app_id is not null and month is not null),
counts as (
  select m.app_id, m.month, l.landing, count(v.landing) as reviews, coalesce(sum(v.score), 0) as s, count(v.score) as n
  from months m cross join landings l left join latest v using (app_id, month, landing) group by all)
select app_id, month, landing, reviews, case when n > 0 then s / n end as avg_score from counts
window w as (partition by app_id, month order by landing)
qualify reviews <> lag(reviews, 1, 0) over w or (n = 0) <> (lag(n, 1, 0) over w = 0)
     or s * lag(n, 1, 0) over w <> n * lag(s, 1, 0) over w
"""
