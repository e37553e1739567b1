"""Reports over landed reviews: replies, reviewers and the words of complaints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.times import parse_iso_utc

DEFAULT_REVIEWER = "A Google user"
HOUR = 3_600_000_000  # microseconds


def exact_medians(values: DataFrame, group: str, value: str) -> DataFrame:
    """``group`` and the exact ``median`` of its whole-number values, as a double.

    A histogram by hour finds the hours that hold the middle values, and only the values of
    those hours are counted one by one.  No task sees all values of a group.
    """
    values = values.select(F.col(group).alias("g"), F.col(value).alias("v"), F.floor(F.col(value) / HOUR).alias("hour"))

    def running(keys: list[str], by: str) -> tuple[Column, Column]:
        w = Window.partitionBy(*keys).orderBy(by)
        return F.sum("n").over(w) - F.col("n"), F.sum("n").over(w)

    start, end = running(["g"], "hour")
    hours = (values.groupBy("g", "hour").agg(F.count(F.lit(1)).alias("n"))
             .select("g", "hour", start.alias("start"), end.alias("end"),
                     F.sum("n").over(Window.partitionBy("g")).alias("total"))
             # Places of the middle values, counted from 0; one place if the number is odd.
             .withColumn("low", F.expr("(total - 1) div 2")).withColumn("high", F.expr("total div 2"))
             .where("start <= high and end > low"))
    start, end = running(["g", "hour"], "v")
    middle = (values.join(hours.select("g", "hour", F.col("start").alias("before"), "low", "high"), ["g", "hour"])
              .groupBy("g", "hour", "v", "before", "low", "high").agg(F.count(F.lit(1)).alias("n"))
              .select("g", "v", "low", "high", (F.col("before") + start).alias("start"),
                      (F.col("before") + end).alias("end")))
    holds = lambda place: F.max(F.when((F.col("start") <= F.col(place)) & (F.col("end") > F.col(place)), F.col("v")))
    return middle.groupBy(F.col("g").alias(group)).agg(((holds("low") + holds("high")) / 2).alias("median"))


def review_reply_latency(records: DataFrame) -> DataFrame:
    """Per app: reviews, how many were answered, and the median seconds until the reply."""
    rows = records.where(F.col("app_id").isNotNull())
    counts = (rows.groupBy("app_id").agg(F.count(F.lit(1)).alias("reviews"), F.count("replyContent").alias("answered")))
    took = F.unix_micros(parse_iso_utc("repliedAt")) - F.unix_micros(parse_iso_utc("at"))
    medians = exact_medians(rows.where(F.col("replyContent").isNotNull()).select("app_id", took.alias("took"))
                            .where("took is not null"), "app_id", "took")
    return counts.join(medians, "app_id", "left").select(
        "app_id", "reviews", "answered", (F.col("answered") / F.col("reviews")).alias("answered_share"),
        (F.col("median") / 1e6).alias("median_reply_seconds"))


def reply_effect(records: DataFrame) -> DataFrame:
    """Per app: mean change of score where a review was edited, after a reply and without one."""
    versions = (records.where(F.col("reviewId").isNotNull())
                .select("reviewId", "seq", "landed_at", "app_id", "score", parse_iso_utc("at").alias("at"),
                        F.when(F.col("replyContent").isNotNull(), parse_iso_utc("repliedAt")).alias("replied"))
                .dropDuplicates(["reviewId", "seq"]))
    w = Window.partitionBy("reviewId").orderBy("landed_at", "seq")
    edits = (versions.select("app_id", (F.col("score") - F.lag("score").over(w)).alias("change"),
                             F.coalesce(F.lag("replied").over(w) <= F.col("at"), F.lit(False)).alias("answered"))
             .where(F.col("change").isNotNull() & F.col("app_id").isNotNull()))
    answered, change = F.col("answered"), F.col("change")
    return edits.groupBy("app_id").agg(
        F.count_if(answered).alias("answered_edits"), F.avg(F.when(answered, change)).alias("answered_change"),
        F.count_if(~answered).alias("unanswered_edits"), F.avg(F.when(~answered, change)).alias("unanswered_change"))


def reviewer_activity(records: DataFrame, default_name: str = DEFAULT_REVIEWER) -> DataFrame:
    """Per reviewer name but the shared default: reviews, apps and mean score."""
    return (records.where(F.col("userName") != default_name).groupBy("userName")
            .agg(F.count(F.lit(1)).alias("reviews"), F.count_distinct("app_id").alias("apps"),
                 F.avg("score").alias("avg_score")))


def distinct_words(text: str) -> Column:
    """The different runs of letters and combining marks of a text, lower-cased."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))


def low_rating_words(records: DataFrame, low: int = 2) -> DataFrame:
    """Per app and word of its low-rated reviews: how common it is there and in the others."""
    rows = (records.where(F.col("app_id").isNotNull() & F.col("score").isNotNull())
            .select("app_id", "content", (F.col("score") <= low).alias("low")))
    counts = lambda: (F.count_if("low").alias("low_reviews"), F.count_if(~F.col("low")).alias("other_reviews"))
    totals = rows.groupBy("app_id").agg(*counts()).toDF("app_id", "all_low", "all_other")
    words = (rows.select("app_id", "low", F.explode(distinct_words("content")).alias("word"))
             .groupBy("app_id", "word").agg(*counts()).where("low_reviews > 0"))
    return words.join(totals, "app_id").select(
        "app_id", "word", "low_reviews", "other_reviews", (F.col("low_reviews") / F.col("all_low")).alias("low_share"),
        F.try_divide("other_reviews", "all_other").alias("other_share"))


# Expected-result SQL (DuckDB, over tables registered as views under their names).
_TIME = lambda c: f"timezone('UTC', cast({c} as timestamptz))"

REVIEW_REPLY_LATENCY_SQL = f"""
select app_id, count(*) as reviews, count(replyContent) as answered, count(replyContent) / count(*) as answered_share,
       median(epoch_us({_TIME('repliedAt')}) - epoch_us({_TIME('"at"')})) filter (replyContent is not null) / 1e6
         as median_reply_seconds
from review_records where app_id is not null group by app_id
"""

REPLY_EFFECT_SQL = f"""
select app_id, count(*) filter (answered) as answered_edits, avg(change) filter (answered) as answered_change,
       count(*) filter (not answered) as unanswered_edits, avg(change) filter (not answered) as unanswered_change
from (select app_id, score - lag(score) over w as change,
             coalesce(lag(replyContent) over w is not null
                      and lag({_TIME('repliedAt')}) over w <= {_TIME('"at"')}, false) as answered
      from (select distinct on (reviewId, seq) * from review_records where reviewId is not null) r
      window w as (partition by reviewId order by landed_at, seq)) e
where change is not null and app_id is not null group by app_id
"""

REVIEWER_ACTIVITY_SQL = f"""
select userName, count(*) as reviews, count(distinct app_id) as apps, avg(score) as avg_score
from review_records where userName <> '{DEFAULT_REVIEWER}' group by userName
"""

LOW_RATING_WORDS_SQL = r"""
with r as (select app_id, score <= 2 as low, content from review_records where app_id is not null and score is not null),
totals as (select app_id, count(*) filter (low) as l, count(*) filter (not low) as o from r group by app_id),
words as (select app_id, low, unnest(list_distinct(regexp_extract_all(lower(content), '[\p{L}\p{M}]+'))) as word from r)
select app_id, word, count(*) filter (low) as low_reviews, count(*) filter (not low) as other_reviews,
       count(*) filter (low) / any_value(l) as low_share,
       case when any_value(o) > 0 then count(*) filter (not low) / any_value(o) end as other_share
from words join totals using (app_id) group by app_id, word having low_reviews > 0
"""
