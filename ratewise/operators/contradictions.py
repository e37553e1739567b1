"""Keyword sentiment, rating contradictions and their KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.sentiment import contradiction, keyword_table, sentiment
from ratewise.functions.times import parse_iso_utc
from ratewise.operators.cleaning import NEW_BATCH_CLEANING_SQL, rounded_pct, rounded_pct_sql


def score_contradictions(clean: DataFrame) -> DataFrame:
    """Add sentiment (from content) and contradiction (sentiment vs score)."""
    s = sentiment("content")
    return clean.withColumn("sentiment", s).withColumn(
        "contradiction", contradiction(F.col("sentiment"), F.col("score")))


def contradiction_kpis(scored: DataFrame) -> DataFrame:
    """Per app: reviews, mean rating, flagged count and flagged percentage."""
    flagged = F.count_if(F.col("contradiction"))
    return (scored.where(F.col("app_id").isNotNull()).groupBy("app_id").agg(
        F.count("reviewId").alias("num_reviews"),
        F.avg("score").alias("avg_rating"),
        flagged.cast("long").alias("contradiction_count"),
        rounded_pct(flagged, F.count(F.lit(1))).alias("contradiction_rate"),
    ))


def contradictory_reviews(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("contradiction")).select(
        "batch_id", "line_no", "app_id", "userName", "score", "sentiment", "content")


def monthly_contradiction_rate(records: DataFrame) -> DataFrame:
    """Per app and UTC month: rows, flagged rows and their (unrounded) rate."""
    t = parse_iso_utc("at")
    return (records.select("app_id", F.trunc(F.to_date(t), "month").alias("month"), "score",
                           sentiment("content").alias("_s"))
            .where(F.col("app_id").isNotNull() & F.col("month").isNotNull())
            .withColumn("_f", contradiction(F.col("_s"), F.col("score")))
            .groupBy("app_id", "month")
            .agg(F.count(F.lit(1)).alias("reviews"), F.count_if("_f").alias("contradictions"))
            .withColumn("contradictions", F.col("contradictions").cast("long"))
            .withColumn("rate", F.col("contradictions") / F.col("reviews")))


def keyword_mentions(records: DataFrame, keywords: list[tuple[str, str]] | None = None) -> DataFrame:
    """Per app and keyword: rows whose lower-cased content contains it."""
    keywords = keywords or keyword_table()
    text = F.lower(F.col("content"))
    hits = F.array_compact(F.array(*[
        F.when(F.contains(text, F.lit(k)),
               F.struct(F.lit(k).alias("keyword"), F.lit(p).alias("polarity")))
        for k, p in keywords]))
    return (records.where(F.col("app_id").isNotNull() & F.col("content").isNotNull())
            .select("app_id", F.explode(hits).alias("kw"))
            .groupBy("app_id", F.col("kw.keyword").alias("keyword"), F.col("kw.polarity").alias("polarity"))
            .agg(F.count(F.lit(1)).alias("reviews")))


# Expected-result SQL (DuckDB, over tables registered as views under their names).
_POSITIVE = ["great", "love", "excellent", "amazing", "fantastic", "good", "best", "perfect",
             "awesome", "nice", "clean"]
_NEGATIVE = ["bad", "worst", "terrible", "horrible", "crash", "broken", "useless", "bug", "slow",
             "expensive", "issue", "problem", "laggy", "drain", "stopped", "sync"]


def _count_sql(text: str, words: list[str]) -> str:
    return " + ".join(f"(contains({text}, '{w}'))::int" for w in words)


def sentiment_sql(col: str) -> str:
    low = f"lower({col})"
    return f"""case when {col} is null or regexp_replace({col}, '\\s', '', 'g') = '' then 'neutral'
        when ({_count_sql(low, _POSITIVE)}) > ({_count_sql(low, _NEGATIVE)}) then 'positive'
        when ({_count_sql(low, _POSITIVE)}) < ({_count_sql(low, _NEGATIVE)}) then 'negative'
        else 'neutral' end"""


def contradiction_sql(sentiment: str, score: str) -> str:
    return f"""coalesce(({sentiment} = 'positive' and {score} <= 2)
                     or ({sentiment} = 'negative' and {score} >= 4), false)"""


REVIEW_SENTIMENT_SQL = f"select seq, {sentiment_sql('content')} as sentiment from review_records"

FLAG_CONTRADICTIONS_SQL = f"""
select seq, score, sentiment, {contradiction_sql('sentiment', 'score')} as contradiction
from (select seq, score, {sentiment_sql('content')} as sentiment from review_records) r
"""

MONTHLY_CONTRADICTION_RATE_SQL = f"""
select app_id, m as month, count(*) as reviews, count(*) filter (where f)::bigint as contradictions,
       count(*) filter (where f) / count(*) as rate
from (select app_id, date_trunc('month', timezone('UTC', try_cast("at" as timestamptz)))::date as m,
             {contradiction_sql(sentiment_sql('content'), 'score')} as f from review_records) r
where app_id is not null and m is not null group by app_id, m
"""

KEYWORD_MENTIONS_SQL = """
select app_id, k.keyword, k.polarity, count(*) as reviews
from review_records r join (values {values}) k(keyword, polarity)
  on contains(lower(r.content), k.keyword)
where app_id is not null and content is not null group by all
""".replace("{values}", ", ".join([f"('{w}', 'positive')" for w in _POSITIVE]
                                   + [f"('{w}', 'negative')" for w in _NEGATIVE]))


CONTRADICTION_JOB_SQL = f"""
select *, {contradiction_sql('sentiment', 'score')} as contradiction
from (select *, {sentiment_sql('content')} as sentiment from ({NEW_BATCH_CLEANING_SQL}) c) s
"""

CONTRADICTION_KPIS_SQL = f"""
select app_id, count(reviewId) as num_reviews, avg(score) as avg_rating,
       count(*) filter (where contradiction)::bigint as contradiction_count,
       {rounded_pct_sql("count(*) filter (where contradiction)", "count(*)")} as contradiction_rate
from ({CONTRADICTION_JOB_SQL}) j where app_id is not null group by app_id
"""

CONTRADICTORY_REVIEWS_SQL = f"""
select batch_id, line_no, app_id, userName, score, sentiment, content
from ({CONTRADICTION_JOB_SQL}) j where contradiction
"""
