"""Validation and cleaning of review batches delivered as text.

A batch arrives with every field as text.  Cleaning turns null tokens into
nulls, keeps rows whose score reads as a number from 1 to 5 and whose time
matches one of three strict layouts, and fills defaults for text and
thumbs-up counts.  File order is given by order columns (batch and line), so
"first row per key" is deterministic and computed by an aggregation that
pre-reduces on the map side, not by a window over a possibly hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.functions.text import null_tokens_to_null, strict_decimal, truncate_to_long
from ratewise.functions.times import parse_batch_time

REVIEW_FIELDS = ["app_id", "app_name", "reviewId", "userName", "score", "content",
                 "thumbsUpCount", "at"]
FILE_ORDER = ["batch_id", "line_no"]

# Drifted column names and their canonical review names.
DRIFT_MAPPING = {
    "appId": "app_id",
    "appTitle": "app_name",
    "review_id": "reviewId",
    "username": "userName",
    "rating": "score",
    "review_text": "content",
    "likes": "thumbsUpCount",
    "review_time": "at",
}

OUTCOMES = ["loaded", "duplicate", "invalid_score", "invalid_time", "kept"]


def nullify_tokens(batch: DataFrame) -> DataFrame:
    """Every string field equal to a null token becomes null."""
    return batch.select(*[
        null_tokens_to_null(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in batch.schema.fields
    ])


def score_number(col="score") -> Column:
    """Score text read as a plain decimal number, tokens and junk as null."""
    return strict_decimal(null_tokens_to_null(F.col(col) if isinstance(col, str) else col))


def valid_score(score: Column, low: float = 1, high: float = 5) -> Column:
    return score.isNotNull() & (score >= low) & (score <= high)


def thumbs_number(col="thumbsUpCount") -> Column:
    """Thumbs-up text as a count truncated toward zero; 0 when unreadable."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(truncate_to_long(strict_decimal(null_tokens_to_null(c))),
                      F.lit(0).cast("long"))


def content_default(col="content") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(null_tokens_to_null(c), F.lit(""))


def _cleaned_columns(df: DataFrame) -> list[Column]:
    """Typed review columns, with any extra columns passed through."""
    typed = {
        "score": score_number("score").alias("score"),
        "content": content_default("content").alias("content"),
        "thumbsUpCount": thumbs_number("thumbsUpCount").alias("thumbsUpCount"),
        "at": parse_batch_time(F.col("at")).alias("at"),
    }
    return [typed.get(c, F.col(c)) for c in df.columns]


def clean_reviews(batch: DataFrame) -> DataFrame:
    """Null tokens, score 1-5, strict times, content and thumbs-up defaults."""
    typed = nullify_tokens(batch).select(*_cleaned_columns(batch))
    return typed.where(valid_score(F.col("score")) & F.col("at").isNotNull())


def filter_valid_score(batch: DataFrame) -> DataFrame:
    s = score_number("score")
    return batch.select("batch_id", "line_no", s.alias("score")).where(valid_score(F.col("score")))


def filter_valid_timestamp(batch: DataFrame) -> DataFrame:
    return (batch.select("batch_id", "line_no", parse_batch_time(F.col("at")).alias("at"))
            .where(F.col("at").isNotNull()))


def parse_review_times(batch: DataFrame) -> DataFrame:
    return batch.select("batch_id", "line_no", "at", parse_batch_time(F.col("at")).alias("at_parsed"))


def fill_review_defaults(batch: DataFrame) -> DataFrame:
    return batch.select("batch_id", "line_no", content_default("content").alias("content"),
                        thumbs_number("thumbsUpCount").alias("thumbsUpCount"))


def coerce_numeric(batch: DataFrame) -> DataFrame:
    return batch.select("batch_id", "line_no", score_number("score").alias("score_num"),
                        strict_decimal(null_tokens_to_null(F.col("thumbsUpCount"))).alias("thumbs_num"))


def remap_schema_drift(batch: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename drifted columns with exact-case matching; others keep names."""
    mapping = mapping or DRIFT_MAPPING
    return batch.toDF(*[mapping.get(c, c) for c in batch.columns])


def keep_first(df: DataFrame, key: Column, order: list[str] | None = None) -> DataFrame:
    """First row per key in file order; nulls of the key form one group.

    Implemented as ``min`` of a struct led by the order columns, so partial
    aggregation collapses each key on the map side before the shuffle and a
    key holding a third of all rows still costs one row per map task.
    """
    order = order or FILE_ORDER
    rest = [c for c in df.columns if c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    return (df.groupBy(key.alias("_key"))
            .agg(F.min(packed).alias("_first"))
            .select(*[F.col("_first").getField(c).alias(c) for c in df.columns]))


def dedup_keep_first(batch: DataFrame, key: str = "reviewId") -> DataFrame:
    """First row per review id (null tokens count as null); raw text kept."""
    return keep_first(batch, null_tokens_to_null(F.col(key)))


def orphan_app_ids(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct review app ids not in the catalog; a null id is one row."""
    ids = reviews.select("app_id").distinct()
    known = catalog.select(F.col("appId").alias("app_id")).where(F.col("app_id").isNotNull()).distinct()
    return ids.join(known, "app_id", "left_anti")


def tag_outcomes(deduped_tokens_nulled: DataFrame) -> DataFrame:
    """Outcome of each deduplicated row: invalid_score, invalid_time or kept."""
    s = score_number("score")
    t = parse_batch_time(F.col("at"))
    return deduped_tokens_nulled.withColumn(
        "outcome",
        F.when(~valid_score(s), "invalid_score").when(t.isNull(), "invalid_time").otherwise("kept"))


def row_accounting(batch: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Rows loaded, dropped as duplicate / invalid_score / invalid_time, kept.

    Each row is counted once; rules apply in that order.  Every loaded row
    adds +1 to ``loaded`` and ``duplicate``; every deduplicated row takes its
    +1 back from ``duplicate`` and adds it to its own outcome.  One grouped
    sum over the union gives all five counts without joining the two sides.
    """
    tokens = nullify_tokens(batch)
    return row_accounting_from(batch, dedup_keep_first(tokens) if deduplicate else tokens)


def row_accounting_from(batch: DataFrame, deduped: DataFrame) -> DataFrame:
    """Row accounting given the loaded batch and its deduplicated rows
    (null tokens already null)."""

    def weights(*pairs):
        return F.explode(F.array(*[
            F.struct(F.lit(o) if isinstance(o, str) else o, F.lit(w).cast("long"))
            .cast("struct<outcome:string,rows:bigint>") for o, w in pairs]))

    loaded = batch.select(weights(("loaded", 1), ("duplicate", 1)).alias("r"))
    tagged = tag_outcomes(deduped).select(
        weights(("duplicate", -1), (F.col("outcome"), 1)).alias("r"))
    zeros = batch.sparkSession.createDataFrame(
        [(o, 0) for o in OUTCOMES], "outcome string, rows bigint").select(
        F.struct("outcome", "rows").alias("r"))
    return (loaded.unionByName(tagged).unionByName(zeros)
            .groupBy(F.col("r.outcome").alias("outcome"))
            .agg(F.sum("r.rows").cast("long").alias("rows")))


def rounded_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole to two decimals, halves to even.

    Decimal division keeps ties such as 14.375 exact.
    """
    exact = (part * 100).cast("decimal(20,0)") / whole.cast("decimal(20,0)")
    return F.bround(exact, 2).cast("double")


def rounded_pct_sql(part: str, whole: str) -> str:
    """The same in SQL, from whole hundredths and what is left over."""
    cut, rest = f"(10000 * {part} // {whole})", f"(10000 * {part} % {whole})"
    return (f"(({cut} + case when 2 * {rest} > {whole} or (2 * {rest} = {whole} and {cut} % 2 = 1) "
            "then 1 else 0 end) / 100)")


def app_rating_health(clean: DataFrame) -> DataFrame:
    """Per app: reviews, mean rating, share of ratings <= 2, first/last time."""
    return (clean.where(F.col("app_id").isNotNull()).groupBy("app_id").agg(
        F.count("reviewId").alias("num_reviews"),
        F.avg("score").alias("avg_rating"),
        rounded_pct(F.count_if(F.col("score") <= 2), F.count(F.lit(1))).alias("pct_low_rating"),
        F.min("at").alias("first_review"),
        F.max("at").alias("last_review"),
    ))


def overall_daily_metrics(clean: DataFrame) -> DataFrame:
    """Per calendar date of the naive review time, across all apps."""
    return (clean.withColumn("date", F.to_date("at")).where(F.col("date").isNotNull())
            .groupBy("date").agg(F.count("reviewId").alias("daily_reviews"),
                                 F.avg("score").alias("daily_avg_rating")))


CLEAN_COLUMNS = ["batch_id", "line_no"] + REVIEW_FIELDS


def clean_batch_output(clean: DataFrame) -> DataFrame:
    return clean.select(*CLEAN_COLUMNS)


# Expected-result SQL (DuckDB, over tables registered as views under their names).
_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in
                        ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                         "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
                         "nan", "null"])
_DEC_SQL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _nulled(c: str) -> str:
    return f"case when {c} in ({_TOKENS_SQL}) then null else {c} end"


def _trimmed(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _number(c: str) -> str:
    t = _trimmed(c)
    return f"case when regexp_full_match({t}, '{_DEC_SQL}') then try_cast({t} as double) end"


def _batch_time(c: str) -> str:
    t = _trimmed(c)
    return f"""coalesce(
      case when regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
           then try_strptime({t}, '%Y-%m-%d %H:%M:%S') end,
      case when regexp_full_match({t}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}')
           then try_strptime({t}, '%Y/%m/%d %H:%M') end,
      case when regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}T[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
           then try_strptime({t}, '%Y-%m-%dT%H:%M:%S') end)"""


def _tokens_nulled_sql(table: str, renames: dict | None = None) -> str:
    renames = renames or {}
    cols = ", ".join(f'{_nulled(chr(34) + src + chr(34))} as "{dst}"' for src, dst in
                     [(renames.get(c, c), c) for c in REVIEW_FIELDS])
    return f"select batch_id, line_no, {cols} from {table}"


def _cleaned_sql(source: str) -> str:
    return f"""
select batch_id, line_no, app_id, app_name, reviewId, userName, score_num as score,
       coalesce(content, '') as content,
       coalesce(trunc({_number('thumbsUpCount')})::bigint, 0) as thumbsUpCount, at_ts as at
from (select *, {_number('score')} as score_num, {_batch_time('"at"')} as at_ts from ({source}) s) x
where score_num between 1 and 5 and at_ts is not null
"""


_DEDUP_SQL = f"""
select * from ({_tokens_nulled_sql('review_batch_rows')}) t
qualify row_number() over (partition by reviewId order by batch_id, line_no) = 1
"""

CLEAN_REVIEWS_SQL = _cleaned_sql(_tokens_nulled_sql("review_batch_rows"))
NEW_BATCH_CLEANING_SQL = _cleaned_sql(_DEDUP_SQL)
SCHEMA_DRIFT_CLEANING_SQL = _cleaned_sql(_tokens_nulled_sql(
    "review_drift_rows", {v: k for k, v in DRIFT_MAPPING.items()}))

FILTER_VALID_SCORE_SQL = f"""
select batch_id, line_no, s as score from
  (select batch_id, line_no, {_number(_nulled('score'))} as s from review_batch_rows) x
where s between 1 and 5
"""

FILTER_VALID_TIMESTAMP_SQL = f"""
select batch_id, line_no, t as "at" from
  (select batch_id, line_no, {_batch_time('"at"')} as t from review_batch_rows) x
where t is not null
"""

PARSE_REVIEW_TIMES_SQL = f"""
select batch_id, line_no, "at", {_batch_time('"at"')} as at_parsed from review_batch_rows
"""

FILL_REVIEW_DEFAULTS_SQL = f"""
select batch_id, line_no, coalesce({_nulled('content')}, '') as content,
       coalesce(trunc({_number(_nulled('thumbsUpCount'))})::bigint, 0) as thumbsUpCount
from review_batch_rows
"""

COERCE_NUMERIC_SQL = f"""
select batch_id, line_no, {_number(_nulled('score'))} as score_num,
       {_number(_nulled('thumbsUpCount'))} as thumbs_num
from review_batch_rows
"""

REMAP_SCHEMA_DRIFT_SQL = """
select batch_id, line_no, appId as app_id, appTitle as app_name, review_id as reviewId,
       username as userName, rating as score, review_text as content, likes as thumbsUpCount,
       review_time as "at"
from review_drift_rows
"""

DEDUP_KEEP_FIRST_SQL = f"""
select * from review_batch_rows
qualify row_number() over (partition by {_nulled('reviewId')} order by batch_id, line_no) = 1
"""

ORPHAN_APP_IDS_SQL = f"""
select distinct app_id from ({_DEDUP_SQL}) d
where app_id is null or app_id not in (
  select appId from app_listings where appId is not null
  qualify fetched_at = max(fetched_at) over (partition by appId))
"""

ROW_ACCOUNTING_SQL = f"""
with d as (select *, {_number('score')} as s, {_batch_time('"at"')} as t from ({_DEDUP_SQL}) x),
counts as (
  select 'loaded' as outcome, (select count(*) from review_batch_rows) as rows
  union all select 'duplicate', (select count(*) from review_batch_rows) - (select count(*) from d)
  union all select 'invalid_score', count(*) filter (where s is null or s < 1 or s > 5) from d
  union all select 'invalid_time', count(*) filter (where s between 1 and 5 and t is null) from d
  union all select 'kept', count(*) filter (where s between 1 and 5 and t is not null) from d)
select outcome, rows::bigint as rows from counts
"""

APP_RATING_HEALTH_SQL = f"""
select app_id, count(reviewId) as num_reviews, avg(score) as avg_rating,
       {rounded_pct_sql("count(*) filter (where score <= 2)", "count(*)")} as pct_low_rating,
       min("at") as first_review, max("at") as last_review
from ({NEW_BATCH_CLEANING_SQL}) c where app_id is not null group by app_id
"""

OVERALL_DAILY_METRICS_SQL = f"""
select cast("at" as date) as date, count(reviewId) as daily_reviews, avg(score) as daily_avg_rating
from ({NEW_BATCH_CLEANING_SQL}) c group by 1
"""
