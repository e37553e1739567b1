"""Review versions and listing changes over landing and fetch times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REVIEW_COLUMNS = ["reviewId", "app_id", "app_name", "userName", "content", "score",
                  "thumbsUpCount", "reviewCreatedVersion", "at", "landed_at", "seq"]

TRACKED_LISTING_FIELDS = ["title", "developer", "genre", "genreId", "price", "free"]


def latest_review_versions(records: DataFrame) -> DataFrame:
    """Latest landed version of each non-null review id (landed_at, then seq).

    ``max`` of a struct led by (landed_at, seq) reduces on the map side.
    """
    rest = [c for c in REVIEW_COLUMNS if c not in ("landed_at", "seq")]
    packed = F.struct("landed_at", "seq", *rest)
    return (records.where(F.col("reviewId").isNotNull())
            .groupBy("reviewId").agg(F.max(packed).alias("_v"))
            .select(*[F.col("_v").getField(c).alias(c) for c in REVIEW_COLUMNS]))


def review_edit_history(records: DataFrame) -> DataFrame:
    """One row per (review id, seq) with version number and validity interval."""
    versions = (records.where(F.col("reviewId").isNotNull())
                .select("reviewId", "seq", "score", "content", "at", "landed_at")
                .dropDuplicates(["reviewId", "seq"]))
    w = Window.partitionBy("reviewId").orderBy("landed_at", "seq")
    nxt = F.lead("landed_at").over(w)
    return versions.select(
        "reviewId", "seq", F.row_number().over(w).cast("int").alias("version_no"),
        "score", "content", "at",
        F.col("landed_at").alias("valid_from"),
        nxt.alias("valid_to"),
        F.lead("seq").over(w).isNull().alias("is_current"))


def listing_change_log(listings: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Field-level changes between consecutive fetches of each app.

    Null against a value is a change, null against null is not.  Values are
    rendered as text (doubles in their shortest round-trip form).
    """
    fields = fields or TRACKED_LISTING_FIELDS
    records = (listings.where(F.col("appId").isNotNull())
               .select("appId", "fetched_at", *fields).dropDuplicates())
    w = Window.partitionBy("appId").orderBy("fetched_at")
    with_prev = records.select(
        "appId", F.lag("fetched_at").over(w).alias("prev_fetched_at"), "fetched_at",
        *[F.col(f).cast("string").alias(f"_new_{f}") for f in fields],
        *[F.lag(F.col(f).cast("string")).over(w).alias(f"_old_{f}") for f in fields])
    changes = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"_old_{f}").alias("old_value"),
                 F.col(f"_new_{f}").alias("new_value"),
                 (~F.col(f"_old_{f}").eqNullSafe(F.col(f"_new_{f}"))).alias("changed"))
        for f in fields])
    return (with_prev.where(F.col("prev_fetched_at").isNotNull())
            .select("appId", "prev_fetched_at", "fetched_at", F.explode(changes).alias("c"))
            .where(F.col("c.changed"))
            .select("appId", "prev_fetched_at", "fetched_at", F.col("c.field").alias("field"),
                    F.col("c.old_value").alias("old_value"), F.col("c.new_value").alias("new_value")))


# Expected-result SQL (DuckDB, over tables registered as views under their names).
LATEST_REVIEW_VERSIONS_SQL = """
select reviewId, app_id, app_name, userName, content, score, thumbsUpCount, reviewCreatedVersion,
       "at", landed_at, seq
from review_records where reviewId is not null
qualify row_number() over (partition by reviewId order by landed_at desc, seq desc) = 1
"""

REVIEW_EDIT_HISTORY_SQL = """
select reviewId, seq,
       cast(row_number() over w as integer) as version_no, score, content, "at",
       landed_at as valid_from, lead(landed_at) over w as valid_to,
       lead(seq) over w is null as is_current
from (select distinct on (reviewId, seq) * from review_records where reviewId is not null) r
window w as (partition by reviewId order by landed_at, seq)
"""
