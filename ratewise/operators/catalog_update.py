"""Updated app metadata: dedup, duplicate report, cleaning, join check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.text import installs_or_zero, price_or_zero, strict_decimal, truncate_to_long
from ratewise.operators.cleaning import keep_first

CATALOG_FILE_ORDER = ["file_name", "line_no"]


def duplicate_report(parsed: DataFrame, key: str = "appId") -> DataFrame:
    """Every row whose key (null equal to null) occurs in two or more rows."""
    repeated = (parsed.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1))
    return (parsed.join(repeated, parsed[key].eqNullSafe(repeated["_k"]), "left_semi")
            .select("file_name", "line_no", key, "title", "developer"))


def keep_first_app(parsed: DataFrame) -> DataFrame:
    """First parsed row per appId in file order; null ids form one key."""
    return keep_first(parsed, F.col("appId"), CATALOG_FILE_ORDER)


def apps_missing_score(deduped: DataFrame) -> DataFrame:
    return deduped.where(F.col("score").isNull()).select("file_name", "line_no", "appId")


def clean_apps(parsed: DataFrame) -> DataFrame:
    """installs and price to numbers with zero defaults, score to a number or
    null, ratings to a truncated count with 0 default."""
    typed = {
        "score": strict_decimal("score").alias("score"),
        "ratings": F.coalesce(truncate_to_long(strict_decimal("ratings")), F.lit(0).cast("long"))
        .alias("ratings"),
        "installs": installs_or_zero("installs").alias("installs"),
        "price": price_or_zero("price").alias("price"),
    }
    return parsed.select(*[typed.get(c, F.col(c)) for c in parsed.columns])


def price_or_zero_table(parsed: DataFrame) -> DataFrame:
    return parsed.select("file_name", "line_no", "price", price_or_zero("price").alias("price_num"))


def catalog_join_check(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join reviews to the catalog (null matches null); one row with the
    joined row count and the distinct review app ids left without a title,
    ascending, a null id last.

    Reviews are counted per app before the join, so a very popular app is one row in it."""
    right = catalog.select(F.col("appId").alias("_appId"), F.col("title").alias("_title"))
    counted = reviews.groupBy("app_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = counted.join(
        right, F.col("app_id").eqNullSafe(F.col("_appId")), "left")
    missing = F.col("_title").isNull()
    agg = joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("joined_rows"),
        F.array_sort(F.collect_set(F.when(missing, F.col("app_id")))).alias("_ids"),
        F.max(F.when(missing & F.col("app_id").isNull(), F.lit(1))).alias("_null"),
    )
    return agg.select(
        F.col("joined_rows").cast("long").alias("joined_rows"),
        F.when(F.col("_null") == 1,
               F.concat(F.col("_ids"), F.array(F.lit(None).cast("string"))))
        .otherwise(F.col("_ids")).alias("unmatched_app_ids"))
