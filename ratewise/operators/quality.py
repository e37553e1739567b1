"""Declared data checks of the warehouse: not null, unique, relationships.

Each check family runs as one aggregation per table: all not-null counts of a
table in a single pass, duplicate values as a grouped count, and orphan child
values as a grouped count anti-joined to the distinct parent keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Declared checks: (table, column) pairs for not-null and unique, and
# (child table, child column, parent table, parent column) relationships.
NOT_NULL_CHECKS = [
    ("staged_apps", "app_key"), ("staged_apps", "app_id"), ("staged_apps", "app_name"),
    ("staged_apps", "catalog_rating"),
    ("staged_reviews", "review_key"), ("staged_reviews", "review_id"), ("staged_reviews", "rating"),
    ("staged_reviews", "app_id"),
    ("dim_apps", "app_key"), ("dim_apps", "app_id"),
    ("dim_categories", "category_key"), ("dim_categories", "category_name"),
    ("dim_developers", "developer_key"),
    ("dim_date", "date_key"),
    ("fact_reviews", "review_id"), ("fact_reviews", "rating"), ("fact_reviews", "app_key"),
    ("fact_reviews", "date_key"),
]
UNIQUE_CHECKS = [
    ("staged_apps", "app_key"), ("staged_reviews", "review_key"), ("dim_apps", "app_key"),
    ("dim_categories", "category_key"), ("dim_developers", "developer_key"),
    ("dim_date", "date_key"), ("fact_reviews", "review_id"),
]
RELATIONSHIP_CHECKS = [
    ("staged_reviews", "app_id", "staged_apps", "app_id"),
    ("fact_reviews", "app_key", "dim_apps", "app_key"),
    ("fact_reviews", "date_key", "dim_date", "date_key"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(tables: dict[str, DataFrame], checks=None) -> DataFrame:
    """(table_name, column_name, failures): null rows per declared column."""
    checks = checks or NOT_NULL_CHECKS
    per_table: dict[str, list[str]] = {}
    for t, c in checks:
        per_table.setdefault(t, []).append(c)
    frames = []
    for t, cols in per_table.items():
        counts = tables[t].agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures"))
                          for c in cols])
        frames.append(counts.select(F.lit(t).alias("table_name"), F.explode(pairs).alias("p"))
                      .select("table_name", "p.column_name", "p.failures"))
    return _union(frames)


def check_unique(tables: dict[str, DataFrame], checks=None) -> DataFrame:
    """(table_name, column_name, value, occurrences) of repeated values."""
    checks = checks or UNIQUE_CHECKS
    frames = []
    for t, c in checks:
        frames.append(tables[t].where(F.col(c).isNotNull()).groupBy(c)
                      .agg(F.count(F.lit(1)).alias("occurrences"))
                      .where(F.col("occurrences") > 1)
                      .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                              F.col(c).cast("string").alias("value"), "occurrences"))
    return _union(frames)


def check_relationships(tables: dict[str, DataFrame], checks=None) -> DataFrame:
    """(table_name, column_name, value, child_rows) of orphan child values."""
    checks = checks or RELATIONSHIP_CHECKS
    frames = []
    for ct, cc, pt, pc in checks:
        children = (tables[ct].where(F.col(cc).isNotNull()).groupBy(F.col(cc).alias("_v"))
                    .agg(F.count(F.lit(1)).alias("child_rows")))
        parents = tables[pt].select(F.col(pc).alias("_v")).where(F.col("_v").isNotNull()).distinct()
        frames.append(children.join(parents, "_v", "left_anti").select(
            F.lit(ct).alias("table_name"), F.lit(cc).alias("column_name"),
            F.col("_v").cast("string").alias("value"), "child_rows"))
    return _union(frames)


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """All declared checks with failure counts and pass flags (28 rows)."""
    nn = check_not_null(tables).select("table_name", "column_name",
                                       F.lit("not_null").alias("check_name"), "failures")
    uq = check_unique(tables).groupBy("table_name", "column_name", F.lit("unique").alias("check_name")).agg(
        F.count(F.lit(1)).alias("failures"))
    rel = check_relationships(tables).groupBy(
        "table_name", "column_name", F.lit("relationships").alias("check_name")).agg(
        F.sum("child_rows").alias("failures"))
    spark = next(iter(tables.values())).sparkSession
    declared = spark.createDataFrame(
        [(t, c, "unique") for t, c in UNIQUE_CHECKS]
        + [(t, c, "relationships") for t, c, _, _ in RELATIONSHIP_CHECKS],
        "table_name string, column_name string, check_name string")
    counted = declared.join(uq.unionByName(rel), ["table_name", "column_name", "check_name"], "left").select(
        "table_name", "column_name", "check_name",
        F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"))
    return (nn.unionByName(counted)
            .withColumn("failures", F.col("failures").cast("long"))
            .withColumn("passed", F.col("failures") == 0))
