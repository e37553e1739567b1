"""The day on which an app's rating changed most lastingly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.times import parse_iso_utc

_WHOLE = "decimal(38,0)"


def _digits(part: Column, whole: Column, groups: int = 2) -> list[Column]:
    """part / whole as its whole number and ``groups`` of 17 decimal digits each, cut and not rounded."""
    digits = []
    for i in range(groups + 1):
        rest = (part % whole).cast(_WHOLE)
        digits.append(((part - rest) / whole).cast(_WHOLE))
        part = (rest * F.lit(10 ** 17).cast(_WHOLE)).cast(_WHOLE)
    return digits


def rating_break_dates(records: DataFrame) -> DataFrame:
    """Per app: the day that best splits its scores into two levels, with both sides' volume and mean.

    The best split leaves the smallest squared differences from the means of the sides, which is
    where n1 * n2 * (mean1 - mean2)^2 is greatest.  That is compared in whole numbers, exact up to
    hundreds of millions of reviews an app; ties go to the earliest day.  Reviews are summed up by day
    first, so that an app's running totals pass over days only.
    """
    days = (records.where(F.col("app_id").isNotNull() & F.col("score").isNotNull())
            .groupBy("app_id", F.to_date(parse_iso_utc("at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("s")).where("day is not null"))
    app = Window.partitionBy("app_id")
    by_day = app.orderBy("day")
    splits = (days.select("app_id", "day", (F.sum("n").over(by_day) - F.col("n")).alias("n1"),
                          (F.sum("s").over(by_day) - F.col("s")).alias("s1"),
                          F.sum("n").over(app).alias("all_n"), F.sum("s").over(app).alias("all_s"))
              .where("n1 > 0")
              .withColumn("n2", F.col("all_n") - F.col("n1")).withColumn("s2", F.col("all_s") - F.col("s1")))
    whole = lambda c: F.col(c).cast(_WHOLE)
    product = lambda a, b: (a * b).cast(_WHOLE)
    gap = (product(whole("s1"), whole("n2")) - product(whole("s2"), whole("n1"))).cast(_WHOLE)
    splits = (splits.withColumn("gap", product(gap, gap)).withColumn("size", product(whole("n1"), whole("n2")))
              .withColumn("rank", F.struct(*_digits(F.col("gap"), F.col("size")), -F.unix_date("day"))))
    best = splits.groupBy("app_id").agg(F.max_by(F.struct("day", "n1", "s1", "n2", "s2"), "rank").alias("b"))
    return best.select("app_id", F.col("b.day").alias("break_date"),
                       F.col("b.n1").alias("reviews_before"), (F.col("b.s1") / F.col("b.n1")).alias("avg_before"),
                       F.col("b.n2").alias("reviews_after"), (F.col("b.s2") / F.col("b.n2")).alias("avg_after"))
