"""Checks of delivered review batches before they are cleaned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.text import NULL_TOKENS, strict_decimal
from ratewise.functions.times import parse_batch_time
from ratewise.operators.cleaning import (
    DRIFT_MAPPING, REVIEW_FIELDS, _batch_time, _nulled, _number, score_number, valid_score)


def _missing(column: str) -> Column:
    return F.col(column).isNull() | F.col(column).isin(NULL_TOKENS)


def _unusable(column: str) -> Column:
    """Whether cleaning can't use a value that is there."""
    usable = {"score": valid_score(score_number("score")),
              "thumbsUpCount": strict_decimal("thumbsUpCount").isNotNull(),
              "at": parse_batch_time("at").isNotNull()}
    return ~_missing(column) & ~usable[column] if column in usable else F.lit(False)


def delivery_report(deliveries: DataFrame) -> DataFrame:
    """Per delivery, batch and review column: rows, missing, different and unusable values."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _missing(c).alias("missing"), _unusable(c).alias("unusable"),
                 # 128 bits stand for the text, so that long reviews needn't be shuffled.
                 F.when(~_missing(c), F.md5(c)).alias("value")) for c in REVIEW_FIELDS]))
    return (deliveries.select("delivery", "batch_id", cells.alias("cell"))
            .groupBy("delivery", "batch_id", F.col("cell.column_name").alias("column_name"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if("cell.missing").alias("missing"),
                 F.count_distinct("cell.value").alias("distinct_values"),
                 F.count_if("cell.unusable").alias("unusable")))


def quarantine(deliveries: DataFrame) -> DataFrame:
    """The rows that cleaning would drop, as delivered, with every ``reasons`` that applies."""
    reasons = F.array_compact(F.array(*[
        F.when(test(c), F.lit(f"{word} {c}")) for c in ("score", "at")
        for word, test in (("missing", _missing), ("unusable", _unusable))]))
    return deliveries.withColumn("reasons", reasons).where(F.size("reasons") > 0)


# Expected-result SQL (DuckDB, over tables registered as views under their names).
_UNUSABLE_SQL = {"score": f"coalesce({_number('v')} between 1 and 5, false)", "thumbsUpCount": f"{_number('v')} is not null",
                 "at": f"{_batch_time('v')} is not null"}
_NAMES = {v: k for k, v in DRIFT_MAPPING.items()}
DELIVERY_REPORT_SQL = " union all ".join(f"""
select '{delivery}' as delivery, batch_id, '{c}' as column_name, count(*) as rows, count(*) - count(v) as missing,
       count(distinct v) as distinct_values,
       count(*) filter (v is not null and not {_UNUSABLE_SQL.get(c, 'true')}) as unusable
from (select batch_id, {_nulled(f'"{_NAMES[c] if delivery == "drift" else c}"')} as v from review_{delivery}_rows) t
group by batch_id""" for delivery in ("batch", "drift") for c in REVIEW_FIELDS)
