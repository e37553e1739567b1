"""One current review table out of several deliveries of the same reviews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.times import parse_iso_utc

COLUMNS = {"reviewId": "string", "app_id": "string", "userName": "string", "score": "double",
           "content": "string", "thumbsUpCount": "bigint", "at": "timestamp"}

#: Where rows come from, the most trusted source last, and what orders the rows of a source.
#: Later rows win, but of one page the first element does.
SOURCE_ORDER = {
    "landed": {"landed_at": "timestamp", "seq": "bigint"},
    "pages": {"fetch_run": "string", "page_app": "string", "page_no": "int", "from_end": "int"},
    "drift": {"batch_id": "string", "line_no": "int"},
    "batch": {"batch_id": "string", "line_no": "int"},
}


def consolidate_reviews(landed: DataFrame, pages: DataFrame, batch: DataFrame, drift: DataFrame) -> DataFrame:
    """The current row of each review id found in any source, with its ``source``.

    ``landed`` and ``pages`` (elements with their ``position`` in the page) hold times as text,
    ``batch`` and ``drift`` are cleaned.  The latest review time wins, a missing one
    loses; ties go to the more trusted source, then to the later row in it (see ``SOURCE_ORDER``).
    It is the maximum of one struct per row, so tasks reduce their own rows first, repeated
    deliveries change nothing, and all columns come from one row.
    """
    sources = {
        "landed": landed.withColumn("at", parse_iso_utc("at")),
        "pages": pages.withColumn("at", parse_iso_utc("at")).withColumn("page_app", F.col("app_id"))
                      .withColumn("from_end", -F.col("position")),
        "drift": drift, "batch": batch}
    order = {c: t for columns in SOURCE_ORDER.values() for c, t in columns.items()}

    def packed(name: str, trust: int) -> DataFrame:
        own = SOURCE_ORDER[name]
        place = [(F.col(c) if c in own else F.lit(None)).cast(t).alias(f"by_{c}") for c, t in order.items()]
        values = [F.col(c).cast(t).alias(c) for c, t in COLUMNS.items() if c != "at"]
        return sources[name].where(F.col("reviewId").isNotNull()).select("reviewId", F.struct(
            F.col("at").cast("timestamp").alias("at"), F.lit(trust).alias("trust"), *place, *values,
            F.lit(name).alias("source")).alias("row"))

    rows = reduce(DataFrame.unionByName, [packed(name, i) for i, name in enumerate(SOURCE_ORDER)])
    return (rows.groupBy("reviewId").agg(F.max("row").alias("row"))
            .select(*[F.col(f"row.{c}").alias(c) for c in [*COLUMNS, "source"]]))
