"""Distributed ordering helpers: positions without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import work_root


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1, 2, 3, ... in ``order`` without moving them to one task.

    Rows are range-partitioned on the sort keys, numbered inside each range,
    and shifted by the row count of all earlier ranges.  The table of range
    sizes has one row per partition, so broadcasting it is bounded by the
    partition count, not by the data.  The ranges are checkpointed: numbers and
    sizes have to come from the same division of the rows.
    """
    work_root(df.sparkSession)
    ranged = (df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
              .checkpoint())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_offset")
    )
