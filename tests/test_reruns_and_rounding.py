"""Positions over many rows, exact percentages, and histories that may run again."""

import datetime
import os
import time

from pyspark.sql import functions as F

from ratewise.operators.cleaning import rounded_pct
from ratewise.operators.ordering import with_positions


def test_positions_have_no_gaps_with_many_rows(spark):
    rows = 400_000
    many = spark.range(rows).select(F.col("id").cast("string").alias("app"), F.xxhash64("id").alias("score"))
    got = with_positions(many, [F.desc("score")]).agg(
        F.count_distinct("position"), F.min("position"), F.max("position"), F.max("app")).first()
    assert got[:3] == (rows, 1, rows)


def test_percentages_round_ties_to_even(spark):
    shares = spark.createDataFrame([(1, 32), (3, 32), (23, 160), (1, 3), (0, 7)], "part long, whole long")
    got = [r[0] for r in shares.select(rounded_pct(F.col("part"), F.col("whole"))).collect()]
    assert got == [3.12, 9.38, 14.38, 33.33, 0.0]
