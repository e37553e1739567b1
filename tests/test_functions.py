"""Column functions on small hand-made rows, odd values included."""

import datetime

from pyspark.sql import functions as F

from ratewise.functions import keys, sentiment, text, times


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_installs(spark):
    vals = ["10,000+", "4.1M", "2.5k", "3B", "over 5 000", "-5", "Varies", None, " 1M+ ", "5000000"]
    assert _one(spark, vals, text.normalize_installs) == [
        10000, 4099999, 2500, 3000000000, 5000, 5, None, None, 1000000, 5000000]


def test_installs_or_zero(spark):
    vals = ["10,000+", "12.9", "1M+", "2.5K", "Varies", None, " 7 ", "5000000"]
    assert _one(spark, vals, text.installs_or_zero) == [10000, 12, 0, 0, 0, 0, 7, 5000000]


def test_price_or_zero(spark):
    vals = ["$4.99", "Free", "$1,299", None, "0", "2.99", " 3 "]
    assert _one(spark, vals, text.price_or_zero) == [4.99, 0.0, 0.0, 0.0, 0.0, 2.99, 3.0]


def test_strict_decimal_rejects_units_and_nan(spark):
    vals = [" 4 ", "3.0", "4.5", "five", "NaN", "5 stars", "1,204", "-3", "1e1", ".5", "inf"]
    assert _one(spark, vals, text.strict_decimal) == [
        4.0, 3.0, 4.5, None, None, None, None, -3.0, 10.0, 0.5, None]


def test_null_tokens(spark):
    vals = ["", "NULL", "N/A", "nan", "#N/A", "ok", " NULL", None]
    assert _one(spark, vals, text.null_tokens_to_null) == [None] * 5 + ["ok", " NULL", None]


def test_batch_time_layouts(spark):
    vals = ["2025-02-05 08:00:00", "2025/02/05 08:00", "2025-02-05T08:00:00", "2025-2-5 8:0:0",
            "  2025-02-05 08:00:00 ", "2025-02-05", "2025-02-05 08:00:00.123",
            "2025-02-05T08:00:00+00:00", "2025-02-30 08:00:00", "not_a_date", None]
    d = datetime.datetime(2025, 2, 5, 8, 0)
    assert _one(spark, vals, times.parse_batch_time) == [d, d, d, d, d] + [None] * 6


def test_iso_utc_applies_offsets(spark):
    vals = ["2025-02-05T08:00:00", "2025-02-05T08:00:00+02:00", "2025-02-05T08:00:00.250000",
            "garbage", None]
    got = _one(spark, vals, times.parse_iso_utc)
    assert got[0] == datetime.datetime(2025, 2, 5, 8, 0)
    assert got[1] == datetime.datetime(2025, 2, 5, 6, 0)
    assert got[2] == datetime.datetime(2025, 2, 5, 8, 0, 0, 250000)
    assert got[3] is None and got[4] is None


def test_calendar_sunday_is_zero(spark):
    df = spark.createDataFrame([(datetime.date(2025, 2, 2),), (datetime.date(2025, 2, 5),)], "d date")
    got = df.select(*times.calendar_columns(F.col("d"))).collect()
    assert got[0]["date_key"] == 20250202 and got[0]["day_of_week"] == 0 and got[0]["is_weekend"]
    assert got[1]["day_of_week"] == 3 and not got[1]["is_weekend"] and got[1]["quarter"] == 1


def test_md5_keys(spark):
    got = _one(spark, ["abc", None], keys.md5_key)
    assert got == ["900150983cd24fb0d6963f7d28e17f72", None]


def test_sentiment_and_contradiction(spark):
    rows = [("Goodnotes import works", 1), ("NOT BAD", 5), ("unsynced notes", 4),
            ("  ", 1), (None, 1), ("great but slow", 1), ("Love it, perfect", 2),
            ("crash and bug", None)]
    df = spark.createDataFrame(rows, "content string, score int")
    s = sentiment.sentiment("content")
    got = df.select(s.alias("s"), sentiment.contradiction(s, F.col("score")).alias("c")).collect()
    assert [r["s"] for r in got] == ["positive", "negative", "negative", "neutral", "neutral",
                                     "neutral", "positive", "negative"]
    assert [r["c"] for r in got] == [True, True, True, False, False, False, True, False]


def test_iso_times_are_read_with_and_without_white_space(spark):
    vals = ["2024-01-02T03:04:05", "\u2003 2024-01-02T03:04:05\u2028", "2024-01-02T03:04:05\n", " ", None]
    want = [datetime.datetime(2024, 1, 2, 3, 4, 5)] * 3 + [None, None]
    assert _one(spark, vals, times.parse_iso_utc) == want
    assert _one(spark, vals[:3] + [None], times.strict_iso_utc) == want[:4]


def test_strict_times_are_parsed_once(spark):
    # What stands twice in an expression may run twice for every row.
    lenient, strict = (str(read("at")).count("regexp_replace") for read in (times.parse_iso_utc, times.strict_iso_utc))
    assert lenient == strict > 0


def test_iso_text_fraction_only_when_nonzero(spark):
    df = spark.createDataFrame([(datetime.datetime(2025, 1, 2, 3, 4, 5),),
                                (datetime.datetime(2025, 1, 2, 3, 4, 5, 120000),)], "t timestamp")
    got = [r[0] for r in df.select(times.iso_text(F.col("t"))).collect()]
    assert got == ["2025-01-02T03:04:05", "2025-01-02T03:04:05.120000"]
