"""Reports and hand-overs on small made-up rows, against plain versions of them."""

import itertools
import random
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from statistics import median

import pytest
from pyspark.sql import functions as F

from ratewise.functions.text import NULL_TOKENS
from ratewise.operators import similar_apps as competitors
from ratewise.operators import (
    app_reports, catalog_update, quality, rating_breaks, review_reports, warehouse)
from ratewise.operators.catalog import current_catalog
from ratewise.operators.consolidation import consolidate_reviews
from ratewise.plans import cleaning_jobs, report_jobs
from ratewise.sources import export
from ratewise.sources.catalog_csv import CATALOG_UPDATE_HEADER, parse_csv_lines
from ratewise.sources.store import TableStore
from ratewise.sources.tables import read_table

START = datetime(2025, 3, 1, 12)


def times(df, *columns):
    """Times as text, whatever zone this machine is in."""
    return df.withColumns({c: F.date_format(c, "yyyy-MM-dd HH:mm:ss") for c in columns})


def made(spark, like, rows):
    """Rows given as dicts, with the columns and types of ``like``; the rest is null."""
    names = sorted({c for r in rows for c in r})
    text = spark.createDataFrame([tuple(None if r.get(c) is None else str(r[c]) for c in names) for r in rows],
                                 ", ".join(f"`{c}` string" for c in names))
    return text.select(*[(F.col(f.name) if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in like.schema])


def test_reviews_meet_the_version_valid_at_their_time(spark):
    # App "a" has three versions and nearly all reviews, "b" one version and no review.
    hours = [0, 10, 20]
    versions = spark.createDataFrame(
        [("a", str(START + timedelta(hours=h)), str(START + timedelta(hours=h + 10)) if h < 20 else None, f"v{h}")
         for h in hours] + [("b", str(START), None, "only")], "app_id string, f string, t string, app_name string")
    versions = versions.select(
        "app_id", "app_name", F.col("f").cast("timestamp").alias("valid_from"), F.col("t").cast("timestamp").alias("valid_to"),
        *[F.lit(None).cast(t).alias(c) for c, t in {"developer_name": "string", "category_name": "string",
                                                    "price": "decimal(18,3)"}.items()])
    rng = random.Random(1)
    rows = [("a", h, rng.choice([1, 2, 5, None])) for h in range(-2, 30) for _ in range(40)]
    rows += [("a", None, 5), ("gone", 5, 5), (None, 5, 5)]
    reviews = spark.createDataFrame(
        [(a, None if h is None else str(START + timedelta(hours=h)), r, "same", 1) for a, h, r in rows],
        "app_id string, at string, rating int, review_key string, seq long").withColumn("review_at", F.col("at").cast("timestamp"))
    expected, before = {}, None
    for h in hours:
        stars = [r for a, at, r in rows if a == "a" and at is not None and at >= h and (h == 20 or at < h + 10)]
        rated = [r for r in stars if r is not None]
        mean = sum(rated) / len(rated)
        expected[f"v{h}"] = len(stars), mean, None if before is None else mean - before
        before = mean
    got = {r["app_name"]: (r["reviews"], r["avg_rating"], r["rating_change"])
           for r in app_reports.app_change_impact(versions, reviews).collect()}
    assert got.pop("only") == (0, None, None) and got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(v) for k, v in expected.items() if k != "v0") and got["v0"][:2] == expected["v0"][:2]


def test_every_version_has_its_row(spark, data_dir):
    got = report_jobs.app_change_impact(spark, f"{data_dir}/sf0.001")
    assert got.columns == ["app_id", "valid_from", "valid_to", "app_name", "developer_name", "category_name",
                           "price", "reviews", "avg_rating", "rating_change"]
    rows = got.collect()
    assert len({(r["app_id"], r["valid_from"]) for r in rows}) == len(rows) and sum(r["reviews"] for r in rows) > 0


def test_grand_total_is_there_without_reviews(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    apps = warehouse.stage_apps(read_table(spark, folder, "app_listings"))
    reviews = warehouse.stage_reviews(read_table(spark, folder, "review_records").where("app_id = 'no such app'"))
    got = app_reports.review_cube(apps, reviews).collect()
    assert [tuple(r) for r in got] == [(False, False, False, None, None, None, 0, None, 0)]


def test_medians_equal_plain_ones(spark):
    rng, hour = random.Random(2), 3_600_000_000
    groups = {"odd": [5, -7 * hour, 3], "even": [1, 2], "wide": [-3 * hour, 9 * hour], "one": [-1],
              "hot": [rng.randrange(-4 * hour, 4 * hour) for _ in range(3000)] + [77] * 2001,
              "border": [hour - 1, hour, hour, hour + 1]}
    rows = [(g, v) for g, values in groups.items() for v in values]
    got = review_reports.exact_medians(spark.createDataFrame(rows, "app string, v long"), "app", "v").collect()
    assert {r["app"]: r["median"] for r in got} == {g: median(v) for g, v in groups.items()}


def test_words_hold_combining_marks_and_count_once_a_row(spark, data_dir):
    like = read_table(spark, f"{data_dir}/sf0.001", "review_records")
    rows = [("a", 1, "Can't OPEN open caf\u00e9, cafe\u0301 2x"), ("a", 2, None), ("a", 5, "can open"), ("b", 1, "only low"),
            ("c", 5, "only high"), (None, 1, "nobody"), ("a", None, "open")]
    got = review_reports.low_rating_words(made(spark, like, [
        {"app_id": a, "score": s, "content": c} for a, s, c in rows])).collect()
    assert {tuple(r) for r in got} == {
        ("a", "can", 1, 1, .5, 1.0), ("a", "t", 1, 0, .5, 0.0), ("a", "open", 1, 1, .5, 1.0), ("a", "caf\u00e9", 1, 0, .5, 0.0),
        ("a", "cafe\u0301", 1, 0, .5, 0.0), ("a", "x", 1, 0, .5, 0.0), ("b", "only", 1, 0, 1.0, None), ("b", "low", 1, 0, 1.0, None)}


def test_breaks_equal_exact_fractions(spark, data_dir):
    rng = random.Random(3)
    like = read_table(spark, f"{data_dir}/sf0.001", "review_records")
    rows = [(f"app{rng.randrange(40)}", rng.randrange(9), rng.choice([1, 2, 4, 5])) for _ in range(300)]
    # Both days after the first split "tie" equally well; "flat" never changes; "once" has one day.
    rows += [("tie", 0, 1), ("tie", 1, 3), ("tie", 2, 5), ("flat", 3, 4), ("flat", 4, 4), ("once", 1, 5), (None, 1, 5)]
    expected = {}
    for app in {a for a, _, _ in rows} - {None, "once"}:
        own = [(d, s) for a, d, s in rows if a == app]

        def spread(scores):
            return sum((s - Fraction(sum(scores), len(scores))) ** 2 for s in scores)

        sides = {day: ([s for d, s in own if d < day], [s for d, s in own if d >= day]) for day in {d for d, _ in own}}
        best = min((spread(a) + spread(b), day) for day, (a, b) in sides.items() if a)[1] if len(sides) > 1 else None
        if best is not None:
            expected[app] = best, len(sides[best][0]), len(sides[best][1])
    got = rating_breaks.rating_break_dates(made(spark, like, [
        {"app_id": a, "score": s, "at": f"2025-03-0{d + 1}T10:00:00"} for a, d, s in rows])).collect()
    assert {r["app_id"]: (r["break_date"].day - 1, r["reviews_before"], r["reviews_after"]) for r in got} == expected


def test_quarantine_holds_what_cleaning_drops(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    report_jobs.delivery_check_job(spark, folder, scratch)
    held = spark.read.parquet(f"{scratch}/quarantine").where("delivery = 'batch'")
    rows = read_table(spark, folder, "review_batch_rows")
    assert 0 < held.count() == rows.count() - cleaning_jobs.clean_reviews(spark, folder).count()
    assert held.select(rows.columns).exceptAll(rows).count() == 0


def test_planted_faults_are_counted_in_every_check(spark):
    columns = {}
    for table, column in [*quality.NOT_NULL_CHECKS, *quality.UNIQUE_CHECKS, *[c[:2] for c in quality.RELATIONSHIP_CHECKS],
                          *[c[2:] for c in quality.RELATIONSHIP_CHECKS]]:
        columns.setdefault(table, []).append(column)
    child = {c[:2] for c in quality.RELATIONSHIP_CHECKS}
    # Ids 1 to 20 in every column; then a null, an id that repeats and, in child columns, two strangers.
    ids = [*range(1, 21), None, 7, 7, 8]
    tables = {t: spark.createDataFrame([tuple(99 if (t, c) in child and i in (1, 2) else v for c in names)
                                        for i, v in enumerate(ids)], ", ".join(f"{c} int" for c in names))
              for t, names in {t: sorted(set(c)) for t, c in columns.items()}.items()}
    got = {(r["table_name"], r["column_name"], r["check_name"]): r["failures"] for r in quality.quality_report(tables).collect()}
    expected = {(*c, "not_null"): 1 for c in quality.NOT_NULL_CHECKS}
    expected |= {(*c, "unique"): 2 for c in quality.UNIQUE_CHECKS}
    expected |= {(*c[:2], "relationships"): 2 for c in quality.RELATIONSHIP_CHECKS}
    assert got == expected and len(got) == 28


def _deliveries(spark, rows):
    """Rows (source, order values, time, content) as the four deliveries of one review."""
    own = {"landed": "landed_at timestamp, seq bigint", "pages": "fetch_run string, app_id string, page_no int, position int",
           "batch": "batch_id string, line_no int", "drift": "batch_id string, line_no int"}
    out = {}
    for name, order in own.items():
        n = order.count(",") + 1
        values = [[*map(str, o), t, c] for s, o, t, c in rows if s == name]
        df = spark.createDataFrame(values, ", ".join(f"c{i} string" for i in range(n + 2)))
        names = [c.split()[0] for c in order.split(", ")]
        df = df.select(*[F.col(f"c{i}").cast(c.split()[1]).alias(c.split()[0]) for i, c in enumerate(order.split(", "))],
                       F.col(f"c{n}").alias("at") if name in ("landed", "pages") else F.col(f"c{n}").cast("timestamp").alias("at"),
                       F.col(f"c{n + 1}").alias("content"))
        for c in ("app_id", "userName"):
            df = df if c in names else df.withColumn(c, F.lit(None).cast("string"))
        out[name] = df.withColumns({"reviewId": F.lit("r"), "score": F.lit(4), "thumbsUpCount": F.lit(1)})
    return out


def test_each_tie_between_deliveries_is_broken(spark):
    day = lambda d: f"2025-01-0{d} 00:00:00"
    # Made-up rows from the least to the most current one.
    rows = [("batch", ("z", 9), None, "undated"),
            ("landed", (day(1), 1), day(1), "landed"), ("landed", (day(1), 2), day(1), "higher seq"),
            ("landed", (day(2), 0), day(1), "landed later"),
            ("pages", ("run1", "a", 0, 5), day(1), "page"), ("pages", ("run1", "a", 0, 2), day(1), "earlier in its page"),
            ("pages", ("run1", "a", 1, 7), day(1), "later page"), ("pages", ("run1", "b", 0, 9), day(1), "later app"),
            ("pages", ("run2", "a", 0, 9), day(1), "later run"),
            ("drift", ("x", 5), day(1), "drift"), ("drift", ("x", 6), day(1), "later line"), ("drift", ("y", 1), day(1), "later batch"),
            ("batch", ("a", 1), day(1), "batch"), ("landed", (day(1), 1), day(3), "newest time")]
    for n in range(1, len(rows) + 1):
        sources = _deliveries(spark, rows[:n] + rows[:n][::-1])  # everything arrives twice
        got = consolidate_reviews(sources["landed"], sources["pages"], sources["batch"], sources["drift"]).collect()
        assert [(r["content"], r["source"]) for r in got] == [(rows[n - 1][3], rows[n - 1][0])]


def test_consolidated_table_has_every_review_once(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    got = report_jobs.consolidate_reviews_job(spark, folder, scratch)
    ids = [r["reviewId"] for r in got.select("reviewId").collect()]
    landed = {r[0] for r in read_table(spark, folder, "review_records").select("reviewId").distinct().collect()} - {None}
    assert len(ids) == len(set(ids)) and landed <= set(ids)
    assert {r[0] for r in got.select("source").distinct().collect()} >= {"landed", "batch", "drift"}
    assert spark.read.parquet(f"{scratch}/app_kpis").agg(F.sum("total_reviews")).first()[0] == got.where("app_id is not null").count()


def test_any_text_survives_the_csv_folder(spark, scratch):
    texts = ["plain", " outer spaces\t", "a,b", 'say "hi"', '"', '""', "back\\slash\\", '\\"', "line\nbreak", "car\rriage", "\r\n",
             "naïve 漢字 😀", "#comment", " NA ", "na", "0012", "null?", "a" * 50_000, ",", "\\", "\\n", *NULL_TOKENS, None]
    rows = [(t, u, i, str(START + timedelta(microseconds=i))) for i, (t, u) in enumerate(itertools.product(texts, ["x", None]))]
    df = spark.createDataFrame(rows, "a string, b string, n int, at string").withColumn("at", F.col("at").cast("timestamp"))
    export.write_text_csv(df, scratch)
    got = export.read_text_csv(spark, scratch, df.schema)
    assert got.schema == df.schema and spark.read.text(scratch).where("value = '\"a\",\"b\",\"n\",\"at\"'").count() > 0
    nulled = {i: (None if t in NULL_TOKENS else t, u) for t, u, i, _ in rows}
    assert {r["n"]: (r["a"], r["b"]) for r in got.collect()} == nulled
    assert got.join(df, ["n", "at"]).count() == len(rows)


def test_imported_reviews_equal_the_table(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = report_jobs.import_reviews_csv(spark, folder)
    table = report_jobs.reviews_table(read_table(spark, folder, "review_records"))
    table = table.replace({t: None for t in NULL_TOKENS}, subset=["app_id", "app_name", "reviewId", "userName", "content"])
    assert got.columns == table.columns and got.count() == table.count()
    assert got.exceptAll(table).count() == 0


def test_inferred_text_stays_text(spark, data_dir, scratch):
    like = read_table(spark, f"{data_dir}/sf0.001", "review_records")
    rows = made(spark, like, [
        {"reviewId": f"00{i}", "app_id": "1e5", "content": "2024", "userName": "true", "reviewCreatedVersion": "2.10",
         "at": "2025-02-05", "landed_at": "2025-02-06 01:02:03.000004", "seq": i} for i in range(5)])
    export.land_raw_json(rows, scratch)
    got = warehouse.stage_reviews(export.read_reviews_inferred(spark, scratch))
    expected = warehouse.stage_reviews(rows)
    assert got.columns == expected.columns
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.withColumn(
        "landed_at", F.col("landed_at").cast("timestamp")).collect()))


def test_learned_sentiment_depends_on_text_and_beats_the_usual_answer(spark, data_dir, scratch):
    got = report_jobs.learned_sentiment_job(spark, f"{data_dir}/sf0.01", scratch).toPandas()
    assert got.groupby("content")["sentiment"].nunique().max() == 1 and not got["contradiction"].isna().any()
    with_text = got[got["content"].str.strip() != ""]
    assert set(got[got["content"].str.strip() == ""]["sentiment"]) <= {"neutral"}
    own = with_text["score"].map(lambda s: "positive" if s >= 4 else "negative" if s <= 2 else "neutral")
    assert len(with_text) >= 1000 and (own == with_text["sentiment"]).mean() > own.value_counts(normalize=True).max()
    assert spark.read.parquet(f"{scratch}/contradiction_kpis").count() == got["app_id"].nunique()


def test_prices_round_in_double_precision(spark):
    values = [(4.0005,), (1.0005,), (2.5,), (-1.0005,), (None,)]
    got = spark.createDataFrame(values, "v double").select(warehouse.strict_decimal3("v")).collect()
    assert [r[0] for r in got] == [Decimal("4.000"), Decimal("1.001"), Decimal("2.500"), Decimal("-1.001"), None]
    with pytest.raises(Exception, match="does not fit"):
        spark.createDataFrame([(1e17,)], "v double").select(warehouse.strict_decimal3("v")).collect()


def test_a_very_long_line_is_rejected_and_reported(spark):
    # Made-up lines: many quoted fields, a long quoted field, a quote that is never closed.
    lines = [("f", 2, ",".join(['"x, y"'] * 20_000)), ("f", 3, f'a,"{"long, " * 20_000}"'), ("f", 4, 'b,"open, end')]
    accepted, rejected = parse_csv_lines(spark.createDataFrame(lines, "file_name string, line_no int, line string"))
    assert [(r["line_no"], r["n_fields"]) for r in rejected.collect()] == [(2, 20_000)]
    got = {r["line_no"]: r for r in accepted.collect()}
    assert got[3]["title"] == "long, " * 20_000 and got[3]["developer"] is None and got[4]["appId"] == "b"


def test_catalog_job_writes_what_its_parts_give(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    stored = cleaning_jobs.catalog_update_job(spark, folder, scratch)
    parsed = cleaning_jobs.parse_catalog_update_csv(spark, folder)
    first = {}
    for r in sorted(parsed.collect(), key=lambda r: (r["file_name"], r["line_no"])):
        first.setdefault(r["appId"], r)
    assert sorted((r["appId"], r["title"]) for r in stored.collect() if r["appId"]) == sorted(
        (a, r["title"]) for a, r in first.items() if a)
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(spark.read.parquet(f"{scratch}/duplicate_report")) == rows(catalog_update.duplicate_report(parsed))
    n_lines = read_table(spark, folder, "catalog_update_lines").where("line_no > 1 and trim(line) != ''").count()
    assert parsed.count() + spark.read.parquet(f"{scratch}/rejected_lines").count() == n_lines
    assert len(CATALOG_UPDATE_HEADER) == len(stored.columns) and current_catalog(stored.withColumn(
        "fetched_at", F.lit(1))).count() == len([a for a in first if a])


def test_similar_apps_without_rare_words(spark, scratch):
    # Made-up descriptions from few words, so that every app shares words with most others and ties are common.
    words = {f"app{i:02}": {w for n, w in enumerate("abcdefg") if (i * 7 + 3) >> n & 1} for i in range(40)}
    listings = spark.createDataFrame([(app, " ".join(sorted(own)), "2026-01-01") for app, own in words.items()],
                                     "appId string, description string, fetched_at string")
    weight = {w: sum(w not in own for own in words.values()) for w in "abcdefg"}
    heavy = lambda common: sum(weight[w] for w in common)
    expected = []
    for app, own in words.items():
        shares = sorted((-Fraction(heavy(own & its), heavy(own | its)), other) for other, its in words.items()
                        if other != app and heavy(own & its))
        expected += [(app, rank, other, float(-share)) for rank, (share, other) in enumerate(shares[:3], 1)]
    for block in (7, 4096):
        got = competitors.similar_apps(TableStore(spark, f"{scratch}/{block}"), listings, number=3, block=block)
        assert sorted(map(tuple, got.collect())) == sorted(expected)
