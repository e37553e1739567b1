"""Analytics without expected-result SQL, checked against brute force in Python."""

import math
from collections import defaultdict

from pyspark.sql import functions as F
from ratewise.operators import catalog as cat
from ratewise.operators import quality as q
from ratewise.operators import rating_model as rm
from ratewise.operators import versions as ver
from ratewise.operators import warehouse as wh
from ratewise.sources.landing import app_titles, land_pages


def _inputs(spark, folder):
    return (spark.read.parquet(f"{folder}/app_listings.parquet"),
            spark.read.parquet(f"{folder}/review_records.parquet"))


def test_listing_change_log_brute_force(spark, data_dir):
    listings, _ = _inputs(spark, f"{data_dir}/sf0.01")
    fields = ver.TRACKED_LISTING_FIELDS
    recs = defaultdict(set)
    for r in listings.where(F.col("appId").isNotNull()).select("appId", "fetched_at", *fields).collect():
        recs[r["appId"]].add(tuple(r))

    def text(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        return str(v)

    expected = []
    for app, rs in recs.items():
        rs = sorted(rs, key=lambda x: x[1])
        if len({x[1] for x in rs}) != len(rs):
            continue  # two different records at one fetch time: left open
        for prev, cur in zip(rs, rs[1:]):
            for i, f in enumerate(fields):
                if prev[2 + i] != cur[2 + i]:
                    expected.append((app, prev[1], cur[1], f, text(prev[2 + i]), text(cur[2 + i])))
    open_apps = {a for a, rs in recs.items() if len({x[1] for x in rs}) != len(rs)}
    got = [tuple(r) for r in ver.listing_change_log(listings).collect() if r["appId"] not in open_apps]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_quality_report_agrees_with_checks(spark, data_dir):
    tables = wh.warehouse_tables(*_inputs(spark, f"{data_dir}/odd"))
    report = {(r[0], r[1], r[2]): (r[3], r[4]) for r in q.quality_report(tables).collect()}
    assert len(report) == 28
    for r in q.check_not_null(tables).collect():
        assert report[(r[0], r[1], "not_null")][0] == r[2]
    dup = defaultdict(int)
    for r in q.check_unique(tables).collect():
        dup[(r[0], r[1])] += 1
    for t, c in q.UNIQUE_CHECKS:
        assert report[(t, c, "unique")] == (dup[(t, c)], dup[(t, c)] == 0)
    orphans = defaultdict(int)
    for r in q.check_relationships(tables).collect():
        orphans[(r[0], r[1])] += r[3]
    for t, c, _, _ in q.RELATIONSHIP_CHECKS:
        assert report[(t, c, "relationships")][0] == orphans[(t, c)]


def test_landing_keeps_known_apps_only(spark, data_dir):
    folder = f"{data_dir}/odd"
    listings, _ = _inputs(spark, folder)
    pages = spark.read.parquet(f"{folder}/review_pages.parquet")
    current = cat.current_catalog(listings)
    known = {r[0] for r in current.select("appId").collect()}
    expected = sum(len(r["reviews"]) for r in pages.collect() if r["app_id"] in known)
    landed = land_pages(pages, app_titles(current))
    assert landed.count() == expected
    assert landed.where(F.col("app_name") == "").count() == 0


def test_rating_model_beats_majority_class(spark, data_dir):
    _, records = _inputs(spark, f"{data_dir}/sf0.01")
    acc, base = rm.held_out_accuracy(rm.training_rows(records), max_iter=20)
    assert acc > base
