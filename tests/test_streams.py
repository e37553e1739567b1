"""Streaming jobs give the batch answer, also after a stop and restart."""

import glob
import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ratewise.operators import kpis
from ratewise.sources.store import TableStore
from ratewise.streaming import reviews_stream as rs

from helpers import rows


def _landings(spark, folder, out):
    """Split review records into one file per landing day, in seq order."""
    records = spark.read.parquet(f"{folder}/review_records.parquet")
    days = [r[0] for r in records.select(F.to_date("landed_at")).distinct().orderBy(1).collect()]
    for i, d in enumerate(days):
        (records.where(F.to_date("landed_at") == F.lit(d)).orderBy("seq").coalesce(1)
         .write.mode("overwrite").parquet(f"{out}/part{i:04d}"))
    return records


def test_first_reviews_and_kpis_survive_restart(spark, data_dir, scratch):
    src = f"{scratch}/landings"
    records = _landings(spark, f"{data_dir}/odd", src)
    landed = f"{src}/part*"
    schema = records.schema
    store = TableStore(spark, f"{scratch}/store")
    # First run stops after a few landings; the second resumes from the checkpoint.
    rs.stream_first_reviews(spark, landed, schema, store, f"{scratch}/ck1", max_files_per_trigger=2)
    got = rs.stream_first_reviews(spark, landed, schema, store, f"{scratch}/ck1", max_files_per_trigger=3)
    first = (records.where(F.col("reviewId").isNotNull()).groupBy("reviewId")
             .agg(F.min("seq").alias("seq")).join(records, ["reviewId", "seq"]).dropDuplicates(["seq"])
             .select(*rs.FIRST_REVIEW_COLUMNS))
    assert rows(got.select(*rs.FIRST_REVIEW_COLUMNS).collect()) == rows(first.collect())

    k = rs.stream_app_kpis(spark, landed, schema, store, f"{scratch}/ck2", max_files_per_trigger=5)
    assert rows(k.collect()) == rows(kpis.app_kpis(records).collect())
    d = rs.stream_daily_app_counts(spark, landed, schema, store, f"{scratch}/ck3", max_files_per_trigger=7)
    assert rows(d.collect()) == rows(kpis.app_daily_metrics(records).collect())


def _bursts(complaints):
    """Bursts as plain Python finds them: (app, first, last, number)."""
    found, times = [], defaultdict(list)
    for _, app, at in set(complaints):
        times[app].append(at)
    for app, ats in times.items():
        ats.sort()
        start = 0
        for i in range(1, len(ats) + 1):
            if i == len(ats) or ats[i] - ats[i - 1] > timedelta(hours=1):
                found.append((app, ats[start], ats[i - 1], i - start))
                start = i
    return found


def test_late_complaints_join_bursts_and_a_failed_batch_counts_once(spark, scratch, monkeypatch):
    day, minute = datetime(2025, 3, 1), timedelta(minutes=1)
    # (seq, app, minute of the day, score); made up so that the last landing joins two bursts.
    landings = [
        [(1, "a", 0, 1), (2, "a", 60, 2), (3, "a", 300, 1), (4, "b", 0, 1), (5, "b", 10, 3)],
        [(5, "b", 10, 3), (6, "a", 121, 1), (6, "a", 121, 1), (7, None, 5, 1), (8, "a", None, 1), (9, "a", 181, 2)],
        [(6, "a", 121, 1), (10, "a", 240, 1), (11, "b", 1439, 1), (12, "b", 1441, None)],
        [(13, "a", 61, 1), (14, "b", 1499, 2)],
    ]
    schema = "seq long, app_id string, at string, score int"
    complaints = []
    for i, rows_ in enumerate(landings):
        at = lambda m: None if m is None else (day + m * minute).isoformat()
        spark.createDataFrame([(s, a, at(m), c) for s, a, m, c in rows_], schema).coalesce(1).write.parquet(
            f"{scratch}/in/part{i}")
        for file in glob.glob(f"{scratch}/in/part{i}/*.parquet"):
            os.utime(file, (1_000_000 + i, 1_000_000 + i))
        complaints += [(s, a, day + m * minute) for s, a, m, c in rows_ if a and m is not None and c and c <= 2]

    def run():
        return rs.stream_complaint_bursts(spark, f"{scratch}/in/part*", spark.read.parquet(f"{scratch}/in/part0").schema,
                                          TableStore(spark, f"{scratch}/store"), f"{scratch}/ck", max_files_per_trigger=1)

    # The third micro-batch publishes its result, and the job stops before Spark notes it as done.
    whole = TableStore.merge_parts

    def stops(self, table, run_id, *args):
        written = whole(self, table, run_id, *args)
        if run_id.endswith("2"):
            raise RuntimeError("stopped")
        return written

    monkeypatch.setattr(TableStore, "merge_parts", stops)
    with pytest.raises(Exception, match="stopped"):
        run()
    monkeypatch.setattr(TableStore, "merge_parts", whole)
    got = run().select("app_id", "first_at", "last_at", "complaints")
    assert rows(got.withColumns({c: F.date_format(c, "yyyy-MM-dd HH:mm:ss") for c in ("first_at", "last_at")}).collect()) \
        == rows([(a, str(f), str(t), n) for a, f, t, n in _bursts(complaints)])


def test_bursts_of_all_landings_equal_plain_ones(spark, data_dir, scratch):
    records = _landings(spark, f"{data_dir}/odd", f"{scratch}/in")
    got = rs.stream_complaint_bursts(spark, f"{scratch}/in/part*", records.schema, TableStore(spark, f"{scratch}/store"),
                                     f"{scratch}/ck", max_files_per_trigger=9)
    low = records.where("score <= 2 and app_id is not null").select("seq", "app_id", F.unix_micros(rs.parse_iso_utc("at")))
    complaints = [(s, a, datetime(1970, 1, 1) + timedelta(microseconds=t)) for s, a, t in low.collect() if t is not None]
    text = got.select("app_id", *[F.unix_micros(c) for c in ("first_at", "last_at")], "complaints")
    micros = lambda t: (t - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    assert rows(text.collect()) == rows([(a, micros(f), micros(t), n) for a, f, t, n in _bursts(complaints)])


def test_only_touched_parts_are_rewritten(spark, scratch):
    store = TableStore(spark, scratch)
    made = lambda *r: spark.createDataFrame(list(r), "k string, v int")
    replace = lambda stored, new: stored.join(new.select("k"), "k", "left_anti").unionByName(new)
    part = F.substring("k", 1, 1)
    store.merge_parts("t", "1", made(("a1", 1), ("a2", 1), ("b1", 1)), part, replace)
    store.merge_parts("t", "2", made(("a2", 2), ("c1", 2)), part, replace)
    store.merge_parts("t", "2", made(("b1", 9)), part, replace)  # a published run is final
    store.merge_parts("t", "3", made(), part, replace)
    assert rows(TableStore(spark, scratch).read("t").collect()) == [("a1", 1), ("a2", 2), ("b1", 1), ("c1", 2)]
    assert sorted(os.path.basename(p) for p in glob.glob(f"{scratch}/t/run-2/_part=*")) == ["_part=a", "_part=c"]
    store.merge_parts("empty", "1", made(), part, replace)
    assert store.read("empty").collect() == [] and store.read("empty").columns == ["k", "v"]
