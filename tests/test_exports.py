"""Exports read back losslessly."""

import json

from pyspark.sql import functions as F

from ratewise.operators import catalog as cat
from ratewise.plans.io_jobs import CATALOG_SCHEMA
from ratewise.sources import export as ex

from helpers import rows


def test_jsonl_round_trip(spark, data_dir, scratch):
    records = spark.read.parquet(f"{data_dir}/odd/review_records.parquet")
    ex.write_jsonl(records, f"{scratch}/j")
    back = ex.read_jsonl(spark, f"{scratch}/j", records.schema)
    assert rows(back.collect()) == rows(records.collect())


def test_csv_round_trip(spark, data_dir, scratch):
    listings = spark.read.parquet(f"{data_dir}/odd/app_listings.parquet")
    out = cat.apps_catalog(cat.current_catalog(listings), keep=())
    ex.write_csv(out, f"{scratch}/c")
    back = ex.read_csv(spark, f"{scratch}/c", CATALOG_SCHEMA)
    blank = [F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
             for c, t in out.dtypes]
    assert rows(back.collect()) == rows(out.select(*blank).collect())


def test_bucket_documents_hold_every_row(spark, data_dir):
    records = spark.read.parquet(f"{data_dir}/odd/review_records.parquet")
    docs = ex.json_array_documents(records.withColumn("landed_date", F.to_date("landed_at")),
                                   ["app_id", "landed_date"], records.columns)
    total = 0
    seqs = []
    for r in docs.collect():
        items = json.loads(r["document"])
        assert len(items) == r["n_records"]
        assert all(set(i) == set(records.columns) for i in items)
        total += len(items)
        seqs += [i["seq"] for i in items]
    assert total == records.count()
    assert sorted(seqs) == sorted(x[0] for x in records.select("seq").collect())
