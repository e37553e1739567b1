"""Tolerant CSV parsing of catalog update lines against Python's csv module."""

import csv

from ratewise.operators import catalog_update as cu
from ratewise.sources.catalog_csv import CATALOG_UPDATE_HEADER, parse_csv_lines
from ratewise.functions.text import NULL_TOKENS


def _brute(lines):
    accepted, rejected = [], []
    for file_name, line_no, line in lines:
        if line_no == 1 or line.strip() == "":
            continue
        fields = next(csv.reader([line]))
        if len(fields) > len(CATALOG_UPDATE_HEADER):
            rejected.append((file_name, line_no))
            continue
        fields += [None] * (len(CATALOG_UPDATE_HEADER) - len(fields))
        fields = [None if f is None or f in NULL_TOKENS else f for f in fields]
        accepted.append((file_name, line_no, *fields))
    return sorted(accepted, key=str), sorted(rejected)


def test_parse_matches_csv_module(spark, data_dir):
    for scale in ["sf0.01", "odd"]:
        lines_df = spark.read.parquet(f"{data_dir}/{scale}/catalog_update_lines.parquet")
        lines = [tuple(r) for r in lines_df.select("file_name", "line_no", "line").collect()]
        acc, rej = parse_csv_lines(lines_df)
        exp_acc, exp_rej = _brute(lines)
        assert sorted((tuple(r) for r in acc.collect()), key=str) == exp_acc
        assert sorted((r[0], r[1]) for r in rej.collect()) == exp_rej


def test_odd_lines(spark):
    # Made-up lines: quoted comma, doubled quotes, unquoted comma (too many fields),
    # a short line, a blank line and null tokens.
    lines = [("f", 1, ",".join(CATALOG_UPDATE_HEADER)),
             ("f", 2, 'a,"Notes, Pro",Dev,4.5,10,"1,000+",Productivity,$4.99'),
             ("f", 3, 'b,"Say ""hi""",Acme, Inc.,4.1,3,100+,Tools,0'),
             ("f", 4, "c,Short,Dev"),
             ("f", 5, ""),
             ("f", 6, "d,T,NULL,NaN,,1M+,G,Free")]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    acc, rej = parse_csv_lines(df)
    got = {r["appId"]: r for r in acc.collect()}
    assert got["a"]["title"] == "Notes, Pro" and got["a"]["installs"] == "1,000+"
    assert "b" not in got and [r["line_no"] for r in rej.collect()] == [3]
    assert got["c"]["developer"] == "Dev" and got["c"]["price"] is None
    assert got["d"]["developer"] is None and got["d"]["score"] is None
    cleaned = {r["appId"]: r for r in cu.clean_apps(acc).collect()}
    assert cleaned["a"]["price"] == 4.99 and cleaned["a"]["installs"] == 1000
    assert cleaned["d"]["installs"] == 0 and cleaned["d"]["price"] == 0.0
    assert cleaned["d"]["ratings"] == 0 and cleaned["d"]["score"] is None


def test_keep_first_and_duplicate_report(spark):
    rows = [("f1", 2, "x", "t1", "d"), ("f1", 3, "x", "t2", "d"), ("f2", 2, "x", "t3", "d"),
            ("f1", 4, None, "n1", "d"), ("f2", 3, None, "n2", "d"), ("f2", 4, "y", "t", "d")]
    df = spark.createDataFrame(rows, "file_name string, line_no int, appId string, title string, developer string")
    first = {(r["appId"], r["title"]) for r in cu.keep_first_app(df).collect()}
    assert first == {("x", "t1"), (None, "n1"), ("y", "t")}
    dup = sorted((r["file_name"], r["line_no"]) for r in cu.duplicate_report(df).collect())
    assert dup == [("f1", 2), ("f1", 3), ("f1", 4), ("f2", 2), ("f2", 3)]


def test_join_check_lists_null_last(spark):
    reviews = spark.createDataFrame([("a",), ("b",), (None,), ("c",)], "app_id string")
    catalog = spark.createDataFrame([("a", "A"), ("c", None)], "appId string, title string")
    r = cu.catalog_join_check(reviews, catalog).collect()[0]
    assert r["joined_rows"] == 4 and r["unmatched_app_ids"] == ["b", "c", None]
