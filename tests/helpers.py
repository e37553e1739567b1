import datetime
import decimal
import math

import duckdb

TABLES = ["app_listings", "review_records", "review_batch_rows", "review_drift_rows",
          "catalog_update_lines", "review_pages"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(r):
    return tuple((0, "") if x is None else (1, str(x)) for x in r)


def rows(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=_key)


def assert_same_rows(df, expected_rows, columns=None):
    got = rows(df.collect())
    exp = rows(expected_rows)
    if columns is not None:
        assert df.columns == columns
    assert len(got) == len(exp)
    assert got == exp
