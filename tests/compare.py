"""Order-free comparison of a Spark result with a DuckDB reference statement."""

from __future__ import annotations

import decimal
import glob
import os

import duckdb


def duck_result(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def same_rows(spark_df, folder: str, sql: str):
    cols, rows = duck_result(folder, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns]
    expected = sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)
    got = rows_of(spark_df)
    assert len(got) == len(expected)
    assert got == expected
