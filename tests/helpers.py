"""Comparison helpers: run reference SQL in DuckDB and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        target = path if os.path.isfile(path) else os.path.join(path, "*.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{target}')")
    return con


def run_sql(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb_connection(tables_dir)
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of(frame: pd.DataFrame, columns: list[str], date_cols: set[str] = frozenset()) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        vals = []
        for c, v in zip(columns, rec):
            v = _norm(v)
            if c in date_cols and isinstance(v, str):
                v = v[:10]
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    columns = columns or list(spark_df.columns)
    date_cols = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    got = rows_of(spark_df.toPandas(), columns, date_cols)
    want = rows_of(expected, columns, date_cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        for c, a, b in zip(columns, g, w):
            if isinstance(a, float) and isinstance(b, (int, float)):
                assert abs(a - b) <= 1e-6 * max(1.0, abs(b)), f"row {i} column {c}: {a} != {b}"
            else:
                assert a == b, f"row {i} column {c}: {a!r} != {b!r}\n{g}\n{w}"
