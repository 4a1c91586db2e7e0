"""Compare a Spark result with a DuckDB result over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["wards", "schools", "ward_layout", "grant_sheets", "school_activity", "press_feed", "press_archive",
          "social_weekly", "event_returns", "ticket_sales", "volunteer_shifts"]


def duck_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (x is pd.NaT or (not isinstance(x, (list, tuple)) and pd.isna(x))) else x)
                         for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 4))
                                           for x in r))


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, dt.date) and isinstance(b, dt.date) and isinstance(a, dt.datetime) != isinstance(b, dt.datetime):
        a = a.date() if isinstance(a, dt.datetime) else a
        b = b.date() if isinstance(b, dt.datetime) else b
    return a == b


def assert_same(spark_df, sql: str, data_dir: str) -> None:
    expected = duck_result(sql, data_dir)
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    ra, re_ = rows_of(actual), rows_of(expected)
    assert len(ra) == len(re_), f"row count {len(ra)} != {len(re_)}"
    for x, y in zip(ra, re_):
        assert all(same_value(a, b) for a, b in zip(x, y)), f"{x} != {y}"
