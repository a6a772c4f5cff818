"""Helpers comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

RAW_TABLES = ("titles", "episode_links", "episode_ratings", "rating_updates")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(value, digits: int = 9):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        # Compare to nine decimals and nine significant digits, so that sums
        # added up in a different order (and a zero that comes out as 1e-16)
        # still compare equal.
        return float(f"{round(value, digits):.{digits}g}")
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None) if value.tzinfo else value
    if isinstance(value, dt.datetime):
        return pd.Timestamp(value)
    if isinstance(value, dt.date):
        return pd.Timestamp(value)
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows_of(df: pd.DataFrame, columns) -> Counter:
    out = Counter()
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out[tuple(_norm(v) for v in rec)] += 1
    return out


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, name: str) -> None:
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (
        f"{name}: columns {list(spark_pdf.columns)} != {list(duck_pdf.columns)}")
    a = rows_of(spark_pdf, spark_pdf.columns)
    b = rows_of(duck_pdf, duck_pdf.columns)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(f"{name}: {sum(a.values())} spark rows vs {sum(b.values())} duckdb rows;"
                             f"\n only spark: {only_a}\n only duckdb: {only_b}")
