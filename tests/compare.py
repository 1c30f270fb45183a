"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
from datetime import date

import duckdb
import pandas as pd

TABLES = ("text_lines", "lexicon_lines", "txn_records", "car_records", "comment_records", "txn_updates", "car_updates")


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
    return out


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, date):
        # DuckDB's frames hold dates as times.
        return float((v - date(1970, 1, 1)).days * 86_400_000_000)
    if isinstance(v, (int, float)):
        return None if math.isnan(v) else round(float(v), 6)
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    df = _normalize(df)
    out = [tuple(_cell(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, folder: str, sql: str) -> None:
    expected = duckdb_frame(folder, sql)
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows(got), rows(expected)
    assert len(g) == len(e), (len(g), len(e))
    mismatches = [(a, b) for a, b in zip(g, e) if a != b]
    assert not mismatches, mismatches[:3]
