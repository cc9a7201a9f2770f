"""Comparison helpers: run DuckDB reference SQL over the same Parquet tables as a Spark job."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("elections", "candidates", "ballots", "pairwise_counts", "preflib_lines")


def duck_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, (int,)) or type(v).__name__.startswith(("int", "uint")):
        return int(v)
    return v


def row_set(df: pd.DataFrame, columns) -> list:
    rows = [tuple(_norm(r[c]) for c in columns) for _, r in df.iterrows()]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf) -> list:
    cols = sdf.columns
    rows = [tuple(_norm(getattr(r, c) if not isinstance(r[c], list) else r[c]) for c in cols)
            for r in sdf.collect()]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(sdf, expected: pd.DataFrame, label: str = "") -> None:
    cols = sdf.columns
    assert list(expected.columns) == cols, f"{label}: columns {list(expected.columns)} != {cols}"
    got, want = spark_rows(sdf), row_set(expected, cols)
    if got != want:
        gs, ws = set(got), set(want)
        extra, missing = sorted(gs - ws, key=str)[:5], sorted(ws - gs, key=str)[:5]
        raise AssertionError(f"{label}: {len(got)} rows vs {len(want)} expected; "
                             f"unexpected {extra}; missing {missing}")
