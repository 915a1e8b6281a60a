"""Comparing a Spark result with a DuckDB query of the expected rows, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["play_lines", "artist_lines", "alias_lines", "cover_lines", "recipe_lines", "mail_lines", "corpus_lines"]


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table under ``root`` as a view of its name."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return "nan"
        return float(v)
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, pd.Timestamp | dt.date):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def _sort_key(row: tuple) -> str:
    return repr(tuple(round(x, 6) if isinstance(x, float) else x for x in row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, list | tuple | np.ndarray) and pd.isna(x)) else x)
                         for x in rec))
    return sorted(out, key=_sort_key)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """True when both sides hold the same columns and the same rows, in any order."""
    rows = spark_df.collect()
    cols = spark_df.columns
    got = pd.DataFrame([tuple(r) for r in rows], columns=cols) if rows else pd.DataFrame(columns=cols)
    want = con.execute(sql).df()
    if list(want.columns) != cols:
        return False, f"columns differ: spark {cols} vs sql {list(want.columns)}"
    a, b = rows_of(got), rows_of(want)
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return True, f"{len(a)} rows equal"
    extra = [r for r in a if r not in set(b)][:3]
    missing = [r for r in b if r not in set(a)][:3]
    return False, f"spark {len(a)} rows, sql {len(b)} rows; only spark {extra}; only sql {missing}"
