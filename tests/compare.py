"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("rate_lines", "sheet_cells", "contract_headers", "port_lookup", "cell_patches")


def duckdb_tables(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _canon(x)) for k, x in v.items())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def rows_of(records) -> list[tuple]:
    """Canonical rows of DuckDB ``fetchall()`` output."""
    return [tuple(_canon(v) for v in rec) for rec in records]


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def diff(spark_rows: list[tuple], sql_rows: list[tuple], limit: int = 5) -> str | None:
    a = sorted(spark_rows, key=_key)
    b = sorted(sql_rows, key=_key)
    if a == b:
        return None
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark={len(a)} sql={len(b)}\nonly spark: {only_a}\nonly sql: {only_b}"


def spark_rows(df) -> list[tuple]:
    return [tuple(_canon(v.asDict(recursive=True) if hasattr(v, "asDict") else v) for v in r) for r in df.collect()]
