"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "rating_events", "triple_lines", "item_file_lines", "user_factor_lines", "item_factor_lines",
    "factor_snapshots", "run_configs", "lineitem", "orders",
]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return ResultRows([d[0] for d in cur.description], cur.fetchall())


class ResultRows:
    """Rows fetched from DuckDB, with the small part of the Arrow table interface the checks use."""

    def __init__(self, column_names: list[str], rows: list[tuple]):
        self.column_names = column_names
        self.rows = rows

    def to_pylist(self) -> list[dict]:
        return [dict(zip(self.column_names, r)) for r in self.rows]

    def __len__(self) -> int:
        return len(self.rows)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.floating, float)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return float("nan")
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, "nan" if math.isnan(v) else f"{v:.6e}")
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (3, str(v))
    return tuple(k(v) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(table, columns: list[str]) -> list[tuple]:
    """Rows of an Arrow table as tuples of plain Python values, in a canonical order."""
    out = [tuple(_norm(rec[c]) for c in columns) for rec in table.to_pylist()]
    return sorted(out, key=_sort_key)


def assert_same_rows(spark_df, expected, rel: float = 1e-9) -> None:
    columns = list(expected.column_names)
    got_table = spark_df.toArrow()
    assert sorted(got_table.column_names) == sorted(columns), (got_table.column_names, columns)
    got, want = rows_of(got_table, columns), rows_of(expected, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w, rel), f"row {g} != expected {w}"
