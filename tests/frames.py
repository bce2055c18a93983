"""Comparing query results as bags of rows, independent of row order and engine types."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb
import pandas as pd

RAW_TABLES = [
    "tracking_events", "tracking_clicks", "catalog_archive", "catalog_live", "catalog_categories",
    "house_list", "auction_sessions", "inventory_lots", "unified_categories", "lot_awards",
    "bid_audit_log", "entered_bids",
]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, date) and not isinstance(v, datetime):
        v = datetime(v.year, v.month, v.day)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    try:
        from decimal import Decimal

        if isinstance(v, Decimal):
            return round(float(v), 6)
    except ImportError:
        pass
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) if not (isinstance(x, float) and math.isnan(x)) else None for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same_bag(actual: pd.DataFrame, expected: pd.DataFrame, name: str = "") -> None:
    cols = list(actual.columns)
    assert sorted(cols) == sorted(expected.columns), f"{name}: columns {cols} vs {list(expected.columns)}"
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    assert len(a) == len(e), f"{name}: {len(a)} rows vs {len(e)} expected"
    diffs = [(x, y) for x, y in zip(a, e) if x != y]
    assert not diffs, f"{name}: first differing rows {diffs[:3]}"
