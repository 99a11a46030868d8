"""Result comparison helpers: Spark DataFrames against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

# The reporting instant of the sample feeds.
PERIOD_CLOSE = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)

FEEDS = (
    "cluster_feed run_feed job_feed pipeline_feed warehouse_feed query_log job_log "
    "cluster_inventory table_inventory diagnostics cluster_event_log task_feed documents"
).split()


def duck_connection(feed_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = os.path.join(feed_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _stamp(value: dt.datetime) -> str:
    """Timestamps at midnight compare equal to the date (engines differ in date types)."""
    if value.time() == dt.time(0):
        return value.date().isoformat()
    return value.isoformat()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value.is_integer() and abs(value) < 2**53:
            return int(value)
        return value
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return _stamp(value.to_pydatetime())
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return _stamp(value)
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)) or (hasattr(value, "tolist") and getattr(value, "ndim", 0) >= 1):
        return tuple(_norm(v) for v in (value.tolist() if hasattr(value, "tolist") else value))
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), rows_of(pdf)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    pdf = con.execute(sql).df()
    return list(pdf.columns), rows_of(pdf)


def _close(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def _rows_close(r1: tuple, r2: tuple) -> bool:
    return len(r1) == len(r2) and all(_close(a, b) for a, b in zip(r1, r2))


def _shape(row: tuple) -> tuple:
    """The row with float values blanked out: rows equal up to rounding share a shape."""
    return tuple("<f>" if isinstance(v, float) else v for v in row)


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(df, con, sql: str, ordered: bool = False, check_names: bool = True) -> int:
    """Assert the Spark result equals the SQL result (as a multiset unless ``ordered``).

    Doubles compare with a relative tolerance of 1e-9.
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    if check_names:
        assert s_cols == d_cols, f"columns differ:\n spark {s_cols}\n sql   {d_cols}"
    assert len(s_rows) == len(d_rows), f"{len(s_rows)} spark rows vs {len(d_rows)} sql rows"
    if ordered:
        for i, (a, b) in enumerate(zip(s_rows, d_rows)):
            assert _rows_close(a, b), f"row {i} differs:\n spark {a}\n sql   {b}"
        return len(s_rows)
    groups: dict[tuple, list] = {}
    for row in d_rows:
        groups.setdefault(_shape(row), []).append(row)
    for row in s_rows:
        bucket = groups.get(_shape(row))
        match = None
        if bucket:
            match = next((i for i, cand in enumerate(bucket) if _rows_close(row, cand)), None)
        if match is None:
            near = bucket[:3] if bucket else sorted(d_rows, key=_sort_key)[:3]
            raise AssertionError(f"spark row not in sql result: {row}\n nearest sql rows: {near}")
        bucket.pop(match)
    return len(s_rows)
