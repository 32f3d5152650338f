"""Compare a Spark result with the result of reference SQL run in DuckDB.

Both sides become pandas frames and are compared as multisets: rows are
sorted on every column, numbers compared with a relative tolerance.
"""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd

SQL_DIR = Path(__file__).resolve().parent.parent / "vehiclemarket" / "jobs" / "sql"

TABLES = (
    "sale_history",
    "sale_dump_rows",
    "vehicle_types",
    "zip_states",
    "served_summary_base",
    "served_summary_by_state",
    "served_summary_over_time",
)


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def has_reference_sql(name: str) -> bool:
    return (SQL_DIR / f"{name}.sql").exists()


def run_duckdb(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() and abs(v) < 2**53 else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist"):
        v = v.tolist()
        if not isinstance(v, list):
            return _norm(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        elif isinstance(v, (int,)):
            out.append((1, f"{v:+025d}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-7, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def assert_same(spark_df, expected: pd.DataFrame, rel=1e-7, abs_=1e-6, ordered=False) -> None:
    """Assert that a Spark DataFrame holds the same multiset of rows."""
    got = spark_df.toPandas()
    columns = list(spark_df.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in got[columns].itertuples(index=False, name=None)]
        b = [tuple(_norm(v) for v in r) for r in expected[columns].itertuples(index=False, name=None)]
    else:
        a, b = rows_of(got, columns), rows_of(expected, columns)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        assert all(_close(x, y, rel, abs_) for x, y in zip(ra, rb)), f"\n got {ra}\nwant {rb}"
