"""Each query with reference SQL gives the same rows as that SQL run in
DuckDB over the same tables, on the small scale and on the table copy with
nulls, repeated rows and repeated keys."""

from __future__ import annotations

import importlib
from pathlib import Path

import pytest

from oracle import SQL_DIR, assert_same, reference_sql, run_duckdb

JOB_MODULES = ["history", "dumps", "publish", "warehouse"]


def job(name: str):
    for mod in JOB_MODULES:
        m = importlib.import_module(f"vehiclemarket.jobs.{mod}")
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
ORDERED = {"group_median_mad"}


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_small(spark, sf0001, name):
    assert_same(job(name)(spark, sf0001), run_duckdb(reference_sql(name), sf0001), ordered=name in ORDERED)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd_rows(spark, odd_dir, name):
    if not Path(odd_dir).exists():
        pytest.skip("no table copy with odd rows")
    assert_same(job(name)(spark, odd_dir), run_duckdb(reference_sql(name), odd_dir), ordered=name in ORDERED)
