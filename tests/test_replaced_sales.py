"""Compaction and new tags of the stored sales, with a stop at every step, and
promotions that fail half-way. All sales are made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from vehiclemarket import schemas as S
from vehiclemarket.operators.clean import dedupe_sales
from vehiclemarket.plans import publish as P
from vehiclemarket.plans import replace as R
from vehiclemarket.plans import warehouse as W
from vehiclemarket.settings import new_scratch_dir
from vehiclemarket.sources.serving import CatalogServing, FolderServing

VIN = "1ABCDEFGXHJ00000{}"
PREFIX = "1ABCDEFGHJ"
MARCH, APRIL = dt.date(2025, 3, 2), dt.date(2025, 4, 2)


def sale(n, date=MARCH, price=9000, miles=1000, zip_=501, ymmt_id="old", state="NY", year_month="2025-3"):
    return (VIN.format(n), date, price, miles, zip_, PREFIX, ymmt_id, state, year_month)


STORED = [
    [sale(1), sale(1), sale(1, price=8000), sale(2, price=None), sale(3, APRIL, year_month="2025-4")],
    [sale(1, price=9500), sale(4, None, year_month=None), sale(4, None, year_month="2025-1"), sale(3, APRIL, ymmt_id=None, year_month="2025-4")],
]


@pytest.fixture
def warehouse(spark):
    wh = W.Warehouse(f"replaced_{uuid.uuid4().hex[:8]}")
    W.create_database(spark, wh.database)
    for rows in STORED:
        W.append_sales(spark.createDataFrame(rows, S.SALES), wh.sales_table)
    yield wh
    W.drop_database(spark, wh.database)


def stored(spark, wh):
    return sorted(W.read_sales(spark, wh.sales_table).collect(), key=repr)


def test_compaction_keeps_one_row_per_sale_in_its_own_month(spark, warehouse):
    table = warehouse.sales_table
    want = sorted(dedupe_sales(spark.createDataFrame([r for rows in STORED for r in rows], S.SALES)).collect(), key=repr)
    report = {r.year_month: (r.rows_before, r.rows_after) for r in R.compact_sales(spark, table).collect()}
    # The undated sale's copies lie in two partitions; the labelled one is kept.
    assert report == {"2025-3": (5, 2), "2025-4": (2, 1), None: (1, 0), "2025-1": (1, 1)}
    assert stored(spark, warehouse) == want
    assert len({spec["load_id"] for spec in W.partition_specs(spark, table)}) == 1
    before = W.partition_specs(spark, table)
    again = R.compact_sales(spark, table).collect()
    assert all(r.rows_before == r.rows_after for r in again) and W.partition_specs(spark, table) == before
    W.append_sales(spark.createDataFrame(STORED[0], S.SALES), table)
    R.compact_sales(spark, table)
    assert stored(spark, warehouse) == want


@pytest.mark.parametrize("step", ["before writing", "after writing", "before dropping", "after dropping"])
def test_a_stop_during_compaction_loses_nothing(spark, warehouse, monkeypatch, step):
    before = stored(spark, warehouse)
    after = sorted(dedupe_sales(W.read_sales(spark, warehouse.sales_table)).collect(), key=repr)
    name = "write_load" if "writing" in step else "drop_loads"
    real = getattr(W, name)

    def stopped(*args):
        if step.startswith("after"):
            real(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(W, name, stopped)
    with pytest.raises(RuntimeError):
        R.compact_sales(spark, warehouse.sales_table)
    monkeypatch.setattr(W, name, real)
    assert stored(spark, warehouse) == (before if "writing" in step else after)
    new = [sale(7)]  # an import may come before the next try
    W.append_sales(spark.createDataFrame(new, S.SALES), warehouse.sales_table)
    R.compact_sales(spark, warehouse.sales_table)
    assert stored(spark, warehouse) == sorted([*after, *spark.createDataFrame(new, S.SALES).collect()], key=repr)
    assert W.open_replacements(spark, warehouse.sales_table) == []
    assert spark.table(warehouse.sales_table).count() == len(after) + 1


def test_new_tags_for_all_stored_sales(spark, warehouse):
    other = ("9XXXXXXXXXX000001", APRIL, 1, 1, None, "wrong", "gone", "TX", "1999-1")
    W.append_sales(spark.createDataFrame([other], S.SALES), warehouse.sales_table)
    types = spark.createDataFrame([(PREFIX, " new "), (PREFIX, "new"), (PREFIX, "twin")], "vin_prefix string, ymmt_id string")
    zips = spark.createDataFrame([("00501", "CT"), ("501", "CT"), ("501-1", "NO")], "zipcode string, state string")
    got = {tuple(r) for r in R.retag_sales(spark, warehouse, types, zips).collect()}
    sales = {r[:5] for rows in STORED for r in rows}
    label = lambda date: date and f"{date.year}-{date.month}"
    want = {(*s, PREFIX, tag, "CT", label(s[1])) for s in sales for tag in ("new", "twin")}
    assert got == want | {(*other[:5], "9XXXXXXXXX", None, None, "2025-4")}
    assert spark.table(warehouse.table(warehouse.vehicle_types)).count() == 3
    once = stored(spark, warehouse)
    assert len(once) == len(got)
    R.retag_sales(spark, warehouse, types, zips)
    assert stored(spark, warehouse) == once


def _summary(spark, rows):
    full = [(t, "2025-3", n, 10 * n) for t, n in rows]
    return spark.createDataFrame(full, S.SUMMARY_OVER_TIME)


@pytest.mark.parametrize("kind", ["catalog", "folder"])
def test_a_failed_promotion_keeps_the_published_history(spark, warehouse, monkeypatch, kind):
    name = "summary_over_time"
    if kind == "catalog":
        store = CatalogServing(spark, warehouse.database)
    else:
        root = new_scratch_dir(spark, "test-serving")
        store = FolderServing(spark, {name: f"{root}/served"}, f"{root}/staging")
    P.publish_summary(spark, store, name, _summary(spark, [("a", 1), ("b", 2)]))
    P.promote_staging(store, name)
    P.publish_summary(spark, store, name, _summary(spark, [("b", 3), ("c", 4)]))
    failing = spark.range(2).selectExpr("'x' ymmt_id", "'x' year_month", "id total_records", "raise_error('disk full') price_total", "id")

    def served():
        return {r.ymmt_id: r.total_records for r in P.read_published(spark, store, name).collect()}

    with monkeypatch.context() as patched:
        # The copy fails once the old files of a folder are gone.
        patched.setattr(store, "read_staging", lambda _: failing)
        with pytest.raises(Exception, match="disk full"):
            P.promote_staging(store, name)
    assert served() == ({"a": 1, "b": 2} if kind == "catalog" else {"a": 1, "b": 3, "c": 4})
    P.publish_summary(spark, store, name, _summary(spark, [("d", 5)]))
    P.promote_staging(store, name)
    assert served() == ({"a": 1, "b": 2, "d": 5} if kind == "catalog" else {"a": 1, "b": 3, "c": 4, "d": 5})
