"""Dumps imported as corrections, in any order and with stops. All lines and
sales are made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from vehiclemarket import schemas as S
from vehiclemarket.plans import warehouse as W
from vehiclemarket.plans.corrections import import_corrections

VIN = "1ABCDEFGXHJ00000{}"
MAY = dt.date(2025, 5, 2)
FILES = {  # landing day, then vehicle, date and price of each line
    "b.csv": (1, [(1, "2025-05-02", "100"), (1, "2025-05-02", "90"), (2, None, "70")]),
    "a.csv": (2, [(1, "2025-05-02", None), (3, "2025-05-02", "50")]),
    "c.csv": (2, [(3, "2025-05-02", "40"), (1, "2025-05-02", "bad"), (2, None, "60")]),
}
STORED = [(1, MAY, 500), (1, MAY, 500), (2, None, 600), (2, MAY, 700), (2, MAY, 700)]
WANT = Counter({(1, MAY, None): 2, (2, None, 60): 2, (3, MAY, 40): 2, (2, MAY, 700): 2})


def dump(spark, *names):
    rows = []
    for name in names:
        day, lines = FILES[name]
        rows += [(name, n, dt.datetime(2025, 6, day), VIN.format(v), date, price, "1000", "501") for n, (v, date, price) in enumerate(lines)]
    return spark.createDataFrame(rows, S.DUMP_ROWS)


@pytest.fixture
def stored(spark):
    wh = W.Warehouse(f"corrected_{uuid.uuid4().hex[:8]}")
    W.create_database(spark, wh.database)
    rows = [(VIN.format(v), date, price, 1000, 501, "1ABCDEFGHJ", "old", "NY", date and "2025-5") for v, date, price in STORED]
    W.append_sales(spark.createDataFrame(rows[:2], S.SALES), wh.sales_table)
    W.append_sales(spark.createDataFrame(rows[2:], S.SALES), wh.sales_table)
    types = spark.createDataFrame([("1ABCDEFGHJ", "2020", "m", "o", "t", t) for t in "ab"], S.VEHICLE_TYPES)
    zips = spark.createDataFrame([("00501", "NY")], S.ZIP_STATES)
    yield wh, types, zips
    W.drop_database(spark, wh.database)


def sales(spark, wh):
    return Counter((int(r.vin[-1]), r.date, r.price) for r in W.read_sales(spark, wh.sales_table).collect())


@pytest.mark.parametrize("runs", [["abc"], ["c", "a", "b", "c"], ["b", "a", "c"]])
def test_the_last_delivery_wins_in_any_order(spark, stored, runs):
    wh, *lookups = stored
    for run in runs:
        import_corrections(spark, wh, dump(spark, *[f"{name}.csv" for name in run]), *lookups)
    assert sales(spark, wh) == WANT
    assert import_corrections(spark, wh, dump(spark, *FILES), *lookups) == 0


@pytest.mark.parametrize("step", ["write_load", "drop_loads"])
def test_a_stopped_correction_is_done_once(spark, stored, monkeypatch, step):
    wh, *lookups = stored
    real = getattr(W, step)

    def stopped(*args):
        real(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(W, step, stopped)
        with pytest.raises(RuntimeError):
            import_corrections(spark, wh, dump(spark, *FILES), *lookups)
    import_corrections(spark, wh, dump(spark, *FILES), *lookups)
    assert sales(spark, wh) == WANT


def test_large_corrections_are_joined_with_a_shuffle(spark, stored):
    wh, *lookups = stored
    for name in "cab":
        import_corrections(spark, wh, dump(spark, f"{name}.csv"), *lookups, max_broadcast_rows=0)
    assert sales(spark, wh) == WANT


def test_stored_sales_stay_in_place_if_few_are_replaced(spark, stored, monkeypatch, capsys):
    wh, *lookups = stored
    monkeypatch.setitem(FILES, "d.csv", (3, [(v, "2025-05-02", "10") for v in range(2, 9)]))
    real = W.write_load

    def explained(rows, *args):
        rows.explain()
        real(rows, *args)

    monkeypatch.setattr(W, "write_load", explained)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        import_corrections(spark, wh, dump(spark, "d.csv"), *lookups, max_broadcast_rows=3)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 1  # of the added sales, by month
    assert sales(spark, wh) == Counter({(1, MAY, 500): 2, (2, None, 600): 1} | {(v, MAY, 10): 2 for v in range(2, 9)})


@pytest.mark.parametrize("open_months", [2, 50])
def test_sales_are_copied_in_place_without_a_sort(spark, stored, monkeypatch, open_months):
    """Made-up sales of six months and undated ones, some stored twice or with nulls."""
    monkeypatch.setattr(W, "OPEN_MONTHS", open_months)
    rows = [(f"V{n}", dt.date(2025, n % 6 + 1, 1), n, None if n % 5 else n, None, "P", None, "NY", f"2025-{n % 6 + 1}") for n in range(60)]
    sales = spark.createDataFrame([*rows, *rows[:7], ("U", None, 1, 1, 1, "P", "t", None, None)], S.SALES).coalesce(1)
    table, plans, insert = stored[0].sales_table, [], DataFrameWriter.insertInto

    def explained(writer, name, overwrite=None):
        writer._df.createOrReplaceTempView("copied_sales")
        plans.append(spark.sql(f"EXPLAIN INSERT OVERWRITE {name} SELECT * FROM copied_sales").first()[0])
        insert(writer, name, overwrite)

    monkeypatch.setattr(DataFrameWriter, "insertInto", explained)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    for load, in_place in (("copy", True), ("dealt", False)):
        W.write_load(sales, table, load, in_place)
        assert sorted(W.read_load(spark, table, load).collect(), key=repr) == sorted(sales.collect(), key=repr)
    assert ["Sort [" in plan for plan in plans] == [False, True]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
