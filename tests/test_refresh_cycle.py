"""The refresh cycle and the import of dump files, stopped and taken up again."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from vehiclemarket import schemas as S
from vehiclemarket.plans import ingest as I
from vehiclemarket.plans import warehouse as W
from vehiclemarket.plans.refresh import publish_late_sales, refresh_served_prices
from vehiclemarket.sources import tables as T
from vehiclemarket.sources.catalog import replace_table
from vehiclemarket.sources.serving import CatalogServing

AS_OF = dt.date(2026, 1, 4)


@pytest.fixture
def new_warehouse(spark):
    made = []

    def make():
        made.append(W.Warehouse(f"refresh_{uuid.uuid4().hex[:8]}"))
        W.create_database(spark, made[-1].database)
        return made[-1]

    yield make
    for wh in made:
        W.drop_database(spark, wh.database)


def _state(spark, wh, store):
    served = {name: sorted((tuple(r) for r in store.read(name).drop("id").collect()), key=repr) for name in T.SERVED}
    return served, sorted(W.read_sales(spark, wh.sales_table).collect(), key=repr)


def test_a_stop_after_any_step_ends_in_the_same_tables(spark, sf0001, new_warehouse):
    dumps, types, zips = T.sale_dump_rows(spark, sf0001), T.vehicle_types(spark, sf0001), T.zip_states(spark, sf0001)
    results = []
    for steps in (None, 1):
        wh = new_warehouse()
        store = CatalogServing(spark, wh.database)
        W.append_sales(T.sale_history(spark, sf0001), wh.sales_table)
        for name in T.SERVED:
            replace_table(T.read_table(spark, sf0001, T.SERVED[name]), wh.table(name))
        done = []
        while len(done) < 6:
            done += refresh_served_prices(spark, wh, store, dumps, types, zips, AS_OF, stop_after_steps=steps)
        assert done == ["import", "stage", "promote summary_base", "promote summary_by_state", "promote summary_over_time", "expire"]
        results.append(_state(spark, wh, store))
    (served, sales), (served_in_steps, sales_in_steps) = results
    assert sales == sales_in_steps
    for name, rows in served.items():
        assert len(rows) == len(served_in_steps[name])
        for one, other in zip(rows, served_in_steps[name], strict=True):
            assert all(a == (pytest.approx(b, rel=1e-9) if isinstance(b, float) else b) for a, b in zip(one, other, strict=True))
    # Months that expired from the sales are still served.
    kept = {r.year_month for r in sales}
    assert {"2024-12", "2025-5"} <= {row[1] for row in served["summary_over_time"]} - kept and "2025-7" in kept


def test_a_vanished_file_holds_up_no_other(spark, sf0001, new_warehouse, monkeypatch):
    wh = new_warehouse()
    types, zips = T.vehicle_types(spark, sf0001), T.zip_states(spark, sf0001)
    lines = T.sale_dump_rows(spark, sf0001)
    names = [r.dump_file for r in lines.select("dump_file").distinct().orderBy("dump_file").limit(3).collect()]
    first, second, third = (lines.where(F.col("dump_file") == name) for name in names)

    def stopped(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(W, "write_load", stopped)
        with pytest.raises(RuntimeError):
            I.import_dump_files_once(spark, wh, first.union(second), types, zips)
    without = second.union(third)
    assert I.import_dump_files_once(spark, wh, without, types, zips) == 1
    assert I.import_dump_files_once(spark, wh, without, types, zips) == 0
    waiting = {r.dump_file: r.missing for r in I.waiting_dump_files(spark, wh, without).collect()}
    assert waiting == {names[0]: True, names[1]: False}
    everything = first.union(second).union(third)
    assert I.import_dump_files_once(spark, wh, everything, types, zips) == 1
    assert I.waiting_dump_files(spark, wh, everything).count() == 0
    once = new_warehouse()
    I.import_dump_files_once(spark, once, everything, types, zips)
    assert sorted(W.read_sales(spark, wh.sales_table).collect(), key=repr) == sorted(W.read_sales(spark, once.sales_table).collect(), key=repr)


def test_an_import_reads_the_lines_twice(spark, new_warehouse):
    """Once to list the files and once to store their sales. The lines are made up
    for the test; some lack fields or come twice."""
    times = [dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2), None]
    line = lambda file, n, vin, day: (file, n, times[n % 3], vin, day, "100", "1000", None)
    rows = [line(f"{n % 3}.csv", n, f"1ABCDEFGXHJ{n:06}", "2025-03-01") for n in range(9)]
    rows += [line("0.csv", 3, "1ABCDEFGXHJ000003", "2025-03-01"), line("1.csv", 10, None, None), line("3.csv", 1, "1ABCDEFGXHJ000011", "March")]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    lines = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), S.DUMP_ROWS)
    types = spark.createDataFrame([("1ABCDEFGHJ", "2020", "m", "o", "t", "a")], S.VEHICLE_TYPES)
    zips = spark.createDataFrame([("00501", "NY")], S.ZIP_STATES)
    wh = new_warehouse()
    assert I.import_dump_files_once(spark, wh, lines, types, zips) == 1
    assert read.value == 2 * len(rows)
    assert {r.dump_file: r.rows for r in spark.table(wh.table(wh.load_log)).collect()} == {"0.csv": 4, "1.csv": 4, "2.csv": 3, "3.csv": 1}
    assert W.read_sales(spark, wh.sales_table).count() == 10
    assert I.import_dump_files_once(spark, wh, lines, types, zips) == 0
    assert read.value == 3 * len(rows)


@pytest.mark.parametrize("steps", [None, 1, 2, 3])
def test_late_sales_are_added_to_expired_months_once(spark, new_warehouse, steps):
    """Lines, catalog and published totals are made up for the test."""
    wh = new_warehouse()
    store = CatalogServing(spark, wh.database)
    served = [("a", "2025-3", 10, 1000, 1), ("a", "2025-4", None, None, 2), ("a", "2025-12", 10, 1000, 3), ("b", "2025-3", 5, 500, 4)]
    replace_table(spark.createDataFrame(served, "ymmt_id string, year_month string, total_records long, price_total long, id long"), wh.table("summary_over_time"))
    days = ["2025-03-01", "2025-03-02", "2025-04-01", "2025-04-02", "2025-02-01", "2025-02-02", "2025-12-01", "2025-12-02", "2025-03-03"]
    line = lambda n, day, file: (file, n, dt.datetime(2026, 1, 1), f"1ABCDEFGXHJ{n:06}", day, "100", "1000", None)
    first = spark.createDataFrame([line(n, day, "a.csv") for n, day in enumerate(days)], S.DUMP_ROWS)
    types = spark.createDataFrame([("1ABCDEFGHJ", "2020", "m", "o", "t", "a")], S.VEHICLE_TYPES)
    zips = spark.createDataFrame([("00501", "NY")], S.ZIP_STATES)

    def totals():
        return {(r.ymmt_id, r.year_month): (r.total_records, r.price_total) for r in store.read("summary_over_time").collect()}

    want = {
        ("a", "2025-2"): (2, 200),
        ("a", "2025-3"): (13, 1300),
        ("a", "2025-4"): (2, 200),
        ("a", "2025-12"): (2, 200),
        ("b", "2025-3"): (5, 500),
    }
    if steps:  # a cycle that stops is finished before one for another day begins
        publish_late_sales(spark, wh, store, first, types, zips, AS_OF, stop_after_steps=steps)
        publish_late_sales(spark, wh, store, first, types, zips, AS_OF + dt.timedelta(days=1))
    for _ in range(2):
        publish_late_sales(spark, wh, store, first, types, zips, AS_OF)
        assert totals() == want
    assert {r.year_month for r in W.read_sales(spark, wh.sales_table).collect()} == {"2025-12"}
    later = spark.createDataFrame([line(n, f"2025-03-1{n}", "b.csv") for n in (1, 2)], S.DUMP_ROWS)
    publish_late_sales(spark, wh, store, first.union(later), types, zips, AS_OF)
    assert totals() == want | {("a", "2025-3"): (15, 1500)}
