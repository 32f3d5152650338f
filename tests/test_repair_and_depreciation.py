"""Repaired dump lines and prices by age, worked by hand over lines, sales and a
catalog that are made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from vehiclemarket import schemas as S
from vehiclemarket.operators.repair import recovered_sales, repair_lines
from vehiclemarket.plans import ingest as I
from vehiclemarket.plans import warehouse as W
from vehiclemarket.plans.market import depreciation_by_age
from vehiclemarket.settings import new_scratch_dir

LANDED = dt.datetime(2025, 7, 1)
VIN = "1ABCDEFGXHJ000001"


def lines(spark, rows):
    full = [("may.csv", n, LANDED, *row) for n, row in enumerate(rows, 1)]
    return spark.createDataFrame(full, S.DUMP_ROWS)


@pytest.mark.parametrize(
    "text, want",
    [
        ("$12,345", "12345"),
        (" 12345.00 ", "12345"),
        ("45.2k", "45200"),
        ("45.2000K", "45200"),
        ("-0.5k", "-0500"),
        ("7k", "7000"),
        ("12.5", "12.5"),
        ("1.2345k", "1.2345k"),
        ("12.", "12."),
        ("k", "k"),
        ("", ""),
        (None, None),
    ],
)
def test_numbers_are_repaired_only_if_whole(spark, text, want):
    row = repair_lines(lines(spark, [(VIN, "2025/05/02", text, text, "10001-1234")])).first()
    assert (row.price, row.miles, row.date, row.zip) == (want, want, "2025-05-02", "10001")


def test_dropped_lines_are_repaired_and_stored_once(spark):
    dump = lines(
        spark,
        [
            (VIN, "2025-05-02", "9000", "1000", "501"),  # the import keeps it
            (f" {VIN.lower()} ", "2025-05-02", "9000", "1000", "501"),
            (VIN, "2025/5/3", "$9,100", "1.5k", "00501-1234"),
            (VIN, "2025-05-04", "9200", "1000", "unknown"),
            (VIN, "2025-05-05", "cheap", "1000", "501"),
            ("9XXXXXXXXXX000001", "2025-05-06", "9000", "1000", "501"),
            (None, "2025-05-07", "9000", "1000", "501"),
        ],
    )
    types = spark.createDataFrame([("1ABCDEFGHJ", "2020", "m", "o", "t", " a ")], S.VEHICLE_TYPES)
    zips = spark.createDataFrame([("00501", "NY")], S.ZIP_STATES)
    wh = W.Warehouse(f"repaired_{uuid.uuid4().hex[:8]}")
    bad = new_scratch_dir(spark, "unusable")
    for _ in range(2):
        found = I.recover_dropped_sales(spark, wh, dump, types, zips, bad).collect()
        assert sorted((r.line_no, r.vin, r.date.day, r.price, r.miles, r.zip, r.ymmt_id, r.state) for r in found) == [
            (2, VIN, 2, 9000, 1000, 501, "a", "NY"),
            (3, VIN, 3, 9100, 1500, 501, "a", "NY"),
            (4, VIN, 4, 9200, 1000, None, "a", None),
        ]
        assert W.read_sales(spark, wh.sales_table).count() == 3
        assert sorted(r.line_no for r in spark.read.parquet(bad).collect()) == [5, 6, 7]
    I.import_dump_files_once(spark, wh, dump, types, zips)
    assert W.read_sales(spark, wh.sales_table).count() == 4
    W.drop_database(spark, wh.database)


def test_only_dropped_lines_are_repaired(spark):
    """The repair is done once, on written lines, and isn't moved before the
    import's own filter, where it would run for every line."""
    dump = lines(spark, [(VIN, "2025-05-02", "9000", "1000", "501"), (VIN, "2025/5/3", "$9,100", "1.5k", "501")])
    types = spark.createDataFrame([("1ABCDEFGHJ", "2020", "m", "o", "t", "a")], S.VEHICLE_TYPES)
    found = recovered_sales(dump, types, spark.createDataFrame([("00501", "NY")], S.ZIP_STATES))
    assert [r.line_no for r in found.collect()] == [2]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "translate(" not in plan and "regexp_extract(" not in plan


def test_prices_by_age_are_compared_with_the_newest(spark):
    sold = [("a", 2021, 100), ("a", 2021, 300), ("a", 2021, 200), ("a", 2021, 400), ("b", 2019, 500), ("a", 2023, 150), ("a", None, 1), (None, 2021, 1), ("c", 2021, 1)]
    sales = spark.createDataFrame([(t, year and dt.date(year, 12, 31), price) for t, year, price in sold], "ymmt_id string, date date, price long")
    catalog = [("2021", " Ford", "F1 ", "a "), ("2021", "FORD", "f1", "a"), ("2020", "ford", "f1", "b"), ("2020", "kia", "k", "a"), ("20x1", "ford", "f1", "c"), ("2020", None, "f1", "c"), (None, "ford", "f1", "c")]
    types = spark.createDataFrame([(None, year, make, model, None, t) for year, make, model, t in catalog], S.VEHICLE_TYPES)
    assert {tuple(r) for r in depreciation_by_age(sales, types).collect()} == {
        ("ford", "f1", 0, 5, 300, 100.0),  # with b, sold before its year
        ("ford", "f1", 2, 1, 150, 50.0),
        ("kia", "k", 1, 4, 200, 100.0),
        ("kia", "k", 3, 1, 150, 75.0),
    }
