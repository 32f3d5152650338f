"""Streaming from a folder where dealer CSV dumps land, on small dump files
made up for the test; a stop and restart between files loses and repeats
nothing."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import functions as F

from vehiclemarket import schemas as S
from vehiclemarket.plans import warehouse as W
from vehiclemarket.streaming import ingest as STREAM

CATALOG = [("1AAAA111KA", "2019", "Acme", "Alpha", "LX", " acme_alpha_lx")]
ZIPS = [("01234", "MA")]
FIRST = """vin,date,price,miles,zip
1AAAA1119KA000001,2019-01-05,20000,10000,01234
1AAAA1113KA000002,2019-01-15,18000,30000,99999
1AAAA1113KA000003,2019-01-16,$18000,30000,01234
"""
SECOND = """vin,date,price,miles,zip
1AAAA1119KA000001,2019-01-05,20500,10000,01234
1AAAA1114KA000004,2019-02-01,17000,40000,01234
"""


def test_csv_dumps_stream_into_the_sale_table_and_totals(spark, tmp_path):
    catalog = spark.createDataFrame(CATALOG, S.VEHICLE_TYPES)
    zips = spark.createDataFrame(ZIPS, S.ZIP_STATES)
    landing = tmp_path / "landing"
    landing.mkdir()
    wh = W.Warehouse(f"stream_{uuid.uuid4().hex[:8]}")
    W.create_database(spark, wh.database)
    totals = str(tmp_path / "totals")
    for i, text in enumerate((FIRST, SECOND)):
        (landing / f"dump_{i}.csv").write_text(text)
        time.sleep(1.1)  # files land one after another
        STREAM.start_sale_import(
            spark, str(landing), wh, catalog, zips, str(tmp_path / "ck-import"), source_format="csv"
        ).awaitTermination()
        STREAM.start_monthly_totals(
            spark, str(landing), catalog, zips, totals, str(tmp_path / "ck-totals"), source_format="csv"
        ).awaitTermination()
    stored = W.read_sales(spark, wh.sales_table)
    assert sorted((r.vin[-1], r.price, r.state) for r in stored.collect()) == [
        ("1", 20000, "MA"),
        ("1", 20500, "MA"),
        ("2", 18000, None),
        ("4", 17000, "MA"),
    ]
    got = {(r.ymmt_id, r.year_month): (r.total_records, r.price_total) for r in STREAM.latest_totals(spark, totals).collect()}
    # Sale 1's later copy (20500) replaces the first in its month.
    assert got == {("acme_alpha_lx", "2019-1"): (2, 38500), ("acme_alpha_lx", "2019-2"): (1, 17000)}
    assert stored.where(F.col("year_month").isNull()).count() == 0
    W.drop_database(spark, wh.database)


def _totals_of(spark, tmp_path, *dumps):
    """Totals after each of the dumps has landed and been taken."""
    catalog, zips = spark.createDataFrame(CATALOG, S.VEHICLE_TYPES), spark.createDataFrame(ZIPS, S.ZIP_STATES)
    landing, found = tmp_path / "landing", []
    landing.mkdir()
    for i, lines in enumerate(dumps):
        (landing / f"dump_{i}.csv").write_text("\n".join(["vin,date,price,miles,zip", *lines]) + "\n")
        time.sleep(1.1)
        STREAM.start_monthly_totals(
            spark, str(landing), catalog, zips, str(tmp_path / "totals"), str(tmp_path / "ck"), source_format="csv"
        ).awaitTermination()
        found.append([(r.total_records, r.price_total) for r in STREAM.latest_totals(spark, str(tmp_path / "totals")).collect()])
    return found


def test_a_repeated_copy_is_not_counted_twice(spark, tmp_path):
    first = "1AAAA1119KA000001,2019-01-05,20000,30000,01234"
    other = "1AAAA1119KA000001,2019-01-05,19000,,01234"
    assert _totals_of(spark, tmp_path, [first, other], [first]) == [[(1, 20000)], [(1, 20000)]]


def test_a_sale_displaced_by_an_invalid_copy_leaves_the_totals(spark, tmp_path):
    sale = "1AAAA1119KA000001,2019-01-05,20000,30000,01234"
    dearer = "1AAAA1119KA000001,2019-01-05,21000,,01234"
    assert _totals_of(spark, tmp_path, [sale], [dearer]) == [[(1, 20000)], []]


def _many_small_dumps(tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(101):
        (landing / f"dump_{i}.csv").write_text(f"vin,date,price,miles,zip\n1AAAA1119KA{i:06},2019-01-05,20000,10000,01234\n")
    return str(landing)


def test_many_small_dumps_are_imported_as_one_load(spark, tmp_path):
    catalog, zips = spark.createDataFrame(CATALOG, S.VEHICLE_TYPES), spark.createDataFrame(ZIPS, S.ZIP_STATES)
    wh = W.Warehouse(f"stream_{uuid.uuid4().hex[:8]}")
    W.create_database(spark, wh.database)
    STREAM.start_sale_import(
        spark, _many_small_dumps(tmp_path), wh, catalog, zips, str(tmp_path / "ck"), source_format="csv"
    ).awaitTermination()
    assert W.read_sales(spark, wh.sales_table).count() == 101
    assert len(W.partition_specs(spark, wh.sales_table)) == 1
    W.drop_database(spark, wh.database)


def test_each_month_of_a_batch_gets_few_files(spark, tmp_path):
    catalog, zips = spark.createDataFrame(CATALOG, S.VEHICLE_TYPES), spark.createDataFrame(ZIPS, S.ZIP_STATES)
    totals = tmp_path / "totals"
    STREAM.start_monthly_totals(
        spark, _many_small_dumps(tmp_path), catalog, zips, str(totals), str(tmp_path / "ck"), source_format="csv"
    ).awaitTermination()
    assert [(r.total_records, r.price_total) for r in STREAM.latest_totals(spark, str(totals)).collect()] == [(101, 2_020_000)]
    assert len(list((totals / "copies").rglob("*.parquet"))) <= STREAM.FILES_PER_MONTH
