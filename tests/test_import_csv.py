"""Import from CSV files end to end: catalog, zip list and two dump files.

All rows below are made up for the test. They hold a malformed zip (sale 8),
an unknown vehicle (sale 4), unknown and missing zips (sales 2 and 5), a
padded vehicle id, a leading-zero zip and a conflicting duplicate (sale 1).
Sales are named by the last digit of the VIN.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from vehiclemarket.operators.clean import anchor_date, clean_sales, dedupe_sales
from vehiclemarket.operators.parse import malformed_sale_rows, parse_sale_dumps
from vehiclemarket.plans import ingest as I
from vehiclemarket.plans import warehouse as W
from vehiclemarket.sources.csv import read_sale_dumps, read_vehicle_types, read_zip_states

CATALOG = """1AAAA111KA,2019,Acme,Alpha,LX, acme_alpha_lx
2BBBB222JB,2018,Bolt,Beta,SE,bolt_beta_se
"""
ZIPS = """zipcode,state
01234,MA
98101,WA
K1A0B1,ON
"""
DUMP_A = """vin,date,price,miles,zip
1AAAA1119KA000001,2019-01-05,20000,10000,01234
1AAAA1113KA000002,2019-10-15,18000,30000,99999
2BBBB2225JB000003,2019-10-20,15000,,98101
9ZZZZ9990ZZ000004,2019-10-21,9000,80000,98101
"""
DUMP_B = """vin,date,price,miles,zip
1AAAA1119KA000001,2019-01-05,20500,10000,01234
2BBBB2225JB000005,2019-11-30,0,40000,
2BBBB2225JB000006,2019-10-22,14000,50,98101
2BBBB2225JB000007,2019-10-23,14500,51,98101
2BBBB2225JB000008,2019-10-24,13000,60000,98101-1234
"""


@pytest.fixture()
def sources(spark, tmp_path):
    (tmp_path / "ymmt_ids.csv").write_text(CATALOG)
    (tmp_path / "zipcodes.csv").write_text(ZIPS)
    dumps = tmp_path / "salerecords"
    dumps.mkdir()
    (dumps / "a.csv").write_text(DUMP_A)
    (dumps / "b.csv").write_text(DUMP_B)
    return (
        read_sale_dumps(spark, str(dumps)),
        read_vehicle_types(spark, str(tmp_path / "ymmt_ids.csv")),
        read_zip_states(spark, str(tmp_path / "zipcodes.csv")),
    )


def sale(vin: str) -> int:
    return int(vin[-1])


def test_csv_import_end_to_end(spark, sources):
    dumps, catalog, zips = sources
    assert parse_sale_dumps(dumps).count() == 8
    bad = malformed_sale_rows(dumps).collect()
    assert [(sale(r.vin), r.failed) for r in bad] == [(8, ["zip"])]

    wh = W.Warehouse(f"imports_{uuid.uuid4().hex[:8]}")
    appended = I.import_sales(spark, wh, dumps, catalog, zips).collect()
    assert len(appended) == 7
    assert {sale(r.vin) for r in appended} == {1, 2, 3, 5, 6, 7}
    states = {(sale(r.vin), r.price): r.state for r in appended}
    assert states[(1, 20000)] == "MA" and states[(2, 18000)] is None and states[(5, 0)] is None
    assert {r.ymmt_id for r in appended} == {"acme_alpha_lx", "bolt_beta_se"}

    labels = sorted(W.partition_labels(spark, wh.sales_table))
    assert labels == ["2019-1", "2019-10", "2019-11"]
    stored = W.read_sales(spark, wh.sales_table)
    assert anchor_date(stored) == dt.date(2019, 11, 30)
    deduped = dedupe_sales(stored).collect()
    assert len(deduped) == 6
    assert [r.price for r in deduped if sale(r.vin) == 1] == [20500]
    assert sorted(sale(r.vin) for r in clean_sales(stored).collect()) == [1, 2, 7]

    I.import_sales(spark, wh, dumps, catalog, zips)
    stored = W.read_sales(spark, wh.sales_table)
    assert stored.count() == 14
    assert sorted(sale(r.vin) for r in clean_sales(stored).collect()) == [1, 2, 7]
    W.drop_database(spark, wh.database)


def test_lookups_are_stored_once(spark, sources, tmp_path):
    _, catalog, zips = sources
    wh = W.Warehouse(f"lookups_{uuid.uuid4().hex[:8]}")
    W.create_database(spark, wh.database)
    I.store_lookups(spark, wh, catalog, zips)
    changed = catalog.withColumn("ymmt_id", F.lit("changed"))
    stored, stored_zips = I.store_lookups(spark, wh, changed, zips.limit(1))
    assert sorted(r.ymmt_id for r in stored.collect()) == [" acme_alpha_lx", "bolt_beta_se"]
    assert sorted(r.zipcode for r in stored_zips.collect()) == ["01234", "98101", "K1A0B1"]
    W.drop_database(spark, wh.database)
