"""Strict parsing of dump fields, zip-code numbers and VIN keys, on values
made up for the test, including malformed ones."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vehiclemarket import schemas as S
from vehiclemarket.functions.columns import (
    month_label,
    parse_date_text,
    parse_integer_text,
    vin_prefix,
    zipcode_number,
)
from vehiclemarket.operators.clean import dedupe_sales
from vehiclemarket.operators.parse import malformed_sale_rows, parse_sale_dumps

DATES = [
    ("2025-02-28", dt.date(2025, 2, 28)),
    ("2024-02-29", dt.date(2024, 2, 29)),
    ("2025-2-3", dt.date(2025, 2, 3)),
    ("2025-02-29", None),  # not a leap year
    ("2025-13-01", None),
    ("2025-00-10", None),
    ("2025/09/14", None),
    ("25-02-03", None),
    ("20251-01-01", None),
    ("2025-02-031", None),
    (" 2025-02-03", None),
    ("date", None),
    ("2025-02-03\n", None),
    ("0000-01-01", None),
    ("0001-01-01", dt.date(1, 1, 1)),
]

INTEGERS = [
    ("12500", 12500),
    ("-40", -40),
    ("007", 7),
    ("-0", 0),
    ("9223372036854775807", 9223372036854775807),
    ("9223372036854775808", None),  # past the 64-bit range
    ("+5", None),
    ("12,500", None),
    ("$9800", None),
    ("21500.00", None),
    ("45.2k", None),
    (" 123", None),
    ("١٢٣", None),  # non-ASCII digits
    ("12500\n", None),
    ("12500\r\n", None),
]


def test_date_text(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    got = [r.d for r in df.select(parse_date_text("t").alias("d")).collect()]
    assert got == [want for _, want in DATES]


def test_integer_text(spark):
    df = spark.createDataFrame([(t,) for t, _ in INTEGERS], "t string")
    got = [r.v for r in df.select(parse_integer_text("t", "bigint").alias("v")).collect()]
    assert got == [want for _, want in INTEGERS]
    assert spark.range(1).select(parse_integer_text(F.lit("2147483648"), "int").alias("v")).first().v is None


def test_zipcode_number(spark):
    cases = [("01234", 1234), ("00501", 501), ("501", 501), ("00000", 0), ("0000000000000000000001234", 1234),
             ("98101-1234", None), ("K1A 0B1", None), ("", None), (None, None)]
    df = spark.createDataFrame(cases, "z string, want long")
    assert [r.n for r in df.select(zipcode_number("z").alias("n")).collect()] == [w for _, w in cases]


def test_vin_prefix_and_month_label(spark):
    df = spark.createDataFrame(
        [("1AAAA1119KA000001", dt.date(2019, 3, 9)), ("short", dt.date(2019, 10, 1)), (None, None)],
        "vin string, d date",
    )
    got = [(r.p, r.m) for r in df.select(vin_prefix("vin").alias("p"), month_label("d").alias("m")).collect()]
    assert got == [("1AAAA111KA", "2019-3"), ("short", "2019-10"), (None, None)]


def test_every_dump_line_is_either_parsed_or_quarantined(spark):
    rows = [
        ("f", i, dt.datetime(2025, 7, 1), f"V{i}", d, p, m, z)
        for i, (d, p, m, z) in enumerate(
            [
                ("2025-06-01", "100", "2000", "01234"),
                ("2025-06-01", "$100", "2000", "01234"),
                (None, None, None, None),
                ("vin,date", "price", "miles", "zip"),
                ("2025-06-31", "100", "45.2k", "98101-1234"),
            ]
        )
    ]
    dumps = spark.createDataFrame(rows, S.DUMP_ROWS)
    good = {r.line_no for r in parse_sale_dumps(dumps).collect()}
    bad = {r.line_no: r.failed for r in malformed_sale_rows(dumps).collect()}
    assert good == {0, 2} and set(bad) == {1, 3, 4}
    assert bad[1] == ["price"] and bad[4] == ["date", "miles", "zip"]
    assert bad[3] == ["date", "price", "miles", "zip"]


copies = st.lists(
    st.tuples(
        st.sampled_from(["V1", "V2"]),
        st.sampled_from([dt.date(2025, 1, 1), None]),
        st.one_of(st.none(), st.integers(0, 5)),
        st.one_of(st.none(), st.integers(0, 5)),
        st.sampled_from([None, "a", "b"]),
    ),
    min_size=1,
    max_size=12,
)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=copies)
def test_dedupe_ignores_row_order_and_partitioning(spark, rows):
    full = [(v, d, p, m, 1, "P", y, "S", None if d is None else "2025-1") for v, d, p, m, y in rows]
    df = spark.createDataFrame(full, S.SALES)
    a = sorted(dedupe_sales(df).collect(), key=str)
    b = sorted(dedupe_sales(spark.createDataFrame(list(reversed(full)), S.SALES).repartition(3)).collect(), key=str)
    assert a == b
    assert len(a) == len({(v, d) for v, d, *_ in rows})


@pytest.mark.parametrize("value", ["2025-02-28", "2024-02-29"])
def test_parsed_dates_round_trip_to_month_labels(spark, value):
    df = spark.createDataFrame([(value,)], "t string")
    label = df.select(month_label(parse_date_text("t")).alias("m")).first().m
    assert label == f"{value[:4]}-{int(value[5:7])}"


def test_zip_code_followed_by_a_line_break_is_no_number(spark):
    df = spark.createDataFrame([("00501",), ("00501\n",), ("00501\r\n",)], "z string")
    assert [r.n for r in df.select(zipcode_number("z").alias("n")).collect()] == [501, None, None]
