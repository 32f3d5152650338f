"""Month arithmetic of the price trend, price levels, odometer readings and
arrival delays, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from vehiclemarket import schemas as S
from vehiclemarket.operators.parse import parse_sale_dumps
from vehiclemarket.operators.quality import late_sale_arrivals
from vehiclemarket.plans.market import monthly_price_level, monthly_price_trend, odometer_rollbacks


def test_trend_steps_back_across_a_year_boundary(spark):
    months = spark.createDataFrame(
        [("t", "2024-12", 2, 2000), ("t", "2025-1", 4, 4400), ("t", "2025-3", 1, 900)], S.SUMMARY_OVER_TIME
    )
    got = {r.year_month: r for r in monthly_price_trend(months).collect()}
    assert got["2025-1"].previous_mean_price == 1000 and abs(got["2025-1"].change_pct - 10.0) < 1e-9
    assert got["2024-12"].previous_mean_price is None and got["2024-12"].change_pct is None
    assert got["2025-3"].previous_mean_price is None  # nothing sold in 2025-2


def test_late_arrivals_count_delays_past_the_limit(spark):
    landed = dt.datetime(2025, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    rows = [
        ("f", 1, landed, "V1", "2025-02-28", "100", "1000", "1"),  # 1 day
        ("f", 2, landed, "V2", "2025-01-01", "100", "1000", "1"),  # 59 days
        ("f", 3, landed, "V3", "2025-03-05", "100", "1000", "1"),  # 4 days early
        ("f", 4, landed, "V4", None, "100", "1000", "1"),  # undated
    ]
    dumps = spark.createDataFrame(rows, S.DUMP_ROWS)
    got = {r.year_month: r for r in late_sale_arrivals(parse_sale_dumps(dumps, keep_dump_time=True), days=30).collect()}
    assert set(got) == {"2025-1", "2025-2", "2025-3"}
    assert (got["2025-1"].late_rows, got["2025-1"].max_delay_days) == (1, 59)
    assert (got["2025-2"].late_rows, got["2025-2"].max_delay_days) == (0, 1)
    assert (got["2025-3"].rows, got["2025-3"].max_delay_days) == (1, -4)


def test_price_level_compares_with_the_types_own_line(spark):
    # Type "a" costs 1000 on average at any mileage; "b" has too few sales.
    rows = [("a", "2025-1", 800, 100), ("a", "2025-1", 900, 100), ("a", "2025-2", 1100, 100), ("a", "2025-2", 1200, 100)]
    rows += [("a", None, 1000, 100), ("b", "2025-2", 9000, 100), ("b", "2025-2", 9000, 100)]
    sales = spark.createDataFrame(rows, "ymmt_id string, year_month string, price long, miles long")
    got = {r.year_month: (r.sales, round(r.price_level, 9)) for r in monthly_price_level(sales).collect()}
    assert got == {"2025-1": (2, 80.0), "2025-2": (2, 110.0)}


def test_rollbacks_look_at_earlier_days_of_the_same_vehicle(spark):
    day = lambda d: dt.date(2025, 1, d)
    rows = [("V1", day(1), 500), (" v1", day(2), 900), ("V1", day(3), 700), ("V1", day(4), 900), ("v1 ", day(4), 100)]
    rows += [("V2", day(9), 60), (None, day(1), 500), (None, day(2), 60), ("V3", None, 900), ("V3", day(5), 60)]
    sales = spark.createDataFrame(rows, "vin string, date date, miles long").selectExpr("*", "'t' as ymmt_id")
    got = {(r.vin, r.date.day, r.miles, r.earlier_miles) for r in odometer_rollbacks(sales).collect()}
    assert got == {("V1", 3, 700, 900), ("v1 ", 4, 100, 900)}
