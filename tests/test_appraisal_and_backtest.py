"""Appraisals and the outlier methods' test on later sales, worked by hand over
sales and published lines that are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from vehiclemarket import schemas as S
from vehiclemarket.jobs import history
from vehiclemarket.operators.quantiles import lower_medians
from vehiclemarket.plans.appraisal import appraise_vehicles, outlier_method_backtest

DAY = dt.date(2025, 7, 1)
LINES = "month_window int, regression_slope double, regression_intercept double, certainty double, id long"


def test_appraisals_fall_back_from_state_to_type(spark):
    sales = [
        ("state line", "a", "NY", 1000, None),
        ("later id", "b", "NY", 1000, 0),
        ("later id gives nothing", "b", "NY", 40_000, 1),
        ("type line", "a", "TX", 1000, 1),
        ("no state", "a", None, 1000, 1),
        ("null coefficient", "c", "NY", 1000, 1),
        ("negative everywhere", "a", "NY", 2_000_000, 1),
        ("unknown type", None, "NY", 1000, 1),
        ("text differs", "A", "ny", 1000, 1),
        ("few miles", "a", "NY", 50, 1),
        ("many miles", "a", "NY", 3_000_000, 1),
        ("null miles", "a", "NY", None, 1),
    ]
    rows = spark.createDataFrame([(vin, DAY, t, state, miles, price) for vin, t, state, miles, price in sales], "vin string, date date, ymmt_id string, state string, miles long, price long")
    by_state = [("a", "NY", 6, -0.01, 9000.0, 50.0, 1), ("a", "NY", 3, 0.0, 1.0, 1.0, 9), ("b", "NY", 6, -0.1, 3000.0, 60.0, 8), ("b", "NY", 6, 0.0, 2000.0, None, 7), ("c", "NY", 6, None, 5000.0, 70.0, 2), ("c", "NY", 6, 0.0, float("inf"), 71.0, 3)]
    by_type = [("a", 6, -0.02, 8000.0, 80.0, 1), ("b", 6, 0.0, 1.0, 81.0, 2), ("c", 6, 0.0, float("nan"), 82.0, 3), (None, 6, 0.0, 5.0, 83.0, 4)]
    found = appraise_vehicles(rows, spark.createDataFrame(by_state, f"ymmt_id string, state string, {LINES}"), spark.createDataFrame(by_type, f"ymmt_id string, {LINES}"))
    nothing = (None, None, None)
    assert {r.vin: (r.estimate, r.source, r.certainty) for r in found.collect()} == {
        "state line": (8990.0, "state", 50.0),
        "later id": (2900.0, "state", 60.0),
        "later id gives nothing": (2000.0, "state", None),
        "type line": (7980.0, "type", 80.0),
        "no state": (7980.0, "type", 80.0),
        "null coefficient": nothing,
        "negative everywhere": nothing,
        "unknown type": nothing,
        "text differs": nothing,
    }


@pytest.mark.parametrize("values", [[5], [1, 2], [3, 3, 3, 3], [0.1 * k for k in range(1001)], [1e-9, 2e-9, 1.0, 1e12, 1e12], [-5, None, 7, 8]])
def test_lower_medians(spark, values):
    rng = random.Random(1)
    rows = [("a", v) for v in values] + [("b", v and -v) for v in values] + [(None, 1.0)]
    rng.shuffle(rows)
    got = {r.k: r.median for r in lower_medians(spark.createDataFrame([(k, None if v is None else float(v)) for k, v in rows], "k string, v double"), "k", "v").collect()}
    known = sorted(v for v in values if v is not None)
    assert got == {"a": known[(len(known) - 1) // 2], "b": sorted(-v for v in known)[(len(known) - 1) // 2]}


def _sales(spark, rows):
    full = [(f"V{n}", date, price, miles, None, None, t, None, None) for n, (date, price, miles, t) in enumerate(rows)]
    return spark.createDataFrame(full, S.SALES)


def test_later_sales_are_predicted_and_never_learned_from(spark):
    as_of = dt.date(2025, 4, 15)
    before, after = as_of - dt.timedelta(days=20), as_of + dt.timedelta(days=1)
    # Type a costs 10,000 less a tenth of its miles, give or take 100; b has one sale and no summary.
    known = [(before, 10_000 - m // 10 + d, m, "a") for m in range(1000, 11_000, 500) for d in (100, -100)] + [(as_of, 5000, 1000, "b"), (as_of - dt.timedelta(days=200), 1, 1000, "a")]
    later = [(after, 9500, 5000, "a"), (after, 19_000, 5000, "a"), (after, 9000, 10_000, "a"), (after, 5000, 1000, "b"), (after, 0, 1000, "a"), (None, 9000, 1000, "a")]
    rows = {r.method: r for r in outlier_method_backtest(_sales(spark, known + later), as_of).collect()}
    assert set(rows) == set(S.METHODS)
    for r in rows.values():
        assert r.tested_sales == 3 and r.median_error == pytest.approx(0, abs=1e-9) and r.band_share == pytest.approx(2 / 3)
    # Absurd later prices change what is tested, not what is predicted.
    absurd = [(after, 10**9, 5000, "a")] * 2
    for r in outlier_method_backtest(_sales(spark, known + later + absurd), as_of).collect():
        assert r.tested_sales == 5 and r.median_error == pytest.approx(0.5) and r.band_share == pytest.approx(2 / 5)
    assert {tuple(r)[1:] for r in outlier_method_backtest(_sales(spark, known), as_of).collect()} == {(0, None, None)}


def test_backtest_of_the_stored_sales(spark, sf001):
    rows = history.outlier_method_backtest(spark, sf001).collect()
    assert [r.method for r in sorted(rows)] == sorted(S.METHODS) and len({r.tested_sales for r in rows}) == 1
    assert all(r.tested_sales > 100 and 0 < r.median_error < 0.5 and 0.5 < r.band_share <= 1 for r in rows)
