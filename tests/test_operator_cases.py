"""Worked cases for the statistics, outlier methods, windows, upsert,
retention and import, on small frames built here."""

from __future__ import annotations

import datetime as dt
import math
import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from vehiclemarket import schemas as S
from vehiclemarket.functions.aggregates import measure_aggregates
from vehiclemarket.functions.columns import certainty
from vehiclemarket.operators import outliers as O
from vehiclemarket.operators.clean import (
    anchor_date,
    clean_sales,
    dedupe_sales,
    trailing_window_sales,
    window_cutoffs,
)
from vehiclemarket.plans import publish as P
from vehiclemarket.plans import reports as R
from vehiclemarket.plans import summaries as SM
from vehiclemarket.plans import warehouse as W
from vehiclemarket.settings import scratch_root

DAY = dt.date(2019, 5, 1)


def sales_frame(spark, pairs, ymmt_id="t1", state="MA", start=DAY):
    """One sale per (miles, price) pair, on consecutive days."""
    rows = []
    for i, (miles, price) in enumerate(pairs):
        d = start + dt.timedelta(days=i)
        rows.append((f"VIN{i:05d}", d, price, miles, 1234, "P", ymmt_id, state, f"{d.year}-{d.month}"))
    return spark.createDataFrame(rows, S.SALES)


def approx(a, b, tol=1e-6):
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


G1 = [(100, 1000), (200, 900), (300, 700), (400, 600)]


def test_g1_measures(spark):
    r = sales_frame(spark, G1).agg(*measure_aggregates()).first()
    assert r.total_records == 4 and r.price_total == 3200
    assert approx(r.mean, 800) and approx(r.stdev, 182.574186)
    assert approx(r.certainty, 65)
    assert approx(r.price_below, 526.138721) and approx(r.price_above, 1073.861279)
    assert approx(r.regression_slope, -1.4) and approx(r.regression_intercept, 1150)
    assert r.price_depriciation_total == 400 and r.miles_depriciation == 300
    assert r.total_miles == 1000
    assert r.start_date == DAY and r.end_date == DAY + dt.timedelta(days=3)


def test_g1_measures_do_not_depend_on_partitioning(spark):
    df = sales_frame(spark, G1)
    a = df.agg(*measure_aggregates()).first()
    b = df.repartition(4).agg(*measure_aggregates()).first()
    c = df.orderBy(F.desc("price")).coalesce(1).agg(*measure_aggregates()).first()
    for x in (b, c):
        assert approx(a.regression_slope, x.regression_slope, 1e-12)
        assert approx(a.stdev, x.stdev, 1e-12)


def test_g2_cooks_diagnostics(spark):
    scored = O.score_cooks_distance(sales_frame(spark, G1)).orderBy("miles").collect()
    assert all(approx(r.normxsq, 50000) and approx(r.mse, 500) for r in scored)
    got = [r.cook_distance for r in scored]
    for g, want in zip(got, [0.012857, 1.47, 1.47, 0.012857]):
        assert approx(g, want, 1e-4)
    assert approx(7 * scored[0].cook_distance_mean, 5.19, 1e-4)
    assert all(r.is_outlier == 0 for r in scored)


def test_g3_constant_miles(spark):
    df = sales_frame(spark, [(100, 10), (100, 20), (100, 60)])
    r = df.agg(*measure_aggregates()).first()
    assert r.regression_slope == 0.0 and approx(r.regression_intercept, 30)
    assert O.reject_cooks_distance(df).count() == 0


def test_g4_certainty(spark):
    df = spark.createDataFrame([(n,) for n in (1, 2, 4, 25, 39, 40)], "n long")
    got = [r.c for r in df.select(certainty("n").alias("c")).collect()]
    for g, want in zip(got, [25, 44.289322, 65, 95, 98.987185, 99]):
        assert approx(g, want)


def prices(spark, values, **kw):
    return sales_frame(spark, [(1000 + 10 * i, p) for i, p in enumerate(values)], **kw)


def test_z1_too_small_to_reject(spark):
    scored = O.score_z(prices(spark, [100] * 9 + [10000])).collect()
    assert approx(max(r.z_index for r in scored), 2.846050)
    assert O.reject_z_score(prices(spark, [100] * 9 + [10000])).count() == 10


def test_z2_just_large_enough(spark):
    df = prices(spark, [100] * 10 + [10000])
    assert approx(max(r.z_index for r in O.score_z(df).collect()), 3.015113)
    kept = O.reject_z_score(df)
    assert kept.count() == 10 and kept.where("price = 10000").count() == 0


def test_m1_lower_median(spark):
    df = prices(spark, [10, 20, 30, 1000])
    scored = O.score_mod_z(df).orderBy("price").collect()
    assert all(r.median_y == 20 and r.median_abs_deviation_y == 10 for r in scored)
    for r, want in zip(scored, [-0.6745, 0, 0.6745, 66.101]):
        assert approx(r.modified_z_scores, want)
    assert sorted(r.price for r in O.reject_mod_z_score(df).collect()) == [10, 20, 30]


def test_m2_zero_mad_keeps_all(spark):
    df = prices(spark, [100, 100, 100, 9999])
    assert all(r.modified_z_scores == 0 for r in O.score_mod_z(df).collect())
    assert O.reject_mod_z_score(df).count() == 4


def test_m3_low_outlier(spark):
    df = prices(spark, [1, 100, 101, 102, 103])
    scored = {r.price: r for r in O.score_mod_z(df).collect()}
    assert scored[1].median_y == 101 and scored[1].median_abs_deviation_y == 1
    assert approx(scored[1].modified_z_scores, -67.45)
    assert sorted(r.price for r in O.reject_mod_z_score(df).collect()) == [100, 101, 102, 103]


def test_median_matches_approximate_within_rank_bound(spark):
    df = prices(spark, list(range(1, 202)))
    exact = O.score_mod_z(df).first()
    appr = O.score_mod_z(df, approximate=True).first()
    assert exact.median_y == 101
    assert abs(appr.median_y - exact.median_y) <= 0.0001 * 201 + 1


def line(extra_at=None, extra=6000):
    out = []
    for i in range(1, 13):
        price = 20000 - 500 * i + (extra if i == extra_at else 0)
        out.append((1000 * i, price))
    return out


def test_c1_mid_range_outlier(spark):
    df = sales_frame(spark, line(6))
    scored = {r.miles: r for r in O.score_cooks_distance(df).collect()}
    assert approx(scored[6000].cook_distance, 54.008583, 1e-5)
    assert approx(7 * scored[6000].cook_distance_mean, 32.977887, 1e-5)
    kept = O.reject_cooks_distance(df)
    assert kept.count() == 11 and kept.where("miles = 6000").count() == 0


def test_c2_high_leverage_outlier_is_forgiven(spark):
    df = sales_frame(spark, line(12))
    scored = {r.miles: r for r in O.score_cooks_distance(df).collect()}
    assert approx(scored[12000].cook_distance, 7.133822, 1e-5)
    assert approx(7 * scored[12000].cook_distance_mean, 8.808067, 1e-5)
    assert O.reject_cooks_distance(df).count() == 12


def test_c3_perfect_fit_loses_every_row(spark):
    assert O.reject_cooks_distance(sales_frame(spark, line())).count() == 0


def test_e1_one_row(spark):
    df = sales_frame(spark, [(100, 1000)])
    assert O.reject_z_score(df).count() == 0
    assert O.reject_mod_z_score(df).count() == 1
    assert O.reject_cooks_distance(df).count() == 0
    assert SM.summary_over_time(df, "mod_z_score").count() == 1
    assert SM.summary_base(df, "mod_z_score").count() == 0


def test_e2_two_rows(spark):
    df = sales_frame(spark, [(100, 1000), (200, 900)])
    assert O.reject_z_score(df).count() == 2
    assert O.reject_mod_z_score(df).count() == 2
    assert O.reject_cooks_distance(df).count() == 0


def test_e3_null_state_is_absent_from_state_summary(spark):
    df = sales_frame(spark, G1, state=None).unionByName(sales_frame(spark, G1, ymmt_id="t2"))
    for method in S.METHODS:
        states = {r.state for r in SM.summary_by_state(df, method).collect()}
        assert None not in states


def test_null_keys_are_dropped(spark):
    df = sales_frame(spark, G1, ymmt_id=None)
    for method in S.METHODS:
        assert O.reject_outliers(df, method).count() == 0


def test_unknown_method_means_z_score(spark):
    df = prices(spark, [100] * 10 + [10000])
    with pytest.warns(UserWarning):
        assert O.reject_outliers(df, "COOKS_DISTANCE").count() == 10
    with pytest.warns(UserWarning):
        assert O.reject_outliers(df, "").count() == 10


@pytest.mark.parametrize(
    "anchor, out_day, in_day",
    [
        (dt.date(2019, 5, 31), dt.date(2019, 2, 28), dt.date(2019, 3, 1)),
        (dt.date(2019, 2, 28), dt.date(2018, 11, 28), dt.date(2018, 11, 29)),
    ],
)
def test_window_edges(spark, anchor, out_day, in_day):
    assert window_cutoffs(anchor, (3,))[3] == out_day
    spark_cut = spark.range(1).select(F.add_months(F.lit(anchor), -3).alias("c")).first().c
    assert spark_cut == out_day
    df = spark.createDataFrame(
        [(f"V{i}", d, 1000, 100, 1, "P", "t", "S", "x") for i, d in enumerate((out_day, in_day, anchor))],
        S.SALES,
    )
    tagged = trailing_window_sales(df, anchor, (3,)).collect()
    assert sorted(r.date for r in tagged) == [in_day, anchor]


def test_window_cutoffs_match_spark_for_many_anchors(spark):
    anchors = [dt.date(2018, 1, 1) + dt.timedelta(days=i) for i in range(0, 800, 7)]
    df = spark.createDataFrame([(a,) for a in anchors], "a date")
    got = df.select("a", F.add_months("a", -3).alias("c3"), F.add_months("a", -6).alias("c6")).collect()
    for r in got:
        cut = window_cutoffs(r.a)
        assert cut[3] == r.c3 and cut[6] == r.c6


def test_dedupe_keeps_greatest_copy_before_validity(spark):
    d = dt.date(2019, 5, 1)
    rows = [
        ("V1", d, 20000, 10000, 1, "P", "t", "S", "2019-5"),
        ("V1", d, 20500, None, 1, "P", "t", "S", "2019-5"),  # higher price, invalid miles
        ("V2", None, 100, 1000, 1, "P", "t", "S", None),
        ("V2", None, 200, 1000, 1, "P", "t", "S", None),
    ]
    df = spark.createDataFrame(rows, S.SALES)
    kept = {(r.vin, r.date): r for r in dedupe_sales(df).collect()}
    assert len(kept) == 2
    assert kept[("V1", d)].price == 20500 and kept[("V2", None)].price == 200
    assert clean_sales(df).count() == 1  # V1's kept copy is invalid, so it vanishes


def test_anchor_comes_from_uncleaned_rows(spark):
    rows = [
        ("V1", dt.date(2019, 5, 1), 1000, 100, 1, "P", "t", "S", "2019-5"),
        ("V2", dt.date(2019, 9, 9), 0, None, 1, "P", "t", "S", "2019-9"),
    ]
    assert anchor_date(spark.createDataFrame(rows, S.SALES)) == dt.date(2019, 9, 9)


def test_empty_sales_give_empty_summaries(spark):
    empty = spark.createDataFrame([], S.SALES)
    assert anchor_date(empty) is None
    for method in S.METHODS:
        assert SM.summary_base(empty, method).count() == 0
        assert SM.summary_over_time(empty, method).count() == 0


def test_k1_upsert(spark):
    schema = S.SUMMARY_OVER_TIME
    old = spark.createDataFrame([("a", "2019-1", 5, 500), ("b", "2019-1", 2, 200)], schema)
    new = spark.createDataFrame([("b", "2019-1", 3, None), ("c", "2019-1", 1, 90)], schema)
    merged = P.with_row_ids(P.merge_summary(old, new, "summary_over_time")).collect()
    got = {r.ymmt_id: (r.total_records, r.price_total) for r in merged}
    assert got == {"a": (5, 500), "b": (3, 200), "c": (1, 90)}
    assert len({r.id for r in merged}) == 3


def test_upsert_keeps_duplicate_old_keys_and_is_idempotent(spark):
    schema = S.SUMMARY_OVER_TIME
    old = spark.createDataFrame([("a", "2019-1", 5, 500), ("a", "2019-1", 6, 600)], schema)
    new = spark.createDataFrame([("a", "2019-1", 1, None)], schema)
    once = P.merge_summary(old, new, "summary_over_time")
    assert sorted((r.total_records, r.price_total) for r in once.collect()) == [(1, 500), (1, 600)]
    twice = P.merge_summary(once, new, "summary_over_time")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_k2_first_publish(spark, tmp_path):
    from vehiclemarket.sources.serving import FolderServing

    store = FolderServing(spark, {"summary_base": str(tmp_path / "absent")}, str(tmp_path / "staging"))
    new = SM.summary_base(sales_frame(spark, G1), "z_score")
    staged = P.publish_summary(spark, store, "summary_base", new)
    assert staged.count() == new.count() == 2  # both windows hold all four sales
    assert staged.columns == [f.name for f in S.SUMMARY_BASE.fields] + ["id"]
    assert staged.where("id IS NULL").count() == 0


def test_x1_retention(spark):
    db = f"retention_{uuid.uuid4().hex[:8]}"
    W.create_database(spark, db)
    table = f"`{db}`.`sales`"
    rows = []
    for i, label in enumerate(["2018-12", "2019-1", "2019-2", "2019-8", "2019-10", None]):
        year_month = label
        d = None if label is None else dt.date(int(label[:4]), int(label[5:]), 3)
        rows.append((f"V{i}", d, 1000, 100, 1, "P", "t", "S", year_month))
    W.append_sales(spark.createDataFrame(rows, S.SALES), table)
    report = {r.year_month: r.kept for r in W.expire_partitions(spark, table, dt.date(2019, 8, 15)).collect()}
    assert report == {"2018-12": False, "2019-1": False, "2019-2": True, "2019-8": True, "2019-10": True, None: True}
    left = {r.year_month for r in spark.table(table).collect()}
    assert left == {"2019-2", "2019-8", "2019-10", None}
    W.drop_table(spark, table)
    W.drop_table(spark, table)
    W.drop_database(spark, db)
    W.drop_database(spark, db)


def test_as_of_anchor_has_no_upper_bound(spark):
    """A sale after as_of still counts: windows only bound from below."""
    rows = [
        (f"V{i}", d, 1000 + 10 * i, 100 + i, 1, "P", "t", "S", f"{d.year}-{d.month}")
        for i, d in enumerate([dt.date(2019, 1, 20), dt.date(2019, 3, 10), dt.date(2019, 4, 1), dt.date(2019, 9, 9)])
    ]
    df = spark.createDataFrame(rows, S.SALES)
    out = {r.month_window: r for r in SM.summary_base(df, "z_score", as_of=dt.date(2019, 4, 30)).collect()}
    assert out[3].total_records == 3 and out[3].end_date == dt.date(2019, 9, 9)
    assert out[6].total_records == 4 and out[6].start_date == dt.date(2019, 1, 20)


def test_method_comparison_counts_what_each_method_keeps(spark):
    """One price of eleven stands out (z 3.02); the others are equal, so their
    MAD is 0, and equal miles leave every Cook's distance at 0."""
    df = sales_frame(spark, [(1000, 100)] * 10 + [(1000, 10000)])
    assert [tuple(r) for r in R.outlier_method_comparison(df).collect()] == [("t1", 11, 10, 11, 0)]


@pytest.mark.parametrize("master, warehouse, fails", [
    ("local[2]", "file:/tmp/warehouse", False),
    ("yarn", "hdfs://store/warehouse", False),
    ("yarn", "file:/tmp/warehouse", True),
])
def test_scratch_folder_is_shared_on_a_cluster(master, warehouse, fails):
    conf = {"spark.sql.warehouse.dir": warehouse}
    session = SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default=None: conf.get(key, default)),
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    if fails:
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            scratch_root(session)
    else:
        assert scratch_root(session) == f"{warehouse}/_scratch"
