"""Physical-plan checks and properties of the outlier operators."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math

from pyspark.sql import functions as F

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vehiclemarket import schemas as S
from vehiclemarket.jobs import history
from vehiclemarket.operators import outliers as O
from vehiclemarket.operators.clean import anchor_date, clean_sales, trailing_window_sales
from vehiclemarket.operators.enrich import enrich_sales
from vehiclemarket.operators.groups import exact_median_mad
from vehiclemarket.operators.parse import parse_sale_dumps
from vehiclemarket.sources import tables as T

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_summary_plan_is_native_and_broadcasts_statistics(spark, sf0001):
    plan = plan_of(history.summary_base_cooks_distance(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_window_bound_reaches_the_scan(spark, sf0001):
    sales = T.sale_history(spark, sf0001)
    plan = plan_of(trailing_window_sales(clean_sales(sales), anchor_date(sales)))
    assert "GreaterThan(date," in plan
    assert "partial_max" in plan  # de-duplication combines map-side


def test_enrichment_broadcasts_both_lookups(spark, sf0001):
    parsed = parse_sale_dumps(T.sale_dump_rows(spark, sf0001))
    plan = plan_of(enrich_sales(parsed, T.vehicle_types(spark, sf0001), T.zip_states(spark, sf0001)))
    assert "BroadcastHashJoin Inner" in plan and "BroadcastHashJoin LeftOuter" in plan
    assert "SortMergeJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_large_statistics_fall_back_to_a_shuffled_join(spark):
    rows = [(f"V{i}", dt.date(2019, 1, 1), 100 + i, 1000 + i, 1, "P", f"t{i % 5}", "S", "2019-1") for i in range(40)]
    df = spark.createDataFrame(rows, S.SALES)
    # Spark would still broadcast the small written table by its file size;
    # switch that off to see the fallback our own row check selects.
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        kept = O.reject_z_score(df, max_broadcast_rows=2)
        plan = plan_of(kept)
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        shuffled = sorted(r.vin for r in kept.collect())
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert shuffled == sorted(r.vin for r in O.reject_z_score(df).collect())


group = st.lists(
    st.tuples(st.integers(51, 300_000), st.integers(1, 60_000)), min_size=1, max_size=25
)


def frame(spark, groups):
    rows = []
    for g, pairs in enumerate(groups):
        for i, (miles, price) in enumerate(pairs):
            d = dt.date(2019, 1, 1) + dt.timedelta(days=i)
            rows.append((f"V{g}-{i}", d, price, miles, 1, "P", f"type{g}", "S", "2019-1"))
    return spark.createDataFrame(rows, S.SALES)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(groups=st.lists(group, min_size=1, max_size=3))
def test_survivors_are_a_subset_and_ignore_partitioning(spark, groups):
    df = frame(spark, groups)
    all_vins = {r.vin for r in df.collect()}
    for method in S.METHODS:
        a = sorted(r.vin for r in O.reject_outliers(df, method).collect())
        b = sorted(r.vin for r in O.reject_outliers(df.repartition(3), method).collect())
        assert a == b
        assert set(a) <= all_vins


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(groups=st.lists(group, min_size=1, max_size=3))
def test_histogram_median_is_the_lower_median(spark, groups):
    got = {r.ymmt_id: r for r in exact_median_mad(frame(spark, groups), ["ymmt_id"]).collect()}
    for g, pairs in enumerate(groups):
        prices = sorted(p for _, p in pairs)
        k = math.ceil(len(prices) / 2) - 1
        median = prices[k]
        mad = sorted(abs(p - median) for p in prices)[k]
        r = got[f"type{g}"]
        assert r.median_y == median and r.median_abs_deviation_y == mad and r.n == len(prices)


def test_window_prunes_month_partitions_of_a_stored_table(spark, sf0001):
    import re
    import uuid

    from vehiclemarket.functions.columns import label_month_start
    from vehiclemarket.plans import summaries as SM
    from vehiclemarket.plans import warehouse as W

    db = f"prune_{uuid.uuid4().hex[:8]}"
    W.create_database(spark, db)
    table = f"`{db}`.`sales`"
    W.append_sales(T.sale_history(spark, sf0001), table)
    sales = W.read_sales(spark, table)
    anchor = anchor_date(sales)
    pruned = SM.windowed_sales(sales, ["ymmt_id"], anchor, prune_partitions=True)
    plain = SM.windowed_sales(sales, ["ymmt_id"], anchor)
    assert sorted(pruned.collect()) == sorted(plain.collect())
    bound = sales.where(label_month_start("year_month") >= F.lit(anchor.replace(day=1)))
    scan = plan_of(clean_sales(bound))
    assert re.search(r"PartitionFilters: \[[^\]]*year_month", scan)
    W.drop_database(spark, db)


def test_both_window_summaries_read_one_copy_of_the_sales(spark):
    """The sales are made up for the test: copies, nulls, outliers and old ones."""
    from vehiclemarket.plans import summaries as SM
    from vehiclemarket.plans.commands import compute_summaries

    day = lambda n: dt.date(2025, 6, 30) - dt.timedelta(days=4 * n)
    rows = [(f"V{i}", day(i % 60), 1000 + 7 * i if i % 31 else 90_000, 1000 + i * i, 1, "P", f"t{i % 3}", "NY" if i % 2 else "CA", "2025-1") for i in range(240)]
    rows += [(*r[:6], t, s, m) for r in rows[:9] for t, s, m in ((None, "NY", "2025-1"), ("t1", None, None))]
    rows += [("W1", None, 100, 1000, 1, "P", "t1", "NY", None), ("W2", day(1), None, None, None, "P", "t1", "NY", "2025-1"), *rows[:20]]
    sales = spark.createDataFrame(rows, S.SALES)
    for method in S.METHODS:
        found = compute_summaries(sales, method)
        read = {file.rpartition("/")[0] for name in ("summary_base", "summary_by_state") for file in found[name].inputFiles()}
        assert len(read) == 1
        for name, alone in (("summary_base", SM.summary_base), ("summary_by_state", SM.summary_by_state), ("summary_over_time", SM.summary_over_time)):
            tables = [sorted((tuple(r) for r in df.collect()), key=lambda r: repr(r[:3])) for df in (found[name], alone(sales, method))]
            assert len(tables[0]) == len(tables[1]) > 0
            for one, other in zip(*tables, strict=True):
                assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) if isinstance(b, float) else a == b for a, b in zip(one, other, strict=True))
    undated = spark.createDataFrame([r for r in rows if r[1] is None], S.SALES)
    assert all(df.count() == 0 for df in compute_summaries(undated).values())
