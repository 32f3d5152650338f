"""Serving stores, and the rank bound of the approximate medians."""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.sql import functions as F

from vehiclemarket import schemas as S
from vehiclemarket.jobs import history
from vehiclemarket.plans import publish as P
from vehiclemarket.plans import warehouse as W
from vehiclemarket.sources.serving import CatalogServing, FolderServing


def summary_rows(spark, rows):
    full = []
    for ymmt_id, window, n in rows:
        full.append((ymmt_id, window, dt.date(2019, 1, 1), dt.date(2019, 2, 1), n, 1.0, 1.0, 25.0, n, 2.5, -0.5, 0.0, 1.0, 0, 0, n))
    return spark.createDataFrame(full, S.SUMMARY_BASE)


def test_catalog_serving_stages_and_promotes(spark):
    db = f"serving_{uuid.uuid4().hex[:8]}"
    W.create_database(spark, db)
    store = CatalogServing(spark, db)
    assert store.read("summary_base") is None
    first = P.publish_summary(spark, store, "summary_base", summary_rows(spark, [("a", 3, 5), ("a", 6, 9)]))
    assert first.count() == 2
    P.promote_staging(store, "summary_base")
    second = P.publish_summary(spark, store, "summary_base", summary_rows(spark, [("b", 3, 2)]))
    assert sorted((r.ymmt_id, r.month_window) for r in second.collect()) == [("a", 3), ("a", 6), ("b", 3)]
    P.promote_staging(store, "summary_base")
    P.promote_staging(store, "summary_base")
    served = store.read("summary_base")
    assert sorted(served.collect()) == sorted(store.read_staging("summary_base").collect())
    W.drop_database(spark, db)


def test_folder_serving_reads_missing_table_as_empty(spark, tmp_path):
    store = FolderServing(spark, {"summary_base": str(tmp_path / "nothing")}, str(tmp_path / "staging"))
    published = P.read_published(spark, store, "summary_base")
    assert published.count() == 0
    assert published.schema == S.SUMMARY_BASE


def test_approximate_medians_stay_within_their_rank_bound(spark, sf001):
    approx = {r.ymmt_id: r for r in history.approx_group_median(spark, sf001).collect()}
    clean = history._typed_clean(spark, sf001)
    prices = {
        r.ymmt_id: sorted(r.p)
        for r in clean.groupBy("ymmt_id").agg(F.collect_list("price").alias("p")).collect()
    }
    for ymmt_id, values in prices.items():
        n = len(values)
        a = approx[ymmt_id]
        assert a.n == n
        target = math.ceil(n / 2)
        slack = 0.0001 * n + 1
        ranks = [i + 1 for i, v in enumerate(values) if v == a.median_y]
        assert ranks and min(abs(r - target) for r in ranks) <= slack
        deviations = sorted(abs(v - a.median_y) for v in values)
        ranks = [i + 1 for i, v in enumerate(deviations) if v == a.median_abs_deviation_y]
        assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_approximate_summary_is_close_to_exact(spark, sf001):
    exact = {(r.ymmt_id, r.month_window): r.total_records for r in history.summary_base_mod_z_score(spark, sf001).collect()}
    approx = {
        (r.ymmt_id, r.month_window): r.total_records
        for r in history.summary_base_mod_z_score_approx(spark, sf001).collect()
    }
    assert set(exact) == set(approx)
    assert sum(abs(exact[k] - approx[k]) for k in exact) <= 0.01 * sum(exact.values())


def test_jdbc_read_failure_is_an_error_not_an_empty_history(spark):
    """A serving database that cannot be reached must not read as "nothing
    published": the next promotion would then drop the published history.
    The URL names no real database and no driver for it exists."""
    import pytest

    from vehiclemarket.sources.serving import JdbcServing

    store = JdbcServing(spark, "jdbc:nosuchdb://nowhere.invalid/serving")
    with pytest.raises(Exception):
        P.read_published(spark, store, "summary_base")


def test_only_a_missing_table_reads_as_nothing_published(spark, monkeypatch):
    """The errors are made up for the test, of the Java classes that a
    database's driver and Spark throw."""
    import pytest
    from pyspark.errors.exceptions.captured import UnknownException

    from vehiclemarket.sources.serving import JdbcServing

    java = spark._jvm.java
    store = JdbcServing(spark, "jdbc:nosuchdb://nowhere.invalid/serving")

    def fail_with(state, wrapped):
        cause = java.sql.SQLException("made up", state)
        error = UnknownException(origin=java.lang.RuntimeException("reading failed", cause) if wrapped else cause)

        def fail(table):
            raise error

        monkeypatch.setattr(store, "_reader", fail)

    for wrapped in (False, True):
        fail_with("42S02", wrapped)
        assert store.read("summary_base") is None
        for state in ("08001", "42000"):
            fail_with(state, wrapped)
            with pytest.raises(UnknownException):
                store.read("summary_base")
