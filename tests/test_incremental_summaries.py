"""Stored summaries renewed month by month equal those of a full run."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from vehiclemarket import schemas as S
from vehiclemarket.plans import incremental as N
from vehiclemarket.plans import replace as R
from vehiclemarket.plans import warehouse as W
from vehiclemarket.plans.commands import compute_summaries
from vehiclemarket.sources import tables as T


@pytest.fixture
def warehouse(spark):
    wh = W.Warehouse(f"incremental_{uuid.uuid4().hex[:8]}")
    W.create_database(spark, wh.database)
    yield wh
    W.drop_database(spark, wh.database)


def _check(spark, wh):
    for name, full in compute_summaries(W.read_sales(spark, wh.sales_table)).items():
        keys = S.SUMMARIES[name][1]
        rows = [sorted((tuple(r) for r in df.collect()), key=lambda r: repr(r[: len(keys)])) for df in (spark.table(N.stored_summary(wh, name)), full)]
        assert len(rows[0]) == len(rows[1])
        for one, other in zip(*rows, strict=True):
            assert all(a == (pytest.approx(b, rel=1e-9, abs=1e-6) if isinstance(b, float) else b) for a, b in zip(one, other, strict=True))


def test_only_changed_months_are_cleaned_anew(spark, sf0001, warehouse, monkeypatch):
    sales, table = T.sale_history(spark, sf0001), warehouse.sales_table
    W.append_sales(sales.where("year_month is null or year_month <> '2025-3'"), table)
    assert len(N.renew_summaries(spark, warehouse)) > 12
    _check(spark, warehouse)
    assert N.renew_summaries(spark, warehouse) == []
    # A month arrives, with invalid copies of sales of another stored under it.
    wrong = sales.where("year_month = '2025-2'").withColumns({"price": F.lit(10**9).cast("long"), "miles": F.lit(0).cast("long"), "year_month": F.lit("2025-3")})
    W.append_sales(sales.where("year_month = '2025-3'").unionByName(wrong), table)

    def stopped(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(N, "replace_table", stopped)
        with pytest.raises(RuntimeError):
            N.renew_summaries(spark, warehouse)
    assert N.renew_summaries(spark, warehouse) == ["2025-02", "2025-03"]
    _check(spark, warehouse)
    assert spark.table(N.stored_summary(warehouse, "summary_over_time")).where("year_month = '2025-2'").count() == 0
    # Months that expire leave the summaries; compaction changes none.
    W.drop_partitions(spark, table, [spec for spec in W.partition_specs(spark, table) if spec["year_month"] == "2024-5"])
    assert N.renew_summaries(spark, warehouse) == ["2024-05"]
    R.compact_sales(spark, table)
    N.renew_summaries(spark, warehouse)
    _check(spark, warehouse)
