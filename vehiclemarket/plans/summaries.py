"""The three published summaries.

* ``summary_base``: per vehicle type, over the trailing 3 and 6 months.
* ``summary_by_state``: the same per vehicle type and state. Outliers are
  judged within each state, so it is not a drill-down of the base summary.
* ``summary_over_time``: per vehicle type and sale month over all history.

Each sale is exploded into the windows that contain it, and ``month_window``
becomes one more group key: both windows are judged separately, in one pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vehiclemarket import schemas as S
from vehiclemarket.functions.aggregates import measure_aggregates
from vehiclemarket.functions.columns import label_month_start
from vehiclemarket.operators.clean import (
    anchor_date,
    clean_sales,
    trailing_window_sales,
    window_cutoffs,
)
from vehiclemarket.operators.groups import materialize, not_null_keys
from vehiclemarket.operators.outliers import reject_outliers, resolve_method
from vehiclemarket.settings import DEFAULT_BROADCAST_ROWS


def windowed_sales(
    sales: DataFrame,
    group_keys: Sequence[str],
    as_of: dt.date | None = None,
    windows: Sequence[int] = S.MONTH_WINDOWS,
    clean: DataFrame | None = None,
    prune_partitions: bool = False,
) -> DataFrame:
    """Clean sales of the trailing windows, tagged with ``month_window``, with
    null group keys removed, written once so that the outlier passes re-read
    them instead of de-duplicating again.

    The anchor is ``as_of`` or else the latest date of the whole stored table,
    before cleaning. ``clean`` may pass cleaned sales that are written already;
    they are tagged on each read rather than written again.

    ``prune_partitions`` adds a bound on the month label, so that a table
    partitioned by ``year_month`` reads only the months from the widest
    window's cutoff on, plus the partition without a label. Use it only where
    every non-null label is its row's sale month, as in tables this library
    writes.
    """
    anchor = as_of if as_of is not None else anchor_date(sales)
    if prune_partitions and anchor is not None and clean is None:
        first_month = window_cutoffs(anchor, tuple(windows))[max(windows)].replace(day=1)
        recent = label_month_start("year_month") >= F.lit(first_month)
        sales = sales.where(F.col("year_month").isNull() | recent)
    rows = clean if clean is not None else clean_sales(sales)
    tagged = not_null_keys(trailing_window_sales(rows, anchor, tuple(windows)), group_keys)
    # Only what the outlier passes and the measures read is written.
    tagged = tagged.select("date", "price", "miles", *group_keys, "month_window")
    return tagged if clean is not None else materialize(tagged, "window-sales")


def windowed_summary(
    rows: DataFrame,
    group_keys: Sequence[str],
    method: str | None = "z_score",
    approximate: bool = False,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    bound: int | None = None,
) -> DataFrame:
    """The fourteen measures per (group_keys, month_window) over the rows that
    survive outlier rejection; groups with fewer than two survivors, which
    have no standard deviation, are left out. ``bound``: see
    :func:`outliers.reject_outliers`."""
    keys = [*group_keys, "month_window"]
    kept = reject_outliers(rows, method, keys, approximate, max_broadcast_rows, bound)
    return (
        kept.groupBy(*keys)
        .agg(*measure_aggregates())
        .where(F.col("total_records") >= 2)
        .select(*[F.col(k) for k in keys], *S.MEASURE_COLUMNS)
        .withColumn("month_window", F.col("month_window").cast("int"))
    )


def summary_base(
    sales: DataFrame,
    method: str | None = "z_score",
    as_of: dt.date | None = None,
    approximate: bool = False,
    clean: DataFrame | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    prune_partitions: bool = False,
    bound: int | None = None,
) -> DataFrame:
    """Per vehicle type: the trailing 3- and 6-month market price statistics."""
    method = resolve_method(method)
    rows = windowed_sales(sales, ["ymmt_id"], as_of, clean=clean, prune_partitions=prune_partitions)
    out = windowed_summary(rows, ["ymmt_id"], method, approximate, max_broadcast_rows, bound)
    return out.select([F.col(f.name).cast(f.dataType) for f in S.SUMMARY_BASE.fields])


def summary_by_state(
    sales: DataFrame,
    method: str | None = "z_score",
    as_of: dt.date | None = None,
    approximate: bool = False,
    clean: DataFrame | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    prune_partitions: bool = False,
    bound: int | None = None,
) -> DataFrame:
    """Per vehicle type and state; sales without a state are left out."""
    method = resolve_method(method)
    rows = windowed_sales(
        sales, ["ymmt_id", "state"], as_of, clean=clean, prune_partitions=prune_partitions
    )
    out = windowed_summary(rows, ["ymmt_id", "state"], method, approximate, max_broadcast_rows, bound)
    return out.select([F.col(f.name).cast(f.dataType) for f in S.SUMMARY_BY_STATE.fields])


def monthly_sales(sales: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """Clean sales with a vehicle type and a month label.

    Without ``clean`` the sales are cleaned and written once. A ``clean``
    frame is expected to be written already (as the summary command does);
    it is filtered and pruned on each read rather than written again, which
    saves a second copy of the whole history.
    """
    if clean is not None:
        return not_null_keys(clean, ["ymmt_id", "year_month"]).select(
            "price", "miles", "ymmt_id", "year_month"
        )
    keyed = not_null_keys(clean_sales(sales), ["ymmt_id", "year_month"])
    return materialize(keyed.select("price", "miles", "ymmt_id", "year_month"), "monthly-sales")


def summary_over_time(
    sales: DataFrame,
    method: str | None = "z_score",
    approximate: bool = False,
    clean: DataFrame | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    bound: int | None = None,
) -> DataFrame:
    """Per vehicle type and sale month over all history: the survivor count
    and price total. Month labels stay as stored ('2025-3')."""
    method = resolve_method(method)
    keys = ["ymmt_id", "year_month"]
    rows = monthly_sales(sales, clean)
    kept = reject_outliers(rows, method, keys, approximate, max_broadcast_rows, bound)
    out = kept.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_records"), F.sum("price").alias("price_total")
    )
    return out.select([F.col(f.name).cast(f.dataType) for f in S.SUMMARY_OVER_TIME.fields])
