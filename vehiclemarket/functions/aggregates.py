"""Aggregate expressions for per-group statistics.

Each is a built-in Spark aggregate, so a ``groupBy(...).agg(...)`` with them
runs a map-side partial aggregation before the shuffle and merges partial
states after it: a group's rows never need to meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vehiclemarket.functions.columns import certainty, price_above, price_below


def regression_slope(y: str = "price", x: str = "miles") -> Column:
    """Least-squares slope of y on x: Sxy / Sxx, or 0 when every x is equal.

    ``regr_slope`` merges co-moments, so the result does not depend on row
    order or partitioning.
    """
    return F.coalesce(F.regr_slope(y, x), F.lit(0.0))


def regression_line(y: str = "price", x: str = "miles") -> tuple[Column, Column]:
    """(slope, intercept) of the least-squares line of y on x; the intercept is
    mean(y) - slope * mean(x)."""
    slope = regression_slope(y, x)
    return slope, F.avg(y) - slope * F.avg(x)


def measure_aggregates(
    price: str = "price", miles: str = "miles", date: str = "date"
) -> list[Column]:
    """The fourteen published measures of a group, in published order."""
    mean = F.avg(price)
    stdev = F.stddev_samp(price)
    slope, intercept = regression_line(price, miles)
    return [
        F.min(date).alias("start_date"),
        F.max(date).alias("end_date"),
        F.count(F.lit(1)).alias("total_records"),
        mean.alias("mean"),
        stdev.alias("stdev"),
        certainty(F.count(F.lit(1))).alias("certainty"),
        F.sum(price).alias("price_total"),
        price_above(mean, stdev).alias("price_above"),
        price_below(mean, stdev).alias("price_below"),
        slope.alias("regression_slope"),
        intercept.alias("regression_intercept"),
        (F.max(price) - F.min(price)).alias("price_depriciation_total"),
        (F.max(miles) - F.min(miles)).alias("miles_depriciation"),
        F.sum(miles).alias("total_miles"),
    ]
