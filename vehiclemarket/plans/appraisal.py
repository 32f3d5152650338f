"""What a vehicle is worth by the published price lines, and how well each
outlier method's lines predict later sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vehiclemarket import schemas as S
from vehiclemarket.operators.clean import clean_sales
from vehiclemarket.operators.groups import broadcast_if_small, materialize
from vehiclemarket.operators.quantiles import lower_medians
from vehiclemarket.plans.summaries import windowed_sales, windowed_summary
from vehiclemarket.settings import DEFAULT_BROADCAST_ROWS

APPRAISAL_WINDOW = 6  # months


def _price_lines(published: DataFrame, keys: list[str], out: str) -> DataFrame:
    """One row per key with its published lines, the highest id first."""
    line = F.struct((-F.col("id")).alias("order"), "regression_slope", "regression_intercept", "certainty")
    lines = published.where(F.col("month_window") == APPRAISAL_WINDOW).dropna(subset=keys)
    return lines.groupBy(*keys).agg(F.sort_array(F.collect_list(line)).alias(out))


def _first_estimate(lines: str) -> Column:
    """``estimate`` and ``certainty`` of the first line that gives a finite
    price above 0 at the row's mileage; null if none does."""
    estimates = F.transform(
        lines, lambda x: F.struct((x["regression_intercept"] + x["regression_slope"] * F.col("miles")).alias("estimate"), x["certainty"].alias("certainty"))
    )
    counts = lambda x: (x["estimate"] > 0) & (x["estimate"] < float("inf"))  # NaN is above infinity
    return F.get(F.filter(estimates, counts), F.lit(0))


def appraise_vehicles(
    sales: DataFrame, by_state: DataFrame, by_type: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Estimate each vehicle's price at its mileage from the six-month price
    line of its type in its state (``source`` 'state'), or else of its type
    anywhere ('type'). A vehicle that no line fits stays, without an estimate.

    ``sales`` are imported sales; those with an impossible mileage are left out,
    and their own price has no influence. ``by_state`` and ``by_type`` are the
    published summaries with their ``id``.
    """
    low, high = S.MILES_BOUNDS_EXCLUSIVE
    state = broadcast_if_small(materialize(_price_lines(by_state, ["ymmt_id", "state"], "_state_lines"), "state-lines"), max_broadcast_rows)
    types = broadcast_if_small(materialize(_price_lines(by_type, ["ymmt_id"], "_type_lines"), "type-lines"), max_broadcast_rows)
    rows = sales.where((F.col("miles") > low) & (F.col("miles") < high)).join(state, ["ymmt_id", "state"], "left").join(types, "ymmt_id", "left")
    found = rows.withColumn("_state", _first_estimate("_state_lines")).withColumn("_type", _first_estimate("_type_lines"))
    used = F.coalesce("_state", "_type")
    source = F.when(F.col("_state").isNotNull(), F.lit("state")).when(F.col("_type").isNotNull(), F.lit("type"))
    return found.select(
        "vin", "date", "ymmt_id", "state", "miles", "price", used["estimate"].alias("estimate"), source.alias("source"), used["certainty"].alias("certainty")
    )


def outlier_method_backtest(
    sales: DataFrame, as_of: dt.date, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """How well each outlier method's six-month summary at ``as_of`` predicts
    the clean sales after that day: ``method``, ``tested_sales``,
    ``median_error`` (of the error's share of the price) and ``band_share``
    (prices within the predicted band).

    Later sales never reach a summary. All methods are tested on the same
    sales: those of types that each of them summarised.
    """
    known, later = sales.where(F.col("date") <= F.lit(as_of)), sales.where(F.col("date") > F.lit(as_of))
    rows = windowed_sales(known, ["ymmt_id"], as_of, windows=(APPRAISAL_WINDOW,))
    predictions = None
    for method in S.METHODS:
        one = windowed_summary(rows, ["ymmt_id"], method, max_broadcast_rows=max_broadcast_rows).select(
            "ymmt_id", F.struct(F.lit(method).alias("method"), "regression_slope", "regression_intercept", "price_below", "price_above").alias("line")
        )
        predictions = one if predictions is None else predictions.unionByName(one)
    by_type = predictions.groupBy("ymmt_id").agg(F.collect_list("line").alias("lines")).where(F.size("lines") == len(S.METHODS))
    lines = broadcast_if_small(materialize(by_type, "backtest-lines"), max_broadcast_rows)
    tested = clean_sales(later).select("ymmt_id", "price", "miles").join(lines, "ymmt_id").select("price", "miles", F.explode("lines").alias("line"))
    judged = materialize(
        tested.select(
            "line.method",
            (F.abs(F.col("price") - (F.col("line.regression_intercept") + F.col("line.regression_slope") * F.col("miles"))) / F.col("price")).alias("error"),
            F.col("price").between(F.col("line.price_below"), F.col("line.price_above")).alias("in_band"),
        ),
        "backtest-errors",
    )
    counts = judged.groupBy("method").agg(F.count("*").alias("tested_sales"), F.avg(F.col("in_band").cast("double")).alias("band_share"))
    methods = sales.sparkSession.createDataFrame([(m,) for m in S.METHODS], "method string")
    medians = lower_medians(judged, "method", "error")
    return methods.join(counts, "method", "left").join(medians, "method", "left").select(
        "method", F.coalesce("tested_sales", F.lit(0)).cast("bigint").alias("tested_sales"), F.col("median").alias("median_error"), "band_share"
    )
