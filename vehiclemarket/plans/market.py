"""Market views: how prices move from month to month, for each vehicle type and
for used vehicles as a whole, how each state's price compares with the type's
price over all states, and odometer readings that went back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vehiclemarket.functions.aggregates import regression_line
from vehiclemarket.functions.columns import label_month_start, month_label
from vehiclemarket.operators.groups import broadcast_if_small, lower_median_from_histogram, materialize


def monthly_price_trend(over_time: DataFrame) -> DataFrame:
    """Per (ymmt_id, year_month) of a monthly summary: sales, mean price, and
    the change in percent from the previous calendar month's mean (null when
    the type sold nothing that month).

    The previous month is found by an equi-join on its label, so no window
    gathers a type's months in one task.
    """
    months = over_time.select(
        "ymmt_id",
        "year_month",
        "total_records",
        (F.col("price_total") / F.col("total_records")).alias("mean_price"),
        month_label(F.add_months(label_month_start("year_month"), -1)).alias("_previous"),
    )
    previous = months.select(
        "ymmt_id",
        F.col("year_month").alias("_previous"),
        F.col("mean_price").alias("_previous_mean"),
    )
    change = F.when(
        F.col("_previous_mean") > 0,
        F.lit(100.0) * (F.col("mean_price") - F.col("_previous_mean")) / F.col("_previous_mean"),
    )
    return months.join(previous, ["ymmt_id", "_previous"], "left").select(
        "ymmt_id",
        "year_month",
        F.col("total_records").cast("bigint"),
        F.col("mean_price").cast("double"),
        F.col("_previous_mean").cast("double").alias("previous_mean_price"),
        change.cast("double").alias("change_pct"),
    )


def state_price_index(by_state: DataFrame, base: DataFrame) -> DataFrame:
    """Per (ymmt_id, state, month_window): the state's mean price as a
    percentage of the type's mean over all states in the same window (100 is
    on par). Only states and windows present in both summaries appear."""
    national = base.select(
        "ymmt_id", "month_window", F.col("mean").alias("national_mean"), F.col("total_records").alias("national_records")
    )
    return by_state.join(national, ["ymmt_id", "month_window"], "inner").select(
        "ymmt_id",
        "state",
        F.col("month_window").cast("int"),
        F.col("total_records").cast("bigint").alias("state_records"),
        F.col("mean").cast("double").alias("state_mean"),
        F.col("national_mean").cast("double"),
        F.when(F.col("national_mean") != 0, F.lit(100.0) * F.col("mean") / F.col("national_mean"))
        .cast("double")
        .alias("price_index"),
    )


REFERENCE_MILES = (30_000, 60_000)  # odometer readings buyers compare types at


def price_at_mileage(base: DataFrame, miles: tuple[int, ...] = REFERENCE_MILES) -> DataFrame:
    """Per (ymmt_id, month_window) of a windowed summary: the price its
    price-on-miles line gives at fixed odometer readings, one column each."""
    return base.select(
        "ymmt_id",
        F.col("month_window").cast("int"),
        F.col("total_records").cast("bigint"),
        *[
            (F.col("regression_intercept") + F.col("regression_slope") * F.lit(float(m)))
            .cast("double")
            .alias(f"price_at_{m}")
            for m in miles
        ],
    )


LEAST_SALES = 3  # fewer give no line worth comparing with
RATIO_STEPS = 100_000  # steps to a ratio of 1 in the first pass of the median


def monthly_price_level(sales: DataFrame) -> DataFrame:
    """Per month: sales, and 100 times the lower median of price over the price
    that the vehicle type's line over all months gives at the sale's miles.

    A month in which dearer types sell more is thus no dearer. Types with fewer
    than three sales, sales whose line gives no positive price, and sales
    without a month are left out. ``sales`` is read twice, so it should be
    materialized.

    The median is found in two passes, so that no task ranks a month's sales:
    first the narrow step of ratios that holds it, then its place in that step.
    """
    slope, intercept = regression_line()
    lines = (
        sales.groupBy("ymmt_id")
        .agg(F.count("*").alias("_n"), slope.alias("_slope"), intercept.alias("_intercept"))
        .where(F.col("_n") >= LEAST_SALES)
    )
    expected = F.col("_intercept") + F.col("_slope") * F.col("miles")
    ratio = F.col("price") / F.col("_expected")
    ratios = materialize(
        sales.where("year_month is not null")
        .join(lines, "ymmt_id")
        .withColumn("_expected", expected)
        .where("_expected > 0")
        .select("year_month", ratio.alias("ratio"), F.floor(ratio * RATIO_STEPS).alias("step")),
        "price-ratios",
    )
    month = Window.partitionBy("year_month")
    steps = ratios.groupBy("year_month", "step").agg(F.count("*").alias("n"))
    middle = (
        steps.withColumn("upto", F.sum("n").over(month.orderBy("step")))
        .withColumn("sales", F.sum("n").over(month))
        .withColumn("place", F.ceil(F.col("sales") / 2) - (F.col("upto") - F.col("n")))
        .where("place between 1 and n")
        .select("year_month", "step", "sales", "place")
    )
    within = Window.partitionBy("year_month").orderBy("ratio")
    return (
        ratios.join(middle, ["year_month", "step"])
        .groupBy("year_month", "sales", "place", "ratio")
        .agg(F.count("*").alias("n"))
        .withColumn("upto", F.sum("n").over(within))
        .where("upto >= place and upto - n < place")
        .select("year_month", "sales", (100 * F.col("ratio")).alias("price_level"))
    )


def odometer_rollbacks(sales: DataFrame) -> DataFrame:
    """Sales with fewer miles than the same vehicle had on an earlier day, with
    the most miles that it had before.

    A vehicle is known by its vin, whatever the spaces around it and the case
    of A to Z; sales without vin or date are left out. ``sales`` holds one row
    for each vin and day, so a vehicle has few rows.
    """
    vehicle = F.translate(F.trim("vin"), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    earlier = Window.partitionBy("_vehicle").orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -1)
    return (
        sales.where("vin is not null and date is not null")
        .withColumn("_vehicle", vehicle)
        .withColumn("earlier_miles", F.max("miles").over(earlier))
        .where("miles < earlier_miles")
        .select("vin", "date", "ymmt_id", "miles", "earlier_miles")
    )


def depreciation_by_age(sales: DataFrame, vehicle_types: DataFrame) -> DataFrame:
    """How much of its price each model keeps with age: per make, model and age
    in years, the sales, their lower median price, and that price as a
    percentage of the one at the model's lowest age.

    The catalog gives a type's make, model and year; entries that lack one, or
    whose year isn't four digits, don't count, nor do capitals and surrounding
    spaces in names. A type listed for several models counts for each. Cars sold
    before their model year have age 0. Prices are whole dollars, so a group's
    median is ranked over its different prices, not over its sales.
    """
    named = lambda name: F.translate(F.trim(name), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias(name)
    models = (
        vehicle_types.where(F.col("year").rlike(r"^[0-9]{4}\z"))
        .select(F.trim("ymmt_id").alias("ymmt_id"), named("make"), named("model"), F.col("year").cast("int").alias("built"))
        .dropna()
        .distinct()
    )
    # Counted by type first, so that the catalog meets counts instead of sales.
    prices = sales.where("date is not null").groupBy("ymmt_id", F.year("date").alias("sold"), "price").agg(F.count("*").alias("n"))
    group = ["make", "model", "age"]
    aged = prices.join(broadcast_if_small(models), "ymmt_id").withColumn("age", F.greatest(F.col("sold") - F.col("built"), F.lit(0)))
    counted = aged.groupBy(*group, "price").agg(F.sum("n").alias("n_price"))
    medians = lower_median_from_histogram(counted, group, "price", "n_price", "median_price")
    newest = F.first("median_price").over(Window.partitionBy("make", "model").orderBy("age"))
    return medians.select(
        *group, F.col("n").alias("sales"), F.col("median_price").cast("bigint"), (100 * F.col("median_price") / newest).alias("value_kept")
    )
