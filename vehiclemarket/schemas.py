"""Declared schemas, column lists and the constants of the pricing rules.

Every table has a fixed schema declared here; nothing is inferred from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Vehicle catalog: a headerless six-column CSV, all text.
VEHICLE_TYPES = T.StructType(
    [
        T.StructField("vin_prefix", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("make", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("trim", T.StringType()),
        T.StructField("ymmt_id", T.StringType()),
    ]
)

# Zip-code to state list: a CSV with a header, both columns text so that
# leading zeros survive.
ZIP_STATES = T.StructType(
    [
        T.StructField("zipcode", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)

# One raw line of a sale dump, every sale field still text.
DUMP_ROWS = T.StructType(
    [
        T.StructField("dump_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("dump_time", T.TimestampType()),
        T.StructField("vin", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("miles", T.StringType()),
        T.StructField("zip", T.StringType()),
    ]
)

# A parsed sale as declared for the dumps.
RAW_SALE = T.StructType(
    [
        T.StructField("vin", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("price", T.LongType()),
        T.StructField("miles", T.LongType()),
        T.StructField("zip", T.IntegerType()),
    ]
)

# The stored sale table, partitioned by year_month.
SALES = T.StructType(
    list(RAW_SALE.fields)
    + [
        T.StructField("vin_prefix", T.StringType()),
        T.StructField("ymmt_id", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("year_month", T.StringType()),
    ]
)
SALE_COLUMNS = [f.name for f in SALES.fields]
RAW_SALE_FIELDS = ["date", "price", "miles", "zip"]

# The fourteen measures of every windowed summary, in published order.
# Two names are misspelt on purpose: they are the published column names.
MEASURES = T.StructType(
    [
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("total_records", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("stdev", T.DoubleType()),
        T.StructField("certainty", T.DoubleType()),
        T.StructField("price_total", T.LongType()),
        T.StructField("price_above", T.DoubleType()),
        T.StructField("price_below", T.DoubleType()),
        T.StructField("regression_slope", T.DoubleType()),
        T.StructField("regression_intercept", T.DoubleType()),
        T.StructField("price_depriciation_total", T.LongType()),
        T.StructField("miles_depriciation", T.LongType()),
        T.StructField("total_miles", T.LongType()),
    ]
)
MEASURE_COLUMNS = [f.name for f in MEASURES.fields]

SUMMARY_BASE = T.StructType(
    [
        T.StructField("ymmt_id", T.StringType()),
        T.StructField("month_window", T.IntegerType()),
    ]
    + list(MEASURES.fields)
)
SUMMARY_BY_STATE = T.StructType(
    [
        T.StructField("ymmt_id", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("month_window", T.IntegerType()),
    ]
    + list(MEASURES.fields)
)
SUMMARY_OVER_TIME = T.StructType(
    [
        T.StructField("ymmt_id", T.StringType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("total_records", T.LongType()),
        T.StructField("price_total", T.LongType()),
    ]
)

# Summary name -> (schema, merge key) of each published summary.
SUMMARIES = {
    "summary_base": (SUMMARY_BASE, ["ymmt_id", "month_window"]),
    "summary_by_state": (SUMMARY_BY_STATE, ["ymmt_id", "state", "month_window"]),
    "summary_over_time": (SUMMARY_OVER_TIME, ["ymmt_id", "year_month"]),
}

# Pricing-rule constants.
MONTH_WINDOWS = (3, 6)  # trailing windows, in calendar months
MIN_PRICE_EXCLUSIVE = 0  # a valid price is strictly above this
MILES_BOUNDS_EXCLUSIVE = (50, 3_000_000)  # a valid mileage lies strictly between
Z_SCORE_LIMIT = 3.0  # inlier when z <= 3
MOD_Z_FACTOR = 0.6745  # scales a deviation over the MAD to a normal z-score
MOD_Z_LIMIT = 3.5  # inlier when |modified z| < 3.5
COOKS_FACTOR = 7.0  # inlier when D < 7 * mean(D) of the group
MSE_ZERO_TOLERANCE = 1e-9  # mse at most this share of the price variance counts as 0
PRICE_BAND_WIDTH = 1.5  # band = mean +/- 1.5 standard deviations
CERTAINTY_BOUNDS = (0.25, 0.99)  # clamp of 1.15 - 1/sqrt(n)
CERTAINTY_OFFSET = 1.15
RETENTION_MONTHS = 6  # months kept before the current one

# Dedupe order: the kept copy of a (vin, date) is the greatest by these
# columns, each descending with nulls last.
DEDUPE_ORDER = ["price", "miles", "zip", "ymmt_id", "state"]

METHODS = ("z_score", "mod_z_score", "cooks_distance")
