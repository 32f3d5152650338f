"""Jobs over the stored sale table: cleaning, outlier scores, reports and
the summaries.

Each job takes a SparkSession and the folder that holds the tables (one
``<table>.parquet`` each) and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vehiclemarket.operators import clean as C
from vehiclemarket.operators import outliers as O
from vehiclemarket.operators.groups import materialize, not_null_keys
from vehiclemarket.plans import appraisal
from vehiclemarket.plans import market as MK
from vehiclemarket.plans import reports as R
from vehiclemarket.plans import summaries as SM
from vehiclemarket.sources.tables import sale_history, vehicle_types

FIXED_ANCHOR = dt.date(2025, 5, 31)
SCORE_COLUMNS = ["vin", "date", "ymmt_id", "price", "miles"]


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales with a vehicle type, for reports that read them once."""
    return not_null_keys(C.clean_sales(sale_history(spark, data_dir)), ["ymmt_id"])


def _typed_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales with a vehicle type, written once for the passes that follow."""
    return materialize(_typed(spark, data_dir), "clean-sales")


# -- cleaning -------------------------------------------------------------------


def dedupe_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sales, one per (vin, date): the greatest copy by price, miles, zip, type, state."""
    return C.dedupe_sales(sale_history(spark, data_dir))


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sales with a positive price and 50 < miles < 3,000,000, duplicates kept."""
    return C.valid_sales(sale_history(spark, data_dir))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sales de-duplicated, then valid: the input of every summary."""
    return C.clean_sales(sale_history(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(vin, date) pairs stored more than once, with their copies and price spread."""
    return R.duplicate_conflicts(sale_history(spark, data_dir))


def latest_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The window anchor: the latest stored sale date, before any cleaning."""
    return C.latest_sale_date(sale_history(spark, data_dir))


def window_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict lower date bound of the 3- and 6-month windows."""
    return C.window_cutoffs_frame(sale_history(spark, data_dir))


def trailing_window_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales tagged with each trailing window that holds them."""
    sales = sale_history(spark, data_dir)
    return C.trailing_window_sales(C.clean_sales(sales), C.anchor_date(sales))


def count_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows, duplicates and invalid rows included."""
    return R.count_sales(sale_history(spark, data_dir))


def preview_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty stored rows for inspection, in no particular order."""
    return R.preview_sales(sale_history(spark, data_dir))


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and date range per month label, undated rows included."""
    return R.partition_inventory(sale_history(spark, data_dir))


# -- per-type statistics ----------------------------------------------------------


def group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type over clean sales: date range, count, price and miles totals."""
    return R.group_totals(_typed(spark, data_dir))


def group_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type over clean sales: mean and sample deviation of price, mean miles."""
    return R.group_moments(_typed(spark, data_dir))


def certainty_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type: confidence from the sale count, with the price band it qualifies."""
    return R.certainty_by_group(_typed(spark, data_dir))


def price_mileage_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type: least-squares line of price on miles."""
    return R.price_mileage_regression(_typed(spark, data_dir))


def regression_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type: spread of miles and mean squared residual of the price line."""
    return R.regression_error(_typed(spark, data_dir))


def group_median_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type: exact lower median price and MAD, ordered by type."""
    return R.group_median_mad(_typed_clean(spark, data_dir))


def approx_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type: sketch-based lower median price and MAD, for very large types."""
    return R.approx_group_median(_typed_clean(spark, data_dir))


# -- outliers ---------------------------------------------------------------------


def score_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean sale with its price z-score within its type."""
    return O.score_z(_typed_clean(spark, data_dir)).select(
        *SCORE_COLUMNS, "price_mean", "price_stddev", "z_index"
    )


def score_mod_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean sale with its modified z-score (median and MAD) within its type."""
    return O.score_mod_z(_typed_clean(spark, data_dir)).select(
        *SCORE_COLUMNS,
        "median_y",
        "abs_deviation_y",
        "median_abs_deviation_y",
        "modified_z_scores",
    )


def score_cooks_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean sale with its Cook's-distance score of price on miles within its type."""
    return O.score_cooks_distance(_typed_clean(spark, data_dir)).select(
        *SCORE_COLUMNS,
        "regression_slope",
        "regression_intercept",
        "normxsq",
        "mse",
        "cook_distance",
        "cook_distance_mean",
        F.col("is_outlier").cast("int").alias("is_outlier"),
    )


def reject_z_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales whose price z-score within their type is at most 3."""
    return O.reject_z_score(_typed_clean(spark, data_dir))


def reject_mod_z_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales whose modified z-score within their type is below 3.5 in absolute value."""
    return O.reject_mod_z_score(_typed_clean(spark, data_dir))


def reject_cooks_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales whose Cook's distance is below seven times their type's mean."""
    return O.reject_cooks_distance(_typed_clean(spark, data_dir))


def reject_outliers(
    spark: SparkSession, data_dir: str, method: str = "z_score", keys=("ymmt_id",)
) -> DataFrame:
    """Clean sales kept by the named outlier method within groups of ``keys``."""
    rows = materialize(C.clean_sales(sale_history(spark, data_dir)), "clean-sales")
    return O.reject_outliers(rows, method, list(keys))


def outlier_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type: clean sales and how many each outlier method keeps."""
    return R.outlier_method_comparison(_typed_clean(spark, data_dir))


# -- summaries ----------------------------------------------------------------------


def summary_base_z_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type, trailing 3 and 6 months: market price statistics after z_score rejection."""
    return SM.summary_base(sale_history(spark, data_dir), "z_score")


def summary_base_mod_z_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type, trailing 3 and 6 months: market price statistics after mod_z_score rejection."""
    return SM.summary_base(sale_history(spark, data_dir), "mod_z_score")


def summary_base_cooks_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type, trailing 3 and 6 months: market price statistics after cooks_distance rejection."""
    return SM.summary_base(sale_history(spark, data_dir), "cooks_distance")


def summary_by_state_z_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type and state, trailing windows: statistics after z_score rejection within the state."""
    return SM.summary_by_state(sale_history(spark, data_dir), "z_score")


def summary_by_state_mod_z_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type and state, trailing windows: statistics after mod_z_score rejection within the state."""
    return SM.summary_by_state(sale_history(spark, data_dir), "mod_z_score")


def summary_by_state_cooks_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type and state, trailing windows: statistics after cooks_distance rejection within the state."""
    return SM.summary_by_state(sale_history(spark, data_dir), "cooks_distance")


def summary_over_time_z_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type and sale month, all history: count and price total after z_score rejection."""
    return SM.summary_over_time(sale_history(spark, data_dir), "z_score")


def summary_over_time_mod_z_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type and sale month, all history: count and price total after mod_z_score rejection."""
    return SM.summary_over_time(sale_history(spark, data_dir), "mod_z_score")


def summary_over_time_cooks_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type and sale month, all history: count and price total after cooks_distance rejection."""
    return SM.summary_over_time(sale_history(spark, data_dir), "cooks_distance")


def summary_base_mod_z_score_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """summary_base with mod_z_score on quantile-sketch medians."""
    return SM.summary_base(sale_history(spark, data_dir), "mod_z_score", approximate=True)


def summary_base_as_of(
    spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """summary_base_z_score anchored at ``as_of`` (default: today, UTC)."""
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc).date()
    elif isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return SM.summary_base(sale_history(spark, data_dir), "z_score", as_of=as_of)


def summary_base_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """summary_base_z_score anchored at 31 May 2025, so that reruns over a
    growing table compare."""
    return summary_base_as_of(spark, data_dir, FIXED_ANCHOR)


# -- market views ---------------------------------------------------------------------


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month mean price per vehicle type, after z_score rejection."""
    over_time = SM.summary_over_time(sale_history(spark, data_dir), "z_score")
    return MK.monthly_price_trend(materialize(over_time, "monthly-summary"))


def monthly_price_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price level of each month at equal vehicle type and mileage, after z_score rejection."""
    return MK.monthly_price_level(materialize(reject_z_score(spark, data_dir), "kept-sales"))


def odometer_rollbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales of a vehicle with fewer miles than at an earlier sale."""
    return MK.odometer_rollbacks(clean_sales(spark, data_dir))


def state_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's z_score-cleaned mean price against the type's mean over all
    states, per trailing window; the sales are cleaned once for both."""
    sales = sale_history(spark, data_dir)
    anchor = C.anchor_date(sales)
    recent = C.recent_sales(C.clean_sales(sales), anchor)
    clean = materialize(recent.select("date", "price", "miles", "ymmt_id", "state"), "clean-sales")
    base = SM.summary_base(sales, "z_score", anchor, clean=clean)
    by_state = SM.summary_by_state(sales, "z_score", anchor, clean=clean)
    return MK.state_price_index(by_state, base)


def price_at_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each type's z_score-cleaned price line read at 30,000 and 60,000 miles,
    per trailing window."""
    return MK.price_at_mileage(SM.summary_base(sale_history(spark, data_dir), "z_score"))


def state_outlier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type and state over all clean sales: the share each outlier method
    rejects within the state."""
    rows = not_null_keys(C.clean_sales(sale_history(spark, data_dir)), ["ymmt_id", "state"])
    return R.outlier_share_by_state(materialize(rows.select("price", "miles", "ymmt_id", "state"), "clean-sales"))


def outlier_method_backtest(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 4, 15)) -> DataFrame:
    """How well each outlier method's summary at ``as_of`` predicts the prices of later sales."""
    return appraisal.outlier_method_backtest(sale_history(spark, data_dir), as_of)


def depreciation_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of its price each model keeps with every year of age, without price outliers."""
    return MK.depreciation_by_age(reject_z_score(spark, data_dir), vehicle_types(spark, data_dir))
