"""Inspection reports over stored or cleaned sales.

Per-type reports take clean sales with a vehicle type and apply no outlier
rejection; they are the building blocks of the summaries, shown on their own.
Every one is a single partial aggregation, except the medians.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vehiclemarket.functions.aggregates import regression_line
from vehiclemarket.functions.columns import certainty, price_above, price_below
from vehiclemarket.operators.groups import approx_median_mad, exact_median_mad
from vehiclemarket.operators.outliers import (
    reject_cooks_distance,
    reject_mod_z_score,
    reject_z_score,
)

TYPE = ["ymmt_id"]


def group_totals(clean: DataFrame) -> DataFrame:
    """Per type: first and last sale date, count, price and miles totals."""
    return clean.groupBy(*TYPE).agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("total_records"),
        F.sum("price").alias("price_total"),
        F.sum("miles").alias("total_miles"),
    )


def group_moments(clean: DataFrame) -> DataFrame:
    """Per type: mean and sample deviation of price, and mean miles."""
    return clean.groupBy(*TYPE).agg(
        F.avg("price").alias("price_mean"),
        F.stddev_samp("price").alias("price_stddev"),
        F.avg("miles").alias("mean_miles"),
    )


def certainty_by_group(clean: DataFrame) -> DataFrame:
    """Confidence from the count alone, with the price band it qualifies (null
    for a one-row type, which has no deviation)."""
    mean, sd, n = F.avg("price"), F.stddev_samp("price"), F.count(F.lit(1))
    return clean.groupBy(*TYPE).agg(
        n.alias("n"),
        certainty(n).alias("certainty"),
        price_above(mean, sd).alias("price_above"),
        price_below(mean, sd).alias("price_below"),
    )


def price_mileage_regression(clean: DataFrame) -> DataFrame:
    """Per type: the least-squares line of price on miles (slope 0 when all miles are equal)."""
    slope, intercept = regression_line("price", "miles")
    return clean.groupBy(*TYPE).agg(
        F.count(F.lit(1)).alias("n"),
        slope.alias("regression_slope"),
        intercept.alias("regression_intercept"),
    )


def regression_error(clean: DataFrame) -> DataFrame:
    """Sxx of miles and mse = residual sum of squares / n (not n - 2) of the
    price-on-miles line, with the price and miles ranges."""
    sxx = F.regr_sxx("price", "miles")
    syy = F.regr_syy("price", "miles")
    sxy = F.regr_sxy("price", "miles")
    rss = F.greatest(F.when(sxx > 0, syy - sxy * sxy / sxx).otherwise(syy), F.lit(0.0))
    return clean.groupBy(*TYPE).agg(
        sxx.alias("normxsq"),
        (rss / F.count(F.lit(1))).alias("mse"),
        (F.max("price") - F.min("price")).alias("price_range"),
        (F.max("miles") - F.min("miles")).alias("miles_range"),
    )


def group_median_mad(clean: DataFrame) -> DataFrame:
    """Exact lower median price and MAD per type, ordered by type."""
    return (
        exact_median_mad(clean, TYPE)
        .select("ymmt_id", "median_y", "median_abs_deviation_y")
        .orderBy("ymmt_id")
    )


def approx_group_median(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate lower median price and MAD per type, rank error at most
    n / accuracy, for types too large for exact medians."""
    return approx_median_mad(clean, TYPE, accuracy=accuracy).select(
        "ymmt_id", "n", "median_y", "median_abs_deviation_y"
    )


def outlier_method_comparison(clean: DataFrame) -> DataFrame:
    """Per type: clean sales, and how many each outlier method keeps."""

    def kept(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*TYPE).agg(F.count(F.lit(1)).alias(name))

    base = clean.groupBy(*TYPE).agg(F.count(F.lit(1)).alias("sales"))
    out = base
    for df, name in (
        (reject_z_score(clean, TYPE), "kept_z"),
        (reject_mod_z_score(clean, TYPE), "kept_mod_z"),
        (reject_cooks_distance(clean, TYPE), "kept_cooks"),
    ):
        out = out.join(kept(df, name), TYPE, "left")
    return out.select(
        "ymmt_id",
        "sales",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("kept_z", "kept_mod_z", "kept_cooks")],
    )


def duplicate_conflicts(sales: DataFrame) -> DataFrame:
    """(vin, date) pairs stored more than once: copies, distinct non-null
    prices and their range. A null date counts as one value."""
    return (
        sales.groupBy("vin", "date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("price").alias("prices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .where(F.col("rows") >= 2)
    )


def partition_inventory(sales: DataFrame) -> DataFrame:
    """Rows and date range per month label, the null label included."""
    return sales.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def count_sales(sales: DataFrame) -> DataFrame:
    """One row: the number of stored rows."""
    return sales.agg(F.count(F.lit(1)).alias("total"))


def preview_sales(sales: DataFrame, n: int = 20) -> DataFrame:
    """Twenty stored rows, in no particular order: a limit is the feature."""
    return sales.limit(n)


def outlier_share_by_state(clean: DataFrame) -> DataFrame:
    """Per (ymmt_id, state) over all clean sales: sales, and the share each
    outlier method rejects when judging the type within the state. High
    shares point at states whose feed prices are least reliable."""
    keys = ["ymmt_id", "state"]
    sales = clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("sales"))
    out = sales
    for df, name in (
        (reject_z_score(clean, keys), "kept_z"),
        (reject_mod_z_score(clean, keys), "kept_mod_z"),
        (reject_cooks_distance(clean, keys), "kept_cooks"),
    ):
        out = out.join(df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)), keys, "left")

    def share(kept: str) -> F.Column:
        return (F.lit(1.0) - F.coalesce(F.col(kept), F.lit(0)) / F.col("sales")).cast("double")

    return out.select(
        "ymmt_id",
        "state",
        F.col("sales").cast("bigint"),
        share("kept_z").alias("rejected_share_z"),
        share("kept_mod_z").alias("rejected_share_mod_z"),
        share("kept_cooks").alias("rejected_share_cooks"),
    )
