"""Grouped price-outlier scoring and rejection: z-score, modified z-score and
a Cook's-distance variant.

Every method scores each row against statistics of its whole group (the row
itself included) and keeps the inliers. Statistics are partial aggregates
joined back to the rows (see ``operators.groups``), so no group is ever
gathered in one task. Rows with a null group key are dropped: such a row has
no group.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vehiclemarket import schemas as S
from vehiclemarket.operators.groups import (
    approx_median_mad,
    exact_median_mad,
    join_group_stats,
    materialize,
    not_null_keys,
    row_bound,
)
from vehiclemarket.settings import DEFAULT_BROADCAST_ROWS

DEFAULT_KEYS = ("ymmt_id",)


# -- z-score -----------------------------------------------------------------


def score_z(
    rows: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    bound: int | None = None,
) -> DataFrame:
    """Add price_mean, price_stddev (sample) and z_index = |price - mean| / sd.

    z is 0 when sd = 0 and null for a one-row group, which has no sd.
    """
    keys = list(keys)
    rows = not_null_keys(rows, keys)
    stats = rows.groupBy(*keys).agg(
        F.avg("price").alias("price_mean"), F.stddev_samp("price").alias("price_stddev")
    )
    bound = row_bound(rows) if bound is None else bound
    scored = join_group_stats(rows, stats, keys, "z-stats", max_broadcast_rows, bound)
    sd = F.col("price_stddev")
    z = F.when(sd == 0, F.lit(0.0)).otherwise(F.abs((F.col("price") - F.col("price_mean")) / sd))
    return scored.withColumn("z_index", z)


def reject_z_score(
    rows: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    bound: int | None = None,
) -> DataFrame:
    """Keep rows with z <= 3. A null z fails, so one-row groups vanish; since a
    sample z-score is at most (n - 1) / sqrt(n), groups of up to 10 rows keep
    every row."""
    cols = rows.columns
    return (
        score_z(rows, keys, max_broadcast_rows, bound)
        .where(F.col("z_index") <= F.lit(S.Z_SCORE_LIMIT))
        .select(cols)
    )


# -- modified z-score ----------------------------------------------------------


def score_mod_z(
    rows: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    approximate: bool = False,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    bound: int | None = None,
) -> DataFrame:
    """Add median_y, abs_deviation_y, median_abs_deviation_y and the signed
    modified_z_scores = 0.6745 * (price - median) / MAD, or 0 when MAD = 0.

    The median is the lower median (an actual price). ``approximate`` swaps
    the exact histogram medians for quantile sketches, for groups whose
    distinct prices are too many for one task.
    """
    keys = list(keys)
    rows = not_null_keys(rows, keys)
    bound = row_bound(rows) if bound is None else bound
    medians = (approx_median_mad if approximate else exact_median_mad)(
        rows, keys, "price", max_broadcast_rows=max_broadcast_rows, bound=bound
    ).drop("n")
    scored = join_group_stats(rows, medians, keys, "mod-z-stats", max_broadcast_rows, bound)
    deviation = F.col("price") - F.col("median_y")
    mad = F.col("median_abs_deviation_y")
    score = F.when(mad == 0, F.lit(0.0)).otherwise(F.lit(S.MOD_Z_FACTOR) * deviation / mad)
    return scored.withColumn("abs_deviation_y", F.abs(deviation)).withColumn(
        "modified_z_scores", score
    )


def reject_mod_z_score(
    rows: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    approximate: bool = False,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    bound: int | None = None,
) -> DataFrame:
    """Keep rows with |modified z| < 3.5. One-row groups are kept, and a group
    whose MAD is 0 keeps every row."""
    cols = rows.columns
    return (
        score_mod_z(rows, keys, approximate, max_broadcast_rows, bound)
        .where(F.abs("modified_z_scores") < F.lit(S.MOD_Z_LIMIT))
        .select(cols)
    )


# -- Cook's distance -------------------------------------------------------------


def _line_stats(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: n, the price-on-miles line, Sxx and mse, from one partial
    aggregation.

    The residual sum of squares of a least-squares line is Syy - Sxy^2 / Sxx
    (Syy when Sxx = 0, where the line is flat at the mean), so mse needs no
    second pass over the rows. An mse at most 1e-9 of the price variance is a
    perfect fit up to rounding and counts as 0.
    """
    n = F.count(F.lit(1))
    sxx = F.regr_sxx("price", "miles")
    syy = F.regr_syy("price", "miles")
    sxy = F.regr_sxy("price", "miles")
    slope = F.when(sxx > 0, sxy / sxx).otherwise(F.lit(0.0))
    rss = F.when(sxx > 0, syy - sxy * sxy / sxx).otherwise(syy)
    rss = F.greatest(rss, F.lit(0.0))
    var_pop = F.var_pop("price")
    mse = rss / n
    return rows.groupBy(*keys).agg(
        n.alias("_n"),
        F.avg("miles").alias("_mean_miles"),
        slope.alias("regression_slope"),
        (F.avg("price") - slope * F.avg("miles")).alias("regression_intercept"),
        sxx.alias("normxsq"),
        F.when(mse <= F.lit(S.MSE_ZERO_TOLERANCE) * var_pop, F.lit(0.0)).otherwise(mse).alias("mse"),
    )


def _cooks_distance() -> Column:
    """D = r^2 (1 - h)^2 / (2 mse h), with r the residual and h the leverage
    1/n + (x - mean x)^2 / Sxx (0 when Sxx = 0); 0 when mse, h = 0 or h = 1.

    This is the project's own variant: the textbook distance multiplies by
    h / (1 - h)^2 where this divides by it, which forgives sales at extreme
    mileage. It is kept because published results depend on it.
    """
    x, y = F.col("miles"), F.col("price")
    r = y - F.col("regression_intercept") - F.col("regression_slope") * x
    sxx = F.col("normxsq")
    h = F.when(sxx > 0, F.lit(1.0) / F.col("_n") + (x - F.col("_mean_miles")) ** 2 / sxx).otherwise(
        F.lit(0.0)
    )
    mse = F.col("mse")
    ok = (mse != 0) & (h != 0) & (h != 1)
    return F.when(ok, r * r * (F.lit(1.0) - h) ** 2 / (F.lit(2.0) * mse * h)).otherwise(F.lit(0.0))


def score_cooks_distance(
    rows: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    bound: int | None = None,
) -> DataFrame:
    """Add regression_slope, regression_intercept, normxsq, mse,
    cook_distance, cook_distance_mean and is_outlier (0 when
    D < 7 * mean D of the group, else 1).

    Two partial aggregations: the line, then the mean distance. A group whose
    distances are all 0 (two or fewer rows, constant miles or prices, or an
    exact line) has mean 0, so all its rows are outliers.
    """
    keys = list(keys)
    rows = not_null_keys(rows, keys)
    bound = row_bound(rows) if bound is None else bound
    line = _line_stats(rows, keys)
    if bound > max_broadcast_rows:
        line = materialize(line, "cooks-line")
    with_line = join_group_stats(rows, line, keys, "cooks-line", max_broadcast_rows, bound)
    mean_d = (
        with_line.withColumn("_d", _cooks_distance())
        .groupBy(*keys)
        .agg(F.avg("_d").alias("cook_distance_mean"))
    )
    # The line and the mean distance travel together in one join.
    stats = line.join(mean_d, keys, "inner")
    scored = join_group_stats(rows, stats, keys, "cooks-stats", max_broadcast_rows, bound)
    d = _cooks_distance()
    limit = F.lit(S.COOKS_FACTOR) * F.col("cook_distance_mean")
    return (
        scored.withColumn("cook_distance", d)
        .withColumn("is_outlier", F.when(F.col("cook_distance") < limit, 0).otherwise(1))
        .drop("_n", "_mean_miles")
    )


def reject_cooks_distance(
    rows: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    bound: int | None = None,
) -> DataFrame:
    """Keep rows whose distance is below 7 times their group's mean distance."""
    cols = rows.columns
    return (
        score_cooks_distance(rows, keys, max_broadcast_rows, bound)
        .where(F.col("is_outlier") == 0)
        .select(cols)
    )


# -- dispatch --------------------------------------------------------------------


def resolve_method(method: str | None) -> str:
    """'cooks_distance' and 'mod_z_score' name themselves; any other name,
    case variants included, means 'z_score'."""
    if method in ("cooks_distance", "mod_z_score", "z_score"):
        return method
    warnings.warn(f"unknown outlier method {method!r}; using z_score", stacklevel=2)
    return "z_score"


def reject_outliers(
    rows: DataFrame,
    method: str | None = "z_score",
    keys: Sequence[str] = DEFAULT_KEYS,
    approximate: bool = False,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    bound: int | None = None,
) -> DataFrame:
    """Reject price outliers within each group of ``keys`` by ``method``.

    ``bound`` is the row count of ``rows``, or a number above it, when the caller
    has one; otherwise the rows are counted first.
    """
    method = resolve_method(method)
    if method == "cooks_distance":
        return reject_cooks_distance(rows, keys, max_broadcast_rows, bound)
    if method == "mod_z_score":
        return reject_mod_z_score(rows, keys, approximate, max_broadcast_rows, bound)
    return reject_z_score(rows, keys, max_broadcast_rows, bound)
