"""Per-group statistics put back on each row, and exact or approximate group
medians, all without gathering a group's rows in one task.

Every outlier method needs statistics of a row's whole group on the row.
A window over the group keys would give them in one shuffle, but it puts a
whole group in one task; with one vehicle type holding a large share of all
sales that task would hold that share of the data. Here the aggregate is
partial (map-side) and tiny, and the rows are never shuffled for it: the
statistics are broadcast when their row count is under a limit, and joined
with a shuffle otherwise, where adaptive execution splits a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vehiclemarket.settings import DEFAULT_BROADCAST_ROWS, new_scratch_dir

# Bits of a row key that hold the row's place in its file; the others number
# the file, up to eight million.
FILE_ROW_BITS = 40


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared scratch folder and read it
    back. This cuts the lineage, so a lost executor recomputes nothing behind
    it, and later reads are columnar and pruned."""
    path = new_scratch_dir(df.sparkSession, purpose)
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)


def with_row_keys(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """``df`` with the column ``key``, another number for each row, the same
    whenever the rows are read.

    Rows of files are numbered by file and position, and only the list of
    files is written. Others are written once, as rows computed anew could get
    other numbers; so are rows that a join or an explode made of one file row.
    """
    keyed = _keyed_by_place(df, key, purpose)
    if keyed is None or not keyed.groupBy(key).count().where("count > 1").isEmpty():
        return materialize(df.withColumn(key, F.monotonically_increasing_id()), purpose)
    return keyed


def _keyed_by_place(df: DataFrame, key: str, purpose: str) -> DataFrame | None:
    """None if the rows don't come from files that number them."""
    try:
        placed = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return None
    number = F.row_number().over(Window.orderBy("_file")).cast("long")
    files = materialize(placed.select("_file").distinct().withColumn("_number", number), purpose)
    keyed = placed.join(broadcast_if_small(files), "_file")
    return keyed.select(*df.columns, (F.shiftleft("_number", FILE_ROW_BITS) + F.col("_row")).alias(key))


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    ``df`` should be materialized: counting it is then a metadata read.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def row_bound(rows: DataFrame) -> int:
    """Rows of ``rows``: an upper bound on its number of groups. On a
    materialized frame this count is answered from Parquet footers."""
    return rows.count()


def small_stats(
    stats: DataFrame,
    purpose: str,
    bound: int | None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Prepare one-row-per-group statistics for joining back to the rows.

    When ``bound`` (the rows the statistics were aggregated from) is within
    the broadcast limit, the groups are too, so the statistics are broadcast
    as they are, inside the same plan. Otherwise they are written once and
    counted, and broadcast only if that count is within the limit; a larger
    table is joined with a shuffle, where adaptive execution splits hot keys.
    """
    if bound is not None and bound <= max_broadcast_rows:
        return F.broadcast(stats)
    return broadcast_if_small(materialize(stats, purpose), max_broadcast_rows)


def join_group_stats(
    rows: DataFrame,
    stats: DataFrame,
    keys: Sequence[str],
    purpose: str = "group-stats",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    bound: int | None = None,
) -> DataFrame:
    """Inner-join one row of statistics per group onto every row of the group.

    Rows whose keys are null never match, so they drop out.
    """
    return rows.join(small_stats(stats, purpose, bound, max_broadcast_rows), list(keys), "inner")


def not_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose group keys are all present: a row with a null key has no group."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return rows.where(cond)


def lower_median_from_histogram(
    hist: DataFrame, keys: Sequence[str], value: str, count: str, out: str
) -> DataFrame:
    """Lower median of each group from a histogram (keys, value, count).

    The lower median is the ceil(n/2)-th smallest value, an actual value of the
    group. The window runs over one row per distinct value, not per row.
    """
    keys = list(keys)
    ordered = Window.partitionBy(*keys).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*keys)
    ranked = (
        hist.withColumn("_upto", F.sum(count).over(ordered))
        .withColumn("_n", F.sum(count).over(whole))
        .withColumn("_target", F.ceil(F.col("_n") / F.lit(2)))
    )
    return ranked.where(
        (F.col("_upto") >= F.col("_target")) & (F.col("_upto") - F.col(count) < F.col("_target"))
    ).select(*keys, F.col("_n").alias("n"), F.col(value).cast("double").alias(out))


def exact_median_mad(
    rows: DataFrame,
    keys: Sequence[str],
    value: str = "price",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    bound: int | None = None,
) -> DataFrame:
    """Exact lower median of ``value`` and the lower median of the absolute
    deviations from it (MAD, unscaled), per group. ``bound`` is the row count
    of ``rows`` when the caller already has it.

    Returns (keys..., n, median_y, median_abs_deviation_y).

    Both medians come from histograms: prices are whole dollars, so a group
    has at most as many histogram rows as distinct prices, however many sales
    it holds. The deviation histogram is derived from the price histogram, so
    the sales are read once.
    """
    keys = list(keys)
    bound = row_bound(rows) if bound is None else bound
    hist = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_count"))
    if bound > max_broadcast_rows:
        hist = materialize(hist, "price-histogram")
    med = lower_median_from_histogram(hist, keys, value, "_count", "median_y")
    med = small_stats(med, "group-median", bound, max_broadcast_rows)
    dev = (
        hist.join(med.select(*keys, "median_y"), keys, "inner")
        .groupBy(*keys, F.abs(F.col(value) - F.col("median_y")).alias("_dev"))
        .agg(F.sum("_count").alias("_count"))
    )
    mad = lower_median_from_histogram(dev, keys, "_dev", "_count", "median_abs_deviation_y")
    return med.join(mad.drop("n"), keys, "inner")


def approx_median_mad(
    rows: DataFrame,
    keys: Sequence[str],
    value: str = "price",
    accuracy: int = 10_000,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    bound: int | None = None,
) -> DataFrame:
    """Approximate lower median and MAD per group with mergeable quantile
    sketches (``percentile_approx``).

    Each result is an actual value whose rank is within n / ``accuracy`` of the
    exact lower median's. Sketches merge across partitions, so memory per group
    is bounded by ``accuracy``, not by the group's size.
    Returns (keys..., n, median_y, median_abs_deviation_y).
    """
    keys = list(keys)
    med = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, 0.5, accuracy).cast("double").alias("median_y"),
    )
    bound = row_bound(rows) if bound is None else bound
    med = small_stats(med, "approx-median", bound, max_broadcast_rows)
    mad = (
        rows.join(med.select(*keys, "median_y"), keys, "inner")
        .groupBy(*keys)
        .agg(
            F.percentile_approx(F.abs(F.col(value) - F.col("median_y")), 0.5, accuracy)
            .cast("double")
            .alias("median_abs_deviation_y")
        )
    )
    return med.join(mad, keys, "inner")
