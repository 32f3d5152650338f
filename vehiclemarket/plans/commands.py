"""The summary command: clean the stored sales once, compute the three
summaries with one outlier method, and write or publish each.

The clean sales are written once and every summary reads that copy, so the
de-duplication shuffle over the whole history runs once per command. The sales
of the trailing windows are written apart, for the two summaries over them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vehiclemarket import schemas as S
from vehiclemarket.operators.clean import anchor_date, clean_sales, recent_sales
from vehiclemarket.operators.groups import materialize, row_bound
from vehiclemarket.operators.outliers import resolve_method
from vehiclemarket.plans import publish as P
from vehiclemarket.plans import summaries as SM
from vehiclemarket.sources.serving import ServingStore

# What the summaries read; VIN, zip and prefix are not written.
SUMMARIZED_COLUMNS = ["date", "price", "miles", "ymmt_id", "state", "year_month"]
SUMMARY_NAMES = ("summary_base", "summary_by_state", "summary_over_time")


def compute_summaries(
    sales: DataFrame,
    method: str | None = "z_score",
    approximate: bool = False,
    as_of: dt.date | None = None,
    clean: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The three summaries for one method, from one cleaned copy of ``sales``:
    ``clean``, if that is stored already, by month. The trailing windows end at
    ``as_of``, or else at the latest stored date."""
    method = resolve_method(method)
    anchor = as_of or anchor_date(sales)
    recent = clean
    if clean is None:
        clean = materialize(clean_sales(sales).select(SUMMARIZED_COLUMNS), "clean-sales")
        recent = materialize(recent_sales(clean, anchor).drop("year_month"), "recent-sales")
    rows = row_bound(clean)
    in_windows = rows * len(S.MONTH_WINDOWS)  # a sale counts once in each window
    return {
        "summary_base": SM.summary_base(sales, method, anchor, approximate, clean=recent, bound=in_windows),
        "summary_by_state": SM.summary_by_state(sales, method, anchor, approximate, clean=recent, bound=in_windows),
        "summary_over_time": SM.summary_over_time(sales, method, approximate, clean=clean, bound=rows),
    }


def folder_sink(root: str) -> Callable[[str, DataFrame], DataFrame]:
    """Write each summary as Parquet under ``root`` and read it back."""

    def write(name: str, df: DataFrame) -> DataFrame:
        path = f"{root.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)

    return write


def summarize_all(
    sales: DataFrame,
    sink: Callable[[str, DataFrame], DataFrame],
    method: str | None = "z_score",
    approximate: bool = False,
) -> DataFrame:
    """Compute and write the three summaries; one row per summary with its
    row count and the sum of its total_records (0 when empty)."""
    counts = []
    for name, df in compute_summaries(sales, method, approximate).items():
        written = sink(name, df)
        counts.append(
            written.agg(
                F.count(F.lit(1)).cast("bigint").alias("rows"),
                F.coalesce(F.sum("total_records"), F.lit(0)).cast("bigint").alias("records"),
            ).select(F.lit(name).alias("summary"), "rows", "records")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return materialize(out, "summary-counts")


def summarize_and_publish(
    spark: SparkSession, sales: DataFrame, store: ServingStore, method: str | None = "z_score"
) -> DataFrame:
    """Compute the three summaries and merge each into its staging table;
    serving tables stay unchanged. One row per summary: rows staged,
    from_new and old_only."""
    counts = []
    for name, df in compute_summaries(sales, method).items():
        new = materialize(df, f"new-{name}")
        staged = P.publish_summary(spark, store, name, new)
        counts.append(P.publication_counts(staged, new, name))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return materialize(out, "publish-counts")
