"""Stored summaries that are brought up to date by cleaning only the months
whose sales changed.

A clean copy of the sales is stored by sale month. Copies of a sale share its
date, so each month can be cleaned alone. A record tells which partitions of
the sale table the copy covers and which months they hold. Partitions that came
or went since, by an import, an expiry or a compaction, give the months to clean
anew. The record is renewed last: after a stop, the same months are done again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vehiclemarket import schemas as S
from vehiclemarket.operators.clean import anchor_date, clean_sales
from vehiclemarket.operators.outliers import resolve_method
from vehiclemarket.plans import warehouse as W
from vehiclemarket.plans.commands import SUMMARIZED_COLUMNS, compute_summaries
from vehiclemarket.sources.catalog import ensure_table, replace_table, table_exists

COVERED_SCHEMA = "load_id string, year_month string, sale_month string"
UNDATED = "undated"


def stored_summary(wh: W.Warehouse, summary: str, method: str | None = "z_score") -> str:
    """The table that holds a summary for a method."""
    return wh.table(f"{summary}_{resolve_method(method)}")


def _in_months(months: list[str]) -> Column:
    """Sales of the given months, as ranges of dates that reach the scan."""

    def within(month: str) -> Column:
        if month == UNDATED:
            return F.col("date").isNull()
        year, number = map(int, month.split("-"))
        after = dt.date(year + number // 12, number % 12 + 1, 1)
        return (F.col("date") >= F.lit(dt.date(year, number, 1))) & (F.col("date") < F.lit(after))

    return reduce(lambda a, b: a | b, map(within, months))


def _clean_anew(spark: SparkSession, table: str, stored: DataFrame, months: list[str]) -> None:
    """Replace the given months of the clean copy."""
    sale_month = F.coalesce(F.date_format("date", "yyyy-MM"), F.lit(UNDATED)).alias("sale_month")
    rows = clean_sales(stored.where(_in_months(months)).select(S.SALE_COLUMNS)).select(*SUMMARIZED_COLUMNS, sale_month)
    if table_exists(spark, table):
        W.drop_partitions(spark, table, [{"sale_month": month} for month in months])
    rows.hint("rebalance", "sale_month").write.mode("append").format("parquet").partitionBy("sale_month").saveAsTable(table)


def renew_summaries(spark: SparkSession, wh: W.Warehouse, method: str | None = "z_score") -> list[str]:
    """Bring the three stored summaries of a method up to date with the stored
    sales. Returns the months that were cleaned anew; if there are none, nothing
    is touched. The result is that of a full run."""
    method = resolve_method(method)
    covered_table, clean_table = wh.table(f"covered_partitions_{method}"), wh.table(f"clean_sales_{method}")
    covered = {tuple(r) for r in ensure_table(spark, covered_table, COVERED_SCHEMA).collect()}
    present = {(spec[W.LOAD_COLUMN], spec["year_month"]) for spec in W.partition_specs(spark, wh.sales_table)}
    kept = {row for row in covered if row[:2] in present}
    new = present - {row[:2] for row in kept}
    stored = W.visible_rows(spark, wh.sales_table)
    arrived = set()
    if new:
        # A row for each new partition and month: as few as there are partitions.
        month = F.coalesce(F.date_format("date", "yyyy-MM"), F.lit(UNDATED))
        loads = stored.where(F.col(W.LOAD_COLUMN).isin(sorted({load for load, _ in new})))
        arrived = {tuple(r) for r in loads.select(W.LOAD_COLUMN, "year_month", month.alias("sale_month")).distinct().collect()} - kept
    changed = sorted({row[2] for row in arrived | (covered - kept)})
    if not changed:
        return []
    _clean_anew(spark, clean_table, stored, changed)
    # The latest stored date, at which the windows end, lies in the latest month.
    months = {row[2] for row in kept | arrived} - {UNDATED}
    as_of = anchor_date(stored.where(_in_months([max(months)]))) if months else None
    sales = stored.select(S.SALE_COLUMNS)
    for name, df in compute_summaries(sales, method, as_of=as_of, clean=spark.table(clean_table).select(SUMMARIZED_COLUMNS)).items():
        replace_table(df, stored_summary(wh, name, method))
    replace_table(spark.createDataFrame(sorted(kept | arrived, key=repr), COVERED_SCHEMA), covered_table)
    return changed
