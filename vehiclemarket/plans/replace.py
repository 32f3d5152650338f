"""Replace the stored sales by a new version of themselves.

The sale table keeps one partition per month and load. A replacement is first
planned with the loads that it replaces, then written as one new load, then
committed by a single appended record, and at last the old loads are dropped.
Readers (``warehouse.read_sales``) see the old loads until the commit and the
new one from then on. After a stop, the next replacement settles the last one:
an uncommitted one is undone, a committed one loses its old loads. Imports may
go on meanwhile: loads that weren't planned for replacement stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vehiclemarket import schemas as S
from vehiclemarket.operators.clean import dedupe_sales
from vehiclemarket.operators.enrich import retag_rows
from vehiclemarket.operators.groups import materialize
from vehiclemarket.plans import warehouse as W
from vehiclemarket.settings import DEFAULT_BROADCAST_ROWS
from vehiclemarket.sources.catalog import replace_table

COMPACT = "compact"


def settle(spark: SparkSession, table: str) -> None:
    """Finish what a stopped replacement left: drop the old loads if the new one
    was committed, and otherwise the new one."""
    for replacement in W.open_replacements(spark, table):
        W.drop_loads(spark, table, replacement.hidden)
        W.record_replacement(spark, table, replacement.load_id, "finished")


def replace_loads(spark: SparkSession, table: str, loads: list[str], rewrite: Callable[[DataFrame], DataFrame], new: str, in_place: bool = False) -> None:
    """Store ``rewrite(sales of the loads)`` as the load ``new`` in place of them.
    ``in_place``: see :func:`warehouse.write_load`."""
    W.record_replacement(spark, table, new, "planned", loads)
    old = spark.table(table).where(F.col(W.LOAD_COLUMN).isin(loads)).select(S.SALE_COLUMNS)
    W.write_load(rewrite(old), table, new, in_place)
    W.record_replacement(spark, table, new, "committed")
    settle(spark, table)


def replace_sales(spark: SparkSession, table: str, rewrite: Callable[[DataFrame], DataFrame], kind: str) -> None:
    """Store ``rewrite(stored sales)`` in place of the stored sales."""
    settle(spark, table)
    loads = sorted({spec[W.LOAD_COLUMN] for spec in W.partition_specs(spark, table)})
    replace_loads(spark, table, loads, rewrite, W.new_load_id(kind))


def month_counts(spark: SparkSession, table: str, name: str) -> DataFrame:
    """Stored rows for each month label, in the column ``name``."""
    return materialize(W.read_sales(spark, table).groupBy("year_month").agg(F.count("*").alias(name)), "month-counts")


def month_changes(spark: SparkSession, table: str, before: DataFrame) -> DataFrame:
    """``before`` (``year_month``, ``rows_before``) with ``rows_after``, the rows
    stored now."""
    after = month_counts(spark, table, "rows_after").withColumnRenamed("year_month", "label")
    return before.join(after, F.col("year_month").eqNullSafe(F.col("label")), "left").select(
        "year_month", "rows_before", F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after")
    )


def compact_sales(spark: SparkSession, table: str) -> DataFrame:
    """Keep one row per sale, as every summary does before it counts, and merge
    each month's small files into few.

    Every import adds its dumps' rows and files, so the table grows with each.
    No summary changes, now or after further imports. A table with nothing new
    since the last compaction is left as it is. Returns ``year_month``,
    ``rows_before`` and ``rows_after`` for each month label stored before.
    """
    settle(spark, table)
    before = month_counts(spark, table, "rows_before")
    loads = {spec[W.LOAD_COLUMN] for spec in W.partition_specs(spark, table)}
    if len(loads) > 1 or not all(load.startswith(f"{COMPACT}-") for load in loads):
        replace_sales(spark, table, dedupe_sales, COMPACT)
    return month_changes(spark, table, before)


def retag_sales(
    spark: SparkSession,
    wh: W.Warehouse,
    vehicle_types: DataFrame,
    zip_states: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Give every stored sale its vehicle type and state anew, after the catalog
    or the zip list was corrected; both stored lists are replaced as well.

    No sale is lost: one whose vehicle the catalog lacks stays without a type.
    After a stop, run it again with the same lists. Returns the stored sales.
    """
    replace_table(vehicle_types, wh.table(wh.vehicle_types))
    replace_table(zip_states, wh.table(wh.zip_states))
    catalog, zips = spark.table(wh.table(wh.vehicle_types)), spark.table(wh.table(wh.zip_states))
    replace_sales(spark, wh.sales_table, lambda old: retag_rows(old, catalog, zips, max_broadcast_rows), "retag")
    return W.read_sales(spark, wh.sales_table)
