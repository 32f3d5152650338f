"""Publication of summaries: merge new over published, stage, promote.

The merge replaces and never deletes: a key present in the new summary takes
its new values, except that a null never overwrites a value; keys only the
published side has stay as they are, for good. Staging, not the serving
table, receives the result, so a run never overwrites what it reads.
Because the merge reads the serving table, a staged result that is never
promoted is forgotten by the next run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vehiclemarket import schemas as S
from vehiclemarket.sources.serving import ServingStore, narrow


def empty_summary(spark: SparkSession, summary: str) -> DataFrame:
    """An empty frame with the summary's declared columns."""
    return spark.createDataFrame([], S.SUMMARIES[summary][0])


def read_published(spark: SparkSession, store: ServingStore, summary: str) -> DataFrame:
    """The published summary narrowed to its declared columns (no id);
    empty when the serving table does not exist."""
    df = store.read(summary)
    return empty_summary(spark, summary) if df is None else narrow(df, summary)


def newest(new: Column, old: Column) -> Column:
    """The new value, or the published one if there is no new value."""
    return F.coalesce(new, old)


def merge_summary(old: DataFrame, new: DataFrame, summary: str, combine: Callable[[Column, Column], Column] = newest) -> DataFrame:
    """One row per key of old or new (an old key held twice merges twice);
    every other column is ``combine(new, old)``."""
    schema, keys = S.SUMMARIES[summary]
    values = [f.name for f in schema.fields if f.name not in keys]
    o = old.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in values])
    n = new.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in values])
    merged = o.join(n, keys, "full")
    return merged.select(
        *keys,
        *[combine(F.col(f"_new_{c}"), F.col(f"_old_{c}")).alias(c) for c in values],
    ).select([F.col(f.name).cast(f.dataType) for f in schema.fields])


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add ``id``: unique and non-null, with gaps, new on every export."""
    return df.withColumn("id", F.monotonically_increasing_id())


def publish_summary(
    spark: SparkSession, store: ServingStore, summary: str, new: DataFrame, combine: Callable[[Column, Column], Column] = newest
) -> DataFrame:
    """Merge ``new`` over the published summary and replace staging with it.
    The serving table is left unchanged. Returns staging as written."""
    old = read_published(spark, store, summary)
    staged = with_row_ids(merge_summary(old, narrow(new, summary), summary, combine))
    store.write_staging(summary, staged)
    return store.read_staging(summary)


def promote_staging(store: ServingStore, summary: str) -> None:
    """Replace every row of the serving table by the rows of staging."""
    store.promote(summary)


def stale_published_keys(published: DataFrame, new: DataFrame) -> DataFrame:
    """Published per-type keys the new summary lacks, which the merge keeps
    for good, with their published count and last sale date (the row with the
    larger id when a key is held twice)."""
    keys = S.SUMMARIES["summary_base"][1]
    return (
        published.join(new.select(*keys), keys, "left_anti")
        .groupBy(*keys)
        .agg(F.max_by(F.struct("total_records", "end_date"), "id").alias("_row"))
        .select(
            F.col("ymmt_id").cast("string"),
            F.col("month_window").cast("int"),
            F.col("_row.total_records").cast("bigint").alias("total_records"),
            F.col("_row.end_date").cast("date").alias("end_date"),
        )
    )


def late_month_overwrites(published: DataFrame, new: DataFrame) -> DataFrame:
    """Published months whose totals the next publication would replace by
    smaller ones: every published row of a key whose new count is lower."""
    keys = ["ymmt_id", "year_month"]
    old = published.select(
        *keys,
        F.col("total_records").alias("old_total_records"),
        F.col("price_total").alias("old_price_total"),
    )
    fresh = new.select(
        *keys,
        F.col("total_records").alias("new_total_records"),
        F.col("price_total").alias("new_price_total"),
    )
    return (
        old.join(fresh, keys, "inner")
        .where(F.col("new_total_records") < F.col("old_total_records"))
        .select(
            "ymmt_id",
            "year_month",
            F.col("old_total_records").cast("bigint"),
            F.col("new_total_records").cast("bigint"),
            F.col("old_price_total").cast("bigint"),
            F.col("new_price_total").cast("bigint"),
        )
    )


def publication_counts(staged: DataFrame, new: DataFrame, summary: str) -> DataFrame:
    """rows staged, from_new (keys of the new summary) and old_only (staged
    rows whose key only the published side has)."""
    keys = S.SUMMARIES[summary][1]
    flagged = staged.join(
        new.select(*keys).withColumn("_in_new", F.lit(True)), keys, "left"
    )
    return flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_in_new").isNull(), F.lit(1))).alias("old_only"),
    ).select(
        F.lit(summary).alias("summary"),
        F.col("rows").cast("bigint"),
        F.lit(new.count()).cast("bigint").alias("from_new"),
        F.col("old_only").cast("bigint"),
    )
