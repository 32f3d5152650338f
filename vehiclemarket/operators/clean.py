"""Cleaning: one copy per (vin, date), validity, the window anchor and the
trailing month windows."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vehiclemarket import schemas as S
from vehiclemarket.functions.columns import is_valid_sale, window_cutoff


def dedupe_sales(sales: DataFrame) -> DataFrame:
    """Keep one stored sale per (vin, date); a null date counts as one value.

    The kept copy is the greatest by price, miles, zip, ymmt_id, state, each
    descending with nulls last, so conflicting copies resolve the same way on
    every run. It runs before the validity test, so an invalid copy can
    displace a valid one.

    Written as an aggregate of ``max(struct(...))`` rather than a window: the
    map side already keeps one copy per key, so even a key repeated millions of
    times shuffles one row per input partition.
    """
    rest = [c for c in S.SALE_COLUMNS if c not in ("vin", "date", *S.DEDUPE_ORDER)]
    # Struct comparison is field by field with null lowest, so max() is
    # "descending, nulls last" on each field in turn.
    kept = F.max(F.struct(*S.DEDUPE_ORDER, *rest)).alias("kept")
    return (
        sales.groupBy("vin", "date")
        .agg(kept)
        .select("vin", "date", *[F.col(f"kept.{c}").alias(c) for c in S.SALE_COLUMNS[2:]])
        .select(S.SALE_COLUMNS)
    )


def valid_sales(sales: DataFrame) -> DataFrame:
    """Keep rows with price > 0 and 50 < miles < 3,000,000; nulls fail."""
    return sales.where(is_valid_sale())


def clean_sales(sales: DataFrame) -> DataFrame:
    """De-duplicate, then keep valid rows: the input of every summary."""
    return valid_sales(dedupe_sales(sales))


def latest_sale_date(sales: DataFrame) -> DataFrame:
    """One row: anchor, the greatest non-null date, duplicates and invalid rows
    included; null when no row is dated."""
    return sales.agg(F.max("date").alias("anchor"))


def anchor_date(sales: DataFrame) -> dt.date | None:
    """The window anchor as a value, so that window bounds become literals
    that Catalyst pushes into the scan. Only this one value reaches the driver."""
    return latest_sale_date(sales).first()["anchor"]


def window_cutoffs(anchor: dt.date | None, windows=S.MONTH_WINDOWS) -> dict[int, dt.date | None]:
    """Strict lower date bound of each trailing window, computed as Spark does
    (calendar months, day clamped to the month's end)."""
    out = {}
    for m in windows:
        if anchor is None:
            out[m] = None
            continue
        year, month = divmod(anchor.year * 12 + anchor.month - 1 - m, 12)
        month += 1
        last_day = (dt.date(year + month // 12, month % 12 + 1, 1) - dt.timedelta(days=1)).day
        out[m] = dt.date(year, month, min(anchor.day, last_day))
    return out


def window_cutoffs_frame(sales: DataFrame, windows=S.MONTH_WINDOWS) -> DataFrame:
    """One row per month_window with its cutoff, derived in Spark from the anchor."""
    lengths = F.array(*[F.lit(m) for m in windows])
    return (
        latest_sale_date(sales)
        .select("anchor", F.explode(lengths).alias("month_window"))
        .select(
            F.col("month_window").cast("int"),
            window_cutoff("anchor", F.col("month_window")).alias("cutoff"),
        )
    )


def recent_sales(clean: DataFrame, anchor: dt.date | None, windows=S.MONTH_WINDOWS) -> DataFrame:
    """The sales of the widest trailing window, which holds all others."""
    if anchor is None:
        return clean.where(F.lit(False))
    return clean.where(F.col("date") > F.lit(min(window_cutoffs(anchor, windows).values())))


def trailing_window_sales(
    clean: DataFrame, anchor: dt.date | None, windows=S.MONTH_WINDOWS
) -> DataFrame:
    """Tag each sale with every trailing window that contains it, one row per
    (sale, window), as column ``month_window``.

    A sale is in window m when date > anchor - m months; there is no upper
    bound. The widest window's bound is applied first, as a plain filter that
    reaches the Parquet scan, so older rows are never read past the scan.
    """
    if anchor is None:
        return clean.where(F.lit(False)).withColumn("month_window", F.lit(None).cast("int"))
    cut = window_cutoffs(anchor, windows)
    window = F.col("month_window")
    within = reduce(or_, [(window == F.lit(m)) & (F.col("date") > F.lit(cut[m])) for m in windows])
    every = F.explode(F.array(*[F.lit(m) for m in windows]))
    return recent_sales(clean, anchor, windows).withColumn("month_window", every).where(within)
