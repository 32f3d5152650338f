"""Data-quality reports on the dumps and the lookup tables: what the import
silently drops, multiplies or mis-dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vehiclemarket.functions.columns import is_valid_sale, month_label, vin_prefix, zipcode_number
from vehiclemarket.operators.enrich import vehicle_lookup, zip_lookup
from vehiclemarket.operators.groups import broadcast_if_small
from vehiclemarket.operators.parse import utc_date, with_parsed_fields
from vehiclemarket.settings import DEFAULT_BROADCAST_ROWS


def unknown_vehicle_sales(
    parsed: DataFrame, vehicle_types: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Parsed sales whose VIN prefix is in no catalog row (a null VIN has a
    null prefix and matches nothing)."""
    prefixes = broadcast_if_small(
        vehicle_types.select("vin_prefix").distinct(), max_broadcast_rows
    )
    keyed = parsed.select("dump_file", "line_no", "vin", vin_prefix("vin").alias("vin_prefix"))
    return keyed.join(prefixes, "vin_prefix", "left_anti").select(
        "dump_file", "line_no", "vin", "vin_prefix"
    )


def unmatched_zip_sales(
    parsed: DataFrame, zip_states: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Parsed sales that get no state: the zip is null ('missing') or equals
    no digit-only zip code as a number ('unknown')."""
    numbers = broadcast_if_small(
        zip_lookup(zip_states).select("_zip_number").distinct(), max_broadcast_rows
    )
    return (
        parsed.join(numbers, F.col("zip").cast("bigint") == F.col("_zip_number"), "left_anti")
        .select(
            "dump_file",
            "line_no",
            "zip",
            F.when(F.col("zip").isNull(), F.lit("missing")).otherwise(F.lit("unknown")).alias("reason"),
        )
    )


def vehicle_prefix_conflicts(vehicle_types: DataFrame) -> DataFrame:
    """Catalog prefixes held by two or more rows, with their distinct trimmed
    vehicle types sorted by code point."""
    return (
        vehicle_types.groupBy("vin_prefix")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set(F.trim("ymmt_id"))).alias("ymmt_ids"),
        )
        .where(F.col("rows") >= 2)
    )


def zip_code_conflicts(zip_states: DataFrame) -> DataFrame:
    """Digit-only zip codes, as numbers, held by two or more rows, with their
    distinct states sorted by code point ('00501' and '501' are one zip)."""
    return (
        zip_states.select(zipcode_number("zipcode").try_cast("int").alias("zip"), "state")
        .where(F.col("zip").isNotNull())
        .groupBy("zip")
        .agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_set("state")).alias("states"))
        .where(F.col("rows") >= 2)
    )


def future_dated_sales(parsed_with_time: DataFrame) -> DataFrame:
    """Parsed sales dated after the UTC calendar day their file landed."""
    return parsed_with_time.where(F.col("date") > utc_date("dump_time")).select(
        "dump_file", "line_no", "vin", "date", "dump_time"
    )


def late_sale_arrivals(parsed_with_time: DataFrame, days: int = 31) -> DataFrame:
    """Per sale month: dated sales, those that landed more than ``days`` days
    after the sale, and the largest delay (negative when all are
    future-dated)."""
    delay = F.datediff(utc_date("dump_time"), F.col("date"))
    return (
        parsed_with_time.where(F.col("date").isNotNull())
        .select(month_label("date").alias("year_month"), delay.alias("_delay"))
        .groupBy("year_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_delay") > days, F.lit(1))).alias("late_rows"),
            F.max("_delay").cast("int").alias("max_delay_days"),
        )
    )


def dump_file_quality(
    dump_rows: DataFrame,
    vehicle_types: DataFrame,
    zip_states: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """One row per dump file: lines, malformed lines, unknown vehicles, sales
    without a state, and the rows the import appends from it.

    One pass over the dump lines: each line is joined to the number of
    catalog rows of its prefix and of zip rows of its zip (lookups
    pre-aggregated, then broadcast), which gives every count, fan-out
    included, without running the import.
    """
    prefix_counts = broadcast_if_small(
        vehicle_lookup(vehicle_types).groupBy("vin_prefix").agg(F.count(F.lit(1)).alias("_types")),
        max_broadcast_rows,
    )
    zip_counts = broadcast_if_small(
        zip_lookup(zip_states).groupBy("_zip_number").agg(F.count(F.lit(1)).alias("_zips")),
        max_broadcast_rows,
    )
    lines = (
        with_parsed_fields(dump_rows)
        .withColumn("_ok", F.col("well_formed"))
        .withColumn("vin_prefix", vin_prefix("vin"))
        .join(prefix_counts, "vin_prefix", "left")
        .join(zip_counts, F.col("p_zip").cast("bigint") == F.col("_zip_number"), "left")
    )
    types = F.coalesce(F.col("_types"), F.lit(0))
    zips = F.coalesce(F.col("_zips"), F.lit(0))
    ok = F.col("_ok")
    return lines.groupBy("dump_file").agg(
        F.min("dump_time").alias("dump_time"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~ok, F.lit(1))).alias("malformed"),
        F.count(F.when(ok & (types == 0), F.lit(1))).alias("unknown_vehicle"),
        F.count(F.when(ok & (zips == 0), F.lit(1))).alias("no_state"),
        F.coalesce(
            F.sum(F.when(ok, types * F.greatest(zips, F.lit(1)))), F.lit(0)
        ).cast("bigint").alias("imported"),
    )


def price_band_position(
    imported: DataFrame, served_base: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Place each valid imported sale below, within or above its type's
    published six-month band. Sales whose type has no such band are left out;
    a band published twice gives two rows."""
    bands = broadcast_if_small(
        served_base.where(
            (F.col("month_window") == 6)
            & F.col("price_below").isNotNull()
            & F.col("price_above").isNotNull()
        ).select("ymmt_id", "price_below", "price_above"),
        max_broadcast_rows,
    )
    position = (
        F.when(F.col("price") < F.col("price_below"), F.lit("below"))
        .when(F.col("price") > F.col("price_above"), F.lit("above"))
        .otherwise(F.lit("within"))
    )
    return (
        imported.where(is_valid_sale())
        .join(bands, "ymmt_id", "inner")
        .select("vin", "date", "ymmt_id", "price", "price_below", "price_above", position.alias("position"))
    )


def dump_line_repeats(parsed_with_time: DataFrame) -> DataFrame:
    """Per dump file: parsed lines, those that repeat a (vin, date) already
    delivered by an earlier line (an earlier landing, or an earlier line of
    the same file), and how many of those repeats carry a different price
    from the first delivery.

    The first delivery of each key is a partial aggregate (min of the landing
    position), joined back to the lines, so copies of a key never have to
    meet in one task however many there are.
    """
    position = F.struct("dump_time", "dump_file", "line_no")
    dated = parsed_with_time.where(F.col("vin").isNotNull() & F.col("date").isNotNull())
    first = dated.groupBy("vin", "date").agg(
        F.min(position).alias("_first"), F.min_by("price", position).alias("_first_price")
    )
    lines = dated.join(first, ["vin", "date"], "inner")
    repeat = position > F.col("_first")
    changed = repeat & ~F.col("price").eqNullSafe(F.col("_first_price"))
    per_file = lines.groupBy("dump_file").agg(
        F.count(F.when(repeat, F.lit(1))).alias("repeats"),
        F.count(F.when(changed, F.lit(1))).alias("price_changes"),
    )
    totals = parsed_with_time.groupBy("dump_file").agg(
        F.min("dump_time").alias("dump_time"), F.count(F.lit(1)).alias("lines")
    )
    return totals.join(per_file, "dump_file", "left").select(
        "dump_file",
        "dump_time",
        F.col("lines").cast("bigint"),
        F.coalesce("repeats", F.lit(0)).cast("bigint").alias("repeats"),
        F.coalesce("price_changes", F.lit(0)).cast("bigint").alias("price_changes"),
    )
