"""Key parsed sales to a vehicle type and a state.

Both lookups are fixed-size tables (a vehicle catalog and a zip list), so
they are broadcast after a row-count check and the sales are never shuffled
for enrichment; beyond the limit the joins fall back to shuffled joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vehiclemarket import schemas as S
from vehiclemarket.functions.columns import month_label, vin_prefix, zipcode_number
from vehiclemarket.operators.groups import broadcast_if_small
from vehiclemarket.settings import DEFAULT_BROADCAST_ROWS


def vehicle_lookup(vehicle_types: DataFrame) -> DataFrame:
    """(vin_prefix, ymmt_id) per catalog row, ymmt_id without surrounding
    spaces; repeated prefixes stay repeated."""
    return vehicle_types.select("vin_prefix", F.trim("ymmt_id").alias("ymmt_id"))


def zip_lookup(zip_states: DataFrame) -> DataFrame:
    """(zip number, state) per zip-list row whose code is made only of digits."""
    return zip_states.select(zipcode_number("zipcode").alias("_zip_number"), "state").where(
        F.col("_zip_number").isNotNull()
    )


def enrich_sales(
    parsed: DataFrame,
    vehicle_types: DataFrame,
    zip_states: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add vin_prefix, ymmt_id, state and year_month to parsed sales.

    * vin_prefix: VIN characters 1-8 then 10-11, as written.
    * Vehicle type: inner join on vin_prefix; an unknown vehicle drops out
      and a repeated prefix gives one row per catalog row.
    * State: left join of the zip, as a number, to the digit-only zip codes;
      each match gives a row, no match gives one row with a null state.
    * year_month: 'YYYY-M' of the date, null for a null date.

    Other columns of ``parsed`` (such as the source line) are kept.
    """
    return _tag(parsed, vehicle_lookup(vehicle_types), zip_lookup(zip_states), "inner", max_broadcast_rows)


def _tag(
    sales: DataFrame, vehicles: DataFrame, zips: DataFrame, unknown_vehicles: str, max_broadcast_rows: int
) -> DataFrame:
    """``unknown_vehicles``: an inner join drops them, a left one keeps them."""
    vehicles = broadcast_if_small(vehicles, max_broadcast_rows)
    zips = broadcast_if_small(zips, max_broadcast_rows)
    keyed = sales.withColumn("vin_prefix", vin_prefix("vin"))
    typed = keyed.join(vehicles, "vin_prefix", unknown_vehicles)
    located = typed.join(
        zips, F.col("zip").cast("bigint") == F.col("_zip_number"), "left"
    ).drop("_zip_number")
    return located.withColumn("year_month", month_label("date"))


def import_rows(
    parsed: DataFrame,
    vehicle_types: DataFrame,
    zip_states: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Enriched sales in the stored table's column order."""
    return enrich_sales(parsed, vehicle_types, zip_states, max_broadcast_rows).select(
        S.SALE_COLUMNS
    )


def retag_rows(
    stored: DataFrame,
    vehicle_types: DataFrame,
    zip_states: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Stored sales with their types, states and month labels given anew.

    Rows equal in vin, date, price, miles and zip are one sale, whatever tags
    they had. A sale gets a row for each distinct pair of matching type and
    state, and stays, without a type, if the catalog lacks its vehicle.
    """
    sales = stored.select("vin", "date", "price", "miles", "zip").distinct()
    vehicles, zips = vehicle_lookup(vehicle_types).distinct(), zip_lookup(zip_states).distinct()
    return _tag(sales, vehicles, zips, "left", max_broadcast_rows).select(S.SALE_COLUMNS)
