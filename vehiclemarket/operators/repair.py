"""Repair of dump lines that the import drops for how they are written.

Feeds spell numbers as ``$12,345`` or ``45.2k``, dates with slashes, and VINs in
lower case. Such lines are malformed or name no known vehicle, so the import
leaves them out. Here their fields are rewritten as the sale schema expects
them; nothing is guessed, and a line that still doesn't fit stays out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vehiclemarket.functions.columns import parse_integer_text, vin_prefix
from vehiclemarket.operators.enrich import enrich_sales
from vehiclemarket.operators.groups import broadcast_if_small, materialize
from vehiclemarket.operators.parse import FIELD_TYPES, parse_sale_dumps, with_parsed_fields
from vehiclemarket.settings import DEFAULT_BROADCAST_ROWS

LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NUMBER = r"^(-?[0-9]+)(?:\.([0-9]+))?([kK]?)\z"


def _whole_number(text: Column) -> Column:
    """'$12,345.0' as '12345' and '45.2k' as '45200'. Digits are moved as text,
    so nothing is rounded; a number that isn't whole stays as it is."""
    plain = F.translate(text, "$,", "")
    whole, decimals, thousands = [F.regexp_extract(plain, NUMBER, group) for group in (1, 2, 3)]
    decimals = F.regexp_replace(decimals, r"0+\z", "")
    moved = F.when(thousands == "", F.lit(0)).otherwise(F.lit(3))
    fits = (whole != "") & (F.length(decimals) <= moved)
    return F.when(fits, F.concat(whole, F.rpad(decimals, moved, F.lit("0")))).otherwise(plain)


def repair_lines(dump_rows: DataFrame) -> DataFrame:
    """Dump lines with each field rewritten as the sale schema expects it.

    Spaces around a field go; ``a`` to ``z`` in a VIN become capitals; slashes in
    a date become dashes; ``$`` and ``,`` leave numbers, which may end in ``.0``
    or in a ``k`` for thousands. A nine-digit zip keeps its first five digits, and
    one that is still malformed becomes null, since a sale needs none.
    """
    zip_text = F.regexp_replace(F.trim("zip"), r"^([0-9]{5})-[0-9]{4}\z", "$1")
    return dump_rows.withColumns(
        {
            "vin": F.translate(F.trim("vin"), LOWER, UPPER),
            "date": F.translate(F.trim("date"), "/", "-"),
            "price": _whole_number(F.trim("price")),
            "miles": _whole_number(F.trim("miles")),
            "zip": F.when(parse_integer_text(zip_text, FIELD_TYPES["zip"]).isNotNull(), zip_text),
        }
    )


def dropped_lines(dump_rows: DataFrame, vehicle_types: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Dump lines that the import leaves out: a field is malformed, or the
    catalog lacks the vehicle."""
    known = broadcast_if_small(vehicle_types.select(F.col("vin_prefix").alias("_known")).distinct(), max_broadcast_rows)
    return (
        with_parsed_fields(dump_rows)
        .join(known, vin_prefix("vin") == F.col("_known"), "left")
        .where(~F.col("well_formed") | F.col("_known").isNull())
        .select(dump_rows.columns)
    )


def repaired_lines(dump_rows: DataFrame, vehicle_types: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The dropped lines after their repair, each with the line as delivered in
    the column ``line``.

    They are written once. Otherwise the optimizer would test the repaired
    fields before the import's own filter, and so repair every line of the dumps.
    """
    dropped = dropped_lines(dump_rows, vehicle_types, max_broadcast_rows)
    return materialize(repair_lines(dropped.withColumn("line", F.struct(dropped.columns))), "repaired-lines")


def usable_sales(
    repaired: DataFrame, vehicle_types: DataFrame, zip_states: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Enriched sales, with their source line, of the :func:`repaired_lines`
    that fit now."""
    return enrich_sales(parse_sale_dumps(repaired), vehicle_types, zip_states, max_broadcast_rows)


def recovered_sales(
    dump_rows: DataFrame, vehicle_types: DataFrame, zip_states: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Enriched sales, with their source line, of the dropped lines that a
    repair makes usable."""
    return usable_sales(repaired_lines(dump_rows, vehicle_types, max_broadcast_rows), vehicle_types, zip_states, max_broadcast_rows)


def unusable_lines(repaired: DataFrame, vehicle_types: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Those of the :func:`repaired_lines`, as delivered, that still don't fit."""
    return dropped_lines(repaired, vehicle_types, max_broadcast_rows).select("line.*")
