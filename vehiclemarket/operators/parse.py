"""Strict parsing of raw sale dump lines into the declared sale schema.

A dump line carries every field as text. A field that is present but does
not fit its type makes the whole line malformed; malformed lines are kept
apart (quarantined) with the names of the failing fields, never half-parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vehiclemarket.functions.columns import parse_date_text, parse_integer_text

# Parsed column type of each typed sale field, in the order failures are named.
FIELD_TYPES = {"date": "date", "price": "bigint", "miles": "bigint", "zip": "int"}


def _parsed(field: str) -> F.Column:
    raw = F.col(field)
    if FIELD_TYPES[field] == "date":
        return parse_date_text(raw)
    return parse_integer_text(raw, FIELD_TYPES[field])


def _field_ok(field: str) -> F.Column:
    """A field is fine when it is absent or parses."""
    return F.col(field).isNull() | F.col(f"p_{field}").isNotNull()


def with_parsed_fields(dump_rows: DataFrame) -> DataFrame:
    """Add ``p_<field>`` parsed values and ``well_formed``: every present field
    parses."""
    out = dump_rows
    for field in FIELD_TYPES:
        out = out.withColumn(f"p_{field}", _parsed(field))
    ok = F.lit(True)
    for field in FIELD_TYPES:
        ok = ok & _field_ok(field)
    return out.withColumn("well_formed", ok)


def failed_fields() -> F.Column:
    """Names of the present fields that do not parse, in the order date,
    price, miles, zip."""
    return F.array_compact(F.array(*[F.when(~_field_ok(f), F.lit(f)) for f in FIELD_TYPES]))


def parse_sale_dumps(dump_rows: DataFrame, keep_dump_time: bool = False) -> DataFrame:
    """Well-formed dump lines with their source (dump_file, line_no) and the
    parsed vin, date, price, miles and zip. Values are not validated beyond
    parsing: zero, negative and extreme numbers stay."""
    extra = ["dump_time"] if keep_dump_time else []
    return (
        with_parsed_fields(dump_rows)
        .where(F.col("well_formed"))
        .select(
            "dump_file",
            "line_no",
            *extra,
            "vin",
            *[F.col(f"p_{f}").alias(f) for f in FIELD_TYPES],
        )
    )


def malformed_sale_rows(dump_rows: DataFrame) -> DataFrame:
    """Dump lines that do not fit the sale schema, with their raw text and
    the failing field names. Together with ``parse_sale_dumps`` this covers
    every dump line exactly once."""
    return (
        with_parsed_fields(dump_rows)
        .where(~F.col("well_formed"))
        .select("dump_file", "line_no", "vin", "date", "price", "miles", "zip", failed_fields().alias("failed"))
    )


def utc_date(ts: str | F.Column) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))
