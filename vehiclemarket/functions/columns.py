"""Column expressions: keys, labels and strict text parsing.

All of them are built from Spark's native expressions, so they run inside
whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vehiclemarket import schemas as S

# \z is the very end; "$" would also match before a final line break.
_DATE_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_INTEGER_TEXT = r"^-?[0-9]+\z"
_DIGITS = r"^[0-9]+\z"


def col(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def vin_prefix(vin: str | Column = "vin") -> Column:
    """VIN characters 1-8 then 10-11, as written: no trimming or case folding.

    The ninth character is a check digit, so the prefix names the vehicle type.
    """
    v = col(vin)
    return F.concat(F.substring(v, 1, 8), F.substring(v, 10, 2))


def month_label(date: str | Column = "date") -> Column:
    """Month label 'YYYY-M' with the month not zero-padded, e.g. '2025-3'."""
    return F.date_format(col(date), "yyyy-M")


def label_month_start(label: str | Column = "year_month") -> Column:
    """First day of the month a 'YYYY-M' label names; null when it is no label.

    Labels sort wrongly as text ('2019-10' < '2019-2'), so compare these dates.
    """
    return F.try_to_date(F.concat(col(label), F.lit("-1")), "y-M-d")


def window_cutoff(anchor: str | Column, months: int | Column) -> Column:
    """Strict lower bound of a trailing window: the anchor minus whole calendar
    months, the day clamped to the end of the month (31 May - 3 = 28 Feb)."""
    m = F.lit(months) if isinstance(months, int) else months
    return F.add_months(col(anchor), -m)


def parse_date_text(text: str | Column) -> Column:
    """'Y-M-D' with a 4-digit year from 0001 and 1-2 digit month and day naming
    a real day, else null."""
    t = col(text)
    return F.when(t.rlike(_DATE_TEXT), F.try_to_date(t, "y-M-d"))


def parse_integer_text(text: str | Column, type_name: str) -> Column:
    """An optional '-' then ASCII digits within the range of ``type_name``,
    else null."""
    t = col(text)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast(type_name))


def zipcode_number(zipcode: str | Column = "zipcode") -> Column:
    """A zip code made only of digits, as a number ('00501' and '501' are 501).

    Leading zeros are stripped first so that long zero-padded codes still
    compare; codes with any other character give null and match no sale.
    """
    z = col(zipcode)
    stripped = F.regexp_replace(z, r"^0+(?=[0-9])", "")
    return F.when(z.rlike(_DIGITS), stripped.try_cast("bigint"))


def certainty(n: str | Column) -> Column:
    """Confidence from a row count alone: 100 * clamp(1.15 - 1/sqrt(n), .25, .99).

    25 at n = 1, 65 at n = 4 and 99 from n = 40.
    """
    low, high = S.CERTAINTY_BOUNDS
    raw = F.lit(S.CERTAINTY_OFFSET) - F.lit(1.0) / F.sqrt(col(n).cast("double"))
    return F.lit(100.0) * F.greatest(F.lit(low), F.least(F.lit(high), raw))


def price_above(mean: str | Column, stdev: str | Column) -> Column:
    """Upper price band: mean + 1.5 standard deviations."""
    return col(mean) + F.lit(S.PRICE_BAND_WIDTH) * col(stdev)


def price_below(mean: str | Column, stdev: str | Column) -> Column:
    """Lower price band: mean - 1.5 standard deviations; may be negative."""
    return col(mean) - F.lit(S.PRICE_BAND_WIDTH) * col(stdev)


def is_valid_sale(price: str | Column = "price", miles: str | Column = "miles") -> Column:
    """Positive price and 50 < miles < 3,000,000; a null in either fails."""
    lo, hi = S.MILES_BOUNDS_EXCLUSIVE
    p, m = col(price), col(miles)
    return F.coalesce(
        (p > S.MIN_PRICE_EXCLUSIVE) & (m > lo) & (m < hi), F.lit(False)
    )
