"""Column expressions and aggregate expressions shared by the operators."""

from vehiclemarket.functions.aggregates import measure_aggregates, regression_line
from vehiclemarket.functions.columns import (
    certainty,
    is_valid_sale,
    label_month_start,
    month_label,
    parse_date_text,
    parse_integer_text,
    price_above,
    price_below,
    vin_prefix,
    window_cutoff,
    zipcode_number,
)

__all__ = [
    "certainty",
    "is_valid_sale",
    "label_month_start",
    "measure_aggregates",
    "month_label",
    "parse_date_text",
    "parse_integer_text",
    "price_above",
    "price_below",
    "regression_line",
    "vin_prefix",
    "window_cutoff",
    "zipcode_number",
]
