"""Column expressions: strict casts, text cleanup, date repair, business days, pricing, rules.

Every function maps Columns to a Column built only from built-in Spark functions, so it stays
inside whole-stage code generation.
"""

from refinery.functions.casts import (
    Conversion,
    as_boolean,
    as_date,
    as_decimal,
    as_int,
    parse_boolean,
    parse_date,
    parse_decimal,
    parse_int,
)
from refinery.functions.dates import business_days, date_series, day_of_week, repair_partial_date, year_of
from refinery.functions.pricing import line_extended_price
from refinery.functions.rules import category_from_subcategory, default_fill, fill_category
from refinery.functions.text import blank_to_null, fit_length, is_blank, over_length

__all__ = [
    "Conversion",
    "as_boolean",
    "as_date",
    "as_decimal",
    "as_int",
    "blank_to_null",
    "business_days",
    "category_from_subcategory",
    "date_series",
    "day_of_week",
    "default_fill",
    "fill_category",
    "fit_length",
    "is_blank",
    "line_extended_price",
    "over_length",
    "parse_boolean",
    "parse_date",
    "parse_decimal",
    "parse_int",
    "repair_partial_date",
    "year_of",
]
