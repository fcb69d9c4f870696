"""Column expressions made of Spark built-ins, so they stay inside whole-stage code generation."""

from retailstar.functions.columns import (
    calendar_part,
    clean_price,
    day_type,
    format_order_date,
    half_year,
    outlier_flag,
    parse_int_text,
    parse_order_date,
    price_or_zero,
    round_half_even,
    season,
    year_range,
)

__all__ = [
    "calendar_part", "clean_price", "day_type", "format_order_date", "half_year",
    "outlier_flag", "parse_int_text", "parse_order_date", "price_or_zero",
    "round_half_even", "season", "year_range",
]
