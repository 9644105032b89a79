"""Column expressions: text parsing, flight labels and JSON message codecs."""

from skyrank.functions.parse import (
    day_month_label,
    flight_label,
    is_zero_text,
    parse_clock,
    parse_date,
    parse_decimal,
    parse_whole,
)

__all__ = [
    "day_month_label", "flight_label", "is_zero_text", "parse_clock", "parse_date", "parse_decimal", "parse_whole",
]
