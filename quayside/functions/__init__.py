"""Column expressions shared by the operators."""

from quayside.functions.values import (
    PLAIN_DECIMAL_PATTERN,
    hhmmss,
    plain_decimal,
    plain_decimal_text,
    ddmmyy_to_date,
    seconds_of_day,
    signed_day_offset,
    strip_outer_space,
    truncate_decimal,
)
from quayside.functions.names import delivery_name_parts

__all__ = [
    "PLAIN_DECIMAL_PATTERN",
    "hhmmss",
    "plain_decimal",
    "plain_decimal_text",
    "ddmmyy_to_date",
    "seconds_of_day",
    "signed_day_offset",
    "strip_outer_space",
    "truncate_decimal",
    "delivery_name_parts",
]
