"""Reusable column expressions: line splitting, strict numbers, bands, escaping."""

from ordinal_forest.functions.text import (
    DECIMAL_PATTERN,
    STRICT_INT_PATTERN,
    band_score,
    decimal_value,
    html_escape,
    html_unescape,
    is_decimal,
    message_field,
    split_drop_trailing,
    strict_int,
    with_fields,
)
from ordinal_forest.functions.time import hour_start, unix_day, utc_clock

__all__ = [
    "DECIMAL_PATTERN",
    "STRICT_INT_PATTERN",
    "band_score",
    "decimal_value",
    "html_escape",
    "html_unescape",
    "is_decimal",
    "message_field",
    "split_drop_trailing",
    "strict_int",
    "with_fields",
    "hour_start",
    "unix_day",
    "utc_clock",
]
