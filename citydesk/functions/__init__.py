"""Column expressions shared by every job."""

from citydesk.functions.expressions import (
    WHITESPACE,
    day_of,
    default_if_blank,
    hour_diff,
    hour_of,
    is_blank,
    is_missing,
    normalize_label,
    parse_datetime,
    parse_double,
    ratio_half_up,
    trim_ws,
)

__all__ = [
    "WHITESPACE",
    "day_of",
    "default_if_blank",
    "hour_diff",
    "hour_of",
    "is_blank",
    "is_missing",
    "normalize_label",
    "parse_datetime",
    "parse_double",
    "ratio_half_up",
    "trim_ws",
]
