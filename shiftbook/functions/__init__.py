"""Column expressions: text parsing, validation patterns and shift arithmetic."""

from shiftbook.functions.parsing import (
    blank_to_null,
    fails,
    has_date_pattern,
    has_digit,
    has_time_pattern,
    is_negative_amount,
    strict_clock_seconds,
    try_clock_seconds,
    try_integer,
    try_iso_date,
)
from shiftbook.functions.shifts import (
    EIGHT_HOURS,
    id_if_same_month,
    month_start,
    round_half_up,
    shift_seconds,
    signed_shift_seconds,
    timestamp_at,
    year_start,
)

__all__ = [
    "EIGHT_HOURS",
    "blank_to_null",
    "fails",
    "has_date_pattern",
    "has_digit",
    "has_time_pattern",
    "id_if_same_month",
    "is_negative_amount",
    "month_start",
    "round_half_up",
    "shift_seconds",
    "signed_shift_seconds",
    "strict_clock_seconds",
    "timestamp_at",
    "try_clock_seconds",
    "try_integer",
    "try_iso_date",
    "year_start",
]
