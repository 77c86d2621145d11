"""Shift arithmetic and calendar helpers as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A shift with a missing check-in or check-out counts as eight hours.
EIGHT_HOURS = 8 * 60 * 60


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_at(day: Column | str, seconds: Column | str) -> Column:
    """The local timestamp (no zone) ``seconds`` after midnight of ``day``;
    NULL when either part is NULL."""
    day, seconds = _col(day), _col(seconds)
    return F.timestamp_add("SECOND", seconds, day.cast("timestamp_ntz"))


def shift_seconds(checkin: Column | str, checkout: Column | str) -> Column:
    """Check-out minus check-in in whole seconds, or eight hours when either
    end is missing."""
    checkin, checkout = _col(checkin), _col(checkout)
    return F.coalesce(F.timestamp_diff("SECOND", checkin, checkout), F.lit(EIGHT_HOURS).cast("long"))


def signed_shift_seconds(checkin_secs: Column | str, checkout_secs: Column | str) -> Column:
    """Time-of-day difference in seconds, negative for an overnight shift,
    or eight hours when either end is missing."""
    cin, cout = _col(checkin_secs), _col(checkout_secs)
    return F.coalesce((cout - cin).cast("long"), F.lit(EIGHT_HOURS).cast("long"))


def month_start(c: Column | str) -> Column:
    """First day of the month, as a DATE."""
    return F.trunc(_col(c), "month")


def year_start(c: Column | str) -> Column:
    """First day of the year, as a DATE."""
    return F.trunc(_col(c), "year")


def id_if_same_month(emp_id: Column | str, a: Column | str, b: Column | str) -> Column:
    """The id when the two dates share a year and month, else NULL."""
    return F.when(month_start(a) == month_start(b), _col(emp_id))


def round_half_up(c: Column | str, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero.

    Spark's ``round`` on a double already rounds half away from zero on the
    decimal value of the double; NULL stays NULL.
    """
    return F.round(_col(c), digits)
