"""Text-to-type rules and validation patterns for raw workforce files.

Every function returns a Spark ``Column`` built from JVM-side functions only,
so it stays inside whole-stage code generation and never calls Python per row.

Two families of rules exist:

* the *cast* rules decide whether a text converts to its column type
  (integers, ISO dates, clock times); a value that does not convert is a
  ``DATA TYPE MISMATCH``;
* the *pattern* rules only look for a plausible shape anywhere in the text
  (a digit, a date-like or time-like substring) and know no calendar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored shapes for the cast rules.  ``\z`` (not ``$``) so that a trailing
# newline does not slip through.
INTEGER_TEXT = r"^-?[0-9]+\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
CLOCK_TEXT = r"^([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"
END_OF_DAY_TEXT = r"^24:0{1,2}:0{1,2}\z"

# Unanchored shapes for the pattern rules: year-month-day, day-month-year and
# day-monthname-year, parts joined by '-' or a backslash, and h:m:s with hour
# 0 to 24.  They match anywhere in the text and do no calendar check.
DATE_PATTERNS = (
    r"\d{4}[-\\](0?[1-9]|1[0-2])[-\\](0?[1-9]|[12][0-9]|3[01])",
    r"(0?[1-9]|[12][0-9]|3[01])[-\\](0?[1-9]|1[0-2])[-\\]\d{4}",
    r"(0?[1-9]|[12][0-9]|3[01])[-\\](Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[-\\]\d{4}",
)
TIME_PATTERN = r"(0?[0-9]|1[0-9]|2[0-4]):(0?[0-9]|[1-5][0-9]):(0?[0-9]|[1-5][0-9])"
DIGIT_PATTERN = r"[0-9]+"
# Whole texts that are a date in another known format, and the month names in them.
YEAR_FIRST_TEXT = r"^[0-9]{4}[-\\][0-9]{1,2}[-\\][0-9]{1,2}\z"
DAY_FIRST_TEXT = r"^[0-9]{1,2}[-\\]([0-9]{1,2}|[A-Z][a-z]{2})[-\\][0-9]{4}\z"
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
# A trimmed amount below zero: a minus sign, then digits that are not all 0.
NEGATIVE_AMOUNT_TEXT = r"^-[0-9]*[1-9][0-9]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """An empty string becomes NULL; every other text is kept unchanged."""
    c = _col(c)
    return F.nullif(c, F.lit(""))


def try_integer(c: Column | str, type_name: str = "int") -> Column:
    """Optional '-' then ASCII digits, within the range of ``type_name``; else NULL.

    ``try_cast`` alone would accept surrounding spaces, so the shape is checked
    first.  Leading zeros are fine: '007' converts to 7.
    """
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def try_iso_date(c: Column | str) -> Column:
    """Year-month-day joined by '-', four-digit year, 1-2 digit month and day,
    a real calendar date and nothing else; else NULL."""
    c = _col(c)
    # Behind the anchored shape only 'yyyy-m-d' texts remain, for which the
    # built-in string-to-date cast checks the calendar and is much cheaper
    # than a formatter.
    return F.when(c.rlike(ISO_DATE_TEXT), c.try_cast("date"))


def rewritten_date(c: Column | str) -> Column:
    """A real date written year-month-day, day-month-year or day-monthname-year,
    joined by '-' or a backslash, as YYYY-MM-DD; any other text unchanged."""
    c = _col(c)
    text = F.translate(c, "\\", "-")
    day, month, year = (F.split_part(text, F.lit("-"), F.lit(n)) for n in (1, 2, 3))
    named = F.array_position(F.array(*map(F.lit, MONTHS)), month)
    month = F.when(named > 0, named.cast("string")).otherwise(month)
    year_first = F.when(c.rlike(YEAR_FIRST_TEXT), text).when(c.rlike(DAY_FIRST_TEXT), F.concat_ws("-", year, month, day))
    return F.coalesce(try_iso_date(year_first).cast("string"), c)


def try_clock_seconds(c: Column | str) -> Column:
    """'h:m:s' with one or two digits each, hour 0-23, minute and second 0-59,
    as seconds since midnight; else NULL."""
    c = _col(c)
    # One call keeps the generated code short: the JVM leaves methods beyond
    # 8000 bytes uncompiled, and a row has several times to parse.
    midnight = F.lit("1970-01-01").cast("timestamp_ntz")
    time = F.concat(F.lit("1970-01-01 "), c).try_cast("timestamp_ntz")
    return F.when(c.rlike(CLOCK_TEXT), F.timestamp_diff("SECOND", midnight, time).cast("int"))


def is_clock(c: Column | str, *, strict: bool = False) -> Column:
    """Whether a text converts by :func:`try_clock_seconds`, or with ``strict`` by
    :func:`strict_clock_seconds`.  The shape alone tells, which is much cheaper."""
    c = _col(c)
    return c.rlike(CLOCK_TEXT) | c.rlike(END_OF_DAY_TEXT) if strict else c.rlike(CLOCK_TEXT)


def strict_clock_seconds(c: Column | str) -> Column:
    """As :func:`try_clock_seconds`, but the end of day 24:00:00 is also a
    valid time (86400 seconds), as a SQL TIME conversion accepts it."""
    return F.coalesce(try_clock_seconds(c), F.when(_col(c).rlike(END_OF_DAY_TEXT), F.lit(24 * 60 * 60)))


def fails(raw: Column | str, parsed: Column) -> Column:
    """True when a non-NULL text does not convert.  NULL never fails."""
    raw = _col(raw)
    return raw.isNotNull() & parsed.isNull()


def _never_on_null(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def has_digit(c: Column | str) -> Column:
    """Pattern rule: the text holds an ASCII digit somewhere; NULL gives NULL."""
    return _col(c).rlike(DIGIT_PATTERN)


def has_date_pattern(c: Column | str) -> Column:
    """Pattern rule: a date-like substring anywhere; NULL gives NULL."""
    c = _col(c)
    out = c.rlike(DATE_PATTERNS[0])
    for p in DATE_PATTERNS[1:]:
        out = out | c.rlike(p)
    return out


def has_time_pattern(c: Column | str) -> Column:
    """Pattern rule: a time-like substring anywhere; NULL gives NULL."""
    return _col(c).rlike(TIME_PATTERN)


def is_negative_amount(c: Column | str) -> Column:
    """True when the trimmed text is '-' then digits with a value below zero.

    Decided on the text itself, so it never overflows and never raises;
    '-0' is not negative and NULL is not negative.
    """
    return _never_on_null(F.trim(_col(c)).rlike(NEGATIVE_AMOUNT_TEXT))


def broken(rule_holds: Column) -> Column:
    """A pattern rule is broken when it does not hold; a NULL input breaks nothing."""
    return _never_on_null(~rule_holds)


def register_sql_functions(spark) -> None:
    """Make the pattern rules callable from Spark SQL as temporary functions
    ``validate_date(text)`` and ``validate_time(text)`` (NULL gives NULL)."""

    def sql_text(pattern: str) -> str:
        return pattern.replace("\\", "\\\\").replace("'", "\\'")

    date_rule = " OR ".join(f"text RLIKE '{sql_text(p)}'" for p in DATE_PATTERNS)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION validate_date(text STRING) RETURNS BOOLEAN RETURN {date_rule}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION validate_time(text STRING) RETURNS BOOLEAN "
        f"RETURN text RLIKE '{sql_text(TIME_PATTERN)}'"
    )
