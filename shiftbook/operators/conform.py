"""Silver: typed, renamed rows built from bronze rows that were not rejected.

*Lenient* conversion (cast rules) turns every kept value into its type; the
quarantine already removed rows that would not convert.  *Strict* conversion
(pattern rules) converts the rows the pattern rules kept and fails the whole
job, naming the column and the value, on the first value that does not
convert, because the pattern rules let some bad values through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.functions.shifts import timestamp_at
from shiftbook.operators.quarantine import (
    cast_failure_flags,
    converted,
    exclude_rejected,
    failing_values,
    normalize_raw,
)
from shiftbook.operators.specs import EMPLOYEES, TIMESHEETS, TableSpec


def conform_employees(kept: DataFrame) -> DataFrame:
    """Typed silver employees; '7' and '007' both become 7, nothing is deduplicated."""
    conv = converted(EMPLOYEES)
    return kept.select([conv[raw].alias(silver) for raw, silver in EMPLOYEES.silver_names])


def conform_timesheets(kept: DataFrame) -> DataFrame:
    """Typed silver timesheets with check-in and check-out timestamps.

    The check-out is placed on the next day when the check-in time is strictly
    later than the check-out time (an overnight shift).  A timestamp is NULL
    when its time or the date is NULL.  Each text is parsed once, in its own
    projection, and the timestamps are built from the parsed values.
    """
    conv = converted(TIMESHEETS)
    parsed = kept.select(
        conv["timesheet_id"].alias("timesheet_id"),
        conv["employee_id"].alias("employee_id"),
        conv["date"].alias("timesheet_date"),
        conv["checkin"].alias("_cin"),
        conv["checkout"].alias("_cout"),
    )
    day, cin, cout = F.col("timesheet_date"), F.col("_cin"), F.col("_cout")
    checkout_day = F.when(cin > cout, F.date_add(day, 1)).otherwise(day)
    return parsed.select(
        "timesheet_id",
        "employee_id",
        "timesheet_date",
        timestamp_at(day, cin).alias("timesheet_checkin_datetime"),
        timestamp_at(checkout_day, cout).alias("timesheet_checkout_datetime"),
    )


def _or_raise(spec: TableSpec, conv: dict[str, Column], column: str) -> Column:
    bad = cast_failure_flags(spec, strict=True)[column]
    message = F.concat(
        F.lit(f"strict conversion failed in {spec.name}: column {column} value '"),
        F.col(column),
        F.lit("'"),
    )
    return F.when(bad, F.raise_error(message)).otherwise(conv[column])


def conform_employees_strict(kept: DataFrame) -> DataFrame:
    """Silver employees, failing the job on any value that does not convert."""
    conv = converted(EMPLOYEES, strict=True)
    return kept.select(
        [_or_raise(EMPLOYEES, conv, raw).alias(silver) for raw, silver in EMPLOYEES.silver_names]
    )


def conform_timesheets_strict(kept: DataFrame) -> DataFrame:
    """Silver timesheets with times as seconds of the day (24:00:00 allowed),
    no overnight rollover, failing the job on any value that does not convert."""
    conv = converted(TIMESHEETS, strict=True)
    return kept.select(
        _or_raise(TIMESHEETS, conv, "timesheet_id").alias("timesheet_id"),
        _or_raise(TIMESHEETS, conv, "employee_id").alias("employee_id"),
        _or_raise(TIMESHEETS, conv, "date").alias("timesheet_date"),
        _or_raise(TIMESHEETS, conv, "checkin").alias("timesheet_checkin_time"),
        _or_raise(TIMESHEETS, conv, "checkout").alias("timesheet_checkout_time"),
    )


def kept_rows(bronze: DataFrame, rejects: DataFrame, spec: TableSpec, *, null_safe: bool = True) -> DataFrame:
    """Bronze rows whose key is not rejected (raw text columns)."""
    return exclude_rejected(normalize_raw(bronze, spec), rejects, spec.key, null_safe=null_safe)


def strict_blockers(kept: DataFrame, spec: TableSpec) -> DataFrame:
    """Values the strict conversion would stop on: table_name, row_key,
    column_name, raw_value; one row per kept row and failing column."""
    return failing_values(kept, spec, strict=True)
