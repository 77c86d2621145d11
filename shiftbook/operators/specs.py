"""What each raw table looks like and how its columns are typed and renamed.

A ``TableSpec`` drives every generic operator: the raw key used for duplicate
detection, the text column a daily load slices on, the type rule of each raw
column and the conformed (silver) names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Reject reasons written by the cast-based rules.
DUPLICATE_KEY = "DUPLICATE KEY DETECTED"
TYPE_MISMATCH = "DATA TYPE MISMATCH"
# Reject reasons written by the pattern rules.
RULE_NEGATIVE_SALARY = "INVALID SALARY RANGE"
RULE_DUPLICATE = "DUPLICATE EMPLOYEE ID"
RULE_TYPE_MISMATCH = "DATA TYPE MISMATCH"


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    slice_column: str
    # raw column -> kind: 'int' (32-bit), 'bigint', 'date' or 'clock'
    kinds: tuple[tuple[str, str], ...]
    # raw column -> conformed silver column
    silver_names: tuple[tuple[str, str], ...]
    # pattern rules: columns that must hold a digit / a date / a time pattern
    digit_columns: tuple[str, ...]
    date_columns: tuple[str, ...]
    time_columns: tuple[str, ...]
    negative_amount_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return [c for c, _ in self.kinds]

    @property
    def kind(self) -> dict[str, str]:
        return dict(self.kinds)

    @property
    def silver(self) -> dict[str, str]:
        return dict(self.silver_names)

    @property
    def raw_schema(self) -> StructType:
        return StructType([StructField(c, StringType()) for c in self.columns])

    @property
    def reject_schema(self) -> StructType:
        return StructType(self.raw_schema.fields + [StructField("rejected_reason", StringType())])

    @property
    def silver_key(self) -> str:
        return self.silver[self.key]

    @property
    def silver_slice(self) -> str:
        return self.silver[self.slice_column]


EMPLOYEES = TableSpec(
    name="employees",
    key="employe_id",
    slice_column="join_date",
    kinds=(
        ("employe_id", "int"),
        ("branch_id", "int"),
        ("salary", "bigint"),
        ("join_date", "date"),
        ("resign_date", "date"),
    ),
    silver_names=(
        ("employe_id", "employee_id"),
        ("branch_id", "branch_id"),
        ("salary", "employee_monthly_salary_amount"),
        ("join_date", "employee_join_date"),
        ("resign_date", "employee_resignation_date"),
    ),
    digit_columns=("employe_id", "branch_id", "salary"),
    date_columns=("join_date", "resign_date"),
    time_columns=(),
    negative_amount_column="salary",
)

TIMESHEETS = TableSpec(
    name="timesheets",
    key="timesheet_id",
    slice_column="date",
    kinds=(
        ("timesheet_id", "int"),
        ("employee_id", "int"),
        ("date", "date"),
        ("checkin", "clock"),
        ("checkout", "clock"),
    ),
    silver_names=(
        ("timesheet_id", "timesheet_id"),
        ("employee_id", "employee_id"),
        ("date", "timesheet_date"),
        ("checkin", "timesheet_checkin_datetime"),
        ("checkout", "timesheet_checkout_datetime"),
    ),
    digit_columns=("timesheet_id", "employee_id"),
    date_columns=("date",),
    time_columns=("checkin", "checkout"),
)

SPECS = {s.name: s for s in (EMPLOYEES, TIMESHEETS)}

SILVER_EMPLOYEES_SCHEMA = StructType(
    [
        StructField("employee_id", IntegerType()),
        StructField("branch_id", IntegerType()),
        StructField("employee_monthly_salary_amount", LongType()),
        StructField("employee_join_date", DateType()),
        StructField("employee_resignation_date", DateType()),
    ]
)

SILVER_TIMESHEETS_SCHEMA = StructType(
    [
        StructField("timesheet_id", IntegerType()),
        StructField("employee_id", IntegerType()),
        StructField("timesheet_date", DateType()),
        StructField("timesheet_checkin_datetime", TimestampNTZType()),
        StructField("timesheet_checkout_datetime", TimestampNTZType()),
    ]
)

# Strict (pattern-rule) silver timesheets keep times as seconds of the day.
STRICT_SILVER_TIMESHEETS_SCHEMA = StructType(
    [
        StructField("timesheet_id", IntegerType()),
        StructField("employee_id", IntegerType()),
        StructField("timesheet_date", DateType()),
        StructField("timesheet_checkin_time", IntegerType()),
        StructField("timesheet_checkout_time", IntegerType()),
    ]
)

GOLD_SCHEMA = StructType(
    [
        StructField("year", DateType()),
        StructField("month", DateType()),
        StructField("branch_id", IntegerType()),
        StructField("total_work_duration_hour", LongType()),
        StructField("average_monthly_salary_amount", DoubleType()),
        StructField("total_monthly_salary_amount", LongType()),
        StructField("salary_per_hour_amount", DoubleType()),
        StructField("total_employee_count", IntegerType()),
        StructField("total_recruited_employee_count", IntegerType()),
        StructField("total_resigned_employee_count", IntegerType()),
    ]
)

# Branch-months of the summary that differ between two states of it.
CHANGES_SCHEMA = StructType(
    [
        StructField("year", DateType()),
        StructField("month", DateType()),
        StructField("branch_id", IntegerType()),
        StructField("hours_before", LongType()),
        StructField("hours_after", LongType()),
        StructField("salary_before", LongType()),
        StructField("salary_after", LongType()),
        StructField("employees_before", IntegerType()),
        StructField("employees_after", IntegerType()),
    ]
)

GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]
