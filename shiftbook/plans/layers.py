"""The stored tables of each layer and how they are partitioned."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftbook.operators.specs import (
    CHANGES_SCHEMA,
    EMPLOYEES,
    GOLD_SCHEMA,
    SILVER_EMPLOYEES_SCHEMA,
    SILVER_TIMESHEETS_SCHEMA,
    STRICT_SILVER_TIMESHEETS_SCHEMA,
    TIMESHEETS,
    TableSpec,
)
from shiftbook.sources.lakehouse import TableLayout

# Partition of rows whose slice text is not a canonical YYYY-MM-DD date: no
# daily load ever selects them, only a full refresh writes them.
UNSLICED = "unsliced"
LOAD_DAY = "load_day"
LOAD_MONTH = "load_month"


def canonical_day(c: Column | str) -> Column:
    """The slice text when it is exactly YYYY-MM-DD and a real date, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & c.try_cast("date").isNotNull(), c)


def load_day(spec: TableSpec) -> Column:
    return F.coalesce(canonical_day(spec.slice_column), F.lit(UNSLICED))


def load_month(spec: TableSpec) -> Column:
    return F.coalesce(F.substring(canonical_day(spec.slice_column), 1, 7), F.lit(UNSLICED))


# Employee rows are few and their join dates span many years, so their
# tables keep a month of daily slices per partition; timesheets, the large
# table, keep one partition per shift day.
def _by_month(spec: TableSpec) -> bool:
    return spec is EMPLOYEES


def _layout(layer: str, spec: TableSpec, schema, appendable: bool = False) -> TableLayout:
    if _by_month(spec):
        return TableLayout(layer, spec.name, schema, LOAD_MONTH, "string", lambda: load_month(spec),
                           spec.slice_column, True)
    return TableLayout(layer, spec.name, schema, LOAD_DAY, "string", lambda: load_day(spec), spec.slice_column,
                       appendable=appendable)


def bronze(spec: TableSpec) -> TableLayout:
    """Raw rows. Timesheets also arrive in deliveries, which are appended."""
    return _layout("bronze_layer", spec, spec.raw_schema, appendable=spec is TIMESHEETS)


def reject(spec: TableSpec) -> TableLayout:
    return _layout("reject_layer", spec, spec.reject_schema)


SILVER_EMPLOYEES = TableLayout(
    "silver_layer", "employees", SILVER_EMPLOYEES_SCHEMA, "join_month", "string",
    lambda: F.date_format("employee_join_date", "yyyy-MM"), "employee_join_date", True,
)
SILVER_TIMESHEETS = TableLayout(
    "silver_layer", "timesheets", SILVER_TIMESHEETS_SCHEMA, "timesheet_date", "date", None, "timesheet_date"
)
# The pattern rules keep times as seconds, so their shifts have a table of their own.
STRICT_SILVER_TIMESHEETS = TableLayout(
    "silver_layer", "timesheets_strict", STRICT_SILVER_TIMESHEETS_SCHEMA, "timesheet_date", "date", None, "timesheet_date"
)
GOLD = TableLayout("gold_layer", "sum_branch_monthly", GOLD_SCHEMA, "month", "date")
SERVING = TableLayout("serving", "sum_branch_month", GOLD_SCHEMA, "month", "date")

# What each delivery changed in gold, kept as a log.
CHANGES = TableLayout("gold_layer", "branch_month_changes", CHANGES_SCHEMA, "delivery", "string")

BRONZE_EMPLOYEES = bronze(EMPLOYEES)
BRONZE_TIMESHEETS = bronze(TIMESHEETS)
REJECT_EMPLOYEES = reject(EMPLOYEES)
REJECT_TIMESHEETS = reject(TIMESHEETS)
