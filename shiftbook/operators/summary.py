"""Gold: the branch-by-month summary of hours, pay and headcount.

Measures per (year, month, branch_id), over shifts joined to employees:

* ``total_work_duration_hour``: shift seconds summed, then floored to hours;
* ``average_monthly_salary_amount`` and ``total_monthly_salary_amount``: the
  mean and sum of the employee's monthly salary over the joined *shift rows*,
  so a salary counts once per shift (this is a row-weighted figure, not an
  hourly wage); a total beyond 64 bits is NULL, and the mean stays right;
* ``salary_per_hour_amount``: total salary / hours, NULL at zero hours;
* distinct employees, distinct employees in their joining month and distinct
  employees in their resignation month.

Scale: shifts are first reduced to one row per (employee_id, month) with
their seconds and shift count, using Spark's partial aggregation, so a pooled
badge holding a large share of all shifts shrinks to a handful of rows before
any shuffle.  Only then are they joined to employees.  Distinct counts are
computed by a second grouping on (year, month, branch_id, employee_id)
instead of ``count(DISTINCT)``, which would fan rows out through ``Expand``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.functions.shifts import (
    id_if_same_month,
    month_start,
    shift_seconds,
    signed_shift_seconds,
    year_start,
)
from shiftbook.operators.specs import GOLD_COLUMNS

EMPLOYEE_ATTRIBUTES = [
    "branch_id",
    "employee_monthly_salary_amount",
    "employee_join_date",
    "employee_resignation_date",
]


def enrich_shifts(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Every silver shift paired with every silver employee row of the same
    employee_id (NULL matches nothing), with the shift duration in seconds and
    the employee id when the shift falls in the joining or resigning month."""
    j = timesheets.join(employees.select("employee_id", *EMPLOYEE_ATTRIBUTES), "employee_id", "inner")
    return j.select(
        "timesheet_id",
        "employee_id",
        "timesheet_date",
        "timesheet_checkin_datetime",
        "timesheet_checkout_datetime",
        *EMPLOYEE_ATTRIBUTES,
        shift_seconds("timesheet_checkin_datetime", "timesheet_checkout_datetime").alias("total_work_duration"),
        id_if_same_month("employee_id", "employee_join_date", "timesheet_date").alias("recruited_employee_id"),
        id_if_same_month("employee_id", "employee_resignation_date", "timesheet_date").alias("resigned_employee_id"),
    )


def shifts_per_employee_month(shifts: DataFrame, seconds) -> DataFrame:
    """(employee_id, month) -> summed shift seconds and number of shifts.

    ``shifts`` needs employee_id and timesheet_date; ``seconds`` is a column
    expression over it.  Shifts without an employee_id can never join and are
    dropped here, before the shuffle.
    """
    return (
        shifts.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id", month_start("timesheet_date").alias("month"))
        .agg(F.sum(seconds).alias("seconds"), F.count(F.lit(1)).alias("shifts"))
    )


def _measure_rows(joined: DataFrame) -> DataFrame:
    """Per reduced row paired with its employee: the inputs of every measure."""
    salary = F.col("employee_monthly_salary_amount")
    return joined.select(
        year_start("month").alias("year"),
        "month",
        "branch_id",
        "employee_id",
        "seconds",
        (salary.cast("decimal(19,0)") * F.col("shifts").cast("decimal(12,0)")).alias("salary_total"),
        F.when(salary.isNotNull(), F.col("shifts")).alias("salaried_shifts"),
        id_if_same_month("employee_id", "employee_join_date", "month").alias("recruited"),
        id_if_same_month("employee_id", "employee_resignation_date", "month").alias("resigned"),
    )


def _aggregate_exact(rows: DataFrame) -> DataFrame:
    per_employee = rows.groupBy("year", "month", "branch_id", "employee_id").agg(
        F.sum("seconds").alias("seconds"),
        F.sum("salary_total").alias("salary_total"),
        F.sum("salaried_shifts").alias("salaried_shifts"),
        F.max(F.col("recruited").isNotNull().cast("int")).alias("recruited"),
        F.max(F.col("resigned").isNotNull().cast("int")).alias("resigned"),
    )
    grouped = per_employee.groupBy("year", "month", "branch_id").agg(
        F.sum("seconds").alias("seconds"),
        F.sum("salary_total").alias("salary_total"),
        F.sum("salaried_shifts").alias("salaried_shifts"),
        F.count(F.lit(1)).alias("employees"),
        F.sum("recruited").alias("recruited"),
        F.sum("resigned").alias("resigned"),
    )
    return _finish(grouped)


def _aggregate_approximate(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy("year", "month", "branch_id").agg(
        F.sum("seconds").alias("seconds"),
        F.sum("salary_total").alias("salary_total"),
        F.sum("salaried_shifts").alias("salaried_shifts"),
        F.approx_count_distinct("employee_id", 0.01).alias("employees"),
        F.approx_count_distinct("recruited", 0.01).alias("recruited"),
        F.approx_count_distinct("resigned", 0.01).alias("resigned"),
    )
    return _finish(grouped)


def summarize(per_employee_month: DataFrame, employees: DataFrame, *, approximate: bool = False) -> DataFrame:
    """Gold rows from per-(employee_id, month) shift totals and employees."""
    emp = employees.select("employee_id", *EMPLOYEE_ATTRIBUTES)
    rows = _measure_rows(per_employee_month.join(emp, "employee_id", "inner"))
    return _aggregate_approximate(rows) if approximate else _aggregate_exact(rows)


def joined_by_month_end() -> Column:
    """Whether the employee joined before the month of the shifts ended."""
    return F.col("employee_join_date") < F.add_months("month", 1)


def summarize_known(per_employee_month: DataFrame, employees: DataFrame, known: Column) -> DataFrame:
    """Gold rows where a month counts only the employee records it knows:
    ``known`` is a condition on a month's totals and an employee record."""
    joined = per_employee_month.join(employees, "employee_id").where(known)
    return _aggregate_exact(_measure_rows(joined))


def branch_monthly(timesheets: DataFrame, employees: DataFrame, *, approximate: bool = False) -> DataFrame:
    """The branch-month summary from silver timesheets (timestamps, overnight
    check-outs on the next day) and silver employees."""
    per = shifts_per_employee_month(
        timesheets, shift_seconds("timesheet_checkin_datetime", "timesheet_checkout_datetime")
    )
    return summarize(per, employees, approximate=approximate)


def branch_monthly_signed(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """The summary from strict silver timesheets (seconds of the day):
    overnight shifts count negative, and hours floor downward."""
    per = shifts_per_employee_month(
        timesheets, signed_shift_seconds("timesheet_checkin_time", "timesheet_checkout_time")
    )
    return summarize(per, employees)


def month_bounds(day) -> tuple:
    """First day of the month holding ``day`` and first day of the next."""
    if isinstance(day, dt.datetime):
        day = day.date()
    start = day.replace(day=1)
    nxt = (start.replace(year=start.year + 1, month=1) if start.month == 12 else start.replace(month=start.month + 1))
    return start, nxt


def branch_month(timesheets: DataFrame, employees: DataFrame, day) -> DataFrame:
    """One month of the summary, as a monthly load computes it.

    Shifts of the month holding ``day`` only (a range on the partition column,
    so only that month's files are read), and only employees who joined
    before the month ended: a shift from before its employee joined is left
    out here, though the full summary counts it.
    """
    start, nxt = month_bounds(day)
    ts = timesheets.where((F.col("timesheet_date") >= F.lit(start)) & (F.col("timesheet_date") < F.lit(nxt)))
    emp = employees.where(F.col("employee_join_date") < F.lit(nxt))
    return branch_monthly(ts, emp)


def branch_months_as_monthly_loads(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Every month at once as its own monthly load would compute it.

    The join-date cut depends on the shift's month, so it becomes part of the
    join condition (employee joined before the month after the shift's month)
    rather than one filter and one job per month.
    """
    per = shifts_per_employee_month(
        timesheets, shift_seconds("timesheet_checkin_datetime", "timesheet_checkout_datetime")
    ).where(F.col("month").isNotNull())
    return summarize_known(per, employees, joined_by_month_end())


def _finish(grouped: DataFrame) -> DataFrame:
    hours = F.floor(F.col("seconds") / F.lit(3600)).cast("long")
    return grouped.select(
        "year",
        "month",
        F.col("branch_id").cast("int").alias("branch_id"),
        hours.alias("total_work_duration_hour"),
        F.try_divide(F.col("salary_total").cast("double"), F.col("salaried_shifts")).alias(
            "average_monthly_salary_amount"
        ),
        F.col("salary_total").try_cast("long").alias("total_monthly_salary_amount"),
        F.try_divide(F.col("salary_total").cast("double"), F.nullif(hours, F.lit(0))).alias("salary_per_hour_amount"),
        F.col("employees").cast("int").alias("total_employee_count"),
        F.coalesce(F.col("recruited"), F.lit(0)).cast("int").alias("total_recruited_employee_count"),
        F.coalesce(F.col("resigned"), F.lit(0)).cast("int").alias("total_resigned_employee_count"),
    ).select(GOLD_COLUMNS)
