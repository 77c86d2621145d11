"""Who was at work in each hour, and who was paid without a recorded shift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.functions.shifts import month_start

CHECKIN, CHECKOUT = "timesheet_checkin_datetime", "timesheet_checkout_datetime"
JOINED, RESIGNED, SALARY = "employee_join_date", "employee_resignation_date", "employee_monthly_salary_amount"
HOUR = 60 * 60


def day_pieces(shifts: DataFrame) -> DataFrame:
    """Shifts cut at midnight: employee, day, and the seconds of the day between
    which they were at work.  ``reached`` is the last hour of that day that
    the employee's earlier pieces touch, so later hours are new.

    Shifts without an employee or a time, or without length, give none.
    """
    begin, end = F.to_date(CHECKIN), F.to_date(F.col(CHECKOUT) - F.expr("INTERVAL 1 MICROSECOND"))
    timed = shifts.where(F.col("employee_id").isNotNull() & (F.col(CHECKIN) < F.col(CHECKOUT)))
    midnight = F.col("day").cast("timestamp_ntz")
    pieces = timed.select("employee_id", CHECKIN, CHECKOUT, F.explode(F.sequence(begin, end)).alias("day")).select(
        "employee_id",
        "day",
        F.greatest(F.timestamp_diff("SECOND", midnight, CHECKIN), F.lit(0)).cast("int").alias("begin"),
        F.least(F.timestamp_diff("SECOND", midnight, CHECKOUT), F.lit(24 * HOUR)).cast("int").alias("end"),
    )
    earlier = Window.partitionBy("employee_id", "day").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.withColumn("reached", F.coalesce(F.max(last_hour()).over(earlier), F.lit(-1)))


def last_hour() -> Column:
    """The last hour of the day that a piece touches."""
    return F.floor((F.col("end") - 1) / HOUR).cast("int")


def hourly_staffing(shifts: DataFrame, employees: DataFrame) -> DataFrame:
    """People at work and seconds worked per branch and clock hour.

    Each person counts once per branch and hour.  Shifts of an id with several
    employee records count for each record, as in the branch summary.  Shifts
    travel whole and are only spread over their hours where these are added up.
    """
    records = employees.groupBy("employee_id", "branch_id").agg(F.count(F.lit(1)).alias("records"))
    hours = F.sequence(F.floor(F.col("begin") / HOUR).cast("int"), last_hour())
    seconds = F.least("end", (F.col("hour") + 1) * HOUR) - F.greatest("begin", F.col("hour") * HOUR)
    return (
        day_pieces(shifts)
        .join(records, "employee_id")
        .withColumn("hour", F.explode(hours))
        .groupBy("branch_id", "day", "hour")
        .agg(F.count_if(F.col("hour") > F.col("reached")).alias("employee_count"), F.sum(seconds * F.col("records")).alias("worked_seconds"))
        .select("branch_id", F.timestamp_add("HOUR", "hour", F.col("day").cast("timestamp_ntz")).alias("work_hour"), "employee_count", "worked_seconds")
    )


def idle_payroll(shifts: DataFrame, employees: DataFrame) -> DataFrame:
    """Employee records and months on the payroll without a shift of that employee.

    Only months with a shift of anyone are looked at.  An employment lasts from
    the month of joining to that of resigning, or on; records without a join
    date, or that end before they begin, are left out.
    """
    worked = shifts.select(month_start("timesheet_date").alias("month"), "employee_id").where("month IS NOT NULL").distinct()
    months = worked.select("month").distinct()
    first, last = months.agg(F.min("month")).scalar(), months.agg(F.max("month")).scalar()
    kept = employees.where(F.col(JOINED).isNotNull() & ~F.coalesce(F.col(RESIGNED) < F.col(JOINED), F.lit(False)))
    spans = kept.select(
        "employee_id", "branch_id", SALARY,
        F.greatest(month_start(JOINED), first).alias("begin"), F.least(month_start(RESIGNED), last).alias("end"),
    )
    paid = F.when(F.col("begin") <= F.col("end"), F.sequence("begin", "end", F.expr("INTERVAL 1 MONTH")))
    on_payroll = spans.select(F.explode(paid).alias("month"), "employee_id", "branch_id", SALARY)
    return on_payroll.join(months, "month", "left_semi").join(worked, ["month", "employee_id"], "left_anti").select(
        "month", "employee_id", "branch_id", SALARY
    )
