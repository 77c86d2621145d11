"""Checks and figures per employee: shifts to look at before paying, monthly pay, turnover."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.functions.shifts import month_start, shift_seconds

CHECKIN, CHECKOUT = "timesheet_checkin_datetime", "timesheet_checkout_datetime"
JOINED, RESIGNED, SALARY = "employee_join_date", "employee_resignation_date", "employee_monthly_salary_amount"
#: What happens to a shift at a moment of a day, in the order of equal instants.
CARRIED, CUT, END, EMPTY, BEGIN, IDLE = range(6)


def shift_pieces(shifts: DataFrame) -> DataFrame:
    """``shifts`` cut at midnight, each piece with its opening and closing moment.

    Pieces are dealt out by employee and day (``cell``) before they get their
    moments.  ``order`` sorts the moments of a day: at the same instant, shifts
    carried over from the day before come first, then ends, shifts without
    length, and begins.  Shifts without an employee or a time have one idle
    moment, dealt to many tasks by hash.
    """
    begin, end = F.unix_date(F.to_date(CHECKIN)), F.unix_date(F.to_date(CHECKOUT))
    whole = F.coalesce(F.col("employee_id").isNotNull() & (F.col(CHECKIN) <= F.col(CHECKOUT)), F.lit(False))
    cells = F.when(whole, F.sequence(begin.cast("long"), end.cast("long"))).otherwise(F.array(F.xxhash64(*shifts.columns)))
    dealt = shifts.select("*", F.explode(cells).alias("cell")).repartition("employee_id", "cell")

    day = F.col("cell").try_cast("int")
    midnight, following = (F.date_from_unix_date(d).cast("timestamp_ntz") for d in (day, day + 1))
    first, last = day == begin, day == end

    def moment(at, kind):
        return F.struct(at.alias("at"), F.lit(kind).alias("kind"), F.coalesce(first, F.lit(True)).alias("first"))

    opening = F.when(first, moment(F.col(CHECKIN), BEGIN)).otherwise(moment(midnight, CARRIED))
    closing = F.when(last, moment(F.col(CHECKOUT), END)).otherwise(moment(following, CUT))
    moments = (
        F.when(~whole, F.array(moment(F.lit(None).cast("timestamp_ntz"), IDLE)))
        .when(F.col(CHECKIN) == F.col(CHECKOUT), F.array(moment(F.col(CHECKIN), EMPTY)))
        .otherwise(F.array(opening, closing))
    )
    instant = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("at"))
    cut = dealt.select("*", F.inline(moments))
    return cut.select(*shifts.columns, "cell", "kind", "first", (instant * 8 + F.col("kind")).alias("order"))


def overlap_counts(shifts: DataFrame) -> DataFrame:
    """``shifts`` with ``overlap_count``: how many other shifts of the employee
    start before it ends and end after it starts.

    A sweep along each employee's day counts the shifts begun before one moment
    and ended by another; their difference is the overlap, so no shifts are
    paired.  Each day is swept by itself, so a badge that many people share is
    dealt to many tasks.  Shifts without an employee or a time overlap nothing.
    """
    kind = F.col("kind")
    earlier = Window.partitionBy("employee_id", "cell").orderBy("order").rangeBetween(Window.unboundedPreceding, -1)

    def before(*kinds):
        return F.coalesce(F.sum(kind.isin(*kinds).cast("long")).over(earlier), F.lit(0))

    swept = shift_pieces(shifts).select(
        *shifts.columns, "cell", "kind", "first",
        before(BEGIN, EMPTY).alias("begun"), before(CARRIED).alias("carried"), before(END, EMPTY).alias("ended"),
    )
    # A shift counts itself as begun before its end, unless it has no length.
    part = (
        F.when(kind == BEGIN, -F.col("ended") - 1)
        .when(kind == EMPTY, F.col("begun") + F.col("carried") - F.col("ended"))
        .when(kind.isin(END, CUT), F.col("begun") + F.when(F.col("first"), F.col("carried")).otherwise(0))
        .otherwise(0)
    )
    # Equal shifts have equal counts, so they are added up together and dealt out again.
    pieces = swept.groupBy(*shifts.columns, "cell").agg(
        F.sum(part).alias("total"),
        F.count_if(kind.isin(BEGIN, EMPTY, IDLE)).alias("copies"),
        F.max((kind == CUT) | (kind == CARRIED)).alias("cut"),
    )
    # Only shifts across midnight have pieces elsewhere to be added.
    joined = pieces.where("cut").groupBy(*shifts.columns).agg(F.sum("total").alias("total"), F.sum("copies").alias("copies"))
    totals = pieces.where("NOT cut").select(joined.columns).unionByName(joined)
    overlap = F.array_repeat(F.expr("total div copies"), F.col("copies").cast("int"))
    return totals.select(*shifts.columns, F.explode(overlap).alias("overlap_count"))


def employments(employees: DataFrame) -> DataFrame:
    """The different joining and resignation dates of each employee."""
    return employees.where("employee_id IS NOT NULL").groupBy("employee_id").agg(F.collect_set(F.struct(JOINED, RESIGNED)).alias("employments"))


def payroll_exceptions(shifts: DataFrame, employees: DataFrame) -> DataFrame:
    """Shifts to check before paying: a time is missing, the day lies outside
    the employment, or other shifts of the same employee overlap it.

    A day is outside if none of the employee's records covers it; a missing
    date on either side excludes nothing.
    """
    missing, day = F.col(CHECKIN).isNull() | F.col(CHECKOUT).isNull(), F.col("timesheet_date")
    outside = F.forall("employments", lambda e: F.coalesce((day < e[JOINED]) | (day > e[RESIGNED]), F.lit(False)))
    judged = overlap_counts(shifts).join(employments(employees), "employee_id", "left")
    flags = {"missing_time": missing, "outside_employment": F.coalesce(outside, F.lit(False))}
    judged = judged.select(*shifts.columns, *[flag.alias(name) for name, flag in flags.items()], "overlap_count")
    return judged.where("missing_time OR outside_employment OR overlap_count > 0")


def employee_monthly_pay(shifts: DataFrame, employees: DataFrame) -> DataFrame:
    """Shifts, hours and salary per hour of each employee and month, the salary counted once.

    Shifts are reduced to a row per employee and month before the join.  An id
    with records of different branch or salary has a row for each; equal
    records count its shifts as often as there are records.
    """
    assumed = F.col(CHECKIN).isNull() | F.col(CHECKOUT).isNull()
    months = shifts.groupBy(month_start("timesheet_date").alias("month"), "employee_id").agg(
        F.count(F.lit(1)).alias("shifts"), F.count_if(assumed).alias("assumed"), F.sum(shift_seconds(CHECKIN, CHECKOUT)).alias("seconds")
    )
    records = employees.groupBy("employee_id", "branch_id", SALARY).agg(F.count(F.lit(1)).alias("records"))
    hours = F.floor(F.col("seconds") * F.col("records") / 3600)
    return months.join(records, "employee_id").select(
        "month",
        "employee_id",
        "branch_id",
        SALARY,
        (F.col("shifts") * F.col("records")).alias("shift_count"),
        (F.col("assumed") * F.col("records")).alias("assumed_shift_count"),
        hours.alias("total_work_duration_hour"),
        F.try_divide(F.col(SALARY).cast("double"), hours).alias("salary_per_hour_amount"),
    )


def branch_turnover(employees: DataFrame) -> DataFrame:
    """Headcount, hires and resignations per branch and month, quiet months included.

    Employee records without a join date, or that end before they begin, are
    left out.  Each month's closing count is the next one's opening count.
    """
    kept = employees.where(F.col(JOINED).isNotNull() & ~F.coalesce(F.col(RESIGNED) < F.col(JOINED), F.lit(False)))
    events = kept.select("branch_id", F.inline(F.array(
        F.struct(month_start(JOINED).alias("month"), F.lit(1).alias("hired"), F.lit(0).alias("resigned")),
        F.struct(month_start(RESIGNED).alias("month"), F.lit(0).alias("hired"), F.lit(1).alias("resigned")),
    ))).where("month IS NOT NULL")
    counts = events.groupBy("branch_id", "month").agg(F.sum("hired").alias("hired"), F.sum("resigned").alias("resigned"))
    months = F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH")))
    calendar = counts.groupBy("branch_id").agg(months.alias("month")).select("*", F.lit(0).alias("hired"), F.lit(0).alias("resigned"))
    every = counts.unionByName(calendar).groupBy("branch_id", "month").agg(F.sum("hired").alias("hired_count"), F.sum("resigned").alias("resigned_count"))
    earlier = Window.partitionBy("branch_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(F.col("hired_count") - F.col("resigned_count")).over(earlier), F.lit(0)).cast("long")
    closing = F.col("opening_count") + F.col("hired_count") - F.col("resigned_count")
    return every.withColumn("opening_count", opening).select(
        "branch_id", "month", "opening_count", "hired_count", "resigned_count", closing.alias("closing_count")
    )
