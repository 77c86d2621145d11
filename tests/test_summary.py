"""The branch-month summary on small literal rows."""

import datetime as dt
import re

from shiftbook.operators import summary as sm
from shiftbook.plans import jobs
from tests.conftest import data_dir

TS = "timesheet_id int, employee_id int, timesheet_date date, timesheet_checkin_datetime timestamp_ntz, timesheet_checkout_datetime timestamp_ntz"
EMP = "employee_id int, branch_id int, employee_monthly_salary_amount bigint, employee_join_date date, employee_resignation_date date"
TTS = "timesheet_id int, employee_id int, timesheet_date date, timesheet_checkin_time int, timesheet_checkout_time int"


def ts(d, h1, m1, h2, m2, next_day=False):
    a = dt.datetime(d.year, d.month, d.day, h1, m1)
    b = dt.datetime(d.year, d.month, d.day, h2, m2) + dt.timedelta(days=1 if next_day else 0)
    return a, b


def test_enrich_defaults_and_month_ids(spark):
    shifts = spark.createDataFrame(
        [
            (23907433, 22, dt.date(2019, 8, 21), None, dt.datetime(2019, 8, 21, 18, 0, 48)),
            (23907437, 60, dt.date(2019, 8, 21), dt.datetime(2019, 8, 21, 9, 56, 5), None),
            (23907443, 66, dt.date(2019, 8, 22), dt.datetime(2019, 8, 22, 8, 28, 27), dt.datetime(2019, 8, 23, 6, 20, 25)),
        ],
        TS,
    )
    emp = spark.createDataFrame(
        [
            (22, 1, 7500000, dt.date(2019, 8, 28), None),
            (60, 2, 13000000, dt.date(2017, 4, 28), None),
            (66, 3, 13500000, dt.date(2017, 12, 22), dt.date(2019, 8, 14)),
        ],
        EMP,
    )
    got = {r.timesheet_id: r for r in sm.enrich_shifts(shifts, emp).collect()}
    assert (got[23907433].total_work_duration, got[23907433].recruited_employee_id, got[23907433].resigned_employee_id) == (28800, 22, None)
    assert (got[23907437].total_work_duration, got[23907437].recruited_employee_id) == (28800, None)
    assert (got[23907443].total_work_duration, got[23907443].resigned_employee_id) == (78718, 66)


def test_row_weighted_salary_floor_after_sum_and_zero_hours(spark):
    d = dt.date(2020, 1, 6)
    shifts = spark.createDataFrame(
        [
            (1, 1, d, *ts(d, 8, 0, 16, 0)),
            (2, 1, d, *ts(d, 8, 0, 16, 0)),
            (3, 2, d, *ts(d, 8, 0, 15, 40)),
            (4, 2, d, *ts(d, 8, 0, 15, 40)),
            (5, 3, d, *ts(d, 9, 0, 9, 0)),
        ],
        TS,
    )
    emp = spark.createDataFrame(
        [(1, 10, 1000, dt.date(2019, 1, 1), None), (2, 20, 1000, dt.date(2020, 1, 2), None),
         (3, 30, 500, dt.date(2019, 1, 1), dt.date(2020, 1, 31))],
        EMP,
    )
    got = {r.branch_id: r for r in sm.branch_monthly(shifts, emp).collect()}
    assert (got[10].total_monthly_salary_amount, got[10].total_work_duration_hour, got[10].salary_per_hour_amount) == (2000, 16, 125.0)
    assert got[10].average_monthly_salary_amount == 1000.0
    assert got[20].total_work_duration_hour == 15
    assert got[20].total_recruited_employee_count == 1
    assert got[30].total_work_duration_hour == 0 and got[30].salary_per_hour_amount is None
    assert got[30].total_resigned_employee_count == 1
    assert got[10].year == dt.date(2020, 1, 1) and got[10].month == dt.date(2020, 1, 1)


def test_signed_durations_count_overnight_negative(spark):
    d = dt.date(2020, 1, 6)
    shifts = spark.createDataFrame([(1, 1, d, 22 * 3600, 6 * 3600), (2, 1, d, None, 1)], TTS)
    emp = spark.createDataFrame([(1, 10, 1000, dt.date(2019, 1, 1), None)], EMP)
    r = sm.branch_monthly_signed(shifts, emp).first()
    assert r.total_work_duration_hour == (-57600 + 28800) // 3600


def test_repeated_employee_rows_and_distinct_counts(spark):
    d = dt.date(2020, 2, 10)
    shifts = spark.createDataFrame([(1, 7, d, *ts(d, 8, 0, 16, 0)), (2, None, d, *ts(d, 8, 0, 16, 0))], TS)
    # '7' and '007' both converted to 7: the shift pairs with both rows.
    emp = spark.createDataFrame(
        [(7, 1, 1000, dt.date(2020, 2, 1), None), (7, 1, 3000, dt.date(2019, 2, 1), None)], EMP
    )
    r = sm.branch_monthly(shifts, emp).first()
    assert (r.total_work_duration_hour, r.total_monthly_salary_amount, r.total_employee_count) == (16, 4000, 1)
    assert r.total_recruited_employee_count == 1
    approx = sm.branch_monthly(shifts, emp, approximate=True).first()
    assert approx.total_employee_count == 1


def test_monthly_load_leaves_out_shifts_before_joining(spark):
    jan, feb = dt.date(2020, 1, 15), dt.date(2020, 2, 15)
    shifts = spark.createDataFrame([(1, 1, jan, *ts(jan, 8, 0, 16, 0)), (2, 1, feb, *ts(feb, 8, 0, 16, 0))], TS)
    emp = spark.createDataFrame([(1, 1, 1000, dt.date(2020, 2, 1), None)], EMP)
    full = {r.month: r for r in sm.branch_monthly(shifts, emp).collect()}
    monthly = {r.month: r for r in sm.branch_months_as_monthly_loads(shifts, emp).collect()}
    assert set(full) == {dt.date(2020, 1, 1), dt.date(2020, 2, 1)}
    assert set(monthly) == {dt.date(2020, 2, 1)}
    assert sm.branch_month(shifts, emp, jan).count() == 0


def test_salary_totals_beyond_64_bits_leave_the_average_right(spark):
    d = dt.date(2020, 1, 6)
    shifts = spark.createDataFrame([(k, 1, d, *ts(d, 8, 0, 16, 0)) for k in (1, 2)], TS)
    emp = spark.createDataFrame([(1, 1, 5 * 10**18, dt.date(2019, 1, 1), None)], EMP)
    row = sm.branch_monthly(shifts, emp).first()
    assert (row.average_monthly_salary_amount, row.total_monthly_salary_amount) == (5e18, None)
    assert row.salary_per_hour_amount == 1e19 / 16


def test_strict_conversion_is_short_enough_to_be_compiled(spark, capsys):
    # The JVM interprets methods of more than 8000 bytes, several times slower.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        jobs.branch_monthly_signed(spark, data_dir("sf0.001")).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
