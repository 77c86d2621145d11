"""Hourly staffing of overlapping and overnight shifts, made up for the test."""

import datetime as dt

from shiftbook.operators.specs import SILVER_EMPLOYEES_SCHEMA, SILVER_TIMESHEETS_SCHEMA
from shiftbook.operators.staffing import hourly_staffing

DAY = dt.date(2020, 3, 1)


def at(hour, minute=0):
    return dt.datetime(2020, 3, 1) + dt.timedelta(hours=hour, minutes=minute)


def staffing(spark, *shifts):
    rows = [(number, employee, DAY, begin, end) for number, (employee, begin, end) in enumerate(shifts)]
    people = [(1, 5, 100, DAY, None), (2, 5, 100, DAY, None)]
    return hourly_staffing(
        spark.createDataFrame(rows, SILVER_TIMESHEETS_SCHEMA), spark.createDataFrame(people, SILVER_EMPLOYEES_SCHEMA)
    )


def test_each_person_counts_once_an_hour_on_both_days(spark):
    found = staffing(
        spark, (1, at(22, 30), at(25)), (1, at(23), at(24, 30)), (1, at(24, 15), at(24, 45)), (2, at(23, 50), at(24)), (2, at(3), at(3))
    )
    assert sorted(tuple(r) for r in found.collect()) == [(5, at(22), 1, 1800), (5, at(23), 2, 7800), (5, at(24), 1, 7200)]


def test_shifts_are_spread_over_hours_after_they_are_dealt(spark):
    # A row per hour of each shift would multiply what is shuffled.
    lines = staffing(spark, (1, at(8), at(16)))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    spread = next(i for i, line in enumerate(lines) if "Generate explode" in line)
    assert any("Join" in line for line in lines[spread:]) and "hour" in lines[spread]
