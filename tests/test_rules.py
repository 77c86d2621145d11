"""Quarantine and conversion rules on small literal rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiftbook.operators import conform as cf
from shiftbook.operators import quarantine as q
from shiftbook.operators.specs import EMPLOYEES, TIMESHEETS

E_SCHEMA = "employe_id string, branch_id string, salary string, join_date string, resign_date string"
T_SCHEMA = "timesheet_id string, employee_id string, date string, checkin string, checkout string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_employee_cast_rules(spark):
    raw = spark.createDataFrame(
        [
            ("1", "3", "7500000", "2018-08-23", None),
            ("1", "2", "5500000", "2018-08-24", None),
            ("4", "2", "1500000", "2018-13-24", None),
            ("abc", "6", "5500000", "2018-09-01", None),
            ("7", "1", "7500000", "2017-04-28", None),
            ("8", "1", "13000000", "2017-04-28", None),
            ("9", "1", "13500000", "2017-12-22", "2020-10-14"),
        ],
        E_SCHEMA,
    )
    got = rows(q.quarantine_by_cast(raw, EMPLOYEES).select("employe_id", "rejected_reason"))
    assert got == [
        ("1", "DUPLICATE KEY DETECTED"),
        ("1", "DUPLICATE KEY DETECTED"),
        ("4", "DATA TYPE MISMATCH"),
        ("abc", "DATA TYPE MISMATCH"),
    ]
    kept = q.exclude_rejected(raw, q.quarantine_by_cast(raw, EMPLOYEES), "employe_id", null_safe=True)
    assert rows(cf.conform_employees(kept)) == [
        (7, 1, 7500000, dt.date(2017, 4, 28), None),
        (8, 1, 13000000, dt.date(2017, 4, 28), None),
        (9, 1, 13500000, dt.date(2017, 12, 22), dt.date(2020, 10, 14)),
    ]


def test_timesheet_cast_rules(spark):
    raw = spark.createDataFrame(
        [
            ("23907432", "66", "2019-08-21", "08:13:31", "17:05:02"),
            ("23907432", "66", "2019-08-21", "08:13:31", "17:05:02"),
            ("23907433", "22", "2019-08-21", "08:56:34", "18:00:48"),
            ("abc", "21", "2019-08-21", "09:45:08", "18:24:06"),
            ("23907435", "63", "2019-08-21", "25:55:47", None),
            ("23907437", "60", "2019-08-21", "09:56:05", "17:31:08"),
            ("23907443", "66", "2019-08-22", "08:28:27", "17:20:25"),
        ],
        T_SCHEMA,
    )
    got = rows(q.quarantine_by_cast(raw, TIMESHEETS).select("timesheet_id", "rejected_reason"))
    assert got == [
        ("23907432", "DUPLICATE KEY DETECTED"),
        ("23907432", "DUPLICATE KEY DETECTED"),
        ("23907435", "DATA TYPE MISMATCH"),
        ("abc", "DATA TYPE MISMATCH"),
    ]


def test_overnight_checkout_rolls_to_next_day(spark):
    raw = spark.createDataFrame(
        [
            ("23907433", "22", "2019-08-21", "08:56:34", "18:00:48"),
            ("23907443", "66", "2019-08-22", "08:28:27", "06:20:25"),
            ("1", "1", "2019-08-22", "09:00:00", "09:00:00"),
            ("2", "1", "2019-08-22", None, "09:00:00"),
        ],
        T_SCHEMA,
    )
    got = {r.timesheet_id: r for r in cf.conform_timesheets(raw).collect()}
    assert got[23907433].timesheet_checkout_datetime == dt.datetime(2019, 8, 21, 18, 0, 48)
    assert got[23907443].timesheet_checkin_datetime == dt.datetime(2019, 8, 22, 8, 28, 27)
    assert got[23907443].timesheet_checkout_datetime == dt.datetime(2019, 8, 23, 6, 20, 25)
    assert got[1].timesheet_checkout_datetime == dt.datetime(2019, 8, 22, 9, 0, 0)
    assert got[2].timesheet_checkin_datetime is None


@pytest.mark.parametrize(
    "text, ok",
    [
        ("2019-2-3", True), ("2020-02-29", True), ("2019-02-30", False), ("2019/08/21", False),
        ("21-08-2019", False), (" 2019-01-01", False), ("2019-01-01 00:00:00", False), ("2019-13-01", False),
    ],
)
def test_iso_date_rule(spark, text, ok):
    df = spark.createDataFrame([(text,)], "s string")
    from shiftbook.functions.parsing import try_iso_date

    assert (df.select(try_iso_date("s")).first()[0] is not None) == ok


@pytest.mark.parametrize(
    "text, lenient, strict",
    [
        ("08:13:31", 29611, 29611), ("8:5:3", 29103, 29103), ("25:55:47", None, None), ("24:00:00", None, 86400),
        ("23:60:00", None, None), ("late", None, None), ("08:13:31 ", None, None), ("008:00:00", None, None),
    ],
)
def test_clock_rules(spark, text, lenient, strict):
    from shiftbook.functions.parsing import strict_clock_seconds, try_clock_seconds

    r = spark.createDataFrame([(text,)], "s string").select(try_clock_seconds("s"), strict_clock_seconds("s")).first()
    assert (r[0], r[1]) == (lenient, strict)


def test_integer_rule_keeps_texts_apart_but_converts_alike(spark):
    raw = spark.createDataFrame(
        [("7", "1", "1000", None, None), ("007", "1", "1000", None, None), (" 8", "1", "1", None, None),
         ("2147483648", "1", "1", None, None), ("9", "1", "99999999999999999999", None, None)],
        E_SCHEMA,
    )
    rej = rows(q.quarantine_by_cast(raw, EMPLOYEES).select("employe_id", "rejected_reason"))
    assert rej == [(" 8", "DATA TYPE MISMATCH"), ("2147483648", "DATA TYPE MISMATCH"), ("9", "DATA TYPE MISMATCH")]
    kept = q.exclude_rejected(raw, q.quarantine_by_cast(raw, EMPLOYEES), "employe_id", null_safe=True)
    assert [r.employee_id for r in cf.conform_employees(kept).collect()] == [7, 7]


def test_null_keys(spark):
    # Two otherwise valid rows with a NULL key: repeated under the cast rules,
    # never rejected as repeated by the pattern rules, and never dropped from
    # strict silver by key.
    raw = spark.createDataFrame(
        [(None, "1", "1000", "2019-01-01", None), (None, "2", "2000", "2019-01-02", None)], E_SCHEMA
    )
    assert q.quarantine_by_cast(raw, EMPLOYEES).count() == 2
    assert q.quarantine_by_rules(raw, EMPLOYEES).count() == 0
    blank = spark.createDataFrame([("", "1", "1000", "2019-01-01", "")], E_SCHEMA)
    assert rows(q.normalize_raw(blank, EMPLOYEES)) == [(None, "1", "1000", "2019-01-01", None)]


def test_pattern_rules_and_reason_order(spark):
    raw = spark.createDataFrame(
        [
            ("1", "1", "-1", "2019-01-01", None),
            ("2", "1", "-1", "2019-01-01", None),
            ("2", "1", "5", "2019-01-01", None),
            ("3", "1", "0", "2019-01-01", None),
            ("4", "1", "-0", "2019-01-01", None),
            ("a1", "1", "5", "2019-02-31", None),
            ("5", "1", "5", "2019/08/21", None),
            ("6", "x", "5", "21-08-2019", None),
            ("7", "1", "5", "1-Jan-2019", "12a"),
            ("8", "1", "5", "1-jan-2019", None),
        ],
        E_SCHEMA,
    )
    got = rows(q.quarantine_by_rules(raw, EMPLOYEES).select("employe_id", "salary", "rejected_reason"))
    assert got == [
        ("1", "-1", "INVALID SALARY RANGE"),
        ("2", "-1", "INVALID SALARY RANGE"),
        ("2", "5", "DUPLICATE EMPLOYEE ID"),
        ("5", "5", "DATA TYPE MISMATCH"),
        ("6", "5", "DATA TYPE MISMATCH"),
        ("7", "5", "DATA TYPE MISMATCH"),
        ("8", "5", "DATA TYPE MISMATCH"),
    ]


def test_time_pattern_finds_substrings(spark):
    raw = spark.createDataFrame(
        [("1", "1", "2019-08-21", "25:55:47", "24:00:00"), ("2", "1", "2019-08-21", "late", "8:00:00")], T_SCHEMA
    )
    flags = {r.timesheet_id: r for r in q.rule_flags(raw, TIMESHEETS).collect()}
    assert not flags["1"].rejected
    assert flags["2"].bad_checkin and flags["2"].rejected


def test_strict_conversion_fails_naming_column_and_value(spark):
    raw = spark.createDataFrame([("1", "1", "5", "2019-02-31", None)], E_SCHEMA)
    with pytest.raises(Exception, match="join_date value '2019-02-31'"):
        cf.conform_employees_strict(raw).collect()
    blockers = rows(cf.strict_blockers(raw, EMPLOYEES))
    assert blockers == [("employees", "1", "join_date", "2019-02-31")]


def test_cast_failures_lists_every_failing_column(spark):
    raw = spark.createDataFrame(
        [("1", "x", "5", "2019-13-01", None), ("1", "y", "5", None, None), ("2", "1", "5", "2019-01-01", None)],
        E_SCHEMA,
    )
    assert rows(q.cast_failures(raw, EMPLOYEES)) == []
    raw2 = spark.createDataFrame([("3", "x", "5", "2019-13-01", None)], E_SCHEMA)
    assert rows(q.cast_failures(raw2, EMPLOYEES)) == [
        ("employees", "3", "branch_id", "x"),
        ("employees", "3", "join_date", "2019-13-01"),
    ]


def test_duplicate_key_summary_counts_distinct_rows(spark):
    raw = spark.createDataFrame(
        [("1", "1", "5", None, None), ("1", "1", "5", None, None), ("1", "2", "5", None, None),
         (None, "1", "5", None, None), (None, "1", "5", None, None), ("2", "1", "5", None, None)],
        E_SCHEMA,
    )
    got = rows(q.duplicate_key_summary(raw, EMPLOYEES).select("key_text", "row_count", "distinct_rows"))
    assert got == [("1", 3, 2), (None, 2, 1)]


def test_hot_key_plan_aggregates_before_the_join(spark):
    raw = spark.createDataFrame([("1", "1", "5", None, None)], E_SCHEMA)
    plan = q.classify_by_cast(raw, EMPLOYEES)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    assert "HashAggregate" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_hot_keys_are_classified_whole(spark):
    # A pooled badge repeated on a third of the rows and NULL keys on another
    # third: every copy of each is a duplicate, the rest are kept.
    rows_in = [("99", "1", "2020-01-01", "08:00:00", "16:00:00")] * 600
    rows_in += [(None, "2", "2020-01-02", "08:00:00", "16:00:00")] * 600
    rows_in += [(str(i), "3", "2020-01-03", "08:00:00", "16:00:00") for i in range(1000, 1600)]
    raw = spark.createDataFrame(rows_in, T_SCHEMA).repartition(8)
    c = q.classify_by_cast(raw, TIMESHEETS)
    counts = {tuple(r) for r in c.groupBy("rejected_reason").count().collect()}
    assert counts == {("DUPLICATE KEY DETECTED", 1200), (None, 600)}
    daily = q.classify_by_cast(raw, TIMESHEETS, per_slice=True)
    assert daily.where(F.col("rejected_reason").isNotNull()).count() == 1200


def test_clock_texts_are_judged_without_converting_them(spark):
    texts = ["0:0:0", "23:59:59", "24:00:00", "12:60:00", "12:00:60", "8:00", " 08:00:00", None]
    rows_in = [("1", "1", "2020-01-01", text, None) for text in texts]
    flag = q.cast_failure_flags(TIMESHEETS)["checkin"]
    judged = spark.createDataFrame(rows_in, T_SCHEMA).select("checkin", flag.alias("bad"))
    assert [r.bad for r in judged.collect()] == [False, False, True, True, True, True, True, False]
    assert "timestamp" not in judged._jdf.queryExecution().optimizedPlan().toString()
