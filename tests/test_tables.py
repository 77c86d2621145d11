"""Layered table writes and refresh jobs on small literal deliveries."""

import datetime as dt
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from shiftbook.operators.specs import EMPLOYEES
from shiftbook.plans import layers as L
from shiftbook.plans import refresh as rf
from shiftbook.sources.lakehouse import Lakehouse

E_SCHEMA = "employe_id string, branch_id string, salary string, join_date string, resign_date string"
DAY = dt.date(2020, 2, 29)
T_SCHEMA = "timesheet_id string, employee_id string, date string, checkin string, checkout string"


def lake(spark):
    return Lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def employees(spark, extra=()):
    return spark.createDataFrame(
        [
            ("1", "1", "1000", "2020-02-29", None),
            ("2", "1", "2000", "2020-02-28", None),
            ("3", "2", "3000", "2020-2-29", None),
            ("4", "2", "4000", "2020-02-29", None),
            ("4", "2", "4100", "2020-01-10", None),
            *extra,
        ],
        E_SCHEMA,
    )


def timesheets(spark, extra=()):
    return spark.createDataFrame(
        [
            ("10", "1", "2020-02-29", "08:00:00", "16:00:00"),
            ("11", "2", "2020-02-28", "22:00:00", "06:00:00"),
            ("12", "2", "2020-02-29", "09:00:00", None),
            ("13", "4", "2020-02-29", "09:00:00", "17:00:00"),
            ("14", "1", "2020-01-31", "09:00:00", "17:00:00"),
            *extra,
        ],
        T_SCHEMA,
    )


def test_slice_writes(spark):
    lk = lake(spark)
    emp = employees(spark)
    assert not lk.exists(L.BRONZE_EMPLOYEES)
    # A missing table is created from the slice alone.
    lk.replace_slice(rf.land_day(emp, EMPLOYEES, "2020-02-29"), L.BRONZE_EMPLOYEES, DAY)
    assert rows(lk.read(L.BRONZE_EMPLOYEES).select("employe_id")) == [("1",), ("4",)]
    lk.replace(rf.land(emp, EMPLOYEES), L.BRONZE_EMPLOYEES)
    before = rows(lk.read(L.BRONZE_EMPLOYEES))
    assert len(before) == 5
    # A rerun of a day changes nothing; other days are untouched.
    lk.replace_slice(rf.land_day(emp, EMPLOYEES, "2020-02-29"), L.BRONZE_EMPLOYEES, DAY)
    assert rows(lk.read(L.BRONZE_EMPLOYEES)) == before
    # An empty slice clears its day only.
    lk.replace_slice(rf.land_day(emp.limit(0), EMPLOYEES, "2020-02-29"), L.BRONZE_EMPLOYEES, DAY)
    assert rows(lk.read(L.BRONZE_EMPLOYEES).select("employe_id")) == [("2",), ("3",), ("4",)]
    assert lk.read_slice(L.BRONZE_EMPLOYEES, DAY).count() == 0
    assert lk.read_slice(L.BRONZE_EMPLOYEES, dt.date(2020, 2, 28)).count() == 1


def test_upsert_replaces_by_key_within_the_day_and_never_deletes(spark):
    lk = lake(spark)
    day = dt.date(2020, 2, 29)
    target = spark.createDataFrame(
        [(1, 1, 1000, day, None), (2, 1, 2000, day, None), (1, 1, 1000, dt.date(2020, 2, 28), None)],
        "employee_id int, branch_id int, employee_monthly_salary_amount bigint, employee_join_date date, employee_resignation_date date",
    )
    lk.replace(target, L.SILVER_EMPLOYEES)
    source = spark.createDataFrame([(1, 5, 1500, day, None), (3, 1, 3000, day, None)], target.schema)
    lk.upsert_slice(source, L.SILVER_EMPLOYEES, "employee_id", day)
    after = rows(lk.read(L.SILVER_EMPLOYEES))
    assert after == rows(
        spark.createDataFrame(
            [(1, 5, 1500, day, None), (2, 1, 2000, day, None), (3, 1, 3000, day, None),
             (1, 1, 1000, dt.date(2020, 2, 28), None)],
            target.schema,
        )
    )
    lk.upsert_slice(source, L.SILVER_EMPLOYEES, "employee_id", day)
    assert rows(lk.read(L.SILVER_EMPLOYEES)) == after
    clash = spark.createDataFrame([(2, 1, 1, day, None), (2, 1, 2, day, None)], target.schema)
    with pytest.raises(ValueError, match="several source rows"):
        lk.upsert_slice(clash, L.SILVER_EMPLOYEES, "employee_id", day)
    assert rows(lk.read(L.SILVER_EMPLOYEES)) == after


def test_full_refresh_rerun_and_layer_law(spark):
    lk = lake(spark)
    emp, ts = employees(spark), timesheets(spark)
    gold = rows(rf.full_refresh(lk, emp, ts))
    tables = [L.BRONZE_EMPLOYEES, L.REJECT_EMPLOYEES, L.SILVER_EMPLOYEES, L.BRONZE_TIMESHEETS,
              L.REJECT_TIMESHEETS, L.SILVER_TIMESHEETS, L.GOLD, L.SERVING]
    state = {t.name + t.layer: rows(lk.read(t)) for t in tables}
    assert rows(rf.full_refresh(lk, emp, ts)) == gold
    assert {t.name + t.layer: rows(lk.read(t)) for t in tables} == state
    for b, r, s in ((L.BRONZE_EMPLOYEES, L.REJECT_EMPLOYEES, L.SILVER_EMPLOYEES),
                    (L.BRONZE_TIMESHEETS, L.REJECT_TIMESHEETS, L.SILVER_TIMESHEETS)):
        assert lk.read(b).count() == lk.read(r).count() + lk.read(s).count()
    assert rows(lk.read(L.SERVING)) == gold


def test_daily_refresh_keeps_day_duplicates_and_restarts_cleanly(spark):
    emp, ts = employees(spark), timesheets(spark)
    # A correction arriving for the day: key 4 is repeated across days, so the
    # full refresh rejected it, but within 2020-02-29 it is unique.
    first = lake(spark)
    rf.full_refresh(first, emp, ts)
    assert first.read(L.SILVER_EMPLOYEES).where(F.col("employee_id") == 4).count() == 0
    gold = rows(rf.daily_refresh(first, emp, ts, "2020-02-29"))
    assert first.read(L.SILVER_EMPLOYEES).where(F.col("employee_id") == 4).count() == 1
    state = {t.layer + t.name: rows(first.read(t)) for t in (L.SILVER_EMPLOYEES, L.SILVER_TIMESHEETS, L.GOLD, L.SERVING)}
    assert rows(rf.daily_refresh(first, emp, ts, "2020-02-29")) == gold

    second = lake(spark)
    rf.full_refresh(second, emp, ts)

    class Stop(Exception):
        pass

    for stop in ("bronze.employees", "reject.timesheets", "silver.employees", "silver.timesheets"):
        def hook(step, stop=stop):
            if step == stop:
                raise Stop(step)
        with pytest.raises(Stop):
            rf.daily_refresh(second, emp, ts, "2020-02-29", on_step=hook)
    assert rows(rf.daily_refresh(second, emp, ts, "2020-02-29")) == gold
    assert {t.layer + t.name: rows(second.read(t)) for t in (L.SILVER_EMPLOYEES, L.SILVER_TIMESHEETS, L.GOLD, L.SERVING)} == state


def test_strict_refresh_failure_leaves_silver_unchanged(spark):
    lk = lake(spark)
    good_e = employees(spark).where(F.col("employe_id") != "4")
    rf.full_refresh_rules(lk, good_e, timesheets(spark))
    before = rows(lk.read(L.SILVER_EMPLOYEES))
    bad = employees(spark, extra=[("9", "1", "5", "2019-02-31", None)]).where(F.col("employe_id") != "4")
    with pytest.raises(Exception, match="2019-02-31"):
        rf.full_refresh_rules(lk, bad, timesheets(spark))
    assert rows(lk.read(L.SILVER_EMPLOYEES)) == before


def stopped(spark, monkeypatch, method, job, calls=0):
    """Run ``job`` until ``method`` of the tables is called after ``calls`` earlier calls."""
    real, seen = getattr(Lakehouse, method), []

    def stop(self, *args, **options):
        seen.append(args)
        if len(seen) > calls:
            raise InterruptedError(method)
        return real(self, *args, **options)

    with monkeypatch.context() as patch:
        patch.setattr(Lakehouse, method, stop)
        with pytest.raises(InterruptedError):
            job()


@pytest.mark.parametrize("writer", ["slice", "merge", "partitions", "partition", "strict"])
def test_every_writer_first_applies_a_pending_rewrite(spark, monkeypatch, writer):
    lk, table, day = lake(spark), L.SILVER_EMPLOYEES, dt.date(2020, 2, 10)

    def people(*ids, day=day):
        return spark.createDataFrame([(i, 1, 1000, day, None) for i in ids], table.schema)

    lk.replace(people(1), table)
    stopped(spark, monkeypatch, "_overwrite_partitions", lambda: lk.upsert_slice(people(2), table, "employee_id", day))
    later = dt.date(2020, 2, 20)
    if writer == "slice":
        lk.replace_slice(people(3, day=later), table, later)
    elif writer == "merge":
        lk.upsert_slice(people(3, day=later), table, "employee_id", later, dt.date(2020, 3, 1))
    elif writer == "partitions":
        lk.replace_partitions(people(3, day=dt.date(2020, 4, 1)), table, ["2020-04"])
    elif writer == "partition":
        lk.replace_partition(people(3, day=dt.date(2020, 4, 1)).withColumn("join_month", F.lit("2020-04")), table, "2020-04")
    else:
        lk.replace_staged(people(1, 2, 3), table)
    assert rows(lk.read(table).select("employee_id")) == [(1,), (2,), (3,)]
    # Nothing old comes back with the next write.
    lk.replace_slice(people(), table, day)
    assert (2,) not in rows(lk.read(table).select("employee_id"))


def test_a_full_replace_discards_a_pending_rewrite(spark, monkeypatch):
    lk, table = lake(spark), L.BRONZE_EMPLOYEES
    day = spark.createDataFrame([("1", "1", "1000", "2020-02-10", None)], E_SCHEMA)
    stopped(spark, monkeypatch, "_overwrite_partitions", lambda: lk.replace_slice(day, table, dt.date(2020, 2, 10)))
    whole = [("5", "1", "1000", "2020-02-11", None)]
    lk.replace(spark.createDataFrame(whole, E_SCHEMA), table)
    lk.replace_slice(day.limit(0), table, dt.date(2020, 2, 12))
    assert rows(lk.read(table)) == whole


def test_a_column_of_another_type_is_refused(spark):
    lk = lake(spark)
    with pytest.raises(TypeError, match="salary is bigint, not string"):
        lk.replace(employees(spark).withColumn("salary", F.lit(1).cast("long")), L.BRONZE_EMPLOYEES)
    assert not lk.exists(L.BRONZE_EMPLOYEES)


def test_partitions_are_replaced_by_rows_computed_once(spark):
    lk, seen = lake(spark), spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        seen.add(1)
        return text

    lk.replace(rf.land(employees(spark), EMPLOYEES), L.BRONZE_EMPLOYEES)
    new = employees(spark).where("employe_id = '2'").withColumn("salary", counted("salary"))
    for _ in range(2):
        lk.replace_partitions(new, L.BRONZE_EMPLOYEES, ["2020-01", "2020-02", "2020-03"])
        # January got no rows and is cleared; rows without a proper day stay.
        assert rows(lk.read(L.BRONZE_EMPLOYEES).select("employe_id")) == [("2",), ("3",)]
    assert seen.value == 2


def test_partitions_without_rows_are_cleared_at_the_same_time(spark, monkeypatch):
    store = lake(spark)
    days = [dt.date(2020, 2, day) for day in range(1, 7)]
    shifts = spark.createDataFrame([(k, 1, day, None, None) for k, day in enumerate(days)], L.SILVER_TIMESHEETS.schema)
    store.replace(shifts, L.SILVER_TIMESHEETS)
    other, clear = threading.Barrier(2, timeout=30), Lakehouse._overwrite_partition

    def clear_with_another(*args):
        other.wait()
        clear(*args)

    monkeypatch.setattr(Lakehouse, "_overwrite_partition", clear_with_another)
    store.replace_partitions(shifts.where("timesheet_id = 0"), L.SILVER_TIMESHEETS, days[:5])
    assert {r.timesheet_id for r in store.read(L.SILVER_TIMESHEETS).collect()} == {0, 5}
