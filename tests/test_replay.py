"""A replayed run log against its runs executed one after another, and repairs that stop."""

import datetime as dt

import pytest

from shiftbook.operators import quarantine as q
from shiftbook.operators import summary as sm
from shiftbook.operators.specs import EMPLOYEES, TIMESHEETS
from shiftbook.plans import layers as L
from shiftbook.plans import refresh as rf
from shiftbook.plans import repairs
from shiftbook.plans.replay import NEVER, SINCE, UNTIL, replay_runs, silver_history
from shiftbook.plans.runs import KNOWN_MODELS
from tests.test_tables import E_SCHEMA, T_SCHEMA, employees, lake, rows, stopped

LOG = "run_id long, requested_at timestamp, layer string, model string, start_time string, full_refresh boolean"
# Made-up shifts: keys repeat over days, within a day, and as another text of one number.
SHIFTS = [
    ("1", "1", "2020-02-28", "08:00:00", "16:00:00"),
    ("1", "1", "2020-02-29", "08:00:00", "12:00:00"),
    ("2", "4", "2020-02-29", "08:00:00", "17:00:00"),
    ("3", "2", "2020-02-29", "22:00:00", "06:00:00"),
    ("3", "2", "2020-02-29", "22:00:00", "06:00:00"),
    ("5", "2", "2020-03-01", "08:00:00", "10:00:00"),
    ("005", "2", "2020-03-01", "08:00:00", "10:00:00"),
    ("6", "2", "2020-03-01", "08:00:00", "13:00:00"),
    ("6", "2", "2020-03-02", "08:00:00", "14:00:00"),
    ("7", "4", "2020-03-02", None, "14:00:00"),
    ("8", "1", "2020-1-5", "08:00:00", "14:00:00"),
]
FULL = [(layer, model, None, True) for layer, model in KNOWN_MODELS]


def day_runs(day, *skipped):
    return [(*table, day, False) for number, table in enumerate(KNOWN_MODELS) if number not in skipped]


def execute(lk, raws, layer, model, day, full):
    spec = EMPLOYEES if model == "employees" else TIMESHEETS
    silver = L.SILVER_EMPLOYEES if spec is EMPLOYEES else L.SILVER_TIMESHEETS
    day = None if full else dt.date.fromisoformat(day)
    bronze = None if layer == "bronze_layer" or model == "sum_branch_monthly" else (
        lk.read(L.bronze(spec)) if full else lk.read_slice(L.bronze(spec), day))
    if layer == "gold_layer":
        if full:
            lk.replace(sm.branch_monthly(lk.read(L.SILVER_TIMESHEETS), lk.read(L.SILVER_EMPLOYEES)), L.GOLD)
        else:
            rf.refresh_month(lk, day, serving=False)
    elif layer == "bronze_layer" and full:
        lk.replace(rf.land(raws[model], spec), L.bronze(spec))
    elif layer == "bronze_layer":
        lk.replace_slice(rf.land_day(raws[model], spec, day), L.bronze(spec), day)
    elif layer == "reject_layer" and full:
        lk.replace(q.quarantine_by_cast(bronze, spec), L.reject(spec))
    elif layer == "reject_layer":
        lk.replace_slice(q.quarantine_by_cast(bronze, spec), L.reject(spec), day)
    elif full:
        lk.replace(rf.silver_from_cast(bronze, lk.read(L.reject(spec)), spec), silver)
    else:
        try:
            lk.upsert_slice(rf.silver_from_cast(bronze, lk.read_slice(L.reject(spec), day), spec), silver, spec.silver_key, day)
        except ValueError:  # several rows would replace one: the run fails
            pass


def test_replay_equals_the_runs_one_by_one(spark):
    """Skipped runs, a merge after the month's last gold run, and merges that fail."""
    runs = [*day_runs("2020-02-01")[:2], *FULL, *day_runs("2020-02-29", 3), *day_runs("2020-02-28"), *day_runs("2020-03-01"),
            *day_runs("2020-02-29", 6), *day_runs("2020-01-10"), *day_runs("2020-03-02", 4, 6)]
    raws = {"employees": employees(spark), "timesheets": spark.createDataFrame(SHIFTS, T_SCHEMA)}
    noon = dt.datetime(2020, 4, 1, 12)
    log = [(number, noon + dt.timedelta(minutes=number), *run) for number, run in enumerate(runs)]
    log.append((len(log), noon + dt.timedelta(days=1), "Gold_layer", "sum_branch_monthly", "2020-03-02", False))
    lk = lake(spark)
    for run in runs:
        execute(lk, raws, *run)
    replayed = replay_runs(spark.createDataFrame(log, LOG), raws["employees"], raws["timesheets"])
    assert rows(replayed.select(L.GOLD.columns)) == rows(lk.read(L.GOLD))
    with pytest.raises(ValueError, match="no full run"):
        replay_runs(spark.createDataFrame(log[:8], LOG), raws["employees"], raws["timesheets"])


def test_merges_are_followed_for_shared_keys_only(spark):
    """A key of one row keeps its one silver row; the merge brings back a row of a repeated key."""
    merges = spark.createDataFrame([(dt.date(2020, 2, 29), 7)], f"run_date date, {SINCE} long")
    history = silver_history(spark.createDataFrame(SHIFTS, T_SCHEMA), TIMESHEETS, merges).where("timesheet_id IN (1, 2)")
    assert rows(history.select("timesheet_id", SINCE, UNTIL)) == [(1, 7, NEVER), (2, 0, NEVER)]


def test_stopped_repair_ends_like_a_whole_one(spark, monkeypatch):
    """Made-up faults: rows delivered twice and dates in other formats."""
    people = spark.createDataFrame(
        [("1", "1", "1000", "2020\\2\\29", None), ("2", "1", "2000", "28-Feb-2020", None), ("2", "1", "2000", "28-02-2020", None),
         ("3", "2", "3000", "30-02-2020", None), ("4", "2", "4000", "2020-01-01", "")],
        E_SCHEMA,
    )
    shifts = spark.createDataFrame([*SHIFTS, ("9", "4", "29-Feb-2020", "08:00:00", "09:00:00")], T_SCHEMA)
    tables = [L.BRONZE_EMPLOYEES, L.BRONZE_TIMESHEETS, L.REJECT_EMPLOYEES, L.REJECT_TIMESHEETS, L.SILVER_EMPLOYEES,
              L.SILVER_TIMESHEETS, L.GOLD, L.SERVING]
    whole, lk = lake(spark), lake(spark)
    for each in (whole, lk):
        rf.full_refresh(each, people, shifts)
    bronze = rows(lk.read(L.BRONZE_TIMESHEETS))
    report = rows(repairs.repair_rejects(whole, "first"))
    for step, calls in (("replace_partitions", 0), ("replace", 0), ("replace_partitions", 1), ("replace_partitions", 2)):
        stopped(spark, monkeypatch, step, lambda: repairs.repair_rejects(lk, "first"), calls)
    for _ in range(2):
        assert rows(repairs.repair_rejects(lk, "first")) == report and report
        assert [rows(lk.read(t)) for t in tables] == [rows(whole.read(t)) for t in tables]
    assert rows(lk.read(L.BRONZE_TIMESHEETS)) == bronze
    assert {r[0] for r in rows(lk.read(L.SILVER_EMPLOYEES))} == {1, 2, 4}
    assert rows(lk.read(L.REJECT_EMPLOYEES))[0][3] == "30-02-2020"
