"""Quarantined rows put right and carried on through silver, gold and serving.

Two faults have one obvious remedy: a row that was delivered several times, and
a date in another known format.  All rows of a repeated key are quarantined, so
the reject tables alone hold what a repair has to look at.

Bronze keeps the rows as they came.  A later full refresh, or an appended
delivery that touches the same shift days, judges these rows anew; run the
repair again after it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.functions.parsing import rewritten_date
from shiftbook.functions.shifts import month_start
from shiftbook.operators import conform as cf
from shiftbook.operators import quarantine as q
from shiftbook.operators.specs import EMPLOYEES, TIMESHEETS, TableSpec
from shiftbook.plans import layers as L
from shiftbook.plans.deliveries import refresh_months
from shiftbook.sources.lakehouse import Lakehouse, TableLayout

SILVER = {EMPLOYEES: L.SILVER_EMPLOYEES, TIMESHEETS: L.SILVER_TIMESHEETS}


def repaired(rejects: DataFrame, spec: TableSpec) -> DataFrame:
    """Rejected rows with known date formats rewritten and equal rows merged,
    judged again: ``rejected_reason`` is NULL where nothing is wrong any more."""
    dates = [column for column, kind in spec.kinds if kind == "date"]
    texts = [rewritten_date(c).alias(c) if c in dates else F.col(c) for c in spec.columns]
    return q.classify_by_cast(rejects.select(texts).distinct(), spec)


def _partition(t: TableLayout) -> Column:
    return t.derive() if t.derive else F.col(t.partition)


def _move(lake: Lakehouse, spec: TableSpec, name: str) -> DataFrame:
    """Move a table's repaired rows from reject to silver and return them."""
    silver = SILVER[spec]
    judged = lake.once(repaired(lake.read(L.reject(spec)), spec), f"repaired-{spec.name}", name)
    good = judged.where("rejected_reason IS NULL")
    moved = cf.conform_employees(good) if spec is EMPLOYEES else cf.conform_timesheets(good)
    # At most one row per calendar day comes back to the driver.
    parts = [r[0] for r in moved.select(_partition(silver)).distinct().collect()]
    if parts:
        lake.settle(silver)
        rows = lake.once(lake.read_partitions(silver, parts).unionByName(moved), f"joined-{spec.name}", name)
        lake.replace_partitions(rows, silver, parts)
        lake.replace(judged.where("rejected_reason IS NOT NULL"), L.reject(spec))
    return moved


def repair_rejects(lake: Lakehouse, name: str) -> DataFrame:
    """Repair what can be repaired in both reject tables, recompute the months
    this touches, and return the branch-months that changed.

    Expects tables as :func:`~shiftbook.plans.refresh.full_refresh` leaves them.
    ``name`` identifies the repair: if it stops, run it again under that name
    before any other load.  Once it is complete, running it again finds nothing
    to repair, changes no table and returns the same report.
    """
    people, shifts = (_move(lake, spec, name) for spec in (EMPLOYEES, TIMESHEETS))
    theirs = lake.read(L.SILVER_TIMESHEETS).join(people.select("employee_id"), "employee_id", "left_semi")
    months = [rows.select(month_start("timesheet_date").alias("month")) for rows in (theirs, shifts)]
    touched = [r[0] for r in reduce(DataFrame.union, months).distinct().collect()]
    if touched:
        refresh_months(lake, touched, name)
    lake.forget("repaired-employees", "joined-employees", "repaired-timesheets", "joined-timesheets", "months", "changes")
    return lake.read_partition(L.CHANGES, name)
