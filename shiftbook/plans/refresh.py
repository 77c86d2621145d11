"""Refresh jobs that move raw deliveries through bronze, reject, silver, gold.

Each layer is written, then read back by the next one: the written table is
where lineage is cut, so a lost executor re-reads a stored table rather than
recomputing every layer from the raw files.

* :func:`full_refresh` rebuilds every table with the cast rules;
* :func:`full_refresh_rules` does the same with the pattern rules and strict
  conversion, stopping at the first value that does not convert;
* :func:`daily_refresh` carries one day through the layers and recomputes that
  day's month, and can be rerun from any stop point;
* :func:`refresh_month` and :func:`publish_serving` maintain gold and its
  serving copy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.operators import conform as cf
from shiftbook.operators import quarantine as q
from shiftbook.operators import summary as sm
from shiftbook.operators.specs import EMPLOYEES, TIMESHEETS
from shiftbook.plans import layers as L
from shiftbook.sources.lakehouse import Lakehouse
from shiftbook.sources.raw import read_raw_csv

Step = Callable[[str], None]


def _noop(_: str) -> None:
    return None


def as_day(day) -> dt.date:
    """A run date: a date, or ISO text whose time and zone part is ignored."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day)[:10])


def land(raw: DataFrame, spec) -> DataFrame:
    """Bronze rows: the raw text columns, every row and repeat kept."""
    return q.normalize_raw(raw, spec)


def land_day(raw: DataFrame, spec, day) -> DataFrame:
    """The bronze slice of one day: rows whose slice text is exactly that
    day written YYYY-MM-DD.  The filter comes first, so it reaches the scan."""
    return land(raw.where(F.col(spec.slice_column) == F.lit(as_day(day).isoformat())), spec)


def silver_from_cast(bronze: DataFrame, rejects: DataFrame, spec) -> DataFrame:
    kept = cf.kept_rows(bronze, rejects, spec, null_safe=True)
    return cf.conform_employees(kept) if spec is EMPLOYEES else cf.conform_timesheets(kept)


def silver_from_rules(bronze: DataFrame, rejects: DataFrame, spec) -> DataFrame:
    kept = cf.kept_rows(bronze, rejects, spec, null_safe=False)
    return cf.conform_employees_strict(kept) if spec is EMPLOYEES else cf.conform_timesheets_strict(kept)


def full_refresh(lake: Lakehouse, raw_employees: DataFrame, raw_timesheets: DataFrame) -> DataFrame:
    """Rebuild every table from the raw deliveries with the cast rules and
    return the gold table.  A rerun on the same input changes nothing."""
    raws = {EMPLOYEES: raw_employees, TIMESHEETS: raw_timesheets}
    for spec, raw in raws.items():
        lake.replace(land(raw, spec), L.bronze(spec))
    for spec in raws:
        lake.replace(q.quarantine_by_cast(lake.read(L.bronze(spec)), spec), L.reject(spec))
    lake.replace(
        silver_from_cast(lake.read(L.BRONZE_EMPLOYEES), lake.read(L.REJECT_EMPLOYEES), EMPLOYEES), L.SILVER_EMPLOYEES
    )
    lake.replace(
        silver_from_cast(lake.read(L.BRONZE_TIMESHEETS), lake.read(L.REJECT_TIMESHEETS), TIMESHEETS),
        L.SILVER_TIMESHEETS,
    )
    lake.replace(sm.branch_monthly(lake.read(L.SILVER_TIMESHEETS), lake.read(L.SILVER_EMPLOYEES)), L.GOLD)
    publish_serving(lake)
    return lake.read(L.GOLD)


def full_refresh_from_csv(lake: Lakehouse, employees_path: str, timesheets_path: str) -> DataFrame:
    """:func:`full_refresh` from CSV deliveries.  The headers of all files are
    checked first, so a missing column stops the run before any table changes."""
    spark = lake.spark
    employees, timesheets = read_raw_csv(spark, employees_path, EMPLOYEES), read_raw_csv(spark, timesheets_path, TIMESHEETS)
    return full_refresh(lake, employees, timesheets)


def full_refresh_rules(lake: Lakehouse, raw_employees: DataFrame, raw_timesheets: DataFrame) -> DataFrame:
    """Rebuild every table with the pattern rules and strict conversion.

    Silver is converted strictly; the first value that does not convert fails
    the job with an error naming the column and value, and the tables not yet
    written keep their previous content (silver output is staged first).
    """
    raws = {EMPLOYEES: raw_employees, TIMESHEETS: raw_timesheets}
    for spec, raw in raws.items():
        lake.replace(land(raw, spec), L.bronze(spec))
    for spec in raws:
        lake.replace(q.quarantine_by_rules(lake.read(L.bronze(spec)), spec), L.reject(spec))
    lake.replace_staged(
        silver_from_rules(lake.read(L.BRONZE_EMPLOYEES), lake.read(L.REJECT_EMPLOYEES), EMPLOYEES),
        L.SILVER_EMPLOYEES,
    )
    lake.replace_staged(
        silver_from_rules(lake.read(L.BRONZE_TIMESHEETS), lake.read(L.REJECT_TIMESHEETS), TIMESHEETS),
        L.STRICT_SILVER_TIMESHEETS,
    )
    lake.replace(
        sm.branch_monthly_signed(lake.read(L.STRICT_SILVER_TIMESHEETS), lake.read(L.SILVER_EMPLOYEES)), L.GOLD
    )
    return lake.read(L.GOLD)


def publish_serving(lake: Lakehouse) -> DataFrame:
    """Replace the serving copy with the whole gold table."""
    lake.replace(lake.read(L.GOLD), L.SERVING)
    return lake.read(L.SERVING)


def month_rows(lake: Lakehouse, day) -> DataFrame:
    """D's month of the summary from the stored silver tables, as a monthly load computes it."""
    return sm.branch_month(lake.read(L.SILVER_TIMESHEETS), lake.read(L.SILVER_EMPLOYEES), as_day(day))


def refresh_month(lake: Lakehouse, day, *, gold: bool = True, serving: bool = True, rows: DataFrame | None = None) -> None:
    """Replace D's month in gold and / or the serving copy (created if missing)."""
    start, _ = sm.month_bounds(as_day(day))
    rows = month_rows(lake, day) if rows is None else rows
    if gold:
        lake.replace_partition(rows, L.GOLD, start)
        rows = lake.read_partition(L.GOLD, start)
    if serving:
        lake.replace_partition(rows, L.SERVING, start)


def load_employee_layers(lake: Lakehouse, raw_employees: DataFrame) -> None:
    """Bronze, reject and silver employees rebuilt whole from the raw file."""
    lake.replace(land(raw_employees, EMPLOYEES), L.BRONZE_EMPLOYEES)
    lake.replace(q.quarantine_by_cast(lake.read(L.BRONZE_EMPLOYEES), EMPLOYEES), L.REJECT_EMPLOYEES)
    lake.replace(
        silver_from_cast(lake.read(L.BRONZE_EMPLOYEES), lake.read(L.REJECT_EMPLOYEES), EMPLOYEES), L.SILVER_EMPLOYEES
    )


def daily_refresh(
    lake: Lakehouse,
    raw_employees: DataFrame,
    raw_timesheets: DataFrame,
    day,
    *,
    on_step: Step = _noop,
) -> DataFrame:
    """Carry day D through the layers and recompute D's month; returns gold.

    Bronze and reject slices of D are replaced; silver is merged for D (rows
    are replaced by key within D, never deleted); D's month is recomputed from
    the merged silver tables into gold and the serving copy.  Every step is
    idempotent and the merge is staged, so rerunning after a stop at any point
    ends in the state of one uninterrupted run.  ``on_step`` is called with a
    step name after each write, for progress reporting.
    """
    day = as_day(day)
    raws = {EMPLOYEES: raw_employees, TIMESHEETS: raw_timesheets}
    for spec, raw in raws.items():
        lake.replace_slice(land_day(raw, spec, day), L.bronze(spec), day)
        on_step(f"bronze.{spec.name}")
    for spec in raws:
        bronze_day = lake.read_slice(L.bronze(spec), day)
        lake.replace_slice(q.quarantine_by_cast(bronze_day, spec), L.reject(spec), day)
        on_step(f"reject.{spec.name}")
    for spec, table in ((EMPLOYEES, L.SILVER_EMPLOYEES), (TIMESHEETS, L.SILVER_TIMESHEETS)):
        source = silver_from_cast(lake.read_slice(L.bronze(spec), day), lake.read_slice(L.reject(spec), day), spec)
        lake.upsert_slice(source, table, spec.silver_key, day)
        on_step(f"silver.{spec.name}")
    refresh_month(lake, day)
    on_step("gold")
    return lake.read(L.GOLD)
