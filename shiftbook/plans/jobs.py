"""Ready-to-run jobs: each takes a Spark session and the folder holding the
raw deliveries (``raw_employees.parquet``, ``raw_timesheets.parquet``,
``ingest_runs.parquet``) and returns its result as a DataFrame.

Jobs that write tables do so in a fresh table root (see
:meth:`Lakehouse.fresh`) and return what they wrote, read back from storage.
Day and month parameters default to 2020-02-29 (a daily load) and 2020-02-15
(a monthly load).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.operators import conform as cf
from shiftbook.operators import payroll
from shiftbook.operators import quarantine as q
from shiftbook.operators import reports as rp
from shiftbook.operators import staffing
from shiftbook.operators import summary as sm
from shiftbook.operators.specs import EMPLOYEES, TIMESHEETS
from shiftbook.plans import deliveries
from shiftbook.plans import layers as L
from shiftbook.plans import refresh as rf
from shiftbook.plans import repairs
from shiftbook.plans import replay
from shiftbook.plans import runs
from shiftbook.sources.lakehouse import Lakehouse
from shiftbook.sources.raw import read_raw_table, read_table_file

DAILY_DAY = "2020-02-29"
MONTH_DAY = "2020-02-15"
REPORT_BRANCH = 1
MISSED_SINCE = "2020-10-01"


# -- inputs ------------------------------------------------------------------
def raw_employees(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_table(spark, folder, "raw_employees", EMPLOYEES)


def raw_timesheets(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_table(spark, folder, "raw_timesheets", TIMESHEETS)


def kept_by_cast(raw: DataFrame, spec) -> DataFrame:
    """Rows the cast rules keep.  A repeated key rejects every copy, so a row
    is kept exactly when its key was not rejected: one pass, no anti join."""
    return q.classify_by_cast(raw, spec).where(F.col("rejected_reason").isNull()).select(spec.columns)


def kept_by_rules(raw: DataFrame, spec) -> DataFrame:
    """Rows whose key is not a rejected key under the pattern rules; a NULL
    key never matches, so a NULL-key row is kept even when it is rejected."""
    c = q.classify_by_rules(raw, spec)
    return c.where(F.col("rejected_reason").isNull() | F.col(spec.key).isNull()).select(spec.columns)


def silver_employees(spark, folder) -> DataFrame:
    return cf.conform_employees(kept_by_cast(raw_employees(spark, folder), EMPLOYEES))


def silver_timesheets(spark, folder) -> DataFrame:
    return cf.conform_timesheets(kept_by_cast(raw_timesheets(spark, folder), TIMESHEETS))


def gold_rows(spark, folder) -> DataFrame:
    return sm.branch_monthly(silver_timesheets(spark, folder), silver_employees(spark, folder))


def strict_kept(spark, folder, spec) -> DataFrame:
    raw = raw_employees(spark, folder) if spec is EMPLOYEES else raw_timesheets(spark, folder)
    return kept_by_rules(raw, spec)


def convertible_only(kept: DataFrame, spec) -> DataFrame:
    """Kept rows minus every row holding a value the strict conversion rejects."""
    bad = q.any_of(q.cast_failure_flags(spec, strict=True).values())
    return kept.where(~bad)


def signed_gold_rows(spark, folder) -> DataFrame:
    emp = cf.conform_employees_strict(convertible_only(strict_kept(spark, folder, EMPLOYEES), EMPLOYEES))
    ts = cf.conform_timesheets_strict(convertible_only(strict_kept(spark, folder, TIMESHEETS), TIMESHEETS))
    return sm.branch_monthly_signed(ts, emp)


# -- bronze ------------------------------------------------------------------
def land_employees(spark, folder) -> DataFrame:
    lake = Lakehouse.fresh(spark, "land")
    lake.replace(rf.land(raw_employees(spark, folder), EMPLOYEES), L.BRONZE_EMPLOYEES)
    return lake.read(L.BRONZE_EMPLOYEES)


def land_timesheets(spark, folder) -> DataFrame:
    lake = Lakehouse.fresh(spark, "land")
    lake.replace(rf.land(raw_timesheets(spark, folder), TIMESHEETS), L.BRONZE_TIMESHEETS)
    return lake.read(L.BRONZE_TIMESHEETS)


def land_employees_day(spark, folder, day=DAILY_DAY) -> DataFrame:
    lake = Lakehouse.fresh(spark, "land-day")
    day = rf.as_day(day)
    lake.replace_slice(rf.land_day(raw_employees(spark, folder), EMPLOYEES, day), L.BRONZE_EMPLOYEES, day)
    return lake.read_slice(L.BRONZE_EMPLOYEES, day)


def land_timesheets_day(spark, folder, day=DAILY_DAY) -> DataFrame:
    lake = Lakehouse.fresh(spark, "land-day")
    day = rf.as_day(day)
    lake.replace_slice(rf.land_day(raw_timesheets(spark, folder), TIMESHEETS, day), L.BRONZE_TIMESHEETS, day)
    return lake.read_slice(L.BRONZE_TIMESHEETS, day)


# -- reject ------------------------------------------------------------------
def _quarantine(spark, raw, spec, rules: bool) -> DataFrame:
    lake = Lakehouse.fresh(spark, "reject")
    rows = q.quarantine_by_rules(raw, spec) if rules else q.quarantine_by_cast(raw, spec)
    lake.replace(rows, L.reject(spec))
    return lake.read(L.reject(spec))


def quarantine_employees(spark, folder) -> DataFrame:
    return _quarantine(spark, raw_employees(spark, folder), EMPLOYEES, rules=False)


def quarantine_timesheets(spark, folder) -> DataFrame:
    return _quarantine(spark, raw_timesheets(spark, folder), TIMESHEETS, rules=False)


def quarantine_employees_rules(spark, folder) -> DataFrame:
    return _quarantine(spark, raw_employees(spark, folder), EMPLOYEES, rules=True)


def quarantine_timesheets_rules(spark, folder) -> DataFrame:
    return _quarantine(spark, raw_timesheets(spark, folder), TIMESHEETS, rules=True)


def _quarantine_day(spark, raw, spec, day) -> DataFrame:
    lake = Lakehouse.fresh(spark, "reject-day")
    day = rf.as_day(day)
    lake.replace_slice(q.quarantine_by_cast(rf.land_day(raw, spec, day), spec), L.reject(spec), day)
    return lake.read_slice(L.reject(spec), day)


def quarantine_employees_day(spark, folder, day=DAILY_DAY) -> DataFrame:
    return _quarantine_day(spark, raw_employees(spark, folder), EMPLOYEES, day)


def quarantine_timesheets_day(spark, folder, day=DAILY_DAY) -> DataFrame:
    return _quarantine_day(spark, raw_timesheets(spark, folder), TIMESHEETS, day)


# -- silver ------------------------------------------------------------------
def conform_employees(spark, folder) -> DataFrame:
    lake = Lakehouse.fresh(spark, "silver")
    lake.replace(silver_employees(spark, folder), L.SILVER_EMPLOYEES)
    return lake.read(L.SILVER_EMPLOYEES)


def conform_timesheets(spark, folder) -> DataFrame:
    lake = Lakehouse.fresh(spark, "silver")
    lake.replace(silver_timesheets(spark, folder), L.SILVER_TIMESHEETS)
    return lake.read(L.SILVER_TIMESHEETS)


def _merge_day(spark, folder, spec, day) -> DataFrame:
    lake = Lakehouse.fresh(spark, "merge")
    raw = raw_employees(spark, folder) if spec is EMPLOYEES else raw_timesheets(spark, folder)
    table = L.SILVER_EMPLOYEES if spec is EMPLOYEES else L.SILVER_TIMESHEETS
    lake.replace(silver_employees(spark, folder) if spec is EMPLOYEES else silver_timesheets(spark, folder), table)
    source = rf.silver_from_cast(rf.land_day(raw, spec, day), q.quarantine_by_cast(rf.land_day(raw, spec, day), spec), spec)
    lake.upsert_slice(source, table, spec.silver_key, rf.as_day(day))
    return lake.read(table)


def merge_employees_day(spark, folder, day=DAILY_DAY) -> DataFrame:
    return _merge_day(spark, folder, EMPLOYEES, day)


def merge_timesheets_day(spark, folder, day=DAILY_DAY) -> DataFrame:
    return _merge_day(spark, folder, TIMESHEETS, day)


def conform_employees_strict(spark, folder) -> DataFrame:
    lake = Lakehouse.fresh(spark, "silver-strict")
    lake.replace_staged(cf.conform_employees_strict(strict_kept(spark, folder, EMPLOYEES)), L.SILVER_EMPLOYEES)
    return lake.read(L.SILVER_EMPLOYEES)


def conform_timesheets_strict(spark, folder) -> DataFrame:
    lake = Lakehouse.fresh(spark, "silver-strict")
    lake.replace_staged(
        cf.conform_timesheets_strict(strict_kept(spark, folder, TIMESHEETS)), L.STRICT_SILVER_TIMESHEETS
    )
    return lake.read(L.STRICT_SILVER_TIMESHEETS)


def strict_cast_blockers(spark, folder) -> DataFrame:
    return cf.strict_blockers(strict_kept(spark, folder, EMPLOYEES), EMPLOYEES).unionByName(
        cf.strict_blockers(strict_kept(spark, folder, TIMESHEETS), TIMESHEETS)
    )


def enrich_shifts(spark, folder) -> DataFrame:
    return sm.enrich_shifts(silver_timesheets(spark, folder), silver_employees(spark, folder))


def orphan_shifts(spark, folder) -> DataFrame:
    return rp.orphan_shifts(silver_timesheets(spark, folder), silver_employees(spark, folder))


# -- gold --------------------------------------------------------------------
def branch_monthly(spark, folder) -> DataFrame:
    lake = Lakehouse.fresh(spark, "gold")
    lake.replace(gold_rows(spark, folder), L.GOLD)
    return lake.read(L.GOLD)


def branch_monthly_signed(spark, folder) -> DataFrame:
    return signed_gold_rows(spark, folder)


def branch_monthly_approx(spark, folder) -> DataFrame:
    return sm.branch_monthly(silver_timesheets(spark, folder), silver_employees(spark, folder), approximate=True)


def branch_month_refresh(spark, folder, day=MONTH_DAY) -> DataFrame:
    lake = Lakehouse.fresh(spark, "month")
    rows = sm.branch_month(silver_timesheets(spark, folder), silver_employees(spark, folder), rf.as_day(day))
    rf.refresh_month(lake, day, rows=rows)
    start, _ = sm.month_bounds(rf.as_day(day))
    return lake.read_partition(L.GOLD, start)


def publish_serving(spark, folder) -> DataFrame:
    lake = Lakehouse.fresh(spark, "serving")
    lake.replace(gold_rows(spark, folder), L.GOLD)
    return rf.publish_serving(lake)


def publish_serving_month(spark, folder, day=MONTH_DAY) -> DataFrame:
    lake = Lakehouse.fresh(spark, "serving")
    lake.replace(gold_rows(spark, folder), L.SERVING)
    rows = sm.branch_month(silver_timesheets(spark, folder), silver_employees(spark, folder), rf.as_day(day))
    rf.refresh_month(lake, day, gold=False, rows=rows)
    return lake.read(L.SERVING)


def branch_rate_report(spark, folder, branch_id=REPORT_BRANCH) -> DataFrame:
    return rp.branch_rate_report(gold_rows(spark, folder), branch_id)


def rejected_employees_report(spark, folder) -> DataFrame:
    return rp.rejected_keys_report(q.quarantine_by_rules(raw_employees(spark, folder), EMPLOYEES))


def serving_rate_report(spark, folder) -> DataFrame:
    return rp.serving_rate_report(publish_serving(spark, folder))


def variant_gold_diff(spark, folder) -> DataFrame:
    return rp.variant_diff(gold_rows(spark, folder), signed_gold_rows(spark, folder))


def monthly_vs_full_diff(spark, folder) -> DataFrame:
    ts, emp = silver_timesheets(spark, folder), silver_employees(spark, folder)
    return rp.monthly_vs_full(sm.branch_monthly(ts, emp), sm.branch_months_as_monthly_loads(ts, emp))


# -- whole refreshes -----------------------------------------------------------
def full_refresh(spark, folder) -> DataFrame:
    lake = Lakehouse.fresh(spark, "full")
    return rf.full_refresh(lake, raw_employees(spark, folder), raw_timesheets(spark, folder))


def full_refresh_rules(spark, folder) -> DataFrame:
    lake = Lakehouse.fresh(spark, "full-rules")
    return rf.full_refresh_rules(lake, raw_employees(spark, folder), raw_timesheets(spark, folder))


def daily_refresh(spark, folder, day=DAILY_DAY) -> DataFrame:
    lake = Lakehouse.fresh(spark, "daily")
    emp, ts = raw_employees(spark, folder), raw_timesheets(spark, folder)
    rf.full_refresh(lake, emp, ts)
    return rf.daily_refresh(lake, emp, ts, day)


def catch_up_deliveries(spark, folder, since=MISSED_SINCE) -> DataFrame:
    """The tables as they stood before ``since`` (UTC), then everything that
    landed later as one delivery: which branch-months it changed."""
    lake = Lakehouse.fresh(spark, "catch-up")
    rows = read_table_file(spark, folder, "raw_timesheets")
    late = F.col("landed_at") >= F.lit(f"{since}T00:00:00Z").cast("timestamp")
    rf.full_refresh(lake, raw_employees(spark, folder), rows.where(~late))
    return deliveries.append_timesheets(lake, rows.where(late), f"since-{since}")


def repair_rejects(spark, folder) -> DataFrame:
    """A full refresh, then a repair of what it quarantined: which branch-months that corrects."""
    lake = Lakehouse.fresh(spark, "repair")
    rf.full_refresh(lake, raw_employees(spark, folder), raw_timesheets(spark, folder))
    return repairs.repair_rejects(lake, "repair")


class StopRun(Exception):
    """Raised by a progress hook to stop a run part-way."""


def daily_refresh_restart(spark, folder, day=DAILY_DAY) -> DataFrame:
    """A daily refresh stopped after each of its steps in turn and restarted,
    then run to the end: the result equals one uninterrupted run."""
    lake = Lakehouse.fresh(spark, "restart")
    emp, ts = raw_employees(spark, folder), raw_timesheets(spark, folder)
    rf.full_refresh(lake, emp, ts)
    steps = ["bronze.employees", "bronze.timesheets", "reject.employees", "reject.timesheets",
             "silver.employees", "silver.timesheets", "gold"]
    for stop_at in steps:
        def hook(step, stop_at=stop_at):
            if step == stop_at:
                raise StopRun(step)
        try:
            rf.daily_refresh(lake, emp, ts, day, on_step=hook)
        except StopRun:
            pass
    return rf.daily_refresh(lake, emp, ts, day)


# -- payroll -------------------------------------------------------------------
def payroll_exceptions(spark, folder) -> DataFrame:
    return payroll.payroll_exceptions(silver_timesheets(spark, folder), silver_employees(spark, folder))


def employee_monthly_pay(spark, folder) -> DataFrame:
    return payroll.employee_monthly_pay(silver_timesheets(spark, folder), silver_employees(spark, folder))


def branch_turnover(spark, folder) -> DataFrame:
    return payroll.branch_turnover(silver_employees(spark, folder))


def hourly_staffing(spark, folder) -> DataFrame:
    return staffing.hourly_staffing(silver_timesheets(spark, folder), silver_employees(spark, folder))


def idle_payroll(spark, folder) -> DataFrame:
    return staffing.idle_payroll(silver_timesheets(spark, folder), silver_employees(spark, folder))


# -- quality views -----------------------------------------------------------
def duplicate_keys(spark, folder) -> DataFrame:
    return q.duplicate_key_summary(raw_employees(spark, folder), EMPLOYEES).unionByName(
        q.duplicate_key_summary(raw_timesheets(spark, folder), TIMESHEETS)
    )


def employee_rule_flags(spark, folder) -> DataFrame:
    return q.rule_flags(raw_employees(spark, folder), EMPLOYEES)


def timesheet_rule_flags(spark, folder) -> DataFrame:
    return q.rule_flags(raw_timesheets(spark, folder), TIMESHEETS)


def cast_failures(spark, folder) -> DataFrame:
    return q.cast_failures(raw_employees(spark, folder), EMPLOYEES).unionByName(
        q.cast_failures(raw_timesheets(spark, folder), TIMESHEETS)
    )


def reject_rate_by_day(spark, folder) -> DataFrame:
    return rp.reject_rate_by_day(q.classify_by_cast(raw_employees(spark, folder), EMPLOYEES), EMPLOYEES).unionByName(
        rp.reject_rate_by_day(q.classify_by_cast(raw_timesheets(spark, folder), TIMESHEETS), TIMESHEETS)
    )


def late_shift_months(spark, folder) -> DataFrame:
    return rp.late_shift_months(read_table_file(spark, folder, "raw_timesheets"))


def table_profile(spark, folder) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [rp.table_profile(read_table_file(spark, folder, n), n) for n in ("raw_employees", "raw_timesheets", "ingest_runs")],
    )


def reject_reason_counts(spark, folder) -> DataFrame:
    emp, ts = raw_employees(spark, folder), raw_timesheets(spark, folder)
    parts = []
    for spec, raw in ((EMPLOYEES, emp), (TIMESHEETS, ts)):
        for variant, fn in (("cast", q.quarantine_by_cast), ("pattern", q.quarantine_by_rules)):
            parts.append(fn(raw, spec).select(F.lit(spec.name).alias("table_name"), F.lit(variant).alias("variant"), "rejected_reason"))
    return rp.reason_counts(parts)


def layer_reconciliation(spark, folder) -> DataFrame:
    counts = []
    for spec, raw in ((EMPLOYEES, raw_employees(spark, folder)), (TIMESHEETS, raw_timesheets(spark, folder))):
        classified = q.classify_by_cast(raw, spec)
        silver = cf.conform_employees if spec is EMPLOYEES else cf.conform_timesheets
        counts += [
            rp.count_rows(raw, table_name=spec.name, layer="bronze"),
            rp.count_rows(classified.where(F.col("rejected_reason").isNotNull()), table_name=spec.name, layer="rejected"),
            rp.count_rows(silver(kept_by_cast(raw, spec)), table_name=spec.name, layer="silver"),
        ]
    return rp.layer_reconciliation(counts)


def resolve_run_dates(spark, folder) -> DataFrame:
    return runs.resolve_run_dates(read_table_file(spark, folder, "ingest_runs"))


def missed_loads(spark, folder) -> DataFrame:
    return runs.missed_loads(read_table_file(spark, folder, "ingest_runs"))


def replay_runs(spark, folder) -> DataFrame:
    log = read_table_file(spark, folder, "ingest_runs")
    return replay.replay_runs(log, raw_employees(spark, folder), raw_timesheets(spark, folder))
