"""What a log of load runs leaves in gold, worked out in one pass.

Running the logged loads one after another would take thousands of jobs, most
of them without effect.  All runs read the same raw rows, so only these matter:

* the last full rebuild, which sets every table;
* for each day after it, the first merge into silver that follows a daily
  quarantine of that day.  The quarantine then judges repeated keys within the
  day alone, so the merge can bring back rows that the full rebuild rejected.
  Before it, and when repeated, the merge adds nothing new;
* the last gold run of each month, which sees only what was merged before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.functions.shifts import month_start, shift_seconds
from shiftbook.operators import conform as cf
from shiftbook.operators import quarantine as q
from shiftbook.operators import summary as sm
from shiftbook.operators.specs import EMPLOYEES, TIMESHEETS, TableSpec
from shiftbook.plans.runs import KNOWN_MODELS, resolve_run_dates

#: The runs between which a silver row exists, and the gold run of a month.
SINCE, UNTIL, AT = "_since", "_until", "_at"
NEVER = (1 << 63) - 1


def last_rebuild(runs: DataFrame) -> int:
    """The gold run that ends the last full rebuild of all tables.

    Raises ValueError if the log has none, or if its last full runs aren't in
    the order of the layers with nothing between them.
    """
    last = runs.where("is_full").groupBy("layer", "model").agg(F.max("run_id").alias("run_id"))
    found = {(r.layer, r.model): r.run_id for r in last.collect()}  # one row per table
    order = [found.get(table) for table in KNOWN_MODELS]
    if None in order:
        raise ValueError("the log has no full run of every table")
    layers = [order[0:2], order[2:4], order[4:6], order[6:]]
    between = runs.where(F.col("run_id").between(min(order), max(order)) & ~F.col("is_full")).limit(1).count()
    if between or any(max(a) > min(b) for a, b in zip(layers, layers[1:])):
        raise ValueError("the last full runs of the log don't form one rebuild")
    return order[-1]


def merging_runs(daily: DataFrame, model: str) -> DataFrame:
    """Per run date, the first silver merge after a quarantine of that day."""
    own = daily.where(F.col("model") == model)
    judged = own.where("layer = 'reject_layer'").groupBy("run_date").agg(F.min("run_id").alias("judged"))
    merges = own.where("layer = 'silver_layer'").join(judged, "run_date").where("run_id > judged")
    return merges.groupBy("run_date").agg(F.min("run_id").alias(SINCE))


def silver_history(raw: DataFrame, spec: TableSpec, merges: DataFrame) -> DataFrame:
    """Every silver row since the rebuild, with the runs that brought and replaced it.

    A merge can only replace the row of a key by itself, unless other rows have
    that key, too.  So the merges are followed for rows that share a key alone,
    where texts such as ``7`` and ``007`` are one key.
    """
    conform = cf.conform_employees if spec is EMPLOYEES else cf.conform_timesheets
    number = F.coalesce(q.converted(spec)[spec.key].cast("string"), F.col(spec.key))
    flagged = q.flag_repeated_keys(q.normalize_raw(raw, spec).withColumn("_number", number), "_number")
    convertible = ~q.any_of(q.cast_failure_flags(spec).values())
    single = conform(flagged.where(~F.col(q.REPEATED) & convertible))
    single = single.select("*", F.lit(0).cast("long").alias(SINCE), F.lit(NEVER).alias(UNTIL))
    shared = flagged.where(F.col(q.REPEATED)).select(spec.columns).persist()  # read several times below
    return single.unionByName(shared_key_history(shared, spec, merges))


def shared_key_history(raw: DataFrame, spec: TableSpec, merges: DataFrame) -> DataFrame:
    """:func:`silver_history` of all rows of some keys, by following every merge.

    A merge that would replace one row by several fails and changes nothing.
    """
    conform = cf.conform_employees if spec is EMPLOYEES else cf.conform_timesheets
    rebuilt = conform(q.classify_by_cast(raw, spec).where("rejected_reason IS NULL"))
    days = merges.select(F.col("run_date").cast("string").alias(spec.slice_column))
    sliced = q.normalize_raw(raw, spec).join(days, spec.slice_column, "left_semi")
    judged = q.with_reason(q.flag_repeated_keys(sliced, spec.key, (spec.slice_column,)), spec)
    merged = conform(judged.where("rejected_reason IS NULL"))

    day, key = spec.silver[spec.slice_column], spec.silver_key
    keys = merged.groupBy(F.col(day).alias("run_date"), F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("n"))
    same = (rebuilt[day] == F.col("run_date")) & rebuilt[key].eqNullSafe(F.col("_key"))
    failed = rebuilt.join(keys.where("n > 1"), same, "left_semi").select(F.col(day).alias("run_date")).distinct()
    merges = merges.join(failed, "run_date", "left_anti")
    replaced = keys.join(merges, "run_date").select("run_date", "_key", F.col(SINCE).alias("_by"))
    before = rebuilt.join(replaced, same, "left").select(
        *rebuilt.columns, F.lit(0).cast("long").alias(SINCE), F.coalesce("_by", F.lit(NEVER)).alias(UNTIL)
    )
    after = merged.join(merges, merged[day] == merges["run_date"]).select(*merged.columns, SINCE, F.lit(NEVER).alias(UNTIL))
    return before.unionByName(after)


def replay_runs(log: DataFrame, raw_employees: DataFrame, raw_timesheets: DataFrame) -> DataFrame:
    """The gold table after all runs of ``log``, in the order of their run ids,
    each reading the given raw rows.  Runs of unknown tables or dates fail."""
    runs = log.select("run_id", "layer", "model").join(resolve_run_dates(log), "run_id").where("known AND run_date IS NOT NULL")
    start = last_rebuild(runs)
    daily = runs.where(~F.col("is_full") & (F.col("run_id") > start))
    months = daily.where("layer = 'gold_layer'").groupBy(month_start("run_date").alias("month")).agg(F.max("run_id").alias(AT))
    shifts = silver_history(raw_timesheets, TIMESHEETS, merging_runs(daily, "timesheets"))
    people = silver_history(raw_employees, EMPLOYEES, merging_runs(daily, "employees"))
    # A month that no later run summed up is as the rebuild left it.
    refreshed = F.col(AT).isNotNull()
    present = F.when(refreshed, (F.col(SINCE) < F.col(AT)) & (F.col(AT) < F.col(UNTIL))).otherwise(F.col(SINCE) == 0)
    months = F.broadcast(months)  # at most one row per calendar month

    dated = shifts.withColumn("month", month_start("timesheet_date"))
    seen = dated.join(months, "month", "left").where(present).drop("month", AT, SINCE, UNTIL)
    seconds = shift_seconds("timesheet_checkin_datetime", "timesheet_checkout_datetime")
    per_month = sm.shifts_per_employee_month(seen, seconds).join(months, "month", "left")
    return sm.summarize_known(per_month, people, present & (~refreshed | sm.joined_by_month_end()))
