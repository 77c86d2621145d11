"""The load-run log: what each logged command would execute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The (layer, model) pairs a load command knows, spelled exactly.
KNOWN_MODELS = (
    ("bronze_layer", "employees"),
    ("bronze_layer", "timesheets"),
    ("reject_layer", "employees"),
    ("reject_layer", "timesheets"),
    ("silver_layer", "employees"),
    ("silver_layer", "timesheets"),
    ("gold_layer", "sum_branch_monthly"),
)
# The run date a command uses when none is given.
DEFAULT_RUN_DATE = "2000-01-01"


def resolve_run_dates(log: DataFrame) -> DataFrame:
    """run_id, the run date (the date at the start of start_time, any time or
    zone after it ignored, or the default when NULL), full or daily mode, and
    whether the (layer, model) target exists (else the run fails)."""
    start = F.col("start_time")
    written = F.when(
        start.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.try_to_date(F.substring(start, 1, 10), "yyyy-MM-dd")
    )
    run_date = F.when(start.isNull(), F.lit(DEFAULT_RUN_DATE).cast("date")).otherwise(written)
    known = F.lit(False)
    for layer, model in KNOWN_MODELS:
        known = known | ((F.col("layer") == layer) & (F.col("model") == model))
    return log.select(
        F.col("run_id").cast("long").alias("run_id"),
        run_date.alias("run_date"),
        F.col("full_refresh").alias("is_full"),
        F.coalesce(known, F.lit(False)).alias("known"),
    )


def missed_loads(log: DataFrame) -> DataFrame:
    """Days on which a table's daily load never ran successfully.

    The calendar runs from the first to the last day of any known daily run.
    ``failed_runs`` counts runs of that day that named the table in another
    letter case, and ``covered_later`` tells whether a full load, requested on
    a later day (UTC), has made up for the missing one.
    """
    runs = log.join(resolve_run_dates(log), "run_id")
    daily, full = runs.where("NOT is_full AND start_time IS NOT NULL"), runs.where("is_full AND known")
    tables = F.array(*[F.struct(F.lit(layer).alias("layer"), F.lit(model).alias("model")) for layer, model in KNOWN_MODELS])
    span = daily.where("known").agg(F.min("run_date").alias("first"), F.max("run_date").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("run_date"))
    expected = days.select("run_date", F.inline(tables))
    key = ["layer", "model", "run_date"]
    failed = daily.where("NOT known").groupBy(F.lower("layer").alias("layer"), F.lower("model").alias("model"), "run_date")
    requested = F.date_from_unix_date(F.floor(F.unix_seconds("requested_at") / 86400).cast("int"))
    covered = full.groupBy("layer", "model").agg(F.max(requested).alias("last_full"))
    missing = expected.join(daily.where("known").select(key), key, "left_anti")
    return (
        missing.join(failed.agg(F.count(F.lit(1)).alias("failed_runs")), key, "left")
        .join(covered, ["layer", "model"], "left")
        .select(
            *key,
            F.coalesce("failed_runs", F.lit(0)).cast("long").alias("failed_runs"),
            F.coalesce(F.col("last_full") > F.col("run_date"), F.lit(False)).alias("covered_later"),
        )
    )
