"""Physical plans keep the properties the jobs rely on at scale."""

import datetime as dt
import tempfile

from shiftbook.operators import summary as sm
from shiftbook.plans import jobs
from shiftbook.plans import layers as L
from shiftbook.sources.lakehouse import Lakehouse
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_plan_is_jvm_only_without_expand_or_window(spark):
    plan = plan_of(jobs.gold_rows(spark, data_dir("sf0.001")))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "Expand", "Window", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, node
    # The repeated-key count reads the key column only.
    assert "ReadSchema: struct<timesheet_id:string>" in jobs.gold_rows(spark, data_dir("sf0.001"))._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_month_load_prunes_silver_partitions(spark):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    folder = data_dir("sf0.001")
    lake.replace(jobs.silver_timesheets(spark, folder), L.SILVER_TIMESHEETS)
    lake.replace(jobs.silver_employees(spark, folder), L.SILVER_EMPLOYEES)
    month = sm.branch_month(lake.read(L.SILVER_TIMESHEETS), lake.read(L.SILVER_EMPLOYEES), dt.date(2020, 2, 15))
    plan = plan_of(month)
    scan = [line for line in plan.split("\n") if "FileScan" in line and "silver_layer/timesheets" in line][0]
    assert "PartitionFilters: [isnotnull(timesheet_date" in scan
    assert "(timesheet_date" in scan and ">= 2020-02-01" in scan


def test_slice_read_touches_one_partition_folder(spark):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    lake.replace(jobs.raw_timesheets(spark, data_dir("sf0.001")), L.BRONZE_TIMESHEETS)
    plan = plan_of(lake.read_slice(L.BRONZE_TIMESHEETS, dt.date(2020, 2, 29)))
    assert "load_day=2020-02-29" in plan


def test_slice_write_from_a_parallel_scan(spark):
    # The day's rows are shuffled to the writer, so the scan and filter before
    # it keep their parallelism; every row of the day arrives.
    from shiftbook.operators.specs import TIMESHEETS
    from shiftbook.plans import refresh as rf

    raw = jobs.raw_timesheets(spark, data_dir("sf0.001")).repartition(4)
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    lake.replace_slice(rf.land_day(raw, TIMESHEETS, "2020-02-29"), L.BRONZE_TIMESHEETS, dt.date(2020, 2, 29))
    assert lake.read_slice(L.BRONZE_TIMESHEETS, dt.date(2020, 2, 29)).count() == rf.land_day(raw, TIMESHEETS, "2020-02-29").count()


def test_a_daily_load_filters_its_day_in_the_scan(spark):
    from shiftbook.operators.specs import TIMESHEETS
    from shiftbook.plans import refresh as rf

    day = rf.land_day(jobs.raw_timesheets(spark, data_dir("sf0.001")), TIMESHEETS, "2020-02-29")
    assert "EqualTo(date,2020-02-29)" in plan_of(day).split("PushedFilters")[1]
