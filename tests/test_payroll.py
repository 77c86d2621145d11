"""Overlapping shifts against a comparison of all pairs, on random made-up shifts."""

import datetime as dt
import random

from pyspark.sql import functions as F

from shiftbook.operators.payroll import overlap_counts, payroll_exceptions
from shiftbook.operators.specs import SILVER_EMPLOYEES_SCHEMA, SILVER_TIMESHEETS_SCHEMA


def test_overlaps_equal_a_comparison_of_all_pairs(spark):
    source, start, shifts = random.Random(3), dt.datetime(2020, 2, 28), []
    for number in range(300):
        begin = start + dt.timedelta(minutes=30 * source.randrange(120))
        end = begin + dt.timedelta(minutes=30 * source.choice([0, 0, 1, 2, 16, 47]))
        shifts.append((number, source.choice([1, 1, 2, 3, None]), begin.date(), source.choice([begin, begin, begin, None]), end))
    shifts += shifts[:20]  # repeated rows count each other

    def overlap(a, b):
        return a[1] is not None and a[1] == b[1] and a[3] and b[3] and a[3] < b[4] and b[3] < a[4]

    expected = [sum(bool(overlap(a, b)) for k, b in enumerate(shifts) if k != i) for i, a in enumerate(shifts)]
    found = overlap_counts(spark.createDataFrame(shifts, SILVER_TIMESHEETS_SCHEMA))
    assert sorted((r[0], r.overlap_count) for r in found.collect()) == sorted((s[0], n) for s, n in zip(shifts, expected, strict=True))
    assert max(expected) > 20 and overlap_counts(found.drop("overlap_count").where(F.lit(False))).count() == 0


def test_exceptions_read_the_shifts_once(spark, tmp_path):
    spark.createDataFrame([], SILVER_TIMESHEETS_SCHEMA).write.parquet(f"{tmp_path}/shifts")
    employees = spark.createDataFrame([], SILVER_EMPLOYEES_SCHEMA)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = payroll_exceptions(spark.read.parquet(f"{tmp_path}/shifts"), employees)
        assert found._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
