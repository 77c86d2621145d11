"""Column profile of the raw tables against DuckDB."""

import pytest

from shiftbook.plans import jobs
from tests.compare import duckdb_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["odd"])
def test_profile_counts_and_extremes(spark, folder):
    path = data_dir(folder)
    got = {(r.table_name, r.column_name): r for r in jobs.table_profile(spark, path).collect()}
    for table in ("raw_employees", "raw_timesheets", "ingest_runs"):
        cols, rows = duckdb_rows(path, f"DESCRIBE SELECT * FROM {table}")
        for name, kind, *_ in rows:
            _, (stats,) = duckdb_rows(
                path, f'SELECT COUNT(*), COUNT(*) - COUNT("{name}"), MIN("{name}"), MAX("{name}") FROM {table}'
            )
            r = got[(table, name)]
            assert (r.row_count, r.null_count) == (stats[0], stats[1])
            if kind == "VARCHAR":
                assert (r.min_value, r.max_value) == (stats[2], stats[3])
            if kind == "BIGINT":
                _, ((mean, sd),) = duckdb_rows(path, f'SELECT AVG("{name}"), STDDEV_SAMP("{name}") FROM {table}')
                assert r.mean == pytest.approx(mean) and r.stddev == pytest.approx(sd)
            if kind.startswith("TIMESTAMP"):
                assert r.min_value.startswith(stats[2].astimezone(__import__("datetime").timezone.utc).strftime("%Y-%m-%dT%H:%M:%S"))
                assert r.min_value.endswith("+00:00")
