"""Every job with a DuckDB statement returns the same rows as that statement."""

import pytest

from shiftbook.plans import jobs
from shiftbook.reference_sql import QUERIES
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(jobs, name)(spark, path)
    cols, expected = duckdb_rows(path, QUERIES[name])
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected, f"{name}@{folder}")
