"""Check that each job with a reference SQL query returns the same rows as that query in DuckDB."""

from pathlib import Path

import pytest

import ledgerferry
from tests.helpers import assert_rows_equal, run_sql

STATEMENTS = {
    path.stem: path for path in Path(ledgerferry.__file__).parent.glob("*/sql/*.sql")
}


@pytest.mark.parametrize("job_name", sorted(STATEMENTS))
def test_job_matches_reference_sql(run_job, data_dir, job_name):
    expected = run_sql(data_dir, STATEMENTS[job_name].read_text(encoding="utf-8"))
    assert expected, "the data must give the comparison something to compare"
    assert_rows_equal(run_job(job_name, data_dir), expected)
