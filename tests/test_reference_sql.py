"""Each job with reference SQL gives the same rows and types as the SQL on DuckDB."""

import pytest

from carepulse.plans import jobs
from carepulse.sql import oracle_queries
from compare import compare

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("size", ["sf0.01"])
def test_job_matches_reference_sql(spark, data_dir, name, size):
    folder = f"{data_dir}/{size}"
    problems = compare(getattr(jobs, name)(spark, folder), folder, oracle_queries()[name])
    assert not problems, problems


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    # The small tables with NULLs, repeated rows and repeated keys, beside the sized folders.
    import os
    folder = f"{data_dir}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows tables beside the sized folders")
    problems = compare(getattr(jobs, name)(spark, folder), folder, oracle_queries()[name])
    assert not problems, problems
