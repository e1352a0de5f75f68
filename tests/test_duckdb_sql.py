"""Every job with a fixed result agrees with its DuckDB statement on whole tables."""

import pytest

from macroseries.plans import jobs, duckdb_sql
from support import compare, data_dir, duck

SCALES = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    directory = data_dir(request.param)
    return directory, duck(directory)


@pytest.mark.parametrize("name", sorted(duckdb_sql.ORACLES))
def test_job_matches_duckdb_sql(spark, scale, name):
    directory, con = scale
    result = getattr(jobs, name)(spark, directory)
    problems = compare(result, con, duckdb_sql.ORACLES[name], rel=1e-7)
    assert not problems, "\n".join(problems)
