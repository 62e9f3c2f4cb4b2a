"""Every job that has an expected-result SQL statement returns exactly its rows, on the
regular folder and on the folder of odd rows (nulls, repeats, repeated keys)."""

import pytest

from spendgrid.plans import expected_sql
from spendgrid.plans.catalog import JOBS
from spendgrid.plans.history import SALES_AS_PUBLISHED_SQL

from tests.conftest import assert_same_rows, data_dir, duck_for, duck_rows, spark_rows

FOLDERS = ["sf0.01", "odd"]
WITH_SQL = sorted(n for n in JOBS if expected_sql(n))


@pytest.fixture(scope="module")
def ducks():
    return {f: duck_for(data_dir(f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_sql(spark, ducks, name, folder):
    df = JOBS[name](spark, data_dir(folder))
    assert_same_rows(spark_rows(df), duck_rows(ducks[folder], expected_sql(name)), f"{name}@{folder}")
