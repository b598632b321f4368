"""Every job with an independent DuckDB statement returns exactly its rows,
on the small tables and on the copy full of NULLs, repeats and odd keys."""

import pytest

from conftest import data_dir
from oracle import assert_same
from tierline.catalog import JOBS

CHECKED = sorted(name for name, (_, sql) in JOBS.items() if sql)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql(spark, name, sf):
    job, sql = JOBS[name]
    folder = data_dir(sf)
    assert_same(job(spark, folder), folder, sql)
