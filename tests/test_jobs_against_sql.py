"""Tests that every job with an exact, deterministic result matches its reference SQL."""

import pytest

from reconkit import catalog
from tests.support import LARGE_TABLE_SETTINGS, assert_matches_sql, session_with

JOBS = catalog.jobs()
EXACT_JOBS = sorted(catalog.get_reference_queries())


@pytest.mark.concurrent
@pytest.mark.parametrize("name", EXACT_JOBS)
@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_job_matches_reference_sql(spark, data_dirs, tables, name):
    session = session_with(spark, LARGE_TABLE_SETTINGS if tables == "awkward" else {})
    assert_matches_sql(JOBS[name](session, data_dirs[tables]), name, data_dirs[tables])
