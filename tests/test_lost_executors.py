"""Tests that job results are unchanged when shuffle output is repeatedly lost mid-run.

These jobs partition rows by sampling or by input task. They can drop or duplicate rows
if a retried stage assigns rows to different partitions than the original attempt.
"""

import pytest

from reconkit import catalog
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_matches_sql,
    losing_shuffle_output,
    session_with,
)

JOBS = catalog.jobs()


@pytest.mark.parametrize(
    "name",
    [
        "amendment_deltas",
        "amount_outliers",
        "dedupe_target_loads",
        "export_sorted_history",
        "missing_id_ranges",
        "reconcile_trades",
        "stream_net_positions",
    ],
)
def test_job_recovers_from_shuffle_output_loss(spark, data_dirs, name):
    session = session_with(spark, LARGE_TABLE_SETTINGS)
    data_dir = data_dirs["medium"]
    with losing_shuffle_output(spark):
        assert_matches_sql(JOBS[name](session, data_dir), name, data_dir)
