"""Test that streaming output is independent of arrival order, batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reconkit import catalog
from reconkit.sources.outputs import Outputs
from reconkit.streaming.amendments import stream_amendment_sessions
from reconkit.streaming.arrivals import stream_reconcile_arrivals
from reconkit.streaming.changes import stream_scd2_history
from reconkit.streaming.loads import stream_dedupe_loads
from reconkit.streaming.metadata import stream_flatten_metadata
from reconkit.streaming.runner import Pace
from tests.support import (
    assert_matches_sql,
    collect_rows,
    session_with,
    sorted_column_values,
    write_file,
    write_tables,
)

STREAMS = {
    name: job for name, job in catalog.jobs().items() if name.startswith("stream_")
}
ONE_FILE_PER_BATCH = Pace(batch_bytes=1)
NOON = datetime(2024, 1, 8, 12)


def minutes_after_noon(minutes: int) -> datetime:
    return NOON + timedelta(minutes=minutes)


@pytest.mark.concurrent
@pytest.mark.parametrize("name", sorted(STREAMS.keys() - {"stream_flatten_metadata"}))
def test_stream_recovers_from_interruptions_around_commits(
    spark, data_dirs, tmp_path_factory, stopper, name
):
    data_dir = data_dirs["awkward"]
    output_dir = str(tmp_path_factory.mktemp(name))
    session = session_with(spark, {"spark.sql.shuffle.partitions": "2"})
    run = partial(STREAMS[name], session, data_dir, output_dir, ONE_FILE_PER_BATCH)
    restarts = next(n for n in count() if stopper.finishes(run, output_dir, moments=n))
    assert restarts >= 3
    assert_matches_sql(run(), name, data_dir)


def test_stream_with_missing_checkpoint_fails_instead_of_skipping_rows(
    spark, data_dirs, output_dir
):
    run = partial(
        stream_dedupe_loads, spark, data_dirs["awkward"], output_dir, ONE_FILE_PER_BATCH
    )
    run()
    Path(output_dir, "progress").rename(Path(output_dir, "mislaid"))
    with pytest.raises(
        StreamingQueryException, match="ahead of its stream's checkpoint"
    ):
        run()


def test_late_version_merges_two_sessions_into_a_burst(spark, tmp_path, output_dir):
    def make_versions(*minutes):
        return [
            {"trade_id": 1, "updated_at": minutes_after_noon(minute)}
            for minute in minutes
        ]

    data_dir = write_tables(tmp_path, trade_history=make_versions(0, 10, 70, 80))
    assert stream_amendment_sessions(spark, data_dir, output_dir).isEmpty()
    write_file(tmp_path, "trade_history", make_versions(40), "late")
    assert collect_rows(stream_amendment_sessions(spark, data_dir, output_dir)) == [
        (1, minutes_after_noon(0), minutes_after_noon(80), 5)
    ]


def test_late_change_backdates_version_with_same_values(spark, tmp_path, output_dir):
    def make_change(minute, amount):
        return {
            "trade_id": 1,
            "amount": Decimal(amount),
            "received_at": minutes_after_noon(minute),
        }

    data_dir = write_tables(
        tmp_path, new_trades=[make_change(0, 1), make_change(20, 2)]
    )
    stream_scd2_history(spark, data_dir, output_dir)
    write_file(tmp_path, "new_trades", [make_change(10, 2)], "late")
    stream_scd2_history(spark, data_dir, output_dir)
    history_df = (
        Outputs(spark, output_dir)
        .read("history")
        .select("amount", "valid_from", "valid_to")
    )
    assert sorted(collect_rows(history_df)) == [
        (1, minutes_after_noon(0), minutes_after_noon(10)),
        (2, minutes_after_noon(10), None),
    ]


def test_late_target_row_clears_overdue_status(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path, oracle_trades=[{"trade_id": 1, "loaded_at": NOON}]
    )
    run = partial(stream_reconcile_arrivals, spark, data_dir, output_dir)
    assert sorted_column_values(run(), "outcome") == ["OVERDUE"]
    write_file(
        tmp_path,
        "sqlserver_trades",
        [{"trade_id": 1, "loaded_at": minutes_after_noon(24 * 60)}],
        "late",
    )
    assert sorted_column_values(run(), "outcome") == ["ARRIVED"]


def test_duplicate_loads_on_both_sides_are_stored_as_one_row(
    spark, tmp_path, output_dir
):
    duplicates = [{"trade_id": 1, "loaded_at": NOON}] * 100_000
    data_dir = write_tables(
        tmp_path, oracle_trades=duplicates, sqlserver_trades=duplicates
    )
    outcomes_df = stream_reconcile_arrivals(spark, data_dir, output_dir)
    stored_df = Outputs(spark, output_dir).read("outcomes")
    assert collect_rows(stored_df.select("outcome", "copies")) == [
        ("ARRIVED", len(duplicates) ** 2)
    ]
    assert outcomes_df.filter("outcome <> 'ARRIVED'").isEmpty()


def test_polling_stream_ingests_new_files_until_stopped(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path)
    session = session_with(spark, {})

    def count_issues() -> int:
        committed = any(Path(output_dir).glob("issues/_spark_metadata/[0-9]*"))
        return Outputs(spark, output_dir).read("issues").count() if committed else 0

    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(
            stream_flatten_metadata, session, data_dir, output_dir, Pace(1, 1)
        )
        try:
            for trade_id in (1, 2):
                write_file(
                    tmp_path / "inbox",
                    "trades_with_json",
                    [{"trade_id": trade_id}],
                    "new",
                )
                landing_path = (
                    tmp_path / "trades_with_json.parquet" / f"{trade_id}.parquet"
                )
                next(tmp_path.glob("inbox/*/new.parquet")).rename(landing_path)
                deadline = time.monotonic() + 90
                while count_issues() < trade_id:
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.2)
        finally:
            for query in session.streams.active:
                query.stop()
    assert sorted_column_values(future.result(), "trade_id") == [1, 2]
