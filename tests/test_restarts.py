"""Test that interrupted, restarted and rerun jobs match a single uninterrupted run."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial
from itertools import count
from pathlib import Path

import pytest

from reconkit.errors import DataCheckError
from reconkit.plans.end_to_end import nightly_validation_run
from reconkit.plans.migration import migrate_trades_resumable, repair_target_trades
from reconkit.plans.scd2 import scd2_merge, scd2_replay_deliveries
from reconkit.sources.inputs import Inputs
from reconkit.sources.outputs import Outputs
from reconkit.sources.stored_table import COMMIT_FILE
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    row_multiset,
    collect_rows,
    sorted_column_values,
    write_file,
    write_tables,
)


@pytest.fixture
def tables(data_dirs) -> str:
    return data_dirs["awkward"]


def list_commit_files(output_dir: str) -> set[Path]:
    return set(Path(output_dir).rglob(COMMIT_FILE))


def test_nightly_run_resumes_and_skips_completed_steps(
    spark, tables, output_dir, stopper
):
    run = partial(nightly_validation_run, spark, tables, output_dir)
    restarts = next(
        n for n in count() if stopper.finishes(run, output_dir, moments=1 + 4 * n)
    )
    assert restarts >= 3
    commit_files = list_commit_files(output_dir)
    assert_matches_sql(run(), "nightly_validation_run", tables)
    assert list_commit_files(output_dir) == commit_files


def test_nightly_run_recomputes_when_new_input_arrives(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path, oracle_trades=[{"trade_id": 1}, {"trade_id": 2}])
    nightly_validation_run(spark, data_dir, output_dir)
    write_file(tmp_path, "sqlserver_trades", [{"trade_id": 1}], "next")
    nightly_validation_run(spark, data_dir, output_dir)
    assert sorted_column_values(
        Outputs(spark, output_dir).read("reconcile/missing"), "trade_id"
    ) == [2]
    assert len(Outputs(spark, output_dir).superseded_folders("reconcile/missing")) == 1


def test_migration_commits_each_month_exactly_once_across_restarts(
    spark, tables, output_dir, stopper
):
    run = partial(migrate_trades_resumable, spark, tables, output_dir)
    restarts = next(n for n in count() if stopper.finishes(run, output_dir, moments=n))
    assert restarts >= 3
    months_df = run()
    assert_matches_sql(months_df, "migrate_trades_resumable", tables)
    assert len(list_commit_files(output_dir)) == months_df.count()
    stored_df = Outputs(spark, output_dir).read("trades")
    assert row_multiset(stored_df) == row_multiset(
        Inputs(spark, tables).source().distinct()
    )


def test_migration_reprocesses_only_months_with_late_rows(spark, tmp_path, output_dir):
    july, august = date(2023, 7, 1), date(2023, 8, 1)
    trades = [
        {"trade_id": 1, "trade_date": july},
        {"trade_id": 2, "trade_date": august},
    ]
    data_dir = write_tables(tmp_path, oracle_trades=trades)
    migrate_trades_resumable(spark, data_dir, output_dir)
    write_file(tmp_path, "oracle_trades", [{"trade_id": 3, "trade_date": july}], "late")
    months_df = migrate_trades_resumable(spark, data_dir, output_dir)
    assert sorted(collect_rows(months_df)) == [(july, 2, 2, 0), (august, 1, 1, 0)]
    assert len(list_commit_files(output_dir)) == 3


def test_migration_rerun_after_source_updates_matches_fresh_run(
    spark, tmp_path, output_dir
):
    def write_source(name: str, status: str, month: int) -> str:
        edited_trade = {"trade_id": 1, "trade_date": date(2023, 7, 1), "status": status}
        redated_trade = {"trade_id": 2, "trade_date": date(2023, month, 1)}
        return write_tables(
            tmp_path / name, oracle_trades=[edited_trade, redated_trade]
        )

    migrate_trades_resumable(spark, write_source("before", "NEW", 8), output_dir)
    updated_dir = write_source("after", "CANCELLED", 9)
    months_df = migrate_trades_resumable(spark, updated_dir, output_dir)
    assert sorted_column_values(months_df, "trade_month") == [
        date(2023, 7, 1),
        date(2023, 9, 1),
    ]
    assert row_multiset(Outputs(spark, output_dir).read("trades")) == row_multiset(
        Inputs(spark, updated_dir).source()
    )


def test_migration_scans_source_twice_regardless_of_month_count(
    spark, tmp_path, monkeypatch
):
    trades = [{"trade_id": n, "trade_date": date(2023, n, 1)} for n in range(1, 10)]
    data_dir = write_tables(tmp_path, oracle_trades=trades)
    source_df = Inputs(spark, data_dir).source()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        Inputs,
        "source",
        lambda inputs: source_df.mapInArrow(count_rows, source_df.schema),
    )
    assert migrate_trades_resumable(spark, data_dir).count() == len(trades)
    assert rows_read.value == 2 * len(trades)


def test_migration_rejects_month_with_missing_rows(
    spark, tables, output_dir, monkeypatch
):
    original_divided = Outputs.divided

    def partition_with_row_loss(outputs, df, by):
        return original_divided(outputs, df.filter("direction = 'BUY'"), by)

    monkeypatch.setattr(Outputs, "divided", partition_with_row_loss)
    with pytest.raises(DataCheckError, match="but the copy has"):
        migrate_trades_resumable(spark, tables, output_dir)
    assert not list_commit_files(output_dir)


def test_interrupted_repair_preserves_table_and_loses_no_rows(
    spark, tables, output_dir, stopper
):
    run = partial(repair_target_trades, spark, tables, output_dir)
    outputs = Outputs(spark, output_dir)
    target_rows = row_multiset(Inputs(spark, tables).target())
    assert not stopper.finishes(run, output_dir, moments=4)
    assert row_multiset(outputs.read("trades")) == target_rows

    repaired_df = run()
    assert_matches_sql(repaired_df, "repair_target_trades", tables)
    retained_rows = row_multiset(
        repaired_df.filter("repair_action = 'KEPT'").drop("repair_action")
    )
    assert (
        retained_rows + row_multiset(outputs.read("quarantine").drop("reason"))
        == target_rows
    )


def test_repair_is_idempotent(spark, tables, output_dir):
    outputs = Outputs(spark, output_dir)
    first_df = repair_target_trades(spark, tables, output_dir)
    quarantined_rows = row_multiset(outputs.read("quarantine"))
    second_df = repair_target_trades(spark, tables, output_dir)
    assert set(sorted_column_values(second_df, "repair_action")) == {"KEPT"}
    assert row_multiset(second_df.drop("repair_action")) == row_multiset(
        first_df.drop("repair_action")
    )
    assert row_multiset(outputs.read("quarantine")) == quarantined_rows


def test_merge_is_idempotent(spark, tables, output_dir):
    first_df = scd2_merge(spark, tables, output_dir)
    second_df = scd2_merge(spark, tables, output_dir, as_of=date(2024, 1, 17))
    assert row_multiset(second_df) == row_multiset(first_df)
    null_id_df = Inputs(spark, tables).table("new_trades").filter("trade_id IS NULL")
    assert (
        row_multiset(Outputs(spark, output_dir).read("without_id"))
        == row_multiset(null_id_df)
        != {}
    )


def test_merge_does_not_rewrite_previously_expired_rows(spark, tables, output_dir):
    def get_expired_row_files(history_df) -> set[str]:
        expired_df = history_df.filter("NOT is_current").select("_metadata.file_path")
        return set(sorted_column_values(expired_df, "file_path"))

    initial_files = get_expired_row_files(scd2_merge(spark, tables, output_dir))
    assert (
        get_expired_row_files(scd2_merge(spark, tables, output_dir))
        == initial_files
        != set()
    )


def test_interrupted_merge_preserves_existing_history(
    spark, tmp_path, output_dir, stopper
):
    data_dir = write_tables(tmp_path, new_trades=[change(1, "1.00", day=8)])
    initial_rows = row_multiset(
        scd2_merge(spark, data_dir, output_dir, date(2024, 1, 8))
    )
    write_file(tmp_path, "new_trades", [change(1, "2.00", day=9)], "next")
    run = partial(scd2_merge, spark, data_dir, output_dir, date(2024, 1, 9))
    assert not stopper.finishes(run, output_dir, moments=0)
    assert row_multiset(Outputs(spark, output_dir).read("history")) == initial_rows
    assert sorted(collect_rows(run().select("amount", "valid_to"))) == [
        (1, date(2024, 1, 9)),
        (2, None),
    ]


def test_interrupted_merge_does_not_publish_summary(
    spark, tmp_path, output_dir, stopper
):
    run = partial(
        scd2_merge, spark, write_tables(tmp_path, new_trades=[change(1, "1.00", day=8)])
    )
    assert not stopper.finishes(
        partial(run, output_dir), f"{output_dir}/history", moments=0
    )
    assert not Path(output_dir, "summary").exists()
    run(output_dir)
    assert (
        dict(collect_rows(Outputs(spark, output_dir).read("summary")))["new_records"]
        == 1
    )


def test_replay_applies_each_delivery_exactly_once(spark, tables, output_dir, stopper):
    run = partial(scd2_replay_deliveries, spark, tables, output_dir, days_per_commit=1)
    restarts = next(n for n in count() if stopper.finishes(run, output_dir, moments=n))
    assert restarts >= 3
    assert_matches_sql(run(), "scd2_replay_deliveries", tables)
    applied_days = Outputs(spark, output_dir).table("history").notes["applied_days"]
    assert applied_days == ["2024-01-08", "2024-01-09", "2024-01-10", "2024-01-11"]
    assert len(list_commit_files(output_dir)) == len(applied_days)


def test_replay_matches_sequential_daily_merges(spark, tmp_path, output_dir):
    generated_tables = generate_edge_case_tables(seed=2)
    history = generated_tables["current_trades"]
    changes = generated_tables["new_trades"]
    for day in sorted({row[-1].date() for row in changes}):
        daily_batch = [row for row in changes if row[-1].date() == day]
        data_dir = write_tables(
            tmp_path / str(day), current_trades=history, new_trades=daily_batch
        )
        merged_df = scd2_merge(spark, data_dir, output_dir, as_of=day)
    backlog_dir = write_tables(
        tmp_path / "backlog", current_trades=history, new_trades=changes
    )
    assert row_multiset(scd2_replay_deliveries(spark, backlog_dir)) == row_multiset(
        merged_df
    )


def test_replay_rejects_out_of_order_delivery(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path, new_trades=[change(1, "1.00", day=9)])
    scd2_replay_deliveries(spark, data_dir, output_dir)
    write_file(tmp_path, "new_trades", [change(1, "2.00", day=8)], "late")
    with pytest.raises(
        DataCheckError, match="2024-01-08 came after that of 2024-01-09"
    ):
        scd2_replay_deliveries(spark, data_dir, output_dir)


def test_replay_rejects_late_rows_for_applied_delivery(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path, new_trades=[change(1, "1.00", day=9)])
    scd2_replay_deliveries(spark, data_dir, output_dir)
    write_file(tmp_path, "new_trades", [change(2, "2.00", day=9)], "late")
    with pytest.raises(
        DataCheckError, match="2024-01-09 came after that of 2024-01-09"
    ):
        scd2_replay_deliveries(spark, data_dir, output_dir)


def change(trade_id: int, amount: str, day: int) -> dict:
    return {
        "trade_id": trade_id,
        "amount": Decimal(amount),
        "received_at": datetime(2024, 1, day),
    }
