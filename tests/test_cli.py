"""Test that the CLI forwards options to jobs and reports outcomes to a scheduler via exit codes."""

import logging
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from reconkit import catalog, cli
from reconkit.sources.outputs import Outputs
from tests.support import collect_rows, sorted_column_values
from tests.worked_example import write_example


@pytest.fixture
def run(spark, tmp_path, output_dir, caplog):
    # The CLI changes the log level; setting it through caplog restores it after the test.
    caplog.set_level(logging.INFO, "reconkit")
    data_dir = write_example(tmp_path)
    return lambda job, *options: cli.main(
        [job, data_dir, "--output-dir", output_dir, *options]
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["--help"])
    assert set(catalog.jobs()) <= set(capsys.readouterr().out.split())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in catalog.jobs() if f"`{name}`" not in readme] == []


def test_query_result_is_saved_under_job_name(spark, run, output_dir):
    assert run("trades_as_of", "--moment", "2024-01-15T09:15") == 0
    saved_df = Outputs(spark, output_dir).read("trades_as_of")
    assert sorted(collect_rows(saved_df.select("trade_id", "later_versions"))) == [
        (1, 2),
        (3, 2),
    ]


def test_options_are_forwarded_to_job(spark, run, output_dir):
    outputs = Outputs(spark, output_dir)
    run("net_positions", "--limit", "24999.99")
    breached_df = outputs.read("net_positions").filter("status = 'BREACHED'")
    assert sorted_column_values(breached_df, "commodity") == ["COPPER", "ZINC"]
    run("enrich_trades", "--no-keep-unmatched")
    assert outputs.read("enriched").count() == 7
    run("stream_dedupe_loads", "--batch-bytes", "1")
    assert outputs.read("trades").count() == 6


def test_as_of_date_is_required(spark, run, output_dir):
    with pytest.raises(SystemExit, match="2"):
        run("scd2_merge")
    start_date = date.today()
    run("scd2_merge", "--as-of", "today")
    history_df = Outputs(spark, output_dir).read("history")
    assert (
        start_date <= sorted_column_values(history_df, "valid_from")[-1] <= date.today()
    )


def test_failed_check_sets_exit_code_only_in_strict_mode(run):
    assert run("validate_row_counts", "--tables", "trades") == 0
    assert (
        run("validate_row_counts", "--tables", "trades", "--strict")
        == cli.EXIT_FAILED_CHECK
    )
    assert (
        run("validate_row_counts", "--tables", "same:new_trades:new_trades", "--strict")
        == 0
    )


def test_sign_off_fails_only_above_tolerance(run):
    run_sign_off = partial(run, "migration_sign_off", "--strict", "--tolerated-share")
    assert run_sign_off("0.25") == 0
    assert run_sign_off("0.24") == cli.EXIT_FAILED_CHECK


def test_strict_flag_is_rejected_for_jobs_without_checks(run):
    assert cli.CHECKS <= catalog.jobs().keys()
    with pytest.raises(SystemExit, match="2"):
        run("reconcile_trades", "--strict")


def test_invalid_options_are_reported(run, caplog):
    assert (
        run("trades_of_commodity", "--condition", "metal = 'TIN'") == cli.EXIT_BAD_INPUT
    )
    assert (
        run("validate_row_counts", "--tables", "trades:new_trades")
        == cli.EXIT_BAD_INPUT
    )
    assert (
        "`metal` cannot be resolved" in caplog.text
        and "name:source:target" in caplog.text
    )


def test_missing_input_is_reported(run, caplog):
    assert run("reconcile_positions") == cli.EXIT_BAD_INPUT
    assert "no positions.parquet or positions.csv" in caplog.text


def test_malformed_record_is_reported(run, tmp_path, caplog):
    with (tmp_path / "oracle_trades.csv").open("a") as file:
        file.write("9,TRD-009,TIN,SN,plenty,BUY,DESK_A,2024-01-15,NEW,\n")
    assert run("net_positions") == cli.EXIT_BAD_INPUT
    assert "amount cannot be plenty" in caplog.text


def test_shows_saved_outputs_and_lists_superseded_versions(run, output_dir, capsys):
    run("duplicate_trade_ids")
    run("duplicate_trade_ids")
    capsys.readouterr()
    cli.main(["show", output_dir, "duplicate_trade_ids", "--order-by", "trade_id"])
    assert "|2       |2               |" in capsys.readouterr().out
    cli.main(["superseded", output_dir, "duplicate_trade_ids"])
    assert (
        capsys.readouterr().out
        == f"{output_dir}/_replaced/duplicate_trade_ids/v00000001\n"
    )
