"""Tests for jobs that act on validation results, using synthetic data small enough to verify by hand."""

from datetime import date, datetime
from decimal import Decimal

from reconkit.plans.cleaning import convert_legacy_extract
from reconkit.plans.extracts import load_latest_deliveries
from reconkit.plans.reconciliation import break_changes_between_runs
from reconkit.plans.validation import migration_sign_off
from reconkit.sources.outputs import Outputs
from tests.support import collect_rows, sorted_column_values, write_tables


def noon(day: int) -> datetime:
    return datetime(2024, 1, day, 12)


def load(trade_id: int, amount: int, day: int) -> dict:
    return {"trade_id": trade_id, "amount": Decimal(amount), "loaded_at": noon(day)}


def test_tracks_break_changes_between_runs(spark, tmp_path):
    source = [
        *(load(trade_id, 10, day=1) for trade_id in (1, 2, 3, 4)),
        load(5, 10, day=2),
    ]
    target = [
        load(1, 10, day=1),
        load(2, 10, day=2),
        load(3, 99, day=2),
        load(4, 10, day=3),
    ]
    data_dir = write_tables(tmp_path, oracle_trades=source, sqlserver_trades=target)
    assert sorted(
        collect_rows(break_changes_between_runs(spark, data_dir, noon(1), noon(2)))
    ) == [
        (2, "MISSING", None, "CLEARED"),
        (3, "MISSING", "MISMATCH", "CHANGED"),
        (4, "MISSING", "MISSING", "PERSISTING"),
        (5, None, "MISSING", "NEW"),
    ]


def test_sign_off_reports_amount_per_break_type(spark, tmp_path):
    source = [
        load(1, 10, day=1),
        load(2, -20, day=1),
        load(3, 30, day=1),
        load(4, 40, day=1),
    ]
    target = [load(3, 33, day=1), *[load(4, 40, day=1)] * 3, load(5, 50, day=1)]
    data_dir = write_tables(tmp_path, oracle_trades=source, sqlserver_trades=target)
    assert collect_rows(
        migration_sign_off(spark, data_dir, tolerated_share=Decimal("0.2"))
    ) == [
        ("MISSING", 5, 2, 30, "FAIL"),
        ("UNEXPECTED", 5, 1, 50, "PASS"),
        ("MISMATCH", 5, 1, 3, "PASS"),
        ("DOUBLED", 5, 1, 80, "PASS"),
        ("WITHOUT_ID", 5, 0, 0, "PASS"),
    ]


def test_sign_off_reports_null_ids_and_actual_duplicate_amount(spark, tmp_path):
    target = [load(1, 5, day=1), load(1, 500, day=2), *[load(None, -1000, day=1)] * 3]
    data_dir = write_tables(
        tmp_path, oracle_trades=[load(1, 5, day=1)], sqlserver_trades=target
    )
    assert collect_rows(
        migration_sign_off(spark, data_dir).filter("status = 'FAIL'")
    ) == [
        ("DOUBLED", 1, 1, 500, "FAIL"),
        ("WITHOUT_ID", 1, 3, 3000, "FAIL"),
    ]


def test_every_distinct_legacy_row_is_converted_or_quarantined(
    spark, tmp_path, output_dir
):
    legacy_rows = [
        ("1", "COPPER", "-1250", "2023-10-31", "A"),
        (" 001", "copper ", "(1,250.00)", "31-OCT-2023", "A"),
        ("2", "COPER", "5", "31/10/2023", "A"),
        ("?", "COPPER", "5", "2023-10-31", "A"),
        ("4", "COPPER", "N/A", "2023-10-31", "A"),
        ("5", "COPPER", "5", "2023-02-30", "A"),
        ("6", "COPR", "5", "2023-10-31", "A"),
    ]
    data_dir = write_tables(
        tmp_path, dirty_trades=legacy_rows, commodity_ref=[("CU", "COPPER", 1, "USD")]
    )
    assert sorted(
        collect_rows(convert_legacy_extract(spark, data_dir, output_dir))
    ) == [
        (1, "CU", -1250, date(2023, 10, 31), "A", 2, 0),
        (2, "CU", 5, date(2023, 10, 31), "A", 1, 1),
    ]
    quarantine_df = (
        Outputs(spark, output_dir).read("quarantine").select("id_text", "reason")
    )
    assert sorted(collect_rows(quarantine_df)) == [
        ("4", "INVALID_AMOUNT"),
        ("5", "INVALID_DATE"),
        ("6", "UNKNOWN_COMMODITY"),
        ("?", "INVALID_ID"),
    ]


def test_redelivered_file_supersedes_earlier_version(spark, tmp_path):
    deliveries = [
        (1, "metals.csv", noon(2), "11"),
        (2, "metals.csv", noon(1), "10"),
        (3, "grains.csv", noon(1), "20"),
    ]
    lines = [
        (*file_metadata, line_no, text)
        for *file_metadata, record in deliveries
        for line_no, text in enumerate(["trade_id", record], 1)
    ]
    loaded_df = load_latest_deliveries(
        spark, write_tables(tmp_path, extract_lines=lines)
    )
    assert sorted_column_values(loaded_df, "trade_id") == [11, 20]
