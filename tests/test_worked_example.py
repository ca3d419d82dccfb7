"""Test the core jobs from CSV input to every written output against hand-computed results."""

import logging
from datetime import date, datetime
from decimal import Decimal

import pytest

from reconkit.errors import DataCheckError
from reconkit.plans.audit_trail import latest_trades_with_churn
from reconkit.plans.cleaning import clean_legacy_extract
from reconkit.plans.duplicates import dedupe_target_loads
from reconkit.plans.end_to_end import validate_migration_end_to_end
from reconkit.plans.enrichment import enrich_trades
from reconkit.plans.extracts import trades_of_commodity
from reconkit.plans.metadata import flatten_trade_metadata
from reconkit.plans.positions import net_positions
from reconkit.plans.reconciliation import reconcile_trades
from reconkit.plans.scd2 import scd2_merge
from reconkit.plans.validation import validate_row_counts
from reconkit.schemas import METADATA_FIELDS, TRADES
from reconkit.sources.outputs import Outputs
from reconkit.streaming.loads import stream_dedupe_loads
from tests.support import (
    row_multiset,
    read_csv_output,
    collect_rows,
    sorted_column_values,
)
from tests.worked_example import METADATA, write_example


@pytest.fixture
def example(tmp_path) -> str:
    return write_example(tmp_path)


@pytest.fixture
def outputs(spark, output_dir) -> Outputs:
    return Outputs(spark, output_dir)


def test_reconciliation(spark, example, output_dir, outputs):
    assert dict(collect_rows(reconcile_trades(spark, example, output_dir))) == {
        "total_oracle_rows": 8,
        "total_sqlserver_rows": 7,
        "missing_in_target": 2,
        "amount_mismatches": 2,
    }
    assert outputs.read("missing").columns == TRADES.names
    assert sorted_column_values(outputs.read("missing"), "trade_id") == [4, 8]
    assert (
        collect_rows(outputs.read("mismatches"))
        == [(2, "TRD-002", 25000.5, 25001.5, 1)] * 2
    )


def test_latest_versions_and_churn(spark, example):
    assert sorted(collect_rows(latest_trades_with_churn(spark, example))) == [
        (1, "TRD-001", 10500, "CONFIRMED", 3, "NORMAL", datetime(2024, 1, 15, 14)),
        (2, "TRD-002", 24000, "AMENDED", 2, "NORMAL", datetime(2024, 1, 15, 10)),
        (3, "TRD-003", 9100, "CONFIRMED", 5, "HIGH_CHURN", datetime(2024, 1, 15, 10)),
    ]


def test_cleaning(spark, example, output_dir, outputs):
    assert sorted(collect_rows(clean_legacy_extract(spark, example, output_dir))) == [
        ("1", "COPPER", 10000, "2024-01-15", "DESK_A"),
        ("2", "ALUMINIUM", 25000.5, "2024-01-15", "DESK_B"),
        ("6", "ALUMINIUM", 15000, "2024-01-16", "DESK_B"),
        ("7", "ZINC", 8500, "2024-01-16", "DESK_C"),
    ]
    assert collect_rows(outputs.read("steps")) == [
        (0, "original", 8, 0),
        (1, "dedup", 7, 1),
        (2, "amount", 5, 2),
        (3, "date", 4, 1),
    ]


def test_net_positions_are_returned_and_written_in_descending_order(
    spark, example, output_dir, outputs
):
    expected = [
        ("ZINC", 68500, 0, 68500, "BREACHED"),
        ("COPPER", 25000, 0, 25000, "OK"),
        ("UNKNOWN", 9999, 0, 9999, "OK"),
        ("ALUMINIUM", 5000, 25000.5, -20000.5, "OK"),
        ("NICKEL", 0, 32000, -32000, "OK"),
    ]
    assert collect_rows(net_positions(spark, example, output_dir)) == expected
    files = read_csv_output(output_dir, "net_positions")
    assert [record[0] for file in files for record in file[1:]] == [
        row[0] for row in expected
    ]
    assert collect_rows(outputs.read("directions")) == [
        ("rows_with_unknown_direction", 0)
    ]


def test_enrichment(spark, example, output_dir, outputs):
    enriched_df = enrich_trades(spark, example, output_dir).orderBy("trade_id")
    expected_lots = [
        400,
        Decimal("1250.03"),
        340,
        600,
        Decimal("5333.33"),
        250,
        2400,
        None,
    ]
    assert [row.trade_value_lots for row in enriched_df.collect()] == expected_lots
    assert collect_rows(outputs.read("unmatched")) == [(8, "TRD-008", 9999, "XX")]


def test_rerun_without_unmatched_trades_overwrites_output(
    spark, example, output_dir, outputs
):
    enrich_trades(spark, example, output_dir)
    enrich_trades(spark, example, output_dir, keep_unmatched=False)
    assert sorted_column_values(outputs.read("enriched"), "trade_id") == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    ]
    assert sorted_column_values(outputs.read("unmatched"), "trade_id") == [8]


@pytest.mark.parametrize("job", [enrich_trades, validate_migration_end_to_end])
def test_duplicate_commodity_code_is_rejected(
    spark, example, tmp_path, output_dir, outputs, job
):
    with (tmp_path / "commodity_ref.csv").open("a") as file:
        file.write("CU,COPPER WIRE,10,USD\n")
    with pytest.raises(DataCheckError, match="repeats commodity_code.*CU"):
        job(spark, example, output_dir)
    assert outputs.folder.children() == []


def test_deduplication(spark, example, output_dir, outputs):
    deduped_df = dedupe_target_loads(spark, example, output_dir)
    assert sorted_column_values(deduped_df, "trade_id") == [1, 2, 3, 5, 6, 7]
    assert sorted_column_values(outputs.read("removed"), "loaded_at") == [
        datetime(2024, 1, 15, 6, 0, 45)
    ]
    assert collect_rows(outputs.read("repeated_ids")) == [(2, 2)]
    assert collect_rows(outputs.read("summary")) == [(7, 6, 1, 1, 2)]
    assert row_multiset(
        stream_dedupe_loads(spark, example).drop("load_count")
    ) == row_multiset(deduped_df)


def test_flattening(spark, example, output_dir, outputs):
    flattened_df = flatten_trade_metadata(spark, example, output_dir)
    assert collect_rows(flattened_df.orderBy("trade_id").select(*METADATA_FIELDS)) == [
        *METADATA.values()
    ]
    issues_df = outputs.read("issues").select("trade_id", "data_quality_flag")
    assert collect_rows(issues_df) == [(3, "MISSING_COUNTERPARTY")]
    assert collect_rows(outputs.read("summary")) == [("flagged_rows", 1)]


def test_scd2_merge(spark, example, output_dir, outputs):
    start_date = date(2024, 1, 1)
    merge_date = date(2024, 2, 1)
    merged_df = scd2_merge(spark, example, output_dir, as_of=merge_date).drop(
        "trade_ref", "desk_id"
    )
    assert collect_rows(merged_df.orderBy("trade_id", "valid_from")) == [
        (1, 10000, "CONFIRMED", True, start_date, None),
        (2, 25000.5, "CONFIRMED", False, start_date, merge_date),
        (2, 26000, "CONFIRMED", True, merge_date, None),
        (3, 8500, "PENDING", False, start_date, merge_date),
        (3, 8500, "SETTLED", True, merge_date, None),
        (4, 15000, "CONFIRMED", True, merge_date, None),
        (5, 500, "PENDING", False, start_date, None),
    ]
    assert dict(collect_rows(outputs.read("summary"))) == {
        "new_records": 1,
        "changed_records": 2,
        "expired_records": 2,
        "preserved_records": 2,
        "total_final_rows": 7,
    }


def test_row_counts_for_custom_table_pairs_are_written_to_one_file(
    spark, example, output_dir, caplog
):
    table_pairs = [
        "trades",
        "audit:trade_history:trade_history",
        "legacy:dirty_trades:oracle_trades",
    ]
    validate_row_counts(spark, example, output_dir, table_pairs)
    assert read_csv_output(output_dir, "report") == [
        [
            ["table_name", "oracle_rows", "sqlserver_rows", "difference", "status"],
            ["trades", "8", "7", "1", "FAIL"],
            ["audit", "10", "10", "0", "PASS"],
            ["legacy", "8", "8", "0", "PASS"],
        ]
    ]
    assert "row counts differ for trades" in caplog.messages


def test_logs_success_when_all_row_counts_match(spark, example, caplog):
    with caplog.at_level(logging.INFO, "reconkit"):
        validate_row_counts(
            spark, example, tables=["audit:trade_history:trade_history"]
        )
    assert "row counts agree for all tables" in caplog.messages


def test_end_to_end_validation(spark, example, output_dir, outputs):
    validate_migration_end_to_end(spark, example, output_dir)
    assert read_csv_output(output_dir, "report") == [
        [
            ["metric", "value"],
            ["total_oracle_rows", "8"],
            ["total_sqlserver_rows", "7"],
            ["missing_in_target", "2"],
            ["amount_mismatches", "2"],
            ["unmatched_commodity_codes", "1"],
        ]
    ]
    assert outputs.read("enriched").count() == 8
    assert sorted(collect_rows(outputs.read("missing"))) == [
        (4, "TRD-004", "CU", "COPPER", 15000, "USD", 600, date(2024, 1, 15), "DESK_A"),
        (8, "TRD-008", "XX", None, 9999, None, None, date(2024, 1, 15), "DESK_A"),
    ]
    assert collect_rows(outputs.read("mismatches")) == [(2, 25000.5, 25001.5, 1)] * 2


def test_extract_with_custom_filter(spark, example):
    large_sales_df = trades_of_commodity(
        spark, example, "direction = 'SELL' AND amount > 30000"
    )
    assert sorted_column_values(large_sales_df, "trade_id") == [5]
