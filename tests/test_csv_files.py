"""Tests for CSV ingestion and lossless write/read round trips."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from reconkit.errors import DataCheckError
from reconkit.plans.cleaning import clean_legacy_extract
from reconkit.plans.undeclared import compare_csv_folders
from reconkit.plans.validation import validate_row_counts, validate_table_content
from reconkit.sources.csv_files import read_csv
from reconkit.sources.inputs import SINGLE_LINE_SETTING, SYSTEMS, Inputs
from reconkit.sources.outputs import Outputs
from tests.support import (
    LARGE_TABLE_SETTINGS,
    row_multiset,
    read_csv_output,
    make_df,
    collect_rows,
    session_with,
)

# Synthetic strings that CSV writers and readers often corrupt.
PIECES = [
    "",
    " ",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\r\n",
    "\t",
    "#",
    "\0",
    "﻿",
    "é",
    "null",
    "x",
]
TEXTS = [
    None,
    "long " * 50_000,
    *("".join(parts) for parts in product(PIECES, repeat=3)),
]
COMMODITY_HEADER = "commodity_code,commodity_name,lot_size,currency"
LEGACY_HEADER = "trade_id,commodity,amount,trade_date,desk_id"


@pytest.fixture
def deliver(spark, tmp_path):
    def write_input_csv(name: str, *lines: str) -> Inputs:
        path = tmp_path / f"{name}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
        return Inputs(spark, tmp_path)

    return write_input_csv


def test_strings_round_trip_in_every_column_position(spark, output_dir):
    rows = [(text, index, text, text) for index, text in enumerate(TEXTS)]
    df = make_df(spark, rows, "first string, number int, middle string, last string")
    assert row_multiset(
        Outputs(spark, output_dir).write_csv("texts", df)
    ) == row_multiset(rows)


def test_boundary_values_round_trip(spark, output_dir):
    rows = [
        (
            -(2**63),
            Decimal("-9999999999999999.99"),
            date(1900, 1, 1),
            datetime(2023, 3, 12, 2, 30),
        ),
        (
            2**63 - 1,
            Decimal("0.00"),
            date(9999, 12, 31),
            datetime(2023, 11, 5, 1, 30, 0, 1),
        ),
        (None, None, None, None),
    ]
    df = make_df(
        spark, rows, "id bigint, amount decimal(18,2), day date, time timestamp_ntz"
    )
    assert row_multiset(
        Outputs(spark, output_dir).write_csv("values", df)
    ) == row_multiset(rows)


def test_writes_standard_csv_with_doubled_quotes(spark, output_dir):
    text = '{"note": "a,b\\"\n"}'
    Outputs(spark, output_dir).write_report(
        "one", make_df(spark, [(1, text)], "id int, json string")
    )
    assert read_csv_output(output_dir, "one") == [[["id", "json"], ["1", text]]]


def test_resolves_columns_by_name_ignoring_order_and_case(deliver):
    header = "Currency,remark,LOT_SIZE,commodity_name,commodity_code"
    inputs = deliver("commodity_ref", header, 'USD,new,25,"ROD, 1""",CU', ',,,"",AL')
    assert collect_rows(inputs.table("commodity_ref")) == [
        ("CU", 'ROD, 1"', 25, "USD"),
        ("AL", "", None, None),
    ]


def test_missing_columns_raise_error(deliver):
    inputs = deliver("commodity_ref", "commodity_code,currency", "CU,USD")
    with pytest.raises(
        DataCheckError, match="lacks the columns commodity_name, lot_size"
    ):
        inputs.table("commodity_ref")


def test_type_mismatch_raises_error(deliver):
    inputs = deliver(
        "commodity_ref", "commodity_code,commodity_name,lot_size,currency", "CU,,big,"
    )
    with pytest.raises(
        SparkRuntimeException, match="MALFORMED_RECORD: lot_size cannot be big"
    ):
        inputs.table("commodity_ref").collect()


def test_quoted_empty_field_is_null_except_in_string_columns(deliver):
    inputs = deliver("commodity_ref", COMMODITY_HEADER, '"CU","","","USD"')
    assert collect_rows(inputs.table("commodity_ref")) == [("CU", "", None, "USD")]


def test_quoted_newline_does_not_split_record(deliver):
    df = deliver("commodity_ref", COMMODITY_HEADER, 'CU,"1"",\nROD",4,').table(
        "commodity_ref"
    )
    assert df.count() == 1 and collect_rows(df) == [("CU", '1",\nROD', 4, None)]


@pytest.mark.parametrize("name", ["commodity_ref", "undeclared"])
def test_single_line_mode_rejects_multiline_record(spark, deliver, tmp_path, name):
    deliver(name, COMMODITY_HEADER, 'CU,ROD,4,"US\nD"')
    session = session_with(spark, {SINGLE_LINE_SETTING: f"positions,{name}"})
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        Inputs(session, tmp_path).table(name).count()


def test_counting_typed_table_fails_on_wrong_field_count(deliver):
    inputs = deliver("commodity_ref", COMMODITY_HEADER, "CU,ROD,THIN,4,USD")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        inputs.table("commodity_ref").count()


def test_quarantines_malformed_legacy_records(
    spark, deliver, tmp_path, output_dir, caplog
):
    malformed_lines = ["2,TIN,1,250.00,2024-01-15,A", "3,TIN"]
    deliver(
        "dirty_trades", LEGACY_HEADER, '1,"TIN, RAW",5,2024-01-15,A', *malformed_lines
    )
    cleaned_df = clean_legacy_extract(spark, tmp_path, output_dir)
    assert collect_rows(cleaned_df) == [("1", "TIN, RAW", 5, "2024-01-15", "A")]
    bad_records_df = Outputs(spark, output_dir).read("bad_records")
    assert [row.bad_record for row in bad_records_df.collect()] == malformed_lines
    assert "2 records are not as wide as their header" in caplog.messages


def test_file_without_quoted_newlines_is_split_into_partitions(
    spark, deliver, tmp_path
):
    deliver("dirty_trades", LEGACY_HEADER, *['1,5" ROD,"1,250.00",2024-01-15,A'] * 5000)
    session = session_with(spark, {"spark.sql.files.maxPartitionBytes": "16k"})
    records_df = Inputs(session, tmp_path).records("dirty_trades")
    assert records_df.selectExpr("spark_partition_id()").distinct().count() > 5
    assert row_multiset(records_df) == {
        ("1", '5" ROD', "1,250.00", "2024-01-15", "A", None): 5000
    }


def test_compares_tables_without_declared_schema_by_value(
    spark, deliver, tmp_path, output_dir
):
    deliver(
        "oracle/fees",
        "id,fee.net,day,note,code,void",
        '007,25000.50,2024-01-15,"two\nlines",1.0,',
        f"8,{10**40}.0,2024-02-29,,x,",
        "9,-0.00,,,1,",
    )
    deliver(
        "sqlserver/fees",
        '"id","fee.net","day","note","code","added"',
        '"+7","25000.5","2024-01-15","two\nlines","1.00","2024-01-15 10:00:00"',
        f'"8","{10**40 + 1}","2024-02-29","","x",""',
        '"10",".0","","","1",""',
        '"11","1"',
    )
    input_dirs = str(tmp_path / "oracle"), str(tmp_path / "sqlserver")
    assert collect_rows(
        compare_csv_folders(spark, *input_dirs, ["fees"], output_dir)
    ) == [
        ("fees", "added", "timestamp", 0, 0, 3, 1),
        ("fees", "code", "string", 2, 1, 1, 1),
        ("fees", "day", "date", 3, 0, 0, 1),
        ("fees", "fee.net", "decimal", 2, 1, 1, 1),
        ("fees", "id", "bigint", 2, 1, 1, 1),
        ("fees", "note", "string", 3, 0, 0, 1),
        ("fees", "void", "string", 0, 3, 0, 1),
    ]
    quarantine_df = Outputs(spark, output_dir).read("quarantine")
    assert collect_rows(quarantine_df) == [
        ("fees", "sqlserver", "FIELD_COUNT", '"11","1"')
    ]
    assert Path(output_dir, "report", "report.csv").is_file()


@pytest.fixture
def report_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each report written."""
    plans, write_report = [], Outputs.write_report

    def write_report_spy(outputs, name, report):
        plans.append(report._jdf.queryExecution().executedPlan().toString())
        return write_report(outputs, name, report)

    monkeypatch.setattr(Outputs, "write_report", write_report_spy)
    return plans


# Synthetic records with the wrong field count.
@pytest.mark.parametrize("ragged", [[], ["3", "3", "4,5,6"]])
def test_counts_bad_records_per_table_without_rescanning(
    spark, deliver, tmp_path, output_dir, report_plans, ragged
):
    for system in SYSTEMS:
        deliver(f"{system}/fees", "id,fee", "1,", "1,", *ragged)
        deliver(f"{system}/dbo.desks", "desk")
    input_dirs = [str(tmp_path / system) for system in SYSTEMS]
    report_df = compare_csv_folders(
        spark, *input_dirs, ["fees", "dbo.desks"], output_dir
    )
    assert report_df.dtypes[-1] == ("bad_records", "bigint")
    assert collect_rows(report_df) == [
        ("dbo.desks", "desk", "string", 0, 0, 0, 0),
        ("fees", "fee", "string", 2, 0, 0, 2 * len(ragged)),
        ("fees", "id", "bigint", 2, 0, 0, 2 * len(ragged)),
    ]
    expected_quarantine = [
        ("fees", system, "FIELD_COUNT", text) for system in SYSTEMS for text in ragged
    ]
    assert row_multiset(Outputs(spark, output_dir).read("quarantine")) == row_multiset(
        expected_quarantine
    )
    (plan,) = report_plans
    assert "FileScan csv" not in plan and "Join" not in plan


def test_sorts_report_without_range_partitioning(
    spark, deliver, tmp_path, report_plans
):
    for name in ("fees", "desks"):
        deliver(name, "c,a,d,b", "1,2,3,4")
    session = session_with(spark, LARGE_TABLE_SETTINGS)
    report_df = compare_csv_folders(
        session, str(tmp_path), str(tmp_path), ["fees", "desks"]
    )
    assert [row[:2] for row in collect_rows(report_df)] == list(
        product(["desks", "fees"], "abcd")
    )
    (plan,) = report_plans
    assert "rangepartitioning" not in plan


def test_content_validation_supports_type_inference(spark, deliver, tmp_path):
    deliver("oracle/fees", "fee", "25000.50")
    deliver("sqlserver/fees", "fee", "25000.5")
    for infer_types, expected_status in [(False, "FAIL"), (True, "PASS")]:
        report_df = validate_table_content(
            spark, tmp_path, tables=["fees"], infer_types=infer_types
        )
        assert report_df.first().status == expected_status


def test_type_inference_is_opt_in(spark, deliver):
    inputs = deliver(
        "other", "id,amount,day,open,mixed", "1,2.50,2024-01-15,True,N/A", "2,3,,,4"
    )
    path = inputs.path_of("other")
    inferred_df = read_csv(spark, path, infer_types=True)
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "int",
        "double",
        "date",
        "boolean",
        "string",
    ]
    assert {dtype for _, dtype in read_csv(spark, path).dtypes} == {"string"}


def test_reads_inputs_from_per_system_directories(spark, deliver, tmp_path):
    header = "counterparty,legal_name,country,parent_counterparty"
    deliver("oracle/counterparties", header, "F1,Métaux,XA,", "F2,Erz,XB,F1")
    deliver("sqlserver/counterparties", header, "F1,M?taux,XA,", "F2,Erz,XB,F1")
    deliver("oracle/brokers/first", "code", "B1")
    deliver("oracle/brokers/second", "code", "B2")
    deliver("sqlserver/brokers", "code", "B1")
    tables = ["counterparties", "brokers"]
    assert collect_rows(validate_row_counts(spark, tmp_path, tables=tables)) == [
        ("counterparties", 2, 2, 0, "PASS"),
        ("brokers", 2, 1, 1, "FAIL"),
    ]
    assert collect_rows(validate_table_content(spark, tmp_path, tables=tables)) == [
        ("counterparties", 1, 1, 1, "FAIL"),
        ("brokers", 1, 1, 0, "FAIL"),
    ]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(
        FileNotFoundError, match="no positions.parquet or positions.csv"
    ):
        Inputs(spark, tmp_path).table("positions")
