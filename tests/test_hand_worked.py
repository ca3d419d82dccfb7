"""Tests for job results and side outputs, with expected values derived independently of the reference SQL."""

from datetime import date

import pytest

from reconkit import catalog
from reconkit.sources.inputs import Inputs
from reconkit.sources.outputs import Outputs
from tests import hand_worked
from tests.hand_worked import CASES, parse_table, write_text_tables
from tests.support import row_multiset, collect_rows

JOBS = catalog.jobs()


def assert_rows(actual_df, expected_text: str) -> None:
    expected = parse_table(expected_text, actual_df.schema)
    assert row_multiset(actual_df.select(*expected[0])) == row_multiset(
        [tuple(row.values()) for row in expected]
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_computed_result(spark, tmp_path_factory, name):
    tables, expected_text = CASES[name]
    assert_rows(
        JOBS[name](spark, write_text_tables(tmp_path_factory.mktemp(name), **tables)),
        expected_text,
    )


def test_profile_computes_min_and_max_using_column_type(spark, tmp_path):
    profile_df = JOBS["column_profile"](
        spark, write_text_tables(tmp_path, **hand_worked.MIGRATION)
    )
    assert profile_df.count() == 20
    assert_rows(
        profile_df.filter("column_name IN ('amount', 'commodity_code')"),
        """
        system_name column_name    row_count null_count distinct_count min_value max_value
        oracle      amount         5         1          3              -20.00    100.10
        oracle      commodity_code 5         1          3              CU        cu
        sqlserver   amount         7         2          3              7.00      100.10
        sqlserver   commodity_code 7         1          2              CU        SN
        """,
    )


def test_backlog_excludes_trade_in_target_with_null_load_time(spark, tmp_path):
    data_dir = write_text_tables(tmp_path, **hand_worked.MIGRATION)
    assert_rows(
        JOBS["migration_backlog_by_day"](spark, data_dir, as_of=date(2024, 1, 3)),
        """
        backlog_date desk_id waiting_trades waiting_amount
        01-01        A       1              20
        01-02        A       1              20
        01-02        -       1              30
        01-03        -       1              30
        """,
    )


def test_quarantines_invalid_lines_with_text_and_reason(spark, tmp_path, output_dir):
    JOBS["load_extract_files"](
        spark, write_text_tables(tmp_path, **hand_worked.DELIVERIES), output_dir
    )
    assert_rows(
        Outputs(spark, output_dir).read("quarantine"),
        """
        file_id file_name line_no line_text   reason
        1       a.csv     4       1.505,2,    INVALID_AMOUNT
        1       a.csv     5       1,2         FIELD_COUNT
        1       a.csv     6       '1,2,"open' BAD_QUOTE
        4       b.csv     2       7           NO_HEADER
        """,
    )


def test_quality_rules_split_rows_into_passed_and_quarantined(
    spark, tmp_path, output_dir
):
    trades = hand_worked.MIGRATION["oracle_trades"] + "5 TIN SN 1 BUY A 01-01 -"
    data_dir = write_text_tables(
        tmp_path, oracle_trades=trades, commodity_ref=hand_worked.COMMODITIES
    )
    JOBS["quality_rule_report"](spark, data_dir, output_dir)
    passed_df, quarantine_df = map(
        Outputs(spark, output_dir).read, ["passed", "quarantine"]
    )
    assert row_multiset(passed_df) + row_multiset(
        quarantine_df.drop("failed_rules")
    ) == row_multiset(Inputs(spark, data_dir).source())
    assert sorted(collect_rows(quarantine_df.select("trade_id", "failed_rules"))) == [
        (1, ["id_unique"]),
        (1, ["id_unique"]),
        (2, ["commodity_upper"]),
        (3, ["direction_known", "code_in_reference"]),
        (4, ["amount_present", "date_present", "direction_known", "code_in_reference"]),
    ]


def test_scd2_repair_quarantines_dropped_and_modified_rows(spark, tmp_path, output_dir):
    JOBS["scd2_mend_history"](
        spark, write_text_tables(tmp_path, **hand_worked.HISTORY), output_dir
    )
    assert_rows(
        Outputs(spark, output_dir).read("quarantine"),
        """
        trade_id amount valid_to reason
        1        10     01-13    REDATED
        3        30     -        SAME_START
        4        40     01-14    REDATED
        """,
    )


def test_repaired_and_quarantined_rows_reconcile_with_input(
    spark, data_dirs, output_dir
):
    repaired_rows = row_multiset(
        JOBS["scd2_mend_history"](spark, data_dirs["awkward"], output_dir)
    )
    quarantine_df = Outputs(spark, output_dir).read("quarantine")
    input_rows = row_multiset(
        Inputs(spark, data_dirs["awkward"]).table("current_trades")
    )
    unchanged_rows = input_rows - row_multiset(quarantine_df.drop("reason"))
    assert (
        unchanged_rows + row_multiset(quarantine_df.drop("reason")) == input_rows
        and not unchanged_rows - repaired_rows
    )
    assert (repaired_rows - unchanged_rows).total() == quarantine_df.filter(
        "reason = 'REDATED'"
    ).count()


def test_related_table_migration_quarantines_rows_with_reason(
    spark, tmp_path, output_dir
):
    data_dir = write_text_tables(tmp_path, **hand_worked.COUNTERPARTIES)
    outputs = Outputs(spark, output_dir)
    for _ in range(2):
        JOBS["migrate_related_tables"](spark, data_dir, output_dir)
    counterparties_df = spark.read.csv(
        f"{output_dir}/tables/counterparties", header=True
    )
    assert sorted(row.counterparty for row in counterparties_df.collect()) == [
        "A",
        "B",
        "C",
        "D",
    ]
    assert_rows(
        outputs.read("quarantine/settlements"),
        """
        settlement_id reason
        3             BLOCKED
        5             ORPHAN
        6             BLOCKED
        """,
    )
    assert_rows(
        outputs.read("quarantine/trades"),
        """
        trade_id commodity_code reason
        1        XX             DUPLICATE
        2        CU             DUPLICATE
        2        XX             ORPHAN
        """,
    )
