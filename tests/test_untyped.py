"""Test value comparison of string-typed tables: edge cases, scan counts and shuffle volume."""

import re

import pytest
from pyspark.sql.functions import col

from reconkit.operators.untyped import compare_values
from reconkit.operators.validation import TablePair
from reconkit.scratch import materialize
from tests.support import row_multiset, make_df, collect_rows, session_with

DAY, TIME = "2024-02-29", "2024-02-29 10:00:00"

# Synthetic columns: (source values, target values, expected result). The result holds the
# inferred type and the matched, source-only and target-only counts.
COLUMNS = {
    "repeated ids": (
        ["7", "7", "7", "8"],
        ["7", "+7", "08", "08"],
        ("bigint", 3, 1, 1),
    ),
    "one spelling pairs off": (
        ["1.5", "1.50"],
        ["1.5", "01.5", "1.500"],
        ("decimal", 2, 0, 1),
    ),
    "spellings cross": (["2", "2", "2.0"], ["2", "2.0", "2.0"], ("decimal", 3, 0, 0)),
    "signs": (["-0.0", "-1", "10"], ["0", "1", "1.0"], ("decimal", 1, 2, 2)),
    "too long": ([str(2**63), "1"], [f"0{2**63}", "1"], ("decimal", 2, 0, 0)),
    "nulls among numbers": (
        [None, "", "0", "3"],
        [None, "0", "0"],
        ("bigint", 2, 2, 1),
    ),
    "a paired word": (
        ["1.0", "2", "2", "n/a"],
        ["1.00", "2", "n/a"],
        ("string", 2, 2, 1),
    ),
    "padded number": (["1", "2\n"], [" 1", "2"], ("string", 0, 2, 2)),
    "dates": ([DAY, DAY, None], [DAY], ("date", 1, 2, 0)),
    "no such day": ([DAY], [DAY, "2023-02-29"], ("string", 1, 0, 1)),
    "a date among numbers": (["1", "2.5", DAY], ["01", DAY], ("string", 1, 2, 1)),
    "a date among times": ([TIME], [DAY], ("string", 0, 1, 1)),
    "empty source": ([], [TIME, TIME], ("timestamp", 0, 0, 2)),
    "only nulls": ([None, ""], [""], ("string", 1, 1, 0)),
    "no rows": ([], [], ("string", 0, 0, 0)),
}


@pytest.fixture
def fixed_plans(spark):
    return session_with(spark, {"spark.sql.adaptive.enabled": "false"})


def make_table_pair(spark, name: str) -> TablePair:
    sides = ([(value,) for value in values] for values in COLUMNS[name][:2])
    return TablePair(name, *(make_df(spark, rows, "value string") for rows in sides))


def materialize_ids(spark, start: int, end: int):
    return materialize(
        spark.range(start, end, numPartitions=1).select(col("id").cast("string"))
    )


def find_exchanges(node) -> list:
    """Return the Exchange nodes of a physical plan in execution order."""
    children = [node.children().apply(n) for n in range(node.children().size())]
    child_exchanges = [
        exchange for child in children for exchange in find_exchanges(child)
    ]
    return (
        [*child_exchanges, node] if node.nodeName() == "Exchange" else child_exchanges
    )


def test_edge_case_columns_are_compared_by_inferred_type(spark):
    result_df = compare_values([make_table_pair(spark, name) for name in COLUMNS])
    assert row_multiset(result_df) == row_multiset(
        [(name, "value", *case[2]) for name, case in COLUMNS.items()]
    )


def test_duplicate_table_pair_is_counted_twice(spark):
    result_df = compare_values([make_table_pair(spark, "repeated ids")] * 2)
    assert collect_rows(result_df) == [("repeated ids", "value", "bigint", 6, 2, 2)]


def test_each_side_is_scanned_once_without_materialization(fixed_plans):
    source_df = materialize_ids(fixed_plans, 0, 10)
    target_df = materialize_ids(fixed_plans, 5, 15)
    result_df = compare_values([TablePair("ids", source_df, target_df)])
    assert set(result_df.inputFiles()) == {
        *source_df.inputFiles(),
        *target_df.inputFiles(),
    }
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall("FileScan|Join", plan) == ["FileScan"] * 2


def test_exact_string_matches_are_shuffled_only_once(fixed_plans):
    source_df = materialize_ids(fixed_plans, 0, 5000)
    target_df = materialize_ids(fixed_plans, 10, 5010)
    result_df = compare_values([TablePair("ids", source_df, target_df)])
    assert result_df.collect() == [("ids", "id", "bigint", 4990, 10, 10)]
    exchanges = find_exchanges(result_df._jdf.queryExecution().executedPlan())
    first_count, *later_counts = (
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )
    assert first_count == 10_000 and sum(later_counts) < 100


def test_value_shuffles_exclude_table_and_column_names(fixed_plans):
    result_df = compare_values(
        [make_table_pair(fixed_plans, name) for name in ("signs", "dates")]
    )
    *value_exchanges, _ = find_exchanges(result_df._jdf.queryExecution().executedPlan())
    assert [
        node.schema().catalogString().count(":string") for node in value_exchanges
    ] == [1, 1]
