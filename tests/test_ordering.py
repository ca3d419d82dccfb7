"""Tests for range-partitioned windows and exact percentiles against plain Python on skewed data."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from reconkit.operators.ordering import compute_running_totals, with_lag_and_lead
from reconkit.operators.skew import LARGE_GROUP_SETTING
from reconkit.operators.statistics import exact_percentiles
from reconkit.plans.audit_trail import export_sorted_history
from tests.support import (
    LARGE_TABLE_SETTINGS,
    row_multiset,
    read_csv_output,
    make_df,
    session_with,
)

SCHEMA = "key string, value int"


def skewed_rows(num_rows: int) -> list[tuple]:
    rng = random.Random(0)
    keys = rng.choices([None, "warm", "rare"], [700, 299, 1], k=num_rows)
    return [
        (key, 5 if rng.random() < 0.3 else rng.randint(-num_rows, num_rows))
        for key in keys
    ]


def group_by_key(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return {key: sorted(values) for key, values in groups.items()}


@pytest.fixture(
    params=[0, 1000, 10**9], ids=["all sliced", "one sliced", "none sliced"]
)
def session(spark, request):
    return session_with(
        spark, {**LARGE_TABLE_SETTINGS, LARGE_GROUP_SETTING: str(request.param)}
    )


def test_lag_and_lead(session):
    rows = skewed_rows(2000)
    expected = []
    for key, values in group_by_key(rows).items():
        padded = [None, *sorted(set(values)), None]
        for rank in range(1, len(padded) - 1):
            expected.append((key, rank, *padded[rank - 1 : rank + 2]))
    actual_df = with_lag_and_lead(make_df(session, rows, SCHEMA), ["key"], ["value"])
    actual_df = actual_df.select(
        "key", "place", "previous.value", "value", "following.value"
    )
    assert row_multiset(
        actual_df.toDF("key", "place", "previous", "value", "following")
    ) == row_multiset(expected)


def test_running_totals(session):
    rows = skewed_rows(2000)
    expected = []
    for key, values in group_by_key(rows).items():
        value_counts = Counter(values)
        for (value, count), running_total in zip(
            value_counts.items(), accumulate(value_counts.values())
        ):
            expected.append((key, value, count, running_total, len(values)))
    df = make_df(session, rows, SCHEMA).withColumn("rows", lit(1))
    assert row_multiset(
        compute_running_totals(df, ["key"], ["value"], ["rows"])
    ) == row_multiset(expected)


def test_percentiles_are_exact_when_input_exceeds_sketch_size(session):
    rows = skewed_rows(60_000)
    percentiles = {"p1": 1, "p50": 50, "p51": 51, "p95": 95, "p100": 100}
    expected = [
        (
            key,
            *(
                values[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in group_by_key(rows).items()
    ]
    actual_df = exact_percentiles(
        make_df(session, rows, SCHEMA), ["key"], col("value"), **percentiles
    )
    assert row_multiset(actual_df) == row_multiset(expected)


def test_export_is_globally_sorted_in_filename_order(spark, data_dirs, output_dir):
    export_sorted_history(
        session_with(spark, LARGE_TABLE_SETTINGS), data_dirs["awkward"], output_dir
    )
    files = read_csv_output(output_dir, "history")
    row_numbers = [int(record[0]) for file in files for record in file[1:]]
    assert len(files) > 4
    assert row_numbers == list(range(1, len(row_numbers) + 1))
