"""Test the query plan properties that jobs rely on at production scale."""

import re
from inspect import signature

import pytest
from pyspark.sql.functions import (
    col,
    input_file_name,
    lit,
    nullifzero,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from reconkit import catalog
from reconkit.operators import reconcile
from reconkit.operators.diagnosis import classify_name_mismatches
from reconkit.operators.graphs import find_roots
from reconkit.operators.joins import flag_key_exists, salted_join, semi_join, anti_join
from reconkit.operators.ordering import sort_with_row_numbers, with_lag_and_lead
from reconkit.operators.sampling import digest_sample
from reconkit.operators.skew import COPIES_PER_CHUNK, LARGE_GROUP_SETTING, repeat_rows
from reconkit.scratch import materialize
from reconkit.streaming.arrivals import classify_loads
from tests.support import collect_rows, session_with

JOBS = catalog.jobs()
QUERIES = [
    name for name, job in JOBS.items() if "output_dir" not in signature(job).parameters
]
ROWS = 120_000
KEY = ["trade_id"]

# Scale down the size thresholds so that Spark treats the test data like a large table.
SCALED_DOWN_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    LARGE_GROUP_SETTING: "1000",
}


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def trades(spark, hot: bool):
    """Generate trades with distinct amounts. If ``hot``, every third row has trade ID 0."""
    row_id = col("id")
    trade_id = when(row_id % 3 == 0, 0).otherwise(row_id) if hot else row_id
    amount = pmod(xxhash64(row_id, lit(hot)), 10**15)
    return (
        spark.range(ROWS, numPartitions=16)
        .select(trade_id, amount)
        .toDF("trade_id", "amount")
    )


def rows_per_task(df) -> list[int]:
    return [
        count for _, count in collect_rows(df.groupBy(spark_partition_id()).count())
    ]


def assert_spread_evenly(df) -> None:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    assert len(partition_ids) > ROWS * 0.8
    assert max(partition_ids.value_counts().field("counts").to_pylist()) < ROWS / 8


OPERATORS_ON_A_HOT_KEY = {
    "semi join": lambda skewed, uniform: semi_join(skewed, uniform, KEY),
    "anti join": lambda skewed, uniform: anti_join(
        skewed, uniform.filter("trade_id % 9 = 1"), KEY
    ),
    "flag": lambda skewed, uniform: flag_key_exists(skewed, uniform, KEY, "found"),
    "breaks": lambda skewed, uniform: reconcile.flag_breaks(
        skewed, uniform, KEY, "amount"
    ),
    "mismatches": lambda skewed, uniform: reconcile.find_value_mismatches(
        skewed, uniform, KEY, "amount"
    ),
    "hot source": lambda skewed, uniform: reconcile.find_distinct_mismatches(
        skewed, uniform, KEY, "amount"
    ),
    "hot target": lambda skewed, uniform: reconcile.find_distinct_mismatches(
        uniform, skewed, KEY, "amount"
    ),
    "neighbours": lambda skewed, uniform: with_lag_and_lead(skewed, KEY, ["amount"]),
    "numbering copies": lambda skewed, uniform: sort_with_row_numbers(
        skewed.select(KEY), KEY, "row_no"
    ),
}


@pytest.mark.concurrent
@pytest.mark.parametrize("name", OPERATORS_ON_A_HOT_KEY)
def test_hot_key_is_distributed_across_tasks(spark, name):
    session = session_with(spark, SCALED_DOWN_SETTINGS)
    operator = OPERATORS_ON_A_HOT_KEY[name]
    assert_spread_evenly(
        operator(trades(session, hot=True), trades(session, hot=False))
    )


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "name", ["semi join", "anti join", "flag", "breaks", "mismatches"]
)
def test_duplicate_rows_are_distributed_without_aqe(spark, name):
    session = session_with(
        spark, {**SCALED_DOWN_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    )
    duplicates_df = trades(session, hot=True).withColumn("amount", col("trade_id"))
    assert_spread_evenly(
        OPERATORS_ON_A_HOT_KEY[name](duplicates_df, trades(session, hot=False))
    )


def test_highly_compressible_duplicates_are_distributed_at_default_thresholds(
    spark, tmp_path
):
    row_id, num_rows = col("id"), 3_000_000
    id_exprs = {
        "source": when(row_id % 100 > 0, -1).otherwise(row_id),
        "target": xxhash64(row_id),
    }
    for side, trade_id in id_exprs.items():
        df = spark.range(num_rows, numPartitions=8).select(trade_id.alias("trade_id"))
        df.write.parquet(str(tmp_path / side))
    missing_df = anti_join(
        *(spark.read.parquet(str(tmp_path / side)) for side in id_exprs), KEY
    )
    assert max(rows_per_task(missing_df)) < num_rows / 2


OPERATORS_THAT_PAIR_ROWS = {
    "mismatches": lambda left, right: reconcile.find_value_mismatches(
        left, right, KEY, "amount"
    ),
    "causes": lambda left, right: reconcile.find_distinct_mismatches(
        left, right, KEY, "amount"
    ),
    "names": lambda left, right: classify_name_mismatches(
        left, right, "trade_id", "amount"
    ),
    "any": lambda left, right: salted_join(left, right.toDF("trade_id", "other"), KEY),
}


@pytest.mark.concurrent
@pytest.mark.parametrize("name", OPERATORS_THAT_PAIR_ROWS)
def test_single_key_join_fanout_is_distributed_at_default_thresholds(spark, name):
    session = session_with(spark, {"spark.sql.shuffle.partitions": "16"})
    df = session.range(6000, numPartitions=1).selectExpr(
        "id % 1 AS trade_id", "id AS amount"
    )
    join_sides = df.filter("amount < 3000"), df.filter("amount >= 3000")
    joined_df = OPERATORS_THAT_PAIR_ROWS[name](*join_sides)
    task_row_counts = rows_per_task(joined_df)
    assert sum(task_row_counts) == 3000**2 and max(task_row_counts) < 3000**2 / 4


def test_single_trade_arrival_join_is_distributed_at_default_thresholds(spark):
    session = session_with(spark, {"spark.sql.shuffle.partitions": "16"})
    loads_df = session.range(6000, numPartitions=1).selectExpr(
        "if(id < 3000, 'oracle', 'sqlserver') AS system_name",
        "id % 1 AS trade_id",
        "TIMESTAMP_NTZ '2024-01-08' AS loaded_at",
        "DATE '2024-01-08' AS source_day",
        "id AS amount",
        "1 AS copies",
    )
    mismatches_df = classify_loads(materialize(loads_df)).filter("outcome = 'MISMATCH'")
    written_df = session.read.parquet(*mismatches_df.inputFiles())
    file_row_counts = [
        count
        for _, count in collect_rows(written_df.groupBy(input_file_name()).count())
    ]
    assert mismatches_df.count() == 3000**2 and max(file_row_counts) < 3000**2 / 4


def test_find_roots_distributes_descendants_of_one_root(spark):
    nodes_df = session_with(spark, SCALED_DOWN_SETTINGS).range(
        1, ROWS, numPartitions=16
    )
    parent = when(col("id") % 3 == 0, 0).otherwise(-col("id"))
    roots_df = find_roots(
        nodes_df.select(xxhash64("id").alias("node"), parent.alias("parent"))
    )
    file_row_counts = [
        count for _, count in collect_rows(roots_df.groupBy(input_file_name()).count())
    ]
    assert sum(file_row_counts) == ROWS - 1 and max(file_row_counts) < ROWS / 8


def test_null_keys_are_distributed_across_tasks(spark):
    session = session_with(
        spark, {**SCALED_DOWN_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    )
    null_keys_df = trades(session, hot=True).withColumn(
        "trade_id", nullifzero("trade_id")
    )
    assert_spread_evenly(flag_key_exists(null_keys_df, null_keys_df, KEY, "found"))


def test_matching_duplicates_do_not_cause_join_fanout(spark):
    duplicates_df = spark.range(3_000_000).selectExpr(
        "id % 1 AS trade_id", "id % 1 AS v"
    )
    assert reconcile.find_value_mismatches(
        duplicates_df, duplicates_df, KEY, "v"
    ).isEmpty()


def test_top_mismatches_avoids_generating_all_pairs(spark):
    df = spark.range(300_000).selectExpr("id % 1 AS trade_id", "id AS v")
    top_df = reconcile.find_top_mismatches(df, df, KEY, "v", 2)
    assert collect_rows(top_df) == [
        (1, 0, 0, 299_999, 299_999),
        (2, 0, 299_999, 0, 299_999),
    ]


def test_sample_applies_partial_group_limit_before_shuffle(spark):
    df = trades(spark, hot=False).withColumn("desk_id", col("trade_id") % 3)
    plan = executed_plan(digest_sample(df, "desk_id", "trade_id", 25))
    assert re.search("WindowGroupLimit .*Partial", plan)


def test_repeat_rows_distributes_copies_across_tasks(spark):
    num_copies = 20 * COPIES_PER_CHUNK + 1
    repeated_df = repeat_rows(
        spark.range(1).withColumn("copies", lit(num_copies)), "copies"
    )
    task_row_counts = rows_per_task(repeated_df)
    assert sum(task_row_counts) == num_copies and max(task_row_counts) < num_copies / 2


@pytest.mark.concurrent
@pytest.mark.parametrize("name", QUERIES)
def test_queries_avoid_cartesian_joins_and_python_udfs(spark, data_dirs, name):
    plan = executed_plan(JOBS[name](spark, data_dirs["awkward"]))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|InArrow", plan)


@pytest.mark.parametrize(
    ("name", "columns_read"),
    [
        ("duplicate_trade_ids", {"trade_id"}),
        ("amount_mismatches", {"trade_id", "trade_ref", "amount"}),
        ("net_positions_by_desk", {"commodity", "desk_id", "direction", "amount"}),
        ("failed_row_counts", {"system_name"}),
    ],
)
def test_unused_columns_are_pruned(spark, data_dirs, name, columns_read):
    scans = re.findall(
        r"FileScan parquet \[(.*?)]",
        executed_plan(JOBS[name](spark, data_dirs["small"])),
    )
    assert set(re.findall(r"(\w+)#", ",".join(scans))) == columns_read


@pytest.mark.parametrize(
    ("name", "pushed_filter"),
    [
        ("trades_of_commodity", "EqualTo(commodity,COPPER)"),
        ("reconcile_settlements", "EqualTo(system_name,oracle)"),
        ("scd2_classify_changes", "EqualTo(is_current,true)"),
        ("cleaned_enriched_trades", "IsNotNull(amount)"),
    ],
)
def test_filters_are_pushed_down(spark, data_dirs, name, pushed_filter):
    assert pushed_filter in executed_plan(JOBS[name](spark, data_dirs["small"]))


def test_commodities_are_broadcast_only_below_threshold(spark, data_dirs):
    job = JOBS["cleaned_enriched_trades"]
    low_threshold_session = session_with(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}
    )
    assert "Broadcast" in executed_plan(job(spark, data_dirs["small"]))
    assert "Broadcast" not in executed_plan(
        job(low_threshold_session, data_dirs["small"])
    )
