"""Helpers for detecting data skew and distributing rows evenly across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    sqrt,
)

from reconkit.scratch import materialize_small

# Session setting for the skew threshold. Groups with at most this many rows run in a single task.
LARGE_GROUP_SETTING = "spark.reconkit.largeGroupRows"
_LARGE_GROUP_DEFAULT = "100000"
_SAMPLE_ROWS_PER_LARGE_GROUP = 400
# This many splits per shuffle partition distribute a group evenly; more would only replicate the
# matching rows on the other side of the join.
_SPLITS_PER_PARTITION = 8

SPLIT_COUNT_COLUMN = "_pieces"
TASK_SALT_COLUMN = "_lane"
_NUM_TASK_SALTS = 1000
COPIES_PER_CHUNK = 100_000
_MAX_INLINE_COPIES = 16


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def large_group_threshold(df: DataFrame) -> int:
    return max(
        1, int(df.sparkSession.conf.get(LARGE_GROUP_SETTING, _LARGE_GROUP_DEFAULT))
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, based on input file sizes. It overestimates after a join."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def repartition_if_few_files(
    df: DataFrame, batch_df: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` if its file scan has fewer partitions than there are cores.

    Use this before work that costs much more than a shuffle: Spark cannot split multi-line CSV
    files across tasks and does not split small ones. For a stream, pass a batch read of its
    directory as ``batch_df``, which is inspected instead.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    plan = (df if batch_df is None else batch_df)._jdf.queryExecution().sparkPlan()
    scan = plan.collectLeaves().head().execute()
    return df if scan.getNumPartitions() >= num_cores else df.repartition(num_cores)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int | None = None
) -> DataFrame | None:
    """Return the hot keys with their split counts in ``SPLIT_COUNT_COLUMN``, or None if no skew.

    A key is hot above ``threshold`` rows, which defaults to the session setting. At most one key
    per shuffle partition is returned, since a group outside the n largest fits in one of n equal
    partitions, so the result has a broadcast hint. Group sizes are estimated from a sample, which
    affects only how rows are assigned to tasks, never the output.
    """
    threshold = threshold or large_group_threshold(df)
    fraction = min(1.0, _SAMPLE_ROWS_PER_LARGE_GROUP / threshold)
    max_splits = lit(_SPLITS_PER_PARTITION * shuffle_partitions(df))
    hot_keys = materialize_small(
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(ceil(count("*") / (fraction * threshold)).alias(SPLIT_COUNT_COLUMN))
        .filter(col(SPLIT_COUNT_COLUMN) > 1)
        .orderBy(desc(SPLIT_COUNT_COLUMN))
        .limit(shuffle_partitions(df))
        .withColumn(
            SPLIT_COUNT_COLUMN, least(SPLIT_COUNT_COLUMN, max_splits).cast("int")
        )
    )
    return None if hot_keys is None else broadcast(hot_keys)


def estimate_key_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Estimate ``left_rows`` and ``right_rows`` for each key found in a sample of both tables."""
    fraction = min(
        1.0, (_SAMPLE_ROWS_PER_LARGE_GROUP / large_group_threshold(left)) ** 0.5
    )
    combined_df = left.select(*keys, lit("left").alias("_side")).unionByName(
        right.select(*keys, lit("right").alias("_side"))
    )
    # If a side has no sampled rows for a key, assume the largest count the sample could miss.
    estimates = [
        (greatest(count_if(col("_side") == side), lit(1)) / fraction).alias(
            f"{side}_rows"
        )
        for side in ("left", "right")
    ]
    return combined_df.sample(fraction, seed=0).groupBy(*keys).agg(*estimates)


def find_hot_join_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Like ``find_hot_keys``, but for join keys where ``left_rows * right_rows`` is too large.

    Each key gets split counts ``left_pieces`` and ``right_pieces`` to divide its pairs into blocks.
    """
    threshold = large_group_threshold(counts)
    num_partitions = shuffle_partitions(counts)
    left_rows = col("left_rows").cast("double")
    right_rows = col("right_rows")
    num_pairs = left_rows * right_rows
    hot_keys = materialize_small(
        counts.filter(num_pairs > threshold)
        .orderBy(num_pairs.desc())
        .limit(num_partitions)
    )
    if hot_keys is None:
        return None
    num_blocks = least(
        num_pairs / threshold, lit(_SPLITS_PER_PARTITION * num_partitions)
    )
    left_splits = ceil(least(num_blocks, sqrt(num_blocks * left_rows / right_rows)))
    splits = left_splits.alias("left_pieces"), ceil(num_blocks / left_splits).alias(
        "right_pieces"
    )
    return broadcast(hot_keys.select(*keys, *splits))


def with_task_salt(df: DataFrame) -> DataFrame:
    """Add a salt column that maps each input partition to one of ``_NUM_TASK_SALTS`` values.

    Shuffling by this salt distributes even identical rows. When each task builds one sketch per
    group, merging by salt first also keeps a single task from having to merge all the sketches.
    """
    return df.withColumn(TASK_SALT_COLUMN, spark_partition_id() % _NUM_TASK_SALTS)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, and drop that column.

    This is the inverse of counting identical rows. Small counts are expanded without a shuffle.
    Large counts are split into chunks and repartitioned first. The partition count is explicit
    because the chunks are tiny until expanded, and Spark would otherwise coalesce them back into
    one partition.
    """
    low_count_df = df.filter(col(count_col).between(1, _MAX_INLINE_COPIES))
    high_count_df = df.filter(col(count_col) > _MAX_INLINE_COPIES)
    remaining_counts = sequence(col(count_col), lit(1), lit(-COPIES_PER_CHUNK))
    chunks = with_task_salt(
        high_count_df.withColumn(count_col, explode(remaining_counts))
    )
    repartitioned_df = chunks.repartition(shuffle_partitions(df), *chunks.columns).drop(
        TASK_SALT_COLUMN
    )
    copy_ids = sequence(lit(1), least(col(count_col), lit(COPIES_PER_CHUNK)))
    return (
        low_count_df.unionByName(repartitioned_df)
        .withColumn(count_col, explode(copy_ids))
        .drop(count_col)
    )
