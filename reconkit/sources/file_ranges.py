"""Range partitioning by integer ID, with min/max file pruning for lookups."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    lit,
    when,
    xxhash64,
)

from reconkit.operators.skew import large_group_threshold, shuffle_partitions

# Null IDs are treated as the minimum long value.
_MIN_LONG = -(2**63)


def range_partition_by_id(df: DataFrame, id_column: str, row_count: int) -> DataFrame:
    """Range-partition and sort rows by ID. A skewed ID may span several partitions."""
    num_partitions = min(
        shuffle_partitions(df), 1 + row_count // large_group_threshold(df)
    )
    partitioned_df = df.repartitionByRange(
        num_partitions, id_column, xxhash64(*df.columns)
    )
    return partitioned_df.sortWithinPartitions(id_column)


def collect_id_ranges(scan_df: DataFrame, id_column: str) -> dict[str, list[int]]:
    """Return the min and max ID by file name for a single ``range_partition_by_id`` output."""
    ids = _id_sort_key(id_column)
    file_stats_df = scan_df.groupBy("_metadata.file_name").agg(F.min(ids), F.max(ids))
    return {name: id_range for name, *id_range in file_stats_df.collect()}


def prune_files(
    lookup_df: DataFrame, id_column: str, ranges: Mapping[str, Sequence[int]]
) -> list[str]:
    """Return the files whose range contains at least one ID in ``lookup_df``.

    The range bounds split the IDs into intervals, each entirely inside or outside any given range,
    so only one representative ID per interval is collected to the driver.
    """
    bounds = sorted({bound for id_range in ranges.values() for bound in id_range})
    ids = _id_sort_key(id_column)
    bounds_col = from_json(lit(json.dumps(bounds)), "array<bigint>")

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(get(bounds_col, index + step - 1) < ids, index + step).otherwise(
            index
        )

    step_sizes = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    insertion_index = aggregate(lit(step_sizes), lit(0), binary_search_step)
    intervals = lookup_df.withColumn("_below", insertion_index).groupBy(
        "_below", get(bounds_col, "_below") == ids
    )
    probe_ids = sorted(row[-1] for row in intervals.agg(F.min(ids)).collect())
    return [
        path
        for path, (min_id, max_id) in ranges.items()
        if bisect_left(probe_ids, min_id) < bisect_left(probe_ids, max_id + 1)
    ]


def _id_sort_key(id_column: str) -> Column:
    return coalesce(col(id_column).cast("long"), lit(_MIN_LONG))
