"""Size-balanced sharding by range partitioning on sampled split points.

Each record gets a 64-bit key. Keys are sampled in proportion to record size, the sample quantiles
become split points, and exact statistics are computed for the resulting ranges. Oversized ranges
are resampled and split until none remain. Each shard is a run of consecutive ranges. Only samples
and range statistics are collected to the driver, and their size depends on the number of shards
and shuffle partitions, not on the number of records.

A key holds a hash of the record's group in its high bits and a hash of its id in its low bits.
Records in a group are therefore contiguous, and are only split if the group alone is too large
for a range.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    get,
    lit,
    nullifzero,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    struct,
    xxhash64,
)

from reconkit.llm.arrays import limit_arrow_batch_size, lengths_to_offsets
from reconkit.llm.columns import long_array_literal, text_or_empty
from reconkit.operators.skew import shuffle_partitions
from reconkit.scratch import materialize

RECORD_OVERHEAD = 8
TOLERANCE = 0.005

_ID_BITS = 24
_RANGES_PER_TASK = 2
_SAMPLES_PER_SPLIT = 16
_MAX_BOUNDARY_SPLITS = 16
_MAX_PASSES = 12


@dataclass(frozen=True)
class KeyRanges:
    """Sorted, non-empty key ranges with their min and max keys, row counts and total sizes."""

    least: np.ndarray
    greatest: np.ndarray
    rows: np.ndarray
    sizes: np.ndarray

    @property
    def splitters(self) -> np.ndarray:
        return self.least[1:]

    def shard_at(self, fraction: float, num_shards: int) -> np.ndarray:
        """Return the ideal shard for the byte at ``fraction`` of the way through each range."""
        offsets = lengths_to_offsets(self.sizes)[:-1] + fraction * (self.sizes - 1)
        return (offsets * num_shards / self.sizes.sum()).astype(np.int64)

    def task(self, num_tasks: int) -> np.ndarray:
        """Assign consecutive ranges to tasks, weighting bytes and row counts equally."""
        load = (self.sizes / self.sizes.sum() + self.rows / max(1, self.rows.sum())) / 2
        return ((np.cumsum(load) - load / 2) * num_tasks).astype(np.int64)


def text_size(text_col: str = "text") -> Column:
    """Return the text's size in UTF-8 bytes (0 for null) plus the per-record framing overhead."""
    return octet_length(text_or_empty(text_col)).cast("long") + RECORD_OVERHEAD


def assign_shards(
    records: DataFrame,
    num_shards: int,
    size: Column | None = None,
    group_col: str = "text",
    id_col: str = "doc_id",
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, a contiguous zero-based position within the shard.

    ``size`` defaults to ``text_size()`` and is clamped to at least 1. A shard deviates from the
    mean size by at most ``tolerance`` times the mean or the largest record size, whichever is
    greater. Null groups and ids are treated as ordinary values. Rows with the same group and id
    count as one record but get separate slots. Shards may be empty if there are too few records.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    limit_arrow_batch_size(records.sparkSession)
    key = shiftleft(xxhash64(group_col), _ID_BITS) + pmod(
        xxhash64(id_col), 1 << _ID_BITS
    )
    size = F.greatest((text_size() if size is None else size).cast("long"), lit(1))
    keys = materialize(records.select(key.alias("key"), size.alias("size")))
    ranges = find_ranges(keys, num_shards, tolerance)

    range_to_shard = ranges.shard_at(0.5, num_shards)
    num_tasks = shuffle_partitions(records)
    row_offsets = lengths_to_offsets(ranges.rows)[:-1]
    slot_offsets = (
        row_offsets - row_offsets[np.searchsorted(range_to_shard, range_to_shard)]
    )
    index_in_range = (
        row_number().over(Window.partitionBy("task", "range").orderBy("key")) - 1
    )
    assigned_record = (
        col("record")
        .withField(
            "shard", get(long_array_literal(range_to_shard), "range").cast("int")
        )
        .withField(
            "slot", get(long_array_literal(slot_offsets), "range") + col("place")
        )
    )
    return (
        records.select(struct("*").alias("record"), key.alias("key"))
        .withColumn("range", _find_range_index(col("key"), ranges.splitters))
        .withColumn(
            "task", get(long_array_literal(ranges.task(num_tasks)), "range").cast("int")
        )
        .repartitionById(num_tasks, "task")
        .withColumn("place", index_in_range)
        .select(assigned_record.alias("record"))
        .select("record.*")
    )


def write_shards(
    records: DataFrame, path: str, num_shards: int, **options: object
) -> None:
    """Write records as Parquet partitioned by ``shard``. ``path`` must not already exist."""
    assigned = assign_shards(records, num_shards, **options)
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_ranges(keys: DataFrame, num_shards: int, tolerance: float) -> KeyRanges:
    """Split the ``key`` space until no splittable range exceeds its ``size`` limit."""
    totals = keys.agg(
        F.min("key"), F.max("key"), count("*"), F.sum("size"), F.max("size")
    ).first()
    *stats, max_record_size = (1 if stat is None else stat for stat in totals)
    ranges = KeyRanges(*(np.array([stat]) for stat in stats))
    max_deviation = max(max_record_size, tolerance * ranges.sizes[0] / num_shards)
    min_ranges = _RANGES_PER_TASK * max(num_shards, shuffle_partitions(keys))
    for attempt in range(_MAX_PASSES):
        split_counts = _compute_split_counts(
            ranges, num_shards, max_deviation, min_ranges
        )
        if not split_counts.any():
            break
        split_points = np.union1d(
            ranges.splitters, _sample_split_points(keys, ranges, split_counts, attempt)
        )
        ranges = _compute_range_stats(keys, split_points)
    return ranges


def _compute_split_counts(
    ranges: KeyRanges, num_shards: int, max_deviation: float, min_ranges: int
) -> np.ndarray:
    """Return the number of subranges to split each range into, or 0 to leave it unchanged.

    A range is oversized if it has too many bytes or rows for one task, or if it spans a shard
    boundary and is larger than ``max_deviation``.
    """
    load = np.maximum(
        ranges.sizes / max(ranges.sizes.sum() / min_ranges, max_deviation),
        ranges.rows / max(ranges.rows.sum() / min_ranges, 10_000),
    )
    spans_boundary = ranges.shard_at(0, num_shards) != ranges.shard_at(1, num_shards)
    boundary_load = np.minimum(
        spans_boundary * ranges.sizes / max_deviation, _MAX_BOUNDARY_SPLITS / 2
    )
    load = np.maximum(load, boundary_load)
    return np.ceil(2 * load).astype(np.int64) * (
        (load > 1) & (ranges.least < ranges.greatest)
    )


def _sample_split_points(
    keys: DataFrame, ranges: KeyRanges, split_counts: np.ndarray, seed: int
) -> np.ndarray:
    """Return split points at the quantiles of a size-weighted sample of each range to be split."""
    sample_counts = split_counts * _SAMPLES_PER_SPLIT
    bytes_per_sample = (split_counts > 0) * np.maximum(
        1, ranges.sizes // np.maximum(sample_counts, 1)
    )
    stride = nullifzero(get(long_array_literal(bytes_per_sample), "range"))
    sample = (
        keys.withColumn("range", _find_range_index(col("key"), ranges.splitters))
        .filter(pmod(xxhash64("key", lit(seed)), stride) < col("size"))
        .groupBy("range", "key")
        .agg(F.sum(F.greatest("size", stride)).alias("weight"))
        .toArrow()
        .sort_by("key")
    )
    range_ids, sampled_keys, weights = (column.to_numpy() for column in sample.columns)
    split_points = [np.empty(0, np.int64)]
    for range_id in np.unique(range_ids):
        range_slice = slice(*np.searchsorted(range_ids, [range_id, range_id + 1]))
        cum_weights = np.cumsum(weights[range_slice])
        quantiles = cum_weights[-1] * (
            np.arange(1, split_counts[range_id]) / split_counts[range_id]
        )
        quantile_keys = sampled_keys[range_slice][
            np.searchsorted(cum_weights, quantiles)
        ]
        is_single_group = (
            ranges.least[range_id] >> _ID_BITS == ranges.greatest[range_id] >> _ID_BITS
        )
        alignment = 1 if is_single_group else 1 << _ID_BITS
        starts = quantile_keys - quantile_keys % alignment
        # Also split after a skewed group, to isolate it even when it is first in the range.
        is_skewed = (starts <= ranges.least[range_id]) | (
            np.diff(starts, append=0) == 0
        )
        split_points += [starts, starts[is_skewed] + alignment]
    return np.concatenate(split_points)


def _compute_range_stats(keys: DataFrame, split_points: np.ndarray) -> KeyRanges:
    stats = (
        keys.groupBy(_find_range_index(col("key"), split_points).alias("range"))
        .agg(F.min("key"), F.max("key"), count("*"), F.sum("size"))
        .toArrow()
        .sort_by("range")
    )
    return KeyRanges(*(column.to_numpy() for column in stats.columns[1:]))


def _find_range_index(key: Column, split_points: np.ndarray) -> Column:
    @arrow_udf("int")
    def search(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(split_points, keys.to_numpy(), "right"), pa.int32()
        )

    return search(key)
