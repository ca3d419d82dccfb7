"""Skew-aware row numbers, lag/lead values and running totals for groups of any size.

A window processes each group in a single task, which works for all but the largest groups. Those
are range-partitioned by key and sort order into slices of roughly equal size. The window runs
within each slice, and a small carryover table supplies the state needed from the other slices. That
table has at most two rows per shuffle partition regardless of data size, so it is safe to broadcast
and to process with an unpartitioned window.

Range boundaries are sampled and can change between evaluations, so sliced rows are materialized
before use. These functions therefore trigger Spark jobs eagerly and scan ``df`` more than once:
materialize inputs that are expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from reconkit.operators.joins import lookup
from reconkit.operators.skew import (
    find_hot_keys,
    large_group_threshold,
    shuffle_partitions,
)
from reconkit.scratch import checkpoint, materialize

# Spark pads part file numbers to five digits, so any more files would not sort correctly by name.
_MAX_SORTED_FILES = 100_000
_SLICE_COL = "_slice"


def compute_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Sum ``columns`` per group and ``order_by`` value, adding ``running_`` and ``total_<column>``.

    If ``keys`` is empty, the whole table is one group. The columns must not be null.
    """
    sum_exprs = [F.sum(name).alias(name) for name in columns]

    def build_window_exprs(group_window: WindowSpec) -> dict[str, Column]:
        running_window = group_window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            **{f"running_{name}": F.sum(name).over(running_window) for name in columns},
            **{f"total_{name}": F.sum(name).over(group_window) for name in columns},
        }

    def compute_across_slices(sliced_df: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(*keys)
        carryover_exprs, adjusted_exprs = {}, {}
        for name in columns:
            running_col = f"running_{name}"
            total_col = f"total_{name}"
            carryover_exprs[running_col] = F.sum(name).over(
                group_window.orderBy(_SLICE_COL)
            ) - col(name)
            carryover_exprs[total_col] = F.sum(name).over(group_window)
            adjusted_exprs[running_col] = col(running_col) + _carried(running_col)
            adjusted_exprs[total_col] = _carried(total_col)
        return _apply_slice_carryover(
            sliced_df,
            keys,
            build_window_exprs,
            sum_exprs,
            carryover_exprs,
            adjusted_exprs,
        )

    return _apply_skew_aware_window(
        df,
        keys,
        order_by,
        lambda subset_df: subset_df.groupBy(*keys, *order_by).agg(*sum_exprs),
        build_window_exprs,
        compute_across_slices,
    )


def with_lag_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return distinct rows with ``place`` (row number), ``previous`` (lag) and ``following`` (lead).

    Lag and lead are structs of ``order_by`` and any extra ``columns``, and null at group
    boundaries. Row numbers start at 1 per group. A group's distinct rows must differ in ``order_by``.
    """
    row_struct = struct(*order_by, *columns)

    def build_window_exprs(group_window: WindowSpec) -> dict[str, Column]:
        ordered_window = group_window.orderBy(*order_by)
        return {
            "place": F.sum(lit(1)).over(
                ordered_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "previous": lag(row_struct).over(ordered_window),
            "following": lead(row_struct).over(ordered_window),
        }

    def compute_across_slices(sliced_df: DataFrame) -> DataFrame:
        slice_window = Window.partitionBy(*keys).orderBy(_SLICE_COL)
        summary_exprs = [
            count("*").alias("_rows"),
            F.min(row_struct).alias("_first"),
            F.max(row_struct).alias("_last"),
        ]
        carryover_exprs = {
            "place": F.sum("_rows").over(slice_window) - col("_rows"),
            "previous": lag("_last").over(slice_window),
            "following": lead("_first").over(slice_window),
        }
        adjusted_exprs = {
            "place": col("place") + _carried("place"),
            "previous": coalesce("previous", _carried("previous")),
            "following": coalesce("following", _carried("following")),
        }
        return _apply_slice_carryover(
            sliced_df,
            keys,
            build_window_exprs,
            summary_exprs,
            carryover_exprs,
            adjusted_exprs,
        )

    return _apply_skew_aware_window(
        df,
        keys,
        order_by,
        lambda subset_df: subset_df.distinct(),
        build_window_exprs,
        compute_across_slices,
    )


def sort_with_row_numbers(
    df: DataFrame, order_by: Sequence[str], row_number_col: str
) -> DataFrame:
    """Sort a table globally and number its rows from 1, in one shuffle.

    The result is partitioned in sort order, so its output files are in order by name.
    """
    # Break ties by input partition so that large runs of identical rows can span multiple slices.
    sort_key = [*order_by, "_origin"]
    num_slices = 1 + df.count() // large_group_threshold(df)
    sliced_df = checkpoint(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(
            min(num_slices, shuffle_partitions(df), _MAX_SORTED_FILES), *sort_key
        )
        .sortWithinPartitions(*sort_key)
        .select(
            *df.columns,
            spark_partition_id().alias(_SLICE_COL),
            monotonically_increasing_id().alias("_serial"),
        )
    )
    preceding_count = F.sum("_rows").over(Window.orderBy(_SLICE_COL)) - col("_rows")
    offsets = (
        sliced_df.groupBy(_SLICE_COL)
        .agg(count("*").alias("_rows"), F.min("_serial").alias("_first_serial"))
        .select(
            _SLICE_COL, (preceding_count + 1 - col("_first_serial")).alias("_shift")
        )
    )
    row_number = (col("_serial") + col("_shift")).alias(row_number_col)
    return sliced_df.join(broadcast(offsets), _SLICE_COL).select(
        row_number, *df.columns
    )


def _apply_skew_aware_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    merge_ties: Callable[[DataFrame], DataFrame],
    build_window_exprs: Callable[[WindowSpec], dict[str, Column]],
    compute_across_slices: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute window columns directly for regular groups, and across slices for hot keys."""

    def apply_group_window(subset_df: DataFrame) -> DataFrame:
        return merge_ties(subset_df.repartition(*keys)).withColumns(
            build_window_exprs(Window.partitionBy(*keys))
        )

    def apply_sliced_window(subset_df: DataFrame) -> DataFrame:
        partitioned_df = merge_ties(subset_df).repartitionByRange(*keys, *order_by)
        return compute_across_slices(
            materialize(partitioned_df.withColumn(_SLICE_COL, spark_partition_id()))
        )

    if not keys:
        return apply_sliced_window(df)
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return apply_group_window(df)
    regular_df = lookup(df, hot_keys, keys, "left_anti", match_nulls=True)
    skewed_df = lookup(df, hot_keys, keys, "left_semi", match_nulls=True)
    return apply_group_window(regular_df).unionByName(apply_sliced_window(skewed_df))


def _apply_slice_carryover(
    sliced_df: DataFrame,
    keys: Sequence[str],
    build_window_exprs: Callable[[WindowSpec], dict[str, Column]],
    summary_exprs: Sequence[Column],
    carryover_exprs: dict[str, Column],
    adjusted_exprs: dict[str, Column],
) -> DataFrame:
    """Compute window columns per slice, then adjust them with carryover from the slice summaries."""
    carryover_struct = struct(
        [value.alias(name) for name, value in carryover_exprs.items()]
    ).alias("_carried")
    carryover_df = (
        sliced_df.groupBy(_SLICE_COL, *keys)
        .agg(*summary_exprs)
        .select(_SLICE_COL, *keys, carryover_struct)
    )
    windowed_df = sliced_df.withColumns(
        build_window_exprs(Window.partitionBy(_SLICE_COL, *keys))
    )
    joined_df = lookup(
        windowed_df, broadcast(carryover_df), [_SLICE_COL, *keys], match_nulls=True
    )
    return joined_df.withColumns(adjusted_exprs).drop(_SLICE_COL, "_carried")


def _carried(name: str) -> Column:
    return col("_carried")[name]
