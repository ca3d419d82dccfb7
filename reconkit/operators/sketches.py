"""Fast sketch and bitmap checks for tables too large to reconcile often."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    shiftright,
    zeroifnull,
)

from reconkit.functions.conditions import all_not_null
from reconkit.functions.money import MONEY_TYPE
from reconkit.operators.joins import salted_lookup, aggregate_both_sides
from reconkit.operators.skew import TASK_SALT_COLUMN, with_task_salt
from reconkit.scratch import materialize

# 2 ** 14 registers give HyperLogLog a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# A KLL sketch is exact up to this many values; beyond that, its rank error is within 0.15%.
_KLL_SIZE = 2048
_IDS_PER_WORD_LOG = 6


def estimate_distinct_counts(
    source: DataFrame, target: DataFrame, group_col: str, key: str
) -> DataFrame:
    """Estimate distinct keys in the source, the target and their union, per group and for ALL.

    The rows are sketched once; the combined estimates come from merging those sketches.
    """
    partial_sketches = aggregate_both_sides(
        with_task_salt(source.filter(all_not_null(group_col, key))),
        with_task_salt(target.filter(all_not_null(group_col, key))),
        [group_col, TASK_SALT_COLUMN],
        ids=(lambda ids: hll_sketch_agg(ids, _HLL_LOG_REGISTERS), col(key)),
    )
    union_aggs = [
        hll_union_agg(name).alias(name) for name in ("source_ids", "target_ids")
    ]
    group_sketches = partial_sketches.groupBy(group_col).agg(*union_aggs)
    overall_sketches = group_sketches.agg(lit("ALL").alias(group_col), *union_aggs)
    return group_sketches.unionByName(overall_sketches).select(
        group_col,
        hll_sketch_estimate("source_ids").alias("source_ids"),
        hll_sketch_estimate("target_ids").alias("target_ids"),
        hll_sketch_estimate(hll_union("source_ids", "target_ids")).alias(
            "combined_ids"
        ),
    )


def estimate_amount_percentiles(
    df: DataFrame, keys: Sequence[str], amount_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles per group. Each estimate is an amount that occurs in the group.

    The sketch stores integer cents. ``percentile_approx`` uses doubles, which lose precision on
    amounts of more than fifteen digits.
    """
    sketches = (
        with_task_salt(df.filter(all_not_null(amount_col)))
        .groupBy(*keys, TASK_SALT_COLUMN)
        .agg(
            kll_sketch_agg_bigint(
                (col(amount_col) * 100).cast("long"), _KLL_SIZE
            ).alias("sketch")
        )
        .groupBy(*keys)
        .agg(kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"))
        .withColumn("row_count", kll_sketch_get_n_bigint("sketch"))
    )
    cents = kll_sketch_get_quantile_bigint(
        "sketch", lit([pct / 100 for pct in percentiles])
    )
    estimates = arrays_zip(lit(list(percentiles)), cents)
    return sketches.select(
        *keys, "row_count", inline(estimates).alias("pct", "cents")
    ).select(
        *keys,
        "pct",
        "row_count",
        (col("cents").cast("decimal(20,0)") / 100).cast(MONEY_TYPE).alias(amount_col),
    )


def find_heavy_hitters(df: DataFrame, column: str, min_fraction: float) -> DataFrame:
    """Return all values that occur in at least ``min_fraction`` of a column's non-null rows.

    Less frequent values may be included, but none below half of that fraction.
    """
    num_candidates = int(2 / min_fraction) + 1
    # This many counters keep the estimation error below a tenth of ``min_fraction``.
    num_counters = lit(20 * num_candidates)
    sketch = call_function("approx_top_k_accumulate", col(column), num_counters)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), num_counters)
    top_k = call_function("approx_top_k_estimate", merged_sketch, lit(num_candidates))
    return (
        with_task_salt(df.filter(all_not_null(column)))
        .groupBy(TASK_SALT_COLUMN)
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        # Group by a constant: a global aggregation would fail if there were no sketches to merge.
        .groupBy(lit(column))
        .agg(top_k.alias("top"), F.sum("rows").alias("all_rows"))
        .select("all_rows", inline("top").alias("key_value", "estimated_rows"))
        .filter(col("estimated_rows") >= col("all_rows") * 0.75 * min_fraction)
        .select(col("key_value").cast("string"), "estimated_rows")
    )


def screen_missing_ids(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the integer ids missing from the target, each with its ``source_rows`` count.

    Both sides are summarised as bitmaps of 64 consecutive ids per word, and only the words are
    shuffled. Unlike a Bloom filter, a bitmap never saturates, needs no sizing and is exact.
    """

    def to_bitmap_entries(df: DataFrame) -> DataFrame:
        position = pmod(key, lit(1 << _IDS_PER_WORD_LOG)).cast("int")
        mask = call_function("shiftleft", lit(1).cast("long"), position)
        word_index = shiftright(key, _IDS_PER_WORD_LOG)
        return df.filter(all_not_null(key)).select(
            key, word_index.alias("word"), mask.alias("bit")
        )

    bitmaps = aggregate_both_sides(
        to_bitmap_entries(source),
        to_bitmap_entries(target),
        ["word"],
        bits=(bit_or, col("bit")),
    )
    missing_bits = col("source_bits").bitwiseAND(bitwise_not(zeroifnull("target_bits")))
    missing_df = materialize(
        bitmaps.select("word", missing_bits.alias("lost")).filter(col("lost") != 0)
    )
    return (
        salted_lookup(to_bitmap_entries(source), missing_df, ["word"], "inner")
        .filter(col("bit").bitwiseAND(col("lost")) != 0)
        .groupBy(key)
        .agg(count("*").alias("source_rows"))
    )
