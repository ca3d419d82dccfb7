"""Exact order statistics that, unlike Spark's ``median``, never hold a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    percentile_approx,
    try_divide,
    when,
)

from reconkit.functions.conditions import all_not_null
from reconkit.operators.joins import salted_lookup
from reconkit.operators.ordering import compute_running_totals
from reconkit.operators.skew import TASK_SALT_COLUMN, with_task_salt
from reconkit.scratch import materialize

_SKETCH_ACCURACY = 2000
# Four times the maximum rank error of a sketch with this accuracy.
_BRACKET_MARGIN = 4 / _SKETCH_ACCURACY


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: Column, **percentiles: int
) -> DataFrame:
    """Compute each named percentile p per group: the value at rank ceil(n * p / 100) of n values.

    The first pass uses a sketch to bound each percentile. The second counts rows by distinct value
    inside the bounds and by range outside them, so the result is exact while very few values are
    shuffled.
    """
    values_df = df.select(*keys, value.alias("value")).filter(all_not_null("value"))
    approx_value = col("value").cast("double")
    lows_reached = sum(
        (approx_value >= col(f"_low_{name}")).cast("int") for name in percentiles
    )
    highs_passed = sum(
        (approx_value > col(f"_high_{name}")).cast("int") for name in percentiles
    )
    counts = materialize(
        salted_lookup(
            values_df,
            _estimate_percentile_bounds(values_df, keys, percentiles),
            keys,
            "inner",
            match_nulls=True,
        )
        .groupBy(
            *keys,
            (lows_reached + highs_passed).alias("zone"),
            when(lows_reached > highs_passed, col("value")).alias("value"),
        )
        .agg(count("*").alias("rows"))
    )

    def get_percentile(pct: int) -> Column:
        rank_reached = col("running_rows") * 100 >= col("total_rows") * pct
        return min_by("value", when(rank_reached, col("running_rows")))

    return (
        compute_running_totals(counts, keys, ["zone", "value"], ["rows"])
        .groupBy(*keys)
        .agg(*[get_percentile(pct).alias(name) for name, pct in percentiles.items()])
    )


def _estimate_percentile_bounds(
    df: DataFrame, keys: Sequence[str], percentiles: dict[str, int]
) -> DataFrame:
    """Bound each group's percentiles by the minimum and maximum of its per-salt estimates."""
    probabilities = [
        min(max(pct / 100 + margin, 0.0), 1.0)
        for pct in percentiles.values()
        for margin in (-_BRACKET_MARGIN, _BRACKET_MARGIN)
    ]
    quantiles = percentile_approx(
        col("value").cast("double"), probabilities, _SKETCH_ACCURACY
    )
    bounds = [
        agg_func(col("edges")[2 * index + offset]).alias(f"{prefix}_{name}")
        for index, name in enumerate(percentiles)
        for offset, (agg_func, prefix) in enumerate([(F.min, "_low"), (F.max, "_high")])
    ]
    per_salt_df = (
        with_task_salt(df)
        .groupBy(*keys, TASK_SALT_COLUMN)
        .agg(quantiles.alias("edges"))
    )
    return materialize(per_salt_df.groupBy(*keys).agg(*bounds))


def find_outliers(
    df: DataFrame, keys: Sequence[str], value: str, factor: int
) -> DataFrame:
    """Return rows more than ``factor`` median absolute deviations (MAD) from their group's median.

    Groups with a MAD of zero, where most values are equal, produce no outliers.
    """
    df = df.filter(all_not_null(*keys, value))
    median_col = f"median_{value}"
    mad_col = "median_deviation"
    deviation = F.abs(col(value) - col(median_col))
    # Materialize the per-group tables so their size is known and the joins avoid shuffling ``df``.
    medians = materialize(exact_percentiles(df, keys, col(value), **{median_col: 50}))
    mads = exact_percentiles(
        salted_lookup(df, medians, keys), keys, deviation, **{mad_col: 50}
    )
    group_stats = materialize(medians.join(mads.filter(col(mad_col) > 0), list(keys)))
    return salted_lookup(df, group_stats, keys, "inner").filter(
        deviation > col(mad_col) * factor
    )


def compute_ks_statistics(
    source: DataFrame, target: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Compute the two-sample Kolmogorov-Smirnov statistic ``max_gap`` for groups on both sides."""
    count_cols = ["source_rows", "target_rows"]

    def tag_side(df: DataFrame, count_col: str) -> DataFrame:
        indicators = [lit(int(name == count_col)).alias(name) for name in count_cols]
        return df.filter(all_not_null(*keys, value)).select(*keys, value, *indicators)

    combined_df = tag_side(source, "source_rows").unionByName(
        tag_side(target, "target_rows")
    )
    source_cdf, target_cdf = (
        try_divide(f"running_{n}", f"total_{n}") for n in count_cols
    )
    return (
        compute_running_totals(combined_df, keys, [value], count_cols)
        .groupBy(*keys)
        .agg(
            *[F.sum(name).alias(name) for name in count_cols],
            F.max(F.abs(source_cdf - target_cdf)).alias("max_gap"),
        )
        .filter(all_not_null("max_gap"))
    )
