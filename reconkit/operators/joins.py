"""Skew-aware joins that distribute hot keys across multiple tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from operator import eq

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from reconkit.functions.conditions import all_of
from reconkit.operators.skew import (
    SPLIT_COUNT_COLUMN,
    fits_broadcast,
    find_hot_keys,
    find_hot_join_keys,
    estimate_key_counts,
    shuffle_partitions,
)
from reconkit.scratch import materialize

Measure = tuple[Callable[[Column], Column], Column]

_SALT_COL = "_salt"


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join on ``keys``, preserving the column order of ``rows``. Null-safe if ``match_nulls``."""
    equals = equal_null if match_nulls else eq
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = all_of(
        equals(col(key), col(alias)) for key, alias in aliases.items()
    )
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Run ``lookup`` with salting to handle skewed keys or heavily duplicated ``rows``.

    Rows with a hot key are salted by input partition id, which is stable across task retries, and
    the matching ``table`` rows are replicated for every salt. Adaptive query execution alone is not
    enough: it measures partitions in compressed bytes, and duplicates compress to almost nothing.

    Unless one side is small, this eagerly scans the keys of ``rows``. A streaming DataFrame cannot
    be scanned in advance, so it is joined without salting.
    """
    hot_keys = (
        None if rows.isStreaming or fits_broadcast(table) else find_hot_keys(rows, keys)
    )
    if hot_keys is None:
        return lookup(rows, table, keys, how, match_nulls=match_nulls)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            lookup(df, hot_keys, keys, match_nulls=True)
            .withColumn(_SALT_COL, salt)
            .drop(SPLIT_COUNT_COLUMN)
        )

    num_salts = coalesce(SPLIT_COUNT_COLUMN, lit(1))
    rows = with_salt(rows, spark_partition_id() % num_salts)
    table = with_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return lookup(rows, table, [*keys, _SALT_COL], how, match_nulls=match_nulls).drop(
        _SALT_COL
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, salting both sides for keys with high fan-out.

    Each hot key is split into a grid of salt buckets: rows from one side are replicated across one
    grid row, and rows from the other across one grid column. Hot keys are detected eagerly. Pass
    ``key_counts`` if they are available more cheaply than by running ``estimate_key_counts`` here.
    """
    hot_keys = find_hot_join_keys(
        estimate_key_counts(left, right, keys) if key_counts is None else key_counts,
        keys,
    )
    if hot_keys is None:
        return lookup(left, right, keys, "inner")
    salted_keys = [*keys, "_left", "_right"]

    def salt_and_replicate(
        rows: DataFrame, this_side: str, other_side: str
    ) -> DataFrame:
        num_salts = {
            side: coalesce(f"{side}_pieces", lit(1)) for side in (this_side, other_side)
        }
        row_hash = xxhash64(spark_partition_id(), *rows.columns)
        return (
            lookup(rows, hot_keys, keys)
            .withColumn(f"_{this_side}", pmod(row_hash, num_salts[this_side]))
            .withColumn(
                f"_{other_side}", explode(sequence(lit(0), num_salts[other_side] - 1))
            )
            .drop("left_pieces", "right_pieces")
            # Fix the partition count, or Spark would coalesce the buckets as their input is small.
            .repartition(shuffle_partitions(rows), *salted_keys)
        )

    salted_dfs = salt_and_replicate(left, "left", "right"), salt_and_replicate(
        right, "right", "left"
    )
    return lookup(*salted_dfs, salted_keys, "inner").drop("_left", "_right")


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs at least once in ``other``. Null keys never match."""
    return salted_lookup(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with no matching key in ``other``, the complement of ``semi_join``."""
    return salted_lookup(rows, other.select(*keys).distinct(), keys, "left_anti")


def flag_key_exists(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in ``other``."""
    existing_keys = other.select(*keys).distinct().withColumn(flag_col, lit(True))
    return salted_lookup(rows, existing_keys, keys).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def flag_key_exists_in_large_table(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Run ``flag_key_exists``, optimised for an ``other`` that is much larger than ``rows``.

    ``rows`` is materialized first so that Spark knows its size. If its keys are small enough to
    broadcast, ``other`` is scanned without being shuffled.
    """
    rows = materialize(rows)
    return flag_key_exists(
        rows, semi_join(other.select(*keys), rows, keys), keys, flag_col
    )


def aggregate_both_sides(
    source: DataFrame, target: DataFrame, keys: Sequence[str], **measures: Measure
) -> DataFrame:
    """Aggregate source and target side by side, with one row per key found in either table.

    Returns ``source_rows`` and ``target_rows``, plus ``source_<name>`` and ``target_<name>`` for
    each measure, an (aggregate function, input column) pair. Null keys match. This replaces two
    aggregations and a full outer join with a single shuffle of partially aggregated rows.
    """
    input_cols = [value.alias(f"_{name}") for name, (_, value) in measures.items()]
    combined_df = source.select(
        *keys, *input_cols, lit(True).alias("_in_source")
    ).unionByName(target.select(*keys, *input_cols, lit(False).alias("_in_source")))
    side_filters = {"source": col("_in_source"), "target": ~col("_in_source")}
    count_exprs = [
        count_if(condition).alias(f"{side}_rows")
        for side, condition in side_filters.items()
    ]
    agg_exprs = [
        agg_func(when(condition, col(f"_{name}"))).alias(f"{side}_{name}")
        for name, (agg_func, _) in measures.items()
        for side, condition in side_filters.items()
    ]
    return combined_df.groupBy(*keys).agg(*count_exprs, *agg_exprs)
