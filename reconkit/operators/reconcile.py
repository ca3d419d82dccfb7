"""Row-level and key-level reconciliation of a source table against its migrated target."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    explode,
    greatest,
    inline,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructField

from reconkit.functions.conditions import (
    all_of,
    differs,
    all_not_null,
    first_matching_label,
    pass_or_fail,
)
from reconkit.functions.money import total
from reconkit.functions.text_values import format_value
from reconkit.functions.times import timestamp_literal
from reconkit.operators.dedupe import to_sortable_struct
from reconkit.operators.joins import (
    Measure,
    salted_join,
    semi_join,
    salted_lookup,
    aggregate_both_sides,
)
from reconkit.operators.shaping import labelled
from reconkit.operators.skew import repeat_rows, estimate_key_counts

BREAK_FLAGS = ("is_missing", "is_mismatched", "partners")


class Breaks(NamedTuple):
    """Source rows ``missing`` from the target, and the output of ``find_value_mismatches``."""

    missing: DataFrame
    mismatches: DataFrame


def find_value_mismatches(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    value_col: str,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Return each pair of source and target rows with the same key and different non-null values.

    The output has the source's other columns, then both values and their absolute ``difference``.
    The target is pre-aggregated by key and value so that matching duplicates do not fan out in the
    join. ``key_counts`` is passed to ``salted_join``.
    """
    key_counts = (
        estimate_key_counts(source, target, keys) if key_counts is None else key_counts
    )
    target_counts = (
        _side(target, "target", keys, value_col)
        .groupBy(*keys, f"target_{value_col}")
        .agg(count("*").alias("_copies"))
    )
    pairs = salted_join(
        _side(source, "source", keys, value_col), target_counts, keys, key_counts
    )
    return repeat_rows(_filter_mismatched_pairs(pairs, value_col), "_copies")


def find_null_safe_mismatches(
    source: DataFrame, unique_target: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Find value mismatches, including null vs. non-null, against a target with unique keys."""
    target_values = unique_target.select(
        *keys, col(value_col).alias(f"target_{value_col}")
    )
    source = source.withColumnRenamed(value_col, f"source_{value_col}")
    return _filter_mismatched_pairs(
        salted_lookup(source, target_values, keys, "inner"), value_col
    )


def find_distinct_mismatches(
    source: DataFrame, target: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the distinct pairs of differing non-null source and target values per key."""
    source_values = _select_distinct_values(source, "source", keys, value_col)
    target_values = _select_distinct_values(target, "target", keys, value_col)
    pairs = salted_join(
        source_values, target_values, keys, estimate_key_counts(source, target, keys)
    )
    return _filter_mismatched_pairs(pairs, value_col)


def find_top_mismatches(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    value_col: str,
    top_n: int,
) -> DataFrame:
    """Return the ``top_n`` largest results of ``find_distinct_mismatches``, ranked in ``place``.

    This avoids computing every mismatch. A key's largest difference follows from its min and max
    values, so only the ``top_n`` keys by that difference are needed, and only their ``top_n``
    smallest and largest values on each side. Only those keys are broadcast.
    """
    bounds = aggregate_both_sides(
        source.filter(all_not_null(*keys, value_col)),
        target.filter(all_not_null(*keys, value_col)),
        keys,
        low=(F.min, col(value_col)),
        high=(F.max, col(value_col)),
    )
    max_diff = greatest(
        col("source_high") - col("target_low"), col("target_high") - col("source_low")
    )
    top_keys = (
        bounds.filter(max_diff > 0)
        .orderBy(max_diff.desc(), *keys)
        .limit(top_n)
        .select(*keys)
    )

    def get_extreme_values(df: DataFrame) -> DataFrame:
        values = df.select(*keys, value_col).filter(all_not_null(value_col))
        candidates = values.join(
            broadcast(top_keys), list(keys), "left_semi"
        ).distinct()
        rank_window = Window.partitionBy(*keys, "_sign").orderBy(
            col(value_col) * col("_sign")
        )
        return (
            candidates.withColumn("_sign", explode(lit([1, -1])))
            .withColumn("_rank", row_number().over(rank_window))
            .filter(col("_rank") <= top_n)
        )

    order = [desc("difference"), *keys, f"source_{value_col}", f"target_{value_col}"]
    source_values = _select_distinct_values(
        get_extreme_values(source), "source", keys, value_col
    )
    target_values = _select_distinct_values(
        get_extreme_values(target), "target", keys, value_col
    )
    pairs = _filter_mismatched_pairs(
        source_values.join(target_values, list(keys)), value_col
    )
    rank = row_number().over(Window.orderBy(*order))
    return pairs.orderBy(*order).limit(top_n).select(rank.alias("place"), "*")


def _side(df: DataFrame, side: str, keys: Sequence[str], value_col: str) -> DataFrame:
    """Drop rows with a null key or value, and move ``value_col`` last, prefixed with ``side``."""
    non_null_df = df.filter(all_not_null(*keys, value_col))
    return non_null_df.withColumn(f"{side}_{value_col}", col(value_col)).drop(value_col)


def _select_distinct_values(
    df: DataFrame, side: str, keys: Sequence[str], value_col: str
) -> DataFrame:
    return _side(df.select(*keys, value_col), side, keys, value_col).distinct()


def _filter_mismatched_pairs(pairs: DataFrame, value_col: str) -> DataFrame:
    source_value = col(f"source_{value_col}")
    target_value = col(f"target_{value_col}")
    return pairs.filter(differs(source_value, target_value)).withColumn(
        "difference", F.abs(source_value - target_value)
    )


def flag_breaks(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    value_col: str,
    join_fn: Callable[..., DataFrame] = salted_lookup,
) -> DataFrame:
    """Add ``is_missing``, ``is_mismatched`` and ``partners`` (target row count) to source rows.

    A source value differs from some target value if and only if it differs from the key's min or
    max. If the source has one row per key, a plain ``lookup`` is sufficient as ``join_fn``.
    """
    target_stats = target.groupBy(*keys).agg(
        struct(F.min(value_col).alias("low"), F.max(value_col).alias("high")).alias(
            "_target"
        ),
        count("*").alias("partners"),
    )
    is_mismatched = (col(value_col) != col("_target.low")) | (
        col(value_col) != col("_target.high")
    )
    return join_fn(source, target_stats, keys).select(
        *source.columns,
        col("_target").isNull().alias("is_missing"),
        coalesce(is_mismatched, lit(False)).alias("is_mismatched"),
        "partners",
    )


def is_broken() -> Column:
    """Return a predicate for rows that ``flag_breaks`` marked as missing or mismatched."""
    return col("is_missing") | col("is_mismatched")


def split_breaks(
    flagged: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    value_col: str,
    detail_columns: Sequence[str] = (),
) -> Breaks:
    """Split the output of ``flag_breaks`` into missing rows and value mismatches.

    Materialize ``flagged`` first, as it is read several times. Missing rows keep all their columns,
    and mismatches keep ``detail_columns``. Only keys known to mismatch are joined to the target.
    """
    missing = flagged.filter("is_missing").drop(*BREAK_FLAGS)
    mismatched = flagged.filter("is_mismatched").select(
        *keys, *detail_columns, value_col
    )
    candidates = semi_join(target.select(*keys, value_col), mismatched, keys)
    key_counts = (
        flagged.filter("is_mismatched")
        .groupBy(*keys)
        .agg(count("*").alias("left_rows"), F.max("partners").alias("right_rows"))
    )
    return Breaks(
        missing,
        find_value_mismatches(mismatched, candidates, keys, value_col, key_counts),
    )


def build_break_list(breaks: Breaks, value_col: str) -> DataFrame:
    """Union missing and mismatched rows, with a ``break_type`` of MISSING or MISMATCH."""
    missing = breaks.missing.withColumnRenamed(value_col, f"source_{value_col}")
    return labelled(breaks.mismatches, break_type="MISMATCH").unionByName(
        labelled(missing, break_type="MISSING"), allowMissingColumns=True
    )


def get_first_rows_by_side(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return each side's row count and first row by ``order_col`` for every non-null key.

    The rows are the structs ``source_first`` and ``target_first``, null where the key is absent.
    """
    return aggregate_both_sides(
        source.filter(all_not_null(*keys)),
        target.filter(all_not_null(*keys)),
        keys,
        first=(F.min, to_sortable_struct(source, keys, order_col, columns)),
    )


def classify_key_outcomes(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
) -> DataFrame:
    """Assign every key on either side an ``outcome``, comparing ``value_col`` in its first rows."""
    source_value = col("source_first")[value_col]
    target_value = col("target_first")[value_col]
    return get_first_rows_by_side(source, target, keys, order_col, [value_col]).select(
        *keys,
        "source_rows",
        "target_rows",
        source_value.alias(f"source_{value_col}"),
        target_value.alias(f"target_{value_col}"),
        _classify_outcome(
            MISMATCH=differs(source_value, target_value), otherwise="MATCH"
        ).alias("outcome"),
    )


def find_break_changes(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    as_of_times: tuple[datetime, datetime],
) -> DataFrame:
    """Return keys with a break at either of two ``as_of_times``, and the ``change`` between them.

    A key exists on a side from its first row's ``time_col``, or always if that is null. The first
    rows thus determine ``classify_key_outcomes`` at any time, so one shuffle covers both times.
    """

    def exists_at(side: str, as_of: datetime) -> Column:
        first = col(f"{side}_first")
        return first.isNotNull() & (
            first[time_col].isNull() | (first[time_col] <= timestamp_literal(as_of))
        )

    def classify_break_at(as_of: datetime) -> Column:
        in_source = exists_at("source", as_of)
        in_target = exists_at("target", as_of)
        return first_matching_label(
            MISSING=in_source & ~in_target,
            UNEXPECTED=in_target & ~in_source,
            MISMATCH=in_source
            & differs(f"source_first.{value_col}", f"target_first.{value_col}"),
        )

    before, after = map(classify_break_at, as_of_times)
    previous = col("previous_break")
    current = col("current_break")
    change = first_matching_label(
        NEW=previous.isNull(),
        CLEARED=current.isNull(),
        PERSISTING=previous == current,
        otherwise="CHANGED",
    )
    return (
        get_first_rows_by_side(source, target, keys, time_col, [value_col])
        .select(*keys, before.alias("previous_break"), after.alias("current_break"))
        .filter(previous.isNotNull() | current.isNotNull())
        .withColumn("change", change)
    )


def find_field_differences(
    source: DataFrame, target: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return one row per key and column where the first rows differ, with values as strings."""

    def compare_field(field: StructField) -> Column:
        source_value = col("source_first")[field.name]
        target_value = col("target_first")[field.name]
        diff_struct = struct(
            lit(field.name).alias("column_name"),
            format_value(source_value, field.dataType).alias("source_value"),
            format_value(target_value, field.dataType).alias("target_value"),
        )
        return when(differs(source_value, target_value), diff_struct)

    diffs = [
        compare_field(field)
        for field in source.schema
        if field.name not in (*keys, order_col)
    ]
    return (
        get_first_rows_by_side(source, target, keys, order_col)
        .filter((col("source_rows") > 0) & (col("target_rows") > 0))
        .select(*keys, inline(array(diffs)))
        .filter(all_not_null("column_name"))
    )


def compare_control_totals(
    source: DataFrame, target: DataFrame, keys: Sequence[str], amount_col: str
) -> DataFrame:
    """Compare row counts and totals per key; ``status`` is PASS only if both match."""
    totals = aggregate_both_sides(source, target, keys, total=(total, col(amount_col)))
    return totals.withColumn("status", pass_or_fail(_measures_match("rows", "total")))


def find_aggregate_breaks(
    source: DataFrame, target: DataFrame, keys: Sequence[str], **measures: Measure
) -> DataFrame:
    """Return keys whose source and target row counts or aggregates differ, with an ``outcome``."""
    outcome = _classify_outcome(
        ROW_COUNT=~_measures_match("rows"), VALUES=~_measures_match(*measures)
    )
    compared = aggregate_both_sides(source, target, keys, **measures)
    return compared.withColumn("outcome", outcome).filter(all_not_null("outcome"))


def find_total_breaks(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    tolerance: Decimal,
) -> DataFrame:
    """Return keys whose totals differ by more than ``tolerance`` or whose row counts differ."""
    abs_diff = F.abs(col("source_total") - col("target_total"))
    outcome = _classify_outcome(
        MISMATCH=abs_diff > lit(tolerance), REGROUPED=~_measures_match("rows")
    )
    compared = aggregate_both_sides(
        source, target, keys, total=(total, col(amount_col))
    )
    return compared.withColumn("outcome", outcome).filter(all_not_null("outcome"))


def _measures_match(*measures: str) -> Column:
    return all_of(equal_null(f"source_{name}", f"target_{name}") for name in measures)


def _classify_outcome(
    otherwise: str | None = None, **matched_key_conditions: Column
) -> Column:
    return first_matching_label(
        MISSING=col("target_rows") == 0,
        UNEXPECTED=col("source_rows") == 0,
        **matched_key_conditions,
        otherwise=otherwise,
    )
