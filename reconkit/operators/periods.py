"""Validation, repair and point-in-time queries for SCD Type 2 history tables.

Validity periods may overlap, repeat or leave gaps. A row is active from ``valid_from`` (inclusive)
to ``valid_to`` (exclusive, or open-ended if null). Periods are aggregated to their distinct dates
before any window or join, so the work per key is bounded by the date range, not the row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    desc_nulls_first,
    explode,
    inline,
    isnull,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from reconkit.functions.conditions import differs, all_not_null
from reconkit.functions.money import total
from reconkit.operators.dedupe import get_removed_duplicates
from reconkit.operators.joins import salted_lookup
from reconkit.scratch import materialize


def find_integrity_violations(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and violation type, with the key's ``version_count``."""
    is_current = col("is_current")
    has_end = col("valid_to").isNotNull()
    count_conditions = {
        "version_count": lit(True),
        "current_rows": is_current,
        "current_with_end": is_current & has_end,
        "closed_without_end": ~is_current & ~has_end,
        "reversed_rows": col("valid_to") < col("valid_from"),
    }
    is_start = col("step") == 1
    daily_counts = (
        _to_boundary_events(history)
        .groupBy(*keys, "day")
        .agg(
            F.sum(when(_is_non_empty_period(), col("step"))).alias("step"),
            *[
                count_if(is_start & cond).alias(name)
                for name, cond in count_conditions.items()
            ],
        )
        .withColumn(
            "in_force", F.sum("step").over(Window.partitionBy(*keys).orderBy("day"))
        )
    )
    coverage_starts = (col("step") > 0) & (col("in_force") == col("step"))
    violations = {
        "MULTIPLE_CURRENT": F.sum("current_rows") > 1,
        "CURRENT_WITH_END": F.sum("current_with_end") > 0,
        "CLOSED_WITHOUT_END": F.sum("closed_without_end") > 0,
        "ENDS_BEFORE_START": F.sum("reversed_rows") > 0,
        "OVERLAP": F.max("in_force") > 1,
        "GAP": count_if(coverage_starts) > 1,
    }
    violation_labels = array([when(cond, name) for name, cond in violations.items()])
    return (
        daily_counts.groupBy(*keys)
        .agg(
            violation_labels.alias("found"),
            F.sum("version_count").alias("version_count"),
        )
        .select(*keys, explode("found").alias("violation"), "version_count")
        .filter(all_not_null("violation"))
    )


def repair_history(
    history: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Fix integrity violations and return the repaired table and the original rows affected.

    Rows with the same key and start date are deduplicated, preferring a current row, then the
    latest end date, then the greatest values. Each version then ends where the next starts. The
    last stays open if the key had a current row. Otherwise it keeps its end date, or lasts one day
    if that date is missing or invalid. Affected rows have the ``reason`` SAME_START if they were
    dropped and REDATED if they were modified.
    """
    value_columns = [
        name for name in history.columns if name not in (*keys, "valid_from")
    ]
    priority = struct(
        col("is_current").alias("_current"),
        isnull("valid_to"),
        col("valid_to").alias("_end"),
    )
    start = col("valid_from")
    end = col("valid_to")
    key_window = Window.partitionBy(*keys)
    last_end = (
        when(bool_or("is_current").over(key_window), None)
        .when(end >= start, end)
        .otherwise(date_add(start, 1))
    )
    row_struct = struct(*history.columns)
    repaired = materialize(
        history.groupBy(*keys, start)
        .agg(
            F.max(struct(priority, *value_columns)).alias("_row"),
            count("*").alias("_rivals"),
        )
        .select(*keys, start, "_row.*", "_rivals")
        .withColumn("_was", row_struct)
        .withColumn(
            "valid_to", coalesce(lead(start).over(key_window.orderBy(start)), last_end)
        )
        .withColumn("is_current", isnull("valid_to"))
        .withColumn("_was", when(differs("_was", row_struct), col("_was")))
        .select(*history.columns, "_was", "_rivals")
    )
    retained = repaired.filter(col("_rivals") > 1)
    retained = retained.select(coalesce("_was", row_struct).alias("_was")).select(
        "_was.*"
    )
    duplicates = get_removed_duplicates(
        history, retained, [*keys, "valid_from"], "valid_from"
    )
    redated = repaired.filter(all_not_null("_was")).select(
        "_was.*", lit("REDATED").alias("reason")
    )
    dropped = duplicates.select(*history.columns, lit("SAME_START").alias("reason"))
    return repaired.select(history.columns), redated.unionByName(dropped)


def compute_daily_active_totals(
    history: DataFrame, keys: Sequence[str], amount_col: str, end_date: date
) -> DataFrame:
    """Return the daily count and total amount of active rows per key, through ``end_date``.

    Rows are aggregated at their period boundaries, and only those aggregates are exploded by day.
    """
    date_window = Window.partitionBy(*keys).orderBy("day")
    last_day = coalesce(date_sub(lead("day").over(date_window), 1), lit(end_date))
    return (
        _to_boundary_events(history.filter(_is_non_empty_period()))
        .filter(col("day") <= lit(end_date))
        .groupBy(*keys, "day")
        .agg(
            F.sum("step").alias("step"),
            total(col(amount_col) * col("step")).alias("moved"),
        )
        .withColumns(
            {
                "version_count": F.sum("step").over(date_window),
                "total_amount": F.sum("moved").over(date_window),
                "last_day": last_day,
            }
        )
        .filter(col("version_count") > 0)
        .select(
            explode(sequence("day", "last_day")).alias("book_date"),
            *keys,
            "version_count",
            "total_amount",
        )
    )


def with_effective_version(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add the ``version`` active as of ``date_col``, a struct of ``valid_from`` and ``columns``.

    Overlaps are resolved by the latest start date, then the greatest values. A version outranked
    by a longer one with the same start can never be selected, so it is pruned before the join.
    That leaves about one version per key and start date, however many rows the key has.
    """
    longest_first = Window.partitionBy(*keys, "valid_from").orderBy(
        desc_nulls_first("valid_to")
    )
    prior_max = F.max("version").over(
        longest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    periods = (
        history.filter(_is_non_empty_period())
        .groupBy(*keys, "valid_from", "valid_to")
        .agg(F.max(struct("valid_from", *columns)).alias("version"))
        .repartition(*keys)
        .withColumn("_can_win", coalesce(col("version") > prior_max, lit(True)))
        .filter("_can_win")
    )
    is_active = (col("valid_from") <= col(date_col)) & (
        col("valid_to").isNull() | (col(date_col) < col("valid_to"))
    )
    effective_versions = (
        df.select(*keys, date_col)
        .distinct()
        .join(periods, list(keys))
        .filter(is_active)
        .groupBy(*keys, date_col)
        .agg(F.max("version").alias("version"))
    )
    return salted_lookup(df, effective_versions, [*keys, date_col])


def _is_non_empty_period() -> Column:
    return col("valid_to").isNull() | (col("valid_to") > col("valid_from"))


def _to_boundary_events(history: DataFrame) -> DataFrame:
    """Explode each row into a start event (``step`` 1) and, if it ends, an end event (-1)."""
    events = array(
        struct(col("valid_from").alias("day"), lit(1).alias("step")),
        struct(col("valid_to").alias("day"), lit(-1).alias("step")),
    )
    return history.select("*", inline(events)).filter(all_not_null("day"))
