"""Locate and diagnose reconciliation breaks between source and target trades."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    grouping_id,
    lit,
    pmod,
    regexp_replace,
    trim,
    upper,
    when,
)

from reconkit.functions.conditions import differs, all_not_null, first_matching_label
from reconkit.functions.money import total
from reconkit.functions.times import seconds_between
from reconkit.operators.joins import (
    flag_key_exists_in_large_table,
    salted_join,
    aggregate_both_sides,
)
from reconkit.operators.ordering import compute_running_totals
from reconkit.operators.periods import compute_daily_active_totals
from reconkit.operators.reconcile import (
    find_distinct_mismatches,
    get_first_rows_by_side,
    flag_breaks,
    is_broken,
)
from reconkit.operators.skew import estimate_key_counts
from reconkit.operators.statistics import exact_percentiles
from reconkit.schemas import TRADE_KEY
from reconkit.scratch import materialize


def compute_break_rates(source: DataFrame, target: DataFrame) -> DataFrame:
    """Summarise missing and mismatched source rows by desk, by commodity, by both and overall."""
    base_metrics = (
        flag_breaks(source, target, TRADE_KEY, "amount")
        .groupBy("desk_id", "commodity_code")
        .agg(
            count("*").alias("source_rows"),
            count_if("is_missing").alias("missing_rows"),
            count_if("is_mismatched").alias("mismatched_rows"),
            total(when(is_broken(), F.abs("amount"))).alias("broken_amount"),
        )
    )
    grain = lit(["DESK_COMMODITY", "DESK", "COMMODITY", "TOTAL"])[grouping_id()]
    metric_cols = ["source_rows", "missing_rows", "mismatched_rows", "broken_amount"]
    break_rate = (col("missing_rows") + col("mismatched_rows")) / col("source_rows")
    return (
        base_metrics.cube("desk_id", "commodity_code")
        .agg(grain.alias("grain"), *[F.sum(name).alias(name) for name in metric_cols])
        .select(
            "grain",
            "desk_id",
            "commodity_code",
            *metric_cols,
            break_rate.alias("break_rate"),
        )
    )


def explain_mismatches(
    source: DataFrame, target: DataFrame, versions: DataFrame
) -> DataFrame:
    """Classify distinct amount mismatches by likely ``cause``; ``versions`` is the audit table."""
    source_amount = col("source_amount")
    target_amount = col("target_amount")
    cause = first_matching_label(
        SIGN=target_amount == -source_amount,
        SCALE=(target_amount == source_amount * 100)
        | (source_amount == target_amount * 100),
        CENTS_LOST=(target_amount % 1 == 0) & (col("difference") < 1),
        OTHER_VERSION=col("is_a_version"),
        otherwise="UNEXPLAINED",
    )
    mismatches = find_distinct_mismatches(source, target, TRADE_KEY, "amount")
    versions = versions.withColumnRenamed("amount", "target_amount")
    flagged_df = flag_key_exists_in_large_table(
        mismatches, versions, [*TRADE_KEY, "target_amount"], "is_a_version"
    )
    return flagged_df.select(
        *TRADE_KEY, source_amount, target_amount, cause.alias("cause")
    )


def find_missing_ranges(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Find maximal ranges of source ids missing from the target. Only a matched id ends a range.

    Uses gaps and islands: all ids in a range have the same running count of matched ids.
    """
    source_ids = (
        aggregate_both_sides(
            source.filter(all_not_null(key)), target.filter(all_not_null(key)), [key]
        )
        .filter(col("source_rows") > 0)
        .select(key, (col("target_rows") > 0).cast("long").alias("arrived"))
    )
    return (
        compute_running_totals(source_ids, [], [key], ["arrived"])
        .filter(col("arrived") == 0)
        .groupBy("running_arrived")
        .agg(
            F.min(key).alias("first_id"),
            F.max(key).alias("last_id"),
            count("*").alias("trade_count"),
        )
        .drop("running_arrived")
    )


def find_mismatched_blocks(
    source: DataFrame,
    target: DataFrame,
    key: str,
    compare_cols: Sequence[str],
    block_sizes: Sequence[int],
) -> DataFrame:
    """Return the aligned id blocks of each size whose source and target rows differ.

    Occurrences of each row are counted rather than summed or hashed, so errors cannot cancel out.
    """
    min_block_size = min(block_sizes)
    if any(size % min_block_size for size in block_sizes):
        raise ValueError("every block size must be a multiple of the smallest")

    def aggregate_blocks(df: DataFrame, size: Column) -> DataFrame:
        start = col("block_start") - pmod("block_start", size)
        return df.groupBy(
            size.cast("long").alias("block_size"), start.alias("block_start")
        ).agg(
            F.sum("source_rows").alias("source_rows"),
            F.sum("target_rows").alias("target_rows"),
            bool_or("differs").alias("differs"),
        )

    distinct_rows = (
        aggregate_both_sides(
            source.filter(all_not_null(key)),
            target.filter(all_not_null(key)),
            [key, *compare_cols],
        )
        .withColumnRenamed(key, "block_start")
        .withColumn("differs", col("source_rows") != col("target_rows"))
    )
    smallest_blocks = aggregate_blocks(distinct_rows, lit(min_block_size))
    blocks_by_size = smallest_blocks.withColumn("size", explode(lit(list(block_sizes))))
    return (
        aggregate_blocks(blocks_by_size, col("size")).filter("differs").drop("differs")
    )


def compute_load_lag_percentiles(
    source: DataFrame, target: DataFrame, late_seconds: int
) -> DataFrame:
    """Compute exact percentiles of the source-to-target load lag for each source load date."""
    has_key_and_load_time = all_not_null(*TRADE_KEY, "loaded_at")
    first_loads = aggregate_both_sides(
        source.filter(has_key_and_load_time),
        target.filter(has_key_and_load_time),
        TRADE_KEY,
        time=(F.min, col("loaded_at")),
    )
    lag = col("lag")
    lags = materialize(
        first_loads.select(
            col("source_time").cast("date").alias("load_date"),
            seconds_between(col("source_time"), col("target_time"))
            .cast("double")
            .alias("lag"),
        ).filter(all_not_null("lag"))
    )
    daily_stats = lags.groupBy("load_date").agg(
        count("*").alias("trade_count"),
        F.max(lag).alias("max_seconds"),
        count_if(lag > late_seconds).alias("late_trades"),
    )
    percentiles = exact_percentiles(
        lags, ["load_date"], lag, median_seconds=50, p95_seconds=95
    )
    return daily_stats.join(percentiles, "load_date").select(
        "load_date",
        "trade_count",
        "median_seconds",
        "p95_seconds",
        "max_seconds",
        "late_trades",
    )


def compute_daily_backlog(
    source: DataFrame, target: DataFrame, end_date: date
) -> DataFrame:
    """Compute each desk's end-of-day backlog of trades loaded in the source but not the target.

    A target trade with no load time is treated as having always been present.
    """
    backlog_periods = get_first_rows_by_side(
        source.filter(all_not_null("loaded_at")),
        target,
        TRADE_KEY,
        "loaded_at",
        ["desk_id"],
    )
    is_backlog_candidate = (col("target_rows") == 0) | all_not_null(
        "target_first.loaded_at"
    )
    backlog_periods = backlog_periods.filter(
        (col("source_rows") > 0) & is_backlog_candidate
    ).select(
        "source_first.desk_id",
        F.abs("source_first.amount").alias("amount"),
        col("source_first.loaded_at").cast("date").alias("valid_from"),
        col("target_first.loaded_at").cast("date").alias("valid_to"),
    )
    daily_totals = compute_daily_active_totals(
        backlog_periods, ["desk_id"], "amount", end_date
    )
    return daily_totals.toDF(
        "backlog_date", "desk_id", "waiting_trades", "waiting_amount"
    )


def classify_name_mismatches(
    source: DataFrame, target: DataFrame, key: str, name_col: str
) -> DataFrame:
    """Return the distinct mismatched name pairs per key, with the mismatch type in ``damage``."""
    source_name = col("source_name")
    target_name = col("target_name")

    def strip_non_ascii_and_placeholders(text: Column) -> Column:
        return regexp_replace(text, r"[?\P{ASCII}]", "")

    mismatch_type = first_matching_label(
        NULL_NAME=source_name.isNull() | target_name.isNull(),
        PADDING=trim(source_name) == trim(target_name),
        CASE=upper(source_name) == upper(target_name),
        TRUNCATED=source_name.startswith(target_name),
        ENCODING=strip_non_ascii_and_placeholders(source_name)
        == strip_non_ascii_and_placeholders(target_name),
        otherwise="OTHER",
    )
    source_names = source.select(key, col(name_col).alias("source_name")).distinct()
    target_names = target.select(key, col(name_col).alias("target_name")).distinct()
    pairs = salted_join(
        source_names, target_names, [key], estimate_key_counts(source, target, [key])
    )
    return pairs.filter(differs(source_name, target_name)).withColumn(
        "damage", mismatch_type
    )
