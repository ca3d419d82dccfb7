"""Net position calculations and limit checks.

Time series are aggregated by day first, so window partitions hold at most one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from reconkit.functions.conditions import all_not_null, first_matching_label
from reconkit.functions.money import signed_amount, total
from reconkit.operators.joins import aggregate_both_sides

# A long position above this amount is a breach; the limit does not apply to short positions.
POSITION_LIMIT = Decimal(50000)
DIRECTIONS = ("BUY", "SELL")


def limit_status(position_col: str, limit: Decimal) -> Column:
    return first_matching_label(BREACHED=col(position_col) > lit(limit), otherwise="OK")


def has_unknown_direction() -> Column:
    return col("direction").isNull() | ~col("direction").isin(*DIRECTIONS)


def compute_gross_and_net(
    trades: DataFrame,
    keys: Sequence[str],
    limit: Decimal = POSITION_LIMIT,
    *extra_aggs: Column,
) -> DataFrame:
    """Return gross buys, gross sells, net position, any ``extra_aggs`` and limit status per key.

    A trade of unknown direction is excluded from both gross totals but counts as a sell in the net.
    """

    def sum_gross(direction: str) -> Column:
        return total(when(col("direction") == direction, col("amount")))

    positions = trades.groupBy(*keys).agg(
        sum_gross("BUY").alias("gross_buy"),
        sum_gross("SELL").alias("gross_sell"),
        total(signed_amount()).alias("net_position"),
        *extra_aggs,
    )
    return positions.withColumn("status", limit_status("net_position", limit))


def compute_daily_positions(
    trades: DataFrame, keys: Sequence[str], limit: Decimal = POSITION_LIMIT
) -> DataFrame:
    """Return the daily net, and the running net with its limit status, per key and trade date."""
    date_window = Window.partitionBy(*keys).orderBy("trade_date")
    return (
        trades.filter(all_not_null("trade_date"))
        .groupBy(*keys, "trade_date")
        .agg(total(signed_amount()).alias("day_net"))
        .withColumn("running_net", F.sum("day_net").over(date_window))
        .withColumn("status", limit_status("running_net", limit))
    )


def find_breach_episodes(
    trades: DataFrame, keys: Sequence[str], limit: Decimal = POSITION_LIMIT
) -> DataFrame:
    """Return each run of consecutive trading days in breach, with its peak and date cleared."""
    date_window = Window.partitionBy(*keys).orderBy("trade_date")
    is_breached = col("status") == "BREACHED"
    highest_then_earliest = struct(-col("running_net"), "trade_date")
    return (
        compute_daily_positions(trades, keys, limit)
        .withColumn("days_within_limit", count_if(~is_breached).over(date_window))
        .withColumn("next_date", lead("trade_date").over(date_window))
        .filter(is_breached)
        .groupBy(*keys, "days_within_limit")
        .agg(
            F.min("trade_date").alias("started_on"),
            max_by("next_date", "trade_date").alias("cleared_on"),
            count("*").alias("trading_days"),
            F.max("running_net").alias("peak_net"),
            min_by("trade_date", highest_then_earliest).alias("peak_on"),
        )
        .drop("days_within_limit")
    )


def find_position_differences(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    limit: Decimal = POSITION_LIMIT,
) -> DataFrame:
    """Return keys whose source and target nets differ, flagging hidden and false breaches."""
    source_net = col("source_net")
    target_net = col("target_net")
    source_breached = source_net > lit(limit)
    target_breached = target_net > lit(limit)
    effect = first_matching_label(
        BREACH_HIDDEN=source_breached & ~target_breached,
        FALSE_BREACH=target_breached & ~source_breached,
        otherwise="NONE",
    )
    return (
        aggregate_both_sides(source, target, keys, net=(total, signed_amount()))
        .filter(source_net != target_net)
        .select(
            *keys,
            source_net,
            target_net,
            (target_net - source_net).alias("net_shift"),
            effect.alias("effect"),
        )
    )


def compute_exposure(trades: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the trade count, gross amount and net amount per key."""
    return trades.groupBy(*keys).agg(
        count("*").alias("trade_count"),
        total(F.abs("amount")).alias("gross_amount"),
        total(signed_amount()).alias("net_amount"),
    )
