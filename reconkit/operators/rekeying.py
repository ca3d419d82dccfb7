"""Match missing source trades to target trades with the same attributes and a similar amount.

A trade's best match has the nearest amount, with ties broken by the smallest ID. Only the smallest
ID at each amount can therefore match, and its only candidates are the adjacent amounts below and
above. These are found by sorting, which avoids pairwise comparison.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    coalesce,
    col,
    desc,
    explode,
    floor,
    inline,
    last,
    least,
    lit,
    struct,
    when,
)

from reconkit.functions.conditions import all_not_null
from reconkit.operators.reconcile import get_first_rows_by_side
from reconkit.schemas import TRADE_KEY

TRADE_MATCH_COLUMNS = ["commodity_code", "direction", "desk_id", "trade_date"]
_SIDES = ("source", "target")


def find_rekeyed_pairs(
    source: DataFrame, target: DataFrame, tolerance: Decimal
) -> DataFrame:
    """Pair missing and unexpected trades that are mutual best matches within ``tolerance``."""
    amounts = _with_adjacent_amounts(_unmatched_amounts(source, target), tolerance)
    candidates = (
        amounts.withColumns(
            {f"best_{side}": _nearest_candidate(side) for side in _SIDES}
        )
        .select(
            inline(
                array(
                    _preferred_pair("source", "target"),
                    _preferred_pair("target", "source"),
                )
            )
        )
        .filter(col("difference") <= lit(tolerance))
    )
    return (
        candidates.groupBy(candidates.columns)
        .count()
        .filter(col("count") == 2)
        .drop("count")
    )


def _unmatched_amounts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return each side's smallest unmatched trade ID, grouped by the match columns and amount."""
    trade = coalesce("source_first", "target_first")
    min_ids = [
        F.min(when(col(f"{side}_rows") > 0, col("trade_id"))).alias(f"{side}_trade_id")
        for side in _SIDES
    ]
    return (
        get_first_rows_by_side(
            source, target, TRADE_KEY, "loaded_at", [*TRADE_MATCH_COLUMNS, "amount"]
        )
        .filter((col("source_rows") == 0) | (col("target_rows") == 0))
        .groupBy([trade[name].alias(name) for name in (*TRADE_MATCH_COLUMNS, "amount")])
        .agg(*min_ids)
        .filter(all_not_null(*TRADE_MATCH_COLUMNS, "amount"))
    )


def _with_adjacent_amounts(amounts: DataFrame, tolerance: Decimal) -> DataFrame:
    """Add ``<side>_below`` and ``<side>_above``, the nearest trades at or below/above each amount.

    Amounts are bucketed into bands, so a window partition holds at most one row per cent however
    many trades share the same attributes. An amount within ``tolerance`` of an adjacent band is
    replicated into that band.
    """

    def get_band(offset: Decimal) -> Column:
        return floor(
            (col("amount") + lit(offset)).cast("long") / int(100 + 10 * tolerance)
        )

    def get_neighbor(side: str, order: Column) -> Column:
        trade_id = col(f"{side}_trade_id")
        trade = when(trade_id.isNotNull(), struct("amount", trade_id.alias("trade_id")))
        band_window = Window.partitionBy(*TRADE_MATCH_COLUMNS, "band").orderBy(order)
        running_window = band_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return last(trade, ignorenulls=True).over(running_window)

    candidate_bands = array_distinct(array(get_band(-tolerance), get_band(tolerance)))
    return (
        amounts.withColumn("band", explode(candidate_bands))
        .withColumns(
            {f"{side}_below": get_neighbor(side, asc("amount")) for side in _SIDES}
        )
        .withColumns(
            {f"{side}_above": get_neighbor(side, desc("amount")) for side in _SIDES}
        )
        .filter(col("band") == get_band(Decimal(0)))
    )


def _nearest_candidate(side: str) -> Column:
    """Return the amount ``gap`` and ``trade_id`` of the nearest adjacent trade on ``side``."""

    def score_candidate(trade: Column) -> Column:
        abs_diff = F.abs(trade["amount"] - col("amount")).alias("gap")
        return when(
            trade.isNotNull(), struct(abs_diff, trade["trade_id"].alias("trade_id"))
        )

    return least(
        score_candidate(col(f"{side}_below")), score_candidate(col(f"{side}_above"))
    )


def _preferred_pair(side: str, other_side: str) -> Column:
    """Pair the row's trade on ``side`` with its best match; null if ``side`` has no trade."""
    best_match = col(f"best_{other_side}")
    ids = {side: col(f"{side}_trade_id"), other_side: best_match["trade_id"]}
    pair = [ids[name].alias(f"{name}_trade_id") for name in _SIDES]
    return when(
        ids[side].isNotNull(), struct(*pair, best_match["gap"].alias("difference"))
    )
