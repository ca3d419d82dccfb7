"""Enrich trades with commodity reference data.

The joins use no broadcast hint: Spark broadcasts the reference table automatically when its files
are small enough. Otherwise the trades are shuffled, with hot commodity keys salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reconkit.functions.money import amount_in_lots
from reconkit.operators.dedupe import require_unique
from reconkit.operators.joins import salted_lookup
from reconkit.schemas import COMMODITY_KEY


def validate_commodities(commodities: DataFrame) -> DataFrame:
    """Return the reference table, raising on duplicate codes as they would fan out the join."""
    require_unique(commodities, COMMODITY_KEY, "the commodity reference")
    return commodities


def with_commodity(
    df: DataFrame, commodities: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the reference columns; ``is_known_commodity`` distinguishes no match from null values."""
    reference_df = commodities.withColumn("is_known_commodity", lit(True))
    return salted_lookup(df, reference_df, COMMODITY_KEY, how).fillna(
        False, ["is_known_commodity"]
    )


def enrich_with_commodities(
    trades: DataFrame, commodities: DataFrame, keep_unmatched: bool = True
) -> DataFrame:
    """Add the reference columns and each trade's value in lots."""
    joined_df = with_commodity(
        trades, commodities, "left" if keep_unmatched else "inner"
    )
    return joined_df.withColumn(
        "trade_value_lots", amount_in_lots(col("amount"), col("lot_size"))
    )


def unmatched(trades: DataFrame, commodities: DataFrame) -> DataFrame:
    """Return the trades whose commodity code is null or has no exact reference match."""
    return salted_lookup(trades, commodities, COMMODITY_KEY, "left_anti")
