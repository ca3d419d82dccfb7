"""Jobs that enrich trades with commodity name, currency and lot size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reconkit.background import background_actions
from reconkit.operators import enrichment
from reconkit.sources.inputs import Inputs
from reconkit.sources.outputs import Outputs

ENRICHED_COLUMNS = [
    "trade_id",
    "trade_ref",
    "commodity_code",
    "commodity_name",
    "amount",
    "lot_size",
    "trade_value_lots",
    "currency",
    "desk_id",
]


def enrich_trades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_unmatched: bool = True,
) -> DataFrame:
    """Add commodity details and the value in lots to every source trade.

    Writes the ``enriched`` trades and, separately, the ``unmatched`` trades with an unknown code.
    If ``keep_unmatched`` is true, unmatched trades also appear in ``enriched`` with null details.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    commodities = enrichment.validate_commodities(inputs.table("commodity_ref"))
    enriched = enrichment.enrich_with_commodities(
        inputs.source(), commodities, keep_unmatched
    )
    with background_actions(spark) as submit:
        submit(
            outputs.write_csv, "unmatched", unmatched_commodity_trades(spark, data_dir)
        )
        return outputs.write_csv("enriched", enriched.select(ENRICHED_COLUMNS))


def unmatched_commodity_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source rows with no match in the commodity reference, so their codes can be fixed.

    Matching is exact, so null, padded and differently cased codes are all returned.
    """
    inputs = Inputs(spark, data_dir)
    unmatched_trades = enrichment.unmatched(
        inputs.source(), inputs.table("commodity_ref")
    )
    return unmatched_trades.select("trade_id", "trade_ref", "amount", "commodity_code")
