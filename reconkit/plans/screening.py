"""Checks that need no row-level reconciliation: distributions, sketches and audit sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reconkit.functions.times import format_year_month
from reconkit.operators import sketches, statistics
from reconkit.operators.joins import flag_key_exists_in_large_table
from reconkit.operators.sampling import digest_sample
from reconkit.operators.shaping import labelled, union_all
from reconkit.plans.naming import with_system_names
from reconkit.schemas import COMMODITY_KEY, TRADE_KEY
from reconkit.sources.inputs import SYSTEMS, Inputs

# Maps each column that is prone to data skew to its table.
SKEW_PRONE_COLUMNS = {
    "trade_id": "trade_history",
    "counterparty": "settlements",
    "desk_id": "oracle_trades",
}


def amount_outliers(spark: SparkSession, data_dir: str, factor: int = 50) -> DataFrame:
    """Detect outlier amounts in the target without reading the source.

    A row is an outlier if its amount is more than ``factor`` median absolute deviations from the
    median for its commodity code. Both medians are exact and, unlike a mean, robust to outliers.
    """
    trades = (
        Inputs(spark, data_dir).target().select("trade_id", "commodity_code", "amount")
    )
    return statistics.find_outliers(trades, COMMODITY_KEY, "amount", factor)


def amount_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the source and target amount distributions per commodity.

    No join on ID is needed, so this suits migrations that change IDs. ``max_gap`` is the exact
    Kolmogorov-Smirnov statistic: 0 for identical distributions and 1 for non-overlapping ones.
    """
    source, target = Inputs(spark, data_dir).pair()
    return with_system_names(
        statistics.compute_ks_statistics(source, target, COMMODITY_KEY, "amount")
    )


def approx_distinct_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check in one cheap pass whether both systems contain roughly the same trades each month.

    Estimates distinct ID counts for each system and for their union, per month and overall (ALL).
    A union count well above either system's count indicates that they contain different trades.
    """
    month = format_year_month(col("trade_date"))
    source, target = (
        trades.withColumn("trade_month", month)
        for trades in Inputs(spark, data_dir).pair()
    )
    return with_system_names(
        sketches.estimate_distinct_counts(source, target, "trade_month", "trade_id")
    )


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate amount percentiles per system and commodity code in a single pass.

    Each estimate is an actual amount from the data whose rank is close to the exact percentile.
    """
    inputs = Inputs(spark, data_dir)
    trades = union_all(
        labelled(inputs.of_system(system, "trades"), system_name=system)
        for system in SYSTEMS
    )
    return sketches.estimate_amount_percentiles(
        trades, ["system_name", *COMMODITY_KEY], "amount", percents
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters among trade IDs, counterparties and desks.

    Every value that accounts for at least ``share`` of a table's rows is reported. Nulls and values
    below half that share are never reported.
    """
    inputs = Inputs(spark, data_dir)
    return union_all(
        labelled(
            sketches.find_heavy_hitters(inputs.table(table), column, share),
            column_name=column,
        )
        for column, table in SKEW_PRONE_COLUMNS.items()
    )


def approx_missing_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trade IDs missing from the target, shuffling only ID bitmaps instead of rows.

    The denser the IDs, the greater the saving over ``missing_in_target``. There are no false
    positives or false negatives.
    """
    return sketches.screen_missing_ids(*Inputs(spark, data_dir).pair(), "trade_id")


def audit_sample(spark: SparkSession, data_dir: str, per_desk: int = 25) -> DataFrame:
    """Sample ``per_desk`` trades from each desk for manual review and flag those in the target.

    Selects the trades whose IDs have the smallest SHA-256 digests, so an auditor can reproduce the
    sample with any tool, and duplicate rows do not increase a trade's selection probability.
    """
    source, target = Inputs(spark, data_dir).pair()
    sample = digest_sample(source, "desk_id", "trade_id", per_desk)
    flagged = flag_key_exists_in_large_table(sample, target, TRADE_KEY, "in_target")
    return flagged.withColumnRenamed("population", "desk_trades")
