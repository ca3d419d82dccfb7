"""Jobs that locate reconciliation breaks, diagnose their causes and identify trades to resend."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from reconkit.operators import break_patterns, diagnosis
from reconkit.operators.rekeying import find_rekeyed_pairs
from reconkit.plans.naming import with_system_names
from reconkit.plans.timetable import AS_OF
from reconkit.sources.inputs import Inputs
from reconkit.sources.outputs import Outputs


def break_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reconciliation breaks to show the most affected desks and commodities.

    Reports the count and gross amount of missing or mismatched source rows by desk and commodity,
    by desk, by commodity and overall. ``grain`` distinguishes subtotal rows from nulls in the
    data.
    """
    return diagnosis.compute_break_rates(*Inputs(spark, data_dir).pair())


def mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify amount mismatches by likely cause, so each category can be fixed in bulk.

    Returns one row per trade and distinct pair of amounts, with the first matching cause: SIGN,
    SCALE for a factor of 100, CENTS_LOST, OTHER_VERSION if the audit table has that amount, or
    UNEXPLAINED.
    """
    inputs = Inputs(spark, data_dir)
    causes = diagnosis.explain_mismatches(*inputs.pair(), inputs.table("trade_history"))
    return with_system_names(causes)


def match_rekeyed_trades(
    spark: SparkSession, data_dir: str, tolerance: Decimal = Decimal("2.00")
) -> DataFrame:
    """Find trades that appear to be missing but were loaded into the target under a different id.

    A missing trade is paired with an unexpected one if commodity, direction, desk and date match,
    their amounts are within ``tolerance``, and they are mutual nearest neighbours. Each id is
    paired at most once.
    """
    return with_system_names(
        find_rekeyed_pairs(*Inputs(spark, data_dir).pair(), tolerance)
    )


def missing_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group missing trades into id ranges to re-extract; a long range indicates a missing batch.

    Only a source id that exists in the target ends a range; gaps in the source's ids do not.
    """
    return diagnosis.find_missing_ranges(*Inputs(spark, data_dir).pair(), "trade_id")


def locate_differing_id_blocks(
    spark: SparkSession,
    data_dir: str,
    block_sizes: Sequence[int] = (65536, 4096, 256, 16),
) -> DataFrame:
    """Find the aligned id blocks that must be resent, at several block sizes.

    A block is listed unless both systems contain the same multiset of (id, amount) pairs in it.
    Other columns and rows with a null id are ignored.
    """
    source, target = Inputs(spark, data_dir).pair()
    blocks = diagnosis.find_mismatched_blocks(
        source, target, "trade_id", ["amount"], block_sizes
    )
    return with_system_names(blocks)


def load_lag_by_day(
    spark: SparkSession, data_dir: str, late_seconds: int = 86400
) -> DataFrame:
    """Report the daily percentiles and maximum of the source-to-target load lag.

    Each trade counts once, using its earliest load time in each system, and only if it has both.
    Percentiles are exact, and ``late_trades`` counts trades whose lag exceeds ``late_seconds``.
    """
    return diagnosis.compute_load_lag_percentiles(
        *Inputs(spark, data_dir).pair(), late_seconds
    )


def migration_backlog_by_day(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report each desk's end-of-day migration backlog as a trade count and gross amount.

    A trade is pending from its first timestamped load in the source until its first in the target.
    Trades with a null load time in the target are never counted as pending.
    """
    return diagnosis.compute_daily_backlog(*Inputs(spark, data_dir).pair(), as_of)


def cluster_break_patterns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    patterns: int = 12,
) -> DataFrame:
    """Cluster trade breaks by symptoms, size, desk and load time to suggest root causes.

    Returns a summary of each cluster, and writes every break with its cluster to ``breaks``.
    """
    breaks = break_patterns.extract_break_symptoms(*Inputs(spark, data_dir).pair())
    clustered_breaks = break_patterns.cluster_breaks(breaks, patterns)
    saved_breaks = Outputs(spark, output_dir).table("breaks").replace(clustered_breaks)
    return break_patterns.summarise_clusters(saved_breaks)
