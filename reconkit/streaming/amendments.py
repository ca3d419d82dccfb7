"""Monitor the audit feed for trades that are amended too often or too quickly.

Each job stores a per-trade summary that stays small regardless of the trade's version count, and
merges each micro-batch into the summaries of the affected trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    lit,
    row_number,
    sort_array,
    struct,
)

from reconkit.functions.conditions import all_not_null
from reconkit.functions.times import floor_to_minutes, seconds_between
from reconkit.operators.versions import CHURN_THRESHOLD, VERSION_ORDER
from reconkit.schemas import TRADE_KEY
from reconkit.scratch import materialize
from reconkit.streaming.runner import AVAILABLE_NOW, Pace, StreamRunner

_SUMMARY_SCHEMA = """
    trade_id bigint, version_count bigint, earliest_times array<timestamp_ntz>,
    latest struct<updated_at timestamp_ntz, trade_ref string, amount decimal(18,2), status string>
"""
_ALERT_SCHEMA = """
    trade_id bigint, version_count bigint, flagged_at timestamp_ntz,
    amount decimal(18,2), status string, updated_at timestamp_ntz
"""
_SESSION_SCHEMA = """
    trade_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, version_count bigint
"""


def stream_trade_churn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    threshold: int = CHURN_THRESHOLD,
) -> DataFrame:
    """Upsert ``alerts`` for trades with more than ``threshold`` versions as new versions arrive.

    Each alert holds the timestamp of the version that crossed the threshold and the trade's latest
    state. Both use event time, so a late version can change ``flagged_at`` but never overwrites a
    newer state.
    """
    runner = StreamRunner(spark, data_dir, output_dir, pace)
    summaries_table = runner.table(
        "summaries", _SUMMARY_SCHEMA, TRADE_KEY, indexed_by="trade_id"
    )
    alerts_table = runner.table("alerts", _ALERT_SCHEMA, TRADE_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.select(
            *TRADE_KEY,
            lit(1).alias("version_count"),
            array("updated_at").alias("earliest_times"),
            struct(*VERSION_ORDER).alias("latest"),
        )
        existing_df = summaries_table.read(among=batch_df.select(TRADE_KEY).distinct())
        summaries_table.write(
            _merge_summaries(existing_df.unionByName(incoming_df), threshold + 1),
            batch_id,
        )
        over_threshold_df = summaries_table.written_in(batch_id).filter(
            col("version_count") > threshold
        )
        flagged_at = get("earliest_times", threshold).alias("flagged_at")
        alerts_table.write(
            over_threshold_df.select("*", flagged_at, "latest.*"), batch_id
        )

    runner.run_batches(runner.feed("trade_history"), process_batch)
    return alerts_table.read()


def _merge_summaries(summaries_df: DataFrame, max_timestamps: int) -> DataFrame:
    """Merge summaries per trade. Spark applies the rank limit in each task before the shuffle."""
    earliest_df = (
        summaries_df.select(*TRADE_KEY, explode("earliest_times").alias("time"))
        .filter(all_not_null("time"))
        .withColumn(
            "rank", row_number().over(Window.partitionBy(*TRADE_KEY).orderBy("time"))
        )
        .filter(col("rank") <= max_timestamps)
        .groupBy(*TRADE_KEY)
        .agg(sort_array(collect_list("time")).alias("earliest_times"))
    )
    totals_df = summaries_df.groupBy(*TRADE_KEY).agg(
        F.sum("version_count").alias("version_count"), F.max("latest").alias("latest")
    )
    return totals_df.join(earliest_df, TRADE_KEY, "left")


def stream_amendment_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    gap_minutes: int = 30,
    threshold: int = CHURN_THRESHOLD,
) -> DataFrame:
    """Sessionize each trade's versions and upsert sessions above ``threshold`` into ``bursts``.

    Spark's session windows emit a session only after a watermark closes it. Here sessions stay
    open, so a late version can still extend a session or merge two.
    """
    runner = StreamRunner(spark, data_dir, output_dir, pace)
    sessions_table = runner.table(
        "sessions", _SESSION_SCHEMA, TRADE_KEY, indexed_by="trade_id"
    )
    bursts_table = runner.table("bursts", _SESSION_SCHEMA, TRADE_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(_build_partial_sessions(batch_df, gap_minutes))
        existing_df = sessions_table.read(
            among=incoming_df.select(TRADE_KEY).distinct()
        )
        sessions_table.write(
            _merge_sessions(existing_df.unionByName(incoming_df), gap_minutes), batch_id
        )
        updated_df = sessions_table.written_in(batch_id)
        bursts_table.write(
            updated_df.filter(col("version_count") > threshold), batch_id
        )

    versions_df = runner.feed("trade_history").select(*TRADE_KEY, "updated_at")
    runner.run_batches(versions_df.filter(all_not_null("updated_at")), process_batch)
    return bursts_table.read()


def _build_partial_sessions(versions_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate versions into partial sessions by trade and time bucket.

    Buckets are ``gap_minutes`` wide, so a trade's versions in one bucket always share a session.
    """
    return (
        versions_df.groupBy(
            *TRADE_KEY, floor_to_minutes(col("updated_at"), gap_minutes).alias("slot")
        )
        .agg(
            F.min("updated_at").alias("started_at"),
            F.max("updated_at").alias("ended_at"),
            count("*").alias("version_count"),
        )
        .drop("slot")
    )


def _merge_sessions(sessions_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge partial sessions that are at most ``gap_minutes`` apart.

    Each trade has at most two partial sessions per time bucket.
    """
    window = Window.partitionBy(*TRADE_KEY).orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "pause", seconds_between(prev_max_end, col("started_at"))
        )
        .withColumn("session", count_if(col("pause") > gap_minutes * 60).over(window))
        .groupBy(*TRADE_KEY, "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("version_count").alias("version_count"),
        )
        .drop("session")
    )
