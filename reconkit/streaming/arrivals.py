"""Continuously reconcile source and target loads while both systems are live.

A stream-stream outer join would require a watermark, drop late rows and withhold overdue rows at
the end of the input. Instead, both streams append to one stored load log. Each micro-batch
recomputes outcomes only for the affected trades and days, so a source row is OVERDUE for exactly
as long as it has no matching target row.

Duplicate loads and outcomes are stored once, with a count in ``copies``. A retry storm on both
sides therefore produces one row instead of one per matching pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from reconkit.functions.conditions import all_not_null, first_matching_label
from reconkit.operators.joins import salted_join, semi_join, anti_join
from reconkit.operators.shaping import labelled, union_all
from reconkit.operators.skew import repeat_rows
from reconkit.scratch import materialize
from reconkit.sources.inputs import SOURCE_SYSTEM, SYSTEMS, TARGET_SYSTEM
from reconkit.streaming.runner import AVAILABLE_NOW, Pace, StreamRunner

# Outcomes are upserted by trade and source load date.
_BUCKET_KEYS = ["trade_id", "source_day"]
_LOAD_SCHEMA = """
    system_name string, trade_id bigint, loaded_at timestamp_ntz, amount decimal(18,2),
    copies bigint
"""
_OUTCOME_SCHEMA = """
    trade_id bigint, oracle_loaded_at timestamp_ntz, sqlserver_loaded_at timestamp_ntz,
    oracle_amount decimal(18,2), sqlserver_amount decimal(18,2), outcome string,
    copies bigint, source_day date
"""


def stream_reconcile_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track in ``outcomes`` whether each source row reached the target unchanged within 24 hours.

    A source row yields ARRIVED or MISMATCH for each matching target row, or OVERDUE if there is
    none. The returned DataFrame repeats each stored row according to its ``copies`` count.
    """
    runner = StreamRunner(spark, data_dir, output_dir, pace)
    stream_df = union_all(
        labelled(runner.feed(f"{system}_trades"), system_name=system)
        for system in SYSTEMS
    ).select("system_name", "trade_id", "loaded_at", "amount")
    loads_table = runner.table("loads", _LOAD_SCHEMA, indexed_by="trade_id")
    outcomes_table = runner.table("outcomes", _OUTCOME_SCHEMA, _BUCKET_KEYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        loads_table.write(
            batch_df.groupBy(batch_df.columns).agg(count("*").alias("copies")), batch_id
        )
        incoming_df = _assign_day_buckets(loads_table.written_in(batch_id))
        existing_df = loads_table.written_before(
            batch_id, among=incoming_df.select("trade_id").distinct()
        )
        affected_df = semi_join(
            _assign_day_buckets(existing_df), incoming_df, _BUCKET_KEYS
        )
        outcomes_table.write(
            classify_loads(incoming_df.unionByName(materialize(affected_df))), batch_id
        )

    runner.run_batches(
        stream_df.filter(all_not_null("trade_id", "loaded_at")), process_batch
    )
    return repeat_rows(outcomes_table.read().drop("source_day"), "copies")


def _assign_day_buckets(loads_df: DataFrame) -> DataFrame:
    """Bucket source rows by load date, and target rows by both source dates they could match."""
    day = col("loaded_at").cast("date")
    is_source = col("system_name") == SOURCE_SYSTEM
    days = when(is_source, array(day)).otherwise(array(day, date_sub(day, 1)))
    return loads_df.withColumn("source_day", explode(days))


def _select_system_loads(loads_df: DataFrame, system: str) -> DataFrame:
    prefixed_cols = [
        col(name).alias(f"{system}_{name}")
        for name in ("loaded_at", "amount", "copies")
    ]
    return loads_df.filter(col("system_name") == system).select(
        *_BUCKET_KEYS, *prefixed_cols
    )


def classify_loads(loads_df: DataFrame) -> DataFrame:
    """Classify the loads in complete trade/day buckets as ARRIVED, MISMATCH or OVERDUE.

    Uses an inner join and an anti join, since both can be split across tasks for skewed keys.
    """
    source_df = _select_system_loads(loads_df, SOURCE_SYSTEM)
    target_df = _select_system_loads(loads_df, TARGET_SYSTEM)
    source_ts = col("oracle_loaded_at")
    is_on_time = col("sqlserver_loaded_at").between(
        source_ts, source_ts + expr("INTERVAL 24 HOURS")
    )
    matched_df = materialize(
        salted_join(source_df, target_df, _BUCKET_KEYS).filter(is_on_time)
    )
    overdue_df = anti_join(source_df, matched_df, ["trade_id", "oracle_loaded_at"])
    outcome = first_matching_label(
        OVERDUE=isnull("sqlserver_loaded_at"),
        MISMATCH=col("oracle_amount") != col("sqlserver_amount"),
        otherwise="ARRIVED",
    )
    copies = col("oracle_copies") * coalesce("sqlserver_copies", lit(1))
    combined_df = matched_df.unionByName(overdue_df, allowMissingColumns=True)
    return combined_df.withColumns({"outcome": outcome, "copies": copies})
