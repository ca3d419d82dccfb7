"""Track incoming trade loads with Spark's stateful streaming aggregations."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp

from reconkit.functions.conditions import all_not_null
from reconkit.functions.money import signed_amount, total, total_in_lots
from reconkit.functions.times import floor_to_minutes
from reconkit.operators.dedupe import keep_first
from reconkit.operators.enrichment import with_commodity
from reconkit.operators.positions import POSITION_LIMIT, limit_status
from reconkit.schemas import COMMODITY_KEY, TRADE_KEY
from reconkit.scratch import materialize
from reconkit.streaming.runner import AVAILABLE_NOW, Pace, StreamRunner

_POSITION_SCHEMA = """
    commodity_code string, commodity_name string, row_count bigint,
    net_position decimal(38,2), net_lots decimal(38,2), status string
"""


def stream_dedupe_loads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``trades``, a copy of the target deduplicated by trade ID, as loads arrive.

    Keeps each trade's earliest load, even if it arrives after a reload, and counts all of its
    loads in ``load_count``. Rows with a null ID are dropped.
    """
    runner = StreamRunner(spark, data_dir, output_dir, pace)
    loads_df = runner.feed("sqlserver_trades").filter(all_not_null(*TRADE_KEY))
    trades_df = keep_first(loads_df, TRADE_KEY, "loaded_at", count_as="load_count")
    return runner.run_aggregate(
        trades_df, runner.table("trades", trades_df.schema, TRADE_KEY)
    )


def stream_net_positions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    limit: Decimal = POSITION_LIMIT,
) -> DataFrame:
    """Maintain net ``positions`` per commodity code, as amounts and in lots.

    Exact duplicate rows are counted once, no matter how late they arrive.
    """
    runner = StreamRunner(spark, data_dir, output_dir, pace)
    positions_table = runner.table("positions", _POSITION_SCHEMA, COMMODITY_KEY)

    def compute_positions(batch_df: DataFrame) -> DataFrame:
        increments_df = materialize(
            batch_df.filter("is_new")
            .groupBy(*COMMODITY_KEY)
            .agg(
                count("*").alias("row_count"),
                total(signed_amount()).alias("net_position"),
            )
        )
        existing_df = positions_table.read(
            among=increments_df.select(COMMODITY_KEY)
        ).select(increments_df.columns)
        sum_exprs = [F.sum(name).alias(name) for name in ("row_count", "net_position")]
        positions_df = (
            existing_df.unionByName(increments_df)
            .groupBy(*COMMODITY_KEY)
            .agg(*sum_exprs)
        )
        return with_commodity(
            positions_df, runner.inputs.table("commodity_ref")
        ).withColumns(
            {
                "net_lots": total_in_lots(col("net_position"), col("lot_size")),
                "status": limit_status("net_position", limit),
            }
        )

    return runner.run_aggregate(
        _flag_new_rows(runner.feed("oracle_trades")), positions_table, compute_positions
    )


def _flag_new_rows(df: DataFrame) -> DataFrame:
    """Deduplicate each micro-batch and set ``is_new`` on rows not seen in an earlier batch.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. In a stream, ``current_timestamp`` is the micro-batch
    timestamp, which stays the same on replay.
    """
    timestamped_df = df.withColumn("seen_at", current_timestamp())
    return timestamped_df.groupBy(df.columns).agg(
        (F.min("seen_at") == F.max("seen_at")).alias("is_new")
    )


def stream_hourly_load_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain volume and data quality metrics for the running migration in ``hourly_loads``.

    Each clock hour of target load time gets a row count, a total amount, and counts of rows with a
    null ID, amount or date and of rows with an unknown commodity. Late rows update their own hour.
    """
    runner = StreamRunner(spark, data_dir, output_dir, pace)
    loads_df = runner.feed("sqlserver_trades").filter(all_not_null("loaded_at"))
    hourly_df = (
        with_commodity(loads_df, runner.inputs.table("commodity_ref"))
        .groupBy(floor_to_minutes(col("loaded_at"), 60).alias("hour_start"))
        .agg(
            count("*").alias("row_count"),
            count_if(~all_not_null("trade_id", "amount", "trade_date")).alias(
                "incomplete_rows"
            ),
            count_if(~col("is_known_commodity")).alias("unmatched_rows"),
            total(col("amount")).alias("total_amount"),
        )
    )
    return runner.run_aggregate(
        hourly_df, runner.table("hourly_loads", hourly_df.schema, ["hour_start"])
    )
