"""Apply the change feed incrementally, as upserts or as SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from reconkit.functions.conditions import differs, all_not_null
from reconkit.operators.dedupe import keep_last
from reconkit.operators.joins import salted_lookup
from reconkit.operators.ordering import with_lag_and_lead
from reconkit.operators.scd2 import TRADES
from reconkit.schemas import TRADE_KEY
from reconkit.scratch import materialize
from reconkit.streaming.runner import AVAILABLE_NOW, Pace, StreamRunner

_BEFORE_FIRST_BATCH = -1
_HISTORY_SCHEMA = """
    trade_id bigint, trade_ref string, amount decimal(18,2), status string, desk_id string,
    is_current boolean, valid_from timestamp_ntz, valid_to timestamp_ntz
"""


def stream_upsert_trades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert changes into ``trades``, bootstrapping it from the history table's current rows.

    A change overwrites all of a trade's values, even with nulls, but a late change never
    overwrites a newer one. ``received_at`` is null for trades that have not appeared in the feed.
    """
    runner = StreamRunner(spark, data_dir, output_dir, pace)
    latest_df = keep_last(
        runner.feed("new_trades").filter(all_not_null(*TRADE_KEY)),
        TRADE_KEY,
        "received_at",
    )
    trades_table = runner.table("trades", latest_df.schema, TRADE_KEY)
    if not trades_table.stored.exists:
        current_df = runner.inputs.table("current_trades").filter("is_current")
        initial_df = keep_last(
            current_df.drop("is_current", "valid_to"), TRADE_KEY, "valid_from"
        )
        null_timestamp = lit(None).cast("timestamp_ntz")
        trades_table.write(
            initial_df.withColumn("received_at", null_timestamp), _BEFORE_FIRST_BATCH
        )
    return runner.run_aggregate(latest_df, trades_table)


def stream_scd2_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain an SCD Type 2 ``history`` of the feed, applying late changes in event-time order.

    All ``changes`` are retained, because a late change can turn a subsequent no-op into a real
    change. Each micro-batch rebuilds a trade's history only from the earliest affected version.
    """
    runner = StreamRunner(spark, data_dir, output_dir, pace)
    stream_df = runner.feed("new_trades").withColumnRenamed("received_at", "valid_from")
    changes_table = runner.table("changes", stream_df.schema, indexed_by="trade_id")
    history_table = runner.table(
        "history", _HISTORY_SCHEMA, [*TRADE_KEY, "valid_from"], indexed_by="trade_id"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_table.write(batch_df, batch_id)
        incoming_df = changes_table.written_in(batch_id)
        earliest_df = incoming_df.groupBy(*TRADE_KEY).agg(
            F.min("valid_from").alias("since")
        )
        starts_df = materialize(
            _find_rebuild_starts(
                earliest_df, history_table.read(among=earliest_df.select(TRADE_KEY))
            )
        )
        changes_df = incoming_df.unionByName(
            changes_table.written_before(batch_id, among=starts_df.select(TRADE_KEY))
        )
        replay_df = salted_lookup(changes_df, starts_df, TRADE_KEY, "inner").filter(
            "valid_from >= since"
        )
        history_table.write(
            _versions(replay_df.drop("since")), batch_id, deleted=~col("opens")
        )

    runner.run_batches(
        stream_df.filter(all_not_null(*TRADE_KEY, "valid_from")), process_batch
    )
    return history_table.read()


def _find_rebuild_starts(earliest_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Move each trade's ``since`` back to the start of the version in effect just before it."""
    is_effective = (col("valid_from") < col("since")) & (
        col("is_current") | (col("since") <= col("valid_to"))
    )
    affected_df = salted_lookup(history_df, earliest_df, TRADE_KEY, "inner").filter(
        is_effective
    )
    candidates_df = earliest_df.unionByName(
        affected_df.select(*TRADE_KEY, col("valid_from").alias("since"))
    )
    return candidates_df.groupBy(*TRADE_KEY).agg(F.min("since").alias("since"))


def _versions(changes_df: DataFrame) -> DataFrame:
    """Deduplicate changes by trade and timestamp, and derive SCD Type 2 versions.

    ``opens`` flags changes that start a version; only those get ``is_current`` and ``valid_to``.
    """
    deduped_df = materialize(
        keep_last(changes_df, [*TRADE_KEY, "valid_from"], "trade_ref")
    )
    previous_state = col("previous").dropFields("valid_from")
    flagged_df = materialize(
        with_lag_and_lead(deduped_df, TRADE_KEY, ["valid_from"], TRADES.tracked).select(
            *changes_df.columns,
            differs(struct(*TRADES.tracked), previous_state).alias("opens"),
        )
    )
    versions_df = with_lag_and_lead(
        flagged_df.filter("opens"), TRADE_KEY, ["valid_from"]
    ).select(
        *flagged_df.columns,
        isnull("following").alias("is_current"),
        col("following.valid_from").alias("valid_to"),
    )
    return versions_df.unionByName(
        flagged_df.filter(~col("opens")), allowMissingColumns=True
    )
