"""SCD Type 2 history jobs: merges, integrity checks and point-in-time queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reconkit.background import background_actions
from reconkit.errors import DataCheckError
from reconkit.functions.conditions import all_not_null, first_matching_label
from reconkit.operators import periods
from reconkit.operators.scd2 import TRADES
from reconkit.plans.timetable import AS_OF
from reconkit.scratch import materialize, scratch_scope
from reconkit.sources.inputs import Inputs
from reconkit.sources.outputs import Outputs
from reconkit.sources.stored_table import StoredTable


def scd2_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Merge incoming changes into the SCD Type 2 history table, effective on ``as_of``.

    Only the latest change per trade is applied. It inserts a new version if the trade has no
    current row, or if the amount or status differs, in which case all its current rows are expired.
    All other rows are left unchanged, so the merge is idempotent.

    The stored ``history`` is initialized from the input table on the first run, and each merge
    replaces it atomically. Also writes changes with a null ID to ``without_id`` and merge metrics
    to ``summary``. The metrics are committed with the history and published afterwards, so they
    always describe a committed merge.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    table = outputs.table("history")
    history = _read_history(table, inputs)
    with scratch_scope(), background_actions(spark) as submit:
        null_key_rows = inputs.table("new_trades").filter(~all_not_null(*TRADES.keys))
        submit(outputs.write_csv, "without_id", null_key_rows)
        changes = materialize(TRADES.changes(history, _batch(inputs)))
        metrics_future = submit(TRADES.merge_figures(history, changes).collect)
        metadata = dict(table.notes)
        merged = _commit_merge(
            table,
            history,
            TRADES.opened_on(changes, as_of),
            metadata,
            check=lambda written: metadata.update(
                last_merge=dict(metrics_future.result())
            ),
        )
    outputs.write_metrics("summary", **table.notes["last_merge"])
    return merged


def scd2_classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming trade as NEW, CHANGED or UNCHANGED without running the merge.

    A trade with only expired rows is NEW, and a different desk or ticket alone is not a change. The
    old values come from the current row with the latest start date.
    """
    inputs = Inputs(spark, data_dir)
    classified = TRADES.classify(inputs.table("current_trades"), _batch(inputs))
    return classified.withColumnsRenamed(
        {name: f"new_{name}" for name in TRADES.tracked}
    )


def scd2_change_set(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return only the rows that a merge would write, for a downstream system to apply.

    Each row is marked INSERT or EXPIRE and contains its post-merge values.
    """
    return _plan_merge_actions(spark, data_dir, as_of).filter(
        col("merge_action") != "KEEP"
    )


def scd2_untouched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows that a merge must leave unchanged, for post-merge validation."""
    actions = _plan_merge_actions(spark, data_dir, AS_OF)
    return actions.filter(col("merge_action") == "KEEP").drop("merge_action")


def scd2_merge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a merge would insert, expire and preserve, as a dry run.

    The four counts add up to ``total_final_rows``.
    """
    inputs = Inputs(spark, data_dir)
    history = inputs.table("current_trades")
    return TRADES.merge_figures(history, TRADES.changes(history, _batch(inputs)))


def scd2_replay_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days_per_commit: int = 31,
) -> DataFrame:
    """Replay daily batches of changes as if each had been merged separately, oldest first.

    The stored ``history`` is committed every ``days_per_commit`` batches, along with the list of
    applied days, so a restarted run resumes from the last commit. Changes that arrive after their
    own day or a later one was applied raise ``DataCheckError`` instead of being silently skipped.
    """
    inputs = Inputs(spark, data_dir)
    table = Outputs(spark, output_dir).table("history")
    changes = inputs.table("new_trades")
    batch_date = col("received_at").cast("date")
    timestamped = changes.filter(all_not_null("received_at"))
    received = {
        str(day): count
        for day, count in timestamped.groupBy(batch_date).count().collect()
    }
    applied = dict(
        zip(table.notes.get("applied_days", []), table.notes.get("applied_rows", []))
    )
    pending = sorted(
        day for day, count in received.items() if count > applied.get(day, 0)
    )
    if pending and applied and pending[0] <= max(applied):
        raise DataCheckError(
            f"a delivery of {pending[0]} came after that of {max(applied)}"
        )
    if not pending and not table.exists:
        table.replace(inputs.table("current_trades"))
    for offset in range(0, len(pending), days_per_commit):
        days = pending[offset : offset + days_per_commit]
        applied.update({day: received[day] for day in days})
        progress = {
            "applied_days": list(applied),
            "applied_rows": list(applied.values()),
        }
        backlog = changes.filter(batch_date.between(days[0], days[-1]))
        with scratch_scope():
            history = _read_history(table, inputs)
            new_versions = TRADES.opened_by_backlog(
                history, TRADES.daily_batches(backlog, "received_at")
            )
            _commit_merge(table, history, materialize(new_versions), progress)
    return table.read()


def scd2_backfill_from_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill an initial SCD Type 2 ``history`` from the audit table, for a target without one.

    Each day's latest version starts a validity period if its amount or status differs from the
    previous one. A trade's periods have no overlaps or gaps, and the last one is current.
    """
    versions = Inputs(spark, data_dir).table("trade_history")
    history = TRADES.build(TRADES.daily_batches(versions, "updated_at"))
    return Outputs(spark, output_dir).table("history").replace(history)


def scd2_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades whose history violates SCD Type 2 integrity rules.

    Returns one row per trade and violation: MULTIPLE_CURRENT, CURRENT_WITH_END, CLOSED_WITHOUT_END,
    ENDS_BEFORE_START, OVERLAP or GAP.
    """
    history = Inputs(spark, data_dir).table("current_trades")
    return periods.find_integrity_violations(history, TRADES.keys)


def scd2_mend_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair the input table's integrity violations and store the result as ``history``.

    The repaired table is published only after it passes the integrity check. Modified and deleted
    input rows are first written to ``quarantine`` with their original values and the reason.
    """

    def validate_history(written: DataFrame) -> None:
        violations = periods.find_integrity_violations(written, TRADES.keys).take(5)
        if violations:
            raise DataCheckError(f"the mended history is still damaged: {violations}")

    outputs = Outputs(spark, output_dir)
    history = Inputs(spark, data_dir).table("current_trades")
    with scratch_scope():
        repaired, quarantined = periods.repair_history(history, TRADES.keys)
        outputs.table("quarantine").replace(quarantined)
        return outputs.table("history").replace(repaired, check=validate_history)


def scd2_version_at_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each source payment to the trade version in effect on its settlement date.

    The trade columns are null if no version was in effect. If versions overlap, the one with the
    latest start date is used, so payments are never duplicated.
    """
    inputs = Inputs(spark, data_dir)
    payments = inputs.source("settlements")
    history = inputs.table("current_trades")
    return periods.with_effective_version(
        payments, history, TRADES.keys, "settlement_date", TRADES.tracked
    ).select(
        "settlement_id",
        "trade_id",
        "settlement_date",
        col("amount").alias("paid_amount"),
        "version.valid_from",
        col("version.amount").alias("trade_amount"),
        col("version.status").alias("trade_status"),
    )


def scd2_daily_book(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the daily trade count and total amount per desk and status up to ``as_of``.

    Active rows are determined by validity period, not by the ``is_current`` flag. Weekends are
    included, and overlapping versions are each counted.
    """
    history = Inputs(spark, data_dir).table("current_trades")
    return periods.compute_daily_active_totals(
        history, ["desk_id", "status"], "amount", as_of
    )


def _batch(inputs: Inputs) -> DataFrame:
    return TRADES.batch(inputs.table("new_trades"), "received_at")


def _read_history(table: StoredTable, inputs: Inputs) -> DataFrame:
    return table.read() if table.exists else inputs.table("current_trades")


def _commit_merge(
    table: StoredTable,
    history: DataFrame,
    new_versions: DataFrame,
    metadata: Mapping[str, Any],
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Commit a merge without rewriting the rows expired by earlier merges, which are immutable.

    Each merge appends a segment of the rows it expired and replaces the segment of current rows.
    """
    closed_segments = [name for name in table.segments if name.endswith("closed")]
    rows_to_rewrite = history.filter("is_current") if closed_segments else history
    merged = TRADES.merge_actions(rows_to_rewrite, new_versions).drop("merge_action")
    state = first_matching_label(current=col("is_current"), otherwise="closed")
    return table.replace(
        merged, divide_by=state, keep=closed_segments, notes=metadata, check=check
    )


def _plan_merge_actions(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    history = inputs.table("current_trades")
    changes = materialize(TRADES.changes(history, _batch(inputs)))
    return TRADES.merge_actions(history, TRADES.opened_on(changes, as_of))
