"""Jobs that detect and remove duplicate trade loads in the target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reconkit.background import background_actions
from reconkit.operators import dedupe
from reconkit.schemas import TRADE_KEY
from reconkit.scratch import scratch_scope
from reconkit.sources.inputs import Inputs
from reconkit.sources.outputs import Outputs


def dedupe_target_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the target, keeping the earliest loaded row for each trade.

    Null load times sort first, ties are broken by the smallest values, and null ids count as one
    trade. Writes ``repeated_ids``, ``removed``, ``summary`` and ``kept``. The ``kept`` rows are
    published only after passing a uniqueness check on the trade id.
    """
    target = Inputs(spark, data_dir).target()
    outputs = Outputs(spark, output_dir)
    with scratch_scope(), background_actions(spark) as submit:
        deduplicated, removed, duplicate_keys = dedupe.deduplicate(
            target, TRADE_KEY, "loaded_at"
        )
        submit(outputs.write_csv, "removed", removed)
        submit(outputs.write_csv, "repeated_ids", duplicate_keys)
        submit(
            outputs.write_report,
            "summary",
            dedupe.summarise_deduplication(target, duplicate_keys),
        )
        uniqueness_check = submit(
            dedupe.require_unique, deduplicated, TRADE_KEY, "the deduplicated target"
        )
        return outputs.write_csv(
            "kept", deduplicated, check=lambda written: uniqueness_check.result()
        )


def duplicate_trade_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count for each duplicated trade id in the target.

    Rows need not be identical, and null counts as an id. An empty result means all ids are unique.
    """
    return dedupe.find_duplicate_keys(Inputs(spark, data_dir).target(), TRADE_KEY)


def removed_duplicate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the target rows that deduplication would remove.

    ``is_later_load`` distinguishes reloads from duplicates with the same load time as the retained
    row. For three identical rows, two are returned.
    """
    return dedupe.removed_rows(Inputs(spark, data_dir).target(), TRADE_KEY, "loaded_at")


def later_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the target rows that can be safely deleted by trade id and load time.

    These are the rows loaded after their trade's first load. Duplicates with the same timestamp as
    the first load are excluded.
    """
    return dedupe.get_later_duplicates(
        Inputs(spark, data_dir).target(), TRADE_KEY, "loaded_at"
    )


def dedup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the target's duplicates: rows to remove and ids affected.

    ``most_copies`` is the highest row count for a single id, which helps detect retry storms.
    """
    target = Inputs(spark, data_dir).target()
    return dedupe.summarise_deduplication(
        target, dedupe.find_duplicate_keys(target, TRADE_KEY)
    )
