"""Repair a target table to match its source, quarantining replaced and removed rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, equal_null, lit, when

from reconkit.errors import DataCheckError
from reconkit.functions.conditions import all_not_null, first_matching_label
from reconkit.operators.dedupe import get_removed_duplicates
from reconkit.operators.reconcile import get_first_rows_by_side
from reconkit.operators.shaping import union_all
from reconkit.scratch import materialize


class Repair(NamedTuple):
    """Repair output: the KEPT rows of ``repaired`` plus ``quarantined`` equal the old target."""

    repaired: DataFrame
    quarantined: DataFrame


def repair(
    source: DataFrame, target: DataFrame, keys: Sequence[str], order_col: str
) -> Repair:
    """Build a target matching the source's first row per key in all columns but ``order_col``.

    Repaired rows have a ``repair_action``: INSERTED, UPDATED or KEPT. Quarantined rows have a
    ``reason``: OVERWRITTEN, NOT_IN_SOURCE, FURTHER_COPY or NO_KEY.
    """
    compared = materialize(get_first_rows_by_side(source, target, keys, order_col))
    source_row = col("source_first")
    target_row = col("target_first")
    is_match = _first_rows_agree(order_col)

    def unpack(row: Column) -> list[Column]:
        return [
            col(name) if name in keys else row[name].alias(name)
            for name in source.columns
        ]

    action = first_matching_label(
        INSERTED=target_row.isNull(), KEPT=is_match, otherwise="UPDATED"
    )
    repaired = (
        compared.filter(source_row.isNotNull())
        .withColumn("_row", when(is_match, target_row).otherwise(source_row))
        .select(*unpack(col("_row")), action.alias("repair_action"))
    )

    target = target.select(source.columns)
    in_target = compared.filter(target_row.isNotNull())
    reason = first_matching_label(
        NOT_IN_SOURCE=source_row.isNull(), OVERWRITTEN=~is_match
    )
    first_occurrences = materialize(
        in_target.filter(col("target_rows") > 1).select(unpack(target_row))
    )
    duplicates = get_removed_duplicates(
        target, first_occurrences, keys, order_col
    ).select(source.columns)
    quarantined = union_all(
        [
            in_target.select(*unpack(target_row), reason.alias("reason")).filter(
                all_not_null("reason")
            ),
            duplicates.withColumn("reason", lit("FURTHER_COPY")),
            target.filter(~all_not_null(*keys)).withColumn("reason", lit("NO_KEY")),
        ]
    )
    return Repair(repaired, quarantined)


def require_repaired(
    source: DataFrame, target: DataFrame, keys: Sequence[str], order_col: str
) -> None:
    """Raise ``DataCheckError``, with a few keys as examples, if ``repair`` would change any row."""
    violations = get_first_rows_by_side(source, target, keys, order_col).filter(
        (col("target_rows") > 1) | ~_first_rows_agree(order_col)
    )
    null_key_rows = target.filter(~all_not_null(*keys))
    sample_keys = (
        violations.select(*keys).unionByName(null_key_rows.select(*keys)).take(5)
    )
    if sample_keys:
        raise DataCheckError(
            f"the repaired table differs from the source at {sample_keys}"
        )


def _first_rows_agree(order_col: str) -> Column:
    return equal_null(
        col("source_first").dropFields(order_col),
        col("target_first").dropFields(order_col),
    )
