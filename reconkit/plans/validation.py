"""Post-migration checks: row counts, content, referential integrity, profiles and data quality."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, size, upper

from reconkit.errors import DataCheckError
from reconkit.functions.conditions import first_matching_label
from reconkit.operators import quality, validation
from reconkit.operators.positions import has_unknown_direction
from reconkit.operators.shaping import labelled, union_all
from reconkit.operators.validation import TablePair
from reconkit.plans.naming import with_system_names
from reconkit.schemas import TRADE_KEY
from reconkit.sources.inputs import MIGRATED_TABLES, SYSTEMS, Inputs
from reconkit.sources.outputs import Outputs

LOG = logging.getLogger(__name__)

# Each system sets its own load timestamp, so it differs even after a correct migration.
IGNORED_COLUMNS = {"loaded_at"}

# Foreign key name -> (child table, child column, parent table, parent key).
FOREIGN_KEYS = {
    "trade_commodity": ("trades", "commodity_code", "commodity_ref", "commodity_code"),
    "position_commodity": (
        "positions",
        "commodity_code",
        "commodity_ref",
        "commodity_code",
    ),
    "settlement_trade": ("settlements", "trade_id", "trades", "trade_id"),
    "settlement_counterparty": (
        "settlements",
        "counterparty",
        "counterparties",
        "counterparty",
    ),
    "counterparty_parent": (
        "counterparties",
        "parent_counterparty",
        "counterparties",
        "counterparty",
    ),
}


def validate_row_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str | TablePair] = MIGRATED_TABLES,
) -> DataFrame:
    """Compare source and target row counts and report PASS or FAIL for each migrated table.

    Each entry in ``tables`` is a migrated table name, ``name:source:target`` to pair any two input
    tables, or a ``TablePair`` of DataFrames. Writes one ``report`` and logs the failed tables.
    """
    counts_df = validation.compare_row_counts(_pairs(spark, data_dir, tables))
    report_df = Outputs(spark, output_dir).write_report(
        "report", with_system_names(counts_df)
    )
    failed_tables = [
        row.table_name for row in validation.filter_failures(report_df).collect()
    ]
    if failed_tables:
        LOG.warning("row counts differ for %s", ", ".join(failed_tables))
    else:
        LOG.info("row counts agree for all tables")
    return report_df


def failed_row_counts(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str | TablePair] = MIGRATED_TABLES,
) -> DataFrame:
    """Return the tables with mismatched row counts, for alerting. Empty if all tables pass."""
    counts_df = validation.compare_row_counts(_pairs(spark, data_dir, tables))
    return with_system_names(validation.filter_failures(counts_df))


def validate_table_content(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str | TablePair] = MIGRATED_TABLES,
    infer_types: bool = False,
) -> DataFrame:
    """Compare source and target content and report PASS or FAIL for each migrated table.

    Detects changed values and missing rows masked by duplicates. All columns except the load
    timestamp are compared, and duplicate counts must match. Accepts the same ``tables`` as
    ``validate_row_counts`` and writes one ``report``. CSV tables without a declared schema are
    compared as strings unless ``infer_types`` is set.
    """
    pairs = _pairs(spark, data_dir, tables, infer_types)
    report_df = validation.compare_content(pairs, IGNORED_COLUMNS)
    return Outputs(spark, output_dir).write_report(
        "report", with_system_names(report_df)
    )


def unmatched_table_rows(
    spark: SparkSession, data_dir: str, table: str | TablePair = "counterparties"
) -> DataFrame:
    """Return the rows that cause ``table`` to fail ``validate_table_content``. Requires no key.

    Each distinct row is listed with its count in each system. A changed row appears twice:
    once with its source values and once with its target values.
    """
    (pair,) = _pairs(spark, data_dir, [table])
    unmatched_df = validation.unmatched_rows(pair.source, pair.target, IGNORED_COLUMNS)
    return with_system_names(unmatched_df)


def migration_sign_off(
    spark: SparkSession, data_dir: str, tolerated_share: Decimal = Decimal("0.001")
) -> DataFrame:
    """Check whether the target trades are ready for cutover and report the financial impact.

    Returns one row per discrepancy type: MISSING, UNEXPECTED and MISMATCH as in
    ``reconcile_both_ways``, DOUBLED for IDs with more duplicates in the target than in the source,
    and WITHOUT_ID for target rows with a null ID. A type is marked FAIL if its count exceeds
    ``tolerated_share`` of all IDs. Its amount is the gross error it causes in the target.
    """
    source_df, target_df = Inputs(spark, data_dir).pair()
    return validation.run_sign_off_checks(
        source_df, target_df, TRADE_KEY, "loaded_at", "amount", tolerated_share
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that reference a commodity, trade or counterparty missing from their system.

    Returns one row per system and foreign key, to distinguish violations introduced by the
    migration from pre-existing ones. Null foreign keys are not counted as orphans.
    """
    inputs, reports = Inputs(spark, data_dir), []
    for system in SYSTEMS:
        tables = {name: inputs.of_system(system, name) for name in MIGRATED_TABLES}
        tables["commodity_ref"] = inputs.table("commodity_ref")
        for fk_name, (child, fk_column, parent, key) in FOREIGN_KEYS.items():
            counts_df = validation.count_orphans(
                tables[child], fk_column, tables[parent], key
            )
            reports.append(labelled(counts_df, system_name=system, link_name=fk_name))
    return union_all(reports)


def column_profile(
    spark: SparkSession, data_dir: str, table: str = "trades"
) -> DataFrame:
    """Profile every column of a migrated ``table`` in both systems to reveal bulk changes.

    Reports the null count, the exact distinct count, and the min and max as strings.
    """
    inputs = Inputs(spark, data_dir)
    return union_all(
        labelled(
            validation.profile_columns(inputs.of_system(system, table)),
            system_name=system,
        )
        for system in SYSTEMS
    )


def default_trade_rules(commodities_df: DataFrame) -> dict[str, quality.Rule]:
    """Return the default data quality rules for source trades."""
    return {
        "amount_present": quality.row_rule(isnull("amount")),
        "date_present": quality.row_rule(isnull("trade_date")),
        "direction_known": quality.row_rule(has_unknown_direction()),
        "commodity_upper": quality.row_rule(col("commodity") != upper("commodity")),
        "code_in_reference": quality.foreign_key_rule(
            commodities_df, ["commodity_code"]
        ),
        "id_unique": quality.unique_key_rule(["trade_id"]),
    }


def quality_rule_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Mapping[str, quality.Rule] | None = None,
) -> DataFrame:
    """Validate every source row against the named ``rules`` and count the failures per rule.

    Writes the counts to ``report``, the valid rows to ``passed``, and the rest to ``quarantine``,
    where each row appears once with the names of all the rules it failed.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    rules = rules or default_trade_rules(inputs.table("commodity_ref"))
    source_df = inputs.source()
    checked_df = quality.apply_rules(source_df, rules)
    status = first_matching_label(
        passed=size("failed_rules") == 0, otherwise="quarantine"
    )
    with outputs.divided(checked_df, status) as folders:
        valid_df = outputs.table("passed").adopt(
            folders.get("passed"), source_df.schema
        )
        invalid_df = outputs.table("quarantine").adopt(
            folders.get("quarantine"), checked_df.schema
        )
    return outputs.write_report(
        "report", quality.build_rule_report(valid_df, invalid_df, list(rules))
    )


def _pairs(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str | TablePair],
    infer_types: bool = False,
) -> list[TablePair]:
    inputs = Inputs(spark, data_dir, infer_types)

    def resolve_pair(spec: str) -> TablePair:
        match spec.split(":"):
            case [name]:
                return TablePair(name, *inputs.pair(name))
            case [name, source, target]:
                return TablePair(name, inputs.table(source), inputs.table(target))
        raise DataCheckError(
            f"{spec!r} is neither a table's name nor name:source:target"
        )

    return [
        resolve_pair(table) if isinstance(table, str) else table for table in tables
    ]
