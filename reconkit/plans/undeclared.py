"""Exploratory comparison of migrated CSV tables with no declared schema or keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, when

from reconkit.background import background_actions
from reconkit.operators.shaping import labelled, union_all
from reconkit.operators.untyped import COLUMN, compare_values
from reconkit.operators.validation import TablePair
from reconkit.plans.naming import with_system_names
from reconkit.scratch import materialize, scratch_scope
from reconkit.sources.csv_files import BAD_RECORD, read_records
from reconkit.sources.inputs import SYSTEMS, Inputs
from reconkit.sources.outputs import Outputs


def compare_csv_folders(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    tables: Sequence[str],
    output_dir: str | None = None,
) -> DataFrame:
    """Compare the CSV tables in two directories column by column, ignoring formatting differences.

    Each column's type is inferred as the first of bigint, decimal, date, timestamp and string that
    fits all its values on both sides; empty fields are null. Values are then cast to that type and
    matched one to one, regardless of row, so 25000.5 matches 25000.50. Writes the comparison to
    ``report``, and records whose field count differs from the header's to ``quarantine``.
    """
    outputs = Outputs(spark, output_dir)
    is_malformed = isnotnull(BAD_RECORD)

    def read_table(folder: str, name: str) -> DataFrame:
        return materialize(read_records(spark, Inputs(spark, folder).path_of(name)))

    with scratch_scope():
        with background_actions(spark) as submit:
            futures = {
                (name, system): submit(read_table, folder, name)
                for name in tables
                for system, folder in zip(SYSTEMS, (source_dir, target_dir))
            }

        def get_valid_records(name: str, system: str) -> DataFrame:
            return futures[name, system].result().filter(~is_malformed).drop(BAD_RECORD)

        def get_bad_records(name: str, system: str) -> DataFrame:
            raw_records = (
                futures[name, system].result().filter(is_malformed).select(BAD_RECORD)
            )
            return labelled(
                raw_records, table_name=name, system_name=system, reason="FIELD_COUNT"
            )

        bad_record_count = _quarantine_bad_records(
            outputs, union_all(get_bad_records(*key) for key in futures), tables
        )
        pairs = [
            TablePair(name, *(get_valid_records(name, system) for system in SYSTEMS))
            for name in tables
        ]
        report = compare_values(pairs).withColumn("bad_records", bad_record_count)
        # The report has only one row per column, so sort it in a single partition. A global sort
        # would compute it twice, because range partitioning samples its input.
        sorted_report = (
            with_system_names(report).repartition(1).sortWithinPartitions(COLUMN)
        )
        return outputs.write_report("report", sorted_report)


def _quarantine_bad_records(
    outputs: Outputs, df: DataFrame, tables: Sequence[str]
) -> Column:
    """Quarantine bad records and return a column expression for their count per ``table_name``.

    The counts are observed during the write.
    """
    table_col = col("table_name")
    observation = Observation()
    counts = [count_if(table_col == name).alias(name) for name in dict.fromkeys(tables)]
    outputs.write_csv("quarantine", df.observe(observation, *counts))
    count_cases = [
        when(table_col == name, count) for name, count in observation.get.items()
    ]
    return coalesce(*count_cases).cast("long")
