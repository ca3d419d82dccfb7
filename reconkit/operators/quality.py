"""Named data quality rules, each evaluated against every row."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from reconkit.functions.conditions import pass_or_fail
from reconkit.operators.dedupe import find_duplicate_keys
from reconkit.operators.joins import flag_key_exists, salted_lookup
from reconkit.scratch import materialize

# A rule takes the DataFrame being checked, the original input and a flag column name. It returns
# the checked DataFrame with that column added, set to true for failing rows.
Rule = Callable[[DataFrame, DataFrame, str], DataFrame]


def row_rule(failure_condition: Column) -> Rule:
    """Build a rule that fails rows matching ``failure_condition``."""
    return lambda df, original_df, flag_col: df.withColumn(flag_col, failure_condition)


def foreign_key_rule(parent_df: DataFrame, keys: Sequence[str]) -> Rule:
    """Build a rule that fails rows whose key is null or missing from ``parent_df``."""

    def rule(df: DataFrame, original_df: DataFrame, flag_col: str) -> DataFrame:
        return flag_key_exists(df, parent_df, keys, flag_col).withColumn(
            flag_col, ~col(flag_col)
        )

    return rule


def unique_key_rule(keys: Sequence[str]) -> Rule:
    """Build a rule that fails every row with a duplicate key, including the first occurrence."""

    def rule(df: DataFrame, original_df: DataFrame, flag_col: str) -> DataFrame:
        duplicates = find_duplicate_keys(original_df, keys).select(
            *keys, lit(True).alias(flag_col)
        )
        return salted_lookup(df, materialize(duplicates), keys, match_nulls=True)

    return rule


def apply_rules(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Add a ``failed_rules`` array of rule names, empty for rows that pass every rule."""
    flagged, failure_labels = df, []
    for index, (name, rule) in enumerate(rules.items()):
        flag_col = f"_fails_{index}"
        flagged = rule(flagged, df, flag_col)
        failure_labels.append(when(col(flag_col), name))
    failed_rules = array_compact(array(failure_labels)).alias("failed_rules")
    return flagged.select(*df.columns, failed_rules)


def build_rule_report(
    passed_df: DataFrame, failed_df: DataFrame, rule_names: Sequence[str]
) -> DataFrame:
    """Return one row per rule with its checked and failed row counts and its status."""
    rule_metrics = [
        struct(
            lit(name).alias("rule_name"),
            count("*").alias("checked_rows"),
            count_if(array_contains("failed_rules", name)).alias("failed_rows"),
        )
        for name in rule_names
    ]
    checked_df = failed_df.unionByName(passed_df, allowMissingColumns=True)
    report = checked_df.agg(array(rule_metrics).alias("figures")).select(
        inline("figures")
    )
    return report.withColumn("status", pass_or_fail(col("failed_rows") == 0))
